"""Days that differ from a merchant's own level and weekly pattern."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.payments import merchant_daily_totals

#: Days that are only learned from.
LEARNING_DAYS = 56
#: How fast the level and each weekday follow what happens.
LEVEL_STEP, WEEKDAY_STEP = 0.05, 0.1
#: A day is unusual if it is off by more than so many times the largest deviation of the last ``LEARNING_DAYS`` days,
#: and by more than this share of what was expected.
WIDER, LEAST_SHARE = 1.25, 0.05


def expected_amounts(amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each day should bring by the days before it, and whether it is unusual; one merchant a row.

    Level and weekdays are smoothed day by day. A deviation counts no further than the usual ones
    reach, so that a single odd day hardly moves them.
    """
    expected, unusual = np.full(amounts.shape, np.nan), np.zeros(amounts.shape, bool)
    if amounts.shape[1] <= LEARNING_DAYS:
        return expected, unusual
    first = amounts[:, :LEARNING_DAYS].reshape(len(amounts), -1, 7)
    weekday = np.median(first, axis=1)
    recent = np.abs(first - weekday[:, None]).reshape(len(amounts), LEARNING_DAYS)
    level = weekday.mean(axis=1)
    weekday -= level[:, None]
    for day in range(LEARNING_DAYS, amounts.shape[1]):
        expected[:, day] = np.maximum(level + weekday[:, day % 7], 0)
        usual = WIDER * recent.max(axis=1)
        off = amounts[:, day] - expected[:, day]
        unusual[:, day] = np.abs(off) > np.maximum(usual, LEAST_SHARE * expected[:, day])
        recent[:, day % LEARNING_DAYS] = np.abs(off)
        off = np.clip(off, -usual, usual)
        level += LEVEL_STEP * off
        weekday[:, day % 7] += WEEKDAY_STEP * off
    return expected, unusual


def _judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        expected, unusual = expected_amounts(np.stack(batch["amounts"].to_numpy()).astype(float)) if len(batch) else ([], [])
        yield pd.DataFrame({"merchant_id": batch["merchant_id"], "expected": list(expected), "unusual": list(unusual)})


def merchant_unusual_days(payments: DataFrame, merchants: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every merchant's authorized amount on every day, what was to be expected, and whether the day is unusual.

    The first eight weeks have no expectation. A merchant's history is one short row, whatever its
    number of payments, and only earlier days tell what to expect.
    """
    daily = merchant_daily_totals(payments, merchants, start, end).groupBy("merchant_id").agg(F.array_sort(F.collect_list(F.struct("day", "amount"))).alias("days"))
    amounts = daily.select("merchant_id", F.transform("days", lambda d: d["amount"].cast("double")).alias("amounts"))
    judged = amounts.mapInPandas(_judged, "merchant_id long, expected array<double>, unusual array<boolean>")
    rows = daily.join(judged, "merchant_id").select("merchant_id", "expected", "unusual", F.posexplode("days").alias("at", "d"))
    expected = F.get("expected", F.col("at"))
    return rows.select("merchant_id", "d.day", "d.amount", F.when(~F.isnan(expected), expected).alias("expected"), F.get("unusual", F.col("at")).alias("is_unusual"))
