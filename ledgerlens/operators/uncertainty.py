"""How far monthly rates may be off by chance.

A rate is a ratio of sums over users. Drawing users at random with replacement
is the same as drawing how many come from each group of equal users, so only the
groups' sizes leave the cluster's aggregation, and no user is drawn one by one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.activity import explode_history, period_history
from ledgerlens.functions.dates import month_of
from ledgerlens.operators.sessions import label_sessions

#: Random samples for each rate. The ends of an interval are then off by about 1 % of its width.
DRAWS = 4000


def resampled_ratio(parts: np.ndarray, whole: np.ndarray, users: np.ndarray, seed: int, draws: int = DRAWS) -> tuple[float, float]:
    """Percentiles 2.5 and 97.5 of ``sum(parts) / sum(whole)`` over samples of all users, who come in groups of equal ones."""
    pick, total = np.random.default_rng(seed), int(users.sum())
    ratios, at_once = [], max(1, (1 << 20) // len(users))
    while draws > 0:
        drawn = pick.multinomial(total, users / total, size=min(at_once, draws))
        ratios.append(drawn @ parts / (drawn @ whole))
        draws -= at_once
    low, high = np.percentile(np.concatenate(ratios), [2.5, 97.5])
    return float(low), float(high)


def _interval(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["part", "whole"])
    metric, month = group["metric"].iloc[0], group["month"].iloc[0]
    parts, whole, users = (group[c].to_numpy(np.int64) for c in ("part", "whole", "users"))
    rate = float((parts * users).sum() / (whole * users).sum())
    low, high = resampled_ratio(parts, whole, users, zlib.crc32(f"{metric} {month}".encode()))
    return pd.DataFrame([(metric, month, int(users.sum()), rate, min(low, rate), max(high, rate))], columns=["metric", "month", "users", "rate", "low", "high"])


def rate_confidence_intervals(events: DataFrame, event: str = "purchase", gap_minutes: int = 30) -> DataFrame:
    """Monthly user retention and session conversion with the range that chance alone explains in 95 % of cases.

    ``retention`` is the share of a month's users who are active in the next one, without the last
    month. ``conversion`` is the share of the sessions starting in a month that hold ``event``; a user's
    sessions are drawn together. Equal data gives equal rows.
    """
    active = explode_history(period_history(events, "user_id", month_of("event_time")), "user_id", name="month")
    stays = F.coalesce(F.col("next_period") == F.add_months("month", 1), F.lit(False)).cast("long")
    retention = active.select(F.lit("retention").alias("metric"), "month", stays.alias("part"), F.lit(1).cast("long").alias("whole"))
    retention = retention.where(F.col("month") < active.agg(F.max("month")).scalar())

    has = F.max(F.coalesce(F.col("event_name") == event, F.lit(False))).cast("long")
    sessions = label_sessions(events, gap_minutes).groupBy("user_id", "session_number").agg(month_of(F.min("event_time")).alias("month"), has.alias("has"))
    by_user = sessions.groupBy("user_id", "month").agg(F.sum("has").alias("part"), F.count("*").alias("whole"))
    conversion = by_user.select(F.lit("conversion").alias("metric"), "month", "part", "whole")

    groups = retention.union(conversion).groupBy("metric", "month", "part", "whole").agg(F.count("*").alias("users"))
    return groups.groupBy("metric", "month").applyInPandas(_interval, "metric string, month date, users long, rate double, low double, high double")
