"""Standard cleaning of the raw tables, as every report applies it.

The extracts repeat rows: a repeated key is a copy of the same row, so a
key-based ``dropDuplicates`` is exact and shuffles on one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def subscriptions(subs: DataFrame) -> DataFrame:
    """Each subscription once, without intervals that end before they start."""
    return subs.dropDuplicates(["subscription_id"]).where(
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    )


def priced_subscriptions(subs: DataFrame) -> DataFrame:
    """As :func:`subscriptions`, also without rows whose price is unknown."""
    return subscriptions(subs).where(F.col("monthly_price").isNotNull())


def open_subscriptions(subs: DataFrame) -> DataFrame:
    """Each subscription once, only those with no end date."""
    return subs.where(F.col("end_date").isNull()).dropDuplicates(["subscription_id"])


def earliest_copies(df: DataFrame, key: str, arrival: str, columns: list[str]) -> DataFrame:
    """Each ``key`` once, as its earliest-arriving copy, keeping ``columns``.

    Re-delivered rows share a key but may differ in other columns, so the
    choice must not depend on which copy a task sees first.  ``min`` of a
    struct led by the arrival time picks it deterministically and combines on
    the map side; only ``columns`` are carried through the shuffle.
    """
    rest = [c for c in columns if c not in (key, arrival)]
    first = F.min(F.struct(arrival, *rest)).alias("_c")
    return df.groupBy(key).agg(first).select(key, *[F.col("_c")[c].alias(c) for c in [arrival, *rest]]).select(
        *[c for c in columns]
    )


def earliest_user_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """Events of identified users, each event_id once as its earliest-arriving copy."""
    return earliest_copies(user_events(events), "event_id", "ingested_at", columns)


def user_events(events: DataFrame) -> DataFrame:
    """Events of identified users; repeats are harmless for distinct-user counts."""
    return events.where(F.col("user_id").isNotNull())


def purchases(p: DataFrame) -> DataFrame:
    """Each purchase once."""
    return p.dropDuplicates(["purchase_id"])


def payments(p: DataFrame) -> DataFrame:
    """Each transaction once."""
    return p.dropDuplicates(["txn_id"])


def fx_rates(fx: DataFrame) -> DataFrame:
    """One rate per (day, currency)."""
    return fx.dropDuplicates(["rate_date", "currency"])


def stock_levels(s: DataFrame) -> DataFrame:
    """Each snapshot (sku, recorded_at) once."""
    return s.dropDuplicates(["sku", "recorded_at"])
