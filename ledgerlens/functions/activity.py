"""Per-entity activity histories at a calendar grain.

``period_history`` reduces an event table to one row per entity holding the
sorted distinct periods (months, weeks or days) in which it was active.  The
array is bounded by the calendar (24 months for two years of data), not by
the entity's event count, and ``collect_set`` is combined on the map side, so
a bot sending a tenth of all events is reduced to a few dozen values before
the shuffle.  Lifecycle, churn and retention measures then come from array
neighbours without a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_history(df: DataFrame, entity: str, period: Column, name: str = "periods") -> DataFrame:
    """One row per non-null ``entity`` with ``name``: its sorted distinct periods."""
    return (
        df.where(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.array_sort(F.collect_set(period)).alias(name))
    )


def explode_history(history: DataFrame, entity: str, periods: str = "periods", name: str = "period") -> DataFrame:
    """One row per (entity, active period) with ``prev_period`` and ``next_period`` (NULL at the ends)."""
    return history.select(
        entity, periods, F.posexplode(periods).alias("_i", name)
    ).select(
        entity,
        name,
        F.get(F.col(periods), F.col("_i") - 1).alias("prev_period"),
        F.get(F.col(periods), F.col("_i") + 1).alias("next_period"),
        F.get(F.col(periods), F.lit(0)).alias("first_period"),
    )
