"""Calendar spines: one row per period between two bounds.

Spines are generated with ``explode(sequence(...))``; their length is bounded
by the calendar (a day spine over ten years is 3,653 rows), never by the data,
so a spine may be broadcast and a window over it may run unpartitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = dt.date | str | Column


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_spine(spark: SparkSession, start: DateLike, end: DateLike, name: str = "month") -> DataFrame:
    """First days of every month from the month of ``start`` to the month of ``end``."""
    lo = F.trunc(_date(start), "month")
    hi = F.trunc(_date(end), "month")
    return spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias(name))


def day_spine(spark: SparkSession, start: DateLike, end: DateLike, name: str = "day") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(_date(start), _date(end), F.expr("interval 1 day"))).alias(name)
    )
