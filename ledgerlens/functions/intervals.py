"""Validity intervals expanded to the months they overlap.

An interval join (``start <= month_end and (end is null or end >= month_start)``)
has no equality key, so Spark would plan a nested-loop join.  Expanding each
interval, clipped to the reporting range, into the months it covers turns every
such join into a grouped aggregate or an equi-join on ``month``.  The expansion
is at most (months in range) rows per interval.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str | Column


def _date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def expand_months(
    df: DataFrame,
    start: str,
    end: str,
    lo: DateLike | None = None,
    hi: DateLike | None = None,
    name: str = "month",
) -> DataFrame:
    """One row per (interval, month it overlaps), with the month in column ``name``.

    A NULL ``end`` is open and runs to ``hi``; ``end`` is an inclusive last day.
    Months are clipped to ``[lo, hi]`` when given; intervals that end before
    they start, or fall outside the range, produce no rows.  ``hi`` is required
    when ``end`` may be NULL.
    """
    first = F.trunc(F.col(start), "month")
    last = F.trunc(F.col(end), "month")
    if hi is not None:
        hi_m = F.trunc(_date(hi), "month")
        last = F.when(last.isNull() | (last > hi_m), hi_m).otherwise(last)
    if lo is not None:
        lo_m = F.trunc(_date(lo), "month")
        first = F.when(first < lo_m, lo_m).otherwise(first)
    valid = F.col(end).isNull() | (F.col(end) >= F.col(start))
    return df.where(valid & (first <= last)).withColumn(
        name, F.explode(F.sequence(first, last, F.expr("interval 1 month")))
    )
