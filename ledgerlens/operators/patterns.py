"""Ordered-row patterns: latest rows, streaks, running totals, rolling means, top-n, pairs, medians.

Windows here are partitioned by a key and ordered by date over rows that
were first reduced to one per (key, day), so a partition holds at most one
row per calendar day.  Top-n filters on a rank are planned as partial group
limits before the shuffle.  Orderings over whole tables or over groups that
may hold a large share of the rows use ``ordered_index`` instead of a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.change import previous_value
from ledgerlens.functions.dates import month_of
from ledgerlens.functions.numeric import ratio, round_ratio_decimal
from ledgerlens.functions.ordering import ordered_index
from ledgerlens.functions.runs import label_runs

_MONEY = "decimal(38,2)"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one map-side-combined aggregate."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in order + rest]))
    return df.groupBy(*keys).agg(latest.alias("_row")).select(
        *keys, *[F.col("_row")[c].alias(c) for c in order + rest]
    ).select(*df.columns)


def latest_with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """Per key, ``value`` of the latest row (``latest``) and of the row before it (``previous``).

    The ``row_number <= 2`` filter is planned as a partial group limit, so
    each map task forwards at most two rows per key.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return top.groupBy(*keys).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(value))).alias("latest"),
        F.max(F.when(F.col("_rn") == 2, F.col(value))).alias("previous"),
    )


def streaks(days: DataFrame, keys: Sequence[str], date: str, min_days: int = 2) -> DataFrame:
    """Maximal runs of consecutive dates per key, of at least ``min_days`` days.

    ``days`` holds the qualifying (key, date) rows; duplicates are removed.
    Runs are labelled in month-sized chunks (``label_runs``).
    """
    keys = list(keys)
    distinct = days.select(*keys, date).distinct().withColumn("_pos", F.unix_date(date).cast("long"))
    runs = label_runs(distinct, keys, "_pos", 1, 32, "_run")
    return (
        runs.groupBy(*keys, "_run")
        .agg(F.min(date).alias("start_date"), F.max(date).alias("end_date"), F.count("*").alias("days"))
        .where(F.col("days") >= min_days)
        .select(*keys, "start_date", "end_date", "days")
    )


def ytd_and_growth(monthly: DataFrame, keys: Sequence[str], previous: str = "row") -> DataFrame:
    """Running total resetting each January, and growth over the previous row (or calendar month).

    ``monthly`` has ``keys``, ``month`` and ``monthly``.  Growth does not reset
    in January.
    """
    keys = list(keys)
    ytd = Window.partitionBy(*keys, F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    prev = previous_value(keys, "month", "monthly", previous=previous)
    return monthly.select(
        "month",
        *keys,
        F.col("monthly").cast(_MONEY).alias("monthly"),
        F.sum("monthly").over(ytd).cast(_MONEY).alias("ytd_running"),
        ratio(F.col("monthly") - prev, prev).alias("mom"),
    )


def rolling_avg(
    daily: DataFrame, keys: Sequence[str], date: str, value: str, size: int = 7, frame: str = "rows"
) -> DataFrame:
    """Trailing mean per key over ``size`` rows (``frame='rows'``) or calendar days (``'days'``), 2 dp.

    ``daily`` holds one row per (key, date).  Partial windows at the start
    average fewer values.
    """
    keys = list(keys)
    if frame == "rows":
        w = Window.partitionBy(*keys).orderBy(date).rowsBetween(-(size - 1), 0)
    elif frame == "days":
        w = Window.partitionBy(*keys).orderBy(F.unix_date(date)).rangeBetween(-(size - 1), 0)
    else:
        raise ValueError("frame must be 'rows' or 'days'")
    # Sum as decimal(38,6) so that measures with up to six decimals round
    # exactly: mean = (sum * 10**6) / (count * 10**6).
    scale = 10**6
    total = F.sum(F.col(value).cast("decimal(38,6)")).over(w) * F.lit(scale)
    count = F.count(value).over(w) * F.lit(scale)
    return daily.select(*keys, date, round_ratio_decimal(total, count, 2, precision=16).alias("rolling_avg"))


_RANKS = {"dense_rank": F.dense_rank, "rank": F.rank, "row_number": F.row_number}


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    item: str,
    value: str,
    n: int = 3,
    ties: str = "dense_rank",
    only_nth: bool = False,
) -> DataFrame:
    """Items whose rank by ``value`` (descending) within ``groups`` is at most ``n`` (or exactly ``n``).

    ``ties`` is ``'dense_rank'`` (ties share a rank, no gaps), ``'rank'`` (ties
    skip ranks) or ``'row_number'`` (ties broken by ``item``).
    """
    groups = list(groups)
    order = [F.col(value).desc_nulls_last()]
    if ties == "row_number":
        order.append(F.col(item))
    rank = _RANKS[ties]().over(Window.partitionBy(*groups).orderBy(*order))
    keep = (F.col("_rank") == n) if only_nth else (F.col("_rank") <= n)
    return df.withColumn("_rank", rank).where(keep).select(*groups, item, value)


def swap_pairs(df: DataFrame, id_col: str, name: str, by: str = "position") -> DataFrame:
    """Swap ``name`` between rows 1 and 2, 3 and 4, ... in ``id_col`` order; an odd last row keeps its own.

    ``by='position'`` pairs by position in id order (positions come from a
    range-partitioned sort, not a single-partition window); ``by='id'`` pairs
    each odd id with the next id and each even id with the previous one,
    keeping its own when that id is absent.
    """
    if by == "position":
        keyed = ordered_index(df.select(id_col, name), [], [F.col(id_col)], "_k")
    elif by == "id":
        keyed = df.select(id_col, name).withColumn("_k", F.col(id_col))
    else:
        raise ValueError("by must be 'position' or 'id'")
    partner = F.when(F.col("_k") % 2 == 1, F.col("_k") + 1).otherwise(F.col("_k") - 1)
    mine = keyed.select(F.col(id_col).alias("original_id"), F.col(name).alias("original_name"), "_k").withColumn(
        "_pk", partner
    )
    theirs = keyed.select(F.col("_k").alias("_pk"), F.col(id_col).alias("_sid"), F.col(name).alias("_sname"))
    joined = mine.join(theirs, "_pk", "left")
    found = F.col("_sid").isNotNull()
    return joined.select(
        "original_id",
        F.when(found, F.col("_sid")).otherwise(F.col("original_id")).alias("swapped_id"),
        "original_name",
        F.when(found, F.col("_sname")).otherwise(F.col("original_name")).alias("swapped_name"),
    )


def median_rows(df: DataFrame, groups: Sequence[str], value: str, id_col: str) -> DataFrame:
    """The one or two rows at the median position of each group, ties broken by ``id_col``.

    Positions come from ``ordered_index``, so a group holding a large share
    of the rows is still spread over many tasks.
    """
    groups = list(groups)
    positioned = ordered_index(df, groups, [F.col(value), F.col(id_col)], "_pos")
    sizes = df.groupBy(*[F.col(g).alias(f"_s{i}") for i, g in enumerate(groups)]).agg(F.count("*").alias("_n"))
    cond = [F.col(g).eqNullSafe(F.col(f"_s{i}")) for i, g in enumerate(groups)]
    joined = positioned.join(sizes, cond)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor((F.col("_n") + 2) / 2)
    return joined.where(F.col("_pos").between(lo, hi)).select(*df.columns)


def monthly_totals(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """Sum of ``value`` per keys and month of ``date``, as ``monthly``."""
    return df.groupBy(*keys, month_of(date).alias("month")).agg(F.sum(value).alias("monthly"))
