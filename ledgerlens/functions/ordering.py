"""Positions in a total order without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task, and
``partitionBy(group)`` does the same for a group holding a large share of the
rows.  ``ordered_index`` instead range-partitions the rows on the full sort
key (Spark samples the key to choose balanced boundaries), sorts inside each
partition, and tags rows with ``monotonically_increasing_id``, whose high bits
are the partition and low bits the offset inside it.  Counting rows per
(group, partition) gives a summary of at most (groups + partitions) rows;
running sums over it give each group's offset in each partition.

The tagged rows are checkpointed to the session's checkpoint directory, so
the nondeterministic tag is computed exactly once and lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.scratch import checkpointed

_LOW_BITS = (1 << 33) - 1


def ordered_index(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``groups`` by ``order``.

    ``order`` should make the order total (end with a unique column) when
    positions must be deterministic.  Needs a checkpoint directory on the
    session's SparkContext.
    """
    groups = list(groups)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_key = [F.col(g).asc_nulls_first() for g in groups] + order_cols
    tagged = (
        df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_tag", F.monotonically_increasing_id())
        .transform(checkpointed)
        .withColumn("_part", F.shiftright("_tag", 33))
        .withColumn("_offset", F.col("_tag").bitwiseAND(F.lit(_LOW_BITS)))
    )
    counts = tagged.groupBy(*groups, "_part").agg(F.count("*").alias("_n"), F.min("_offset").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    keys = [f"_g{i}" for i in range(len(groups))]
    counts = counts.select(
        *[F.col(g).alias(k) for g, k in zip(groups, keys)], F.col("_part").alias("_p"), "_first", "_before"
    )
    # Group keys may be NULL (a NULL country is a group of its own), so the
    # join back is null-safe.
    cond = [F.col("_part") == F.col("_p")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, keys)]
    return (
        tagged.join(counts, cond, "inner")
        .withColumn(out, (F.col("_before") + F.col("_offset") - F.col("_first") + 1).cast("long"))
        .drop("_tag", "_part", "_p", "_offset", "_first", "_before", *keys)
    )
