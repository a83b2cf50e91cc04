"""Runs (sessions, islands) over an ordered numeric position, split for skew.

A run starts at an entity's first row and at every row whose position is more
than ``max_gap`` after the previous row's; tied positions share a run.  A
plain ``lag`` over ``partitionBy(entity)`` would put a very active entity (a
bot sending a tenth of all events) into a single task.  Instead the position
axis is cut into fixed chunks:

1. inside each (entity, chunk) a window finds local run starts;
2. a per-(entity, chunk) summary -- first and last position and the number
   of local starts -- is small (one row per non-empty chunk, bounded by the
   length of the calendar, not by the number of rows);
3. a window over that summary decides whether a chunk's first row continues
   the previous chunk's last run and turns local numbers into global ones;
4. the summary is joined back on (entity, chunk).

Every task therefore sees at most one chunk of one entity.  The summary and
the labelled rows are two reads of the same input; adaptive execution reuses
a shuffle stage they share, and callers pass only the columns they need, so
the second read is narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    max_gap: int,
    chunk_size: int,
    out: str = "run_number",
    prepartitioned: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based run number of each row within its ``keys``.

    ``position`` is a non-null long (microseconds, day numbers, ...).  A gap of
    exactly ``max_gap`` stays in the run.  ``chunk_size`` is in the units of
    ``position``; a chunk of about one hour of events (or a month of days)
    keeps tasks small.  Pass ``prepartitioned=True`` when ``df`` already has a
    ``_chunk`` column and is hash-partitioned by ``keys`` and ``_chunk``.
    """
    keys = list(keys)
    pos = F.col(position)
    if not prepartitioned:
        df = df.withColumn("_chunk", F.floor(pos / F.lit(chunk_size)).cast("long"))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(position)
    prev = F.lag(pos).over(in_chunk)
    labelled = df.withColumn("_start", (prev.isNull() | (pos - prev > F.lit(max_gap))).cast("long")).withColumn(
        "_local", F.sum("_start").over(in_chunk.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    )
    chunks = labelled.groupBy(*keys, "_chunk").agg(
        F.min(position).alias("_first"), F.max(position).alias("_last"), F.sum("_start").alias("_n")
    )
    by_entity = Window.partitionBy(*keys).orderBy("_chunk")
    prev_last = F.lag("_last").over(by_entity)
    chunks = chunks.withColumn(
        "_cont", (prev_last.isNotNull() & (F.col("_first") - prev_last <= F.lit(max_gap))).cast("long")
    ).withColumn("_new", F.col("_n") - F.col("_cont"))
    chunks = chunks.withColumn(
        "_base",
        F.coalesce(F.sum("_new").over(by_entity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*keys, "_chunk", "_base", "_cont")
    return (
        labelled.join(chunks, [*keys, "_chunk"])
        .withColumn(out, (F.col("_base") + F.col("_local") - F.col("_cont")).cast("long"))
        .drop("_chunk", "_start", "_local", "_base", "_cont")
    )
