"""Running sums in a total order of the whole table, without a single-task window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ledgerlens.sources.scratch import stage


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """Add ``before_<value>`` for each long column in ``values``: its sum over all earlier rows.

    Rows are range-partitioned and sorted by ``order``; each task sums its own
    rows, and the tasks' totals (one row each) are summed once more. NULL counts
    as 0. Rows that tie in ``order`` come in any sequence.
    """
    schema = StructType(list(df.schema.fields)).add("_part", IntegerType())
    for v in values:
        schema = schema.add(f"_in_{v}", LongType())

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, so_far = TaskContext.get().partitionId(), dict.fromkeys(values, 0)
        for batch in batches:
            extra = [pa.array([part] * batch.num_rows, pa.int32())]
            for v in values:
                own = batch.column(v).fill_null(0).cast(pa.int64())
                extra.append(pc.add(pc.subtract(pc.cumulative_sum(own), own), so_far[v]))
                so_far[v] += pc.sum(own).as_py() or 0
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=schema.names)

    rows = stage(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(within, schema), "running")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    parts = parts.select("_part", *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_start_{v}") for v in values])
    return rows.join(parts, "_part").select(
        *[F.col(f"`{c}`") for c in df.columns], *[(F.col(f"_in_{v}") + F.col(f"_start_{v}")).alias(f"before_{v}") for v in values]
    )
