"""Count vectors of a fixed size, summed over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import returning_memory

#: Counters in one shuffled piece, and the most rows that one task adds up for a piece.
PIECE = 1 << 16
FAN_IN = 256

_SCHEMA = "piece int, part int, counts binary"


def _row(piece: int, part: int, counts: np.ndarray) -> dict:
    return {"piece": piece, "part": part, "counts": pa.compress(counts.tobytes(), codec="zstd", asbytes=True)}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        rows, schema=pa.schema([("piece", pa.int32()), ("part", pa.int32()), ("counts", pa.binary())])
    )


def _counts(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), dtype=np.int64)


def tally(df: DataFrame, fold: Callable[[np.ndarray, pa.RecordBatch], None], size: int) -> np.ndarray:
    """Let ``fold`` add every Arrow batch of ``df`` to a vector of ``size`` counters; return the sum over all tasks.

    Each task keeps one vector and sends it in compressed pieces, so what is
    shuffled grows with the number of tasks while the result has a fixed size.
    Pieces are summed in a tree of bounded fan-in. An empty table gives zeros.
    """
    piece = min(PIECE, size)
    whole = -(-size // piece) * piece

    def each_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(whole, dtype=np.int64)
        for batch in batches:
            fold(total[:size], batch)
        for k in range(0, size, piece):
            if total[k : k + piece].any():
                yield _batch([_row(k // piece, TaskContext.get().partitionId(), total[k : k + piece])])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(piece, dtype=np.int64)
        for data in table.column("counts"):
            total += _counts(data.as_py(), piece)
        return pa.Table.from_batches([_batch([_row(table["piece"][0].as_py(), table["part"][0].as_py(), total)])])

    tasks = df.rdd.getNumPartitions()
    parts = df.mapInArrow(returning_memory(each_task), _SCHEMA)
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        parts = parts.withColumn("part", F.pmod("part", F.lit(tasks))).groupBy("piece", "part").applyInArrow(add, _SCHEMA)
    out = np.zeros(whole, dtype=np.int64)
    for row in parts.toArrow().to_pylist():
        out[row["piece"] * piece : (row["piece"] + 1) * piece] += _counts(row["counts"], piece)
    return out[:size]
