"""Exact nearest neighbours by cosine: a block matrix join with int8 products and error bounds."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.scratch import stage

#: Bytes of double-precision vectors in one block, and candidate blocks that meet a query block in one group.
BLOCK_BYTES = 1 << 21
BLOCKS_PER_GROUP = 4

_BLOCK = "block long, dims int, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score double"


def _usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors that take part, for each length of vector in the batch."""
    vectors, ids = batch.column("vector"), batch.column("id")
    keep = np.array([i.is_valid and v.is_valid and len(v) > 0 for i, v in zip(ids, vectors, strict=True)], dtype=bool)
    vectors, ids = vectors.filter(pa.array(keep)), ids.filter(pa.array(keep)).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    lengths = np.diff(np.asarray(vectors.offsets))
    starts = np.cumsum(lengths) - lengths
    for dims in np.unique(lengths):
        own = np.flatnonzero(lengths == dims)
        rows = values[starts[own][:, None] + np.arange(dims)]
        good = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
        yield ids[own][good], rows[good]


def _pack(df: DataFrame, whole_task: bool) -> DataFrame:
    """Blocks of packed vectors; with ``whole_task`` a block number is the task's number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = TaskContext.get().partitionId(), 0
        held: dict[int, list] = {}

        def block(dims: int) -> pa.RecordBatch:
            nonlocal n
            ids, rows = (np.concatenate(x) for x in zip(*held.pop(dims), strict=True))
            n += 1
            number = part if whole_task else (part << 33) + n
            return pa.RecordBatch.from_pydict(
                {"block": [number], "dims": pa.array([dims], pa.int32()), "ids": [ids.astype(np.int64).tobytes()], "vectors": [rows.tobytes()]}
            )

        for batch in batches:
            for ids, rows in _usable(batch):
                most = max(1, BLOCK_BYTES // (8 * rows.shape[1]))
                for k in range(0, len(ids), most):
                    held.setdefault(rows.shape[1], []).append((ids[k : k + most], rows[k : k + most]))
                    if sum(len(x) for x, _ in held[rows.shape[1]]) >= most:
                        yield block(rows.shape[1])
        for dims in list(held):
            yield block(dims)

    return df.mapInArrow(pack, _BLOCK)


def _read(ids: bytes, vectors: bytes, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and their lengths, after an exact scaling by powers of two that rules out overflow."""
    rows = np.frombuffer(vectors).reshape(-1, dims)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
    return np.frombuffer(ids, dtype=np.int64), rows, np.sqrt((rows * rows).sum(axis=1))


def _quantised(rows: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, their scales, and the sums of absolute values before and after coding."""
    unit = rows / norms[:, None]
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.abs(unit).sum(axis=1), np.abs(codes.astype(np.int32)).sum(axis=1) * scale


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 codes: single precision holds sums over 1024 dimensions without loss."""
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], 1024):
        total += a[:, k : k + 1024].astype(np.float32) @ b[:, k : k + 1024].astype(np.float32).T
    return total


def _search(k: int, queries: list[tuple], blocks: Iterator[tuple]) -> dict[int, list]:
    """The ``k`` best (score, -id) for every query id, kept in heaps while candidate blocks pass by."""
    best: dict[int, dict[int, float]] = {}
    queries = [(*_read(*x), x[2]) for x in queries]
    coded = [_quantised(rows, norms) for _, rows, norms, _ in queries]
    for block in blocks:
        ids, rows, norms = _read(*block)
        codes, scale, size, size_coded = _quantised(rows, norms)
        for (q_ids, q_rows, q_norms, dims), (q_codes, q_scale, q_size, _) in zip(queries, coded, strict=True):
            if dims != block[2]:
                continue
            near = _products(q_codes, codes) * q_scale[:, None] * scale
            error = 0.5 * (scale * q_size[:, None] + q_scale[:, None] * size_coded) + 1e-9
            at_least = np.where(q_ids[:, None] == ids, -np.inf, near - error)
            floor = np.partition(at_least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q_ids), -np.inf)
            for i, q in enumerate(q_ids.tolist()):
                heap = best.setdefault(q, [])
                least = max(floor[i], heap[0][0] - 1e-9) if len(heap) == k else floor[i]
                hits = np.flatnonzero((near[i] + error[i] >= least) & (ids != q))
                scores = (rows[hits] * q_rows[i]).sum(axis=1) / (norms[hits] * q_norms[i])
                for found in zip(scores.tolist(), (-ids[hits]).tolist(), strict=True):
                    if len(heap) < k:
                        heapq.heappush(heap, found)
                    elif found > heap[0]:
                        heapq.heapreplace(heap, found)
    return best


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every query the ``k`` rows of ``vectors`` with the largest cosine, in double precision.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id. Rows that share the query's id are no candidates for it.
    Vectors that are NULL, empty, all zero, or hold a NULL or a non-finite value take
    no part; vectors only meet others of their own length. Exact repeats of a
    row count once. Fewer candidates than ``k`` are all returned.

    Both sides are packed into blocks of bounded size, and each block of queries meets
    each block of candidates once. The product of int8 codes bounds every cosine
    from both sides; only pairs that may still be among the best are computed
    again from the original vectors.
    """
    ask = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).distinct()
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).distinct()
    parts = max(1, -(-ask.count() // 1024))
    asked = stage(_pack(ask.repartition(parts), whole_task=True), "query-blocks")
    stored = stage(_pack(rows, whole_task=False), "vector-blocks")
    groups = max(1, -(-stored.count() // BLOCKS_PER_GROUP))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        blocks = lambda t: ((x["ids"].as_py(), x["vectors"].as_py(), x["dims"].as_py()) for b in t.to_batches() for x in b.to_struct_array())
        out = [(q, -i, s) for q, heap in _search(k, list(blocks(left)), blocks(right)).items() for s, i in heap]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    left = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("q", F.col("block").cast("int"))
    right = stored.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))
    right = right.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = left.groupBy("q", "group").cogroup(right.groupBy("q", "group")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
