"""Token-id files with direct access: variable-length codes in levels, with bitmaps and rank directories.

Every id is split into chunks of 8 bits. The first level has the lowest chunk of
all ids, the next one those of ids that go on, and so on. A bitmap beside each
level tells which ids go on, and a directory of running bit counts finds an id's
place in the next level. So any id, or any run of ids, is read without decoding
what stands before it.

A token table is a Parquet folder that any Spark store can hold. Its files and rows follow
the order of document ids. Each row is a segment: the ids of some whole documents as one
code image, with the documents' ids and ends.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import spaced_spans, worker_encoder

MAGIC = b"DAC1"
#: Bytes of a bitmap between two entries of its rank directory.
RANK_STEP = 64


def pack_ids(ids: np.ndarray) -> bytes:
    """The code image of a vector of unsigned 32-bit ids."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> 8 > 0
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % RANK_STEP, np.uint8)])
        counts = np.bitwise_count(bits).reshape(-1, RANK_STEP).sum(axis=1, dtype=np.uint32)
        ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<u4")
        out.append(struct.pack("<III", len(rest), len(bits), len(ranks)) + ranks.tobytes() + bits.tobytes() + (rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return MAGIC + struct.pack("<I", len(out)) + b"".join(out)


class PackedIds:
    """Random access to a code image."""

    def __init__(self, image: bytes):
        if image[:4] != MAGIC:
            raise ValueError("not a token-id image")
        self.levels, at = [], 8
        for _ in range(struct.unpack_from("<I", image, 4)[0]):
            n, bits, ranks = struct.unpack_from("<III", image, at)
            at += 12
            parts = []
            for kind, size in (("<u4", ranks), ("u1", bits), ("u1", n)):
                parts.append(np.frombuffer(image, kind, size, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, i: int) -> int:
        """One id."""
        out = 0
        for k, (ranks, bits, chunks) in enumerate(self.levels):
            out |= int(chunks[i]) << 8 * k
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            i = self._rank(ranks, bits, i)
        return out

    @staticmethod
    def _rank(ranks: np.ndarray, bits: np.ndarray, i: int) -> int:
        """How many of the first ``i`` bits are set."""
        byte, bit = divmod(i, 8)
        block = byte // RANK_STEP
        last = int(bits[byte]) & ((1 << bit) - 1) if bit else 0
        return int(ranks[block]) + int(np.bitwise_count(bits[block * RANK_STEP : byte]).sum()) + last.bit_count()

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        out = np.zeros(end - start, np.uint32)
        at = np.arange(end - start)
        for k, (ranks, bits, chunks) in enumerate(self.levels):
            if not len(at):
                break
            out[at] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * k)
            first = start // 8
            more = np.unpackbits(bits[first : -(-end // 8)], bitorder="little")[start - 8 * first : end - 8 * first].astype(bool)
            at, start = at[more], self._rank(ranks, bits, start)
            end = start + len(at)
        return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` and write a token table to the new folder ``path``, in order of ``id_col``.

    ``tokenizer`` is the text of a tokenizer file of the byte-level kind. A NULL or empty text has the
    end id alone. A NULL ``id_col`` comes first; rows with equal ids come in order of a hash of their texts.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encoder = TaskContext.get().partitionId(), 0, worker_encoder(tokenizer, spaced_spans)
        for batch in batches:
            for first, ids, ends in encoder.encode(batch.column("text")):
                documents = len(ends) - 1
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends[1:] + np.arange(1, documents + 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part], pa.int32()),
                        "before": pa.array([before], pa.int64()),
                        "n_tokens": pa.array([len(ids)], pa.int64()),
                        "doc_ids": pa.array([batch.column("id")[first : first + documents].to_pylist()], pa.list_(pa.int64())),
                        "doc_ends": pa.array([ends], pa.list_(pa.int64())),
                        "image": pa.array([pack_ids(ids)], pa.binary()),
                    }
                )
                before += len(ids)

    order = [F.col("id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "part int, before long, n_tokens long, doc_ids array<long>, doc_ends array<long>, image binary"
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    table = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    parts = F.broadcast(parts)  # one short row for each file
    segments = table.join(parts, "part").select((F.col("before") + F.col("offset")).alias("start"), "doc_ids", "doc_ends", "image")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, ids, ends, image = (c[k].as_py() for c in batch.columns)
                packed, starts = PackedIds(image), [0, *ends[:-1]]
                crc = [zlib.crc32(packed.read(a, b).astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(ids, pa.int64()),
                        "start": pa.array([start + a for a in starts], pa.int64()),
                        "n_tokens": pa.array([b - a for a, b in zip(starts, ends, strict=True)], pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    return segments.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
