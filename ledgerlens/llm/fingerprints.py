"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: every symbol is
compared with its left neighbour, again and again, until few labels are left;
phrases begin at their local maxima. A cut depends on a few symbols around it
only, so equal passages are cut alike wherever they stand, except near their ends.
Phrases are named by hashing, the names are cut into phrases again, and so on. The
smallest names of all upper levels are the fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerlens.llm.text import BYTE_KEYS, byte_slices, mix, span_hashes

LEVELS = 5
#: Levels whose phrases are too short to tell texts apart; they count only in texts that have no higher ones.
SHORT_LEVELS = 2
#: Names in a fingerprint, each of 8 hexadecimal digits.
NAMES = 48


def _merge_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put one name in place of each run of equal ones, so that neighbours differ."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[first[:-1][first[:-1] < len(names)]] = True
    starts = np.flatnonzero(new)
    runs = np.diff(np.append(starts, len(names))).astype(np.uint64)
    merged = names[starts]
    long = runs > 1
    merged[long] = mix(merged[long] + runs[long])
    return merged, np.searchsorted(starts, first)


def _cuts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases begin."""
    labels = names
    begins = first[:-1][np.diff(first) > 0]
    for _ in range(4):  # from 64 bits to 128, 14, 8 and at last 6 labels
        differ = np.ones_like(labels)
        differ[1:] = labels[1:] ^ labels[:-1]
        differ[begins] = 1
        place = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = 2 * place + ((labels >> place) & np.uint64(1))
    high = np.zeros(len(labels), bool)
    high[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    high[begins] = True
    high[begins[begins + 1 < len(high)] + 1] &= np.isin(begins[begins + 1 < len(high)] + 1, begins)
    return np.flatnonzero(high)


def phrase_names(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the names of all phrases, and where those of each text begin."""
    names, first, out = BYTE_KEYS[data], offsets, []
    for _ in range(LEVELS):
        if len(names):
            names, first = _merge_runs(names, first)
            starts = _cuts(names, first)
            names = span_hashes(names, starts, np.append(starts[1:], len(names)))
            first = np.searchsorted(starts, first)
        out.append((names, first))
    return out


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text: its smallest distinct phrase names, sorted. An empty text has none."""
    out = []
    for _, data, offsets in byte_slices(texts):
        levels = phrase_names(data, offsets)
        for k in range(len(offsets) - 1):
            parts = [names[first[k] : first[k + 1]] for names, first in levels]
            upper = [p for p in parts[SHORT_LEVELS:] if len(p) > 1] or parts[:SHORT_LEVELS]
            out.append(np.unique((np.concatenate(upper) >> np.uint64(32)).astype(np.uint32))[:NAMES])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[: max(len(a), len(b))]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean())


def _hex(names: np.ndarray) -> str:
    return names.astype(">u4").tobytes().hex()


def _in_order(docs: DataFrame, partitions: int) -> DataFrame:
    """Deal ``id, text`` into ranges sorted by descending id, each with the first row of the next range at its end.

    That row has ``extra``; the last range gets the very first row. Only one id for each
    range passes the driver.
    """
    docs = docs.select(F.coalesce("id", F.lit(-(1 << 63))).alias("key"), "id", "text", F.xxhash64("text").alias("hash"))
    edges = docs.agg(F.percentile_approx("key", [k / partitions for k in range(1, partitions)] or [0.5], 10 * partitions)).first()[0]
    edges = np.unique(np.array(edges or [], np.int64))

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(-np.searchsorted(edges, key.to_numpy(), side="right"))

    docs = docs.withColumn("range", range_of("key"))
    heads = docs.groupBy("range").agg(F.max(F.struct("key", "hash")).alias("head")).orderBy("range").collect()
    moved = [(h["head"]["key"], h["head"]["hash"], heads[k - 1]["range"]) for k, h in enumerate(heads)]
    moved = docs.sparkSession.createDataFrame(moved, "key long, hash long, also int")
    rows = docs.join(F.broadcast(moved), ["key", "hash"], "left")
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("extra")), F.struct(F.col("also").alias("range"), F.lit(True).alias("extra")))
    rows = rows.select("key", "id", "text", "hash", F.inline(F.filter(places, lambda p: p["range"].isNotNull())))
    return rows.repartition(partitions, "range").sortWithinPartitions("range", "extra", F.desc("key"), F.desc("hash"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited one, whose second half is the beginning of the next document.

    The next document is the one with the next smaller id; after the last comes
    the first. Of ``n_chars`` code points the last half, rounded down, gives way to as
    many of the next text, or all it has. Returns ``id_col``, ``n_chars``,
    ``edited_sha256``, both fingerprints as hexadecimal text, and the likeness of the
    text's fingerprint to the edited text's (``near_edited``) and to the next
    document's (``near_next``). NULL texts count as empty, a NULL id comes last, and
    rows with equal ids follow each other by a hash of their texts.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType().add(id_col, LongType())
    for name, kind in (("n_chars", "long"), ("edited_sha256", "string"), ("fingerprint", "string"), ("edited_fingerprint", "string"), ("near_edited", "double"), ("near_next", "double")):
        schema = schema.add(name, kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before, with its fingerprint
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                prints = fingerprints(part.column("text"))
                now = list(zip(*(part.column(c).to_pylist() for c in ("id", "text", "range", "extra")), prints, strict=True))
                pairs = [(a, b) for a, b in zip([last, *now[:-1]], now, strict=True) if a and not a[3] and a[2] == b[2]]
                last = now[-1]
                edited = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in pairs]
                others = fingerprints(pa.array(edited, pa.large_string()))
                values = [
                    (a[0], len(a[1]), hashlib.sha256(text.encode()).hexdigest(), _hex(a[4]), _hex(e), likeness(a[4], e), likeness(a[4], b[4]))
                    for (a, b), text, e in zip(pairs, edited, others, strict=True)
                ]
                if values:
                    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
                    columns = [pa.array(c, t) for c, t in zip(zip(*values, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return _in_order(rows, partitions).select("id", "text", "range", "extra").mapInArrow(compare, schema)
