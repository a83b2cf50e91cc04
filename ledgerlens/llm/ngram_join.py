"""Near-duplicate documents: an exact Jaccard join on word shingles with vertical partitioning.

1. Shingles are ordered by how common they are, then by hash. The counts come
   from a fixed-size table of counters over all documents, so any two tasks
   order alike; shared counters only make the order a little less sharp.
2. Two sets with enough in common share one of the rarest shingles of each.
   Only documents that meet there are compared, and only if their sizes, the
   shingle's positions and a bitmap of odd and even counts still allow the
   similarity.
3. Each comparison is cut vertically: fixed pivots cut the hash order of
   shingles into fragments, fragments are intersected apart and their
   overlaps summed per pair. No task needs a whole long document.

Large groups of copies don't turn into all pairs. Documents with equal sets are
one node. In every group that shares a rare shingle, the others are first
compared with the most central one only; then whatever is still apart is
compared with all members outside its own component. No link between
components can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tally import tally
from ledgerlens.llm.text import byte_slices, mix, shingle_sets
from ledgerlens.sources.scratch import stage

COUNTERS = 1 << 22
FRAGMENTS = 8
#: Bits that tell, for as many classes of shingles, whether a set has an odd number of them.
PARITY_BITS = 512


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    for _, data, offsets in byte_slices(batch.column("text")):
        yield from shingle_sets(data, offsets, words)


def _keys(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    return tuple(int(mix(grams ^ np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2))


def _parity(grams: np.ndarray) -> np.ndarray:
    odd = np.bincount((mix(grams) >> np.uint64(55)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _allows(percent: int, a: str, b: str) -> Column:
    """Whether sizes and positions of a shared shingle leave room for the similarity."""
    need = F.ceil(percent * (F.col(f"{a}.n") + F.col(f"{b}.n")) / F.lit(100 + percent))
    return F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at")) >= need


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose Jaccard similarity is ``percent`` or more."""

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61)).astype(np.uint64)
        for batch in batches:
            rows = []
            for grams in _sets(batch, words):
                k1, k2 = _keys(grams)
                rows += [
                    {"k1": k1, "k2": k2, "fragment": k, "grams": part.view(np.int64)}
                    for k, part in enumerate(np.split(grams, np.searchsorted(grams, cuts)))
                    if len(part)
                ]
            yield pa.RecordBatch.from_pylist(
                rows,
                schema=pa.schema(
                    [("k1", pa.int64()), ("k2", pa.int64()), ("fragment", pa.int32()), ("grams", pa.list_(pa.int64()))]
                ),
            )

    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stage(nodes.join(ends, "node", "left_semi").select("node", "id", "n", "k1", "k2"), "compared")
    texts = docs.join(wanted.select(F.col("id").alias("wanted")).distinct(), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    cut = texts.select("text").mapInArrow(fragments, "k1 long, k2 long, fragment int, grams array<long>")
    # One shuffle by set serves both the removal of repeated rows and the join.
    cut = cut.repartition("k1", "k2").dropDuplicates(["k1", "k2", "fragment"]).join(wanted, ["k1", "k2"])
    cut = cut.select("node", "n", "fragment", "grams")
    cut = stage(cut, "fragments")
    x = cut.select(F.col("node").alias("a"), "fragment", F.col("n").alias("n_a"), F.col("grams").alias("of_a"))
    y = cut.select(F.col("node").alias("b"), "fragment", F.col("n").alias("n_b"), F.col("grams").alias("of_b"))
    partial = pairs.select("a", "b").join(x, "a").join(y, ["b", "fragment"])
    partial = partial.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("both"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("both").alias("both"))
    return total.where(F.expr(f"100 * both >= {percent} * (n_a + n_b - both)")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``id_col``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach, once for each input row. A text with fewer than ``words`` words is one shingle;
    an empty, blank or NULL text has none and links with nothing. Rows with the
    same id and different texts count as documents of their own that share the
    id. A NULL id never names a component if any other id is in it.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, data, offsets in byte_slices(batch.column("text")):
            grams = np.concatenate(shingle_sets(data, offsets, words))
            slots, counts = np.unique(grams & np.uint64(COUNTERS - 1), return_counts=True)
            total[slots.astype(np.int64)] += counts

    common = np.minimum(tally(docs.select("text"), count, COUNTERS), (1 << 31) - 1).astype(np.uint32)
    common = docs.sparkSession.sparkContext.broadcast(common)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            n, k1, k2, rare, parity = [], [], [], [], []
            for grams in _sets(batch, words):
                keys = _keys(grams)
                n.append(len(grams))
                k1.append(keys[0])
                k2.append(keys[1])
                order = np.lexsort((grams, common.value[(grams & np.uint64(COUNTERS - 1)).astype(np.int64)]))
                parity.append(_parity(grams))
                rare.append(grams[order[: len(grams) + 1 + (-percent * len(grams)) // 100]].view(np.int64))
            rows = pa.array(np.arange(row, row + len(n)), pa.int64())
            row += len(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), rows, pa.array(n, pa.int32()), pa.array(k1, pa.int64()), pa.array(k2, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in (rare, parity))],
                names=["id", "node", "n", "k1", "k2", "rare", "parity"],
            )

    sets = stage(docs.mapInArrow(summarise, f"id {id_type}, node long, n int, k1 long, k2 long, rare array<long>, parity array<long>"), "shingles")
    # One node for each distinct set.
    first = stage(sets.where("n > 0").groupBy("k1", "k2").agg(F.min("node").alias("node")), "distinct-sets")
    nodes = sets.join(first.select("node"), "node", "left_semi")

    tokens = nodes.select("node", "n", F.posexplode("rare").alias("at", "token"))
    shared = stage(tokens.groupBy("token").count().where("count > 1").select("token"), "shared-shingles")
    tokens = stage(tokens.join(shared, "token", "left_semi"), "meetings")
    centre = stage(tokens.groupBy("token").agg(F.min(F.struct("at", "n", "node")).alias("y")), "centres")

    def candidates(x: DataFrame, y: DataFrame, apart: str) -> DataFrame:
        met = x.join(y, "token").where(F.expr(apart) & _allows(percent, "x", "y"))
        pairs = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        # Every class in which just one of two sets has an odd number holds a shingle that the other set lacks.
        a, b = (nodes.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("parity").alias(f"p_{k}")) for k in "ab")
        lacking = "aggregate(zip_with(p_a, p_b, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)"
        allowed = f"n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent})"
        return pairs.join(a, "a").join(b, "b").where(f"{lacking} <= {allowed}").select("a", "b")

    each = tokens.select("token", F.struct("at", "n", "node").alias("x"))
    tried = stage(candidates(each, centre, "x.node != y.node"), "pairs")
    links = stage(_similar(tried, nodes, docs, words, percent), "similar")

    # What the centres have not brought together is compared with everything outside its component.
    found = connected_components(links)
    placed = tokens.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = stage(placed.select("token", F.struct("at", "n", "node", "component").alias("y")), "placed")
    main = stage(placed.groupBy("token").agg(F.min("y").alias("main")).select("token", "main.component"), "main-components")
    stray = placed.join(main, "token").where("y.component != component").select("token", F.col("y").alias("x"))
    rest = candidates(stray, placed, "x.component != y.component").join(tried, ["a", "b"], "left_anti")
    links = links.union(_similar(stage(rest, "pairs"), nodes, docs, words, percent))

    found = connected_components(links)
    named = first.join(found, "node", "left").select("k1", "k2", F.coalesce("component", "node").alias("component"))
    named = stage(named, "components")
    rows = stage(sets.select("id", "node", "n", "k1", "k2").join(named, ["k1", "k2"], "left"), "members")
    smallest = stage(rows.groupBy("component").agg(F.min("id").alias("component_id")).where("component is not null"), "names")
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
