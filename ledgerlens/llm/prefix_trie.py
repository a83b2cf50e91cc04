"""The trie of all conversations' openings: who shares them, and what sharing saves.

A node is a distinct sequence of first turns. It is named by its smallest member
and its depth. A conversation that is the smallest member of a node is so for all
deeper nodes on its way, too; each distinct conversation therefore adds one
unbroken path of its own nodes.

Totals over subtrees are rolled up in bands of fixed height: a node's values go
only to its ancestors within the band. Then the bands' top nodes form a smaller
trie of their own, which is rolled up likewise, and its totals go to the band
above. A trie of depth ``d`` takes as many rounds as ``d`` has digits to the base
``BAND``, and no node has more than ``BAND`` ancestors to tell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import ordered_index
from ledgerlens.llm.mixing import word_count
from ledgerlens.sources.scratch import stage

#: Height of a band.
BAND = 16
#: Turns whose running hash is one window's work.
_STRETCH = 1024
#: Nodes that hold more than one in so many of all turns are joined by broadcast: there can be no more than so many.
_HOT = 10_000
#: Ids written as one string before they are hashed.
_IDS = 1 << 16

TURN_ORDER = ("turn", "role", "beginning", "hash_a", "hash_b")


def turn_keys(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What the trie needs to know of each turn: two hashes, its number of words, and what it is ordered by.

    NULL roles and texts become empty. Turns without a conversation id are left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    return turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.left(text, F.lit(64)).alias("beginning"),
        F.xxhash64(role, text).alias("hash_a"),
        F.xxhash64(text, F.lit(1), role).alias("hash_b"),
        word_count(text_col).alias("words"),
    )


def in_order(keys: DataFrame, out: str = "depth") -> DataFrame:
    """Number each conversation's turns from 1: by turn (NULL first), then by role and text."""
    return ordered_index(keys, ["conv_id"], [F.col("turn").asc_nulls_first(), *TURN_ORDER[1:]], out=out)


def _prefixes(keys: DataFrame) -> DataFrame:
    """Each turn with two hashes of all turns up to it: ``(conv_id, depth, words, a, b)``."""
    placed = in_order(keys.select("conv_id", "words", *TURN_ORDER)).select(
        "conv_id", "depth", "words",
        F.floor(F.col("depth") / _STRETCH).alias("stretch"),
        F.xxhash64("depth", "hash_a").alias("a"),
        F.xxhash64("hash_b", "depth").alias("b"),
    )
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.withColumns({"a": F.bit_xor("a").over(within), "b": F.bit_xor("b").over(within)})
    ends = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("depth").alias("last"))
    full = ends.where((F.col("last") + 1) % _STRETCH == 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    carried = full.select("conv_id", (F.col("stretch") + 1).alias("stretch"), F.bit_xor("a").over(before).alias("to_a"), F.bit_xor("b").over(before).alias("to_b"))
    added = lambda name: F.col(name).bitwiseXOR(F.coalesce(f"to_{name}", F.lit(0)))
    return rows.join(carried, ["conv_id", "stretch"], "left").select("conv_id", "depth", "words", added("a").alias("a"), added("b").alias("b"))


def _rolled_up(rows: DataFrame, values: list[str], deepest: int) -> DataFrame:
    """Sums of ``values`` over the subtree of every node: ``(node, depth, *values)``.

    ``rows`` holds the way of each conversation from the root to its last turn as
    ``(conv_id, depth, node)``; values stand where a conversation passes a node of its own, else they are 0.
    """
    band = F.floor(F.col("depth") / BAND)
    below = Window.partitionBy("conv_id", "band").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    told = rows.withColumn("band", band).select("conv_id", "depth", "node", "band", *[F.sum(v).over(below).alias(v) for v in values])
    if deepest < BAND:
        return told.groupBy("node", "depth").agg(*[F.sum(v).alias(v) for v in values])
    told = stage(told, "bands")
    partial = told.groupBy("node", "depth").agg(*[F.sum(v).alias(v) for v in values])
    tops = told.where(F.col("depth") % BAND == 0).select("conv_id", "depth", "node")
    own = partial.where(F.col("depth") % BAND == 0).withColumnRenamed("node", "conv_id")
    tops = tops.join(own, ["conv_id", "depth"], "left").na.fill(0, values)
    tops = stage(tops.withColumn("depth", (F.col("depth") / BAND).cast("long")), "band-tops")
    whole = _rolled_up(tops, values, deepest // BAND)
    carried = whole.where("depth > 0").select(F.col("node").alias("conv_id"), (F.col("depth") - 1).alias("band"), *[F.col(v).alias(f"{v}_below") for v in values])
    told = told.join(carried, ["conv_id", "band"], "left")
    return told.groupBy("node", "depth").agg(*[F.sum(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one node become one row with their ids as text."""
    for batch in (b.slice(k, _IDS) for b in batches for k in range(0, b.num_rows, _IDS)):
        depth, a, b, ids = (batch.column(c).to_numpy() for c in ("depth", "a", "b", "conv_id"))
        new = (depth[1:] != depth[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        values = ids.tolist()
        texts = [",".join(map(str, values[i:j])) for i, j in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True)]
        found = batch.take(pa.array(starts))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(texts)], names=["depth", "a", "b", "conv_id", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; its rows follow each other, and only the running state is kept."""
    now, state = None, None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        depth, a, b, digest = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(depth, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest)], names=["depth", "a", "b", "ends_sha256"])

    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids")), strict=True):
            if key == now:
                state.update(b"," + ids.encode())
                continue
            if now:
                done.append((*now, state.hexdigest()))
            now, state = key, hashlib.sha256(ids.encode())
        if done:
            yield rows(done)
    if now:
        yield rows([(*now, state.hexdigest())])


def _end_digests(ends: DataFrame) -> DataFrame:
    key = ["depth", "a", "b"]
    sorted_ids = ends.select(*key, "conv_id").repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")
    parts = sorted_ids.mapInArrow(_joined_ids, "depth long, a long, b long, conv_id long, ids string")
    return parts.repartition(*key).sortWithinPartitions(*key, "conv_id").select(*key, "ids").mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(keys: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turns, depth 0) down.

    ``keys`` comes from :func:`turn_keys`. ``conversations`` lists all ``conv_id``, for those
    that may have no turns. Two turns are the same if role and text are.

    Returns ``conv_id`` (the node's smallest member), ``depth``, ``parent_conv_id`` (the parent's;
    NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree, itself included), ``saved_tokens`` (words that need not be read again if every node's
    last turn is read once) and ``ends_sha256`` (of the ids of the conversations that end here,
    ascending, joined by commas).

    Turns that tie follow each other by role and text; a repeated row is a turn of its own. An
    empty table gives an empty result.
    """
    turns = stage(_prefixes(keys), "prefixes")
    named = turns.select("conv_id") if conversations is None else conversations.select(F.col("conv_id").cast("long")).union(turns.select("conv_id"))
    roots = named.where("conv_id is not null").distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "words", "a", "b")])
    rows = stage(roots.union(turns.select(roots.columns)), "ways")

    place = ["depth", "a", "b"]
    nodes = rows.groupBy(*place).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    nodes = stage(nodes, "nodes")
    ways = stage(_named(rows, nodes, place), "named-ways")

    # A path's first own node hangs from the last node of another conversation; all others from their own.
    hangs = ways.where("node != conv_id").groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("at"))
    hangs = hangs.select(F.col("conv_id").alias("node"), (F.col("at.depth") + 1).alias("depth"), F.col("at.node").alias("parent"))
    linked = nodes.join(hangs, ["node", "depth"], "left")
    linked = stage(linked.withColumn("parent", F.when(F.col("depth") > 0, F.coalesce("parent", "node"))), "linked-nodes")
    children = linked.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    linked = stage(linked.join(children, ["node", "depth"], "left").na.fill(0, ["n_children"]), "nodes-with-children")

    saved = (F.col("n_convs") - 1) * F.col("words")
    own = linked.select(F.col("node").alias("conv_id"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), saved.alias("saved_tokens"))
    values = ["n_leaves", "saved_tokens"]
    valued = ways.join(own, ["conv_id", "depth"], "left").na.fill(0, values)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _rolled_up(valued, values, deepest)

    last = rows.groupBy("conv_id").agg(F.max(F.struct(*place)).alias("at")).select("conv_id", "at.*")
    found = linked.join(totals, ["node", "depth"]).join(_end_digests(last), place, "left")
    nobody = F.sha2(F.lit(""), 256)
    return found.select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", *values,
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )


def _named(rows: DataFrame, nodes: DataFrame, place: list[str]) -> DataFrame:
    """The nodes on the way of each conversation that has nodes of its own. Copies of another one have none."""
    rows = rows.join(nodes.select(F.col("node").alias("conv_id")).distinct(), "conv_id", "left_semi").select("conv_id", *place)
    total = nodes.agg(F.sum("n_convs")).first()[0] or 0
    hot = nodes.where(F.col("n_convs") * _HOT > total).select(*place, F.col("node").alias("hot"))
    common = rows.join(F.broadcast(hot), place, "left")
    rare = common.where("hot is null").drop("hot").join(nodes.select(*place, "node"), place)
    return common.where("hot is not null").select("conv_id", "depth", F.col("hot").alias("node")).union(rare.select("conv_id", "depth", "node"))
