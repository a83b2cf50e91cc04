"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.scratch import stage


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that a link ``(a, b)`` names; the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then does the same with its smaller ones.
    Components turn into stars around their smallest node within a logarithmic
    number of steps. Every step aggregates minima before it shuffles and writes
    its result to the shared folder, so Spark may split the joins of a node with
    very many links. Links with a NULL end or equal ends are ignored; an empty
    table gives an empty result.
    """
    edges = stage(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("v", "u"))
        low = stage(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("low")), "lowest")
        edges = stage(both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "links")
        low = stage(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        moved = edges.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stage(moved.union(low).distinct(), "links")
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
