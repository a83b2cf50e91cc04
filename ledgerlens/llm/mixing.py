"""Mixing sources to target weights by cutting a random order at exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.running import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words in a text; 0 if it is NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Targets for ``(source, source_size)`` rows that add up to the sum of all sizes.

    Sources take ``weights`` in turn by code point, NULL last. No target exceeds
    ``most`` times its source's size; what that cuts off goes to the others by
    weight. The final level is found from running sums over the sources sorted
    by the level at which each is full. Adds ``target`` and ``source_start``,
    the sizes of the sources before it.
    """
    ranked = running_totals(sizes.withColumn("one", F.lit(1).cast("long")), [F.col("source").asc_nulls_last()], ["one", "source_size"])
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("before_one", F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", F.col("before_source_size").alias("source_start"), turn.cast("long").alias("weight"))
    full = F.col("source_size") * most / F.col("weight")
    filled = running_totals(ranked.withColumn("full", full), [F.col("full")], ["source_size", "weight"])
    size, weight = sizes.agg(F.sum("source_size")).first()[0] or 0, ranked.agg(F.sum("weight")).first()[0] or 0
    level = (F.lit(float(size)) - most * F.col("before_source_size")) / (F.lit(weight) - F.col("before_weight"))
    first = filled.withColumn("level", level).where("level <= full").agg(F.max("level")).first()[0]
    target = F.least(F.lit(first or 0.0) * F.col("weight"), (most * F.col("source_size")).cast("double"))
    return filled.select("source", "source_size", "source_start", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17, id_col: str = "doc_id") -> DataFrame:
    """Decide how many words of each document a weighted mix of all sources takes.

    ``docs`` has ``id_col``, ``source`` and ``size`` (see :func:`word_count`);
    other columns pass through. Within a source, documents come in the order of a
    hash of their id; a running sum of sizes is cut exactly where the source's
    target is met. A target above the source's size takes all of it as often as
    it fits, then the rest. One range sort over (source, hash) serves all
    sources, so a dominant one is spread over many tasks.

    Adds ``source_size``, ``target`` and ``taken``. Reruns agree. A NULL source
    is a source of its own; empty texts take 0; an empty table stays empty.
    Repeated rows are documents of their own.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    targets = mixing_targets(sizes, weights, most).withColumnsRenamed({"source": "_source", "source_size": "_total", "source_start": "_start", "target": "_target"})
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = running_totals(docs, [F.col("source").asc_nulls_last(), key, F.col(id_col), F.col("size")], ["size"])
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("_target").cast("long")
    total = F.greatest("_total", F.lit(1))
    whole, rest = F.floor(budget / total), F.pmod(budget, total)
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("before_size") - F.col("_start"))))
    return rows.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.col("_total").alias("source_size"),
        F.col("_target").alias("target"),
        (whole * F.col("size") + part).cast("long").alias("taken"),
    )


def taken_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of a mix as they go into training: whole texts repeated, the last one cut after its last taken word."""
    times = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    rows = mixed.withColumn("_time", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)).otherwise(F.array().cast("array<int>"))))
    left = F.col("taken") - (F.col("_time") - 1) * F.col("size")
    words = F.slice(F.regexp_extract_all(text_col, F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1)), 1, left.cast("int"))
    return rows.withColumn(text_col, F.when(left < F.col("size"), F.array_join(words, "")).otherwise(F.col(text_col))).drop("_time")
