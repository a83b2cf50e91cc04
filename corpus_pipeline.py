"""From raw documents to token ids: five stages, each a table that the next one reads.

``STAGES`` lists (name, function); a function takes ``(spark, docs, root)`` and returns a DataFrame.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import line_dedup, mixing, ngram_join, quality, tokens, word_table
from ledgerlens.sources.scratch import stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labelled ones among ``docs``."""
    weights = quality.fit_quality(docs.select("doc_id", "text"), spark.read.parquet(f"{root}/labels.parquet"))
    return _unpacked(quality.score_quality(_packed(docs), weights).where(F.col("score") >= quality.KEEP), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take repeated passages out of all but their first document; drop documents of which nothing is left."""
    rest = line_dedup.remove_repeated_passages(_packed(docs))
    return _unpacked(rest.where("removed_words = 0 or trim(text) != ''"), docs, n_chars=_length(rest))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, and of equal ids one text and row."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    every, docs = docs, _packed(docs).withColumn("_key", key)
    found = stage(ngram_join.near_duplicates(docs, id_col="_key"), "near-duplicates")
    others = found.where("_key > component_id").select("_key").distinct()
    repeated = found.where("_key = component_id and n_shingles > 0").groupBy("_key").count().where("count > 1").select("_key")
    others, repeated = stage(others, "other-members"), stage(repeated, "repeated-rows")
    once = docs.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return _unpacked(docs.join(others.union(repeated), "_key", "left_anti").unionByName(once), every)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's share of words. Texts repeat where a source is too small, and one text per source may be cut."""
    mixed = mixing.taken_texts(mixing.mix_sources(_packed(docs).withColumn("size", mixing.word_count("text"))))
    return _unpacked(mixed, docs, n_chars=_length(mixed))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text, and the text that they decode to."""
    tokenizer = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = word_table.encode_texts(docs.select("doc_id", "source", "text"), tokenizer)
    return word_table.decode_ids(encoded.drop("text"), tokenizer)


def _packed(docs: DataFrame) -> DataFrame:
    """Id, source and text, and all other columns as one, so that their names clash with no working column."""
    named = [c for c in ("doc_id", "source", "text") if c in docs.columns]
    return docs.select(*named, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in named]).alias("_others"))


def _unpacked(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with those in ``changed`` replaced."""
    known = {c: F.col(c) for c in ("doc_id", "source", "text")} | changed
    return packed.select(*[known.get(c, F.col(f"_others.`{c}`")).alias(c) for c in docs.columns])


def _length(docs: DataFrame) -> Column:
    return F.length(docs["text"]).cast("long")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_by_source),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
