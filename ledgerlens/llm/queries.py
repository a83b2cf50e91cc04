"""The subpackage's operators over a folder of raw tables: each function takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    collocations,
    fingerprints,
    licences,
    line_dedup,
    lm_scores,
    mixing,
    neighbours,
    ngram_join,
    page_text,
    quality,
    token_files,
    tokens,
    word_table,
)
from ledgerlens.sources.scratch import shared_folder, stage


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a network that never sees the labels of every fifth one."""
    docs = _table(spark, root, "documents")
    held_out = quality.in_fold("doc_id", 5, 0)
    weights = quality.fit_quality(docs.select("doc_id", "text"), _table(spark, root, "labels").where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= quality.KEEP).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicates(_table(spark, root, "documents"), words=3, percent=90)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; every seventh one takes no part in training."""
    held_out = quality.in_fold("doc_id", 7, 2)
    scored = lm_scores.score_texts(_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte", "known_share")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token-id files, then read back where each one stands and what it holds."""
    path = f"{shared_folder(spark)}/ledgerlens/token-files-{os.urandom(8).hex()}"
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one already has."""
    return line_dedup.remove_repeated_passages(_table(spark, root, "documents"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents beside those of half-replaced ones."""
    return fingerprints.compare_with_edits(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take of every document so that sources weigh 1, 2, 3 in turn."""
    docs = _table(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(stage(docs, "sizes")).select("doc_id", "size", "source_size", "target", "taken")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are or contain the whole text of a known licence or notice."""
    return licences.scan_licences(_table(spark, root, "documents"))


def word_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    encoded = word_table.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), tokenizer)
    return word_table.digests(encoded.select("doc_id", "ids"), tokenizer)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return page_text.main_texts(_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
