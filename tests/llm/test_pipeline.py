"""Stages of the corpus pipeline on odd rows and on columns named like their own working columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("size", "taken", "target", "source_size", "before_size", "_part", "_key", "_score", "score", "row", "removed_words", "component_id", "n_shingles", "_others", "text_hash", "id")


@pytest.fixture(scope="module")
def odd(spark, data_root):
    """Some documents, some of them twice, with a NULL and an empty text and a value made up for every extra column."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("doc_id < 40")
    text = F.when(F.col("doc_id") == 3, None).when(F.col("doc_id") == 4, "").otherwise(F.col("text"))
    docs = docs.union(docs.where("doc_id < 6")).withColumn("text", text)
    return docs.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING]).cache()


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, data_root, odd, name, step):
    kept = step(spark, odd, f"{data_root}/sf0.001")
    assert kept.schema.simpleString() == odd.schema.simpleString()
    rows = kept.collect()
    assert len(rows) > 20 and all(r[c] == f"{c} {r['doc_id']}" for r in rows for c in CLASHING)
    assert step(spark, odd.limit(0), f"{data_root}/sf0.001").count() == 0
