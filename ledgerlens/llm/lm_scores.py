"""Language-model scores of documents beside a word-frequency baseline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.context_mixing import END, SLOTS, build_model, count_decisions, count_symbols, huffman, log10_probabilities
from ledgerlens.llm.phrase_memory import PHRASE, remember
from ledgerlens.llm.tally import tally
from ledgerlens.llm.text import byte_slices, returning_memory, word_hashes, word_spans
from ledgerlens.llm.word_table import most_common
from ledgerlens.sources.scratch import stage

#: Most words whose counts are sent to all tasks.
TABLE_WORDS = 1 << 19
_HELD = 1 << 20


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        distinct, inverse = np.unique(np.concatenate([x[0] for x in held]), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([x[1] for x in held]), len(distinct)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    for batch in batches:
        for _, data, offsets in byte_slices(batch.column("text")):
            starts, ends, _ = word_spans(data, offsets)
            held.append(np.unique(word_hashes(data, starts, ends), return_counts=True))
            if sum(len(x[0]) for x in held) > _HELD:
                yield counted()
    if held:
        yield counted()


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all texts with models learned from the rows where ``training`` is true.

    Returns ``id_col``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (those met in training), ``train_tokens``, ``base_score`` (log10 probability of the
    tokens by their smoothed frequencies), ``score`` (log10 probability of the lower-cased text by
    context mixing), ``bits_per_byte`` (what that costs for each byte and the end) and ``known_share`` (the share of
    its phrases that other training texts have). NULL texts count as empty; without training rows both
    models know nothing. A repeated row is a text of its own, so copies know each other's phrases.

    Contexts of a few bytes have counters in a table of fixed size, sent to all tasks. Phrases are remembered in a
    table that grows with the training texts, and joined.

    Words are told apart by 64-bit hashes. Counts of common words are broadcast in a table of bounded size; those of
    all others are joined, after each text has added up what it can.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = docs.where("training").select("text")
    context = docs.sparkSession.sparkContext

    seen = tally(learned, count_symbols, END + 1)
    tree = huffman(seen)
    counts = tally(learned, count_decisions(tree), 2 * SLOTS)
    model = context.broadcast(build_model(tree, counts, learned, tally))

    words = stage(learned.mapInArrow(returning_memory(_count_words), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = int(seen[END])
    total, distinct = total + ends, distinct + (ends > 0)
    table = most_common(words, TABLE_WORDS).toArrow().sort_by("hash")
    common = context.broadcast((table["hash"].to_numpy(), np.log10(table["n"].to_numpy() + 1.0)))

    names = ["id", "training", "row", "n_tokens", "n_known", "logs", "score", "n_bytes", "rare", "phrases"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, (known, logs) = TaskContext.get().partitionId() << 33, common.value
        for batch in batches:
            texts = batch.column("text")
            n_tokens, n_known, sums, rare, n_bytes = [], [], [], [], []
            for _, data, offsets in byte_slices(texts):
                starts, ends_, first = word_spans(data, offsets)
                hashes = word_hashes(data, starts, ends_).view(np.int64)
                at = np.searchsorted(known, hashes)
                found = np.zeros(len(hashes), bool)
                if len(known):
                    at = np.minimum(at, len(known) - 1)
                    found = known[at] == hashes
                before = np.concatenate([[0], np.cumsum(found)])
                sizes, rest = np.diff(first), np.concatenate([[0], np.cumsum(~found)])[first]
                text = np.repeat(np.arange(len(sizes)), sizes)[found]
                n_tokens.append(sizes + 1)
                n_bytes.append(np.diff(offsets))
                n_known.append(np.diff(before[first]) + (ends > 0))
                sums.append(np.bincount(text, logs[at[found]], len(sizes)) + np.log10(ends + 1))
                rare.append(pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(hashes[~found])))
            if n_tokens:
                numbers = pa.array(np.arange(row, row + batch.num_rows))
                row += batch.num_rows
                arrays = [pa.array(np.concatenate(x)) for x in (n_tokens, n_known, sums)]
                scores, parts = [], []
                for cut, logp in log10_probabilities(model.value, texts):
                    scores.append(np.add.reduceat(logp, cut.first[:-1]))
                    fields = [pa.array(cut.hashes.view(np.int64)), pa.array(cut.own, pa.int32()), pa.array(logp, pa.float32())]
                    phrases = pa.StructArray.from_arrays(fields, names=["hash", "own", "logp"])
                    parts.append(pa.ListArray.from_arrays(pa.array(cut.first, pa.int32()), phrases))
                arrays += [pa.array(np.concatenate(scores)), pa.array(np.concatenate(n_bytes)), pa.concat_arrays(rare), pa.concat_arrays(parts)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("training"), numbers, *arrays], names=names)

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, training boolean, row long, n_tokens long, n_known long, logs double, score double, n_bytes long, rare array<long>, phrases {PHRASE}"
    scored = stage(docs.mapInArrow(returning_memory(score), schema), "scores")
    rest = scored.select("row", F.explode("rare").alias("hash")).join(words, "hash")
    rest = rest.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    remembered = remember(scored).withColumnRenamed("score", "mixed")
    return scored.drop("phrases", "rare").join(rest, "row", "left").join(remembered, "row").select(
        F.col("id").alias(id_col),
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        F.col("mixed").alias("score"),
        (F.col("mixed") * float(-np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        F.col("known").alias("known_share"),
    )
