"""A predictor that remembers every phrase of the training texts, in a table that grows with them.

Texts are cut into phrases after words that their hash and that of the word before choose, about
every sixteenth. Where a phrase ends depends on nothing behind it, so a phrase is one symbol of a
code, and its probability can be mixed with what another model gives for its bytes.

What the memory gives for a phrase is its share of all phrases met in training. How much the memory
counts is gated by whether it knew the phrase before: text copied from elsewhere goes on being known.
A training text is judged by the phrases of all others, without its own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import BYTE_KEYS, LOWER, mix, span_hashes, word_hashes, word_spans
from ledgerlens.llm.word_table import most_common
from ledgerlens.sources.scratch import stage

#: A phrase ends where this many leading bits of a hash are zero.
END_BITS = 4
#: Most phrases whose counts are broadcast; all others are joined by a shuffle.
COMMON_PHRASES = 1 << 16

PHRASE = "array<struct<hash: bigint, own: int, logp: float>>"


class Phrases(NamedTuple):
    """Where each phrase begins, the end of every text counted as a byte; each text's first phrase; hashes; how often the text has each."""

    starts: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    own: np.ndarray


def phrases(data: np.ndarray, offsets: np.ndarray) -> Phrases:
    """Cut lower-cased texts into phrases. A text's last phrase holds its end; an empty text is that alone."""
    begins, ends, first = word_spans(data, offsets)
    words = word_hashes(data, begins, ends)
    before = np.concatenate([words[:0], np.zeros(1, np.uint64), words[:-1]])[: len(words)]
    before[first[:-1][first[:-1] < first[1:]]] = 0
    last = np.flatnonzero(mix(words + np.uint64(3) * before) >> np.uint64(64 - END_BITS) == 0)
    text, cut = np.searchsorted(first, last, side="right") - 1, ends[last] + 1
    inside = cut <= offsets[text + 1]  # a white space follows the word
    begin = np.arange(len(offsets) - 1)
    starts = np.concatenate([offsets[:-1] + begin, (cut + text)[inside]])
    order = np.argsort(starts)
    starts, text = starts[order], np.concatenate([begin, text[inside]])[order]

    first = np.searchsorted(text, np.arange(len(offsets)))
    at = np.append(starts - text, len(data))
    hashes = span_hashes(BYTE_KEYS[LOWER[data]], at[:-1], at[1:])
    hashes[first[1:] - 1] = mix(hashes[first[1:] - 1] + np.uint64(1))
    _, inverse, counts = np.unique(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    return Phrases(starts, first, hashes, counts[inverse])


def _chance(hits: int | None, tries: int | None) -> float:
    """How often something happens, one time in a hundred before anything is known."""
    return ((hits or 0) + 1) / ((tries or 0) + 100)


def remember(scored: DataFrame) -> DataFrame:
    """Mix the memory of all training phrases into the scores of texts.

    ``scored`` has ``row`` (a number for each text), ``training``, ``score`` (log10 probability without the
    memory) and ``phrases``, in order. Returns ``row``, the new ``score`` and ``known``, the share
    of a text's phrases that other training texts have.
    """
    every = scored.select("row", "training", F.posexplode("phrases").alias("at", "phrase")).select("row", "training", "at", "phrase.*")
    memory = stage(every.where("training").groupBy("hash").agg(F.count("*").alias("n")), "phrases")
    total = memory.agg(F.sum("n")).first()[0] or 1
    common = F.broadcast(most_common(memory, COMMON_PHRASES))
    met = every.join(common, "hash").unionByName(every.join(common, "hash", "left_anti").join(memory, "hash"))
    met = met.withColumn("n", F.col("n") - F.when(F.col("training"), F.col("own")).otherwise(0)).where("n > 0")
    after = F.coalesce(F.lag("at").over(Window.partitionBy("row").orderBy("at")) == F.col("at") - 1, F.lit(False))
    met = stage(met.select("row", "at", "n", "logp", after.alias("after")), "known-phrases")

    texts = scored.select("row", "training", "score", F.size("phrases").alias("size"))
    known = met.groupBy("row").agg(F.count("*").alias("hits"), F.count_if("after").alias("runs_on"), F.max("at").alias("last"))
    known = texts.join(known, "row", "left").fillna(0, ["hits", "runs_on"])
    # Phrases that stand behind a known one.
    known = known.withColumn("behind", F.col("hits") - F.coalesce(F.col("last") == F.col("size") - 1, F.lit(False)).cast("int"))
    sums = known.where("training").agg(*[F.sum(c).alias(c) for c in ("size", "hits", "runs_on", "behind")]).first()
    size, hits, runs_on, behind = (x or 0 for x in sums)
    fresh, again = _chance(hits - runs_on, size - behind), _chance(runs_on, behind)

    weight = F.when(F.col("after"), again).otherwise(fresh)
    gain = F.log10((1 - weight) * F.pow(F.lit(10.0), F.col("logp")) + weight * F.col("n") / total) - F.col("logp")
    gains = met.groupBy("row").agg(F.sum(gain).alias("gain"))
    missed = F.col("behind") - F.col("runs_on")
    lost = missed * float(np.log10(1 - again)) + (F.col("size") - F.col("hits") - missed) * float(np.log10(1 - fresh))
    score = F.col("score") + lost + F.coalesce("gain", F.lit(0.0))
    return known.join(gains, "row", "left").select("row", score.alias("score"), (F.col("hits") / F.col("size")).alias("known"))
