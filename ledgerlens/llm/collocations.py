"""Collocations: phrases whose words stand together far more often than apart, by prefix-free parsing.

Texts are parsed into chunks that end wherever the last words hash to a trigger,
so a passage gives the same chunks in every text that holds it. Spark keeps each
distinct chunk once, with its number of copies. Phrases are counted inside
distinct chunks and weighted by the copies. Neighbouring chunks overlap by as
many words as a phrase can reach back; a phrase inside an overlap belongs to the
earlier chunk alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import BYTE_KEYS, LOWER, SLICE_BYTES, byte_slices, mix, span_hashes, word_spans
from ledgerlens.sources.scratch import stage

#: One word in so many ends a chunk.
CHUNK_WORDS = 64
#: Bits of the filter of frequent word pairs: 16 for each pair, within these limits. A full filter
#: lets more phrases through to the exact count and changes no result.
FILTER_BITS = (20, 28)
#: Distinct phrases that a task gathers before it passes them on.
_HELD = 1 << 19

IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_PARTS_WORDS = IS_BREAK.copy()
_PARTS_WORDS[[9, 32]] = True


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of ``data`` as an Arrow column of strings."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    flat = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat))


def _runs(column: pa.Array, overlap: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Runs of whole texts, and long texts in parts that begin with the last ``overlap`` words of the part before.

    Yields the first text's position, lower-cased bytes, offsets, and how many words the run repeats.
    """
    for first, data, offsets in byte_slices(column):
        if len(data) <= 2 * SLICE_BYTES:
            yield first, LOWER[data], offsets, 0
            continue
        tail, seen, at = np.zeros(0, np.uint8), 0, 0
        while at < len(data):
            end = min(at + SLICE_BYTES, len(data))
            while end < len(data) and not _PARTS_WORDS[data[end - 1]]:
                gaps = np.flatnonzero(_PARTS_WORDS[data[end : end + SLICE_BYTES]])
                end = min(end + (int(gaps[0]) + 1 if len(gaps) else SLICE_BYTES), len(data))
            part = np.concatenate([tail, LOWER[data[at:end]]])
            yield first, part, np.array([0, len(part)]), seen
            starts = word_spans(part, np.array([0, len(part)]), _PARTS_WORDS)[0]
            seen = min(overlap, len(starts))
            tail, at = part[starts[-seen] :] if seen else tail[:0], end


def parse_chunks(column: pa.Array, overlap: int) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Cut texts into chunks; words within are parted by one space, or a line feed where a phrase may not cross.

    Yields each chunk's text number, the chunks, how many of their first words an
    earlier chunk has counted, and how many words are new.
    """
    for first_row, data, offsets, repeated in _runs(column, overlap):
        starts, ends, first = word_spans(data, offsets, _PARTS_WORDS)
        if not len(starts):
            continue
        breaks = np.cumsum(IS_BREAK[data])[starts]
        hashes = span_hashes(BYTE_KEYS[data], starts, ends)
        window = np.zeros(len(hashes), np.uint64)
        for k in range(overlap):
            window[overlap - 1 :] = mix(window[overlap - 1 :] + hashes[k : len(hashes) - overlap + 1 + k])
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        last = window % np.uint64(CHUNK_WORDS) == 0
        last &= np.arange(len(hashes)) - first[text_of] >= max(overlap, repeated)
        last[first[1:][np.diff(first) > 0] - 1] = True
        last = np.flatnonzero(last)
        text = text_of[last]
        begins = np.concatenate([[True], text[1:] != text[:-1]])
        before = np.concatenate([[0], last[:-1]])
        chunk_start = np.where(begins, first[text], before - overlap + 1)
        seen = np.where(begins, repeated, overlap)
        # Write every word with one separator after it.
        sizes = ends - starts + 1
        to = np.concatenate([[0], np.cumsum(sizes)])
        plain = data[np.minimum(np.repeat(starts - to[:-1], sizes) + np.arange(to[-1]), len(data) - 1)]
        crossing = np.append(breaks[1:] != breaks[:-1], True)
        plain[to[1:] - 1] = np.where(crossing, 10, 32)
        fresh = last - chunk_start + 1 - seen
        keep = fresh > 0
        yield first_row + text[keep], _gather(plain, to[chunk_start[keep]], to[last[keep] + 1] - 1), seen[keep], fresh[keep]


def chunk_dictionary(docs: DataFrame, group_col: str, text_col: str, overlap: int) -> DataFrame:
    """Every distinct chunk of a group's texts: ``(grp, chunk, seen, fresh, copies)``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunks, seen, fresh in parse_chunks(batch.column(1), overlap):
                groups = batch.column(0).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([groups, chunks, pa.array(seen, pa.int32()), pa.array(fresh, pa.int64())], names=["grp", "chunk", "seen", "fresh"])

    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("grp"), F.col(text_col).alias("text"))
    chunks = texts.mapInArrow(parse, "grp string, chunk string, seen int, fresh long")
    return stage(chunks.groupBy("grp", "chunk", "seen", "fresh").agg(F.count("*").alias("copies")), "chunks")


class _Words:
    """The words of some distinct chunks, with their groups, weights and neighbours."""

    def __init__(self, batch: pa.RecordBatch, first: int, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.starts, self.ends, begin = word_spans(data, offsets, _PARTS_WORDS)
        chunk = np.repeat(np.arange(len(offsets) - 1), np.diff(begin))
        column = lambda name: batch.column(name).slice(first, len(offsets) - 1).to_numpy()[chunk]
        self.rows = first + chunk
        self.group = column("grp_hash").view(np.uint64)
        self.copies = column("copies")
        self.new = np.arange(len(chunk)) - begin[chunk] >= column("seen")
        self.hashes = span_hashes(BYTE_KEYS[data], self.starts, self.ends)
        self.joined = (chunk[1:] == chunk[:-1]) & (data[self.ends[:-1]] == 32) if len(chunk) else np.zeros(0, bool)

    def phrases(self, words: int) -> np.ndarray:
        """A hash of each run of so many words, within its group."""
        count = max(len(self.hashes) - words + 1, 0)
        out = self.group[:count]
        for k in range(words):
            out = mix(out + self.hashes[k : k + count])
        return out


def _weighted(hashes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, where each stands first, and the sum of its weights."""
    distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, at, np.bincount(inverse, weights, len(distinct)).astype(np.int64)


def _chunk_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    for batch in batches:
        for first, data, offsets in byte_slices(batch.column("chunk")):
            yield batch, _Words(batch, first, np.append(data, np.uint8(10)), offsets)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        hashes, _, n = _weighted(np.concatenate([h for h, _ in held]), np.concatenate([n for _, n in held]))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["pair", "n"])

    for _, words in _chunk_words(batches):
        kept = words.joined & words.new[1:]
        hashes, _, n = _weighted(words.phrases(2)[kept], words.copies[1:][kept])
        held.append((hashes, n))
        if sum(len(h) for h, _ in held) > _HELD:
            yield counted()
    if held:
        yield counted()


def frequent_pairs(chunks: DataFrame, least: int) -> np.ndarray:
    """A bitmap over hashes that marks every two neighbouring words met ``least`` times, and few others."""
    pairs = chunks.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stage(pairs.where(F.col("n") >= least).select("pair"), "pairs")
    bits = min(max((16 * pairs.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    at = pairs.select(F.shiftrightunsigned("pair", 64 - bits).alias("at"))
    cells = at.groupBy(F.shiftright("at", 5).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 31 as int)))").alias("bits"))
    found = cells.toArrow()
    out = np.zeros(1 << (bits - 5), np.uint32)
    out[found["cell"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return out


def phrase_counts(chunks: DataFrame, most_words: int, least: int) -> DataFrame:
    """``(grp, phrase, words, n)`` for all phrases of up to ``most_words`` words met ``least`` times or more.

    A phrase can be that frequent only if each two neighbouring words in it are; the others are left
    out before anything is shuffled.
    """
    marked = chunks.sparkSession.sparkContext.broadcast(frequent_pairs(chunks, least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = marked.value
        shift = np.uint64(64 - (len(bitmap).bit_length() + 4))
        for batch, words in _chunk_words(batches):
            if not len(words.hashes):
                continue
            at = words.phrases(2) >> shift
            linked = words.joined & ((bitmap[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & 1 > 0)
            whole = np.ones(len(words.hashes), bool)
            for size in range(1, most_words + 1):
                if size > 1:
                    whole = whole[:-1] & linked[size - 2 :]
                start = np.flatnonzero(whole & words.new[size - 1 :])
                _, first, n = _weighted(words.phrases(size)[start], words.copies[start])
                start = start[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("grp").take(pa.array(words.rows[start])),
                        _gather(words.data, words.starts[start], words.ends[start + size - 1]),
                        pa.array(np.full(len(start), size, np.int32)),
                        pa.array(n),
                    ],
                    names=["grp", "phrase", "words", "n"],
                )

    found = chunks.mapInArrow(count, "grp string, phrase string, words int, n long")
    return found.groupBy("grp", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    docs: DataFrame, group_col: str = "lang", text_col: str = "text", most_words: int = 5, least: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each group whose words belong together most.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; words are what
    spaces and tabs part. A phrase of 2 to ``most_words`` words within a piece that occurs ``a >= least``
    times is scored by its weakest cut into a first part (``l`` times) and a rest (``r`` times):
    ``floor(1000 * a * n / (l * r))``, where ``n`` counts all words of the group. Of equal cuts the
    first one counts. A phrase inside a longer one that occurs as often says nothing new and is left out.

    Returns ``group_col, rank, phrase, a, l, r, n, score``, best first; ties go to the more frequent
    phrase, then to the first in byte order. A NULL group is ``und``; NULL and empty texts hold no
    words; repeated rows count as often as they come; other columns are ignored. An empty table gives
    an empty result. Very long texts are read in parts.
    """
    chunks = chunk_dictionary(docs, group_col, text_col, overlap=most_words - 1)
    totals = chunks.groupBy("grp").agg(F.sum(F.col("fresh") * F.col("copies")).alias("total"))
    hashed = chunks.select("grp", F.xxhash64("grp").alias("grp_hash"), "chunk", "seen", "copies")
    counts = stage(phrase_counts(hashed, most_words, least), "phrases")

    phrases = counts.where("words > 1").select("grp", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("word"))
    cuts = phrases.select("grp", "phrase", "words", "a", "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "grp", "phrase", "a", "k",
        F.array_join(F.slice("word", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("word", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"),
    )
    cuts = cuts.join(counts.select("grp", F.col("phrase").alias("head"), F.col("n").alias("l")), ["grp", "head"])
    cuts = cuts.join(counts.select("grp", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["grp", "rest"]).join(totals, "grp")
    score = F.expr("cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(total as decimal(17,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.groupBy("grp", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Parts of two or more words, but not the phrase itself.
    spans = F.expr("""
        flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at -> array_join(slice(word, at, size), ' '))))
    """)
    longer = phrases.where("words > 2").select("grp", F.explode(spans).alias("phrase"), F.col("a").alias("within"))
    longer = longer.groupBy("grp", "phrase").agg(F.max("within").alias("within"))
    told = scored.join(longer, ["grp", "phrase"], "left").where("within is null or within < a")
    best = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = told.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("grp").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
