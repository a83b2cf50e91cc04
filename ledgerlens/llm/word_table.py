"""Byte-pair encoding and decoding of texts through a table of distinct words."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import BYTE_KEYS, byte_slices, returning_memory, span_hashes, word_spans
from ledgerlens.llm.tokens import ENCODED_AT_ONCE, encode_apart, load_tokenizer, worker_encoder
from ledgerlens.sources.scratch import stage

#: Most words of the table that is sent to all tasks: about 10 MB.
TABLE_WORDS = 1 << 19
#: Words that a task counts before it passes them on.
_HELD = 1 << 18
#: Texts decoded at a time.
_ROWS = 500


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of a task with their counts. Words met once aren't worth a place in the table."""
    held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

    def counted() -> pa.RecordBatch:
        hashes, counts = np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held])
        distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(inverse, counts, len(distinct)).astype(np.int64)
        often = counts > 1
        words = pa.concat_arrays([x[2] for x in held]).take(pa.array(at[often]))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(distinct[often].view(np.int64)), words, pa.array(counts[often])], names=["hash", "word", "n"])

    for batch in batches:
        for _, data, offsets in byte_slices(batch.column("text")):
            starts, ends, _ = word_spans(data, offsets)
            hashes, at, counts = np.unique(span_hashes(BYTE_KEYS[data], starts, ends), return_index=True, return_counts=True)
            raw = data.tobytes()
            words = pa.array([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], pa.binary())
            held.append((hashes, counts, words))
            if sum(len(x[0]) for x in held) > _HELD:
                yield counted()
    if held:
        yield counted()


def most_common(words: DataFrame, most: int) -> DataFrame:
    """The rows of ``words`` with the largest ``n``, at most ``most``; rows that tie near the limit stay out together."""
    level = F.floor(F.log2("n") * 8)
    least, total = 1 << 30, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # some hundred levels
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return words.where(level >= least)


def word_table(texts: DataFrame, tokenizer: str, most: int = TABLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most common words of all texts with their ids: sorted hashes, starts, and flat ids.

    Spark counts the words, each is encoded once, and at most ``most`` come back.
    """
    words = stage(texts.mapInArrow(returning_memory(_count_words), "hash long, word binary, n long").groupBy("hash", "word").agg(F.sum("n").alias("n")), "words")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(tokenizer)
        for batch in batches:
            words = batch.column("word").to_pylist()
            for k in range(0, len(words), ENCODED_AT_ONCE):
                ids, sizes = encode_apart(encoder, words[k : k + ENCODED_AT_ONCE])
                ends = np.concatenate([[0], 4 * np.cumsum(sizes)]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("hash").slice(k, len(sizes)), packed], names=["hash", "ids"])

    table = most_common(words, most).select("hash", "word").mapInArrow(encode, "hash long, ids binary").toArrow().combine_chunks()
    hashes = table["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    ids = [np.frombuffer(x, np.uint32) for x in table["ids"].take(pa.array(order)).to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    return hashes[order], starts, np.concatenate([np.zeros(0, np.uint32), *ids])


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``, the token ids of each text, as the tokenizer itself gives them without special tokens added.

    ``tokenizer`` is the text of a tokenizer file whose words end at white space. Common words get
    their ids from the broadcast table of distinct words, at their positions in the
    text. The many words beyond the table's fixed size are encoded where they stand, once
    for each Python worker. A NULL or empty text has no ids.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    known, name = docs.sparkSession.sparkContext.broadcast(word_table(texts, tokenizer)), uuid.uuid4().hex
    names = [c for c in docs.columns if c != out]
    schema = docs.select(*[F.col(f"`{c}`") for c in names], F.array().cast("array<int>").alias(out)).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, word_spans, lambda: known.value, name)
        for batch in batches:
            for first, ids, ends in encoder.encode(batch.column(text_col)):
                rows = batch.slice(first, len(ends) - 1)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in names], lists], names=[*names, out])

    return docs.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(returning_memory(encode), schema)


def pieces(tokenizer: str) -> list[str]:
    """The piece of every id. Decoding joins pieces by spaces; tokenizers with a decoder of their own are refused."""
    model = json.loads(tokenizer)
    if model["decoder"] is not None:
        raise ValueError("only tokenizers without a decoder are supported")
    by_id = {i: piece for piece, i in model["model"]["vocab"].items()} | {x["id"]: x["content"] for x in model["added_tokens"]}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that the tokenizer decodes from the ids; special tokens stay. NULL or no ids give an empty text."""
    return _with_text(encoded, tokenizer, ids_col, [(out, "string")], lambda ids, texts: [texts])


def digests(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Replace the ids by ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit integers) and ``decoded_sha256``."""
    hexed = lambda data: hashlib.sha256(data).hexdigest()
    columns = [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")]

    def values(ids: list[np.ndarray], texts: pa.Array) -> list[pa.Array]:
        hashes = [hexed(x.astype("<i4").tobytes()) for x in ids]
        return [pa.array([len(x) for x in ids], pa.int64()), pa.array(hashes, pa.string()), pa.array(map(hexed, texts.cast(pa.binary()).to_pylist()), pa.string())]

    return _with_text(encoded, tokenizer, ids_col, columns, values).drop(ids_col)


def _with_text(encoded, tokenizer, ids_col, columns, values) -> DataFrame:
    """Look every id's piece up in the broadcast vocabulary and add ``values(ids of each text, decoded texts)`` as columns."""
    of = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer))
    names = [c for c in encoded.columns if c not in dict(columns)]
    schema = encoded.select(*[F.col(f"`{c}`") for c in names], *[F.lit(None).cast(t).alias(c) for c, t in columns]).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.array(of.value, pa.string())
        for batch in (b.slice(k, _ROWS) for b in batches for k in range(0, b.num_rows, _ROWS)):
            lists = batch.column(ids_col)
            ids, sizes = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), piece.take(ids)), " ")
            new = values(np.split(ids.to_numpy(), ends[1:-1]), texts)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *new], names=[*names, *[c for c, _ in columns]])

    return encoded.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(returning_memory(decode), schema)
