"""A byte-level convolutional network that tells good texts from junk.

Every document is cut into chunks of 128 bytes that overlap by half, from its
first byte to its last. Learned filters of 8 bytes run over each chunk and are
averaged there. Together with the chunk's strongest self-repetition they feed
hidden units; each unit keeps its largest value over all chunks, and a
logistic unit turns those into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import byte_slices, returning_memory

BLOCK = 64
STEP = 4
WIDTH = 8
FILTERS = 16
HIDDEN = 16
LAGS = range(1, 25)
#: Texts with a lower score are rejected.
KEEP = 0.3

Weights = dict[str, np.ndarray]


def _blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text padded with zeros to whole blocks and one more; where its blocks begin."""
    sizes = np.diff(offsets)
    first = np.concatenate([[0], np.cumsum(-(-sizes // BLOCK) + 1)])
    out = np.zeros(first[-1] * BLOCK, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * BLOCK - offsets[:-1], sizes)] = data
    return out, first


def _repetition(blocks: np.ndarray) -> np.ndarray:
    """For each chunk the largest share of bytes that equal the one a fixed number of bytes before."""
    best = np.zeros(len(blocks) // BLOCK - 1, np.float32)
    for lag in LAGS:
        same = np.zeros(len(blocks), bool)
        np.equal(blocks[lag:], blocks[:-lag], out=same[lag:])
        same &= blocks != 0
        share = same.reshape(-1, BLOCK).sum(axis=1, dtype=np.float32)
        np.maximum(best, share[:-1] + share[1:], out=best)
    return best / (2 * BLOCK)


def _filtered(w: Weights, blocks: np.ndarray) -> np.ndarray:
    """The filters' output at every step, not below 0."""
    x = w["bytes"][blocks].reshape(-1, STEP * WIDTH)
    out = x @ w["near"] + w["bias"]
    out[:-1] += x[1:] @ w["far"]
    return np.maximum(out, 0, out=out)


def _chunks(w: Weights, blocks: np.ndarray) -> np.ndarray:
    per_block = _filtered(w, blocks).reshape(-1, BLOCK // STEP, FILTERS).mean(axis=1)
    return np.hstack([(per_block[:-1] + per_block[1:]) / 2, _repetition(blocks)[:, None]])


def _forward(w: Weights, data: np.ndarray, offsets: np.ndarray) -> tuple:
    """Blocks, chunks, the hidden units' largest values and their chunks, and the log odds, for some texts."""
    blocks, first = _blocks(data, offsets)
    chunks = _chunks(w, blocks) if len(blocks) > BLOCK else np.zeros((1, FILTERS + 1), np.float32)
    chunks = np.vstack([chunks, np.zeros((1, FILTERS + 1), np.float32)])
    chunks[first[1:] - 1] = 0  # a text's last block begins no chunk
    hidden = np.maximum(chunks @ w["hidden"] + w["hidden_bias"], 0)
    top = np.maximum.reduceat(hidden, first[:-1], axis=0)
    return blocks, first, chunks, hidden, top, top @ w["out"] + w["out_bias"]


def _gradients(w: Weights, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean log loss; they only flow through the chunks that gave a largest value."""
    blocks, first, chunks, hidden, top, odds = _forward(w, data, offsets)
    error = ((1 / (1 + np.exp(-odds)) - labels) / len(labels)).astype(np.float32)
    units = np.arange(HIDDEN)
    at = np.array([a + hidden[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:], strict=True)])
    chosen, row = np.unique(at, return_inverse=True)
    to_hidden = np.zeros((len(chosen), HIDDEN), np.float32)
    np.add.at(to_hidden, (row.reshape(at.shape), units), error[:, None] * w["out"] * (top > 0))
    to_chunk = (to_hidden @ w["hidden"].T)[:, :FILTERS] / (2 * BLOCK // STEP)
    to_chunk[np.isin(chosen, first[1:] - 1)] = 0
    step = 2 * BLOCK // STEP
    padded = np.concatenate([blocks, np.zeros(2 * BLOCK, np.uint8)])
    patch = padded[chosen[:, None] * BLOCK + np.arange(2 * BLOCK + STEP)]
    x = w["bytes"][patch].reshape(len(chosen), step + 1, STEP * WIDTH)
    near, far = x[:, :-1].reshape(-1, STEP * WIDTH), x[:, 1:].reshape(-1, STEP * WIDTH)
    to_filter = np.repeat(to_chunk, step, axis=0) * (near @ w["near"] + far @ w["far"] + w["bias"] > 0)
    to_bytes = np.zeros_like(x)
    to_bytes[:, :-1] += (to_filter @ w["near"].T).reshape(len(chosen), step, -1)
    to_bytes[:, 1:] += (to_filter @ w["far"].T).reshape(len(chosen), step, -1)
    per_byte, values = to_bytes.reshape(-1, WIDTH), patch.ravel()
    return {
        "bytes": np.stack([np.bincount(values, per_byte[:, k], 256) for k in range(WIDTH)], axis=1),
        "near": near.T @ to_filter,
        "far": far.T @ to_filter,
        "bias": to_filter.sum(axis=0),
        "hidden": chunks[chosen].T @ to_hidden,
        "hidden_bias": to_hidden.sum(axis=0),
        "out": top.T @ error,
        "out_bias": error.sum(),
    }


def train(texts: pa.Array, labels: np.ndarray, share: float, passes: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 5) -> Weights:
    """Fit the network to labelled texts. ``share`` is the share of label 1 among all texts, which scores shall reflect."""
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {
        "bytes": draw(256, WIDTH) * 16, "near": draw(STEP * WIDTH, FILTERS), "far": draw(STEP * WIDTH, FILTERS), "bias": np.zeros(FILTERS, np.float32),
        "hidden": draw(FILTERS + 1, HIDDEN) * 2, "hidden_bias": np.full(HIDDEN, 0.1, np.float32), "out": draw(HIDDEN), "out_bias": np.zeros((), np.float32),
    }
    mean, square, steps = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    if len(labels) and 0 < labels.mean() < 1:
        total = passes * -(-len(labels) // batch)
        for _ in range(passes):
            order = random.permutation(len(labels))
            for k in range(0, len(order), batch):
                rows, steps = order[k : k + batch], steps + 1
                _, data, offsets = next(byte_slices(texts.take(pa.array(rows)), 1 << 62))
                for name, g in _gradients(w, data, offsets, labels[rows]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g * g
                    scaled = mean[name] / (1 - 0.9**steps) / (np.sqrt(square[name] / (1 - 0.99**steps)) + 1e-8)
                    w[name] = (w[name] - rate * (1 - steps / (total + 1)) * scaled).astype(np.float32)
    known = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    w["out_bias"] = np.float32(w["out_bias"] + np.log(share / (1 - share)) - np.log(known / (1 - known)))
    return w


def predict(w: Weights, texts: pa.Array) -> np.ndarray:
    """The probability of label 1 for each whole text, to six decimals; single precision holds no more."""
    found = [_forward(w, data, offsets)[-1] for _, data, offsets in byte_slices(texts)]
    return np.round(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *found]).astype(np.float64))), 6)


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 3000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Weights:
    """Train on at most ``most`` texts of each label, drawn by a hash of their ids; rows without a label are left out.

    With one label only, or none, every text gets the same score.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    known = known.join(docs.select(F.col(id_col).alias("id")).distinct(), "id")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = F.xxhash64("id", F.lit(1))
    drawn = known.where("label = 0").orderBy(order, "id").limit(most).union(known.where("label = 1").orderBy(order, "id").limit(most))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(drawn), "id")
    rows = rows.toArrow().combine_chunks().sort_by([("id", "ascending"), ("label", "ascending"), ("text", "ascending")])
    total = sum(counts.values())
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.float32), counts.get(1, 0) / total if total else 0.5)


def score_quality(docs: DataFrame, weights: Weights, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the probability that a text is good, computed over all of its bytes. NULL counts as empty."""
    names = [c for c in docs.columns if c != out]
    schema = docs.select(*[F.col(f"`{c}`") for c in names], F.lit(0.0).alias(out)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(predict(weights, batch.column(text_col)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], scores], names=[*names, out])

    return docs.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(returning_memory(score), schema)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
