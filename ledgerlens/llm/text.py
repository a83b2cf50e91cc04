"""Vectorised word splitting and hashing of Arrow text columns.

A text's words are the runs of bytes other than space and the control
characters 0x09-0x0D, after lower-casing A-Z. UTF-8 never uses those bytes
inside a longer character, so splitting bytes equals splitting characters.
A NULL text counts as empty everywhere.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Work on about this many bytes of text at a time: arrays of 8-byte hashes stay small, and so does what idle workers keep.
SLICE_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields the first row's position, the run's bytes and the offsets of its
    rows in them (one more than rows). A longer text is a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def returning_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``task``, and behind its last batch the memory that Arrow keeps for later goes back to the system.

    Spark's Python workers wait for other tasks with all that they hold, while the JVM beside them works.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run


def word_spans(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text (one more than texts).

    ``spaces`` tells for each of the 256 byte values whether it parts words.
    """
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~spaces[data]
    starts = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = solid[1:-1][cuts]
    ends[cuts - 1] = solid[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    return _powers(base, max(2 * SLICE_BYTES, 1 << n.bit_length()))[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of 64-bit values; equal spans hash alike wherever they stand."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_ODD, len(values)), out=total[1:])
    shift = powers(pow(_ODD, -1, 1 << 64), len(values) + 1)
    return mix((total[ends] - total[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word."""
    return span_hashes(BYTE_KEYS[LOWER[data]], starts, ends)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text its distinct shingles of so many words, as sorted hashes; a shorter text is one shingle."""
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    n = len(hashes) - words + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(words if n > 0 else 0):
        rolled = mix(rolled + hashes[k : k + n] + np.uint64(k + 1))
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for h in hashes[a:b]:
                short = mix(np.array([short]) * np.uint64(3) + h)[0]
            out.append(np.array([short], dtype=np.uint64))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
