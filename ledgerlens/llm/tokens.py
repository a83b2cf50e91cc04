"""Token ids of whole texts, with every distinct piece of text encoded as seldom as possible.

Byte-pair encoding works inside words, so a text's ids are the ids of its parts
one after the other, as long as it is cut only where the tokenizer's own rules
cut as well. Each task looks its parts up by hash and lets the tokenizer encode
only those it has not met yet.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from ledgerlens.llm.text import BYTE_KEYS, IS_SPACE, byte_slices, span_hashes

Spans = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

#: Parts and ids that one Python worker remembers: about 67 MB. Large corpora have millions of rare words, and
#: encoding one again costs far more than finding it.
MOST_PARTS = 1 << 21
MOST_IDS = 1 << 23
#: The share of both that a worker needs if it is given the common words: about 8 MB.
SHARE_BESIDE_KNOWN = 8
#: Parts given to the tokenizer in one call, and in one text of that call.
ENCODED_AT_ONCE = 1 << 12
PARTS_IN_TEXT = 1 << 8


def spaced_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts for byte-level tokenizers that keep white space: each word with the white space before it.

    A single line break or tab between words is a part of its own. There is no cut
    beside characters that may be white space outside ASCII. Together the parts
    are the whole text.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    two, one = padded[:n], padded[1 : n + 1]
    space, space_one, space_two = IS_SPACE[data], IS_SPACE[one], IS_SPACE[two]
    plain = (one < 0x80) | ((two >= 0xC3) & (two <= 0xDF))
    begins = space & ~space_one & plain
    begins |= ~space & (data < 0x80) & space_one & (one != 0x20) & ~space_two & (two < 0x80) & (two > 0)
    begins[offsets[:-1][offsets[:-1] < n]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], n), np.searchsorted(starts, offsets)


@functools.lru_cache(maxsize=1)
def load_tokenizer(text: str):
    """The tokenizer of a file's text, without truncation and padding; one for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_apart(tokenizer, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all parts, each encoded as a text of its own, and how many ids each part has.

    A text costs the tokenizer more than a word does. So parts share texts, with an added token behind each part: there
    the tokenizer cuts before it applies any other rule. If a part contains that token, all are encoded one by one.
    """
    added = tokenizer.get_added_tokens_decoder()
    if added and not any(x.normalized or x.single_word or x.lstrip or x.rstrip for x in added.values()):
        mark, token = next(iter(added.items()))
        end = token.content.encode()
        texts = [(end.join(parts[k : k + PARTS_IN_TEXT]) + end).decode() for k in range(0, len(parts), PARTS_IN_TEXT)]
        found = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
        ends = np.flatnonzero(ids == mark)
        if len(ends) == len(parts):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
    found = [x.ids for x in tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False)]
    return np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)


class PartEncoder:
    """Encodes slices of text part by part and remembers what it has encoded.

    What it remembers has a fixed size in bytes: each hash has one place in a table, where a newer part
    replaces an older one, and ids fill one array that starts afresh when it is full.
    ``known`` holds parts encoded beforehand: sorted hashes, where the ids of each
    start in a flat array, and the flat array. With them, less needs to be remembered.
    """

    def __init__(self, tokenizer: str, spans: Spans, known: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.tokenizer = load_tokenizer(tokenizer)
        self.spans = spans
        none = np.zeros(0, np.int64)
        self.known, self.known_starts, ids = known or (none.astype(np.uint64), np.zeros(1, np.int64), none.astype(np.uint32))
        self.known_sizes = np.diff(self.known_starts)
        self.first = len(ids)
        share = SHARE_BESIDE_KNOWN if known else 1
        self.places = MOST_PARTS // share
        self.ids = np.zeros(self.first + MOST_IDS // share, np.uint32)
        self.ids[: self.first] = ids
        self.hashes = np.zeros(self.places, np.uint64)
        self.begins = np.zeros(self.places, np.uint32)
        self.sizes = np.zeros(self.places, np.int32)
        self.used = self.first

    def _make_room(self, most: int) -> None:
        """Have space for ``most`` more ids; only a text longer than the whole array makes it grow."""
        if self.used + most > len(self.ids):
            self.hashes[:] = 0
            self.used = self.first
            if self.first + most > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.first], np.zeros(most, np.uint32)])

    def _find(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of distinct parts begin, and how many they are; new parts are encoded."""
        begins, sizes = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            hit = self.known[at] == hashes
            begins[hit], sizes[hit] = self.known_starts[at[hit]], self.known_sizes[at[hit]]
        place = (hashes % np.uint64(self.places)).astype(np.int64)
        hit = (begins < 0) & (self.hashes[place] == hashes)
        begins[hit], sizes[hit] = self.begins[place[hit]], self.sizes[place[hit]]
        new, raw = np.flatnonzero(begins < 0), data.tobytes()
        for some in (new[k : k + ENCODED_AT_ONCE] for k in range(0, len(new), ENCODED_AT_ONCE)):
            ids, sizes[some] = encode_apart(self.tokenizer, [raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)])
            total = len(ids)
            begins[some] = self.used + np.cumsum(sizes[some]) - sizes[some]
            self.ids[self.used : self.used + total] = ids
            self.used += total
        self.hashes[place[new]], self.begins[place[new]], self.sizes[place[new]] = hashes[new], begins[new], sizes[new]
        return begins, sizes

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: the first one's position, all ids, and where each text's ids end (from 0 on)."""
        for first, data, offsets in byte_slices(texts):
            starts, ends, parts = self.spans(data, offsets)
            hashes = span_hashes(BYTE_KEYS[data], starts, ends)
            distinct, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            self._make_room(2 * len(data) + len(distinct))
            begins, sizes = self._find(data, distinct, starts[at], ends[at])
            begin, size = begins[inverse], sizes[inverse]
            total = np.concatenate([[0], np.cumsum(size)])
            where = np.repeat(begin - total[:-1], size) + np.arange(total[-1])
            yield first, self.ids[where], total[parts]


_ENCODERS: dict[tuple, PartEncoder] = {}


def worker_encoder(tokenizer: str, spans: Spans, known: Callable[[], tuple] = lambda: None, name: str = "") -> PartEncoder:
    """The encoder that all tasks of one Python worker share; ``name`` tells what ``known`` gives."""
    key = (hash(tokenizer), spans.__name__, name)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = PartEncoder(tokenizer, spans, known())
    return _ENCODERS[key]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text; tasks get the text, so executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
