"""Scoring texts with a language model by online logistic context mixing.

Every byte of a lower-cased text, and its end, is a path of binary decisions in
a Huffman tree. For each decision, predictors with hashed contexts of
different lengths say how often either branch followed in the training texts. A
logistic mixer adds up their log odds, with weights gated by how much the
longest context has seen.

There are several sets of weights: for new texts, for texts close to the training
ones, and for foreign ones. Which set counts how much is refined online: after each
phrase of a text, the sets gain or lose by how well they predicted it, and only what
follows is predicted with the new shares. So probabilities over all texts add up to 1.

What a set of weights gives for a byte depends on the bytes just before it alone. It is
computed once for every distinct run of bytes in a slice of text.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.phrase_memory import Phrases, phrases
from ledgerlens.llm.text import LOWER, byte_slices

#: Bytes of context and the binary logarithm of the number of counters, for each predictor.
CONTEXTS = ((1, 16), (3, 20), (5, 21))
END = 256
GATES = 4
SETS = 3
#: The share of its weight that each set hands to the others after a phrase.
SWITCH = 0.02
#: Bytes of text worked on at a time, and runs of bytes or counters within: what is computed for those stays small.
SLICE = 1 << 21
BLOCK = 1 << 16

SLOTS = sum(1 << bits for _, bits in CONTEXTS)
#: While weights are learned, log odds count in steps of this size, and so many of them.
STEP = 0.5
LEVELS = 47
CASES = GATES * LEVELS ** len(CONTEXTS)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Tree(NamedTuple):
    """Paths of the Huffman tree: for each symbol its length, nodes and branches."""

    lengths: np.ndarray
    nodes: np.ndarray
    branches: np.ndarray


class Model(NamedTuple):
    """The tree, log odds of all counters, gates of the longest context's counters, and weights by set and gate."""

    tree: Tree
    odds: np.ndarray
    gates: np.ndarray
    weights: np.ndarray


def huffman(counts: np.ndarray) -> Tree:
    """The tree for symbol counts; symbols never seen get long paths, but get one."""
    heap = [(int(c) * 1000 + 1, k, [k]) for k, c in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    for node in range(len(counts) - 1):
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        for branch, side in enumerate((a, b)):
            for symbol in side[2]:
                paths[symbol].append((node, branch))
        heapq.heappush(heap, (a[0] + b[0], len(counts) + node, a[2] + b[2]))
    lengths = np.array([len(p) for p in paths])
    nodes, branches = np.zeros((2, len(counts), lengths.max()), np.int32)
    for symbol, path in enumerate(paths):
        nodes[symbol, : len(path)], branches[symbol, : len(path)] = np.array(path[::-1]).T
    return Tree(lengths, nodes.astype(np.uint64), branches.astype(bool))


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end: itself and the bytes before it in its text, 9 bits each; where each text begins."""
    text = np.insert(LOWER[data].astype(np.uint64), offsets[1:], END) + np.uint64(1)
    first = offsets + np.arange(len(offsets))
    out = text.copy()
    for back in range(1, CONTEXTS[-1][0] + 1):
        out[back:] |= text[:-back] << np.uint64(9 * back)
    for k in range(CONTEXTS[-1][0]):  # nothing stands before a text
        at = first[:-1] + k
        out[at[at < first[1:]]] &= np.uint64((1 << 9 * (k + 1)) - 1)
    return out, first


def _blocks(size: int) -> Iterator[slice]:
    return (slice(k, min(k + BLOCK, size)) for k in range(0, size, BLOCK))


def decisions(tree: Tree, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """How many decisions each run's last symbol takes; of every decision the branch and each predictor's counter."""
    symbol = (keys & np.uint64(511)).astype(np.int64) - 1
    sizes = tree.lengths[symbol]
    path = np.repeat(symbol * tree.nodes.shape[1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    node, taken = (tree.nodes.ravel()[path] + np.uint64(1)) * _K1, tree.branches.ravel()[path]
    slots = []
    for order, bits in CONTEXTS:
        context = (keys >> np.uint64(9) & np.uint64((1 << 9 * order) - 1)) * _K2
        mixed = (np.repeat(context ^ context >> np.uint64(32), sizes) ^ node) * _K1
        slots.append((mixed >> np.uint64(64 - bits)).astype(np.int64))
    return sizes, taken, slots


def count_symbols(total: np.ndarray, batch: pa.RecordBatch) -> None:
    for _, data, _ in byte_slices(batch.column("text"), SLICE):
        total[:256] += np.bincount(LOWER[data], minlength=256)
    total[END] += batch.num_rows


def _met(tree: Tree, keys: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the decisions of a block of runs at a time: how often each is taken, which branch follows, and its counters."""
    starts = np.cumsum([0, *(1 << bits for _, bits in CONTEXTS[:-1])])
    for some in _blocks(len(keys)):
        sizes, taken, slots = decisions(tree, keys[some])
        yield np.repeat(times[some], sizes), taken, np.stack([at + slot for at, slot in zip(starts, slots, strict=True)]).astype(np.int32)


def _count(total: np.ndarray, times: np.ndarray, taken: np.ndarray, slots: np.ndarray) -> None:
    """Add to every counter how often it was met, and behind those how often the second branch followed."""
    times = times.astype(total.dtype)
    for slot in slots:
        np.add.at(total, slot.astype(np.int64), times)
        np.add.at(total, SLOTS + slot[taken].astype(np.int64), times[taken])


def count_decisions(tree: Tree):
    """A fold that counts for every counter how often it was met, and behind those how often the second branch followed."""

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, data, offsets in byte_slices(batch.column("text"), SLICE):
            for met in _met(tree, *np.unique(runs(data, offsets)[0], return_counts=True)):
                _count(total, *met)

    return count


def _odds(met: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (np.log(second + 0.2) - np.log(met - second + 0.2)).astype(np.float32)


def _gate(met: np.ndarray) -> np.ndarray:
    return ((met > 0).astype(np.uint8) + (met > 2) + (met > 20)).astype(np.uint8)


def _learn(x: np.ndarray, gate: np.ndarray, met: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Weights of a logistic mixer for each gate, by Newton's method."""
    start = 1 / x.shape[1]
    weights = np.full((GATES, x.shape[1]), start)
    for g in range(GATES):
        own, n, hits = x[gate == g], met[gate == g], second[gate == g]
        for _ in range(8 if len(own) else 0):
            p = 1 / (1 + np.exp(-own @ weights[g]))
            slope = (own * (n * p * (1 - p))[:, None]).T @ own + np.eye(own.shape[1])
            weights[g] -= np.linalg.solve(slope, own.T @ (n * p - hits) + weights[g] - start)
    return weights


def _levels(met: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The log odds of counters in steps, from 0 on."""
    most = LEVELS // 2
    return (np.clip(np.rint(_odds(met, second) / STEP), -most, most) + most).astype(np.uint8)


def count_cases(tree: Tree, counts: np.ndarray) -> Callable[[np.ndarray, pa.RecordBatch], None]:
    """A fold that counts, over all decisions of all texts, what the predictors say and which branch follows.

    A case is a gate and each predictor's log odds, in steps. Cases for new texts come first: there, what some texts
    have themselves is taken away from the counters. In those for close texts it stays. Each case has a count for either branch.
    """
    met, second = counts[:SLOTS].astype(np.float32), counts[SLOTS:].astype(np.float32)
    close, gates = _levels(met, second), _gate(met)
    most = min(SLICE, int(counts[: 1 << CONTEXTS[0][1]].sum()) >> 8)  # bytes: about a sixtieth of all texts

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        own, new, new_gates = np.zeros(2 * SLOTS, np.float32), np.empty_like(close), np.empty_like(gates)
        for _, data, offsets in byte_slices(batch.column("text"), most):
            texts = list(_met(tree, *np.unique(runs(data, offsets)[0], return_counts=True)))
            own[:] = 0
            for found in texts:
                _count(own, *found)
            for here in _blocks(SLOTS):
                rest = np.maximum(met[here] - own[:SLOTS][here], 0)
                new[here] = _levels(rest, np.minimum(np.maximum(second[here] - own[SLOTS:][here], 0), rest))
                new_gates[here] = _gate(rest)
            for times, taken, slots in texts:
                for k, (levels, gate) in enumerate(((new, new_gates), (close, gates))):
                    case = np.zeros(len(times), np.int64)
                    for slot in slots:
                        case = case * LEVELS + levels[slot]
                    np.add.at(total, 2 * (k * CASES + case * GATES + gate[slots[-1]]) + taken, times)

    return count


def _add_up(texts: pa.Array, fold: Callable[[np.ndarray, pa.RecordBatch], None], size: int) -> np.ndarray:
    total = np.zeros(size, np.int64)
    fold(total, pa.RecordBatch.from_arrays([texts], names=["text"]))
    return total


def build_model(tree: Tree, counts: np.ndarray, texts: pa.Array | DataFrame, add_up: Callable[..., np.ndarray] = _add_up) -> Model:
    """Turn counts into log odds and learn the sets of weights from all training texts.

    ``add_up`` lets a fold count over ``texts``. One set is learned from the cases for new texts, one from those for close
    ones, and one, for foreign texts, from the first without the longest context.
    """
    new, close = add_up(texts, count_cases(tree, counts), 4 * CASES).reshape(2, CASES, 2)
    weights = []
    for branches, used in ((new, len(CONTEXTS)), (close, len(CONTEXTS)), (new, len(CONTEXTS) - 1)):
        met, second = branches.sum(axis=1), branches[:, 1]
        cases = np.flatnonzero(met)
        *levels, gate = np.unravel_index(cases, (*[LEVELS] * len(CONTEXTS), GATES))
        odds = (np.stack(levels, axis=1) - LEVELS // 2) * STEP * (np.arange(len(CONTEXTS)) < used)
        weights.append(_learn(odds, gate, met[cases], second[cases]))
    longest = counts[SLOTS - (1 << CONTEXTS[-1][1]) : SLOTS]
    return Model(tree, _odds(counts[:SLOTS], counts[SLOTS:]), _gate(longest), np.stack(weights).astype(np.float32))


def _costs(model: Model, keys: np.ndarray) -> np.ndarray:
    """What each set of weights pays for the last symbol of each run, in natural logarithms."""
    out = np.empty((len(model.weights), len(keys)))
    for some in _blocks(len(keys)):
        sizes, taken, slots = decisions(model.tree, keys[some])
        sign, gate, at, inputs = np.where(taken, np.float32(-1), np.float32(1)), model.gates[slots[-1]].astype(np.int64), 0, []
        for (_, bits), slot in zip(CONTEXTS, slots, strict=True):
            inputs.append(model.odds[at + slot] * sign)
            at += 1 << bits
        for k, weights in enumerate(model.weights):
            odds = sum(w[gate] * x for w, x in zip(weights.T, inputs, strict=True))
            cost = np.maximum(odds, 0) + np.log(1 + np.exp(-np.abs(odds)))
            out[k, some] = np.add.reduceat(cost.astype(np.float64), np.cumsum(sizes) - sizes)
    return out.T


def _places(distinct: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands among the sorted distinct ones: a hash table finds most, a binary search the rest."""
    bits = np.uint64(64 - max(10, len(distinct).bit_length() + 2))
    table = np.zeros(1 << (64 - int(bits)), np.int32)
    table[(distinct * _K1 >> bits).astype(np.int64)] = np.arange(len(distinct))
    out = np.empty(len(keys), np.int32)
    for some in _blocks(len(keys)):
        own = keys[some]
        at = table[(own * _K1 >> bits).astype(np.int64)]
        missed = np.flatnonzero(distinct[at] != own)
        at[missed] = np.searchsorted(distinct, own[missed])
        out[some] = at
    return out


def _refined(costs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each phrase's cost, from what it costs by each set, when the sets' shares follow their success from phrase to phrase of a text."""
    sizes, total = np.diff(first), np.zeros(len(costs))
    shares = np.full((len(sizes), SETS), 1 / SETS)
    for k in range(sizes.max()):
        on = np.flatnonzero(sizes > k)
        now = costs[first[on] + k]
        least = now.min(axis=1, keepdims=True)
        won = shares[on] * np.exp(least - now)
        paid = won.sum(axis=1, keepdims=True)
        total[first[on] + k] = (least - np.log(paid))[:, 0]
        shares[on] = won / paid * (1 - SWITCH) + SWITCH / SETS
    return total


def log10_probabilities(model: Model, texts: pa.Array) -> Iterator[tuple[Phrases, np.ndarray]]:
    """The phrases of some whole texts at a time, and the decimal logarithm of each phrase's probability after those before it."""
    for _, data, offsets in byte_slices(texts, SLICE):
        keys, cut = runs(data, offsets)[0], phrases(data, offsets)
        distinct = np.sort(keys)
        distinct = distinct[np.append(True, distinct[1:] != distinct[:-1])]
        places = _places(distinct, keys)
        costs = np.stack([np.add.reduceat(one[places], cut.starts) for one in _costs(model, distinct).T], axis=1)
        yield cut, -_refined(costs, cut.first) / np.log(10)
