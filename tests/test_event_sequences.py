"""Frequent event sequences against a search through all subsequences of small sessions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from ledgerlens.operators.event_sequences import frequent_event_sequences, needed_places
from ledgerlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def subsequences(names, longest):
    return {tuple(c) for n in range(1, longest + 1) for c in itertools.combinations(names, n)}


def contains(longer, shorter):
    rest = iter(longer)
    return all(name in rest for name in shorter)


def expected(walks, share):
    walks = [w for w in ([n for n in walk if n is not None] for walk in walks) if w]
    counts = Counter(s for w in walks for s in subsequences(w, len(w)))
    often = {s: n for s, n in counts.items() if len(s) > 1 and n / len(walks) >= share}
    return {s: n for s, n in often.items() if not any(m == n and len(t) > len(s) and contains(t, s) for t, m in often.items())}


def made_up_events(spark, walks, minutes=1):
    """One session per user, made up for the test."""
    rows = [(1000 * u + k, u, T0 + dt.timedelta(minutes=minutes * k), name, None, None, T0) for u, walk in enumerate(walks) for k, name in enumerate(walk)]
    return spark.createDataFrame(rows * 2, SCHEMAS["app_events"])


@pytest.mark.parametrize("longest", [2, 8])
def test_equals_all_subsequences(spark, longest):
    """Also where the first search is too short, and with sessions over several hours."""
    pick = random.Random(7)
    names = ["view", "click", "View", "view ", None]
    walks = [[pick.choice(names) for _ in range(pick.randint(1, 9))] for _ in range(40)] + [["a", "b", "c", "d", "e", "a"]] * 3 + [[None]]
    found = frequent_event_sequences(made_up_events(spark, walks, minutes=25), longest=longest).collect()
    want = expected(walks, 0.05)
    assert {tuple(r["sequence"]): r["sessions"] for r in found} == want and len(found) == len(want)
    assert ("a", "b", "c", "d", "e", "a") in want and ("a", "b") not in want
    assert all(r["share"] == r["sessions"] / sum(any(w) for w in walks) for r in found)


def test_needed_places_keep_all_short_sequences():
    pick = random.Random(3)
    for _ in range(300):
        names = [pick.choice("aabc") for _ in range(pick.randint(0, 14))]
        longest, cut = pick.randint(1, 4), pick.randint(0, 14)
        parts = [[part[i] for i in needed_places(part, longest)] for part in (names[:cut], names[cut:])]
        left = sum(parts, [])
        left = [left[i] for i in needed_places(left, longest)]
        assert subsequences(left, longest) == subsequences(names, longest)


def test_long_session_counts_in_full(spark):
    """A name that comes only at the end of a long session is found, and the session is shortened."""
    walk = ["view", "click"] * 400 + ["purchase"]
    assert len(needed_places(walk, 8)) < 30
    found = frequent_event_sequences(made_up_events(spark, [walk, ["click", "purchase"], ["login"]]), least_share=0.5)
    assert [tuple(r) for r in found.collect()] == [(["click", "purchase"], 2, 2 / 3)]


def test_no_events(spark):
    assert frequent_event_sequences(spark.createDataFrame([], SCHEMAS["app_events"])).collect() == []
