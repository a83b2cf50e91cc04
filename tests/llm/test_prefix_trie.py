"""The prefix trie against one built from Python lists."""

import hashlib
import random
import re
from collections import defaultdict

from ledgerlens.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(turns, ids):
    """``turns`` are (conv_id, turn, role, text); rows without an id are left out."""
    of = {c: [] for c in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            of.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    ways = {c: [t[2:] for t in sorted(rows)] for c, rows in of.items()}
    members = defaultdict(list)
    for conv, way in ways.items():
        for depth in range(len(way) + 1):
            members[tuple(way[:depth])].append(conv)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(ways[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def made_up_turns(seed, deep):
    """Made-up chats over few different turns, so that many share openings; one is very long."""
    pick = random.Random(seed)
    turn = lambda: (pick.choice(["user", "assistant", None]), pick.choice(["hi there", "yes", "a  b\tc", "", None, "x" * 70 + "1", "x" * 70 + "2"]))
    ways = {c: [turn() for _ in range(pick.choice([1, 2, 5, 9]))] for c in range(60)}
    long = [turn() for _ in range(deep)]
    ways |= {100: long, 99: long[: deep // 2] + [turn()], 98: long[:-1], 97: long} | {c: ways[3] for c in range(200, 240)}
    rows = [(c, pick.choice([0, 7]) + k if k else None, *t) for c, way in ways.items() for k, t in enumerate(way)]
    rows += rows[:5] + [(None, 1, "user", "no id")]
    pick.shuffle(rows)
    return rows


def check(spark, rows, ids):
    turns = spark.createDataFrame([(*r, 5) for r in rows], "conv_id long, turn long, role string, text string, depth long")
    named = spark.createDataFrame([(c,) for c in ids], "conv_id long")
    found = prefix_trie.prefix_trie(prefix_trie.turn_keys(turns), named).select(COLUMNS)
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_trie(rows, ids), key=key)


def test_equals_a_plain_trie(spark):
    check(spark, made_up_turns(1, 40), [-5, 3, 999])


def test_deep_conversations_take_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BAND", 3)
    monkeypatch.setattr(prefix_trie, "_STRETCH", 8)
    monkeypatch.setattr(prefix_trie, "_HOT", 20)
    check(spark, made_up_turns(2, 60), [])


def test_empty_table_and_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(prefix_trie.turn_keys(turns)).count() == 0
    check(spark, [], [4, 2])
