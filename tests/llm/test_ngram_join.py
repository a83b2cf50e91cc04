import random
import re

import corpus_pipeline
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.ngram_join import near_duplicates


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    names = {}
    for (key, _), g in zip(rows, group, strict=True):
        names[g] = min(key, names.get(g, key))
    return {key: (len(s), names[g]) for (key, _), s, g in zip(rows, sets, group, strict=True)}


def made_up_rows():
    """Made-up texts: groups of edited copies around either side of the threshold, exact copies, a shared heading and odd rows."""
    random.seed(3)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(4))
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE two", "one two three", "two one"]
    for _ in range(12):
        base = ["shared", "heading", "of", "many", "texts"] + [word() for _ in range(random.choice([12, 60, 200]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(random.choice([0, 0, 1, 2, 4])):
                copy[random.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    ids = random.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    for words, percent in ((3, 90), (5, 80)):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, words, percent).collect()}
        assert found == brute_force(rows, words, percent)


def test_repeated_and_null_ids(spark):
    text = "some words that make up a text of several shingles"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "quite another text"), (None, None)], "doc_id long, text string")
    found = sorted(((r[0] or 0, r[1], r[2]) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(0, 0, None), (0, 6, 1), (1, 6, 1), (1, 6, 1), (2, 1, 2)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_one_row_of_each_group_stays(spark):
    """Made-up texts: repeated rows, and an id that a near copy shares with a text of its own."""
    text, clean = (" ".join(f"{x}{k}" for k in range(80)) for x in "ab")
    rows = [(1, text)] * 3 + [(5, f"{text} more"), (5, clean), (7, clean), (None, clean), (8, ""), (9, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, text), (5, clean), (8, ""), (9, None)], key=str)
