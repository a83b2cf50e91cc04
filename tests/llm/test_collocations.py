"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import pyarrow as pa

from ledgerlens.llm import collocations


def plain(rows, least, top, most_words=5):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, most_words + 1):
                counts.update((lang, tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    often = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    covered = {}
    for (lang, words), a in often.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, words[i : i + n])
                covered[part] = max(covered.get(part, 0), a)
    found = {}
    for (lang, words), a in often.items():
        if covered.get((lang, words), 0) >= a:
            continue
        n = totals[lang]
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, n))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, n, -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(rows)[:top], 1)
    )


def made_up_rows(seed=3):
    """Texts from a small vocabulary with copies, shared passages, odd white space and odd rows."""
    pick = random.Random(seed)
    vocabulary = ["the", "Of", "new", "york", "é", "straße", "x-1", "a" * 40, "ÀB", "don't"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ; ", "\r\n", " "]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice(gaps) for _ in range(n))
    passage = text(300)
    rows = [(pick.choice(["en", "de", None]), text(pick.randint(0, 200))) for _ in range(60)]
    rows += [("en", text(9) + passage + text(5)) for _ in range(12)] + [("de", passage)] * 7
    return rows + [("en", None), ("en", ""), ("de", " . ,, \n"), (None, "one"), ("fr", "the of " * 30)]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    for least, top in ((20, 50), (5, 2000)):
        found = sorted(map(tuple, collocations.collocations(docs, least=least, top=top).collect()))
        assert found == plain(rows, least, top) and found


def grams(text):
    """All phrases of up to five words in a text, counted through its chunks."""
    found = Counter()
    for _, chunks, seen, fresh in collocations.parse_chunks(pa.array([text]), 4):
        for chunk, before, new in zip(chunks.to_pylist(), seen.tolist(), fresh.tolist(), strict=True):
            words = re.findall(r"[^ \n]+", chunk)
            assert len(words) == before + new
            pieces = [piece for piece, line in enumerate(chunk.split("\n")) for _ in line.split(" ")]
            for n in range(1, 6):
                ends = range(max(before, n - 1), len(words))
                found.update(tuple(words[e - n + 1 : e + 1]) for e in ends if pieces[e - n + 1] == pieces[e])
    return found


def test_long_texts_are_read_in_parts(monkeypatch):
    texts = [t * 5 for _, t in made_up_rows(5) if t] + ["a " * 9000, "b" * 9000, " " * 9000, "a\n" * 9000, "c" * 4000 + " d " * 9]
    whole = [grams(t) for t in texts]
    monkeypatch.setattr(collocations, "SLICE_BYTES", 500)
    assert [grams(t) for t in texts] == whole
    assert sum(1 for _ in collocations.parse_chunks(pa.array(["a b " * 900]), 4)) > 3


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
