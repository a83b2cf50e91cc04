"""Operators on texts against plain Python versions, round trips and odd rows."""

import hashlib
import os
import re
import textwrap
import tracemalloc
import uuid
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import context_mixing, fingerprints, licences, line_dedup, lm_scores, mixing, phrase_memory, quality, tally, token_files, tokens, word_table
from ledgerlens.llm.text import byte_slices, word_spans
from ledgerlens.sources.scratch import shared_folder

ODD = [
    "", None, " ", "\n", "a\n\nb", "a \n b\t c", "x<|endoftext|>y <|endoftext|>  z", "don't  stop now   x y\n　z",
    "é\nà  b", "tab\tb\r\nc  ", "  lead", "DON'T É́ Σας 123 ①", "a \nb c\u0085 d\n e", "\x1c\x1d a\x1fb", "word " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD + ODD[:7])], "doc_id long, text string").cache()


def tokenizer(name):
    from tokenizers import Tokenizer

    text = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return text, Tokenizer.from_str(text)


def test_token_files_hold_the_tokenizers_ids(spark, docs):
    text, own = tokenizer("byte_bpe_50k.json")
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(docs, path, text)
    found, start = {r[0]: tuple(r)[1:] for r in token_files.read_token_files(spark, path).collect()}, 0
    for doc_id, value in docs.orderBy("doc_id").collect():
        ids = [*own.encode(value or "", add_special_tokens=False).ids, 0]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packed_ids_give_any_id():
    ids = np.random.default_rng(1).integers(0, [200, 70_000, 1 << 32] * 700, dtype=np.uint32)
    packed = token_files.PackedIds(token_files.pack_ids(ids))
    assert len(packed) == len(ids) and [packed[i] for i in range(0, len(ids), 7)] == ids[::7].tolist()
    for a, b in ((0, len(ids)), (5, 5), (513, 1600), (2099, 2100)):
        assert packed.read(a, b).tolist() == ids[a:b].tolist()
    assert len(token_files.PackedIds(token_files.pack_ids(ids[:0]))) == 0


def test_word_table_encodes_and_decodes_like_the_tokenizer(docs):
    text, own = tokenizer("word_bpe_49k.json")
    named = docs.withColumn("ids", F.lit("a column of that name"))
    for _, value, ids, decoded in word_table.decode_ids(word_table.encode_texts(named, text), text).collect():
        assert ids == own.encode(value or "", add_special_tokens=False).ids
        assert decoded == own.decode(ids, skip_special_tokens=False)


def test_scores_against_plain_counts(docs):
    known = docs.where("doc_id % 3 != 0").collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = {}
    for _, t in known:
        for w in split(t):
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in lm_scores.score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        words = split((ODD + ODD[:7])[r["doc_id"]])
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_model_probabilities_add_up_to_one():
    batch = pa.RecordBatch.from_arrays([pa.array(["abab", "abba", None, "cab"])], names=["text"])
    seen = np.zeros(257, np.int64)
    context_mixing.count_symbols(seen, batch)
    tree, counts = context_mixing.huffman(seen), np.zeros(2 * context_mixing.SLOTS, np.int64)
    context_mixing.count_decisions(tree)(counts, batch)
    model = context_mixing.build_model(tree, counts, batch.column("text"))
    keys = (np.arange(1, 258, dtype=np.uint64)) | np.uint64((97 + 1) << 9)
    for costs in context_mixing._costs(model, keys).T:
        assert np.exp(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_model_needs_little_memory_for_texts_without_repeats():
    """A made-up text of random numbers: hardly any run of bytes comes twice."""
    texts = pa.array([" ".join(f"{x:x}" for x in np.random.default_rng(2).integers(0, 1 << 32, 110_000))])
    batch, counts = pa.RecordBatch.from_arrays([texts], names=["text"]), np.zeros(2 * context_mixing.SLOTS, np.int64)
    seen = np.zeros(257, np.int64)
    context_mixing.count_symbols(seen, batch)
    tree = context_mixing.huffman(seen)
    model = context_mixing.Model(tree, np.zeros(context_mixing.SLOTS, np.float32), np.zeros(1 << 21, np.uint8), np.ones((3, 4, 3), np.float32))
    for task in (lambda: context_mixing.count_decisions(tree)(counts, batch), lambda: list(context_mixing.log10_probabilities(model, texts))):
        tracemalloc.start()
        task()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 150 * len(texts[0].as_py())


def test_tally_of_any_size(spark):
    def fold(total, batch):
        np.add.at(total, batch.column("id").to_numpy(), 1)

    size = tally.PIECE + 7
    assert tally.tally(spark.range(0, size, 3, 4), fold, size).tolist() == [int(k % 3 == 0) for k in range(size)]


def test_weights_are_learned_from_every_training_text(spark, monkeypatch):
    """Made-up texts of a few words each."""
    texts, learn, met = [f"text {k} of {k * k}" for k in range(450)], context_mixing._learn, []
    monkeypatch.setattr(context_mixing, "_learn", lambda x, gate, n, second: met.append(n.sum()) or learn(x, gate, n, second))
    lm_scores.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id") < 400)
    seen = np.zeros(257, np.int64)
    context_mixing.count_symbols(seen, pa.RecordBatch.from_arrays([pa.array(texts[:400])], names=["text"]))
    assert met == [seen @ context_mixing.huffman(seen).lengths] * 3


def test_phrases_are_cut_by_what_stands_before():
    texts = [f"Own{i} start " + " ".join(f"w{k}" for k in range(200)) + f" end{i}" for i in range(3)] + ["", " ", "one two  "]
    slices = list(byte_slices(pa.array(texts)))
    (_, data, offsets), = slices
    cut = phrase_memory.phrases(data, offsets)
    whole = re.sub("[A-Z]", lambda m: m[0].lower(), "\0".join(texts) + "\0")
    parts = [whole[a:b] for a, b in zip(cut.starts, [*cut.starts[1:], len(whole)], strict=True)]
    assert "".join(parts) == whole and [p[-1:] for p in parts].count("\0") == len(texts)
    assert all(whole[cut.starts[a] - 1] == "\0" for a in cut.first[1:-1]) and len(set(cut.hashes)) == len(set(parts))
    assert len(set(parts)) < len(parts) - 10  # the phrases of the shared middle


def test_memory_against_plain_mixing(spark):
    """Made-up phrases by number; their probabilities before are given."""
    rng = np.random.default_rng(3)
    texts = [[int(h) for h in rng.integers(0, 12 if r % 3 else 400, rng.integers(1, 9))] for r in range(60)]
    rows = [(r, r % 4 != 0, -2.0 * len(t), [(h, t.count(h), -2.0) for h in t]) for r, t in enumerate(texts)]
    found = {x["row"]: x for x in phrase_memory.remember(spark.createDataFrame(rows, f"row long, training boolean, score double, phrases {phrase_memory.PHRASE}")).collect()}
    learned = [h for r, t in enumerate(texts) if r % 4 for h in t]
    others = [[learned.count(h) - (t.count(h) if r % 4 else 0) for h in t] for r, t in enumerate(texts)]
    tries, hits = [0, 0], [0, 0]
    for r, t in enumerate(others):
        for before, n in zip([0, *t], t, strict=False):
            tries[before > 0] += r % 4 != 0
            hits[before > 0] += r % 4 != 0 and n > 0
    weight = [(h + 1) / (n + 100) for h, n in zip(hits, tries, strict=True)]
    for r, t in enumerate(others):
        p = [(1 - weight[b > 0]) * 0.01 + weight[b > 0] * n / len(learned) for b, n in zip([0, *t], t, strict=False)]
        assert found[r]["score"] == pytest.approx(np.log10(p).sum()) and found[r]["known"] == pytest.approx(np.mean(np.array(t) > 0))


def test_copies_cost_less_than_new_texts(spark):
    """Made-up texts of random words: 18 and 20 are held out, and 20 is a copy of 19."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"{x:x}" for x in rng.integers(0, 1 << 20, 300)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[-1]])), "doc_id long, text string")
    found = {r["doc_id"]: r for r in lm_scores.score_texts(docs, ~F.col("doc_id").isin(18, 20)).collect()}
    assert found[20]["known_share"] == 1 and found[19]["known_share"] == 0
    assert found[20]["bits_per_byte"] < 0.1 * found[18]["bits_per_byte"]
    none = lm_scores.score_texts(docs, F.lit(False)).agg(F.max("known_share"), F.count("score")).first()
    assert tuple(none) == (0, 21) and lm_scores.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_repeated_passages_stay_once(spark):
    """Made-up texts: one passage of several lines and one long line, between lines of each document's own."""
    passage = "\n".join(" ".join(f"p{i}w{k}" for k in range(18)) for i in range(4))
    long_line = " ".join(f"long{k}" for k in range(55))
    rows = [(i, f"heading\nown line {i}\n{passage}\nmore of {i}\n{long_line}\nend {i}", i) for i in range(4)] + [(9, None, 0), (10, "", 0), (11, "heading\nclean", 0)]
    found = {r[0]: r for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, removed_words int")).collect()}
    assert found[0]["text"] == rows[0][1]
    assert all(found[i]["text"] == f"heading\nown line {i}\nmore of {i}\nend {i}" and found[i]["removed_words"] == 127 for i in (1, 2, 3))
    assert [found[i]["text"] for i in (9, 10, 11)] == [None, "", "heading\nclean"]


def _own(doc: int, part: str, n: int) -> str:
    return " ".join(f"d{doc}{part}{k}" for k in range(n))


def test_only_rows_of_documents_are_kept_between_steps(spark, monkeypatch):
    """Made-up texts that share a long passage: its many runs of words are never written as a table."""
    kept, stage = [], line_dedup.stage
    monkeypatch.setattr(line_dedup, "stage", lambda df, name: kept.append(stage(df, name)) or kept[-1])
    rows = [(i, f"{_own(i, 'a', 40)} {_own(99, 'same', 300)}") for i in range(5)]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["removed_words"] for r in found.orderBy("doc_id").collect()] == [0, 300, 300, 300, 300]
    assert max(df.count() for df in kept) <= len(rows)


def test_runs_of_any_length_are_combined(spark):
    values = [k * 37 % 101 for k in range(60)]
    row = spark.range(1).select(F.array(*map(F.lit, values)).alias("v"))
    for size in (1, 2, 4, 5, 13, 21, 30):
        found = row.select(line_dedup._over_runs(F.col("v"), size, F.least)).first()[0]
        assert found[: 61 - size] == [min(values[k : k + size]) for k in range(61 - size)]


def test_repeated_passages_inside_lines(spark):
    """Made-up texts: a passage that begins and ends inside a line."""
    passage = " ".join(f"in{k}" for k in range(52))
    rows = [(i, f"{_own(i, 'a', 9)} {passage} {_own(i, 'b', 9)}") for i in range(3)]
    found = dict(line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert found == {0: rows[0][1]} | {i: f"{_own(i, 'a', 9)} {_own(i, 'b', 9)}" for i in (1, 2)}


def test_repeated_passages_of_short_lines(spark):
    """Made-up texts: passages of short lines between short lines of each document's own."""
    rows, left = [], []
    for size, lines in ((12, 5), (8, 8), (10, 10), (3, 17)):
        passage = "\n".join(" ".join(f"s{size}l{line}w{k}" for k in range(size)) for line in range(lines))
        for i in range(3):
            before, after = _own(i, f"x{size}x", 7), _own(i, f"y{size}y", 7)
            rows.append(f"{before}\n{passage}\n{after}")
            left.append(f"{before}\n{after}" if i else rows[-1])
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == left


def test_first_of_copies_and_of_overlapping_repeats_stays(spark):
    rows = [(1, "again " * 100), (2, " ".join(f"c{k}" for k in range(40))), (3, "a short copy"), (4, "a short copy")]
    rows += [(5, rows[1][1]), (6, f"x {rows[1][1]}\n")]
    found = {r[0]: r[1:] for r in line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (("again " * 30).strip(), 70), 2: (rows[1][1], 0), 3: ("a short copy", 0), 4: ("a short copy", 0), 5: ("", 40), 6: ("x", 40)}


def test_licences_in_any_spelling(spark):
    mit = licences.KNOWN_LICENCES[0][1]
    rows = [(1, "Copyright (c) 2001 Made Up\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")), (2, "A heading\nreleased under the M.I.T. Licence\n"), (3, "Released, under the MIT Licence!\nText"), (4, None), (5, "")]
    found = [tuple(r) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found) == [(1, "MIT", "document"), (3, "MIT", "line")]


def test_licences_inside_longer_documents(spark):
    """Made-up documents around real licence texts, with titles, other line breaks and text before and after."""
    folder = Path(licences.__file__).parent / "licence_texts"
    names = sorted(x.stem for x in folder.glob("*.txt"))
    rows = [(i, f"About this\n\n{(folder / f'{name}.txt').read_text()}\n\nThe end") for i, name in enumerate(names)]
    mit = licences.KNOWN_LICENCES[0][1]
    rows += [(50, f"MIT License\n\nCopyright (c) 2001 Made Up\n\n{mit}"), (51, "Intro\n" + "\n".join(textwrap.wrap(mit, 50)) + "\nmore")]
    rows += [(52, "Text\nCopyright 2001 Made Up. All rights reserved.\nText"), (53, mit[:-60]), (54, "Text\nAll rights reserved.")]
    found = {tuple(r) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, name, "passage") for i, name in enumerate(names)} <= found
    reserved = "LicenseRef-All-Rights-Reserved"
    assert {x for x in found if x[0] >= 50} == {(50, "MIT", "passage"), (51, "MIT", "passage"), (52, reserved, "line"), (54, reserved, "line")}


def test_short_notices_inside_lines(spark):
    """Made-up lines around short notices; a sentence that only begins like a notice is none."""
    texts = [
        "Released under the MIT License. See the file.", "See below. All rights reserved.", "Text. Licensed under\nthe MIT licence! More",
        "A heading\nLicensed under CC BY 4.0. More", "Copyright 2001 Made Up. Released under the MIT License.",
        "Released under the MIT License or another. All rights reserved by nobody.", "x \ue000 y", None, "",
    ]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    reserved = "LicenseRef-All-Rights-Reserved"
    assert sorted(map(tuple, found)) == [(0, "MIT", "sentence"), (1, reserved, "sentence"), (2, "MIT", "sentence"), (3, "CC-BY-4.0", "sentence"), (4, "MIT", "document")]


def test_many_lines_that_begin_like_a_licence(spark):
    """Each begin is looked at without the whole rest of a long text."""
    mit = licences.KNOWN_LICENCES[0][1]
    begin = " ".join(mit.split()[:licences.FIRST_WORDS])
    text = f"{begin} made up\n" * 2000 + mit + "\n" + f"{begin} made up\n" * 2000
    found = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert list(map(tuple, found)) == [(1, "MIT", "passage")]


def test_mix_meets_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 50)] * 40 + [("b", 7)] * 10 + [("c", 3)] + [(None, 100)] * 9 + [("d", 0)] * 3)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    found = {r["source"]: r for r in mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert sum(r["target"] for r in found.values()) == pytest.approx(2973)
    assert all(abs(r["taken"] - r["target"]) <= 0.5 and r["target"] <= 3 * r["size"] for r in found.values())
    assert [found[s]["target"] for s in ("b", "c", "d")] == [210, 9, 0]
    assert mixed.where("taken > 3 * size").count() == 0
    assert mixing.mix_sources(spark.createDataFrame([], mixed.select("doc_id", "source", "size").schema)).count() == 0


def plain_targets(sizes, weights, most):
    """Share all words by weight; whoever gets too much keeps its most, and the others share the rest."""
    target, open_, left = {}, set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[k % len(weights)] for k in open_)
        full = {k for k in open_ if left * weights[k % len(weights)] / total > most * sizes[k]}
        if not full:
            return [target.get(k, left * weights[k % len(weights)] / total) for k in range(len(sizes))]
        target |= {k: most * sizes[k] for k in full}
        left -= sum(most * sizes[k] for k in full)
        open_ -= full
    return [target[k] for k in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[10, 20], [50] * 7, [0, 0, 9], [10, 20, 30, 1000], [0, 5, 0, 5, 0, 5, 800], [7], [3, 6, 9, 3, 6, 9, 90]])
def test_targets_with_ties_add_up(spark, sizes):
    table = spark.createDataFrame([(f"s{k:02}", n) for k, n in enumerate(sizes)], "source string, source_size long")
    found = [r["target"] for r in mixing.mixing_targets(table).orderBy("source").collect()]
    assert found == pytest.approx(plain_targets(sizes, (1, 2, 3), 3)) and sum(found) == pytest.approx(sum(sizes))


def test_encoder_keeps_a_fixed_size(monkeypatch):
    text, own = tokenizer("word_bpe_49k.json")
    monkeypatch.setattr(tokens, "MOST_PARTS", 64)
    monkeypatch.setattr(tokens, "MOST_IDS", 500)
    encoder = tokens.PartEncoder(text, word_spans)
    for value in [" ".join(f"w{k * k % 997}" for k in range(n)) for n in (5, 90, 90, 2000, 3, 90)]:
        (_, ids, ends), = encoder.encode(pa.array([value]))
        assert ids.tolist() == own.encode(value, add_special_tokens=False).ids and ends.tolist() == [0, len(ids)]


def test_encoder_remembers_many_rare_words(monkeypatch):
    given = []

    def one_id_each(_, parts):
        given.append(len(parts))
        return np.ones(len(parts), np.uint32), np.ones(len(parts), np.int64)

    monkeypatch.setattr(tokens, "encode_apart", one_id_each)
    encoder = tokens.PartEncoder(tokenizer("byte_bpe_50k.json")[0], tokens.spaced_spans)
    texts = pa.array([" ".join(f"{k:x}" for k in range(n, n + 50_000)) for n in range(0, 400_000, 50_000)])
    for _ in range(2):
        before = sum(given)
        list(encoder.encode(texts))
    assert before >= 400_000 and sum(given) - before < before / 3


def test_encoder_beside_common_words_is_small():
    text, own = tokenizer("word_bpe_49k.json")
    known = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
    encoder = tokens.PartEncoder(text, word_spans, known)
    value = " ".join(f"w{k * k % 997}" for k in range(3000))
    (_, ids, _), = encoder.encode(pa.array([value]))
    assert ids.tolist() == own.encode(value, add_special_tokens=False).ids
    assert sum(x.nbytes for x in vars(encoder).values() if isinstance(x, np.ndarray)) < 10e6


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_share_texts_but_are_encoded_apart(name):
    text, own = tokenizer(name)
    given = []

    class Watched:
        get_added_tokens_decoder = own.get_added_tokens_decoder

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return own.encode_batch_fast(texts, **options)

    plain = [f" w{k * k}'s" for k in range(999)] + ["", "\n", "  é", "<|endoftext|"]
    for parts in (plain, [*plain, "a<|endoftext|>b<|startoftext|>"], []):
        ids, sizes = tokens.encode_apart(Watched(), [p.encode() for p in parts])
        expected = [own.encode(p, add_special_tokens=False).ids for p in parts]
        assert ids.tolist() == sum(expected, []) and sizes.tolist() == [len(x) for x in expected]
        if parts is plain:
            assert len(given) < 10


def test_fingerprints_of_edited_texts(docs):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.orderBy(F.desc("doc_id")).collect()]
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    for (doc_id, a), (_, b) in zip(rows, [*rows[1:], rows[0]], strict=True):
        edited = a[: len(a) - len(a) // 2] + b[: len(a) // 2]
        assert (found[doc_id]["n_chars"], found[doc_id]["edited_sha256"]) == (len(a), hashlib.sha256(edited.encode()).hexdigest())
    assert all(found[i]["fingerprint"] == found[i + len(ODD)]["fingerprint"] for i in range(7))
    words = [f"w{i * i % 977}" for i in range(600)]
    a, shifted, other = fingerprints.fingerprints(pa.array([" ".join(words), "xyz " + " ".join(words), " ".join(f"v{i * 7 % 991}x" for i in range(600))]))
    assert fingerprints.likeness(a, shifted) > 0.8 > 0.2 > fingerprints.likeness(a, other)


def test_quality_on_held_out_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held_out = quality.in_fold("doc_id", 5, 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels.where(~held_out))).where(held_out)
    rows = scored.join(labels, "doc_id").selectExpr("(score >= 0.3) = (quality = 1) as ok").collect()
    assert np.mean([r["ok"] for r in rows]) >= 0.9
    weights = quality.train(pa.array([], pa.string()), np.zeros(0, np.float32), 0.5)
    assert quality.predict(weights, pa.array([None, ""])).tolist() == [quality.predict(weights, pa.array([""]))[0]] * 2
