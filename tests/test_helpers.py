"""Shared helpers against brute-force versions on skewed, tie-heavy inputs."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_ratio, round_ratio_decimal
from ledgerlens.functions.ordering import ordered_index
from ledgerlens.functions.runs import label_runs


def _naive_runs(rows, gap):
    """Run numbers per key by walking each key's sorted positions."""
    out = {}
    by_key = {}
    for k, p, i in rows:
        by_key.setdefault(k, []).append((p, i))
    for k, items in by_key.items():
        items.sort()
        run, prev = 0, None
        for p, i in items:
            if prev is None or p - prev > gap:
                run += 1
            out[i] = run
            prev = p
    return out


def test_label_runs_matches_walk_on_a_hot_key(spark):
    rng = random.Random(7)
    rows, i = [], 0
    for key, n in [(1, 3000), (2, 40), (3, 1)]:  # key 1 holds most rows
        p = 0
        for _ in range(n):
            p += rng.choice([0, 0, 5, 10, 10, 11, 30])  # ties, exact-gap and over-gap steps
            rows.append((key, p, i))
            i += 1
    df = spark.createDataFrame(rows, "k long, pos long, id long")
    got = {r.id: r.run_number for r in label_runs(df, ["k"], "pos", 10, 64).collect()}
    assert got == _naive_runs(rows, 10)


def test_ordered_index_matches_sorted_positions(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 20), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, id long").repartition(7)
    got = {r.id: r.position for r in ordered_index(df, ["g"], [F.col("v"), F.col("id")]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((v, i) for gg, v, i in rows if gg == g)
        expected.update({i: pos for pos, (_, i) in enumerate(members, 1)})
    assert got == expected
    glob = {r.id: r.position for r in ordered_index(df, [], [F.col("id")]).collect()}
    assert glob == {i: i + 1 for i in range(2000)}


def test_round_ratio_is_exact_half_up(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10**12, 10**12), rng.choice([1, 2, 3, 7, 8, 16, 10**6 + 3])) for _ in range(500)]
    pairs += [(1, 8), (5, 1000), (-5, 1000), (1, 200000), (0, 5), (3, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    out = df.select("n", "d", round_ratio("n", "d", 4).alias("r"), round_ratio_decimal("n", "d", 2).alias("m"))
    for row in out.collect():
        if row.d == 0:
            assert row.r is None and row.m is None
            continue
        exact = Decimal(row.n) / Decimal(row.d)
        q4 = exact.copy_abs().quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP).copy_sign(exact)
        q2 = exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)
        assert row.r == float(q4)
        assert row.m == q2


def test_sessions_agree_with_spark_session_window(spark, data_root):
    """Spark's own session window merges gaps up to the limit; its start and event count must agree."""
    import os

    from ledgerlens.operators.sessions import sessionize
    from ledgerlens.sources import clean
    from ledgerlens.sources.tables import read_table

    events = read_table(spark, os.path.join(data_root, "sf0.01"), "app_events")
    ours = {(r.user_id, r.session_start, r.event_count) for r in sessionize(events).collect()}
    distinct = clean.earliest_user_events(events, ["event_id", "user_id", "event_time", "ingested_at"])
    theirs = (
        distinct.groupBy("user_id", F.session_window(F.col("event_time").cast("timestamp"), "30 minutes"))
        .agg(F.min("event_time").alias("start"), F.count("*").alias("n"))
        .collect()
    )
    assert ours == {(r.user_id, r.start, r.n) for r in theirs}
