"""Retention summaries, attribution, intervals, unusual days and return chances against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import models, sessions, uncertainty, unusual
from ledgerlens.plans import jobs
from ledgerlens.plans import models as model_plans
from ledgerlens.plans import payments as payment_plans
from ledgerlens.plans import sessions as session_plans
from ledgerlens.sources.scratch import shared_folder
from ledgerlens.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_retention_between_months_from_summaries(spark, root, tmp_path):
    """Two extracts, one after the other, give what one with all events gives."""
    events, users, accounts = (read_table(spark, root, t) for t in ("app_events", "users", "accounts"))
    users = users.where("user_id % 5 != 0")
    out = f"{shared_folder(spark)}/summaries-{os.urandom(6).hex()}"
    for k, part in enumerate((events.where("event_id % 2 = 0"), events.where("event_id % 3 != 0 or event_id % 2 = 1"))):
        for name, table in (("app_events", part), ("users", users), ("accounts", accounts)):
            table.write.parquet(f"{tmp_path}/{k}/{name}.parquet")
        found = jobs.retention_between_months(spark, f"{tmp_path}/{k}", out)
    active = defaultdict(set)
    segments = users.join(accounts, "account_id").select("user_id", "segment")
    for user, month, segment in events.where("user_id is not null").select("user_id", F.trunc("event_time", "month")).distinct().join(segments, "user_id", "left").collect():
        active[segment, month].add(user)
    want = {(s, a, b): (x, y) for (s, a), x in active.items() for (t, b), y in active.items() if s == t and a < b}
    rows = {tuple(r)[:3]: r for r in found.collect()}
    assert rows.keys() == want.keys() and None in {s for s, _ in active}
    for key, (x, y) in want.items():
        off = max(20, 0.02 * len(x | y))
        exact = (len(x), len(x & y), len(y - x))
        assert all(abs(a - b) <= off for a, b in zip(exact, tuple(rows[key])[3:6], strict=True))
        assert rows[key]["retention_rate"] == rows[key]["retained_users"] / rows[key]["from_users"]


def made_up_events(spark, walks):
    """One session per user; events are a minute apart."""
    rows = [(100 * u + k, u, T0 + dt.timedelta(minutes=k), name, None, None, T0) for u, walk in enumerate(walks) for k, name in enumerate(walk)]
    return spark.createDataFrame(rows, SCHEMAS["app_events"])


def test_attribution_equals_simulated_walks(spark):
    """Chances from the linear system against the plain sum over all walks of up to 400 steps."""
    pick = random.Random(4)
    walks = [[pick.choice(["view", "click", "search", "purchase", "Purchase", None]) for _ in range(pick.randint(1, 9))] for _ in range(80)]
    found = {r["event_name"]: r for r in sessions.purchase_attribution(made_up_events(spark, walks)).collect()}
    kept = [[n for n in w if n is not None] for w in walks]
    kept = [w[: w.index("purchase") + 1] if "purchase" in w else w for w in kept if w]
    starts = Counter(w[0] for w in kept)
    steps = defaultdict(Counter)
    for w in kept:
        for a, b in zip(w, [*w[1:], None], strict=True):
            steps[a][b] += 1

    def reach(without):
        at = {n: c / len(kept) for n, c in starts.items()}
        total = 0.0
        for _ in range(400):
            total += at.pop("purchase", 0)
            after = defaultdict(float)
            for a, p in at.items():
                if a != without:
                    for b, c in steps[a].items():
                        if b is not None:
                            after[b] += p * c / sum(steps[a].values())
            at = after
        return total

    won = sum("purchase" in w for w in kept)
    assert reach(None) == pytest.approx(won / len(kept))
    effects = {n: 1 - reach(n) / reach(None) for n in {x for w in kept for x in w} - {"purchase"}}
    assert found.keys() == effects.keys()
    for name, effect in effects.items():
        assert found[name]["removal_effect"] == pytest.approx(effect)
        assert found[name]["attributed_purchases"] == pytest.approx(effect / sum(effects.values()) * won)
        assert found[name]["sessions"] == sum(name in w for w in kept)


def test_attribution_without_purchases(spark):
    rows = sessions.purchase_attribution(made_up_events(spark, [["view", "click"], ["view"]])).collect()
    assert {tuple(r) for r in rows} == {("view", 2, None, None), ("click", 1, None, None)}
    assert sessions.purchase_attribution(made_up_events(spark, [["view"]]).limit(0)).count() == 0


def test_intervals_equal_drawing_users():
    pick = np.random.default_rng(1)
    whole = pick.integers(1, 6, 400)
    parts = pick.binomial(whole, 0.3)
    drawn = pick.integers(0, 400, (20_000, 400))
    want = np.percentile(parts[drawn].sum(1) / whole[drawn].sum(1), [2.5, 97.5])
    groups = Counter(zip(parts.tolist(), whole.tolist(), strict=True))
    columns = (np.array(c) for c in zip(*[(p, w, n) for (p, w), n in groups.items()], strict=True))
    found = uncertainty.resampled_ratio(*columns, seed=3)
    assert np.abs(np.array(found) - want).max() < 0.05 * (want[1] - want[0])


def test_intervals_hold_the_rates(spark, root):
    rows = session_plans.rate_confidence_intervals(spark, root)
    found = sorted(map(tuple, rows.collect()))
    assert all(low <= rate <= high for *_, rate, low, high in found) and {r[0] for r in found} == {"retention", "conversion"}
    assert sorted(map(tuple, rows.collect())) == found


def test_odd_days_stand_out_of_a_weekly_pattern():
    week = np.array([100, 120, 90, 80, 300, 500, 10.0])
    calm = np.tile(week, 30)
    for day, amount in ((60, 0), (100, 5000), (150, 0)):
        odd = calm.copy()
        odd[day] = amount
        expected, found = unusual.expected_amounts(np.stack([calm, odd]))
        assert np.allclose(expected[0, 56:], calm[56:]) and not found[0].any()
        assert found[1, day] and np.array_equal(expected[0, : day + 1], expected[1, : day + 1], equal_nan=True)


def test_few_days_are_unusual(spark, root):
    rows = payment_plans.merchant_unusual_days(spark, root)
    later = rows.where(F.col("day") >= dt.date(2024, 2, 26)).agg(F.avg(F.col("is_unusual").cast("int")), F.count("expected"), F.count("*")).first()
    assert later[0] <= 0.05 and later[1] == later[2]


def test_return_probability_beats_the_mean_and_sees_no_future(spark, data_root):
    big = os.path.join(data_root, "sf0.1")
    rows = model_plans.customer_return_probability(spark, big).collect()
    returned = np.array([r["returned"] for r in rows], float)
    chance = np.array([r["return_probability"] for r in rows])
    assert len(rows) > 1000 and np.mean((chance - returned) ** 2) < np.var(returned)
    assert len({tuple(r)[1:5] for r in rows}) == len({tuple(r)[1:4] for r in rows})
    cutoff = dt.date(2025, 6, 30)
    past = read_table(spark, big, "purchases").where(F.col("order_date") <= F.lit(cutoff))
    again = {r["user_id"]: r["return_probability"] for r in models.customer_return_probability(past, cutoff).collect()}
    assert again == pytest.approx({r["user_id"]: r["return_probability"] for r in rows}, abs=1e-9)
