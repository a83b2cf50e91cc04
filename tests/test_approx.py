"""Approximate reports within their stated error bounds of exact answers."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import approx, jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (0.02 * exact if exact >= 1000 else 20)


def test_daily_and_monthly_actives(spark, root):
    exact = {(g, p): n for g, p, n in duck(root).sql(approx.EXACT_DAILY_ACTIVE_USERS_SQL).fetchall()}
    got = {(r.grain, r.period): r.approx_users for r in approx.approx_daily_active_users(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_distinct_payers(spark, root):
    exact = {(m, p): n for m, p, n in duck(root).sql(approx.EXACT_DISTINCT_PAYERS_SQL).fetchall()}
    got = {(r.merchant_id, r.month): r.approx_payers for r in approx.approx_distinct_payers_per_merchant(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_heavy_hitters(spark, root):
    exact = duck(root).sql(approx.EXACT_USER_EVENT_COUNTS_SQL).fetchall()
    total = sum(n for _, n, _ in exact)
    got = {r.user_id: r.approx_events for r in approx.heavy_hitter_users(spark, root).collect()}
    for user, n, share in exact:
        if share >= 0.001:
            assert user in got and abs(got[user] - n) <= 0.0005 * total
        if share < 0.0005:
            assert user not in got


def test_session_quantiles_are_actual_durations_near_target_rank(spark, root):
    sessions = duck(root).sql(jobs.BUILD_SESSIONS_TABLE_SQL).df()
    sessions["month"] = sessions["session_start"].dt.to_period("M").dt.to_timestamp().dt.date
    got = approx.approx_session_duration_quantiles(spark, root).collect()
    assert {r.month for r in got} == set(sessions["month"])
    for r in got:
        durations = sorted(sessions.loc[sessions["month"] == r.month, "duration_minutes"])
        n = len(durations)
        assert r.sessions == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(value - d) < 1e-9 for d in durations)
            lo = sum(d < value - 1e-9 for d in durations)
            hi = sum(d <= value + 1e-9 for d in durations)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
