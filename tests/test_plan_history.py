"""Terms of made-up subscriptions, with the expected rows written out by hand."""

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.plan_history import annual_revenue_retention, checked_changes, plan_history
from ledgerlens.sources.tables import SCHEMAS

D = dt.date


def _tables(spark):
    subs = [
        (1, 10, "pro", 5, Decimal(30), D(2024, 1, 15), None),
        (2, 10, "basic", 1, Decimal(10), D(2024, 2, 1), D(2024, 12, 31)),
        (3, 20, "basic", 1, None, D(2024, 3, 1), None),
        (4, 20, "late", 1, Decimal(7), D(2025, 3, 1), None),
        (5, 30, "wrong", 1, Decimal(9), D(2024, 5, 1), D(2024, 4, 1)),
    ]
    changes = [
        (1, 1, D(2024, 1, 1), "early", "early", Decimal(1), Decimal(1)),
        (2, 1, D(2025, 3, 10), "basic", "plus", Decimal(10), Decimal(20)),
        (3, 1, D(2025, 3, 10), "plus", "pro", Decimal(20), Decimal(30)),
        (4, 2, D(2024, 2, 1), "free", None, Decimal(0), Decimal(10)),
        (5, 2, D(2025, 1, 1), "basic", "x", Decimal(1), Decimal(2)),
        (6, 5, D(2024, 4, 15), "a", "b", Decimal(1), Decimal(2)),
    ]
    return spark.createDataFrame(subs + subs[:1], SCHEMAS["subscriptions"]), spark.createDataFrame(changes + changes[1:2], SCHEMAS["plan_changes"])


def test_periods_cover_each_term(spark):
    found = sorted(tuple(r) for r in plan_history(*_tables(spark)).collect())
    assert found == [
        (1, 1, 10, "basic", Decimal(10), D(2024, 1, 15), D(2025, 3, 9)),
        (1, 2, 10, "pro", Decimal(30), D(2025, 3, 10), None),
        (2, 1, 10, None, Decimal(10), D(2024, 2, 1), D(2024, 12, 31)),
        (3, 1, 20, "basic", None, D(2024, 3, 1), None),
        (4, 1, 20, "late", Decimal(7), D(2025, 3, 1), None),
    ]


def test_changes_that_cannot_apply_have_a_reason(spark):
    reasons = {r["change_id"]: r["reason"] for r in checked_changes(*_tables(spark)).collect()}
    assert reasons == {1: "before_start", 2: None, 3: None, 4: None, 5: "after_end", 6: "unknown_subscription"}


def test_upgrades_are_told_from_added_subscriptions(spark):
    rows = {r["month"]: tuple(r)[1:] for r in annual_revenue_retention(plan_history(*_tables(spark)), D(2025, 1, 1), D(2025, 12, 31)).collect()}
    assert len(rows) == 12
    assert rows[D(2025, 1, 1)] == (1, 10, 0, 0, 0, 0, 10, 1.0, 1.0)
    assert rows[D(2025, 3, 1)] == (2, 20, 20, 0, 7, 10, 37, 1.85, 1.0)
