"""Physical plans: built-in expressions only, no pair-producing joins, pushdown reaches the scans."""

from __future__ import annotations

import contextlib
import importlib
import io
import os

import pytest

MODULES = ["churn", "retention", "revenue", "periods", "sessions", "payments", "patterns", "approx"]


def _reports():
    for m in MODULES:
        mod = importlib.import_module(f"ledgerlens.plans.{m}")
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                yield pytest.param(fn, id=f"{m}.{name}")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("report", list(_reports()))
def test_plan_has_no_python_or_pairwise_join(spark, root, report):
    plan = _plan(report(spark, root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan, forbidden


@pytest.mark.parametrize(
    "module,name",
    [("patterns", "top_n_per_group"), ("patterns", "top_n_per_group_rank"), ("revenue", "top_accounts_by_mrr"),
     ("payments", "top_merchant_per_country"), ("patterns", "latest_with_previous")],
)
def test_top_n_is_a_group_limit_before_the_shuffle(spark, root, module, name):
    plan = _plan(getattr(importlib.import_module(f"ledgerlens.plans.{module}"), name)(spark, root))
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, root):
    from ledgerlens.plans import churn, periods

    plan = _plan(periods.daily_totals_filled(spark, root))
    assert "EqualTo(status,authorized)" in plan and "EqualTo(currency,EUR)" in plan
    scan = _plan(churn.activity_churn(spark, root))
    read = [line for line in scan.splitlines() if "ReadSchema" in line]
    assert read and all("props" not in line and "event_name" not in line for line in read)
