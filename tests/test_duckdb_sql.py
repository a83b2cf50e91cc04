"""Each report job against the same result stated in DuckDB SQL, on clean and on odd data."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_matches, duck

MODULES = ["churn", "retention", "revenue", "periods", "sessions", "payments", "patterns", "hierarchy", "jobs", "streams", "accounts"]


def _pairs():
    for m in MODULES:
        try:
            mod = importlib.import_module(f"ledgerlens.plans.{m}")
        except ImportError:
            continue
        for name in sorted(dir(mod)):
            fn = getattr(mod, name)
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if callable(fn) and isinstance(sql, str):
                yield pytest.param(fn, sql, id=f"{m}.{name}")


PAIRS = list(_pairs())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_duckdb_sql(spark, root, job, sql):
    assert_matches(job(spark, root), duck(root), sql)
