"""Table jobs and streams: reruns, restarts, late data and batch order.

Inputs are cut from the real extracts (by arrival order or by key) into a
fresh folder per test, so every case exercises the jobs on real rows.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import jobs, streams
from ledgerlens.sources import ingest
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import streams as stream_ops
from tests.compare import assert_matches, duck, rows_of_spark


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write_parts(src: str, name: str, dst: str, parts: int, order: str | None) -> list[str]:
    """Cut raw table ``name`` into ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(table_path(src, name))
    if order:
        table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_app_events_rerun_changes_nothing(spark, root):
    out = _scratch()
    first = rows_of_spark(jobs.ingest_app_events(spark, root, out))
    second = jobs.ingest_app_events(spark, root, out)
    assert rows_of_spark(second) == first
    assert second.groupBy("event_id").count().where("count > 1").isEmpty()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.where(F.col("reason").isNull()).isEmpty() and not quarantine.isEmpty()


def test_final_status_merges_new_events(spark, root, tmp_path_factory):
    out = _scratch()
    src = _scratch()
    parts = _write_parts(root, "payment_events", src, 2, None)
    payments = read_table(spark, root, "payments")
    ingest.transaction_final_status(payments, spark.read.parquet(parts[0]), out)
    merged = ingest.transaction_final_status(payments, spark.read.parquet(*parts), out)
    rerun = ingest.transaction_final_status(payments, spark.read.parquet(*parts), out)
    assert_matches(merged, duck(root), jobs.TRANSACTION_FINAL_STATUS_SQL)
    assert rows_of_spark(rerun) == rows_of_spark(merged)


def test_upsert_current_stock_is_order_independent(spark, root):
    src = _scratch()
    parts = _write_parts(root, "stock_levels", src, 3, "recorded_at")
    forward, backward = _scratch(), _scratch()
    for p in parts:
        ingest.upsert_current_stock(spark.read.parquet(p), forward)
    for p in reversed(parts):
        ingest.upsert_current_stock(spark.read.parquet(p), backward)
    a = ingest.upsert_current_stock(spark.read.parquet(parts[0]), forward)
    b = ingest.upsert_current_stock(spark.read.parquet(parts[-1]), backward)
    assert rows_of_spark(a) == rows_of_spark(b)
    assert_matches(a, duck(root), jobs.UPSERT_CURRENT_STOCK_SQL)


def test_sessions_table_refresh_with_late_events_equals_rebuild(spark, root):
    out = _scratch()
    events = read_table(spark, root, "app_events")
    late = F.col("ingested_at") > F.col("event_time") + F.expr("interval 1 hour")
    ingest.build_sessions_table(events.where(~late), out)
    refreshed = ingest.build_sessions_table(events, out)
    assert_matches(refreshed, duck(root), jobs.BUILD_SESSIONS_TABLE_SQL)


def test_saas_metrics_rerun_keeps_one_row_per_month(spark, root):
    out = _scratch()
    jobs.saas_monthly_metrics(spark, root, out)
    again = jobs.saas_monthly_metrics(spark, root, out)
    assert again.count() == again.select("month").distinct().count() == 24


@pytest.mark.parametrize(
    "name,table,order,sql",
    [
        ("dedup", "app_events", "ingested_at", streams.STREAMING_EVENT_DEDUP_SQL),
        ("sessions", "app_events", "ingested_at", streams.STREAMING_SESSIONIZE_EVENTS_SQL),
        ("dau", "app_events", "ingested_at", streams.STREAMING_DAILY_ACTIVE_USERS_SQL),
        ("rates", "payment_events", None, streams.STREAMING_AUTHORIZATION_RATES_SQL),
    ],
)
def test_stream_over_several_batches_with_restart(spark, root, name, table, order, sql):
    arriving, staged, out = _scratch(), _scratch(), _scratch()
    parts = _write_parts(root, table, staged, 4, order)

    def run():
        stream = stream_ops.table_stream(spark, arriving, table, max_files_per_trigger=1)
        ckpt = f"{out}/_checkpoint"
        if name == "dedup":
            return stream_ops.dedup_events(stream, out, ckpt)
        if name == "sessions":
            return stream_ops.sessionize_events(stream, out, ckpt)
        if name == "dau":
            return stream_ops.daily_active_users(stream, out, ckpt)
        return stream_ops.authorization_rates(stream, read_table(spark, root, "payments"), out, ckpt)

    for p in parts[:2]:
        os.link(p, os.path.join(arriving, os.path.basename(p)))
    run()  # first run stops when the first two files are drained
    for p in parts[2:]:
        os.link(p, os.path.join(arriving, os.path.basename(p)))
    result = run()  # restarted from the checkpoint, it picks up only the new files
    assert_matches(result, duck(root), sql)
