"""Jobs that stop between two writes and run again must end where an undisturbed run ends."""

import datetime as dt
import uuid

import pytest

from ledgerlens.operators.hierarchy import descendants
from ledgerlens.sources import ingest, sinks
from ledgerlens.sources.scratch import shared_folder
from ledgerlens.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 12)


def events(spark, *rows):
    """Made-up product events: (event_id, user_id, minutes after noon)."""
    made = [(e, u, T0 + dt.timedelta(minutes=m), "view", None, None, T0) for e, u, m in rows]
    return spark.createDataFrame(made, SCHEMAS["app_events"])


class Stopped(Exception):
    pass


@pytest.fixture
def out(spark):
    return f"{shared_folder(spark)}/restarts-{uuid.uuid4().hex}"


def stop_at(monkeypatch, name):
    def stopped(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(sinks, name, stopped)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_sessions_after_a_stop_before_the_merge(spark, out, monkeypatch):
    first, second = events(spark, (1, 1, 0), (2, 2, 5)), events(spark, (3, 1, 100), (4, 3, 7))
    for batch in (first, second):
        with monkeypatch.context() as patch:
            stop_at(patch, "merge_snapshot")
            with pytest.raises(Stopped):
                ingest.build_sessions_table(batch, out)
        found = ingest.build_sessions_table(batch, out)
    assert rows(found) == rows(ingest.build_sessions_table(first.union(second), f"{out}-whole"))
    assert found.count() == 4


def test_final_status_after_a_stop_before_the_merge(spark, out, monkeypatch):
    payments = spark.createDataFrame([(1,), (2,)], "txn_id long")
    failed = spark.createDataFrame([(1, T0, "failed", "x")], SCHEMAS["payment_events"])
    later = spark.createDataFrame([(1, T0 + dt.timedelta(hours=1), "authorized", None)], SCHEMAS["payment_events"])
    ingest.transaction_final_status(payments, failed, out)
    with monkeypatch.context() as patch:
        stop_at(patch, "merge_snapshot")
        with pytest.raises(Stopped):
            ingest.transaction_final_status(payments, later, out)
    found = {r["txn_id"]: r["is_authorized"] for r in ingest.transaction_final_status(payments, later, out).collect()}
    assert found == {1: True, 2: False}


def test_unfinished_writes_are_passed_over(spark, out):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    keep = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    for path in (f"{out}/t/load=0", f"{out}/s/snapshot=0.0", f"{out}/b/batch=0.0"):
        df.write.option(keep, "false").parquet(path)
    sinks.append_new(df, f"{out}/t", ["k"])
    sinks.append_new(df, f"{out}/t", ["k"])
    assert rows(sinks.read_loads(spark, f"{out}/t", df.schema)) == [(1,), (2,)]
    assert sinks.read_snapshot(spark, f"{out}/s") is None
    assert rows(sinks.write_snapshot(df, f"{out}/s")) == [(1,), (2,)]
    for _ in range(2):
        sinks.write_batch(df, f"{out}/b", 0)
    assert rows(sinks.read_batches(spark, f"{out}/b", df.schema)) == [(1,), (2,)]


def test_merges_write_only_what_changed(spark, out):
    """Against a plain dictionary: keys may be NULL and have several rows, and changes become a new version at times."""
    table, path = {}, f"{out}/m"
    schema = "k long, part long, v long"
    for step, keys in enumerate([range(40000), [3, None], [3, 50000], [None], range(0, 40000, 2), [7]]):
        update = {k: [(k, p, 10 * step + p) for p in range(1 + step % 2)] for k in keys}
        table |= update
        found = sinks.merge_snapshot(spark.createDataFrame(sum(update.values(), []), schema), path, ["k"], loads=step)
        want = sorted(sum(table.values(), []), key=str)
        assert sorted(map(tuple, found.collect()), key=str) == want
        assert sorted(map(tuple, sinks.read_snapshot(spark, path, ["k"]).collect()), key=str) == want
        assert sinks.covered_loads(spark, path) == step
        if step == 3:
            assert [len(x) for x in sinks._versions(spark, path)] == [1, 3]
            assert spark.read.parquet(sinks._versions(spark, path)[1][0][1]).count() == 4
    assert len(sinks._parts(spark, path, "snapshot")) == 2


def test_org_chart_deeper_than_a_hundred_levels(spark):
    org = spark.createDataFrame([(i, max(1, i - 1), f"n{i}") for i in range(1, 112)], "employee_id long, manager_id long, name string")
    assert descendants(org).count() == 110
