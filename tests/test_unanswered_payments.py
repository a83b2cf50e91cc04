"""Payments without an authorization attempt, from two streams that arrive in batches."""

import datetime as dt
import uuid

import pytest

from ledgerlens.sources import sinks
from ledgerlens.sources.scratch import shared_folder
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import streams

T0 = dt.datetime(2024, 3, 31, 1)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


class Extracts:
    """A folder to which made-up payments and events arrive file by file."""

    def __init__(self, spark):
        self.spark, self.root, self.files = spark, f"{shared_folder(spark)}/arriving-{uuid.uuid4().hex}", 0

    def add(self, name, rows):
        self.files += 1
        self.spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{self.root}/{name}-{self.files}.parquet")

    def deliver(self, paid, tried):
        """``paid`` are (txn_id, time), ``tried`` are (transaction_id, time)."""
        self.add("payments", [(t, 5, 1, at, None, "EUR", "card", None) for t, at in paid])
        self.add("payment_events", [(t, at, None, None) for t, at in tried])

    def report(self, **options):
        read = lambda name: self.spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", "1").parquet(f"{self.root}/{name}-*.parquet")
        found = streams.unanswered_payments(read("payments"), read("payment_events"), f"{self.root}/out", f"{self.root}/checkpoint", **options)
        return sorted(r["txn_id"] for r in found.collect())


@pytest.fixture
def extracts(spark):
    return Extracts(spark)


def test_waits_for_late_events_and_resumes(extracts):
    hour = 60 * MINUTE
    paid = [(1, T0), (2, T0), (3, T0), (4, T0), (4, T0), (5, T0), (6, T0 + DAY)]
    # Exactly an hour later counts; a microsecond more or less than the hour doesn't.
    tried = [(1, T0 + hour), (2, T0 + hour + dt.timedelta(microseconds=1)), (3, T0 - dt.timedelta(microseconds=1)), (99, T0)]
    extracts.deliver(paid, tried)
    assert extracts.report() == []
    # An event of the first day arrives ten days late, after newer ones.
    extracts.deliver([(7, T0 + 10 * DAY)], [(7, T0 + 10 * DAY)])
    extracts.deliver([(8, T0 + 10 * DAY + MINUTE)], [(5, T0 + MINUTE)])
    assert extracts.report() == []
    extracts.deliver([(9, T0 + 12 * DAY)], [(8, T0 + 12 * DAY)])
    assert extracts.report() == [2, 3, 4, 6]
    assert extracts.report() == [2, 3, 4, 6]
    assert extracts.report(complete_until=T0 + 12 * DAY) == [2, 3, 4, 6, 8, 9]
    # The streams may go on after that.
    extracts.deliver([(10, T0 + 30 * DAY), (11, T0 + 30 * DAY)], [(10, T0 + 30 * DAY)])
    assert extracts.report(complete_until=T0 + 30 * DAY) == [2, 3, 4, 6, 8, 9, 11]


def test_a_stop_before_a_batch_is_written_loses_nothing(extracts, monkeypatch):
    extracts.deliver([(1, T0), (2, T0)], [(1, T0)])

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_batch", stopped)
        with pytest.raises(Exception, match="stopped"):
            extracts.report(complete_until=T0)
    assert extracts.report(complete_until=T0) == [2]
    assert extracts.report(complete_until=T0) == [2]
