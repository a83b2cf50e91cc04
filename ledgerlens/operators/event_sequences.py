"""Ordered event sequences that many sessions share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import epoch_micros
from ledgerlens.functions.numeric import ratio
from ledgerlens.operators.sessions import label_sessions
from ledgerlens.sources.scratch import stage

_HOUR_US = 3_600_000_000
_SESSION = ["user_id", "session_number"]


def needed_places(names: Sequence[str], longest: int) -> list[int]:
    """Places that are enough to find every sequence of up to ``longest`` names in ``names``.

    Taking each name of a sequence where it next occurs finds the sequence if anything does. So a
    place is needed only if so many such steps can lead to it. What is left is still enough when
    it is joined to other parts of a longer list.
    """
    fewest: dict[str, int] = {}  # steps to any place from which the name's next occurrence is the next one to come
    kept = []
    for place, name in enumerate(names):
        steps = fewest.get(name, 0) + 1
        if steps <= longest:
            kept.append(place)
        for other, least in fewest.items():
            if steps < least:
                fewest[other] = steps
        fewest[name] = steps
    return kept


def _shortened(lists: DataFrame, longest: int) -> DataFrame:
    """``lists`` with only the needed places of ``names``. Short lists stay as they are and never leave the JVM."""
    short = F.size("names") <= 16 * longest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("names")
            for row in range(batch.num_rows):
                names = batch.column(at)[row].values
                names = names.take(pa.array(needed_places(names.to_pylist(), longest), pa.int64()))
                one = batch.slice(row, 1)
                yield one.set_column(at, batch.schema.field(at), pa.array([names.to_pylist()], batch.schema.field(at).type))

    return lists.where(short).union(lists.where(~short).mapInArrow(cut, lists.schema))


def frequent_event_sequences(events: DataFrame, least_share: float = 0.05, gap_minutes: int = 30, longest: int = 8) -> DataFrame:
    """Ordered sequences of two or more event names that at least ``least_share`` of all sessions contain.

    Other events may come between. A sequence within a longer one that as many sessions contain is left
    out. Events without a name are ignored, and sessions of only such events don't count.

    Names in too few sessions go first. Sessions are put in order hour by hour, and of
    long ones only the places that sequences of up to ``longest`` names can need are kept, so even a
    session that never ends fits in a row. Where a sequence of that length is found, the search
    is repeated with twice the length: results have no greatest length.
    """
    hour = F.floor(epoch_micros("event_time") / F.lit(_HOUR_US)).alias("hour")
    named = label_sessions(events, gap_minutes).where(F.col("event_name").isNotNull())
    named = stage(named.select(*_SESSION, hour, "event_time", "event_id", "event_name"), "named-events")
    in_session = named.select(*_SESSION, "event_name").distinct()
    total = in_session.select(*_SESSION).distinct().count()
    often = in_session.groupBy("event_name").count().where(ratio("count", F.lit(total)) >= least_share)
    hours = named.join(often.select("event_name"), "event_name", "left_semi").groupBy(*_SESSION, "hour")
    in_order = F.sort_array(F.collect_list(F.struct("event_time", "event_id", "event_name")))
    hours = stage(hours.agg(in_order["event_name"].alias("names")), "session-hours")

    while True:
        lists = _shortened(hours, longest).groupBy(*_SESSION)
        lists = lists.agg(F.flatten(F.sort_array(F.collect_list(F.struct("hour", "names")))["names"]).alias("names"))
        sequences = _shortened(lists, longest).select(F.transform("names", lambda x: F.array(x)).alias("sequence"))
        # A little below the least share: the exact comparison follows.
        search = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=longest)
        found = search.findFrequentSequentialPatterns(stage(sequences, "sequences"))
        found = stage(found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("sessions")), "found-sequences")
        if found.where(F.size("sequence") >= longest).isEmpty():
            break
        longest *= 2

    found = found.where(F.size("sequence") > 1).withColumn("share", ratio("sessions", F.lit(total))).where(F.col("share") >= least_share)
    # If a longer sequence has as many sessions, so has each one between the two: one name less is all to look at.
    gap = F.explode(F.sequence(F.lit(1), F.size("sequence"))).alias("gap")
    parts = found.where(F.size("sequence") > 2).select("sequence", "sessions", gap)
    less = F.concat(F.slice("sequence", F.lit(1), F.col("gap") - 1), F.slice("sequence", F.col("gap") + 1, F.size("sequence")))
    return found.join(parts.select(less.alias("sequence"), "sessions"), ["sequence", "sessions"], "left_anti").select("sequence", "sessions", "share")
