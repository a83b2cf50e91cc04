"""Final outcome of a keyed event history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_status(
    events: DataFrame,
    key: str = "transaction_id",
    time: str = "event_time",
    kind: str = "event_type",
    target: str = "authorized",
) -> DataFrame:
    """Per ``key``: ``final_time``, ``is_authorized`` and ``authorized_events``.

    ``final_time`` is the latest event time; ``is_authorized`` is true when any
    event at that time is of type ``target`` (a tie between an authorization and
    a failure counts as authorized); ``authorized_events`` counts ``target``
    events as given (deduplicate first to count exact repeats once).

    One hash aggregate with map-side combine: the outcome is ``target`` when the
    latest event of that type is also the latest of all.
    """
    is_target = F.coalesce(F.col(kind) == F.lit(target), F.lit(False))
    latest, latest_target = F.max(time), F.max(F.when(is_target, F.col(time)))
    return events.groupBy(key).agg(
        latest.alias("final_time"),
        F.coalesce(latest_target == latest, F.lit(False)).alias("is_authorized"),
        F.count_if(is_target).alias("authorized_events"),
    )
