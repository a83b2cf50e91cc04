"""Sessions and funnels over the product event log.

A session starts at a user's first event and at every event more than
``gap_minutes`` after the previous one; a gap of exactly the limit stays in
the session and tied times share one.  Events are reduced to one copy per
event id, hash-partitioned by (user, hour) and labelled with ``label_runs``,
so an integration bot with a large share of all events is spread over its
hours instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import epoch_micros, minutes_between
from ledgerlens.functions.numeric import ratio, round_ratio
from ledgerlens.functions.runs import label_runs
from ledgerlens.sources import clean
from ledgerlens.sources.scratch import stage

_MINUTE_US = 60_000_000
_HOUR_US = 60 * _MINUTE_US


SESSION_COLUMNS = ["event_id", "user_id", "event_time", "event_name", "file_id", "ingested_at"]


def label_sessions(
    events: DataFrame,
    gap_minutes: int = 30,
    user: str = "user_id",
    time: str = "event_time",
    event_id: str | None = "event_id",
    out: str = "session_number",
) -> DataFrame:
    """Events of identified users with their session number (from 1).

    With ``event_id`` set, each event counts once, as its earliest-arriving
    copy (one shuffle by event id, combined on the map side); the events are
    then hash-partitioned by (user, hour) for labelling.
    """
    ev = events.where(F.col(user).isNotNull())
    if event_id:
        ev = clean.earliest_user_events(ev, [c for c in SESSION_COLUMNS if c in events.columns])
    ev = ev.withColumn("_pos", epoch_micros(time))
    ev = ev.withColumn("_chunk", F.floor(F.col("_pos") / F.lit(_HOUR_US)).cast("long")).repartition(user, "_chunk")
    labelled = label_runs(ev, [user], "_pos", gap_minutes * _MINUTE_US, _HOUR_US, out, prepartitioned=True)
    return labelled.drop("_pos")


def session_summary(labelled: DataFrame, user: str = "user_id", time: str = "event_time", number: str = "session_number") -> DataFrame:
    """One row per session: start, end, fractional duration in minutes and event count."""
    return (
        labelled.groupBy(user, number)
        .agg(F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.count("*").alias("event_count"))
        .withColumn("duration_minutes", minutes_between("session_start", "session_end"))
    )


def sessionize(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: id from 1 by start time, first and last event time and event count."""
    return session_summary(label_sessions(events, gap_minutes)).select(
        "user_id",
        F.col("session_number").alias("session_id"),
        "session_start",
        "session_end",
        "event_count",
    )


def session_metrics(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per session: duration in minutes, events with a name, and distinct files touched."""
    labelled = label_sessions(events, gap_minutes)
    return (
        labelled.groupBy("user_id", "session_number")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("event_name").alias("total_events"),
            F.count_distinct("file_id").alias("distinct_files"),
        )
        .withColumn("duration_minutes", minutes_between("session_start", "session_end"))
        .select(
            "user_id",
            "session_number",
            "session_start",
            "session_end",
            "duration_minutes",
            "total_events",
            "distinct_files",
        )
    )


def avg_session_duration(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Mean session length in minutes per user, zero-length sessions included."""
    sessions = session_summary(label_sessions(events, gap_minutes))
    return sessions.groupBy("user_id").agg(F.avg("duration_minutes").alias("avg_duration"))


def _sessions_with_flag(events: DataFrame, event: str, gap_minutes: int) -> DataFrame:
    labelled = label_sessions(events, gap_minutes)
    return labelled.groupBy("user_id", "session_number").agg(
        F.count("*").alias("event_count"),
        F.max(F.coalesce(F.col("event_name") == event, F.lit(False))).alias("_has"),
    )


def session_share_with_event(events: DataFrame, event: str = "purchase", gap_minutes: int = 30) -> DataFrame:
    """Fraction of all sessions containing ``event`` at least once (one row)."""
    flagged = _sessions_with_flag(events, event, gap_minutes)
    return flagged.agg(ratio(F.count_if("_has"), F.count("*")).alias("session_share"))


def before_after_marker(events: DataFrame, marker: str = "purchase", gap_minutes: int = 30) -> DataFrame:
    """Mean events per session before and after each user's first session containing ``marker``.

    The marker session itself is excluded; users without one are dropped.
    """
    flagged = _sessions_with_flag(events, marker, gap_minutes)
    markers = flagged.where("_has").groupBy("user_id").agg(F.min("session_number").alias("_marker"))
    joined = flagged.join(markers, "user_id")
    n, m = F.col("session_number"), F.col("_marker")
    return joined.groupBy("user_id").agg(
        F.avg(F.when(n < m, F.col("event_count"))).alias("avg_events_before"),
        F.avg(F.when(n > m, F.col("event_count"))).alias("avg_events_after"),
    )


def _funnel_row(counts: DataFrame, k: int) -> DataFrame:
    cols = [f"step{i}_users" for i in range(1, k + 1)]
    rates = [
        round_ratio(cols[i + 1], cols[i], 4).alias(f"step{i + 1}_to_step{i + 2}_rate") for i in range(k - 1)
    ]
    return counts.select(*cols, *rates, round_ratio(cols[-1], cols[0], 4).alias(f"step1_to_step{k}_rate"))


def funnel_unordered(events: DataFrame, steps: Sequence[str] = ("view", "click", "purchase")) -> DataFrame:
    """Distinct users per funnel step, each step counted independently (rates may exceed 1)."""
    steps = list(steps)
    per_user = (
        events.where(F.col("user_id").isNotNull() & F.col("event_name").isin(steps))
        .groupBy("user_id")
        .agg(*[F.max(F.col("event_name") == s).alias(f"_s{i}") for i, s in enumerate(steps, 1)])
    )
    counts = per_user.agg(*[F.count_if(f"_s{i}").alias(f"step{i}_users") for i in range(1, len(steps) + 1)])
    return _funnel_row(counts, len(steps))


def funnel_ordered(events: DataFrame, steps: Sequence[str] = ("view", "click", "purchase")) -> DataFrame:
    """Users completing the funnel in order: each step's earliest event at or after the previous step's.

    Events are first reduced to the earliest per user, step and hour. That is
    all a later hour needs; only in the hour of the previous step do single
    events matter, and those are joined on user and hour. So no task gets all
    events of a busy user.
    """
    steps = list(steps)
    ev = events.where(F.col("user_id").isNotNull() & F.col("event_name").isin(steps)).select(
        "user_id", "event_name", "event_time", F.floor(epoch_micros("event_time") / F.lit(_HOUR_US)).alias("hour")
    )
    hourly = ev.groupBy("user_id", "event_name", "hour").agg(F.min("event_time").alias("event_time"))
    reached = hourly.where(F.col("event_name") == steps[0]).groupBy("user_id").agg(F.min("event_time").alias("_t1"))
    per_user = reached
    for i, step in enumerate(steps[1:], 2):
        prev = reached.select("user_id", F.col(f"_t{i - 1}").alias("_prev"))
        prev = prev.withColumn("_hour", F.floor(epoch_micros("_prev") / F.lit(_HOUR_US)))
        later = hourly.where(F.col("event_name") == step).join(prev, "user_id").where(F.col("hour") > F.col("_hour"))
        same = ev.where(F.col("event_name") == step).join(prev.withColumnRenamed("_hour", "hour"), ["user_id", "hour"])
        same = same.where(F.col("event_time") >= F.col("_prev"))
        nxt = later.select("user_id", "event_time").union(same.select("user_id", "event_time"))
        nxt = nxt.groupBy("user_id").agg(F.min("event_time").alias(f"_t{i}"))
        per_user = per_user.join(nxt, "user_id", "left")
        reached = nxt
    # Step k's users are a subset of step k-1's, so one pass over the
    # per-user times counts every step.
    row = per_user.agg(*[F.count(f"_t{i}").alias(f"step{i}_users") for i in range(1, len(steps) + 1)])
    return _funnel_row(row, len(steps))


def _steps(named: DataFrame) -> DataFrame:
    """How often each event is followed by which in the same session (NULL: by none).

    Events are put in order within each hour of a session; the last of an hour
    then steps to the first of the session's next hour with events. So even a
    session that never ends is spread over its hours.
    """
    named = named.withColumn("hour", F.floor(epoch_micros("event_time") / F.lit(_HOUR_US)))
    in_hour = Window.partitionBy("user_id", "session_number", "hour").orderBy("event_time", "event_id")
    steps = named.select(
        "user_id",
        "session_number",
        "hour",
        "event_name",
        F.lead("event_name").over(in_hour).alias("next_event"),
        F.first("event_name").over(in_hour).alias("first_of_hour"),
    )
    by_hour = Window.partitionBy("user_id", "session_number").orderBy("hour")
    across = steps.where(F.col("next_event").isNull()).withColumn("next_event", F.lead("first_of_hour").over(by_hour))
    pairs = [x.groupBy("event_name", "next_event").agg(F.count("*").alias("n")) for x in (steps.where(F.col("next_event").isNotNull()), across)]
    return pairs[0].union(pairs[1]).groupBy("event_name", "next_event").agg(F.sum("n").alias("transitions"))


def event_paths(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each named event is followed by which in the same session (NULL: by none), and the share of such steps."""
    counts = _steps(label_sessions(events, gap_minutes).where(F.col("event_name").isNotNull()))
    return counts.withColumn("share", ratio("transitions", F.sum("transitions").over(Window.partitionBy("event_name"))))


def removal_effects(starts: dict[str, int], steps: dict[tuple[str, str | None], int], goal: str) -> tuple[float, dict[str, float]]:
    """Chance that a random walk over events reaches ``goal``, and the same with each other event as a dead end.

    ``starts`` counts the walks that begin with each event, ``steps`` the moves from one event to the next or to none.
    """
    names = sorted(({a for a, _ in steps} | {b for _, b in steps if b is not None} | set(starts)) - {goal})
    at = {name: k for k, name in enumerate(names)}
    moves, reach, begin = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    totals = np.ones(len(names))
    for name in names:
        totals[at[name]] = sum(n for (a, _), n in steps.items() if a == name) or 1
    for (a, b), n in steps.items():
        if a != goal and b == goal:
            reach[at[a]] = n / totals[at[a]]
        elif a != goal and b is not None:
            moves[at[a], at[b]] = n / totals[at[a]]
    walks = sum(starts.values())
    for name in names:
        begin[at[name]] = starts.get(name, 0) / walks
    at_once = starts.get(goal, 0) / walks

    def chance(open_: np.ndarray) -> float:
        return float(at_once + (begin * open_) @ np.linalg.solve(np.eye(len(names)) - moves * open_, reach))

    return chance(np.ones(len(names))), {name: chance(np.arange(len(names)) != at[name]) for name in names}


def purchase_attribution(events: DataFrame, goal: str = "purchase", gap_minutes: int = 30) -> DataFrame:
    """Share of the sessions' ``goal`` events that would be lost if users left at each other event.

    Sessions are cut after their first ``goal`` and read as random walks over event names. Spark
    counts the walks' steps; what is solved on the driver has a row for each event name. Events
    without a name are left out. ``removal_effect`` and ``attributed_purchases`` are NULL without any ``goal``.
    """
    session, order = ["user_id", "session_number"], F.struct("event_time", "event_id")
    named = stage(label_sessions(events, gap_minutes).where(F.col("event_name").isNotNull()).select(*session, "event_time", "event_id", "event_name"), "named-events")
    reached = named.where(F.col("event_name") == goal).groupBy(*session).agg(F.min(order).alias("goal"))
    walks = named.join(reached, session, "left").where(F.col("goal").isNull() | (order <= F.col("goal"))).drop("goal")
    walks = stage(walks, "walks")
    steps = {(a, b): n for a, b, n in _steps(walks).collect()}  # one row for each pair of event names
    starts = dict(walks.groupBy(*session).agg(F.min_by("event_name", order).alias("name")).groupBy("name").count().collect())
    spark, schema = events.sparkSession, "event_name string, removal_effect double, attributed_purchases double"
    rows = []
    if starts:
        whole, without = removal_effects(starts, steps, goal)
        won = reached.count()
        effects = {name: 1 - c / whole if won else None for name, c in without.items()}
        total = sum(e for e in effects.values() if e is not None)
        rows = [(name, e, e / total * won if won and total else None) for name, e in effects.items()]
    sessions = walks.select(*session, "event_name").distinct().groupBy("event_name").agg(F.count("*").alias("sessions"))
    return sessions.join(F.broadcast(spark.createDataFrame(rows, schema)), "event_name").select("event_name", "sessions", "removal_effect", "attributed_purchases")
