"""Session and funnel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import event_sequences, sessions, uncertainty
from ledgerlens.plans.common import tables

FUNNEL = ("view", "click", "purchase")


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    """30-minute inactivity sessions per user."""
    (events,) = tables(spark, root, "app_events")
    return sessions.sessionize(events, 30)


def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Duration, named events and distinct files per session."""
    (events,) = tables(spark, root, "app_events")
    return sessions.session_metrics(events, 30)


def avg_session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Mean session minutes per user."""
    (events,) = tables(spark, root, "app_events")
    return sessions.avg_session_duration(events, 30)


def session_share_with_event(spark: SparkSession, root: str) -> DataFrame:
    """Fraction of sessions containing a purchase."""
    (events,) = tables(spark, root, "app_events")
    return sessions.session_share_with_event(events, "purchase", 30)


def before_after_marker(spark: SparkSession, root: str) -> DataFrame:
    """Events per session before and after each user's first purchase session."""
    (events,) = tables(spark, root, "app_events")
    return sessions.before_after_marker(events, "purchase", 30)


def funnel_unordered(spark: SparkSession, root: str) -> DataFrame:
    """Users per funnel step, steps counted independently."""
    (events,) = tables(spark, root, "app_events")
    return sessions.funnel_unordered(events, FUNNEL)


def funnel_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Users completing the funnel in order."""
    (events,) = tables(spark, root, "app_events")
    return sessions.funnel_ordered(events, FUNNEL)


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Which product events lead to a purchase."""
    return sessions.purchase_attribution(*tables(spark, root, "app_events"))


def rate_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention and purchase conversion with their 95 % intervals."""
    return uncertainty.rate_confidence_intervals(*tables(spark, root, "app_events"))


def event_paths(spark: SparkSession, root: str) -> DataFrame:
    """Which product event follows which in a session, and how often."""
    return sessions.event_paths(*tables(spark, root, "app_events"))


def frequent_event_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Ordered sequences of product events that at least a twentieth of all sessions share."""
    return event_sequences.frequent_event_sequences(*tables(spark, root, "app_events"))



# The same results stated in DuckDB SQL over the raw tables, used by the tests.  They
# sessionize with a plain per-user window, the direct formulation.

_SESSIONS = """
    e AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE user_id IS NOT NULL ORDER BY event_id, ingested_at),
    g AS (
        SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                         OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
        FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
    s AS (
        SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
        FROM g),
    ss AS (
        SELECT user_id, sid, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n,
               count(event_name) AS named, count(DISTINCT file_id) AS files,
               bool_or(coalesce(event_name = 'purchase', false)) AS has_purchase,
               (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60000000.0 AS minutes
        FROM s GROUP BY user_id, sid)"""

SESSIONIZE_SQL = f"""
WITH {_SESSIONS}
SELECT user_id, sid::BIGINT AS session_id, session_start, session_end, n::BIGINT AS event_count FROM ss
"""

SESSION_METRICS_SQL = f"""
WITH {_SESSIONS}
SELECT user_id, sid::BIGINT AS session_number, session_start, session_end, minutes AS duration_minutes,
       named::BIGINT AS total_events, files::BIGINT AS distinct_files
FROM ss
"""

AVG_SESSION_DURATION_SQL = f"""
WITH {_SESSIONS}
SELECT user_id, avg(minutes) AS avg_duration FROM ss GROUP BY user_id
"""

SESSION_SHARE_WITH_EVENT_SQL = f"""
WITH {_SESSIONS}
SELECT (count(*) FILTER (WHERE has_purchase))::DOUBLE / nullif(count(*), 0) AS session_share FROM ss
"""

BEFORE_AFTER_MARKER_SQL = f"""
WITH {_SESSIONS},
mk AS (SELECT user_id, min(sid) AS m FROM ss WHERE has_purchase GROUP BY user_id)
SELECT ss.user_id, avg(n) FILTER (WHERE sid < m) AS avg_events_before, avg(n) FILTER (WHERE sid > m) AS avg_events_after
FROM ss JOIN mk USING (user_id) GROUP BY ss.user_id
"""

_RATES = """
SELECT s1::BIGINT AS step1_users, s2::BIGINT AS step2_users, s3::BIGINT AS step3_users,
       round(s2 * 10000.0 / nullif(s1, 0)) / 10000 AS step1_to_step2_rate,
       round(s3 * 10000.0 / nullif(s2, 0)) / 10000 AS step2_to_step3_rate,
       round(s3 * 10000.0 / nullif(s1, 0)) / 10000 AS step1_to_step3_rate
FROM counts"""

FUNNEL_UNORDERED_SQL = f"""
WITH e AS (SELECT * FROM app_events WHERE user_id IS NOT NULL),
counts AS (
    SELECT count(DISTINCT user_id) FILTER (WHERE event_name = 'view') AS s1,
           count(DISTINCT user_id) FILTER (WHERE event_name = 'click') AS s2,
           count(DISTINCT user_id) FILTER (WHERE event_name = 'purchase') AS s3
    FROM e)
{_RATES}
"""

FUNNEL_ORDERED_SQL = f"""
WITH e AS (SELECT user_id, event_name, event_time FROM app_events WHERE user_id IS NOT NULL),
t1 AS (SELECT user_id, min(event_time) AS t FROM e WHERE event_name = 'view' GROUP BY user_id),
t2 AS (SELECT e.user_id, min(e.event_time) AS t FROM e JOIN t1 USING (user_id)
       WHERE e.event_name = 'click' AND e.event_time >= t1.t GROUP BY e.user_id),
t3 AS (SELECT e.user_id, min(e.event_time) AS t FROM e JOIN t2 USING (user_id)
       WHERE e.event_name = 'purchase' AND e.event_time >= t2.t GROUP BY e.user_id),
counts AS (SELECT (SELECT count(*) FROM t1) AS s1, (SELECT count(*) FROM t2) AS s2, (SELECT count(*) FROM t3) AS s3)
{_RATES}
"""

EVENT_PATHS_SQL = f"""
WITH {_SESSIONS},
p AS (
    SELECT event_name, lead(event_name) OVER (PARTITION BY user_id, sid ORDER BY event_time, event_id) AS next_event
    FROM s WHERE event_name IS NOT NULL),
c AS (SELECT event_name, next_event, count(*) AS transitions FROM p GROUP BY ALL)
SELECT *, transitions::DOUBLE / sum(transitions) OVER (PARTITION BY event_name) AS share FROM c
"""
