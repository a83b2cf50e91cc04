"""Streaming jobs over the raw event tables, run until the available input is drained.

Each job keeps its checkpoint and tables under ``out`` (a new folder under the
session's checkpoint directory when not given); running it again with the
same ``out`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.common import tables
from ledgerlens.sources import sinks
from ledgerlens.streaming import streams


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or sinks.run_folder(spark, job)


def streaming_event_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each product event once, from a stream tolerating re-deliveries."""
    folder = _out(spark, "streaming_event_dedup", out)
    return streams.dedup_events(streams.table_stream(spark, root, "app_events"), folder, f"{folder}/_checkpoint")


def streaming_sessionize_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sessions maintained as events arrive, late events included."""
    folder = _out(spark, "streaming_sessionize_events", out)
    return streams.sessionize_events(streams.table_stream(spark, root, "app_events"), folder, f"{folder}/_checkpoint")


def streaming_daily_active_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exact daily active users kept current under late arrivals."""
    folder = _out(spark, "streaming_daily_active_users", out)
    return streams.daily_active_users(
        streams.table_stream(spark, root, "app_events"), folder, f"{folder}/_checkpoint"
    )


def streaming_authorization_rates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-merchant daily authorization counts as transaction outcomes change."""
    folder = _out(spark, "streaming_authorization_rates", out)
    (payments,) = tables(spark, root, "payments")
    return streams.authorization_rates(
        streams.table_stream(spark, root, "payment_events"), payments, folder, f"{folder}/_checkpoint"
    )


def streaming_unanswered_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Payments that got no authorization attempt within an hour, once both extracts are read to their end."""
    folder = _out(spark, "streaming_unanswered_payments", out)
    payments, events = (streams.table_stream(spark, root, name) for name in ("payments", "payment_events"))
    (paid,) = tables(spark, root, "payments")
    last = paid.agg(F.max("created_at")).first()[0]
    return streams.unanswered_payments(payments, events, folder, f"{folder}/_checkpoint", complete_until=last)


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

STREAMING_EVENT_DEDUP_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, event_time, event_name, file_id, props, ingested_at
FROM app_events ORDER BY event_id, ingested_at
"""

STREAMING_SESSIONIZE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE user_id IS NOT NULL ORDER BY event_id, ingested_at),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, sid::BIGINT AS session_number, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS event_count
FROM s GROUP BY user_id, sid
"""

STREAMING_DAILY_ACTIVE_USERS_SQL = """
SELECT event_time::DATE AS day, count(DISTINCT user_id)::BIGINT AS dau
FROM app_events WHERE user_id IS NOT NULL GROUP BY 1
"""

STREAMING_AUTHORIZATION_RATES_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
ft AS (SELECT transaction_id, max(event_time) AS t FROM payment_events GROUP BY 1),
fin AS (SELECT e.transaction_id, bool_or(coalesce(e.event_type = 'authorized', false)) AS ok
        FROM payment_events e JOIN ft ON ft.transaction_id = e.transaction_id AND e.event_time = ft.t GROUP BY 1)
SELECT p.merchant_id, p.created_at::DATE AS day, count(*)::BIGINT AS attempted,
       count(*) FILTER (WHERE fin.ok)::BIGINT AS authorized,
       (count(*) FILTER (WHERE fin.ok))::DOUBLE / count(*) AS authorization_rate
FROM p JOIN fin ON fin.transaction_id = p.txn_id GROUP BY 1, 2
"""

STREAMING_UNANSWERED_PAYMENTS_SQL = """
SELECT DISTINCT ON (txn_id) txn_id, merchant_id, created_at, amount FROM payments p
WHERE NOT EXISTS (
    SELECT 1 FROM payment_events e
    WHERE e.transaction_id = p.txn_id AND e.event_time BETWEEN p.created_at AND p.created_at + INTERVAL 1 HOUR)
"""
