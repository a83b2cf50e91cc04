"""Approximate dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx
from ledgerlens.plans.common import tables


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per day and per month."""
    (events,) = tables(spark, root, "app_events")
    return approx.approx_active_users(events)


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated session-length percentiles per month."""
    (events,) = tables(spark, root, "app_events")
    return approx.approx_session_duration_quantiles(events, 30)


def approx_distinct_payers_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct paying customers per merchant and month."""
    (payments,) = tables(spark, root, "payments")
    return approx.approx_distinct_payers(payments)


def heavy_hitter_users(spark: SparkSession, root: str) -> DataFrame:
    """Users sending at least 0.1% of all product events."""
    (events,) = tables(spark, root, "app_events")
    return approx.heavy_hitters(events, 0.001)


# Exact counterparts in DuckDB SQL, used by the tests to bound the estimates.

EXACT_DAILY_ACTIVE_USERS_SQL = """
SELECT 'day' AS grain, event_time::DATE AS period, count(DISTINCT user_id) AS users
FROM app_events WHERE user_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'month', date_trunc('month', event_time)::DATE, count(DISTINCT user_id)
FROM app_events WHERE user_id IS NOT NULL GROUP BY 2
"""

EXACT_DISTINCT_PAYERS_SQL = """
SELECT merchant_id, date_trunc('month', created_at)::DATE AS month, count(DISTINCT customer_id) AS payers
FROM payments WHERE status = 'authorized' GROUP BY 1, 2
"""

EXACT_USER_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE user_id IS NOT NULL ORDER BY event_id, ingested_at)
SELECT user_id, count(*) AS n, count(*) / (SELECT count(*) FROM e) AS share FROM e GROUP BY user_id
"""
