"""Cohort, retention and activation reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import retention
from ledgerlens.plans.common import tables


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Sparse purchase-cohort retention triangle."""
    (purchases,) = tables(spark, root, "purchases")
    return retention.cohort_retention(purchases)


def cohort_retention_grid(
    spark: SparkSession,
    root: str,
    cohort_start=dt.date(2024, 1, 1),
    cohort_end=dt.date(2025, 6, 1),
    through=dt.date(2025, 12, 1),
) -> DataFrame:
    """Dense product-usage retention grid for a range of cohorts."""
    (events,) = tables(spark, root, "app_events")
    return retention.cohort_retention_grid(events, cohort_start, cohort_end, through)


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts with week-1..3 activity."""
    (events,) = tables(spark, root, "app_events")
    return retention.weekly_retention(events)


def next_month_retention(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-next-month user retention."""
    (events,) = tables(spark, root, "app_events")
    return retention.next_month_retention(events)


def consecutive_retention(spark: SparkSession, root: str) -> DataFrame:
    """Account retention needing unbroken subscription cover."""
    (subs,) = tables(spark, root, "subscriptions")
    return retention.consecutive_retention(subs)


def day_n_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each signup day's users returning on days 1-7."""
    users, events = tables(spark, root, "users", "app_events")
    return retention.day_n_retention(users, events, 1, 7)


def day_n_retention_from_day0(spark: SparkSession, root: str) -> DataFrame:
    """Day-n retention counting the signup day itself."""
    users, events = tables(spark, root, "users", "app_events")
    return retention.day_n_retention(users, events, 0, 7)


def activation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of signups creating a file within seven days."""
    users, events = tables(spark, root, "users", "app_events")
    return retention.activation_rate(users, events, "file_created", 7)


def activation_all_events(spark: SparkSession, root: str) -> DataFrame:
    """Share of signups both creating and sharing a file within seven days."""
    users, events = tables(spark, root, "users", "app_events")
    return retention.activation_all_events(users, events, ("file_created", "file_shared"), 7)


def cohort_retention_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Retention triangles of purchases and product usage by account segment and region."""
    return retention.cohort_retention_by_segment(*tables(spark, root, "purchases", "app_events", "users", "accounts"))



# The same results stated in DuckDB SQL over the raw tables, used by the tests.

COHORT_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS month FROM purchases),
c AS (SELECT user_id, min(month) AS cohort FROM p GROUP BY user_id),
cells AS (
    SELECT c.cohort, date_diff('month', c.cohort, p.month)::INT AS k, count(DISTINCT p.user_id) AS r
    FROM p JOIN c USING (user_id) GROUP BY 1, 2),
sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT strftime(cells.cohort, '%Y-%m') AS cohort_month, k AS months_since_signup, r::BIGINT AS retained_customers,
       n::BIGINT AS cohort_size, round(r * 10000.0 / n) / 10000 AS retention_rate
FROM cells JOIN sz USING (cohort)
"""

COHORT_RETENTION_GRID_SQL = """
WITH um AS (SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month FROM app_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM um GROUP BY user_id),
cs AS (SELECT cohort, count(*) AS n FROM c WHERE cohort BETWEEN DATE '2024-01-01' AND DATE '2025-06-01' GROUP BY cohort),
g AS (SELECT cohort, n, unnest(range(0, date_diff('month', cohort, DATE '2025-12-01') + 1)) AS k FROM cs),
r AS (SELECT c.cohort, date_diff('month', c.cohort, um.month) AS k, count(*) AS r FROM um JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, g.k::INT AS month_number, g.n::BIGINT AS cohort_size,
       coalesce(r.r, 0)::BIGINT AS retained_users, coalesce(r.r, 0)::DOUBLE / g.n AS retention_rate
FROM g LEFT JOIN r ON r.cohort = g.cohort AND r.k = g.k
"""

WEEKLY_RETENTION_SQL = """
WITH uw AS (SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS wk FROM app_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(wk) AS cohort FROM uw GROUP BY user_id),
f AS (
    SELECT c.cohort, count(*) AS total_users, count(w1.user_id) AS r1, count(w2.user_id) AS r2, count(w3.user_id) AS r3
    FROM c
    LEFT JOIN uw w1 ON w1.user_id = c.user_id AND w1.wk = c.cohort + 7
    LEFT JOIN uw w2 ON w2.user_id = c.user_id AND w2.wk = c.cohort + 14
    LEFT JOIN uw w3 ON w3.user_id = c.user_id AND w3.wk = c.cohort + 21
    GROUP BY c.cohort)
SELECT cohort AS signup_week, total_users::BIGINT AS total_users, r1::BIGINT AS retained_week_1,
       r2::BIGINT AS retained_week_2, r3::BIGINT AS retained_week_3,
       r1::DOUBLE / total_users AS pct_retained_week_1, r2::DOUBLE / total_users AS pct_retained_week_2,
       r3::DOUBLE / total_users AS pct_retained_week_3
FROM f
"""

NEXT_MONTH_RETENTION_SQL = """
WITH um AS (SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month FROM app_events WHERE user_id IS NOT NULL),
f AS (
    SELECT a.month, count(*) AS active_users, count(b.user_id) AS retained_users
    FROM um a LEFT JOIN um b ON b.user_id = a.user_id AND b.month = (a.month + INTERVAL 1 MONTH)::DATE
    GROUP BY a.month)
SELECT month, active_users::BIGINT AS active_users, retained_users::BIGINT AS retained_users,
       (active_users - retained_users)::BIGINT AS churned_users,
       retained_users::DOUBLE / active_users AS retention_rate,
       (active_users - retained_users)::DOUBLE / active_users AS churn_rate
FROM f
"""

CONSECUTIVE_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date),
a AS (SELECT account_id, date_trunc('month', min(start_date))::DATE AS sm FROM v GROUP BY account_id),
ks AS (SELECT * FROM (VALUES (1), (2), (3)) t(k)),
cov AS (
    SELECT DISTINCT a.account_id, ks.k FROM a CROSS JOIN ks JOIN v ON v.account_id = a.account_id
      AND v.start_date <= last_day((a.sm + to_months(ks.k))::DATE)
      AND (v.end_date IS NULL OR v.end_date >= (a.sm + to_months(ks.k))::DATE)),
f AS (SELECT account_id, bool_or(k = 1) AS c1, bool_or(k = 2) AS c2, bool_or(k = 3) AS c3 FROM cov GROUP BY account_id)
SELECT a.sm AS signup_month, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE f.c1)::BIGINT AS retained_month_1,
       count(*) FILTER (WHERE f.c1 AND f.c2)::BIGINT AS retained_month_2,
       count(*) FILTER (WHERE f.c1 AND f.c2 AND f.c3)::BIGINT AS retained_month_3
FROM a LEFT JOIN f USING (account_id) GROUP BY a.sm
"""


def _day_n_sql(first_day: int) -> str:
    return f"""
WITH r AS (
    SELECT DISTINCT u.user_id FROM users u JOIN app_events e ON e.user_id = u.user_id
    WHERE date_diff('day', u.signup_date, e.event_time::DATE) BETWEEN {first_day} AND 7)
SELECT u.signup_date, count(*)::BIGINT AS cohort_size, count(r.user_id)::BIGINT AS retained_users,
       count(r.user_id)::DOUBLE / count(*) AS retention_rate
FROM users u LEFT JOIN r USING (user_id) GROUP BY u.signup_date
"""


DAY_N_RETENTION_SQL = _day_n_sql(1)
DAY_N_RETENTION_FROM_DAY0_SQL = _day_n_sql(0)


def _activation_sql(names: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{n}'" for n in names)
    return f"""
WITH r AS (
    SELECT u.user_id FROM users u JOIN app_events e ON e.user_id = u.user_id
    WHERE e.event_name IN ({listed})
      AND e.event_time >= u.signup_date::TIMESTAMP AND e.event_time <= (u.signup_date + 7)::TIMESTAMP
    GROUP BY u.user_id HAVING count(DISTINCT e.event_name) = {len(names)})
SELECT date_trunc('month', u.signup_date)::DATE AS signup_month, count(*)::BIGINT AS signed_up_users,
       count(r.user_id)::BIGINT AS activated_users, count(r.user_id)::DOUBLE / count(*) AS activation_rate
FROM users u LEFT JOIN r USING (user_id) GROUP BY 1
"""


ACTIVATION_RATE_SQL = _activation_sql(("file_created",))
ACTIVATION_ALL_EVENTS_SQL = _activation_sql(("file_created", "file_shared"))

COHORT_RETENTION_BY_SEGMENT_SQL = """
WITH x AS (
    SELECT DISTINCT 'purchase' AS activity, user_id, date_trunc('month', order_date)::DATE AS month FROM purchases
    UNION ALL
    SELECT DISTINCT 'usage', user_id, date_trunc('month', event_time)::DATE FROM app_events WHERE user_id IS NOT NULL),
c AS (SELECT activity, user_id, min(month) AS cohort FROM x GROUP BY ALL),
g AS (
    SELECT x.activity, a.segment, a.region, c.cohort, date_diff('month', c.cohort, x.month)::INT AS k, count(*) AS r
    FROM x JOIN c USING (activity, user_id) LEFT JOIN users u USING (user_id) LEFT JOIN accounts a USING (account_id) GROUP BY ALL),
n AS (SELECT *, max(r) FILTER (WHERE k = 0) OVER (PARTITION BY activity, segment, region, cohort) AS n FROM g)
SELECT activity, segment, region, strftime(cohort, '%Y-%m') AS cohort_month, k AS months_since_signup, r AS retained_customers,
       n AS cohort_size, round(r * 10000.0 / n) / 10000 AS retention_rate
FROM n
"""
