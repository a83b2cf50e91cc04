"""Churn and lifecycle reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import churn
from ledgerlens.plans.common import REPORT_END, REPORT_START, tables


def contract_churn(spark: SparkSession, root: str) -> DataFrame:
    """Monthly account churn from subscription cover (renewals do not churn)."""
    (subs,) = tables(spark, root, "subscriptions")
    return churn.contract_churn(subs)


def activity_churn(spark: SparkSession, root: str) -> DataFrame:
    """Monthly user churn from product activity."""
    (events,) = tables(spark, root, "app_events")
    return churn.activity_churn(events)


def boundary_churn(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Accounts subscribed on a month's first day but not on its last."""
    (subs,) = tables(spark, root, "subscriptions")
    return churn.boundary_churn(subs, start, end)


def resurrected_users(spark: SparkSession, root: str) -> DataFrame:
    """Users returning after at least one inactive month."""
    (events,) = tables(spark, root, "app_events")
    return churn.resurrected_users(events)


def user_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """New, returning and resurrected users per month."""
    (events,) = tables(spark, root, "app_events")
    return churn.user_lifecycle(events)


def growth_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Monthly growth accounting with churn and quick ratio."""
    (events,) = tables(spark, root, "app_events")
    return churn.growth_accounting(events)


def subscription_survival(spark: SparkSession, root: str, observed_until=REPORT_END) -> DataFrame:
    """How likely a subscription is to last any number of days, per plan and segment."""
    return churn.subscription_survival(*tables(spark, root, "subscriptions", "accounts"), observed_until)


# The same results stated in DuckDB SQL over the raw tables, used by the tests to
# check the jobs above with an independent formulation.

_USER_MONTHS = """
    user_months AS (
        SELECT DISTINCT user_id, date_trunc('month', event_time)::DATE AS month
        FROM app_events WHERE user_id IS NOT NULL)"""

CONTRACT_CHURN_SQL = """
WITH v AS (
    SELECT DISTINCT ON (subscription_id) * FROM subscriptions
    WHERE end_date IS NULL OR end_date >= start_date),
b AS (SELECT date_trunc('month', min(start_date))::DATE AS lo, date_trunc('month', max(end_date))::DATE AS hi FROM v),
m AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM b),
cov AS (
    SELECT DISTINCT m.month, v.account_id FROM m JOIN v
      ON v.start_date <= last_day(m.month) AND (v.end_date IS NULL OR v.end_date >= m.month)),
act AS (SELECT month, count(*) AS n FROM cov GROUP BY month),
gone AS (
    SELECT (c.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS n FROM cov c
    WHERE NOT EXISTS (SELECT 1 FROM cov d WHERE d.account_id = c.account_id AND d.month = (c.month + INTERVAL 1 MONTH)::DATE)
    GROUP BY 1),
r AS (
    SELECT m.month, coalesce(act.n, 0)::BIGINT AS active_customers, coalesce(gone.n, 0)::BIGINT AS churned_customers
    FROM m LEFT JOIN act USING (month) LEFT JOIN gone USING (month))
SELECT month, active_customers, churned_customers,
       churned_customers::DOUBLE / nullif(lag(active_customers) OVER (ORDER BY month), 0) AS churn_rate
FROM r
"""

ACTIVITY_CHURN_SQL = f"""
WITH {_USER_MONTHS}
SELECT a.month, count(*)::BIGINT AS active_users,
       count(*) FILTER (WHERE b.user_id IS NULL)::BIGINT AS churned_users,
       (count(*) FILTER (WHERE b.user_id IS NULL))::DOUBLE / count(*) AS churn_rate
FROM user_months a LEFT JOIN user_months b
  ON b.user_id = a.user_id AND b.month = (a.month + INTERVAL 1 MONTH)::DATE
GROUP BY a.month
"""

BOUNDARY_CHURN_SQL = """
WITH v AS (
    SELECT DISTINCT ON (subscription_id) * FROM subscriptions
    WHERE end_date IS NULL OR end_date >= start_date),
m AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
f AS (
    SELECT m.month, v.account_id,
           bool_or(v.start_date <= m.month AND (v.end_date IS NULL OR v.end_date >= m.month)) AS on_first,
           bool_or(v.start_date <= last_day(m.month) AND (v.end_date IS NULL OR v.end_date >= last_day(m.month))) AS on_last
    FROM m JOIN v ON v.start_date <= last_day(m.month) AND (v.end_date IS NULL OR v.end_date >= m.month)
    GROUP BY 1, 2),
c AS (
    SELECT m.month,
           count(f.account_id) FILTER (WHERE f.on_first)::BIGINT AS active_users,
           count(f.account_id) FILTER (WHERE f.on_first AND NOT f.on_last)::BIGINT AS churned_users
    FROM m LEFT JOIN f USING (month) GROUP BY m.month)
SELECT month, active_users, churned_users, churned_users::DOUBLE / nullif(active_users, 0) AS churn_rate FROM c
"""

RESURRECTED_USERS_SQL = f"""
WITH {_USER_MONTHS}
SELECT a.month, count(*)::BIGINT AS resurrected_users
FROM user_months a
WHERE NOT EXISTS (SELECT 1 FROM user_months b WHERE b.user_id = a.user_id AND b.month = (a.month - INTERVAL 1 MONTH)::DATE)
  AND EXISTS (SELECT 1 FROM user_months c WHERE c.user_id = a.user_id AND c.month < (a.month - INTERVAL 1 MONTH)::DATE)
GROUP BY a.month
"""

_LIFECYCLE = f"""
WITH {_USER_MONTHS},
p AS (SELECT user_id, month, lag(month) OVER (PARTITION BY user_id ORDER BY month) AS prev FROM user_months),
life AS (
    SELECT month, count(*) AS active_users,
           count(*) FILTER (WHERE prev IS NULL) AS new_users,
           count(*) FILTER (WHERE prev = (month - INTERVAL 1 MONTH)::DATE) AS returning_users,
           count(*) FILTER (WHERE prev < (month - INTERVAL 1 MONTH)::DATE) AS resurrected_users
    FROM p GROUP BY month)"""

USER_LIFECYCLE_SQL = f"""{_LIFECYCLE}
SELECT month, new_users::BIGINT AS new_users, returning_users::BIGINT AS returning_users,
       resurrected_users::BIGINT AS resurrected_users
FROM life
"""

GROWTH_ACCOUNTING_SQL = f"""{_LIFECYCLE},
b AS (SELECT min(month) AS lo, max(month) AS hi FROM user_months),
m AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM b),
gone AS (
    SELECT (a.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS n FROM user_months a
    WHERE NOT EXISTS (SELECT 1 FROM user_months c WHERE c.user_id = a.user_id AND c.month = (a.month + INTERVAL 1 MONTH)::DATE)
    GROUP BY 1),
r AS (
    SELECT m.month, coalesce(active_users, 0)::BIGINT AS active_users, coalesce(new_users, 0)::BIGINT AS new_users,
           coalesce(returning_users, 0)::BIGINT AS returning_users,
           coalesce(resurrected_users, 0)::BIGINT AS resurrected_users, coalesce(gone.n, 0)::BIGINT AS churned_users
    FROM m LEFT JOIN life USING (month) LEFT JOIN gone USING (month))
SELECT *, (new_users + resurrected_users)::DOUBLE / nullif(churned_users, 0) AS quick_ratio FROM r
"""

SUBSCRIPTION_SURVIVAL_SQL = """
WITH v AS (
    SELECT DISTINCT ON (subscription_id) * FROM subscriptions
    WHERE (end_date IS NULL OR end_date >= start_date) AND start_date <= DATE '2025-12-31'),
d AS (
    SELECT plan_name, segment, coalesce(end_date <= DATE '2025-12-31', false) AS over,
           (least(coalesce(end_date, DATE '2025-12-31'), DATE '2025-12-31') - start_date + 1)::INTEGER AS day
    FROM v LEFT JOIN accounts USING (account_id)),
e AS (SELECT plan_name, segment, day, count(*) AS ended FROM d WHERE over GROUP BY ALL),
r AS (
    SELECT e.*, count(*) AS at_risk FROM e JOIN d
      ON d.plan_name IS NOT DISTINCT FROM e.plan_name AND d.segment IS NOT DISTINCT FROM e.segment AND d.day >= e.day
    GROUP BY ALL)
SELECT a.plan_name, a.segment, a.day, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS survival
FROM r a JOIN r b ON a.plan_name IS NOT DISTINCT FROM b.plan_name AND a.segment IS NOT DISTINCT FROM b.segment AND b.day <= a.day
GROUP BY ALL
"""
