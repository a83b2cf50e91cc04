"""Calendar-based activity, MRR and engagement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import periods
from ledgerlens.plans.common import REPORT_END, REPORT_START, tables


def contract_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions active, starting and ending in each calendar month."""
    subs, calendar = tables(spark, root, "subscriptions", "calendar_days")
    return periods.contract_activity_monthly(subs, calendar)


def customer_activity_monthly(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Active, new and churned accounts per month."""
    (subs,) = tables(spark, root, "subscriptions")
    return periods.customer_activity_monthly(subs, start, end)


def monthly_mrr(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Monthly recurring revenue without proration."""
    (subs,) = tables(spark, root, "subscriptions")
    return periods.monthly_mrr(subs, start, end)


def mrr_level_change(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Month-over-month change of the MRR level."""
    return periods.mrr_level_change(monthly_mrr(spark, root, start, end))


def daily_totals_filled(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily authorized euro payments, zero-filled."""
    (payments,) = tables(spark, root, "payments")
    return periods.daily_totals_filled(payments, start, end, "authorized", "EUR")


def day_over_day(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Daily authorized euro payments with the change from the previous day."""
    return periods.day_over_day(daily_totals_filled(spark, root, start, end))


def dau_rolling_avg(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users with a trailing seven-day mean."""
    (events,) = tables(spark, root, "app_events")
    return periods.dau_rolling_avg(events, 7)


def stickiness(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Mean daily over mean weekly actives per month."""
    (events,) = tables(spark, root, "app_events")
    return periods.stickiness(events, start, end)


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

_VALID_SUBS = "v AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date)"
_MONTHS = "m AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE AS month)"
_OVERLAP = "v.start_date <= last_day(m.month) AND (v.end_date IS NULL OR v.end_date >= m.month)"

CONTRACT_ACTIVITY_MONTHLY_SQL = f"""
WITH {_VALID_SUBS}, m AS (SELECT DISTINCT cal_month AS month FROM calendar_days)
SELECT m.month, count(v.subscription_id)::BIGINT AS active_contracts,
       count(v.subscription_id) FILTER (WHERE date_trunc('month', v.start_date) = m.month)::BIGINT AS new_contracts,
       count(v.subscription_id) FILTER (WHERE date_trunc('month', v.end_date) = m.month)::BIGINT AS churned_contracts
FROM m LEFT JOIN v ON {_OVERLAP} GROUP BY m.month
"""

CUSTOMER_ACTIVITY_MONTHLY_SQL = f"""
WITH {_VALID_SUBS}, {_MONTHS},
f AS (
    SELECT m.month, count(DISTINCT v.account_id) AS a,
           count(DISTINCT v.account_id) FILTER (WHERE date_trunc('month', v.start_date) = m.month) AS n,
           count(DISTINCT v.account_id) FILTER (WHERE date_trunc('month', v.end_date) = m.month) AS c
    FROM m LEFT JOIN v ON {_OVERLAP} GROUP BY m.month)
SELECT month, a::BIGINT AS active_customers, n::BIGINT AS new_customers, c::BIGINT AS churned_customers,
       (n - c)::BIGINT AS net_change
FROM f
"""

MONTHLY_MRR_SQL = f"""
WITH {_VALID_SUBS}, {_MONTHS}
SELECT m.month, count(DISTINCT v.account_id)::BIGINT AS active_customers,
       count(v.subscription_id)::BIGINT AS active_subscriptions,
       coalesce(sum(v.monthly_price), 0)::DECIMAL(38,2) AS mrr
FROM m LEFT JOIN v ON {_OVERLAP} GROUP BY m.month
"""

MRR_LEVEL_CHANGE_SQL = f"""
WITH x AS ({MONTHLY_MRR_SQL})
SELECT month, mrr, (lag(mrr) OVER w)::DECIMAL(38,2) AS previous_mrr, (mrr - lag(mrr) OVER w)::DECIMAL(38,2) AS mom_change,
       (mrr - lag(mrr) OVER w)::DOUBLE / nullif(lag(mrr) OVER w, 0)::DOUBLE AS mom_growth
FROM x WINDOW w AS (ORDER BY month)
"""

DAILY_TOTALS_FILLED_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
d AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))::DATE AS day)
SELECT d.day, coalesce(sum(p.amount), 0)::DECIMAL(38,2) AS amount
FROM d LEFT JOIN p ON p.created_at::DATE = d.day AND p.status = 'authorized' AND p.currency = 'EUR'
GROUP BY d.day
"""

DAY_OVER_DAY_SQL = f"""
WITH x AS ({DAILY_TOTALS_FILLED_SQL})
SELECT day, amount, (amount - lag(amount) OVER (ORDER BY day))::DECIMAL(38,2) AS dod_change FROM x
"""

DAU_ROLLING_AVG_SQL = """
WITH ud AS (SELECT DISTINCT user_id, event_time::DATE AS d FROM app_events WHERE user_id IS NOT NULL),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM ud),
s AS (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM b),
c AS (SELECT s.d, count(ud.user_id) AS n FROM s LEFT JOIN ud USING (d) GROUP BY s.d)
SELECT d AS event_date, n::BIGINT AS daily_active_users,
       avg(n) OVER (ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_dau
FROM c
"""

STICKINESS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, event_time::DATE AS d FROM app_events WHERE user_id IS NOT NULL),
dd AS (SELECT d, count(*) AS n FROM ud GROUP BY d),
uw AS (SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS w FROM app_events WHERE user_id IS NOT NULL),
ww AS (SELECT w, count(*) AS n FROM uw GROUP BY w),
dm AS (SELECT date_trunc('month', d)::DATE AS month, avg(n) AS dau FROM dd GROUP BY 1),
wm AS (SELECT date_trunc('month', w)::DATE AS month, avg(n) AS wau FROM ww GROUP BY 1),
{_MONTHS}
SELECT m.month, dm.dau, wm.wau, dm.dau / wm.wau AS stickiness
FROM m LEFT JOIN dm USING (month) LEFT JOIN wm USING (month)
"""
