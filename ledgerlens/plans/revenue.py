"""Revenue reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import plan_history, revenue
from ledgerlens.plans.accounts import PLAN_HISTORY_ROWS
from ledgerlens.plans.common import REPORT_END, REPORT_START, tables


def cohort_revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort revenue relative to its first month."""
    (purchases,) = tables(spark, root, "purchases")
    return revenue.cohort_revenue_retention(purchases)


def ltv_curve(spark: SparkSession, root: str) -> DataFrame:
    """Dense cumulative revenue per cohort customer."""
    (purchases,) = tables(spark, root, "purchases")
    return revenue.ltv_curve(purchases, dense=True)


def ltv_curve_sparse(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue per cohort customer at offsets with purchases."""
    (purchases,) = tables(spark, root, "purchases")
    return revenue.ltv_curve(purchases, dense=False)


def nrr_curve(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Net revenue retention of subscription start-month cohorts."""
    (subs,) = tables(spark, root, "subscriptions")
    return revenue.nrr_curve(subs, start, end)


def nrr_curve_with_empty_cohorts(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Net revenue retention including months without new subscriptions."""
    (subs,) = tables(spark, root, "subscriptions")
    return revenue.nrr_curve(subs, start, end, include_empty_cohorts=True)


def active_mrr_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Open-subscription MRR per region."""
    accounts, subs = tables(spark, root, "accounts", "subscriptions")
    return revenue.active_mrr_by_region(accounts, subs)


def top_accounts_by_mrr(spark: SparkSession, root: str) -> DataFrame:
    """The two largest accounts by open MRR per region."""
    accounts, subs = tables(spark, root, "accounts", "subscriptions")
    return revenue.top_accounts_by_mrr(accounts, subs, 2)


def mrr_change_by_start_month(spark: SparkSession, root: str) -> DataFrame:
    """Open MRR by region and start month with the change from the previous row."""
    accounts, subs = tables(spark, root, "accounts", "subscriptions")
    return revenue.mrr_change_by_start_month(accounts, subs)


def subscription_revenue_summary(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Per-region monthly MRR, growth, active and churned accounts."""
    accounts, subs = tables(spark, root, "accounts", "subscriptions")
    return revenue.subscription_revenue_summary(accounts, subs, start, end)


def mrr_movements(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Monthly new, expansion, contraction, churned and reactivated MRR."""
    (subs,) = tables(spark, root, "subscriptions")
    return revenue.mrr_movements(subs, start, end)


def annual_revenue_retention(spark: SparkSession, root: str, start=dt.date(2025, 1, 1), end=REPORT_END) -> DataFrame:
    """Net and gross revenue retention over twelve months, with upgrades apart from added subscriptions."""
    subs, changes = tables(spark, root, "subscriptions", "plan_changes")
    return plan_history.annual_revenue_retention(plan_history.plan_history(subs, changes), start, end)


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

_COHORT_CELLS = """
    q AS (SELECT DISTINCT ON (purchase_id) * FROM purchases),
    c AS (SELECT user_id, date_trunc('month', min(order_date))::DATE AS cohort FROM q GROUP BY user_id),
    sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort),
    cells AS (
        SELECT c.cohort, date_diff('month', c.cohort, date_trunc('month', q.order_date)::DATE)::INT AS k,
               sum(q.revenue) AS rev
        FROM q JOIN c USING (user_id) GROUP BY 1, 2)"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH {_COHORT_CELLS}
SELECT a.cohort AS cohort_month, a.k AS months_since_signup, a.rev::DECIMAL(38,2) AS monthly_revenue,
       b.rev::DECIMAL(38,2) AS month0_revenue,
       CASE WHEN b.rev IS NULL OR b.rev = 0 THEN NULL
            ELSE round((a.rev * 100)::DOUBLE * 10000 / (b.rev * 100)::DOUBLE) / 10000 END AS revenue_retention_rate
FROM cells a LEFT JOIN cells b ON b.cohort = a.cohort AND b.k = 0
"""


def _ltv_sql(dense: bool) -> str:
    grid = (
        "g AS (SELECT cohort, unnest(range(0, max(k) + 1)) AS k FROM cells GROUP BY cohort)"
        if dense
        else "g AS (SELECT cohort, k FROM cells WHERE rev IS NOT NULL)"
    )
    return f"""
WITH {_COHORT_CELLS},
{grid},
d AS (SELECT g.cohort, g.k, cells.rev FROM g LEFT JOIN cells USING (cohort, k)),
run AS (SELECT cohort, k, sum(rev) OVER (PARTITION BY cohort ORDER BY k) AS cum FROM d)
SELECT run.cohort AS cohort_month, run.k::INT AS months_since_signup,
       (round((run.cum * 100)::DOUBLE / sz.n) / 100)::DECIMAL(38,2) AS cumulative_ltv
FROM run JOIN sz USING (cohort)
"""


LTV_CURVE_SQL = _ltv_sql(True)
LTV_CURVE_SPARSE_SQL = _ltv_sql(False)


def _nrr_sql(include_empty: bool) -> str:
    empty = """
UNION ALL
SELECT m.month, unnest(range(0, date_diff('month', m.month, DATE '2025-12-01') + 1))::INT, 0::DECIMAL(38,2),
       NULL::DECIMAL(38,2), NULL::DOUBLE
FROM m WHERE m.month NOT IN (SELECT cohort FROM c)""" if include_empty else ""
    return f"""
WITH v AS (
    SELECT DISTINCT ON (subscription_id) * FROM subscriptions
    WHERE (end_date IS NULL OR end_date >= start_date) AND monthly_price IS NOT NULL
      AND start_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'),
m AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
c AS (SELECT date_trunc('month', start_date)::DATE AS cohort, sum(monthly_price) AS init FROM v GROUP BY 1),
g AS (SELECT cohort, init, unnest(range(0, date_diff('month', cohort, DATE '2025-12-01') + 1)) AS k FROM c),
r AS (
    SELECT g.cohort, g.k, sum(v.monthly_price) AS rem FROM g JOIN v
      ON date_trunc('month', v.start_date)::DATE = g.cohort
     AND (v.end_date IS NULL OR date_trunc('month', v.end_date)::DATE >= (g.cohort + to_months(g.k::INT))::DATE)
    GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, g.k::INT AS months_since_signup, coalesce(r.rem, 0)::DECIMAL(38,2) AS remaining_mrr,
       g.init::DECIMAL(38,2) AS initial_mrr,
       round((coalesce(r.rem, 0) * 100)::DOUBLE * 10000 / (g.init * 100)::DOUBLE) / 10000 AS nrr
FROM g LEFT JOIN r USING (cohort, k){empty}
"""


NRR_CURVE_SQL = _nrr_sql(False)
NRR_CURVE_WITH_EMPTY_COHORTS_SQL = _nrr_sql(True)

_OPEN = "o AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions WHERE end_date IS NULL)"

ACTIVE_MRR_BY_REGION_SQL = f"""
WITH {_OPEN}
SELECT a.region, sum(o.monthly_price)::DECIMAL(38,2) AS total_active_mrr
FROM accounts a LEFT JOIN o USING (account_id) GROUP BY a.region
"""

TOP_ACCOUNTS_BY_MRR_SQL = f"""
WITH {_OPEN},
am AS (SELECT a.region, a.account_id, sum(o.monthly_price) AS m FROM accounts a JOIN o USING (account_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY m DESC NULLS LAST, account_id) AS rn FROM am)
SELECT region, account_id, m::DECIMAL(38,2) AS acct_mrr FROM r WHERE rn <= 2
"""

MRR_CHANGE_BY_START_MONTH_SQL = f"""
WITH {_OPEN},
t AS (
    SELECT a.region, date_trunc('month', o.start_date)::DATE AS month, sum(o.monthly_price) AS tot
    FROM accounts a LEFT JOIN o USING (account_id) GROUP BY 1, 2)
SELECT region, month, tot::DECIMAL(38,2) AS total_active_mrr,
       (lag(tot) OVER w)::DECIMAL(38,2) AS previous_mrr, (tot - lag(tot) OVER w)::DECIMAL(38,2) AS mom_change
FROM t WINDOW w AS (PARTITION BY region ORDER BY month NULLS LAST)
"""

SUBSCRIPTION_REVENUE_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date),
j AS (SELECT v.*, a.region FROM v JOIN accounts a USING (account_id)),
m AS (SELECT unnest(generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
act AS (
    SELECT j.region, m.month, j.account_id, sum(j.monthly_price) AS p FROM m JOIN j
      ON j.start_date <= last_day(m.month) AND (j.end_date IS NULL OR j.end_date >= m.month)
    GROUP BY 1, 2, 3),
lvl AS (SELECT region, month, sum(p) AS mrr, count(*) AS n FROM act GROUP BY 1, 2),
gone AS (
    SELECT a.region, (a.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS n FROM act a
    WHERE (a.month + INTERVAL 1 MONTH)::DATE <= DATE '2025-12-01'
      AND NOT EXISTS (SELECT 1 FROM act b WHERE b.account_id = a.account_id AND b.month = (a.month + INTERVAL 1 MONTH)::DATE)
    GROUP BY 1, 2),
grid AS (SELECT r.region, m.month FROM (SELECT DISTINCT region FROM j) r CROSS JOIN m WHERE m.month >= DATE '2024-01-01'),
out AS (
    SELECT g.region, g.month, coalesce(l.mrr, 0)::DECIMAL(38,2) AS mrr, coalesce(l.n, 0)::BIGINT AS active_accounts,
           coalesce(x.n, 0)::BIGINT AS churned_accounts
    FROM grid g
    LEFT JOIN lvl l ON l.region IS NOT DISTINCT FROM g.region AND l.month = g.month
    LEFT JOIN gone x ON x.region IS NOT DISTINCT FROM g.region AND x.month = g.month)
SELECT *, (mrr - lag(mrr) OVER w)::DOUBLE / nullif(lag(mrr) OVER w, 0)::DOUBLE AS mrr_growth
FROM out WINDOW w AS (PARTITION BY region ORDER BY month)
"""

MRR_MOVEMENTS_SQL = """
WITH v AS (
    SELECT DISTINCT ON (subscription_id) * FROM subscriptions
    WHERE (end_date IS NULL OR end_date >= start_date) AND monthly_price IS NOT NULL),
m AS (SELECT unnest(generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
am AS (
    SELECT v.account_id, m.month, sum(v.monthly_price) AS mrr FROM m JOIN v
      ON v.start_date <= last_day(m.month) AND (v.end_date IS NULL OR v.end_date >= m.month)
    GROUP BY 1, 2),
f AS (SELECT account_id, date_trunc('month', min(start_date))::DATE AS first_month FROM v GROUP BY 1),
pairs AS (
    SELECT a.account_id, m.month, coalesce(cur.mrr, 0) AS now, coalesce(prev.mrr, 0) AS before
    FROM (SELECT DISTINCT account_id FROM am) a CROSS JOIN m
    LEFT JOIN am cur ON cur.account_id = a.account_id AND cur.month = m.month
    LEFT JOIN am prev ON prev.account_id = a.account_id AND prev.month = (m.month - INTERVAL 1 MONTH)::DATE
    WHERE m.month >= DATE '2024-01-01'),
mv AS (
    SELECT p.month,
           sum(CASE WHEN before = 0 AND now > 0 AND p.month = f.first_month THEN now ELSE 0 END) AS new_mrr,
           sum(CASE WHEN before > 0 AND now > before THEN now - before ELSE 0 END) AS expansion_mrr,
           sum(CASE WHEN before > 0 AND now > 0 AND now < before THEN before - now ELSE 0 END) AS contraction_mrr,
           sum(CASE WHEN before > 0 AND now = 0 THEN before ELSE 0 END) AS churned_mrr,
           sum(CASE WHEN before = 0 AND now > 0 AND p.month > f.first_month THEN now ELSE 0 END) AS reactivation_mrr
    FROM pairs p JOIN f USING (account_id) GROUP BY p.month)
SELECT month, new_mrr::DECIMAL(38,2) AS new_mrr, expansion_mrr::DECIMAL(38,2) AS expansion_mrr,
       contraction_mrr::DECIMAL(38,2) AS contraction_mrr, churned_mrr::DECIMAL(38,2) AS churned_mrr,
       reactivation_mrr::DECIMAL(38,2) AS reactivation_mrr,
       (new_mrr + expansion_mrr + reactivation_mrr - contraction_mrr - churned_mrr)::DECIMAL(38,2) AS net_new_mrr
FROM mv
"""

ANNUAL_REVENUE_RETENTION_SQL = f"""
WITH {PLAN_HISTORY_ROWS},
m AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
p AS (
    SELECT account_id, subscription_id, month, coalesce(arg_max(struct_pack(v := monthly_price), version).v, 0) AS price
    FROM h JOIN m ON valid_from <= last_day(month) AND (valid_to IS NULL OR valid_to >= month) GROUP BY 1, 2, 3),
b AS (
    SELECT coalesce(x.account_id, y.account_id) AS account_id, coalesce(x.month, (y.month + INTERVAL 1 YEAR)::DATE) AS month,
           x.price AS now, y.price AS past
    FROM p x FULL JOIN p y ON x.subscription_id = y.subscription_id AND x.month = (y.month + INTERVAL 1 YEAR)::DATE),
a AS (
    SELECT account_id, month, sum(past) AS s, coalesce(sum(now), 0) AS e,
           coalesce(sum(greatest(now - past, 0)) FILTER (WHERE now IS NOT NULL AND past IS NOT NULL), 0) AS up,
           coalesce(sum(greatest(past - now, 0)) FILTER (WHERE now IS NOT NULL AND past IS NOT NULL), 0) AS down,
           coalesce(sum(now) FILTER (WHERE past IS NULL), 0) AS added, coalesce(sum(past) FILTER (WHERE now IS NULL), 0) AS ended
    FROM b GROUP BY 1, 2 HAVING count(past) > 0)
SELECT m.month, count(account_id) AS base_accounts, coalesce(sum(s), 0)::DECIMAL(38,2) AS start_mrr,
       coalesce(sum(up), 0)::DECIMAL(38,2) AS upgrade_mrr, coalesce(sum(down), 0)::DECIMAL(38,2) AS downgrade_mrr,
       coalesce(sum(added), 0)::DECIMAL(38,2) AS added_mrr, coalesce(sum(ended), 0)::DECIMAL(38,2) AS ended_mrr,
       coalesce(sum(e), 0)::DECIMAL(38,2) AS end_mrr, sum(e)::DOUBLE / nullif(sum(s), 0)::DOUBLE AS net_retention,
       sum(least(s, e))::DOUBLE / nullif(sum(s), 0)::DOUBLE AS gross_retention
FROM m LEFT JOIN a USING (month) WHERE m.month >= DATE '2025-01-01' GROUP BY m.month
"""
