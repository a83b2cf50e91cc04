"""Tables about accounts and their subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import accounts, plan_history
from ledgerlens.plans.common import REPORT_END, REPORT_START, tables
from ledgerlens.sources import sinks


def subscription_plan_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table of each subscription's plan and price on any day; changes that cannot apply are set aside with the reason."""
    subs, changes = tables(spark, root, "subscriptions", "plan_changes")
    folder = out or sinks.run_folder(spark, "subscription_plan_history")
    invalid = plan_history.checked_changes(subs, changes).where(F.col("reason").isNotNull())
    sinks.write_snapshot(invalid, f"{folder}/quarantine")
    return sinks.write_snapshot(plan_history.plan_history(subs, changes), f"{folder}/history")


def recognized_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table for finance: the revenue that each subscription earned in each month, day by day."""
    history = plan_history.plan_history(*tables(spark, root, "subscriptions", "plan_changes"))
    revenue = plan_history.recognized_revenue(history, REPORT_START, REPORT_END)
    return sinks.write_snapshot(revenue, f"{out or sinks.run_folder(spark, 'recognized_revenue')}/months")


def account_overview(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table for account managers: what each account pays, how many seats are used and what its users buy."""
    overview = accounts.account_overview(*tables(spark, root, "accounts", "subscriptions", "users", "app_events", "purchases"), REPORT_END)
    return sinks.write_snapshot(overview, f"{out or sinks.run_folder(spark, 'account_overview')}/accounts")


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

PLAN_HISTORY_ROWS = """
    s AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date),
    v AS (
        SELECT c.* FROM (SELECT DISTINCT ON (change_id) * FROM plan_changes) c JOIN s USING (subscription_id)
        WHERE change_date >= start_date AND (end_date IS NULL OR change_date <= end_date)),
    f AS (SELECT DISTINCT ON (subscription_id) * FROM v ORDER BY subscription_id, change_date, change_id),
    l AS (SELECT DISTINCT ON (subscription_id, change_date) * FROM v ORDER BY subscription_id, change_date, change_id DESC),
    t AS (
        SELECT subscription_id, change_date AS valid_from, new_plan AS plan_name, new_price AS monthly_price FROM l
        UNION ALL
        SELECT s.subscription_id, s.start_date, CASE WHEN f.change_id IS NULL THEN s.plan_name ELSE f.old_plan END,
               CASE WHEN f.change_id IS NULL THEN s.monthly_price ELSE f.old_price END
        FROM s LEFT JOIN f USING (subscription_id) WHERE f.change_date IS DISTINCT FROM s.start_date),
    h AS (
        SELECT subscription_id, (row_number() OVER w)::INT AS version, s.account_id, t.plan_name, t.monthly_price, valid_from,
               coalesce((lead(valid_from) OVER w - INTERVAL 1 DAY)::DATE, s.end_date) AS valid_to
        FROM t JOIN s USING (subscription_id) WINDOW w AS (PARTITION BY subscription_id ORDER BY valid_from))"""

SUBSCRIPTION_PLAN_HISTORY_SQL = f"WITH {PLAN_HISTORY_ROWS} SELECT * FROM h"

RECOGNIZED_REVENUE_SQL = f"""
WITH {PLAN_HISTORY_ROWS},
d AS (
    SELECT h.subscription_id, c.cal_month AS month, h.account_id, coalesce(h.monthly_price, 0) AS price, day(last_day(c.cal_month)) AS n
    FROM h JOIN calendar_days c ON c.cal_date >= h.valid_from AND (h.valid_to IS NULL OR c.cal_date <= h.valid_to))
SELECT subscription_id, month, account_id, count(*)::INTEGER AS days,
       (((sum(price) * 200)::HUGEINT + any_value(n)) // (2 * any_value(n)) / 100)::DECIMAL(38,2) AS revenue
FROM d GROUP BY ALL
"""

ACCOUNT_OVERVIEW_SQL = """
WITH s AS (
    SELECT account_id, sum(monthly_price) AS mrr, sum(seats) AS seats FROM (SELECT DISTINCT ON (subscription_id) * FROM subscriptions)
    WHERE start_date <= DATE '2025-12-31' AND (end_date IS NULL OR end_date >= DATE '2025-12-31') GROUP BY 1),
u AS (
    SELECT u.account_id, count(DISTINCT u.user_id) AS users, max(e.event_time)::DATE AS last,
           count(DISTINCT u.user_id) FILTER (WHERE e.event_time >= DATE '2025-12-02') AS active
    FROM users u LEFT JOIN app_events e ON e.user_id = u.user_id AND e.event_time < DATE '2026-01-01' GROUP BY 1),
p AS (
    SELECT u.account_id, sum(revenue) AS revenue FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases) p JOIN users u USING (user_id)
    WHERE order_date <= DATE '2025-12-31' GROUP BY 1)
SELECT a.account_id, a.segment, a.region, coalesce(mrr, 0)::DECIMAL(38,2) AS mrr, coalesce(seats, 0)::BIGINT AS seats,
       coalesce(users, 0)::BIGINT AS users, coalesce(active, 0)::BIGINT AS active_users,
       coalesce(active, 0)::DOUBLE / nullif(seats, 0) AS seat_use, last AS last_active_date, coalesce(revenue, 0)::DECIMAL(38,2) AS revenue
FROM accounts a LEFT JOIN s USING (account_id) LEFT JOIN u USING (account_id) LEFT JOIN p USING (account_id)
"""
