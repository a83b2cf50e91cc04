"""Table-maintaining jobs: ingest, validation, merged state tables and metric tables.

Each job reads the raw tables under ``root``, writes its tables under ``out``
and returns its main table read back from storage.  Without ``out`` a new
folder under the session's shared checkpoint directory is used, so one-off
runs never touch an existing table; pass a fixed ``out`` to maintain a table
across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audience, payments, periods, revenue
from ledgerlens.plans.common import tables
from ledgerlens.sources import ingest, sinks


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or sinks.run_folder(spark, job)


def ingest_app_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean, deduplicated product events partitioned by event date."""
    (raw,) = tables(spark, root, "app_events")
    return ingest.ingest_app_events(raw, _out(spark, "ingest_app_events", out))


def ingest_payment_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct authorization events of known transactions."""
    events, pay = tables(spark, root, "payment_events", "payments")
    return ingest.ingest_payment_events(events, pay, _out(spark, "ingest_payment_events", out))


def validate_subscriptions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean subscription history with invalid rows quarantined."""
    subs, accounts = tables(spark, root, "subscriptions", "accounts")
    return ingest.validate_subscriptions(subs, accounts, _out(spark, "validate_subscriptions", out))


def load_fx_rates(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One euro rate per day and currency, with a missing-day report."""
    fx, calendar = tables(spark, root, "fx_rates", "calendar_days")
    return ingest.load_fx_rates(fx, calendar, _out(spark, "load_fx_rates", out))


def transaction_final_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged table of each transaction's final authorization outcome."""
    pay, events = tables(spark, root, "payments", "payment_events")
    return ingest.transaction_final_status(pay, events, _out(spark, "transaction_final_status", out))


def upsert_current_stock(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merged table of each SKU's current stock level."""
    (stock,) = tables(spark, root, "stock_levels")
    return ingest.upsert_current_stock(stock, _out(spark, "upsert_current_stock", out))


def build_sessions_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sessions table refreshed for users with new events."""
    (events,) = tables(spark, root, "app_events")
    return ingest.build_sessions_table(events, _out(spark, "build_sessions_table", out))


def saas_monthly_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly subscription metrics table, merged by month."""
    subs, calendar = tables(spark, root, "subscriptions", "calendar_days")
    metrics = revenue.saas_monthly_metrics(subs, calendar)
    return sinks.merge_snapshot(metrics, f"{_out(spark, 'saas_monthly_metrics', out)}/monthly", ["month"])


def engagement_daily_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily engagement metrics table."""
    events, calendar = tables(spark, root, "app_events", "calendar_days")
    metrics = periods.engagement_daily_metrics(events, calendar)
    return sinks.write_snapshot(metrics, f"{_out(spark, 'engagement_daily_metrics', out)}/daily")


def authorization_health_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly merchant authorization table plus the drop-alert table built from it."""
    pay, events, fx = tables(spark, root, "payments", "payment_events", "fx_rates")
    folder = _out(spark, "authorization_health_report", out)
    monthly = sinks.write_snapshot(payments.authorization_monthly(pay, events, fx, "EUR"), f"{folder}/monthly")
    sinks.write_snapshot(payments.rate_drop_alerts(monthly, 5.0), f"{folder}/alerts")
    return monthly


def payments_in_euro(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table of payments converted at the last known rate, and one of those without any usable rate."""
    folder = _out(spark, "payments_in_euro", out)
    converted = sinks.write_snapshot(payments.payments_in_euro(*tables(spark, root, "payments", "fx_rates")), f"{folder}/converted")
    sinks.write_snapshot(converted.where("rate_to_eur is null"), f"{folder}/unconverted")
    return converted


def retention_between_months(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Retention between any two months, from summaries of each month's users.

    With a lasting ``out``, each run adds the summaries of the extract under ``root``; earlier extracts aren't read again.
    """
    folder = f"{_out(spark, 'retention_between_months', out)}/summaries"
    found = audience.month_summaries(*tables(spark, root, "app_events", "users", "accounts"))
    sinks.append(found, folder)
    return audience.retention_between_months(sinks.read_loads(spark, folder, found.schema))


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

INGEST_APP_EVENTS_SQL = """
SELECT DISTINCT ON (event_id) event_id, user_id, event_time, event_name, file_id, props, ingested_at,
       event_time::DATE AS event_date
FROM app_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_name IS NOT NULL
ORDER BY event_id, ingested_at
"""

INGEST_PAYMENT_EVENTS_SQL = """
SELECT DISTINCT e.transaction_id, e.event_time, e.event_type, e.reason_code, e.event_time::DATE AS event_date
FROM payment_events e
WHERE e.event_type IS NOT NULL AND e.transaction_id IN (SELECT txn_id FROM payments)
"""

VALIDATE_SUBSCRIPTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscriptions),
one AS (SELECT subscription_id FROM d GROUP BY subscription_id HAVING count(*) = 1)
SELECT d.*, d.end_date IS NULL AS is_open FROM d
WHERE d.subscription_id IN (SELECT subscription_id FROM one)
  AND (d.end_date IS NULL OR d.end_date >= d.start_date)
  AND d.monthly_price IS NOT NULL
  AND d.account_id IN (SELECT account_id FROM accounts)
"""

LOAD_FX_RATES_SQL = """
WITH d AS (SELECT DISTINCT rate_date, currency, rate_to_eur FROM fx_rates)
SELECT * FROM d WHERE (rate_date, currency) IN (
    SELECT (rate_date, currency) FROM d GROUP BY rate_date, currency HAVING count(*) = 1)
"""

TRANSACTION_FINAL_STATUS_SQL = """
WITH e AS (SELECT DISTINCT * FROM payment_events),
ft AS (SELECT transaction_id, max(event_time) AS t FROM e GROUP BY 1),
fin AS (SELECT e.transaction_id, bool_or(e.event_type = 'authorized') AS ok
        FROM e JOIN ft ON ft.transaction_id = e.transaction_id AND ft.t = e.event_time GROUP BY 1),
na AS (SELECT transaction_id, count(*) FILTER (WHERE event_type = 'authorized') AS n FROM e GROUP BY 1)
SELECT p.txn_id, ft.t AS final_time, coalesce(fin.ok, false) AS is_authorized,
       coalesce(na.n, 0)::BIGINT AS authorized_events
FROM (SELECT DISTINCT txn_id FROM payments) p
LEFT JOIN ft ON ft.transaction_id = p.txn_id LEFT JOIN fin ON fin.transaction_id = p.txn_id
LEFT JOIN na ON na.transaction_id = p.txn_id
"""

UPSERT_CURRENT_STOCK_SQL = """
SELECT DISTINCT ON (sku) sku, inventory_date, inventory_qty, recorded_at
FROM stock_levels ORDER BY sku, inventory_date DESC, recorded_at DESC
"""

BUILD_SESSIONS_TABLE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE user_id IS NOT NULL ORDER BY event_id, ingested_at),
g AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY event_time
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, sid::BIGINT AS session_number, min(event_time) AS session_start, max(event_time) AS session_end,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 60000000.0 AS duration_minutes,
       count(*)::BIGINT AS event_count
FROM s GROUP BY user_id, sid
"""

SAAS_MONTHLY_METRICS_SQL = """
WITH v AS (SELECT DISTINCT ON (subscription_id) * FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date),
m AS (SELECT DISTINCT cal_month AS month FROM calendar_days),
known AS (SELECT month FROM m UNION SELECT (min(month) - INTERVAL 1 MONTH)::DATE FROM m),
act AS (
    SELECT m.month, v.account_id, count(*) AS subs, sum(v.monthly_price) AS mrr FROM known m JOIN v
      ON v.start_date <= last_day(m.month) AND (v.end_date IS NULL OR v.end_date >= m.month)
    GROUP BY 1, 2),
lvl AS (SELECT month, count(*) AS a, sum(subs) AS s, sum(mrr) AS mrr FROM act GROUP BY 1),
firsts AS (SELECT account_id, date_trunc('month', min(start_date))::DATE AS month FROM v GROUP BY 1),
new AS (SELECT month, count(*) AS n FROM firsts GROUP BY 1),
gone AS (
    SELECT (a.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS n FROM act a
    WHERE NOT EXISTS (SELECT 1 FROM act b WHERE b.account_id = a.account_id AND b.month = (a.month + INTERVAL 1 MONTH)::DATE)
    GROUP BY 1)
SELECT m.month, coalesce(lvl.a, 0)::BIGINT AS active_accounts, coalesce(new.n, 0)::BIGINT AS new_accounts,
       coalesce(gone.n, 0)::BIGINT AS churned_accounts, coalesce(lvl.s, 0)::BIGINT AS active_subscriptions,
       coalesce(lvl.mrr, 0)::DECIMAL(38,2) AS mrr
FROM m LEFT JOIN lvl USING (month) LEFT JOIN new USING (month) LEFT JOIN gone USING (month)
"""

ENGAGEMENT_DAILY_METRICS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM app_events WHERE user_id IS NOT NULL ORDER BY event_id, ingested_at),
ud AS (SELECT DISTINCT user_id, event_time::DATE AS d FROM e),
c AS (SELECT DISTINCT cal_date AS day FROM calendar_days),
dau AS (SELECT c.day, count(ud.user_id) AS n FROM c LEFT JOIN ud ON ud.d = c.day GROUP BY c.day),
wau AS (SELECT c.day, count(DISTINCT ud.user_id) AS n FROM c LEFT JOIN ud ON ud.d BETWEEN c.day - 6 AND c.day GROUP BY c.day),
mau AS (SELECT c.day, count(DISTINCT ud.user_id) AS n FROM c LEFT JOIN ud ON ud.d BETWEEN c.day - 29 AND c.day GROUP BY c.day)
SELECT dau.day, dau.n::BIGINT AS dau,
       avg(dau.n) OVER (ORDER BY dau.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS dau_7d_avg,
       wau.n::BIGINT AS wau, mau.n::BIGINT AS mau
FROM dau JOIN wau USING (day) JOIN mau USING (day)
"""

AUTHORIZATION_HEALTH_REPORT_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
ft AS (SELECT transaction_id, max(event_time) AS t FROM payment_events GROUP BY transaction_id),
fin AS (SELECT e.transaction_id, bool_or(e.event_type = 'authorized') AS ok
        FROM payment_events e JOIN ft ON ft.transaction_id = e.transaction_id AND e.event_time = ft.t GROUP BY 1),
fx AS (SELECT DISTINCT rate_date, currency, rate_to_eur FROM fx_rates),
k AS (SELECT p.*, coalesce(fin.ok, false) AS ok, CASE WHEN p.currency = 'EUR' THEN 1 ELSE fx.rate_to_eur END AS r
      FROM p LEFT JOIN fin ON fin.transaction_id = p.txn_id
      LEFT JOIN fx ON fx.rate_date = p.created_at::DATE AND fx.currency = p.currency)
SELECT merchant_id, date_trunc('month', created_at)::DATE AS month, count(*)::BIGINT AS attempted_transactions,
       count(*) FILTER (WHERE ok)::BIGINT AS authorized_transactions,
       (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS authorization_rate,
       coalesce(sum(CASE WHEN ok THEN amount * r END), 0)::DECIMAL(38,8) AS processed_volume
FROM k GROUP BY 1, 2
"""

PAYMENTS_IN_EURO_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
f AS (SELECT DISTINCT ON (rate_date, currency) * FROM fx_rates WHERE currency != 'EUR'),
j AS (
    SELECT p.txn_id, p.merchant_id, p.created_at, p.amount, p.currency,
           CASE WHEN p.currency = 'EUR' THEN p.created_at::DATE ELSE f.rate_date END AS rate_date,
           CASE WHEN p.currency = 'EUR' THEN 1 ELSE f.rate_to_eur END::DECIMAL(12,6) AS rate_to_eur
    FROM p ASOF LEFT JOIN f ON p.currency = f.currency AND p.created_at::DATE >= f.rate_date)
SELECT *, (created_at::DATE - rate_date)::INTEGER AS rate_age_days, (amount * rate_to_eur)::DECIMAL(38,8) AS amount_eur FROM j
"""
