"""Payment authorization reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import payments, settlements, unusual
from ledgerlens.plans.common import REPORT_END, REPORT_START, tables
from ledgerlens.sources import sinks


def authorization_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, authorizations, rate and euro volume per merchant and month."""
    pay, events, fx = tables(spark, root, "payments", "payment_events", "fx_rates")
    return payments.authorization_monthly(pay, events, fx, "EUR")


def rate_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Merchant months whose authorization rate fell by more than five points."""
    return payments.rate_drop_alerts(authorization_monthly(spark, root), 5.0)


def volume_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Final-outcome volume against the inflated per-event volume."""
    pay, events = tables(spark, root, "payments", "payment_events")
    return payments.volume_reconciliation(pay, events)


def authorized_totals(spark: SparkSession, root: str) -> DataFrame:
    """Authorized count and amount per merchant."""
    pay, merchants = tables(spark, root, "payments", "merchants")
    return payments.authorized_totals(pay, merchants)


def status_rates(spark: SparkSession, root: str) -> DataFrame:
    """Authorization, chargeback and refund rates per merchant."""
    (pay,) = tables(spark, root, "payments")
    return payments.status_rates(pay, 3)


def top_merchant_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Top merchant per country by authorized amount."""
    pay, merchants = tables(spark, root, "payments", "merchants")
    return payments.top_merchant_per_country(pay, merchants, "amount")


def top_merchant_per_country_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Top merchant per country by authorized transactions."""
    pay, merchants = tables(spark, root, "payments", "merchants")
    return payments.top_merchant_per_country(pay, merchants, "count")


def merchant_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per-merchant volume, rates and country rank."""
    pay, events, merchants = tables(spark, root, "payments", "payment_events", "merchants")
    return payments.merchant_scorecard(pay, events, merchants)


def payment_retry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose first attempt failed and the share that end authorized."""
    pay, events = tables(spark, root, "payments", "payment_events")
    return payments.payment_retry_recovery(pay, events)


def merchant_unusual_days(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Days on which a merchant took far more or less than its level and weekly pattern suggest."""
    return unusual.merchant_unusual_days(*tables(spark, root, "payments", "merchants"), start, end)


def merchant_daily_totals(spark: SparkSession, root: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Every merchant's authorized amount per day, with the change from the day before."""
    return payments.merchant_daily_totals(*tables(spark, root, "payments", "merchants"), start, end)


def settlement_reconciliation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table of payments whose settlement status disagrees with their authorization events."""
    issues = payments.settlement_reconciliation(*tables(spark, root, "payments", "payment_events"))
    return sinks.write_snapshot(issues, f"{out or sinks.run_folder(spark, 'settlement_reconciliation')}/issues")


def merchant_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Table of what each merchant was credited and debited per month, and the balance left."""
    balances = settlements.merchant_balances(*tables(spark, root, "payments", "settlement_changes"))
    return sinks.write_snapshot(balances, f"{out or sinks.run_folder(spark, 'merchant_balances')}/months")


def merchant_settlement_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long after their first authorization payments are refunded or charged back."""
    return settlements.merchant_settlement_delay(*tables(spark, root, "payments", "payment_events", "settlement_changes"))


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

_OUTCOMES = """
    p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
    ft AS (SELECT transaction_id, max(event_time) AS t FROM payment_events GROUP BY transaction_id),
    fin AS (
        SELECT e.transaction_id, bool_or(e.event_type = 'authorized') AS ok, any_value(ft.t) AS final_time
        FROM payment_events e JOIN ft ON ft.transaction_id = e.transaction_id AND e.event_time = ft.t
        GROUP BY e.transaction_id),
    na AS (SELECT transaction_id, count(*) FILTER (WHERE event_type = 'authorized') AS n FROM payment_events GROUP BY 1),
    j AS (
        SELECT p.*, coalesce(fin.ok, false) AS ok, coalesce(na.n, 0) AS n
        FROM p LEFT JOIN fin ON fin.transaction_id = p.txn_id LEFT JOIN na ON na.transaction_id = p.txn_id)"""

AUTHORIZATION_MONTHLY_SQL = f"""
WITH {_OUTCOMES},
fx AS (SELECT DISTINCT rate_date, currency, rate_to_eur FROM fx_rates),
k AS (
    SELECT j.*, CASE WHEN j.currency = 'EUR' THEN 1 ELSE fx.rate_to_eur END AS r
    FROM j LEFT JOIN fx ON fx.rate_date = j.created_at::DATE AND fx.currency = j.currency)
SELECT merchant_id, date_trunc('month', created_at)::DATE AS month, count(*)::BIGINT AS attempted_transactions,
       count(*) FILTER (WHERE ok)::BIGINT AS authorized_transactions,
       (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS authorization_rate,
       coalesce(sum(CASE WHEN ok THEN amount * r END), 0)::DECIMAL(38,8) AS processed_volume
FROM k GROUP BY 1, 2
"""

RATE_DROP_ALERTS_SQL = f"""
WITH am AS ({AUTHORIZATION_MONTHLY_SQL}),
l AS (SELECT merchant_id, month, authorization_rate,
             lag(authorization_rate) OVER (PARTITION BY merchant_id ORDER BY month) AS prev FROM am)
SELECT merchant_id, month, authorization_rate, prev AS previous_month_authorization_rate,
       round((authorization_rate - prev) * 100, 10) AS authorization_rate_change_pp
FROM l WHERE round((authorization_rate - prev) * 100, 10) < -5
"""

VOLUME_RECONCILIATION_SQL = f"""
WITH {_OUTCOMES},
v AS (
    SELECT merchant_id, date_trunc('month', created_at)::DATE AS month,
           coalesce(sum(amount) FILTER (WHERE ok), 0) AS correct, coalesce(sum(amount * n), 0) AS naive
    FROM j GROUP BY 1, 2 HAVING count(*) FILTER (WHERE ok OR n > 0) > 0)
SELECT merchant_id, month, correct::DECIMAL(38,2) AS correct_authorized_volume,
       naive::DECIMAL(38,2) AS naive_authorized_volume, (naive - correct)::DECIMAL(38,2) AS volume_difference
FROM v
"""

AUTHORIZED_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments)
SELECT p.merchant_id, any_value(m.merchant_name) AS merchant_name,
       count(*) FILTER (WHERE p.status = 'authorized')::BIGINT AS authorized_transactions,
       coalesce(sum(p.amount) FILTER (WHERE p.status = 'authorized'), 0)::DECIMAL(38,2) AS authorized_amount
FROM p LEFT JOIN merchants m USING (merchant_id) GROUP BY p.merchant_id
"""

STATUS_RATES_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
c AS (
    SELECT merchant_id, count(*) AS t, count(*) FILTER (WHERE status = 'authorized') AS a,
           count(*) FILTER (WHERE status = 'chargeback') AS cb, count(*) FILTER (WHERE status = 'refunded') AS rf
    FROM p GROUP BY merchant_id HAVING count(*) >= 3)
SELECT merchant_id, t::BIGINT AS total_transaction_count,
       round(100.0 * a / t, 2) AS authorization_rate,
       round(100.0 * cb / nullif(a, 0), 2) AS chargeback_rate,
       round(100.0 * rf / nullif(a, 0), 2) AS refund_rate
FROM c
"""


def _top_merchant_sql(measure: str) -> str:
    value = (
        "sum(amount) FILTER (WHERE status = 'authorized')::DECIMAL(38,2)"
        if measure == "amount"
        else "count(*) FILTER (WHERE status = 'authorized')::BIGINT"
    )
    return f"""
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
v AS (SELECT merchant_id, {value} AS authorized_volume FROM p GROUP BY merchant_id),
r AS (
    SELECT v.merchant_id, m.country, v.authorized_volume,
           row_number() OVER (PARTITION BY m.country ORDER BY v.authorized_volume DESC NULLS LAST, v.merchant_id) AS rnk
    FROM v JOIN merchants m USING (merchant_id))
SELECT merchant_id, country, authorized_volume, rnk::INT AS rnk FROM r WHERE rnk = 1
"""


TOP_MERCHANT_PER_COUNTRY_SQL = _top_merchant_sql("amount")
TOP_MERCHANT_PER_COUNTRY_BY_COUNT_SQL = _top_merchant_sql("count")

MERCHANT_SCORECARD_SQL = f"""
WITH {_OUTCOMES},
c AS (
    SELECT merchant_id, count(*) AS t, count(*) FILTER (WHERE status = 'authorized') AS a,
           count(*) FILTER (WHERE status = 'chargeback') AS cb,
           coalesce(sum(amount) FILTER (WHERE status = 'authorized'), 0)::DECIMAL(38,2) AS amt,
           count(*) FILTER (WHERE ok) AS ea
    FROM j GROUP BY merchant_id)
SELECT c.merchant_id, m.merchant_name, m.country, m.tier, c.t::BIGINT AS total_transactions, c.amt AS authorized_amount,
       round(100.0 * c.cb / nullif(c.a, 0), 2) AS chargeback_rate, c.ea::DOUBLE / c.t AS event_authorization_rate,
       (rank() OVER (PARTITION BY m.country ORDER BY c.amt DESC))::INT AS country_rank
FROM c LEFT JOIN merchants m USING (merchant_id)
"""

PAYMENT_RETRY_RECOVERY_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
t AS (SELECT transaction_id, min(event_time) AS t0, max(event_time) AS t1 FROM payment_events GROUP BY 1),
x AS (
    SELECT e.transaction_id,
           NOT bool_or(coalesce(e.event_type = 'authorized', false)) FILTER (WHERE e.event_time = t.t0) AS failed_first,
           bool_or(coalesce(e.event_type = 'authorized', false)) FILTER (WHERE e.event_time = t.t1) AS ok
    FROM payment_events e JOIN t USING (transaction_id) GROUP BY 1),
g AS (
    SELECT p.merchant_id, date_trunc('month', p.created_at)::DATE AS month,
           count(*) FILTER (WHERE x.failed_first) AS f, count(*) FILTER (WHERE x.failed_first AND x.ok) AS r
    FROM p JOIN x ON x.transaction_id = p.txn_id GROUP BY 1, 2)
SELECT merchant_id, month, f::BIGINT AS failed_first_attempts, r::BIGINT AS recovered, r::DOUBLE / f AS recovery_rate
FROM g WHERE f > 0
"""

MERCHANT_DAILY_TOTALS_SQL = """
WITH d AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))::DATE AS day),
p AS (
    SELECT merchant_id, created_at::DATE AS day, sum(amount) AS amount FROM (SELECT DISTINCT ON (txn_id) * FROM payments)
    WHERE status = 'authorized' GROUP BY ALL),
g AS (SELECT m.merchant_id, d.day, coalesce(p.amount, 0)::DECIMAL(38,2) AS amount FROM merchants m CROSS JOIN d LEFT JOIN p USING (merchant_id, day))
SELECT *, amount - lag(amount) OVER (PARTITION BY merchant_id ORDER BY day) AS dod_change FROM g
"""

SETTLEMENT_RECONCILIATION_SQL = """
WITH last AS (SELECT transaction_id, max(event_time) AS t FROM payment_events GROUP BY 1),
o AS (
    SELECT l.transaction_id AS txn_id, CASE WHEN bool_or(coalesce(e.event_type = 'authorized', false)) THEN 'authorized' ELSE 'failed' END AS outcome
    FROM last l JOIN payment_events e ON e.transaction_id = l.transaction_id AND e.event_time = l.t GROUP BY 1),
p AS (
    SELECT txn_id, merchant_id, amount, currency, status, coalesce(outcome, 'none') AS outcome
    FROM (SELECT DISTINCT ON (txn_id) * FROM payments) LEFT JOIN o USING (txn_id))
SELECT * FROM (
    SELECT *, CASE WHEN status IN ('authorized', 'refunded', 'chargeback') AND outcome != 'authorized' THEN 'settled_without_authorization'
                   WHEN status = 'declined' AND outcome = 'authorized' THEN 'declined_but_authorized'
                   WHEN coalesce(status NOT IN ('authorized', 'refunded', 'chargeback', 'declined'), true) AND outcome != 'none'
                       THEN 'status_missing' END AS issue FROM p)
WHERE issue IS NOT NULL
"""

MERCHANT_BALANCES_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM payments),
c AS (
    SELECT txn_id, changed_at, status = 'authorized' AS stands, coalesce(lag(status = 'authorized') OVER w, false) AS stood
    FROM (SELECT DISTINCT ON (change_id) * FROM settlement_changes WHERE status IS NOT NULL)
    WINDOW w AS (PARTITION BY txn_id ORDER BY changed_at, change_id)),
m AS (
    SELECT merchant_id, currency, date_trunc('month', changed_at)::DATE AS month,
           coalesce(sum(amount) FILTER (WHERE stands), 0)::DECIMAL(38,2) AS credited,
           coalesce(sum(amount) FILTER (WHERE stood), 0)::DECIMAL(38,2) AS debited
    FROM c JOIN p USING (txn_id) WHERE stands != stood GROUP BY ALL)
SELECT *, (sum(credited - debited) OVER (PARTITION BY merchant_id, currency ORDER BY month))::DECIMAL(38,2) AS balance FROM m
"""

MERCHANT_SETTLEMENT_DELAY_SQL = """
WITH a AS (SELECT transaction_id AS txn_id, min(event_time) AS since FROM payment_events WHERE event_type = 'authorized' GROUP BY 1),
r AS (
    SELECT DISTINCT ON (txn_id) txn_id, status AS outcome, (epoch_us(changed_at) - epoch_us(since)) / 86400000000.0 AS days
    FROM settlement_changes JOIN a USING (txn_id)
    WHERE status IN ('refunded', 'chargeback') AND changed_at >= since ORDER BY txn_id, changed_at, change_id)
SELECT merchant_id, outcome, count(*)::BIGINT AS reversed_payments, avg(days) AS avg_days, median(days) AS median_days, max(days) AS max_days
FROM r JOIN (SELECT DISTINCT txn_id, merchant_id FROM payments) USING (txn_id) GROUP BY ALL
"""
