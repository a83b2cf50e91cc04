"""Stock, revenue-ranking, pairing and median reports built on the ordered-row patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import patterns
from ledgerlens.plans.common import tables
from ledgerlens.sources import clean


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The most recent stock snapshot of every SKU."""
    (stock,) = tables(spark, root, "stock_levels")
    return patterns.latest_per_key(clean.stock_levels(stock), ["sku"], ["inventory_date", "recorded_at"])


def latest_with_previous(spark: SparkSession, root: str) -> DataFrame:
    """Each SKU's latest quantity and the quantity of the snapshot before it."""
    (stock,) = tables(spark, root, "stock_levels")
    return patterns.latest_with_previous(
        clean.stock_levels(stock), ["sku"], ["inventory_date", "recorded_at"], "inventory_qty"
    )


def streaks(spark: SparkSession, root: str) -> DataFrame:
    """Stockout runs of at least two consecutive days."""
    (stock,) = tables(spark, root, "stock_levels")
    zero_days = stock.where(F.col("inventory_qty") == 0).select("sku", "inventory_date")
    return patterns.streaks(zero_days, ["sku"], "inventory_date", 2)


def _country_revenue(spark: SparkSession, root: str) -> DataFrame:
    purchases, users = tables(spark, root, "purchases", "users")
    per_user = patterns.monthly_totals(
        clean.purchases(purchases).where(F.col("revenue").isNotNull()), ["user_id"], "order_date", "revenue"
    )
    joined = per_user.join(users.select("user_id", "country"), "user_id")
    return joined.groupBy("country", "month").agg(F.sum("monthly").alias("monthly"))


def ytd_and_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly country revenue with year-to-date total and growth over the previous row."""
    return patterns.ytd_and_growth(_country_revenue(spark, root), ["country"], previous="row")


def ytd_and_growth_calendar(spark: SparkSession, root: str) -> DataFrame:
    """As ytd_and_growth, with growth only against the calendar previous month."""
    return patterns.ytd_and_growth(_country_revenue(spark, root), ["country"], previous="calendar")


def _daily_stock(spark: SparkSession, root: str) -> DataFrame:
    (stock,) = tables(spark, root, "stock_levels")
    daily = patterns.latest_per_key(
        stock.select("sku", "inventory_date", "recorded_at", "inventory_qty"),
        ["sku", "inventory_date"],
        ["recorded_at"],
    )
    return daily.where(F.col("inventory_qty").isNotNull())


def rolling_avg(spark: SparkSession, root: str) -> DataFrame:
    """Seven-snapshot trailing mean of each SKU's stock."""
    return patterns.rolling_avg(_daily_stock(spark, root), ["sku"], "inventory_date", "inventory_qty", 7, "rows")


def rolling_avg_days(spark: SparkSession, root: str) -> DataFrame:
    """Seven-calendar-day trailing mean of each SKU's stock."""
    return patterns.rolling_avg(_daily_stock(spark, root), ["sku"], "inventory_date", "inventory_qty", 7, "days")


def _customer_value(spark: SparkSession, root: str) -> DataFrame:
    purchases, users = tables(spark, root, "purchases", "users")
    per_user = (
        clean.purchases(purchases)
        .where(F.col("revenue").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("value"))
    )
    return per_user.join(users.select("user_id", "country"), "user_id")


def top_n_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Top three customers by revenue per country, ties sharing a rank."""
    return patterns.top_n_per_group(_customer_value(spark, root), ["country"], "user_id", "value", 3, "dense_rank")


def top_n_per_group_rank(spark: SparkSession, root: str) -> DataFrame:
    """Top three customers per country with standard competition ranks."""
    return patterns.top_n_per_group(_customer_value(spark, root), ["country"], "user_id", "value", 3, "rank")


def top_n_per_group_row_number(spark: SparkSession, root: str) -> DataFrame:
    """Top three customers by revenue per country, ties broken by user id (at most three rows each)."""
    return patterns.top_n_per_group(_customer_value(spark, root), ["country"], "user_id", "value", 3, "row_number")


def nth_highest_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding the second-highest distinct revenue per country."""
    return patterns.top_n_per_group(
        _customer_value(spark, root), ["country"], "user_id", "value", 2, "dense_rank", only_nth=True
    )


def swap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Swap names of adjacent merchants by position in id order."""
    (merchants,) = tables(spark, root, "merchants")
    return patterns.swap_pairs(merchants, "merchant_id", "merchant_name", by="position")


def swap_pairs_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Swap merchant names by id parity."""
    (merchants,) = tables(spark, root, "merchants")
    return patterns.swap_pairs(merchants, "merchant_id", "merchant_name", by="id")


def median_rows(spark: SparkSession, root: str) -> DataFrame:
    """Employees at the median salary position of each company."""
    (org,) = tables(spark, root, "org_members")
    return patterns.median_rows(org.select("employee_id", "company", "salary"), ["company"], "salary", "employee_id")


# The same results stated in DuckDB SQL over the raw tables, used by the tests.

LATEST_PER_KEY_SQL = """
SELECT DISTINCT ON (sku) sku, inventory_date, inventory_qty, recorded_at
FROM stock_levels ORDER BY sku, inventory_date DESC, recorded_at DESC
"""

LATEST_WITH_PREVIOUS_SQL = """
WITH d AS (SELECT DISTINCT * FROM stock_levels),
r AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY inventory_date DESC, recorded_at DESC) AS rn FROM d)
SELECT sku, max(inventory_qty) FILTER (WHERE rn = 1) AS latest, max(inventory_qty) FILTER (WHERE rn = 2) AS previous
FROM r GROUP BY sku
"""

STREAKS_SQL = """
WITH z AS (SELECT DISTINCT sku, inventory_date FROM stock_levels WHERE inventory_qty = 0),
g AS (SELECT *, inventory_date - (row_number() OVER (PARTITION BY sku ORDER BY inventory_date))::INT AS grp FROM z)
SELECT sku, min(inventory_date) AS start_date, max(inventory_date) AS end_date, count(*)::BIGINT AS days
FROM g GROUP BY sku, grp HAVING count(*) >= 2
"""


def _ytd_sql(calendar: bool) -> str:
    prev = (
        "CASE WHEN lag(month) OVER w = (month - INTERVAL 1 MONTH)::DATE THEN lag(monthly) OVER w END"
        if calendar
        else "lag(monthly) OVER w"
    )
    return f"""
WITH p AS (SELECT * FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases) WHERE revenue IS NOT NULL),
t AS (
    SELECT u.country, date_trunc('month', p.order_date)::DATE AS month, sum(p.revenue) AS monthly
    FROM p JOIN users u USING (user_id) GROUP BY 1, 2),
x AS (SELECT *, {prev} AS prev FROM t WINDOW w AS (PARTITION BY country ORDER BY month))
SELECT month, country, monthly::DECIMAL(38,2) AS monthly,
       (sum(monthly) OVER (PARTITION BY country, year(month) ORDER BY month))::DECIMAL(38,2) AS ytd_running,
       (monthly - prev)::DOUBLE / nullif(prev, 0)::DOUBLE AS mom
FROM x
"""


YTD_AND_GROWTH_SQL = _ytd_sql(False)
YTD_AND_GROWTH_CALENDAR_SQL = _ytd_sql(True)


def _rolling_sql(frame: str) -> str:
    return f"""
WITH d AS (
    SELECT sku, inventory_date, arg_max(inventory_qty, recorded_at) AS q
    FROM stock_levels GROUP BY sku, inventory_date),
v AS (SELECT * FROM d WHERE q IS NOT NULL)
SELECT sku, inventory_date,
       round(avg(q) OVER (PARTITION BY sku ORDER BY {frame}), 2)::DECIMAL(16,2) AS rolling_avg
FROM v
"""


ROLLING_AVG_SQL = _rolling_sql("inventory_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW")
ROLLING_AVG_DAYS_SQL = _rolling_sql("inventory_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW")


def _top_n_sql(rank: str, keep: str) -> str:
    return f"""
WITH p AS (SELECT * FROM (SELECT DISTINCT ON (purchase_id) * FROM purchases) WHERE revenue IS NOT NULL),
v AS (SELECT u.country, p.user_id, sum(p.revenue)::DECIMAL(38,2) AS value FROM p JOIN users u USING (user_id) GROUP BY 1, 2),
r AS (SELECT *, {rank}() OVER (PARTITION BY country ORDER BY value DESC) AS rk FROM v)
SELECT country, user_id, value FROM r WHERE {keep}
"""


TOP_N_PER_GROUP_SQL = _top_n_sql("dense_rank", "rk <= 3")
TOP_N_PER_GROUP_RANK_SQL = _top_n_sql("rank", "rk <= 3")
TOP_N_PER_GROUP_ROW_NUMBER_SQL = _top_n_sql("row_number", "rk <= 3").replace(
    "ORDER BY value DESC)", "ORDER BY value DESC, user_id)"
)
NTH_HIGHEST_PER_GROUP_SQL = _top_n_sql("dense_rank", "rk = 2")

SWAP_PAIRS_SQL = """
WITH r AS (SELECT merchant_id, merchant_name, row_number() OVER (ORDER BY merchant_id) AS pos FROM merchants)
SELECT a.merchant_id AS original_id, coalesce(b.merchant_id, a.merchant_id) AS swapped_id,
       a.merchant_name AS original_name,
       CASE WHEN b.merchant_id IS NULL THEN a.merchant_name ELSE b.merchant_name END AS swapped_name
FROM r a LEFT JOIN r b ON b.pos = CASE WHEN a.pos % 2 = 1 THEN a.pos + 1 ELSE a.pos - 1 END
"""

SWAP_PAIRS_BY_ID_SQL = """
SELECT a.merchant_id AS original_id, coalesce(b.merchant_id, a.merchant_id) AS swapped_id,
       a.merchant_name AS original_name,
       CASE WHEN b.merchant_id IS NULL THEN a.merchant_name ELSE b.merchant_name END AS swapped_name
FROM merchants a LEFT JOIN merchants b
  ON b.merchant_id = CASE WHEN a.merchant_id % 2 = 1 THEN a.merchant_id + 1 ELSE a.merchant_id - 1 END
"""

MEDIAN_ROWS_SQL = """
WITH r AS (
    SELECT employee_id, company, salary,
           row_number() OVER (PARTITION BY company ORDER BY salary, employee_id) AS rn,
           count(*) OVER (PARTITION BY company) AS n
    FROM org_members)
SELECT employee_id, company, salary FROM r WHERE rn BETWEEN (n + 1) // 2 AND (n + 2) // 2
"""
