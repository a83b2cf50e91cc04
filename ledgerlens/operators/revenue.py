"""Revenue: cohort revenue, lifetime value, net revenue retention and MRR by region.

Money stays decimal end to end; ratios are rounded half up from integer
cents (see ``ledgerlens.functions.numeric``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.activity import explode_history, period_history
from ledgerlens.functions.change import previous_value
from ledgerlens.functions.dates import month_of, months_between_starts
from ledgerlens.functions.intervals import expand_months
from ledgerlens.functions.numeric import money_to_cents, ratio, round_ratio, round_ratio_decimal
from ledgerlens.functions.spine import month_spine
from ledgerlens.sources import clean

_MONEY = "decimal(38,2)"


def cohort_revenue(purchases: DataFrame) -> DataFrame:
    """(cohort, offset, revenue, users) per first-purchase month, plus each cohort's size.

    Purchases are deduplicated and reduced to (user, month) revenue first; the
    per-user month history (bounded by the calendar) gives the cohort without
    a join.  Every purchase counts for the cohort and its cells; ``revenue`` is
    NULL where none of a cell's purchases has a known one.
    """
    per_month = (
        clean.purchases(purchases)
        .groupBy("user_id", month_of("order_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    cells = (
        per_month.withColumn("cohort", cohort)
        .withColumn("offset", months_between_starts("cohort", "month"))
        .groupBy("cohort", "offset")
        .agg(F.sum("revenue").cast(_MONEY).alias("revenue"), F.count("*").alias("users"))
    )
    size = F.max(F.when(F.col("offset") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size)


def cohort_revenue_retention(purchases: DataFrame) -> DataFrame:
    """Cohort revenue at each month offset relative to its month-0 revenue (sparse; may exceed 1)."""
    cells = cohort_revenue(purchases)
    m0 = F.max(F.when(F.col("offset") == 0, F.col("revenue"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("month0_revenue", m0.cast(_MONEY)).select(
        F.col("cohort").alias("cohort_month"),
        F.col("offset").alias("months_since_signup"),
        F.col("revenue").alias("monthly_revenue"),
        "month0_revenue",
        round_ratio(money_to_cents("revenue"), money_to_cents("month0_revenue"), 4).alias("revenue_retention_rate"),
    )


def ltv_curve(purchases: DataFrame, dense: bool = True) -> DataFrame:
    """Cumulative cohort revenue per cohort customer by month since first purchase, to 2 dp.

    ``dense`` fills every offset up to the cohort's last purchase offset;
    otherwise only offsets with known revenue appear.  The value is NULL until
    the cohort's first known revenue.
    """
    cells = cohort_revenue(purchases)
    if dense:
        bounds = cells.groupBy("cohort").agg(F.max("offset").alias("_last"), F.max("cohort_size").alias("cohort_size"))
        grid = bounds.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), "_last")).alias("offset"))
        cells = grid.join(cells.select("cohort", "offset", "revenue"), ["cohort", "offset"], "left")
    else:
        cells = cells.where(F.col("revenue").isNotNull())
    running = Window.partitionBy("cohort").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("revenue").over(running)
    return cells.withColumn("_cum", cum).select(
        F.col("cohort").alias("cohort_month"),
        F.col("offset").cast("int").alias("months_since_signup"),
        round_ratio_decimal(money_to_cents("_cum"), F.col("cohort_size") * 100, 2).alias("cumulative_ltv"),
    )


def nrr_curve(subs: DataFrame, start: dt.date, end: dt.date, include_empty_cohorts: bool = False) -> DataFrame:
    """Net revenue retention of subscription start-month cohorts, dense through ``end``.

    Subscriptions are first summed per (start month, end month), which is
    bounded by the calendar squared; only that summary is expanded into the
    offsets each group stays active.
    """
    hi = F.trunc(F.lit(end), "month")
    valid = clean.priced_subscriptions(subs).where(F.col("start_date").between(F.lit(start), F.lit(end)))
    groups = valid.groupBy(F.trunc("start_date", "month").alias("cohort"), F.trunc("end_date", "month").alias("_endm")).agg(
        F.sum("monthly_price").alias("_mrr")
    )
    horizon = months_between_starts("cohort", hi)
    last_active = F.when(F.col("_endm").isNull(), horizon).otherwise(
        F.least(horizon, months_between_starts("cohort", "_endm"))
    )
    remaining = (
        groups.select("cohort", "_mrr", F.explode(F.sequence(F.lit(0), last_active)).alias("offset"))
        .groupBy("cohort", "offset")
        .agg(F.sum("_mrr").alias("remaining_mrr"))
    )
    initial = groups.groupBy("cohort").agg(F.sum("_mrr").cast(_MONEY).alias("initial_mrr"))
    cohorts = initial
    if include_empty_cohorts:
        spine = month_spine(subs.sparkSession, start, end, "cohort")
        cohorts = F.broadcast(spine).join(initial, "cohort", "left")
    grid = cohorts.select("cohort", "initial_mrr", F.explode(F.sequence(F.lit(0), horizon)).alias("offset"))
    out = grid.join(remaining, ["cohort", "offset"], "left").select(
        F.col("cohort").alias("cohort_month"),
        F.col("offset").cast("int").alias("months_since_signup"),
        F.coalesce("remaining_mrr", F.lit(0)).cast(_MONEY).alias("remaining_mrr"),
        "initial_mrr",
    )
    return out.withColumn(
        "nrr", round_ratio(money_to_cents("remaining_mrr"), money_to_cents("initial_mrr"), 4)
    )


def _open_mrr_per_account(subs: DataFrame) -> DataFrame:
    return clean.open_subscriptions(subs).groupBy("account_id").agg(F.sum("monthly_price").alias("acct_mrr"))


def active_mrr_by_region(accounts: DataFrame, subs: DataFrame) -> DataFrame:
    """MRR of open subscriptions per account region; a region with none stays, with NULL."""
    per_account = accounts.select("account_id", "region").join(_open_mrr_per_account(subs), "account_id", "left")
    return per_account.groupBy("region").agg(F.sum("acct_mrr").cast(_MONEY).alias("total_active_mrr"))


def top_accounts_by_mrr(accounts: DataFrame, subs: DataFrame, n: int = 2) -> DataFrame:
    """At most ``n`` accounts per region by open-subscription MRR, ties by account id.

    Filtering directly on ``row_number`` lets Spark apply a per-partition
    group limit before the shuffle, so a large region sends at most ``n`` rows
    per map task.
    """
    per_account = accounts.select("account_id", "region").join(_open_mrr_per_account(subs), "account_id")
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.col("acct_mrr").desc_nulls_last(), F.col("account_id").asc())
    )
    return (
        per_account.withColumn("_rank", rank)
        .where(F.col("_rank") <= n)
        .select("region", "account_id", F.col("acct_mrr").cast(_MONEY).alias("acct_mrr"))
    )


def mrr_change_by_start_month(accounts: DataFrame, subs: DataFrame) -> DataFrame:
    """Open-subscription MRR by region and start month with the change from the previous row.

    Accounts without open subscriptions contribute a NULL month, ordered last.
    """
    open_subs = clean.open_subscriptions(subs).select("account_id", "start_date", "monthly_price")
    joined = accounts.select("account_id", "region").join(open_subs, "account_id", "left")
    totals = joined.groupBy("region", F.trunc("start_date", "month").alias("month")).agg(
        F.sum("monthly_price").cast(_MONEY).alias("total_active_mrr")
    )
    prev = previous_value(["region"], "month", "total_active_mrr")
    return totals.withColumn("previous_mrr", prev).withColumn(
        "mom_change", (F.col("total_active_mrr") - F.col("previous_mrr")).cast(_MONEY)
    )


def _account_month_churns(covered: DataFrame, keys: list[str], hi) -> DataFrame:
    """(keys..., month, churned) for accounts active in month-1 and not in month, up to ``hi``."""
    hist = period_history(covered, "account_id", F.col("month"))
    rows = explode_history(hist, "account_id", name="month")
    churn_month = F.add_months("month", 1)
    out = rows.where(~F.coalesce(F.col("next_period") == churn_month, F.lit(False)) & (churn_month <= hi))
    return out.select("account_id", churn_month.alias("month"))


def subscription_revenue_summary(accounts: DataFrame, subs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per region and month: MRR level, its growth, active accounts and churned accounts."""
    hi = F.trunc(F.lit(end), "month")
    joined = clean.subscriptions(subs).join(accounts.select("account_id", "region"), "account_id")
    before = F.add_months(F.lit(start), -1)  # accounts that were active then can churn in the first month
    rows = expand_months(joined, "start_date", "end_date", lo=before, hi=end)
    per_account = rows.groupBy("region", "account_id", "month").agg(F.sum("monthly_price").alias("_mrr"))
    level = per_account.groupBy("region", "month").agg(
        F.sum("_mrr").alias("mrr"), F.count("*").alias("active_accounts")
    )
    churns = _account_month_churns(per_account, ["region"], hi).join(
        accounts.select("account_id", "region"), "account_id"
    )
    churned = churns.groupBy("region", "month").agg(F.count("*").alias("churned_accounts"))
    regions = joined.select("region").distinct()
    grid = regions.select("region", F.explode(F.sequence(F.trunc(F.lit(start), "month"), hi, F.expr("interval 1 month"))).alias("month"))
    # Region may be NULL (its own group), so the grid joins are null-safe.
    level = level.withColumnRenamed("region", "_r1").withColumnRenamed("month", "_m1")
    churned = churned.withColumnRenamed("region", "_r2").withColumnRenamed("month", "_m2")
    out = grid.join(
        level, F.col("region").eqNullSafe(F.col("_r1")) & (F.col("month") == F.col("_m1")), "left"
    ).join(churned, F.col("region").eqNullSafe(F.col("_r2")) & (F.col("month") == F.col("_m2")), "left")
    out = out.select(
        "region",
        "month",
        F.coalesce("mrr", F.lit(0)).cast(_MONEY).alias("mrr"),
        F.coalesce("active_accounts", F.lit(0).cast("long")).alias("active_accounts"),
        F.coalesce("churned_accounts", F.lit(0).cast("long")).alias("churned_accounts"),
    )
    prev = previous_value(["region"], "month", "mrr", previous="calendar")
    return out.withColumn("mrr_growth", ratio(F.col("mrr") - prev, prev))


def saas_monthly_metrics(subs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly active, new and churned accounts, active subscriptions and MRR over the calendar's months."""
    months = calendar.select(F.col("cal_month").alias("month")).distinct()
    lo, hi = months.agg(F.min("month")).scalar(), months.agg(F.max("month")).scalar()
    valid = clean.subscriptions(subs)
    # From one month earlier on: accounts that were active then can churn in the first month.
    rows = expand_months(valid, "start_date", "end_date", lo=F.add_months(lo, -1), hi=hi)
    per_account = rows.groupBy("account_id", "month").agg(
        F.count("*").alias("_subs"), F.sum("monthly_price").alias("_mrr")
    )
    level = per_account.groupBy("month").agg(
        F.count("*").alias("active_accounts"),
        F.sum("_subs").alias("active_subscriptions"),
        F.sum("_mrr").alias("mrr"),
    )
    firsts = valid.groupBy("account_id").agg(F.trunc(F.min("start_date"), "month").alias("month"))
    new = firsts.groupBy("month").agg(F.count("*").alias("new_accounts"))
    churned = _account_month_churns(per_account, [], hi).groupBy("month").agg(F.count("*").alias("churned_accounts"))
    out = F.broadcast(months).join(level, "month", "left").join(new, "month", "left").join(churned, "month", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "month",
        F.coalesce("active_accounts", zero).alias("active_accounts"),
        F.coalesce("new_accounts", zero).alias("new_accounts"),
        F.coalesce("churned_accounts", zero).alias("churned_accounts"),
        F.coalesce("active_subscriptions", zero).alias("active_subscriptions"),
        F.coalesce("mrr", F.lit(0)).cast(_MONEY).alias("mrr"),
    )


def mrr_movements(subs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly decomposition of the MRR change into new, expansion, contraction, churned and reactivated MRR.

    An account's MRR in a month is the full price of its subscriptions
    overlapping the month.  Against the previous month: an account going from
    none to some MRR is new in its first month ever and reactivated later;
    a higher or lower positive MRR is expansion or contraction; dropping to
    none is churn.  ``net_new_mrr`` is the sum of the movements and equals the
    change of total MRR.  Accounts are compared month to month with two
    equi-joins on the shifted month, never a window over all accounts.
    """
    lo = F.add_months(F.trunc(F.lit(start), "month"), -1)
    hi = F.trunc(F.lit(end), "month")
    valid = clean.priced_subscriptions(subs)
    rows = expand_months(valid, "start_date", "end_date", lo=lo, hi=hi)
    cur = rows.groupBy("account_id", "month").agg(F.sum("monthly_price").alias("mrr"))
    first = valid.groupBy("account_id").agg(F.trunc(F.min("start_date"), "month").alias("_first"))
    prev = cur.select("account_id", F.add_months("month", 1).alias("month"), F.col("mrr").alias("_prev"))
    both = cur.join(prev, ["account_id", "month"], "full_outer").where(F.col("month").between(F.add_months(lo, 1), hi))
    both = both.join(first, "account_id", "left")
    now, before = F.coalesce("mrr", F.lit(0)), F.coalesce("_prev", F.lit(0))
    money = "decimal(38,2)"

    def part(cond, value):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(money)

    moves = both.groupBy("month").agg(
        part((before == 0) & (now > 0) & (F.col("month") == F.col("_first")), now).alias("new_mrr"),
        part((before > 0) & (now > before), now - before).alias("expansion_mrr"),
        part((before > 0) & (now > 0) & (now < before), before - now).alias("contraction_mrr"),
        part((before > 0) & (now == 0), before).alias("churned_mrr"),
        part((before == 0) & (now > 0) & (F.col("month") > F.col("_first")), now).alias("reactivation_mrr"),
    )
    spine = month_spine(subs.sparkSession, start, end)
    out = F.broadcast(spine).join(moves, "month", "left")
    cols = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "reactivation_mrr"]
    out = out.select("month", *[F.coalesce(c, F.lit(0)).cast(money).alias(c) for c in cols])
    return out.withColumn(
        "net_new_mrr",
        (F.col("new_mrr") + F.col("expansion_mrr") + F.col("reactivation_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")).cast(money),
    )
