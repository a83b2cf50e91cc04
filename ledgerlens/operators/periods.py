"""Calendar spines and active counts.

Interval facts (subscriptions) are expanded into the months they overlap and
aggregated per month; point facts (events, payments) are aggregated per day
or month.  Either way the result is left-joined onto a calendar spine so empty
periods appear with zeros.  Windows run only over spines, whose length is
bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.change import previous_value
from ledgerlens.functions.dates import day_of, month_of, week_of
from ledgerlens.functions.intervals import expand_months
from ledgerlens.functions.numeric import ratio
from ledgerlens.functions.spine import day_spine, month_spine
from ledgerlens.sources import clean



def _zero() -> F.Column:
    return F.lit(0).cast("long")


def _zero_money(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias(c)


def contract_activity_monthly(subs: DataFrame, calendar: DataFrame, month: str = "cal_month") -> DataFrame:
    """Per distinct month of ``calendar``: subscriptions overlapping it, starting in it and ending in it.

    A subscription is still active in its end month.
    """
    months = calendar.select(F.col(month).alias("month")).distinct()
    lo, hi = months.agg(F.min("month")).scalar(), months.agg(F.max("month")).scalar()
    rows = expand_months(clean.subscriptions(subs), "start_date", "end_date", lo=lo, hi=hi)
    counts = rows.groupBy("month").agg(
        F.count("*").alias("active_contracts"),
        F.count_if(F.col("month") == F.trunc("start_date", "month")).alias("new_contracts"),
        F.count_if(F.col("month") == F.trunc("end_date", "month")).alias("churned_contracts"),
    )
    cols = ["active_contracts", "new_contracts", "churned_contracts"]
    return F.broadcast(months).join(counts, "month", "left").select(
        "month", *[F.coalesce(c, _zero()).alias(c) for c in cols]
    )


def customer_activity_monthly(subs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly active, new and churned accounts and the net change, on a generated month spine."""
    rows = expand_months(clean.subscriptions(subs), "start_date", "end_date", lo=start, hi=end)
    per_account = rows.groupBy("month", "account_id").agg(
        F.max(F.col("month") == F.trunc("start_date", "month")).alias("_new"),
        F.max(F.coalesce(F.col("month") == F.trunc("end_date", "month"), F.lit(False))).alias("_churn"),
    )
    counts = per_account.groupBy("month").agg(
        F.count("*").alias("active_customers"),
        F.count_if("_new").alias("new_customers"),
        F.count_if("_churn").alias("churned_customers"),
    )
    cols = ["active_customers", "new_customers", "churned_customers"]
    out = F.broadcast(month_spine(subs.sparkSession, start, end)).join(counts, "month", "left")
    out = out.select("month", *[F.coalesce(c, _zero()).alias(c) for c in cols])
    return out.withColumn("net_change", F.col("new_customers") - F.col("churned_customers"))


def monthly_mrr(subs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Full monthly price of every subscription active on any day of each month (no proration)."""
    rows = expand_months(clean.subscriptions(subs), "start_date", "end_date", lo=start, hi=end)
    per_account = rows.groupBy("month", "account_id").agg(
        F.count("*").alias("_subs"), F.sum("monthly_price").alias("_mrr")
    )
    counts = per_account.groupBy("month").agg(
        F.count("*").alias("active_customers"),
        F.sum("_subs").alias("active_subscriptions"),
        F.sum("_mrr").alias("mrr"),
    )
    out = F.broadcast(month_spine(subs.sparkSession, start, end)).join(counts, "month", "left")
    return out.select(
        "month",
        F.coalesce("active_customers", _zero()).alias("active_customers"),
        F.coalesce("active_subscriptions", _zero()).alias("active_subscriptions"),
        _zero_money("mrr"),
    )


def mrr_level_change(monthly: DataFrame) -> DataFrame:
    """Month-over-month change and growth of the MRR level from :func:`monthly_mrr` rows."""
    prev = previous_value([], "month", "mrr", previous="calendar")
    out = monthly.select("month", "mrr").withColumn("previous_mrr", prev)
    return out.withColumn("mom_change", (F.col("mrr") - F.col("previous_mrr")).cast("decimal(38,2)")).withColumn(
        "mom_growth", ratio("mom_change", "previous_mrr")
    )


def daily_totals_filled(
    payments: DataFrame,
    start: dt.date,
    end: dt.date,
    status: str = "authorized",
    currency: str = "EUR",
) -> DataFrame:
    """Daily total of matching payments, zero on days without any.

    The status and currency filters run before deduplication so they reach the
    Parquet scan; repeated rows are exact copies, so the order does not matter.
    """
    matching = payments.where((F.col("status") == status) & (F.col("currency") == currency))
    daily = clean.payments(matching).groupBy(day_of("created_at").alias("day")).agg(F.sum("amount").alias("amount"))
    out = F.broadcast(day_spine(payments.sparkSession, start, end)).join(daily, "day", "left")
    return out.select("day", _zero_money("amount"))


def day_over_day(daily: DataFrame) -> DataFrame:
    """Adds the change from the previous day to zero-filled daily totals."""
    prev = F.lag("amount").over(Window.orderBy("day"))
    return daily.withColumn("dod_change", (F.col("amount") - prev).cast("decimal(38,2)"))


def _daily_active(events: DataFrame, time: str) -> DataFrame:
    pairs = events.where(F.col("user_id").isNotNull()).select("user_id", day_of(time).alias("day")).distinct()
    return pairs


def dau_rolling_avg(events: DataFrame, days: int = 7, time: str = "event_time") -> DataFrame:
    """Distinct users per date from the first to the last event date, zero-filled, with a trailing mean."""
    dau = _daily_active(events, time).groupBy("day").agg(F.count("*").alias("daily_active_users"))
    lo, hi = dau.agg(F.min("day")).scalar(), dau.agg(F.max("day")).scalar()
    spine = events.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))).alias("day"))
    out = F.broadcast(spine).join(dau, "day", "left").select(
        F.col("day").alias("event_date"), F.coalesce("daily_active_users", _zero()).alias("daily_active_users")
    )
    trailing = Window.orderBy("event_date").rowsBetween(-(days - 1), 0)
    return out.withColumn("rolling_avg_dau", F.avg("daily_active_users").over(trailing))


def stickiness(events: DataFrame, start: dt.date, end: dt.date, time: str = "event_time") -> DataFrame:
    """Mean daily actives over mean weekly actives per month.

    Means skip days and weeks without activity; a week belongs to the month of
    its Monday.
    """
    users = events.where(F.col("user_id").isNotNull())
    daily = (
        users.select("user_id", day_of(time).alias("day")).distinct().groupBy("day").agg(F.count("*").alias("_n"))
    )
    weekly = (
        users.select("user_id", week_of(time).alias("week")).distinct().groupBy("week").agg(F.count("*").alias("_n"))
    )
    dau = daily.groupBy(month_of("day").alias("month")).agg(F.avg("_n").alias("dau"))
    wau = weekly.groupBy(month_of("week").alias("month")).agg(F.avg("_n").alias("wau"))
    spine = month_spine(events.sparkSession, start, end)
    return (
        F.broadcast(spine)
        .join(dau, "month", "left")
        .join(wau, "month", "left")
        .withColumn("stickiness", F.try_divide("dau", "wau"))
    )


def engagement_daily_metrics(events: DataFrame, calendar: DataFrame, time: str = "event_time") -> DataFrame:
    """Per calendar day: DAU, its trailing 7-day mean, and distinct users over 7 and 30 days.

    Each event counts once, as its earliest-arriving copy.

    Distinct users over a trailing window are counted without expanding every
    active day into the W days it touches: for each active (user, day a) with
    the user's next active day b, the user is counted on days
    ``[a, min(a + W, b) - 1]``.  Those ranges are disjoint per user, so a +1/-1
    difference series and one running sum over the day spine give the exact
    count.
    """
    first = clean.earliest_user_events(events, ["event_id", "user_id", time, "ingested_at"])
    pairs = _daily_active(first, time)
    dau = pairs.groupBy("day").agg(F.count("*").alias("dau"))
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = pairs.withColumn("_next", nxt)

    def trailing_distinct(width: int, name: str) -> DataFrame:
        stop = F.date_add("day", width)
        stop = F.when(F.col("_next").isNotNull() & (F.col("_next") < stop), F.col("_next")).otherwise(stop)
        deltas = spans.select(F.col("day"), F.lit(1).alias("_d")).unionByName(
            spans.select(stop.alias("day"), F.lit(-1).alias("_d"))
        )
        return deltas.groupBy("day").agg(F.sum("_d").alias(name))

    days = calendar.select(F.col("cal_date").alias("day")).distinct()
    lo = F.least(days.agg(F.min("day")).scalar(), pairs.agg(F.min("day")).scalar())
    hi = days.agg(F.max("day")).scalar()
    spine = events.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    series = (
        F.broadcast(spine)
        .join(trailing_distinct(7, "_w"), "day", "left")
        .join(trailing_distinct(30, "_m"), "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("_w", F.lit(0))).over(running).cast("long").alias("wau"),
            F.sum(F.coalesce("_m", F.lit(0))).over(running).cast("long").alias("mau"),
        )
    )
    out = F.broadcast(days).join(dau, "day", "left").select("day", F.coalesce("dau", _zero()).alias("dau"))
    out = out.withColumn("dau_7d_avg", F.avg("dau").over(Window.orderBy("day").rowsBetween(-6, 0)))
    return out.join(series, "day", "left").select("day", "dau", "dau_7d_avg", "wau", "mau")
