"""Churn and user lifecycle.

Four churn definitions are kept apart on purpose:

* contract churn -- an account covered by a subscription in one month and by
  none in the next (back-to-back renewals do not churn);
* activity churn -- a user active in a month and absent in the next;
* boundary churn -- an account subscribed on a month's first day but not on
  its last day;
* growth-accounting churn -- active last month, not this month.

All of them work from per-entity period histories (see
``ledgerlens.functions.activity``), so each needs one shuffle by entity
followed by a small aggregate per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.activity import explode_history, period_history
from ledgerlens.functions.change import previous_value
from ledgerlens.functions.dates import month_of
from ledgerlens.functions.intervals import expand_months
from ledgerlens.functions.numeric import ratio
from ledgerlens.functions.spine import month_spine
from ledgerlens.sources import clean


def _month_rows(events: DataFrame, user: str, time: str) -> DataFrame:
    return explode_history(period_history(events, user, month_of(time)), user, name="month")


def activity_churn(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Users active in a month and absent in the next calendar month; the last month churns fully."""
    rows = _month_rows(events, user, time)
    churned = ~F.coalesce(F.col("next_period") == F.add_months("month", 1), F.lit(False))
    return (
        rows.groupBy("month")
        .agg(F.count("*").alias("active_users"), F.count_if(churned).alias("churned_users"))
        .withColumn("churn_rate", ratio("churned_users", "active_users"))
    )


def resurrected_users(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Users active this month, absent last month and active at some earlier month; empty months omitted."""
    rows = _month_rows(events, user, time)
    resurrected = F.col("prev_period") < F.add_months("month", -1)
    return rows.where(resurrected).groupBy("month").agg(F.count("*").alias("resurrected_users"))


def _lifecycle_counts(rows: DataFrame) -> DataFrame:
    prev = F.col("prev_period")
    return rows.groupBy("month").agg(
        F.count("*").alias("active_users"),
        F.count_if(prev.isNull()).alias("new_users"),
        F.count_if(prev == F.add_months("month", -1)).alias("returning_users"),
        F.count_if(prev < F.add_months("month", -1)).alias("resurrected_users"),
    )


def user_lifecycle(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Each month's active users split by the gap to their previous active month: none, one, more."""
    return _lifecycle_counts(_month_rows(events, user, time)).select(
        "month", "new_users", "returning_users", "resurrected_users"
    )


def growth_accounting(events: DataFrame, user: str = "user_id", time: str = "event_time") -> DataFrame:
    """Monthly active, new, returning, resurrected and churned users with the quick ratio.

    Months run from the first to the last month with activity.  A user
    churns in month m when active in m-1 and not in m.
    """
    rows = _month_rows(events, user, time)
    counts = _lifecycle_counts(rows)
    lo = counts.agg(F.min("month")).scalar()
    hi = counts.agg(F.max("month")).scalar()
    churn_month = F.add_months("month", 1)
    churns = (
        rows.where(~F.coalesce(F.col("next_period") == churn_month, F.lit(False)))
        .groupBy(churn_month.alias("month"))
        .agg(F.count("*").alias("churned_users"))
    )
    spine = counts.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month")
    )
    out = F.broadcast(spine).join(counts, "month", "left").join(churns, "month", "left")
    zero = F.lit(0).cast("long")
    cols = ["active_users", "new_users", "returning_users", "resurrected_users", "churned_users"]
    out = out.select("month", *[F.coalesce(c, zero).alias(c) for c in cols])
    return out.withColumn(
        "quick_ratio", ratio(F.col("new_users") + F.col("resurrected_users"), "churned_users")
    )


def contract_churn(subs: DataFrame, end: dt.date | None = None) -> DataFrame:
    """Monthly account churn: covered in the previous month, covered by no subscription in this one.

    Months run from the earliest start month to the latest non-NULL end month
    (or to ``end`` when given); open subscriptions cover every month up to
    there.  The rate divides by the previous month's active accounts.
    """
    valid = clean.subscriptions(subs)
    lo = valid.agg(F.trunc(F.min("start_date"), "month")).scalar()
    hi = F.trunc(F.lit(end), "month") if end is not None else valid.agg(F.trunc(F.max("end_date"), "month")).scalar()
    covered = expand_months(valid.select("account_id", "start_date", "end_date"), "start_date", "end_date", lo=lo, hi=hi)
    hist = period_history(covered, "account_id", F.col("month"))
    rows = explode_history(hist, "account_id", name="month")
    active = rows.groupBy("month").agg(F.count("*").alias("active_customers"))
    churn_month = F.add_months("month", 1)
    churns = (
        rows.where(~F.coalesce(F.col("next_period") == churn_month, F.lit(False)))
        .groupBy(churn_month.alias("month"))
        .agg(F.count("*").alias("churned_customers"))
    )
    spine = valid.sparkSession.range(1).select(F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month"))
    out = F.broadcast(spine).join(active, "month", "left").join(churns, "month", "left")
    zero = F.lit(0).cast("long")
    out = out.select(
        "month",
        F.coalesce("active_customers", zero).alias("active_customers"),
        F.coalesce("churned_customers", zero).alias("churned_customers"),
    )
    prev_active = previous_value([], "month", "active_customers")
    return out.withColumn("churn_rate", ratio("churned_customers", prev_active))


def boundary_churn(subs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Accounts covered on a month's first day but not on its last day, for months in ``[start, end]``.

    End dates are inclusive; the rate divides by the accounts covered on the
    first day and is NULL when there are none.
    """
    valid = clean.subscriptions(subs)
    months = expand_months(valid, "start_date", "end_date", lo=start, hi=end)
    first_day, last_day = F.col("month"), F.last_day("month")

    def covers(d):
        return (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d))

    per_account = months.groupBy("account_id", "month").agg(
        F.max(covers(first_day)).alias("_first"), F.max(covers(last_day)).alias("_last")
    )
    counts = per_account.groupBy("month").agg(
        F.count_if("_first").alias("active_users"), F.count_if(F.col("_first") & ~F.col("_last")).alias("churned_users")
    )
    spine = month_spine(subs.sparkSession, start, end)
    return (
        F.broadcast(spine)
        .join(counts, "month", "left")
        .select(
            "month",
            F.coalesce("active_users", F.lit(0).cast("long")).alias("active_users"),
            F.coalesce("churned_users", F.lit(0).cast("long")).alias("churned_users"),
        )
        .withColumn("churn_rate", ratio("churned_users", "active_users"))
    )


def subscription_survival(subs: DataFrame, accounts: DataFrame, observed_until: dt.date) -> DataFrame:
    """Share of subscriptions that outlast each duration at which one ended, per plan and account segment.

    Product-limit estimate: subscriptions still running on ``observed_until`` count as at risk up to
    their present duration and never as ended. Durations are counted once per group; the windows run
    over that table, which has at most a row for each day.
    """
    last = F.lit(observed_until)
    known = clean.subscriptions(subs).where(F.col("start_date") <= last).join(accounts.select("account_id", "segment"), "account_id", "left")
    ended = F.coalesce(F.col("end_date") <= last, F.lit(False))
    day = (F.date_diff(F.when(ended, F.col("end_date")).otherwise(last), "start_date") + 1).alias("day")
    groups = ["plan_name", "segment"]
    days = known.groupBy(*groups, day).agg(F.count("*").alias("all"), F.count_if(ended).alias("ended"))
    longer = Window.partitionBy(*groups).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = days.withColumn("at_risk", F.sum("all").over(longer)).where(F.col("ended") > 0)
    shorter = Window.partitionBy(*groups).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(1 - ratio("ended", "at_risk")).over(shorter)
    return at_risk.select(*groups, "day", "at_risk", "ended", survival.alias("survival"))
