"""Terms of subscriptions over time, from the log of plan changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.intervals import expand_months
from ledgerlens.functions.numeric import money_to_cents, ratio, round_ratio_decimal
from ledgerlens.functions.spine import month_spine
from ledgerlens.sources import clean

_MONEY = "decimal(38,2)"


def checked_changes(subs: DataFrame, changes: DataFrame) -> DataFrame:
    """Each plan change once, with the ``reason`` why it cannot apply (NULL if it can)."""
    terms = clean.subscriptions(subs).select("subscription_id", "start_date", "end_date")
    reason = (
        F.when(F.col("start_date").isNull(), "unknown_subscription")
        .when(F.col("change_date") < F.col("start_date"), "before_start")
        .when(F.col("change_date") > F.col("end_date"), "after_end")
    )
    joined = changes.dropDuplicates(["change_id"]).join(terms, "subscription_id", "left")
    return joined.select(*changes.columns, reason.alias("reason"))


def plan_history(subs: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per subscription and period of terms, without gaps or overlaps.

    The last change of a day decides. Before its first change a subscription
    has that change's old terms, without any change its own. Changes are
    reduced to one per subscription and day before they are put in order, so
    that list is bounded by the calendar.
    """
    new = F.struct(F.col("new_plan").alias("plan"), F.col("new_price").alias("price"))
    old = F.struct(F.col("old_plan").alias("plan"), F.col("old_price").alias("price"))
    days = (
        checked_changes(subs, changes)
        .where(F.col("reason").isNull())
        .groupBy("subscription_id", "change_date")
        .agg(F.max_by(new, "change_id").alias("terms"), F.min_by(old, "change_id").alias("before"))
    )
    logs = days.groupBy("subscription_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("change_date").alias("since"), "terms"))).alias("log"),
        F.min_by("before", "change_date").alias("before"),
    )
    own = F.struct(F.col("plan_name").alias("plan"), F.col("monthly_price").alias("price"))
    first = F.struct(F.col("start_date").alias("since"), F.when(F.col("log").isNull(), own).otherwise(F.col("before")).alias("terms"))
    periods = (
        F.when(F.col("log").isNull(), F.array(first))
        .when(F.col("log")[0]["since"] == F.col("start_date"), F.col("log"))
        .otherwise(F.concat(F.array(first), "log"))
    )
    rows = clean.subscriptions(subs).join(logs, "subscription_id", "left").withColumn("periods", periods)
    rows = rows.select("subscription_id", "account_id", "end_date", "periods", F.posexplode("periods").alias("at", "period"))
    following = F.get("periods", F.col("at") + 1)["since"]
    return rows.select(
        "subscription_id",
        (F.col("at") + 1).cast("int").alias("version"),
        "account_id",
        F.col("period.terms.plan").alias("plan_name"),
        F.col("period.terms.price").alias("monthly_price"),
        F.col("period.since").alias("valid_from"),
        F.coalesce(F.date_sub(following, 1), "end_date").alias("valid_to"),
    )


def annual_revenue_retention(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each month's revenue from the accounts that were customers twelve months before, against their revenue then.

    A subscription's price in a month is that of its latest terms in it; an
    unknown price counts as 0. Changes of running subscriptions are told apart
    from subscriptions added or ended.
    """
    year_before = start.replace(year=start.year - 1)
    months = expand_months(history, "valid_from", "valid_to", year_before, end)
    price = F.coalesce(F.max_by("monthly_price", "version"), F.lit(0)).cast(_MONEY)
    months = months.groupBy("subscription_id", "account_id", "month").agg(price.alias("price"))
    now = months.where(F.col("month") >= F.lit(start)).withColumn("past", F.lit(False))
    past = months.withColumn("month", F.add_months("month", 12)).where(F.col("month") <= F.lit(end)).withColumn("past", F.lit(True))
    both = now.union(past).groupBy("subscription_id", "account_id", "month").agg(
        F.max(F.when(~F.col("past"), F.col("price"))).alias("now"), F.max(F.when(F.col("past"), F.col("price"))).alias("then")
    )
    change = F.col("now") - F.col("then")
    parts = {
        "start_mrr": F.col("then"),
        "upgrade_mrr": F.when(change > 0, change),
        "downgrade_mrr": F.when(change < 0, -change),
        "added_mrr": F.when(F.col("then").isNull(), F.col("now")),
        "ended_mrr": F.when(F.col("now").isNull(), F.col("then")),
        "end_mrr": F.col("now"),
    }
    zero = F.lit(0).cast(_MONEY)
    accounts = both.groupBy("account_id", "month").agg(
        F.count("then").alias("_then"), *[F.coalesce(F.sum(c), zero).cast(_MONEY).alias(name) for name, c in parts.items()]
    )
    totals = accounts.where(F.col("_then") > 0).groupBy("month").agg(
        F.count("*").alias("base_accounts"),
        *[F.sum(name).alias(name) for name in parts],
        F.sum(F.least("start_mrr", "end_mrr")).alias("_kept"),
    )
    return month_spine(history.sparkSession, start, end, "month").join(totals, "month", "left").select(
        "month",
        F.coalesce("base_accounts", F.lit(0)).cast("long").alias("base_accounts"),
        *[F.coalesce(name, zero).cast(_MONEY).alias(name) for name in parts],
        ratio("end_mrr", "start_mrr").alias("net_retention"),
        ratio("_kept", "start_mrr").alias("gross_retention"),
    )


def recognized_revenue(history: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each subscription's days in every month from ``start`` to ``end``, and the revenue earned on them.

    A day earns the monthly price in force on it divided by the days of its month. The sum over a month is
    rounded once, half up. An unknown price earns nothing.
    """
    months = expand_months(history, "valid_from", "valid_to", start, end)
    last = F.last_day("month")
    days = F.date_diff(F.least("valid_to", last), F.greatest("valid_from", "month")) + 1
    cents = F.coalesce(money_to_cents("monthly_price"), F.lit(0)) * days
    months = months.groupBy("subscription_id", "month", "account_id").agg(F.sum(days).cast("int").alias("days"), F.sum(cents).alias("cents"))
    return months.withColumn("revenue", round_ratio_decimal("cents", F.day(last) * 100, 2)).drop("cents")
