"""Cohorts, retention and activation.

A cohort is an entity's first active period; retention counts cohort members
active again at a later offset.  Every operator first reduces events to
(entity, period) presence, which map-side combines, so hot entities never
reach a single task with their raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.activity import period_history
from ledgerlens.functions.dates import day_of, month_of, months_between_starts, week_of
from ledgerlens.functions.intervals import expand_months
from ledgerlens.functions.numeric import ratio, round_ratio
from ledgerlens.sources import clean


def cohort_counts(df: DataFrame, entity: str, date: str) -> DataFrame:
    """(cohort, offset, retained) where cohort is each entity's first active month.

    ``retained`` counts distinct entities active at that whole-month offset.
    Only cells with activity appear.
    """
    hist = period_history(df, entity, month_of(date))
    return (
        hist.select(F.get("periods", 0).alias("cohort"), F.explode("periods").alias("month"))
        .withColumn("offset", months_between_starts("cohort", "month"))
        .groupBy("cohort", "offset")
        .agg(F.count("*").alias("retained"))
    )


def cohort_retention(purchases: DataFrame, user: str = "user_id", date: str = "order_date") -> DataFrame:
    """Sparse purchase-cohort triangle: retained customers per first-purchase month and offset.

    Repeated purchase rows do not change distinct-customer counts, so no
    deduplication pass is needed.  The cohort size is the offset-0 count,
    read with a window over the small aggregate.
    """
    counts = cohort_counts(purchases, user, date)
    size = F.max(F.when(F.col("offset") == 0, F.col("retained"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("offset").alias("months_since_signup"),
        F.col("retained").alias("retained_customers"),
        F.col("cohort_size"),
        round_ratio("retained", "cohort_size", 4).alias("retention_rate"),
    )


def cohort_retention_grid(
    events: DataFrame,
    cohort_start: dt.date,
    cohort_end: dt.date,
    through: dt.date,
    user: str = "user_id",
    time: str = "event_time",
) -> DataFrame:
    """Dense retention grid with zero cells for cohorts in ``[cohort_start, cohort_end]``.

    Cohorts come from the whole history and are filtered afterwards, so a
    user first seen before the range is never re-assigned to it.
    """
    lo, hi, last = (F.trunc(F.lit(d), "month") for d in (cohort_start, cohort_end, through))
    counts = cohort_counts(events, user, time).where(F.col("cohort").between(lo, hi))
    active = counts.where(F.col("offset") <= months_between_starts("cohort", last))
    sizes = counts.where(F.col("offset") == 0).select("cohort", F.col("retained").alias("cohort_size"))
    grid = sizes.select(
        "cohort",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), months_between_starts("cohort", last))).alias("offset"),
    )
    return (
        grid.join(active.select("cohort", "offset", "retained"), ["cohort", "offset"], "left")
        .select(
            F.col("cohort").alias("cohort_month"),
            F.col("offset").cast("int").alias("month_number"),
            "cohort_size",
            F.coalesce("retained", F.lit(0)).cast("long").alias("retained_users"),
        )
        .withColumn("retention_rate", ratio("retained_users", "cohort_size"))
    )


def weekly_retention(
    events: DataFrame, horizon: int = 3, user: str = "user_id", time: str = "event_time"
) -> DataFrame:
    """Weekly cohorts by first event; retained at k means active in exactly week k after it."""
    hist = period_history(events, user, week_of(time), "weeks").withColumn("cohort", F.get("weeks", 0))
    flags = [
        F.array_contains("weeks", F.date_add("cohort", 7 * k)).cast("long").alias(f"w{k}")
        for k in range(1, horizon + 1)
    ]
    per_user = hist.select("cohort", *flags)
    agg = per_user.groupBy("cohort").agg(
        F.count("*").alias("total_users"), *[F.sum(f"w{k}").alias(f"retained_week_{k}") for k in range(1, horizon + 1)]
    )
    return agg.select(
        F.col("cohort").alias("signup_week"),
        "total_users",
        *[F.col(f"retained_week_{k}") for k in range(1, horizon + 1)],
        *[ratio(f"retained_week_{k}", "total_users").alias(f"pct_retained_week_{k}") for k in range(1, horizon + 1)],
    )


def next_month_retention(
    events: DataFrame, user: str = "user_id", time: str = "event_time", drop_last: bool = False
) -> DataFrame:
    """Users active in a month who are, or are not, active in the next calendar month.

    The last month has no successor, so all of its users count as churned
    unless ``drop_last`` removes that month.
    """
    from ledgerlens.functions.activity import explode_history

    rows = explode_history(period_history(events, user, month_of(time)), user, name="month")
    retained = F.coalesce(F.col("next_period") == F.add_months("month", 1), F.lit(False))
    out = rows.groupBy("month").agg(F.count("*").alias("active_users"), F.count_if(retained).alias("retained_users"))
    out = out.select(
        "month",
        "active_users",
        "retained_users",
        (F.col("active_users") - F.col("retained_users")).alias("churned_users"),
        ratio("retained_users", "active_users").alias("retention_rate"),
        ratio(F.col("active_users") - F.col("retained_users"), "active_users").alias("churn_rate"),
    )
    if drop_last:
        out = out.where(F.col("month") < out.agg(F.max("month")).scalar())
    return out


def consecutive_retention(subs: DataFrame, horizon: int = 3) -> DataFrame:
    """Account retention needing unbroken subscription cover in every month 1..k after signup.

    The signup month is the month of an account's earliest start.  Each
    subscription is expanded only to the months ``signup+1 .. signup+horizon``
    it covers, so the expansion is at most ``horizon`` rows per subscription.
    """
    valid = clean.subscriptions(subs)
    first = valid.groupBy("account_id").agg(F.trunc(F.min("start_date"), "month").alias("signup_month"))
    covered = (
        valid.join(first, "account_id")
        .withColumn("_lo", F.add_months("signup_month", 1))
        .withColumn("_hi", F.add_months("signup_month", horizon))
    )
    covered = expand_months(covered, "start_date", "end_date", lo=F.col("_lo"), hi=F.col("_hi"))
    offsets = covered.groupBy("account_id").agg(
        F.collect_set(months_between_starts("signup_month", "month")).alias("_covered")
    )
    per_account = first.join(offsets, "account_id", "left")
    flags = []
    for k in range(1, horizon + 1):
        cond = F.lit(True)
        for j in range(1, k + 1):
            cond = cond & F.coalesce(F.array_contains("_covered", j), F.lit(False))
        flags.append(F.count_if(cond).alias(f"retained_month_{k}"))
    return per_account.groupBy("signup_month").agg(F.count("*").alias("total_customers"), *flags)


def day_n_retention(
    users: DataFrame,
    events: DataFrame,
    first_day: int = 1,
    last_day: int = 7,
    time: str = "event_time",
) -> DataFrame:
    """Share of each signup day's users with activity on calendar days ``first_day..last_day`` after signup.

    Events are first reduced to distinct (user, day), which bounds a hot user
    by the calendar before the join.
    """
    days = events.where(F.col("user_id").isNotNull()).select("user_id", day_of(time).alias("day")).distinct()
    joined = users.select("user_id", "signup_date").join(days, "user_id", "left")
    hit = F.datediff("day", "signup_date").between(first_day, last_day)
    per_user = joined.groupBy("user_id", "signup_date").agg(F.max(F.coalesce(hit, F.lit(False))).alias("_hit"))
    return (
        per_user.groupBy("signup_date")
        .agg(F.count("*").alias("cohort_size"), F.count_if("_hit").alias("retained_users"))
        .withColumn("retention_rate", ratio("retained_users", "cohort_size"))
    )


def activation(
    users: DataFrame,
    events: DataFrame,
    required: Sequence[str],
    days: int = 7,
    name: str = "event_name",
    time: str = "event_time",
) -> DataFrame:
    """Share of each signup month's users with every ``required`` event in ``[signup, signup + days]``.

    The window runs from the signup date at 00:00 to ``days`` later at 00:00,
    both inclusive.  Events are reduced to the earliest time per (user, event,
    day) first: the window's bounds fall on midnights, so that earliest time
    decides whether any event of the day is inside.
    """
    required = list(required)
    first_per_day = (
        events.where(F.col("user_id").isNotNull() & F.col(name).isin(required))
        .groupBy("user_id", name, day_of(time).alias("_day"))
        .agg(F.min(time).alias("_t"))
    )
    joined = users.select("user_id", "signup_date").join(first_per_day, "user_id", "left")
    start = F.col("signup_date").cast("timestamp_ntz")
    end = F.date_add("signup_date", days).cast("timestamp_ntz")
    inside = F.when((F.col("_t") >= start) & (F.col("_t") <= end), F.col(name))
    per_user = joined.groupBy("user_id", "signup_date").agg(F.count_distinct(inside).alias("_n"))
    return (
        per_user.groupBy(month_of("signup_date").alias("signup_month"))
        .agg(F.count("*").alias("signed_up_users"), F.count_if(F.col("_n") == len(required)).alias("activated_users"))
        .withColumn("activation_rate", ratio("activated_users", "signed_up_users"))
    )


def activation_rate(users: DataFrame, events: DataFrame, event: str = "file_created", days: int = 7) -> DataFrame:
    """Share of each signup month's users with ``event`` within ``days`` of signup."""
    return activation(users, events, [event], days)


def activation_all_events(
    users: DataFrame, events: DataFrame, required: Sequence[str] = ("file_created", "file_shared"), days: int = 7
) -> DataFrame:
    """Share of each signup month's users with all ``required`` events, in any order, within ``days``."""
    return activation(users, events, required, days)


def cohort_retention_by_segment(purchases: DataFrame, events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly retention triangles of purchases and of product usage, split by the account's segment and region.

    Users without a known account form a group of their own.
    """
    places = users.select("user_id", "account_id").join(accounts.select("account_id", "segment", "region"), "account_id", "left")
    keys = ["activity", "segment", "region", "cohort"]

    def triangle(activity: str, df: DataFrame, date: str) -> DataFrame:
        history = period_history(df, "user_id", month_of(date)).join(places, "user_id", "left")
        cells = history.select(F.lit(activity).alias("activity"), "segment", "region", F.get("periods", 0).alias("cohort"), F.explode("periods").alias("month"))
        return cells.groupBy(*keys, months_between_starts("cohort", "month").alias("offset")).agg(F.count("*").alias("retained"))

    counts = triangle("purchase", purchases, "order_date").union(triangle("usage", events, "event_time"))
    size = F.max(F.when(F.col("offset") == 0, F.col("retained"))).over(Window.partitionBy(*keys))
    return counts.withColumn("cohort_size", size).select(
        "activity",
        "segment",
        "region",
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        F.col("offset").alias("months_since_signup"),
        F.col("retained").alias("retained_customers"),
        "cohort_size",
        round_ratio("retained", "cohort_size", 4).alias("retention_rate"),
    )
