"""What each account pays, uses and buys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day_of
from ledgerlens.functions.numeric import ratio
from ledgerlens.sources import clean

_MONEY = "decimal(38,2)"


def account_overview(
    accounts: DataFrame, subs: DataFrame, users: DataFrame, events: DataFrame, purchases: DataFrame, as_of: dt.date, active_days: int = 30
) -> DataFrame:
    """One row per account: its subscriptions on ``as_of``, its users, their latest activity and revenue up to then.

    A user is active with an event in the last ``active_days`` days. Events and
    purchases are reduced to one row per user before they meet the users.
    """
    day = F.lit(as_of)
    running = subs.where((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day)))
    paid = running.dropDuplicates(["subscription_id"]).groupBy("account_id").agg(F.sum("monthly_price").alias("mrr"), F.sum("seats").alias("seats"))
    seen = clean.user_events(events).where(day_of("event_time") <= day).groupBy("user_id").agg(day_of(F.max("event_time")).alias("last"))
    bought = clean.purchases(purchases.where(F.col("order_date") <= day)).groupBy("user_id").agg(F.sum("revenue").alias("revenue"))
    people = users.select("user_id", "account_id").join(seen, "user_id", "left").join(bought, "user_id", "left")
    people = people.groupBy("account_id").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("last") > F.date_sub(day, active_days)).alias("active_users"),
        F.max("last").alias("last_active_date"),
        F.sum("revenue").alias("revenue"),
    )
    joined = accounts.select("account_id", "segment", "region").join(paid, "account_id", "left").join(people, "account_id", "left")
    number = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return joined.select(
        "account_id",
        "segment",
        "region",
        number("mrr", _MONEY),
        number("seats", "long"),
        number("users", "long"),
        number("active_users", "long"),
        ratio(F.coalesce("active_users", F.lit(0)), "seats").alias("seat_use"),
        "last_active_date",
        number("revenue", _MONEY),
    )
