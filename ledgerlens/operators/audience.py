"""Active users of any two periods compared from small stored summaries.

A theta sketch keeps the smallest hashes of a set of users. Sketches of two sets
give the size of their overlap and difference, and the sketch of a union is the
union of sketches. So events are read once, when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of
from ledgerlens.functions.numeric import ratio

#: Hashes a sketch keeps, as a power of two: up to 512 KB, and counts off by 0.4 % of both months' users
#: on average. Smaller sets are counted exactly.
SKETCH_BITS = 16


def month_summaries(events: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(segment, month, users)``: a sketch of each account segment's active users in each month of ``events``.

    Repeated rows change nothing. A user without a known account belongs to the NULL segment.
    """
    active = events.where(F.col("user_id").isNotNull()).select("user_id", month_of("event_time").alias("month")).distinct()
    segments = users.select("user_id", "account_id").join(accounts.select("account_id", "segment"), "account_id").select("user_id", "segment")
    return active.join(segments, "user_id", "left").groupBy("segment", "month").agg(F.theta_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))


def retention_between_months(summaries: DataFrame) -> DataFrame:
    """Users of each month who are active in each later one, per segment, from summaries alone.

    ``summaries`` may hold several sketches of a segment and month, of events that arrived at
    different times. Returns one row per segment and pair of months with users:
    ``from_users``, ``retained_users`` (active in both), ``new_users`` (only in the later month)
    and ``retention_rate``.
    """
    months = summaries.groupBy("segment", "month").agg(F.theta_union_agg("users", F.lit(SKETCH_BITS)).alias("users"))
    later = months.select(F.col("segment").alias("_segment"), F.col("month").alias("to_month"), F.col("users").alias("_users"))
    pairs = months.join(later, F.col("segment").eqNullSafe(F.col("_segment")) & (F.col("month") < F.col("to_month")))
    counts = pairs.select(
        "segment",
        F.col("month").alias("from_month"),
        "to_month",
        F.theta_sketch_estimate("users").alias("from_users"),
        F.theta_sketch_estimate(F.theta_intersection("users", "_users")).alias("retained_users"),
        F.theta_sketch_estimate(F.theta_difference("_users", "users")).alias("new_users"),
    )
    return counts.withColumn("retention_rate", ratio("retained_users", "from_users"))
