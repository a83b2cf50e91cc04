"""Approximate aggregates for dashboards at scale.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which
merge on the map side and can be unioned across periods.  Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``), which return values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day_of, month_of
from ledgerlens.operators.sessions import label_sessions, session_summary
from ledgerlens.sources import clean

# Size of the distinct-count sketches: 2**16 buckets give a relative standard
# error of about 0.4%, so estimates stay within 2% of the true count.
SKETCH_LG_K = 16
# Accuracy of the quantile summaries: rank error at most 1 / QUANTILE_ACCURACY
# of the group size.
QUANTILE_ACCURACY = 10_000


def approx_active_users(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per day and per month, from one pass over the events.

    One DataSketches HLL sketch is built per day (``hll_sketch_agg``; sketches
    stay in a compact list form while a day has few users, so memory follows
    the data), and each month is the union of its days' sketches, so monthly
    counts need no second pass over the events.  Day sketches could be stored
    and re-unioned for any longer period.
    """
    users = events.where(F.col("user_id").isNotNull())
    daily = users.groupBy(day_of("event_time").alias("period")).agg(
        F.hll_sketch_agg("user_id", lg_k).alias("_sketch")
    )
    days = daily.select(F.lit("day").alias("grain"), "period", F.hll_sketch_estimate("_sketch").alias("approx_users"))
    months = daily.groupBy(month_of("period").alias("period")).agg(F.hll_union_agg("_sketch").alias("_sketch"))
    months = months.select(
        F.lit("month").alias("grain"), "period", F.hll_sketch_estimate("_sketch").alias("approx_users")
    )
    return days.unionByName(months).withColumn("approx_users", F.col("approx_users").cast("long"))


def approx_session_duration_quantiles(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile session minutes per month, with exact session counts."""
    sessions = session_summary(label_sessions(events, gap_minutes))
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sessions.groupBy(month_of("session_start").alias("month"))
        .agg(F.count("*").alias("sessions"), q.alias("_q"))
        .select("month", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_distinct_payers(payments: DataFrame) -> DataFrame:
    """Distinct customers with an authorized payment per merchant and month.

    There is one group per merchant and month, many of them small, so a
    sketch per group (about 52 KB at the accuracy required) would cost far
    more memory than the data.  The count is therefore exact, in two
    aggregation phases that both combine on the map side: distinct
    (merchant, month, customer) first, then a count per (merchant, month).
    A marketplace merchant's customers spread over all tasks by the
    customer part of the first key.
    """
    authorized = payments.where(F.col("status") == "authorized")
    pairs = authorized.select("merchant_id", month_of("created_at").alias("month"), "customer_id").distinct()
    return pairs.groupBy("merchant_id", "month").agg(F.count("*").alias("approx_payers"))


def heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Users sending at least ``min_share`` of all events (each event_id once), with their counts.

    Counting per user is one aggregate that combines on the map side, so a
    bot's events are summed on every task before the shuffle; the counts
    returned are exact, which is within any approximation bound, and the
    total comes from a scalar subquery instead of a join.
    """
    users = clean.earliest_user_events(events, ["event_id", "user_id", "ingested_at"])
    counts = users.groupBy("user_id").agg(F.count("*").alias("approx_events"))
    total = counts.agg(F.sum("approx_events")).scalar()
    return (
        counts.withColumn("share", F.col("approx_events") / total)
        .where(F.col("share") >= F.lit(min_share))
        .select("user_id", "approx_events", "share")
    )
