"""Payment authorization health.

A transaction's outcome is decided by its latest event; ``final_status``
computes it with one map-side-combined aggregate per transaction.  Rates and
volumes are then one conditional aggregate per (merchant, month), which also
combines on the map side, so a marketplace merchant with a large share of
payments does not skew a task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import day_of, month_of
from ledgerlens.functions.numeric import ratio, round_ratio
from ledgerlens.functions.ordering import ordered_index
from ledgerlens.functions.status import final_status
from ledgerlens.sources import clean

_MONEY = "decimal(38,2)"


def payment_outcomes(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Each transaction once with ``is_authorized`` (false without events) and its final time."""
    status = final_status(events).withColumnRenamed("transaction_id", "txn_id")
    joined = clean.payments(payments).join(status, "txn_id", "left")
    return joined.withColumn("is_authorized", F.coalesce("is_authorized", F.lit(False)))


def authorization_monthly(payments: DataFrame, events: DataFrame, fx: DataFrame, base: str = "EUR") -> DataFrame:
    """Per merchant and creation month: attempts, authorizations, rate and authorized volume in ``base``.

    Amounts convert at the rate of the exact creation date; ``base`` skips the
    lookup, and an amount without a rate adds nothing while the transaction
    still counts.  The rate table has one row per day and currency, so it is
    bounded by the calendar and broadcast.
    """
    outcomes = payment_outcomes(payments, events).withColumn("_day", day_of("created_at"))
    rates = clean.fx_rates(fx).select(F.col("rate_date").alias("_day"), "currency", "rate_to_eur")
    joined = outcomes.join(F.broadcast(rates), ["_day", "currency"], "left")
    rate = F.when(F.col("currency") == base, F.lit(1).cast("decimal(12,6)")).otherwise(F.col("rate_to_eur"))
    volume = F.when(F.col("is_authorized"), F.col("amount") * rate)
    agg = joined.groupBy("merchant_id", month_of("created_at").alias("month")).agg(
        F.count("*").alias("attempted_transactions"),
        F.count_if("is_authorized").alias("authorized_transactions"),
        F.coalesce(F.sum(volume), F.lit(0)).cast("decimal(38,8)").alias("processed_volume"),
    )
    return agg.select(
        "merchant_id",
        "month",
        "attempted_transactions",
        "authorized_transactions",
        ratio("authorized_transactions", "attempted_transactions").alias("authorization_rate"),
        "processed_volume",
    )


def rate_drop_alerts(monthly: DataFrame, threshold_pp: float = 5.0) -> DataFrame:
    """Merchant months whose rate fell by strictly more than ``threshold_pp`` points from the previous row."""
    prev = F.lag("authorization_rate").over(Window.partitionBy("merchant_id").orderBy("month"))
    out = monthly.select("merchant_id", "month", "authorization_rate").withColumn(
        "previous_month_authorization_rate", prev
    )
    change = F.round((F.col("authorization_rate") - F.col("previous_month_authorization_rate")) * 100.0, 10)
    return out.withColumn("authorization_rate_change_pp", change).where(
        F.col("authorization_rate_change_pp") < -threshold_pp
    )


def volume_reconciliation(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Authorized volume by final outcome against the volume of joining every authorized event.

    Exact repeated event rows are deliberately kept: they are part of the
    inflation the naive join produces.
    """
    outcomes = payment_outcomes(payments, events)
    n = F.coalesce("authorized_events", F.lit(0))
    agg = outcomes.groupBy("merchant_id", month_of("created_at").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("is_authorized"), F.col("amount"))), F.lit(0)).cast(_MONEY).alias(
            "correct_authorized_volume"
        ),
        F.coalesce(F.sum(F.col("amount") * n), F.lit(0)).cast(_MONEY).alias("naive_authorized_volume"),
        F.count_if(F.col("is_authorized") | (n > 0)).alias("_any"),
    )
    return agg.where(F.col("_any") > 0).select(
        "merchant_id",
        "month",
        "correct_authorized_volume",
        "naive_authorized_volume",
        (F.col("naive_authorized_volume") - F.col("correct_authorized_volume")).cast(_MONEY).alias("volume_difference"),
    )


def _status_counts(payments: DataFrame) -> DataFrame:
    status = F.col("status")
    return clean.payments(payments).groupBy("merchant_id").agg(
        F.count("*").alias("total_transaction_count"),
        F.count_if(status == "authorized").alias("_a"),
        F.count_if(status == "chargeback").alias("_c"),
        F.count_if(status == "refunded").alias("_r"),
        F.coalesce(F.sum(F.when(status == "authorized", F.col("amount"))), F.lit(0)).cast(_MONEY).alias(
            "authorized_amount"
        ),
    )


def authorized_totals(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Authorized count and amount per merchant with any payment, with its name, largest first."""
    counts = _status_counts(payments)
    joined = counts.join(merchants.select("merchant_id", "merchant_name"), "merchant_id", "left")
    return joined.select(
        "merchant_id",
        "merchant_name",
        F.col("_a").alias("authorized_transactions"),
        "authorized_amount",
    ).orderBy(F.col("authorized_amount").desc(), F.col("merchant_id"))


def status_rates(payments: DataFrame, min_count: int = 3) -> DataFrame:
    """Authorization rate over all payments; chargeback and refund rates over authorized ones (percent, 2 dp)."""
    counts = _status_counts(payments).where(F.col("total_transaction_count") >= min_count)
    return counts.select(
        "merchant_id",
        "total_transaction_count",
        round_ratio(F.col("_a") * 100, "total_transaction_count", 2).alias("authorization_rate"),
        round_ratio(F.col("_c") * 100, "_a", 2).alias("chargeback_rate"),
        round_ratio(F.col("_r") * 100, "_a", 2).alias("refund_rate"),
    )


def top_merchant_per_country(payments: DataFrame, merchants: DataFrame, measure: str = "amount") -> DataFrame:
    """The top merchant per country by authorized amount (or count), ties by merchant id.

    Filtering on ``row_number == 1`` is planned as a partial group limit
    before the shuffle.
    """
    status = F.col("status") == "authorized"
    if measure == "amount":
        value = F.sum(F.when(status, F.col("amount"))).cast(_MONEY)
    elif measure == "count":
        value = F.count_if(status)
    else:
        raise ValueError("measure must be 'amount' or 'count'")
    per_merchant = clean.payments(payments).groupBy("merchant_id").agg(value.alias("authorized_volume"))
    joined = per_merchant.join(merchants.select("merchant_id", "country"), "merchant_id")
    rank = F.row_number().over(
        Window.partitionBy("country").orderBy(F.col("authorized_volume").desc_nulls_last(), F.col("merchant_id"))
    )
    return (
        joined.withColumn("rnk", rank)
        .where(F.col("rnk") == 1)
        .select("merchant_id", "country", "authorized_volume", F.col("rnk").cast("int").alias("rnk"))
    )


def merchant_scorecard(payments: DataFrame, events: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per merchant: volume, chargeback rate, event-based authorization rate and country rank.

    The country rank is ``1 +`` the number of merchants of the country with a
    larger amount; it is computed from positions in a range-partitioned sort
    (``ordered_index``) rather than a window over each country.
    """
    counts = _status_counts(payments)
    outcomes = payment_outcomes(payments, events).groupBy("merchant_id").agg(
        F.count_if("is_authorized").alias("_ea")
    )
    card = (
        counts.join(outcomes, "merchant_id", "left")
        .join(merchants.select("merchant_id", "merchant_name", "country", "tier"), "merchant_id", "left")
        .select(
            "merchant_id",
            "merchant_name",
            "country",
            "tier",
            F.col("total_transaction_count").alias("total_transactions"),
            "authorized_amount",
            round_ratio(F.col("_c") * 100, "_a", 2).alias("chargeback_rate"),
            ratio(F.coalesce("_ea", F.lit(0)), "total_transaction_count").alias("event_authorization_rate"),
        )
    )
    ranked = ordered_index(card, ["country"], [F.col("authorized_amount").desc(), F.col("merchant_id")], "_pos")
    first_pos = ranked.groupBy(F.col("country").alias("_c"), F.col("authorized_amount").alias("_amt")).agg(
        F.min("_pos").alias("_first")
    )
    same = ranked["country"].eqNullSafe(first_pos["_c"]) & (ranked["authorized_amount"] == first_pos["_amt"])
    return ranked.join(first_pos, same).select(
        "merchant_id",
        "merchant_name",
        "country",
        "tier",
        "total_transactions",
        "authorized_amount",
        "chargeback_rate",
        "event_authorization_rate",
        F.col("_first").cast("int").alias("country_rank"),
    )


def payment_retry_recovery(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Per merchant and creation month: transactions whose first attempt failed, and how many recover.

    The first attempt is the earliest event of a transaction; it failed when
    no event at that earliest time is an authorization.  A transaction
    recovers when its final outcome (latest time, authorization wins ties) is
    authorized.  Both ends come from one map-side-combined aggregate per
    transaction: the minimum and maximum of (time, is_authorized) structs,
    where the minimum takes the opposite tie order so that an authorization
    at the earliest time counts as a successful first attempt.
    """
    is_auth = F.coalesce(F.col("event_type") == F.lit("authorized"), F.lit(False))
    per_txn = events.groupBy(F.col("transaction_id").alias("txn_id")).agg(
        F.min(F.struct(F.col("event_time").alias("t"), (~is_auth).alias("failed"))).alias("_first"),
        F.max(F.struct(F.col("event_time").alias("t"), is_auth.alias("ok"))).alias("_last"),
    )
    joined = clean.payments(payments).join(per_txn, "txn_id")
    failed_first = F.col("_first")["failed"]
    agg = joined.groupBy("merchant_id", month_of("created_at").alias("month")).agg(
        F.count_if(failed_first).alias("failed_first_attempts"),
        F.count_if(failed_first & F.col("_last")["ok"]).alias("recovered"),
    )
    return agg.where(F.col("failed_first_attempts") > 0).withColumn(
        "recovery_rate", ratio("recovered", "failed_first_attempts")
    )


def settlement_reconciliation(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Payments whose settlement ``status`` disagrees with the ``outcome`` of their authorization events, with the ``issue``."""
    outcome = F.when(F.col("is_authorized"), "authorized").when(F.col("final_time").isNotNull(), "failed").otherwise("none")
    known = F.col("status").isin("authorized", "refunded", "chargeback", "declined")
    authorized = F.col("outcome") == "authorized"
    issue = (
        F.when(F.col("status").isNull() | ~known, F.when(F.col("outcome") != "none", "status_missing"))
        .when(F.col("status") == "declined", F.when(authorized, "declined_but_authorized"))
        .otherwise(F.when(~authorized, "settled_without_authorization"))
    )
    rows = payment_outcomes(payments, events).withColumn("outcome", outcome).withColumn("issue", issue)
    return rows.where(F.col("issue").isNotNull()).select("txn_id", "merchant_id", "amount", "currency", "status", "outcome", "issue")


def merchant_daily_totals(payments: DataFrame, merchants: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Authorized amount of every merchant on every day from ``start`` to ``end``, with the change from the day before.

    Payments are summed per merchant and day before they meet the calendar, so
    a busy merchant has no more rows than any other.
    """
    paid = clean.payments(payments.where(F.col("status") == "authorized")).groupBy("merchant_id", day_of("created_at").alias("day"))
    paid = paid.agg(F.sum("amount").alias("amount"))
    days = F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))
    grid = merchants.select("merchant_id", F.explode(days).alias("day")).join(paid, ["merchant_id", "day"], "left")
    amount = F.coalesce("amount", F.lit(0)).cast(_MONEY)
    before = F.lag("amount").over(Window.partitionBy("merchant_id").orderBy("day"))
    return grid.select("merchant_id", "day", amount.alias("amount")).withColumn("dod_change", (F.col("amount") - before).cast(_MONEY))


def payments_in_euro(payments: DataFrame, fx: DataFrame) -> DataFrame:
    """Every payment with its amount at the latest euro rate published on or before its day.

    Each rate is listed for all days up to the next one, so payments find theirs by an equi-join on
    currency and day. That list has at most a row for each currency and day. Payments before the
    first rate of their currency have no rate; euro needs none.
    """
    paid = clean.payments(payments).withColumn("day", day_of("created_at"))
    rates = clean.fx_rates(fx).where(F.col("currency") != "EUR")
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    end = F.coalesce(F.date_sub(following, 1), F.greatest("rate_date", paid.agg(F.max("day")).scalar()))
    days = F.explode(F.sequence("rate_date", "until", F.expr("interval 1 day"))).alias("day")
    daily = rates.withColumn("until", end).select("currency", "rate_date", "rate_to_eur", days)
    euro = F.col("currency") == "EUR"
    found = paid.join(daily, ["currency", "day"], "left").withColumns(
        {
            "rate_date": F.when(euro, F.col("day")).otherwise(F.col("rate_date")),
            "rate_to_eur": F.when(euro, F.lit(1)).otherwise(F.col("rate_to_eur")).cast("decimal(12,6)"),
        }
    )
    return found.select(
        "txn_id", "merchant_id", "created_at", "amount", "currency", "rate_date", "rate_to_eur",
        F.date_diff("day", "rate_date").alias("rate_age_days"),
        (F.col("amount") * F.col("rate_to_eur")).cast("decimal(38,8)").alias("amount_eur"),
    )
