"""Predictive scores: account churn propensity and payment failure risk.

Features are built with Spark joins and aggregates over the raw tables, each
one point-in-time correct (computed only from data before the moment being
scored).  Models are Spark MLlib logistic regressions inside a ``Pipeline``,
so fitting is distributed over the cluster and the fitted pipeline scores
new rows as a plain DataFrame transformation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_of
from ledgerlens.operators.payments import payment_outcomes
from ledgerlens.sources import clean
from ledgerlens.sources.scratch import checkpointed


def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol=label, maxIter=30, regParam=0.01),
        ]
    )


def _probability() -> F.Column:
    """Probability of the positive class from MLlib's ``probability`` vector."""
    return vector_to_array("probability")[1]


# --- payment failure risk --------------------------------------------------------------------


def payment_failure_features(payments: DataFrame, events: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per transaction with its outcome label (NULL without events) and features.

    ``merchant_prior_failure_rate`` uses only the merchant's transactions of
    earlier months (smoothed towards one half), so it is known when a new
    transaction arrives.  The per-merchant window runs over months.
    """
    outcomes = payment_outcomes(payments, events)
    labelled = outcomes.withColumn(
        "failed", F.when(F.col("final_time").isNotNull(), (~F.col("is_authorized")).cast("double"))
    )
    monthly = labelled.groupBy("merchant_id", month_of("created_at").alias("month")).agg(
        F.count("failed").alias("_n"), F.sum("failed").alias("_f")
    )
    before = Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    prior = monthly.select(
        "merchant_id",
        "month",
        ((F.coalesce(F.sum("_f").over(before), F.lit(0.0)) + 1.0) / (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 2.0)).alias(
            "merchant_prior_failure_rate"
        ),
    )
    return (
        labelled.withColumn("month", month_of("created_at"))
        .join(prior, ["merchant_id", "month"], "left")
        .join(merchants.select("merchant_id", "tier"), "merchant_id", "left")
        .select(
            "txn_id",
            "merchant_id",
            "created_at",
            "failed",
            F.coalesce("payment_method", F.lit("unknown")).alias("payment_method"),
            "currency",
            F.coalesce("tier", F.lit("unknown")).alias("tier"),
            F.log1p(F.coalesce(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            F.hour("created_at").cast("double").alias("hour"),
            F.dayofweek("created_at").cast("double").alias("weekday"),
            F.coalesce("merchant_prior_failure_rate", F.lit(0.5)).alias("merchant_prior_failure_rate"),
        )
    )


PAYMENT_CATEGORICAL = ["payment_method", "currency", "tier"]
PAYMENT_NUMERIC = ["log_amount", "hour", "weekday", "merchant_prior_failure_rate"]


def _fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` with the training rows cached for the duration of the fit.

    The indexers and every optimizer iteration read the training set; caching
    it computes the feature joins once.  The cache is released as soon as the
    fitted model exists, so nothing stays pinned in executor memory.
    """
    train = train.persist()
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def fit_failure_model(features: DataFrame) -> PipelineModel:
    """Fit the failure model on labelled rows."""
    train = features.where(F.col("failed").isNotNull())
    return _fit(_pipeline(PAYMENT_CATEGORICAL, PAYMENT_NUMERIC, "failed"), train)


def payment_failure_risk(
    payments: DataFrame, events: DataFrame, merchants: DataFrame, split: dt.date
) -> DataFrame:
    """Failure probability of every transaction created on or after ``split``, from a model of earlier ones.

    ``failed`` is the realised outcome where one is known (NULL while a
    transaction has no events), for monitoring the scores.
    """
    features = payment_failure_features(payments, events, merchants)
    model = fit_failure_model(features.where(F.col("created_at") < F.lit(split)))
    scored = model.transform(features.where(F.col("created_at") >= F.lit(split)))
    return scored.select(
        "txn_id",
        "merchant_id",
        "created_at",
        _probability().alias("failure_probability"),
        "failed",
    )


# --- account churn propensity ----------------------------------------------------------------


def _covering_month_starts(subs: DataFrame, shift_days: int, hi: F.Column) -> DataFrame:
    """(account_id, cutoff) for month starts ``c <= hi`` with ``c + shift_days`` inside a subscription."""
    lo = F.date_sub("start_date", shift_days)
    first = F.when(F.dayofmonth(lo) == 1, lo).otherwise(F.add_months(F.trunc(lo, "month"), 1))
    end = F.coalesce(F.date_sub("end_date", shift_days), hi)
    last = F.trunc(F.least(end, hi), "month")
    return subs.where(first <= last).select(
        "account_id", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("cutoff")
    )


def account_churn_features(
    accounts: DataFrame, subs: DataFrame, users: DataFrame, events: DataFrame, as_of: dt.date, horizon_days: int = 90
) -> DataFrame:
    """One row per (account, month-start cutoff) with an active subscription, with features and label.

    ``churned`` is 1 when no subscription covers ``cutoff + horizon_days``, and
    NULL when that day lies after ``as_of`` (not yet observable).  Features
    describe the account at the cutoff and its product usage in the month
    before it.
    """
    valid = clean.subscriptions(subs)
    hi = F.lit(as_of)
    active = valid.select(
        "account_id", "subscription_id", "monthly_price", "seats", "start_date", "end_date"
    ).withColumn("_first", F.when(F.dayofmonth("start_date") == 1, F.col("start_date")).otherwise(
        F.add_months(F.trunc("start_date", "month"), 1)
    ))
    last = F.trunc(F.least(F.coalesce("end_date", hi), hi), "month")
    per_sub = active.where(F.col("_first") <= last).select(
        "*", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("cutoff")
    )
    state = per_sub.groupBy("account_id", "cutoff").agg(
        F.count("*").alias("active_subscriptions"),
        F.coalesce(F.sum("monthly_price"), F.lit(0)).cast("double").alias("mrr"),
        F.coalesce(F.sum("seats"), F.lit(0)).cast("double").alias("seats"),
    )
    later = _covering_month_starts(valid, horizon_days, hi).distinct().withColumn("_kept", F.lit(True))
    firsts = valid.groupBy("account_id").agg(F.min("start_date").alias("_since"))
    usage = (
        events.where(F.col("user_id").isNotNull())
        .join(users.select("user_id", "account_id"), "user_id")
        .groupBy("account_id", month_of("event_time").alias("_month"))
        .agg(
            F.count("*").alias("events_prev_month"),
            F.count_distinct("user_id").alias("users_prev_month"),
        )
    )
    observable = F.date_add("cutoff", horizon_days) <= hi
    out = (
        state.join(later, ["account_id", "cutoff"], "left")
        .join(firsts, "account_id")
        .join(accounts.select("account_id", "segment", "region"), "account_id", "left")
        .withColumn("_prev", F.add_months("cutoff", -1))
        .join(usage.withColumnRenamed("_month", "_prev"), ["account_id", "_prev"], "left")
    )
    return out.select(
        "account_id",
        "cutoff",
        F.when(observable, F.when(F.col("_kept"), 0.0).otherwise(1.0)).alias("churned"),
        F.coalesce("segment", F.lit("unknown")).alias("segment"),
        F.coalesce(F.trim(F.upper("region")), F.lit("unknown")).alias("region"),
        F.col("active_subscriptions").cast("double").alias("active_subscriptions"),
        "mrr",
        "seats",
        F.datediff("cutoff", "_since").cast("double").alias("tenure_days"),
        F.coalesce("events_prev_month", F.lit(0)).cast("double").alias("events_prev_month"),
        F.coalesce("users_prev_month", F.lit(0)).cast("double").alias("users_prev_month"),
    )


CHURN_CATEGORICAL = ["segment", "region"]
CHURN_NUMERIC = [
    "active_subscriptions",
    "mrr",
    "seats",
    "tenure_days",
    "events_prev_month",
    "users_prev_month",
]


def fit_churn_model(features: DataFrame) -> PipelineModel:
    """Fit the churn model on cutoffs whose outcome is observable."""
    return _fit(_pipeline(CHURN_CATEGORICAL, CHURN_NUMERIC, "churned"), features.where(F.col("churned").isNotNull()))


def account_churn_propensity(
    accounts: DataFrame, subs: DataFrame, users: DataFrame, events: DataFrame, as_of: dt.date, horizon_days: int = 90
) -> DataFrame:
    """Churn probability within ``horizon_days`` of every account with an active subscription at ``as_of``.

    The model learns from all earlier month-start cutoffs whose outcome is
    known by ``as_of``.
    """
    features = account_churn_features(accounts, subs, users, events, as_of, horizon_days)
    model = fit_churn_model(features)
    current = features.where(F.col("cutoff") == F.trunc(F.lit(as_of), "month"))
    scored = model.transform(current)
    return scored.select(
        "account_id",
        F.col("cutoff").alias("as_of"),
        _probability().alias("churn_probability"),
        F.col("active_subscriptions").cast("long").alias("active_subscriptions"),
        F.col("mrr").cast("decimal(38,2)").alias("mrr"),
    )


# --- customer revenue forecast ---------------------------------------------------------------

REVENUE_FEATURES = ["orders_3m", "orders_12m", "revenue_3m", "revenue_12m", "months_since_first", "months_since_last"]


def revenue_features(purchases: DataFrame, cutoff: dt.date, months: int) -> DataFrame:
    """One row per customer with a purchase up to ``cutoff`` (a month's last day).

    Features use only purchases up to then, over the last three and twelve
    months. ``next_revenue`` is what the following ``months`` brought.
    """
    day = F.lit(cutoff)
    age = F.months_between(F.last_day(day), F.last_day("order_date"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)")
    past, zero = F.col("order_date") <= day, F.lit(0).cast("decimal(38,2)")
    total = lambda keep: F.coalesce(F.sum(F.when(keep, revenue)), zero).cast("decimal(38,2)")
    rows = clean.purchases(purchases).groupBy("user_id").agg(
        F.count_if(past).alias("past_purchases"),
        total(past).alias("past_revenue"),
        total(~past & (age >= -months)).alias("next_revenue"),
        *[F.count_if(past & (age < m)).cast("double").alias(f"orders_{m}m") for m in (3, 12)],
        *[total(past & (age < m)).cast("double").alias(f"revenue_{m}m") for m in (3, 12)],
        F.least(F.max(F.when(past, age)), F.lit(12.0)).alias("months_since_first"),
        F.least(F.min(F.when(past, age)), F.lit(12.0)).alias("months_since_last"),
    )
    return rows.where(F.col("past_purchases") > 0)


def customer_revenue_forecast(purchases: DataFrame, cutoff: dt.date, months: int = 6) -> DataFrame:
    """Revenue expected from every customer in the ``months`` after ``cutoff``, beside what they spent.

    A linear model learns from the same features ``months`` earlier, when the
    following months lie before ``cutoff``. Without any customer at that time
    the forecast is 0.
    """
    year, month = divmod(12 * cutoff.year + cutoff.month - months, 12)
    earlier = dt.date(year, month + 1, 1) - dt.timedelta(days=1)
    known = revenue_features(purchases.where(F.col("order_date") <= F.lit(cutoff)), earlier, months)
    known = known.withColumn("label", F.col("next_revenue").cast("double"))
    current = revenue_features(purchases, cutoff, months)
    if known.isEmpty():
        scored = current.withColumn("prediction", F.lit(0.0))
    else:
        steps = [VectorAssembler(inputCols=REVENUE_FEATURES, outputCol="features"), LinearRegression(regParam=1.0, solver="normal")]
        scored = Pipeline(stages=steps).fit(known).transform(current)
    return scored.select(
        "user_id", "past_purchases", "past_revenue", F.col("prediction").alias("predicted_revenue"), F.col("next_revenue").alias("actual_revenue")
    )


# --- customers who buy again ------------------------------------------------------------------

HABITS = ["ln_days", "ln_idle", "ln_age", "idle_share", "pace"]


def purchase_habits(purchases: DataFrame, cutoff: dt.date, months: int) -> DataFrame:
    """How often and how recently each customer bought up to ``cutoff``, and if they ``returned`` within ``months``."""
    day, past = F.lit(cutoff), F.col("order_date") <= F.lit(cutoff)
    after = ~past & (F.col("order_date") <= F.last_day(F.add_months(day, months)))
    when = F.when(past, F.col("order_date"))
    rows = purchases.groupBy("user_id").agg(
        F.count_distinct(when).alias("purchase_days"), F.min(when).alias("first_purchase"), F.max(when).alias("last_purchase"), F.max(after).alias("returned")
    )
    return rows.where(F.col("purchase_days") > 0)


def _habit_features(habits: DataFrame, cutoff: dt.date) -> DataFrame:
    weeks = lambda c: F.floor(F.date_diff(F.lit(cutoff), c) / 7).cast("double")
    idle, age, days = weeks("last_purchase"), weeks("first_purchase"), F.least("purchase_days", F.lit(1000)).cast("double")
    values = [F.log(days), F.log1p(idle), F.log1p(age), idle / (age + 1), days / (age + 4)]
    return habits.withColumns(dict(zip(HABITS, values, strict=True)))


def customer_return_probability(purchases: DataFrame, cutoff: dt.date, months: int = 6) -> DataFrame:
    """Chance that each customer buys again in the ``months`` after ``cutoff`` (a month's last day), and if they did.

    A logistic regression learns from the same habits ``months`` earlier, when what followed lies
    before ``cutoff``. Customers with equal habits are one weighted row, so the table that is fitted
    grows with the weeks and purchase days that occur, not with the customers. Without any customer at that time
    the chance is one half.
    """
    year, month = divmod(12 * cutoff.year + cutoff.month - months, 12)
    earlier = dt.date(year, month + 1, 1) - dt.timedelta(days=1)
    known = _habit_features(purchase_habits(purchases.where(F.col("order_date") <= F.lit(cutoff)), earlier, months), earlier)
    known = known.groupBy(*HABITS, F.col("returned").cast("double").alias("label")).agg(F.count("*").cast("double").alias("customers"))
    known = checkpointed(known)
    current = _habit_features(purchase_habits(purchases, cutoff, months), cutoff)
    if known.isEmpty():
        scored = current.withColumn("return_probability", F.lit(0.5))
    else:
        fit = LogisticRegression(maxIter=50, regParam=1e-3, weightCol="customers")
        scored = Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="features"), fit]).fit(known).transform(current)
        scored = scored.withColumn("return_probability", vector_to_array("probability")[1])
    return scored.select("user_id", "purchase_days", "first_purchase", "last_purchase", "return_probability", "returned")
