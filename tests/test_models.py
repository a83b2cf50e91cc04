"""Predictive reports: held-out quality on the real tables and a planted signal on built rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerlens.operators import models
from ledgerlens.plans import models as model_plans
from ledgerlens.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _log_loss(rows, p_col, y_col):
    eps = 1e-12
    return -sum(
        r[y_col] * math.log(max(r[p_col], eps)) + (1 - r[y_col]) * math.log(max(1 - r[p_col], eps)) for r in rows
    ) / len(rows)


def _no_worse_than_base_rate(train_rate, scored, p_col, y_col):
    rows = [r for r in scored if r[y_col] is not None]
    constant = [{p_col: train_rate, y_col: r[y_col]} for r in rows]
    assert all(0.0 <= r[p_col] <= 1.0 for r in scored)
    assert _log_loss(rows, p_col, y_col) <= _log_loss(constant, p_col, y_col) * 1.05


def test_failure_risk_holds_out_later_transactions(spark, root):
    split = dt.date(2025, 7, 1)
    scored = model_plans.payment_failure_risk(spark, root, split).collect()
    payments = read_table(spark, root, "payments").dropDuplicates(["txn_id"])
    assert len(scored) == payments.where(F.col("created_at") >= F.lit(split)).count()
    features = models.payment_failure_features(
        payments, read_table(spark, root, "payment_events"), read_table(spark, root, "merchants")
    )
    train_rate = features.where((F.col("created_at") < F.lit(split)) & F.col("failed").isNotNull()).agg(
        F.avg("failed")
    ).first()[0]
    _no_worse_than_base_rate(train_rate, scored, "failure_probability", "failed")


def test_churn_propensity_holds_out_later_cutoffs(spark, root):
    accounts, subs, users, events = (read_table(spark, root, n) for n in ("accounts", "subscriptions", "users", "app_events"))
    features = models.account_churn_features(accounts, subs, users, events, dt.date(2026, 1, 1)).cache()
    cut = F.lit(dt.date(2025, 4, 1))
    model = models.fit_churn_model(features.where(F.col("cutoff") < cut))
    held = model.transform(features.where((F.col("cutoff") >= cut) & F.col("churned").isNotNull()))
    scored = held.select(vector_to_array("probability")[1].alias("p"), "churned").collect()
    train_rate = features.where((F.col("cutoff") < cut) & F.col("churned").isNotNull()).agg(F.avg("churned")).first()[0]
    _no_worse_than_base_rate(train_rate, scored, "p", "churned")
    current = model_plans.account_churn_propensity(spark, root)
    assert current.select("account_id").distinct().count() == current.count() > 0


def test_failure_model_finds_a_planted_signal(spark):
    # Made-up transactions for the test: wallet payments fail far more often.
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    pay, ev = [], []
    for i in range(4000):
        method = rng.choice(["card", "wallet"])
        created = start + dt.timedelta(hours=i)
        failed = rng.random() < (0.7 if method == "wallet" else 0.1)
        pay.append((i, i % 5, 1, created, Decimal("10.00"), "EUR", method, None))
        ev.append((i, created, "failed" if failed else "authorized", None))
    payments = spark.createDataFrame(
        pay, "txn_id bigint, merchant_id bigint, customer_id bigint, created_at timestamp_ntz, amount decimal(18,2), "
        "currency string, payment_method string, status string")
    events = spark.createDataFrame(ev, "transaction_id bigint, event_time timestamp_ntz, event_type string, reason_code string")
    merchants = spark.createDataFrame([(m, f"m{m}", "DE", "gold", dt.date(2024, 1, 1)) for m in range(5)],
                                      "merchant_id bigint, merchant_name string, country string, tier string, onboarded_at date")
    split = dt.date(2025, 4, 1)
    features = models.payment_failure_features(payments, events, merchants)
    model = models.fit_failure_model(features.where(F.col("created_at") < F.lit(split)))
    held = model.transform(features.where(F.col("created_at") >= F.lit(split)))
    auc = BinaryClassificationEvaluator(labelCol="failed", rawPredictionCol="rawPrediction").evaluate(held)
    assert auc > 0.8


def test_revenue_forecast_beats_the_mean_and_sees_no_future(spark, data_root):
    purchases = read_table(spark, f"{data_root}/sf0.1", "purchases")
    cutoff = dt.date(2025, 6, 30)
    rows = {r["user_id"]: r for r in models.customer_revenue_forecast(purchases, cutoff).collect()}
    actual = [float(r["actual_revenue"]) for r in rows.values()]
    mean = sum(actual) / len(actual)
    error = sum((r["predicted_revenue"] - float(r["actual_revenue"])) ** 2 for r in rows.values())
    assert len(rows) >= 1000 and error < sum((a - mean) ** 2 for a in actual)
    blind = models.customer_revenue_forecast(purchases.where(F.col("order_date") <= F.lit(cutoff)), cutoff).collect()
    assert len(blind) == len(rows)
    assert all(abs(r["predicted_revenue"] - rows[r["user_id"]]["predicted_revenue"]) < 1e-6 and r["actual_revenue"] == 0 for r in blind)


def test_revenue_forecast_without_history(spark):
    one = spark.createDataFrame([(1, 1, dt.date(2025, 6, 30), None)], "purchase_id long, user_id long, order_date date, revenue decimal(18,2)")
    assert [tuple(r) for r in models.customer_revenue_forecast(one, dt.date(2025, 6, 30)).collect()] == [(1, 1, 0, 0.0, 0)]
    assert models.customer_revenue_forecast(one.limit(0), dt.date(2025, 6, 30)).count() == 0
