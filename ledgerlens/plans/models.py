"""Predictive reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import models
from ledgerlens.plans.common import tables

SCORE_DATE = dt.date(2026, 1, 1)
FAILURE_SPLIT = dt.date(2025, 7, 1)


def account_churn_propensity(spark: SparkSession, root: str, as_of: dt.date = SCORE_DATE) -> DataFrame:
    """Chance that each active account ends all subscriptions within 90 days of ``as_of``."""
    accounts, subs, users, events = tables(spark, root, "accounts", "subscriptions", "users", "app_events")
    return models.account_churn_propensity(accounts, subs, users, events, as_of, 90)


def payment_failure_risk(spark: SparkSession, root: str, split: dt.date = FAILURE_SPLIT) -> DataFrame:
    """Failure probability of transactions created from ``split`` on, learned from earlier ones."""
    payments, events, merchants = tables(spark, root, "payments", "payment_events", "merchants")
    return models.payment_failure_risk(payments, events, merchants, split)


def customer_revenue_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """What each customer is expected to spend in the six months after ``cutoff``, beside what they spent."""
    return models.customer_revenue_forecast(*tables(spark, root, "purchases"), cutoff)


def customer_return_probability(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Chance that each customer buys again in the six months after ``cutoff``, beside whether they did."""
    return models.customer_return_probability(*tables(spark, root, "purchases"), cutoff)
