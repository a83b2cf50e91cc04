"""Laws that tie the reports together, checked on a real extract."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import sessions
from ledgerlens.plans import churn, payments, retention
from ledgerlens.plans import sessions as session_plans
from ledgerlens.sources.tables import read_table
from tests.compare import rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_lifecycle_splits_and_retention_add_up(spark, root):
    life = {r.month: r for r in churn.user_lifecycle(spark, root).collect()}
    nxt = {r.month: r for r in retention.next_month_retention(spark, root).collect()}
    assert life.keys() == nxt.keys()
    for month, r in nxt.items():
        assert r.retained_users + r.churned_users == r.active_users
        l = life[month]
        assert l.new_users + l.returning_users + l.resurrected_users == r.active_users
    growth = {r.month: r for r in churn.growth_accounting(spark, root).collect()}
    months = sorted(growth)
    for prev, cur in zip(months, months[1:]):
        assert growth[cur].returning_users + growth[cur].churned_users == growth[prev].active_users


def test_session_counts_sum_to_distinct_events(spark, root):
    events = read_table(spark, root, "app_events")
    total = session_plans.sessionize(spark, root).agg(F.sum("event_count")).first()[0]
    assert total == events.where(F.col("user_id").isNotNull()).select("event_id").distinct().count()


def test_monotone_retention_and_funnel(spark, root):
    for r in retention.consecutive_retention(spark, root).collect():
        assert r.total_customers >= r.retained_month_1 >= r.retained_month_2 >= r.retained_month_3
    (f,) = session_plans.funnel_ordered(spark, root).collect()
    assert f.step1_users >= f.step2_users >= f.step3_users
    for r in retention.cohort_retention(spark, root).where("months_since_signup = 0").collect():
        assert r.retention_rate == 1.0


def test_naive_volume_is_never_below_correct_volume(spark, root):
    negative = read_table(spark, root, "payments").where(F.col("amount") < 0).count()
    if negative:
        pytest.skip("negative amounts make the comparison meaningless")
    assert payments.volume_reconciliation(spark, root).where(F.col("volume_difference") < 0).isEmpty()


def test_repartitioning_the_input_changes_nothing(spark, root):
    events = read_table(spark, root, "app_events")
    a = sessions.session_metrics(events.repartition(3))
    b = sessions.session_metrics(events.repartition(17, "event_time"))
    assert rows_of_spark(a) == rows_of_spark(b)


def test_mrr_movements_explain_the_change_of_total_mrr(spark, root):
    from ledgerlens.plans import periods, revenue

    level = {r.month: r.mrr for r in periods.monthly_mrr(spark, root).collect()}
    moves = {r.month: r.net_new_mrr for r in revenue.mrr_movements(spark, root).collect()}
    months = sorted(level)
    for prev, cur in zip(months, months[1:]):
        assert moves[cur] == level[cur] - level[prev]
