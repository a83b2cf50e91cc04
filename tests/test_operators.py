"""Operators on small hand-built inputs: worked examples and boundary cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerlens.operators import churn, hierarchy, patterns, payments, periods, retention, revenue, sessions

D = dt.date
T = dt.datetime


def _subs(spark, rows):
    return spark.createDataFrame(
        [
            Row(subscription_id=i, account_id=a, plan_name="p", seats=1, monthly_price=Decimal(price),
                start_date=s, end_date=e)
            for i, (a, s, e, price) in enumerate(rows, 1)
        ],
        "subscription_id bigint, account_id bigint, plan_name string, seats int, monthly_price decimal(10,2), "
        "start_date date, end_date date",
    )


def _events(spark, rows):
    return spark.createDataFrame(
        [
            Row(event_id=i, user_id=u, event_time=t, event_name=n, file_id=f, props=None, ingested_at=t)
            for i, (u, t, n, f) in enumerate(rows, 1)
        ],
        "event_id bigint, user_id bigint, event_time timestamp_ntz, event_name string, file_id string, "
        "props string, ingested_at timestamp_ntz",
    )


def test_customer_activity_monthly_example(spark):
    subs = _subs(spark, [(1, D(2026, 1, 15), D(2026, 3, 10), "10"), (2, D(2026, 2, 1), None, "10"),
                         (3, D(2026, 3, 20), D(2026, 4, 15), "10")])
    out = periods.customer_activity_monthly(subs, D(2026, 1, 1), D(2026, 5, 1)).orderBy("month").collect()
    got = [(r.active_customers, r.new_customers, r.churned_customers, r.net_change) for r in out]
    assert got == [(1, 1, 0, 1), (2, 1, 0, 1), (3, 1, 1, 0), (2, 0, 1, -1), (1, 0, 0, 0)]


def test_boundary_churn_example(spark):
    subs = _subs(spark, [(1, D(2026, 1, 1), D(2026, 3, 15), "1"), (2, D(2026, 1, 1), None, "1"),
                         (3, D(2026, 2, 10), D(2026, 4, 20), "1")])
    out = churn.boundary_churn(subs, D(2026, 1, 1), D(2026, 4, 30)).orderBy("month").collect()
    assert [(r.active_users, r.churned_users) for r in out] == [(2, 0), (2, 0), (3, 1), (2, 1)]


def test_contract_churn_renewal_does_not_churn(spark):
    subs = _subs(spark, [(1, D(2025, 1, 1), D(2025, 1, 31), "1"), (1, D(2025, 2, 1), None, "1")])
    out = churn.contract_churn(subs).collect()
    assert [(r.month, r.active_customers, r.churned_customers) for r in out] == [(D(2025, 1, 1), 1, 0)]
    gap = _subs(spark, [(1, D(2025, 1, 1), D(2025, 1, 31), "1"), (1, D(2025, 3, 1), D(2025, 3, 31), "1")])
    rows = churn.contract_churn(gap).orderBy("month").collect()
    assert [(r.active_customers, r.churned_customers) for r in rows] == [(1, 0), (0, 1), (1, 0)]
    assert rows[1].churn_rate == 1.0 and rows[2].churn_rate is None


def test_consecutive_retention_gap_breaks_retention(spark):
    subs = _subs(spark, [(1, D(2025, 1, 1), D(2025, 1, 30), "1"), (1, D(2025, 3, 1), None, "1")])
    (row,) = retention.consecutive_retention(subs).collect()
    assert (row.total_customers, row.retained_month_1, row.retained_month_2, row.retained_month_3) == (1, 0, 0, 0)


def test_next_month_retention_and_activity_churn_example(spark):
    ev = _events(spark, [(u, T(2026, 1, 5), "view", None) for u in (1, 2, 3)]
                 + [(u, T(2026, 2, 5), "view", None) for u in (1, 3, 4)])
    out = retention.next_month_retention(ev).orderBy("month").collect()
    assert [(r.active_users, r.retained_users, r.churned_users) for r in out] == [(3, 2, 1), (3, 0, 3)]
    ch = churn.activity_churn(ev).orderBy("month").collect()
    assert [(r.active_users, r.churned_users) for r in ch] == [(3, 1), (3, 3)]


def test_lifecycle_splits_add_up(spark):
    ev = _events(spark, [(1, T(2026, 1, 5), "a", None), (1, T(2026, 2, 5), "a", None), (2, T(2026, 1, 9), "a", None),
                         (2, T(2026, 4, 1), "a", None), (3, T(2026, 4, 2), "a", None), (None, T(2026, 4, 2), "a", None)])
    out = {r.month: r for r in churn.growth_accounting(ev).collect()}
    april = out[D(2026, 4, 1)]
    assert (april.new_users, april.returning_users, april.resurrected_users) == (1, 0, 1)
    assert out[D(2026, 3, 1)].churned_users == 1 and out[D(2026, 3, 1)].active_users == 0
    for r in out.values():
        assert r.new_users + r.returning_users + r.resurrected_users == r.active_users


def _purchases(spark, rows):
    return spark.createDataFrame(
        [Row(purchase_id=i, user_id=u, order_date=d, revenue=None if r is None else Decimal(r))
         for i, (u, d, r) in enumerate(rows, 1)],
        "purchase_id bigint, user_id bigint, order_date date, revenue decimal(18,2)",
    )


def test_cohort_retention_is_sparse(spark):
    p = _purchases(spark, [(1, D(2024, 1, 10), "1"), (1, D(2024, 1, 25), "1"), (1, D(2024, 2, 8), "1"),
                           (1, D(2024, 4, 2), "1")])
    out = retention.cohort_retention(p).orderBy("months_since_signup").collect()
    assert [r.months_since_signup for r in out] == [0, 1, 3]
    assert out[0].cohort_month == "2024-01" and out[0].retention_rate == 1.0


def test_ltv_curve_dense_and_sparse(spark):
    p = _purchases(spark, [(1, D(2024, 1, 5), "100"), (1, D(2024, 2, 10), "50"), (1, D(2024, 2, 20), "30"),
                           (1, D(2024, 4, 2), "20")])
    dense = revenue.ltv_curve(p, dense=True).orderBy("months_since_signup").collect()
    assert [r.cumulative_ltv for r in dense] == [Decimal("100.00"), Decimal("180.00"), Decimal("180.00"),
                                                  Decimal("200.00")]
    sparse = revenue.ltv_curve(p, dense=False).orderBy("months_since_signup").collect()
    assert [r.months_since_signup for r in sparse] == [0, 1, 3]


def test_dau_rolling_avg_example(spark):
    ev = _events(spark, [(1, T(2026, 7, 1, 9), "a", None), (1, T(2026, 7, 1, 10), "a", None),
                         (2, T(2026, 7, 1, 11), "a", None), (1, T(2026, 7, 3), "a", None),
                         (3, T(2026, 7, 3), "a", None), (2, T(2026, 7, 4), "a", None)])
    out = periods.dau_rolling_avg(ev).orderBy("event_date").collect()
    assert [r.daily_active_users for r in out] == [2, 0, 2, 1]
    assert [round(r.rolling_avg_dau, 4) for r in out] == [2.0, 1.0, 1.3333, 1.25]


def test_sessions_gap_boundaries(spark):
    base = T(2026, 1, 1, 8)
    ev = _events(spark, [
        (1, base, "view", "f1"),
        (1, base + dt.timedelta(minutes=30), "click", "f1"),  # exactly 30 minutes: same session
        (1, base + dt.timedelta(minutes=60, microseconds=1), "purchase", "f2"),  # 30 min + 1 us: new session
        (1, base + dt.timedelta(minutes=60, microseconds=1), "view", None),  # tied time: same session
        (2, base, None, None),
    ])
    out = sessions.session_metrics(ev).orderBy("user_id", "session_number").collect()
    assert [(r.user_id, r.session_number, r.total_events, r.distinct_files) for r in out] == [
        (1, 1, 2, 1), (1, 2, 2, 1), (2, 1, 0, 0)]
    assert out[0].duration_minutes == 30.0 and out[2].duration_minutes == 0.0
    share = sessions.session_share_with_event(ev).first().session_share
    assert abs(share - 1 / 3) < 1e-12


def test_before_after_marker(spark):
    base = T(2026, 1, 1)
    rows = []
    for k, (name, n) in enumerate([("view", 2), ("purchase", 1), ("view", 3), ("purchase", 1)]):
        for j in range(n):
            rows.append((1, base + dt.timedelta(hours=k, minutes=j), name, None))
    out = sessions.before_after_marker(_events(spark, rows)).collect()
    assert [(r.avg_events_before, r.avg_events_after) for r in out] == [(2.0, 2.0)]


def test_funnel_ordered_needs_order(spark):
    base = T(2026, 1, 1)
    ev = _events(spark, [
        (1, base, "view", None), (1, base, "click", None), (1, base + dt.timedelta(1), "purchase", None),
        (2, base + dt.timedelta(1), "view", None), (2, base, "click", None), (2, base + dt.timedelta(2), "purchase", None),
    ])
    (row,) = sessions.funnel_ordered(ev).collect()
    assert (row.step1_users, row.step2_users, row.step3_users) == (2, 1, 1)
    assert row.step1_to_step2_rate == 0.5
    (free,) = sessions.funnel_unordered(ev).collect()
    assert (free.step1_users, free.step2_users, free.step3_users) == (2, 2, 2)


def _payments(spark, rows):
    return spark.createDataFrame(
        [Row(txn_id=t, merchant_id=m, customer_id=1, created_at=c, amount=Decimal(a), currency=cur,
             payment_method="card", status=st) for t, m, c, a, cur, st in rows],
        "txn_id bigint, merchant_id bigint, customer_id bigint, created_at timestamp_ntz, amount decimal(18,2), "
        "currency string, payment_method string, status string",
    )


def test_authorization_outcomes_ties_missing_fx_and_drop_alert(spark):
    jan, feb = T(2024, 1, 10), T(2024, 2, 10)
    pay = _payments(spark, [(1, 7, jan, "100", "EUR", "authorized"), (2, 7, jan, "50", "USD", "authorized"),
                            (3, 7, jan, "10", "GBP", "declined"), (4, 7, feb, "20", "EUR", "authorized"),
                            (5, 7, feb, "30", "EUR", "declined")])
    ev = spark.createDataFrame(
        [Row(transaction_id=1, event_time=jan, event_type="authorized", reason_code=None),
         Row(transaction_id=1, event_time=jan, event_type="failed", reason_code="x"),  # tie: authorized wins
         Row(transaction_id=2, event_time=jan, event_type="authorized", reason_code=None),
         Row(transaction_id=3, event_time=jan, event_type="authorized", reason_code=None),
         Row(transaction_id=3, event_time=jan + dt.timedelta(hours=1), event_type="failed", reason_code="y"),
         Row(transaction_id=4, event_time=feb, event_type="authorized", reason_code=None)],
        "transaction_id bigint, event_time timestamp_ntz, event_type string, reason_code string",
    )
    fx = spark.createDataFrame([Row(rate_date=D(2024, 1, 11), currency="USD", rate_to_eur=Decimal("0.9"))],
                               "rate_date date, currency string, rate_to_eur decimal(12,6)")
    monthly = payments.authorization_monthly(pay, ev, fx).orderBy("month").collect()
    assert [(r.attempted_transactions, r.authorized_transactions) for r in monthly] == [(3, 2), (2, 1)]
    # The USD amount has no rate on its exact day, so only the EUR amount counts.
    assert monthly[0].processed_volume == Decimal("100")
    alerts = payments.rate_drop_alerts(payments.authorization_monthly(pay, ev, fx)).collect()
    assert len(alerts) == 1 and abs(alerts[0].authorization_rate_change_pp - (50 - 200 / 3)) < 1e-9
    rec = {r.month: r for r in payments.volume_reconciliation(pay, ev).collect()}
    assert rec[D(2024, 1, 1)].correct_authorized_volume == Decimal("150.00")
    assert rec[D(2024, 1, 1)].naive_authorized_volume == Decimal("160.00")


def test_drop_of_exactly_five_points_is_not_reported(spark):
    monthly = spark.createDataFrame(
        [(1, D(2024, 1, 1), 0.9), (1, D(2024, 2, 1), 0.85), (1, D(2024, 3, 1), 0.79)],
        "merchant_id bigint, month date, authorization_rate double",
    )
    out = payments.rate_drop_alerts(monthly).collect()
    assert [(r.month, round(r.authorization_rate_change_pp, 6)) for r in out] == [(D(2024, 3, 1), -6.0)]


def test_status_rates_rounding(spark):
    c = T(2024, 1, 1)
    pay = _payments(spark, [(i, 20, c, "1", "EUR", s) for i, s in
                            enumerate(["authorized", "authorized", "authorized", "chargeback"], 1)]
                    + [(10 + i, 20, c, "1", "EUR", "authorized") for i in range(2)]
                    + [(30, 20, c, "1", "EUR", None), (40, 30, c, "1", "EUR", "authorized")])
    (row,) = payments.status_rates(pay).collect()
    assert (row.merchant_id, row.total_transaction_count, row.authorization_rate, row.chargeback_rate) == (
        20, 7, 71.43, 20.0)


def _stock(spark, rows):
    return spark.createDataFrame(
        [Row(sku=s, inventory_date=d, inventory_qty=q, recorded_at=T(d.year, d.month, d.day, 12) + dt.timedelta(minutes=k))
         for k, (s, d, q) in enumerate(rows)],
        "sku string, inventory_date date, inventory_qty int, recorded_at timestamp_ntz",
    )


def test_latest_and_previous_example(spark):
    s = _stock(spark, [("A", D(2026, 1, 1), 100), ("A", D(2026, 1, 2), 90), ("A", D(2026, 1, 3), 80),
                       ("B", D(2026, 1, 1), 50), ("B", D(2026, 1, 2), 60)])
    out = patterns.latest_with_previous(s, ["sku"], ["inventory_date", "recorded_at"], "inventory_qty")
    assert sorted((r.sku, r.latest, r.previous) for r in out.collect()) == [("A", 80, 90), ("B", 60, 50)]
    latest = patterns.latest_per_key(s, ["sku"], ["inventory_date", "recorded_at"]).orderBy("sku").collect()
    assert [(r.sku, r.inventory_qty) for r in latest] == [("A", 80), ("B", 60)]


def test_streaks_example(spark):
    s = _stock(spark, [("A", D(2026, 1, d), q) for d, q in zip(range(1, 7), [0, 0, 0, 15, 0, 0])])
    zero = s.where(F.col("inventory_qty") == 0)
    out = patterns.streaks(zero, ["sku"], "inventory_date").orderBy("start_date").collect()
    assert [(r.start_date, r.end_date, r.days) for r in out] == [(D(2026, 1, 1), D(2026, 1, 3), 3),
                                                                 (D(2026, 1, 5), D(2026, 1, 6), 2)]


def test_ytd_and_growth_example(spark):
    m = spark.createDataFrame([("X", D(2026, 1, 1), Decimal(1000)), ("X", D(2026, 2, 1), Decimal(1200)),
                               ("X", D(2026, 3, 1), Decimal(1500)), ("X", D(2027, 1, 1), Decimal(300))],
                              "country string, month date, monthly decimal(38,2)")
    out = patterns.ytd_and_growth(m, ["country"]).orderBy("month").collect()
    assert [r.ytd_running for r in out] == [Decimal(1000), Decimal(2200), Decimal(3700), Decimal(300)]
    assert [None if r.mom is None else round(r.mom, 6) for r in out] == [None, 0.2, 0.25, -0.8]
    cal = patterns.ytd_and_growth(m, ["country"], previous="calendar").orderBy("month").collect()
    assert cal[3].mom is None


def test_rolling_avg_decimal_example(spark):
    d = spark.createDataFrame([(1, D(2026, 1, 1), Decimal("62.4")), (1, D(2026, 1, 2), Decimal("58.1"))],
                              "server_id int, usage_date date, cpu decimal(9,2)")
    out = patterns.rolling_avg(d, ["server_id"], "usage_date", "cpu").orderBy("usage_date").collect()
    assert [r.rolling_avg for r in out] == [Decimal("62.40"), Decimal("60.25")]


def test_top_n_tie_modes(spark):
    v = spark.createDataFrame([("g", i, Decimal(x)) for i, x in enumerate([1000, 900, 900, 800, 700], 1)]
                              + [("h", 9, Decimal(5))], "grp string, item bigint, value decimal(38,2)")

    def items(**kw):
        return sorted((r.grp, r.item) for r in patterns.top_n_per_group(v, ["grp"], "item", "value", **kw).collect())

    assert items(n=3, ties="dense_rank") == [("g", 1), ("g", 2), ("g", 3), ("g", 4), ("h", 9)]
    assert items(n=3, ties="rank") == [("g", 1), ("g", 2), ("g", 3), ("h", 9)]
    assert items(n=3, ties="row_number") == [("g", 1), ("g", 2), ("g", 3), ("h", 9)]
    assert items(n=2, ties="dense_rank", only_nth=True) == [("g", 2), ("g", 3)]


def test_swap_pairs_by_position_and_id(spark):
    df = spark.createDataFrame([(i, f"n{i}") for i in range(2, 7)], "id bigint, name string")
    pos = {r.original_id: r.swapped_id for r in patterns.swap_pairs(df, "id", "name").collect()}
    assert pos == {2: 3, 3: 2, 4: 5, 5: 4, 6: 6}
    by_id = {r.original_id: r.swapped_id for r in patterns.swap_pairs(df, "id", "name", by="id").collect()}
    assert by_id == {2: 2, 3: 4, 4: 3, 5: 6, 6: 5}


def test_median_rows_odd_and_even_groups(spark):
    rows = [(1, "A", 10), (2, "A", 30), (3, "A", 20), (4, "A", 20), (5, "B", 7), (6, "B", 5), (7, "B", 9),
            (8, None, 1)]
    df = spark.createDataFrame(rows, "employee_id bigint, company string, salary int")
    out = sorted(r.employee_id for r in patterns.median_rows(df, ["company"], "salary", "employee_id").collect())
    assert out == [3, 4, 5, 8]


def test_hierarchy_root_cycle_and_null_name(spark):
    org = spark.createDataFrame(
        [(1, 1, "Root"), (2, 1, "Ann"), (3, 2, None), (4, 3, "Cy"), (5, 2, "Di"), (6, 7, "Ed"), (7, 6, "Fi"),
         (8, 99, "Gus"), (9, None, "Hal")],
        "employee_id bigint, manager_id bigint, name string",
    )
    d = {r.employee_id: (r.level, r.hierarchy_path) for r in hierarchy.descendants(org, 1).collect()}
    assert d == {2: (1, "Ann"), 3: (2, None), 4: (3, None), 5: (2, "Ann > Di")}
    span = {r.employee_id: (r.level, r.direct_reports, r.total_reports)
            for r in hierarchy.org_levels_and_span(org, 1).collect()}
    assert span[1] == (0, 1, 4) and span[2] == (1, 2, 3) and span[4] == (3, 0, 0)
    chains = {r.employee_id: (list(r.chain), r.chain_end) for r in hierarchy.manager_chain(org).collect()}
    assert chains[1] == ([], "root") and chains[4] == ([3, 2, 1], "root")
    assert chains[6] == ([7, 6], "cycle") and chains[8] == ([], "unknown_manager") and chains[9] == ([], "no_manager")


def test_activation_window_boundaries(spark):
    users = spark.createDataFrame(
        [(1, 1, D(2026, 3, 1)), (2, 1, D(2026, 3, 1)), (3, 1, D(2026, 3, 1)), (4, 1, D(2026, 3, 1)), (5, 1, D(2026, 3, 2))],
        "user_id bigint, account_id bigint, signup_date date",
    )
    ev = _events(spark, [
        (1, T(2026, 3, 8, 0, 0), "file_created", "f"),  # day 7 at 00:00: inside
        (2, T(2026, 3, 8, 0, 1), "file_created", "f"),  # day 7 at 00:01: outside
        (3, T(2026, 2, 28, 23, 59), "file_created", "f"),  # before signup: outside
        (4, T(2026, 3, 1, 0, 0), "file_created", "f"),  # signup instant: inside
        (4, T(2026, 3, 5), "file_shared", "f"),
        (5, T(2026, 3, 2, 12), "File_created", "f"),  # name differs in case: not the event
    ])
    out = {r.signup_month: r for r in retention.activation_rate(users, ev).collect()}
    assert (out[D(2026, 3, 1)].signed_up_users, out[D(2026, 3, 1)].activated_users) == (5, 2)
    both = retention.activation_all_events(users, ev).first()
    assert both.activated_users == 1


def test_day_n_retention_day_zero_and_window_end(spark):
    users = spark.createDataFrame([(1, 1, D(2026, 1, 1)), (2, 1, D(2026, 1, 1)), (3, 1, D(2026, 1, 1))],
                                  "user_id bigint, account_id bigint, signup_date date")
    ev = _events(spark, [(1, T(2026, 1, 1, 9), "view", None), (2, T(2026, 1, 8, 23, 59), "view", None),
                         (3, T(2026, 1, 9, 0, 0), "view", None)])
    (from1,) = retention.day_n_retention(users, ev, 1, 7).collect()
    (from0,) = retention.day_n_retention(users, ev, 0, 7).collect()
    assert (from1.cohort_size, from1.retained_users) == (3, 1)
    assert from0.retained_users == 2


def test_weekly_retention_weeks_start_on_monday(spark):
    # 2026-01-04 is a Sunday, 2026-01-05 a Monday.
    ev = _events(spark, [(1, T(2026, 1, 4, 23), "view", None), (1, T(2026, 1, 5, 1), "view", None),
                         (1, T(2026, 1, 19), "view", None)])
    (row,) = retention.weekly_retention(ev).collect()
    assert row.signup_week == D(2025, 12, 29)
    assert (row.retained_week_1, row.retained_week_2, row.retained_week_3) == (1, 0, 1)


def test_accounts_that_end_before_the_range_churn_in_its_first_month(spark):
    subs = _subs(spark, [(1, D(2023, 11, 5), D(2023, 12, 20), "10"), (2, D(2023, 12, 1), None, "5"), (3, D(2023, 10, 1), D(2023, 11, 30), "7")])
    calendar = spark.createDataFrame([(D(2024, m, 1), D(2024, m, 1)) for m in (1, 2)], "cal_date date, cal_month date")
    found = {r["month"]: r["churned_accounts"] for r in revenue.saas_monthly_metrics(subs, calendar).collect()}
    assert found == {D(2024, 1, 1): 1, D(2024, 2, 1): 0}
    accounts = spark.createDataFrame([(a, "NA") for a in (1, 2, 3)], "account_id long, region string")
    rows = revenue.subscription_revenue_summary(accounts, subs, D(2024, 1, 1), D(2024, 2, 28)).orderBy("month").collect()
    assert [(r["month"], r["active_accounts"], r["churned_accounts"]) for r in rows] == [(D(2024, 1, 1), 1, 1), (D(2024, 2, 1), 1, 0)]
