"""Loading raw extracts into clean, idempotent tables, with bad rows set aside.

Each loader takes the raw DataFrames and an output folder, writes its tables
under that folder and returns the clean table read back.  Rows that fail a
rule go to a ``quarantine`` table with the rule broken in ``reason``.  All
writes go through ``ledgerlens.sources.sinks``, so running a loader again on
the same input, or after a stopped run, leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerlens.functions.dates import day_of
from ledgerlens.operators.patterns import latest_per_key
from ledgerlens.operators.sessions import label_sessions, session_summary
from ledgerlens.sources import clean, sinks
from ledgerlens.sources.scratch import checkpointed
from ledgerlens.sources.tables import SCHEMAS

EVENT_COLUMNS = ["event_id", "user_id", "event_time", "event_name", "file_id", "props", "ingested_at"]


def _with_event_date(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("event_date", DateType(), True)])


def first_copies(events: DataFrame) -> DataFrame:
    """Each event_id once, as its earliest-arriving copy, with every event column."""
    return clean.earliest_copies(events, "event_id", "ingested_at", EVENT_COLUMNS)


def ingest_app_events(raw: DataFrame, out: str) -> DataFrame:
    """Clean product events into ``<out>/events`` partitioned by ``event_date``.

    Rows without user, time or name go to ``<out>/quarantine``.  Repeats and
    re-deliveries of an event_id count once, keeping the earliest arrival.
    New events are appended only when their (event_date, event_id) is not in
    the table yet.
    """
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("event_time").isNull(), F.lit("null_event_time"))
        .when(F.col("event_name").isNull(), F.lit("null_event_name"))
    )
    tagged = raw.select(*EVENT_COLUMNS).withColumn("reason", reason)
    bad = tagged.where(F.col("reason").isNotNull()).dropDuplicates(["event_id", "ingested_at", "reason"])
    sinks.append_new(bad, f"{out}/quarantine", ["event_id", "ingested_at", "reason"])
    good = first_copies(tagged.where(F.col("reason").isNull()).drop("reason"))
    good = good.withColumn("event_date", day_of("event_time"))
    sinks.append_new(good, f"{out}/events", ["event_date", "event_id"], partition_by=["event_date"])
    schema = _with_event_date(SCHEMAS["app_events"])
    return sinks.read_loads(raw.sparkSession, f"{out}/events", schema)


def ingest_payment_events(events: DataFrame, payments: DataFrame, out: str) -> DataFrame:
    """Distinct authorization events of known transactions with a type, into ``<out>/events``.

    Exact repeats count once; ties and several events per transaction are all
    kept.  Events of unknown transactions or without a type are quarantined.
    """
    cols = SCHEMAS["payment_events"].fieldNames()
    known = payments.select(F.col("txn_id").alias("transaction_id")).distinct().withColumn("_known", F.lit(True))
    flagged = events.select(*cols).dropDuplicates().join(known, "transaction_id", "left")
    reason = F.when(F.col("event_type").isNull(), F.lit("null_event_type")).when(
        F.col("_known").isNull(), F.lit("unknown_transaction")
    )
    tagged = flagged.withColumn("reason", reason).drop("_known")
    sinks.append_new(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine", [*cols, "reason"])
    good = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("event_date", day_of("event_time"))
    sinks.append_new(good, f"{out}/events", cols)
    schema = _with_event_date(SCHEMAS["payment_events"])
    return sinks.read_loads(events.sparkSession, f"{out}/events", schema)


def validate_subscriptions(subs: DataFrame, accounts: DataFrame, out: str) -> DataFrame:
    """One row per valid subscription (plus ``is_open``) into ``<out>/subscriptions``.

    Rules, in order: an id with differing rows (all its rows are quarantined),
    an end before the start, a missing price, an unknown account.
    """
    cols = SCHEMAS["subscriptions"].fieldNames()
    distinct = subs.select(*cols).dropDuplicates()
    variants = distinct.groupBy("subscription_id").agg(F.count("*").alias("_variants"))
    known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
    flagged = distinct.join(variants, "subscription_id").join(known, "account_id", "left")
    reason = (
        F.when(F.col("_variants") > 1, F.lit("conflicting_rows"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start"))
        .when(F.col("monthly_price").isNull(), F.lit("null_monthly_price"))
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
    )
    tagged = flagged.withColumn("reason", reason).select(*cols, "reason")
    sinks.write_snapshot(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    good = tagged.where(F.col("reason").isNull()).select(*cols, F.col("end_date").isNull().alias("is_open"))
    return sinks.write_snapshot(good, f"{out}/subscriptions")


def load_fx_rates(fx: DataFrame, calendar: DataFrame, out: str) -> DataFrame:
    """One rate per (day, currency) into ``<out>/rates``, conflicts quarantined, gaps reported.

    ``<out>/missing_days`` lists, per currency, the calendar dates without a
    rate.  It is built per currency from the calendar's date range and kept
    to the dates in ``calendar``.
    """
    distinct = fx.select("rate_date", "currency", "rate_to_eur").dropDuplicates()
    variants = distinct.groupBy("rate_date", "currency").agg(F.count("*").alias("_n"))
    flagged = distinct.join(variants, ["rate_date", "currency"])
    sinks.write_snapshot(
        flagged.where(F.col("_n") > 1).drop("_n").withColumn("reason", F.lit("conflicting_rates")),
        f"{out}/quarantine",
    )
    rates = sinks.write_snapshot(flagged.where(F.col("_n") == 1).drop("_n"), f"{out}/rates")
    days = calendar.select(F.col("cal_date").alias("rate_date")).distinct()
    lo, hi = days.agg(F.min("rate_date")).scalar(), days.agg(F.max("rate_date")).scalar()
    expected = (
        distinct.select("currency")
        .distinct()
        .select("currency", F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))).alias("rate_date"))
        .join(days, "rate_date", "left_semi")
    )
    missing = expected.join(rates.select("rate_date", "currency"), ["rate_date", "currency"], "left_anti")
    sinks.write_snapshot(missing.select("currency", "rate_date"), f"{out}/missing_days")
    return rates.select("rate_date", "currency", "rate_to_eur")


def transaction_final_status(payments: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Keep ``<out>/status`` -- each transaction's final outcome -- up to date by merge on txn_id.

    New distinct events are appended to ``<out>/events``; the transactions they
    touch, and transactions not in the status table yet, are recomputed from
    all their stored events and merged into the status table.  A rerun with no
    new input recomputes nothing and leaves the table as it is.
    """
    spark = payments.sparkSession
    cols = SCHEMAS["payment_events"].fieldNames()
    store, schema = f"{out}/events", SCHEMAS["payment_events"]
    sinks.append_new(events.select(*cols).dropDuplicates(), store, cols)
    loads, stored = sinks.load_count(spark, store), sinks.read_loads(spark, store, schema)
    new_events = sinks.read_loads(spark, store, schema, sinks.covered_loads(spark, f"{out}/status"))
    txns = payments.select("txn_id").distinct()
    current = sinks.read_snapshot(spark, f"{out}/status", ["txn_id"])
    touched = new_events.select(F.col("transaction_id").alias("txn_id"))
    if current is not None:
        touched = touched.unionByName(sinks.anti_join_keys(txns, current, ["txn_id"]))
    else:
        touched = touched.unionByName(txns)
    touched = touched.distinct().join(txns, "txn_id", "left_semi").transform(checkpointed)
    if current is not None and touched.isEmpty():
        return current
    from ledgerlens.functions.status import final_status

    status = final_status(
        stored.join(touched.withColumnRenamed("txn_id", "transaction_id"), "transaction_id", "left_semi")
    ).withColumnRenamed("transaction_id", "txn_id")
    updates = touched.join(status, "txn_id", "left").select(
        "txn_id",
        "final_time",
        F.coalesce("is_authorized", F.lit(False)).alias("is_authorized"),
        F.coalesce("authorized_events", F.lit(0)).cast("long").alias("authorized_events"),
    )
    return sinks.merge_snapshot(updates, f"{out}/status", ["txn_id"], loads=loads)


def upsert_current_stock(snapshots: DataFrame, out: str) -> DataFrame:
    """Merge stock snapshots into ``<out>/current``: one row per sku, latest date then latest record.

    A later snapshot replaces the stored row and an older one never does, so
    loading batches in any order gives the same table.
    """
    spark = snapshots.sparkSession
    cols = ["sku", "inventory_date", "inventory_qty", "recorded_at"]
    order = ["inventory_date", "recorded_at"]
    batch = latest_per_key(snapshots.select(*cols).dropDuplicates(), ["sku"], order)
    current = sinks.read_snapshot(spark, f"{out}/current", ["sku"])
    if current is not None:
        touched = current.join(batch.select("sku"), "sku", "left_semi").select(*cols)
        batch = latest_per_key(batch.unionByName(touched), ["sku"], order)
    return sinks.merge_snapshot(batch, f"{out}/current", ["sku"]).select(*cols)


def build_sessions_table(events: DataFrame, out: str, gap_minutes: int = 30) -> DataFrame:
    """Refresh ``<out>/sessions`` from product events, rewriting only the users with new events.

    New events of identified users (each event_id once) are appended to
    ``<out>/events``; every user with events that the sessions table does not
    cover yet, also from a run that stopped early, has all sessions recomputed from
    the stored events, so a late event that bridges or splits sessions
    renumbers them exactly as a full rebuild would.
    """
    spark = events.sparkSession
    valid = first_copies(events.where(F.col("user_id").isNotNull()).select(*EVENT_COLUMNS))
    store, schema = f"{out}/events", SCHEMAS["app_events"]
    sinks.append_new(valid.select(*schema.fieldNames()), store, ["event_id"])
    loads, affected = sinks.load_count(spark, store), sinks.read_loads(spark, store, schema)
    current = sinks.read_snapshot(spark, f"{out}/sessions", ["user_id"])
    if current is not None:
        covered = sinks.covered_loads(spark, f"{out}/sessions")
        users = sinks.read_loads(spark, store, schema, covered).select("user_id").distinct()
        if users.isEmpty():
            return current
        affected = affected.join(users, "user_id", "left_semi")
    sessions = session_summary(label_sessions(affected, gap_minutes, event_id=None)).select(
        "user_id", "session_number", "session_start", "session_end", "duration_minutes", "event_count"
    )
    return sinks.merge_snapshot(sessions, f"{out}/sessions", ["user_id"], loads=loads)
