"""Streaming deduplication, sessionization, daily actives, authorization rates and unanswered payments.

Exactly-once output: every ``foreachBatch`` handler writes what batch ``n``
produces into a folder of its own and skips a batch that is already committed,
so a batch replayed after a restart does nothing twice.
Handlers whose output is current state (sessions, rates) merge it into a
snapshot table (``ledgerlens.sources.sinks``) instead; replaying such a batch
recomputes the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from ledgerlens.functions.dates import day_of
from ledgerlens.sources import clean, ingest, sinks
from ledgerlens.sources.scratch import checkpointed
from ledgerlens.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of raw table ``name`` under ``root`` with its declared schema.

    ``root`` may hold one file per table (``<name>.parquet``) or a folder of
    arriving files named ``<name>*.parquet``; files are taken in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Run ``stream`` through ``handler`` until the source has no more data, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def dedup_events(stream: DataFrame, out: str, checkpoint: str, redelivery_hours: int = 2) -> DataFrame:
    """Emit each event_id once, as its earliest-arriving copy, into ``<out>/events``.

    Within a batch the earliest copy wins (``first_copies``); across batches a
    copy is dropped when its event_id was written by an earlier batch.  Since
    re-deliveries arrive at most ``redelivery_hours`` after the first copy,
    only earlier output that arrived within that horizon is consulted, which
    the ``ingested_at`` filter prunes at the scan.
    """
    table = f"{out.rstrip('/')}/events"
    spark = stream.sparkSession
    schema = SCHEMAS["app_events"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = ingest.first_copies(batch).transform(checkpointed)
        new = firsts
        horizon = firsts.agg(F.min("ingested_at")).first()[0]
        if horizon is not None:
            earlier = sinks.read_batches(spark, table, schema, before=batch_id).where(
                F.col("ingested_at") >= F.lit(horizon) - F.expr(f"interval {redelivery_hours} hours")
            )
            new = firsts.join(earlier.select("event_id"), "event_id", "left_anti")
        sinks.write_batch(new.select(*schema.fieldNames()), table, batch_id)

    run_to_end(stream, handle, checkpoint)
    return sinks.read_batches(spark, table, schema)


def sessionize_events(stream: DataFrame, out: str, checkpoint: str, gap_minutes: int = 30) -> DataFrame:
    """Maintain ``<out>/sessions`` as events arrive; late events re-session their users.

    Each batch is handed to ``build_sessions_table``: new events (each event_id
    once) join the event store, and every user with a new event has its
    sessions recomputed, so an event arriving days late merges or splits
    sessions exactly as a full rebuild would.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.build_sessions_table(batch, out, gap_minutes)

    run_to_end(stream, handle, checkpoint)
    current = sinks.read_snapshot(spark, f"{out.rstrip('/')}/sessions", ["user_id"])
    cols = ["user_id", "session_number", "session_start", "session_end", "event_count"]
    if current is None:
        return spark.createDataFrame([], "user_id bigint, session_number bigint, session_start timestamp_ntz, session_end timestamp_ntz, event_count bigint")
    return current.select(*cols)


def daily_active_users(stream: DataFrame, out: str, checkpoint: str, lateness: str = "11 days") -> DataFrame:
    """Exact distinct users per event date, updated as late rows arrive.

    (user, day) pairs are deduplicated in Spark's state store with an
    event-time watermark of ``lateness``: ten days and one more, because it runs
    on the start of the day. So state for a day is dropped once
    no more rows for it can arrive.  Each batch writes the count of its new
    pairs per day; the daily total is the sum over batches.
    """
    table = f"{out.rstrip('/')}/counts"
    spark = stream.sparkSession
    pairs = (
        stream.where(F.col("user_id").isNotNull())
        .select("user_id", F.date_trunc("day", F.col("event_time").cast("timestamp")).alias("day_start"))
        .withWatermark("day_start", lateness)
        .dropDuplicates(["user_id", "day_start"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("day_start").alias("day")).agg(F.count("*").alias("new_users"))
        sinks.write_batch(counts, table, batch_id)

    run_to_end(pairs, handle, checkpoint)
    counts = sinks.read_batches(spark, table, StructType().add("day", DateType()).add("new_users", LongType()))
    return counts.groupBy("day").agg(F.sum("new_users").cast("long").alias("dau"))


def authorization_rates(stream: DataFrame, payments: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per (merchant, day): transactions with events and those whose final outcome is authorized.

    Each transaction's outcome is a streaming aggregate (latest event time, an
    authorization at that time wins) kept in the state store and emitted in
    update mode whenever a later event changes it.  Each batch merges the
    changed outcomes into ``<out>/status`` and recomputes the (merchant, day)
    rows they touch in ``<out>/rates``.
    """
    spark = stream.sparkSession
    is_auth = F.coalesce(F.col("event_type") == "authorized", F.lit(False))
    outcomes = stream.groupBy("transaction_id").agg(
        F.max(F.struct(F.col("event_time").alias("t"), is_auth.alias("ok"))).alias("_last")
    )
    txns = clean.payments(payments).select(
        F.col("txn_id"), "merchant_id", day_of("created_at").alias("day")
    )
    status_path, rates_path = f"{out.rstrip('/')}/status", f"{out.rstrip('/')}/rates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            F.col("transaction_id").alias("txn_id"),
            F.col("_last")["t"].alias("final_time"),
            F.col("_last")["ok"].alias("is_authorized"),
        ).join(txns.select("txn_id"), "txn_id", "left_semi")
        changed = changed.transform(checkpointed)
        if changed.isEmpty():
            return
        status = sinks.merge_snapshot(changed, status_path, ["txn_id"])
        keys = txns.join(changed.select("txn_id"), "txn_id", "left_semi").select("merchant_id", "day").distinct()
        scoped = txns.join(keys, ["merchant_id", "day"], "left_semi").join(status, "txn_id")
        rates = scoped.groupBy("merchant_id", "day").agg(
            F.count("*").alias("attempted"), F.count_if("is_authorized").alias("authorized")
        )
        sinks.merge_snapshot(rates, rates_path, ["merchant_id", "day"])

    run_to_end(outcomes, handle, checkpoint, mode="update")
    rates = sinks.read_snapshot(spark, rates_path, ["merchant_id", "day"])
    if rates is None:
        return spark.createDataFrame([], "merchant_id bigint, day date, attempted bigint, authorized bigint, authorization_rate double")
    return rates.withColumn("authorization_rate", F.col("authorized") / F.col("attempted"))


#: The transaction id of markers, which no payment has.
_MARKER = -(1 << 63)


def _with_markers(stream: DataFrame, markers: DataFrame, id_col: str, time_col: str, delay: str) -> DataFrame:
    """``stream`` and the completeness markers, which carry a time but are no payments or events.

    Adds the watermark's column ``<time_col>_utc``: the time as an instant, whatever the session's time zone.
    """
    own = {id_col: F.lit(_MARKER), time_col: F.col("time")}
    rows = markers.select(*[own.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in stream.schema.fields])
    instant = F.concat(F.col(time_col).cast("string"), F.lit("Z")).cast("timestamp")
    return stream.union(rows).withColumn(f"{time_col}_utc", instant).withWatermark(f"{time_col}_utc", delay)


def unanswered_payments(
    payments: DataFrame,
    events: DataFrame,
    out: str,
    checkpoint: str,
    wait_minutes: int = 60,
    lateness_days: int = 10,
    complete_until: dt.datetime | None = None,
) -> DataFrame:
    """Payments without any authorization event from their creation to ``wait_minutes`` later, both ends included.

    ``payments`` and ``events`` are streams. Their outer join keeps a payment in Spark's state
    store until an event answers it, or until events of that time can't arrive any more: those come
    up to ``lateness_days`` after later ones. Only then is the payment written to ``<out>/unanswered``,
    once and for good; events leave the state store by the same watermark.

    Payments of the last days wait for later events. ``complete_until`` tells that both streams have
    delivered everything up to that time, and reports those as well; rows before it that arrive
    afterwards are ignored. Copies of a payment count once, and events without a payment are ignored.
    """
    spark = payments.sparkSession
    table, marks = f"{out.rstrip('/')}/unanswered", f"{out.rstrip('/')}/complete"
    mark = StructType().add("time", TimestampNTZType())
    if not sinks.exists(spark, marks):
        spark.createDataFrame([], mark).write.mode("append").parquet(marks)
    markers = spark.readStream.schema(mark).parquet(marks)

    delay = f"{lateness_days} days"
    paid = _with_markers(payments.select("txn_id", "merchant_id", "created_at", "amount"), markers, "txn_id", "created_at", delay)
    paid = paid.dropDuplicates(["txn_id", "created_at_utc"])
    tried = _with_markers(events.select("transaction_id", "event_time"), markers, "transaction_id", "event_time", delay)
    until = F.col("created_at_utc") + F.expr(f"interval {wait_minutes} minutes")
    in_time = F.col("event_time_utc").between(F.col("created_at_utc"), until)
    joined = paid.join(tried, (F.col("txn_id") == F.col("transaction_id")) & in_time, "left_outer")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Filters in the stream itself would reach the scans and remove the markers before the watermarks see them.
        missed = batch.where(F.col("transaction_id").isNull() & (F.col("txn_id") != _MARKER))
        sinks.write_batch(missed.select("txn_id", "merchant_id", "created_at", "amount"), table, batch_id)

    run_to_end(joined, handle, checkpoint)
    if complete_until is not None:
        beyond = complete_until + dt.timedelta(days=lateness_days, minutes=wait_minutes, seconds=1)
        spark.createDataFrame([(beyond,)], mark).write.mode("append").parquet(marks)
        run_to_end(joined, handle, checkpoint)
    schema = StructType([SCHEMAS["payments"][c] for c in ("txn_id", "merchant_id", "created_at", "amount")])
    return sinks.read_batches(spark, table, schema)
