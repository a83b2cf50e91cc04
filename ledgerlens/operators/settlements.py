"""What happens to payments after their authorization, from the log of settlement changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import epoch_micros, month_of
from ledgerlens.sources import clean
from ledgerlens.sources.scratch import stage

_MONEY = "decimal(38,2)"
_HOUR_US = 3_600_000_000
_DAY_US = 24.0 * _HOUR_US


def merchant_balances(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Per merchant, currency and month: amounts that became authorized, those that ceased to be, and the balance so far.

    A payment stands while its latest known status is ``authorized``. Each change that begins or ends
    this is booked in its own month; other changes are not. NULL amounts are booked as 0.
    """
    log = changes.where(F.col("status").isNotNull()).dropDuplicates(["change_id"])
    stands = F.col("status") == "authorized"
    stood = F.coalesce(F.lag(stands).over(Window.partitionBy("txn_id").orderBy("changed_at", "change_id")), F.lit(False))
    booked = log.select("txn_id", month_of("changed_at").alias("month"), stands.alias("credit"), stood.alias("stood"))
    paid = clean.payments(payments).select("txn_id", "merchant_id", "currency", F.coalesce("amount", F.lit(0)).alias("amount"))
    booked = booked.where("credit != stood").join(paid, "txn_id")
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)).cast(_MONEY)
    months = booked.groupBy("merchant_id", "currency", "month").agg(
        total(F.col("credit")).alias("credited"), total(~F.col("credit")).alias("debited")
    )
    so_far = Window.partitionBy("merchant_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", F.sum(F.col("credited") - F.col("debited")).over(so_far).cast(_MONEY))


def _medians(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """Exact ``median`` of a whole-number ``value`` for each of ``keys``.

    Values are counted in steps of ``width``. Only those in the step or steps that hold the
    middle are put in order, so a key with a large share of all rows doesn't end up in one task.
    """
    rows = rows.select(*keys, value, F.floor(F.col(value) / F.lit(width)).alias("step"))
    group = Window.partitionBy(*keys)
    counts = rows.groupBy(*keys, "step").agg(F.count("*").alias("n"))
    counts = counts.withColumns(
        {"before": F.sum("n").over(group.orderBy("step")) - F.col("n"), "total": F.sum("n").over(group)}
    )
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = counts.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*keys, "step").orderBy(value))
    placed = rows.join(middle, [*keys, "step"]).withColumn("place", place)
    return placed.where(F.col("place").between(low, high)).groupBy(*keys).agg(F.avg(value).alias("median"))


def merchant_settlement_delay(payments: DataFrame, events: DataFrame, changes: DataFrame) -> DataFrame:
    """Per merchant and outcome: how many payments were refunded or charged back, and how long after their first authorization.

    Only a payment's first reversal at or after that authorization counts.
    """
    authorized = events.where(F.col("event_type") == "authorized").groupBy(F.col("transaction_id").alias("txn_id"))
    authorized = authorized.agg(F.min("event_time").alias("authorized_at"))
    reversals = changes.where(F.col("status").isin("refunded", "chargeback")).join(authorized, "txn_id")
    reversals = reversals.where("changed_at >= authorized_at").groupBy("txn_id", "authorized_at")
    reversals = reversals.agg(F.min(F.struct("changed_at", "change_id", "status")).alias("first"))
    took = epoch_micros("first.changed_at") - epoch_micros("authorized_at")
    paid = clean.payments(payments).select("txn_id", "merchant_id")
    delays = paid.join(reversals, "txn_id").select("merchant_id", F.col("first.status").alias("outcome"), took.alias("took"))
    delays = stage(delays, "delays")
    keys = ["merchant_id", "outcome"]
    days = lambda micros: F.col(micros) / F.lit(_DAY_US)
    totals = delays.groupBy(*keys).agg(
        F.count("*").alias("reversed_payments"), F.avg(days("took")).alias("avg_days"), F.max("took").alias("longest")
    )
    return totals.join(_medians(delays, keys, "took", _HOUR_US), keys).select(
        *keys, "reversed_payments", "avg_days", days("median").alias("median_days"), days("longest").alias("max_days")
    )
