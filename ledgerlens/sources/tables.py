"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (rather than inferring one per file) keeps the
types stable across extracts, lets Spark skip the footer-merging pass, and
still lets Catalyst prune columns and push filters into the Parquet scan.
Times are wall-clock timestamps without a zone (``TimestampNTZType``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(
        ("account_id", LongType()),
        ("account_name", StringType()),
        ("region", StringType()),
        ("segment", StringType()),
        ("created_date", DateType()),
    ),
    "subscriptions": _schema(
        ("subscription_id", LongType()),
        ("account_id", LongType()),
        ("plan_name", StringType()),
        ("seats", IntegerType()),
        ("monthly_price", DecimalType(10, 2)),
        ("start_date", DateType()),
        ("end_date", DateType()),
    ),
    "plan_changes": _schema(
        ("change_id", LongType()),
        ("subscription_id", LongType()),
        ("change_date", DateType()),
        ("old_plan", StringType()),
        ("new_plan", StringType()),
        ("old_price", DecimalType(10, 2)),
        ("new_price", DecimalType(10, 2)),
    ),
    "users": _schema(
        ("user_id", LongType()),
        ("account_id", LongType()),
        ("signup_date", DateType()),
        ("country", StringType()),
        ("job_title", StringType()),
    ),
    "app_events": _schema(
        ("event_id", LongType()),
        ("user_id", LongType()),
        ("event_time", TimestampNTZType()),
        ("event_name", StringType()),
        ("file_id", StringType()),
        ("props", StringType()),
        ("ingested_at", TimestampNTZType()),
    ),
    "purchases": _schema(
        ("purchase_id", LongType()),
        ("user_id", LongType()),
        ("order_date", DateType()),
        ("revenue", DecimalType(18, 2)),
    ),
    "merchants": _schema(
        ("merchant_id", LongType()),
        ("merchant_name", StringType()),
        ("country", StringType()),
        ("tier", StringType()),
        ("onboarded_at", DateType()),
    ),
    "payments": _schema(
        ("txn_id", LongType()),
        ("merchant_id", LongType()),
        ("customer_id", LongType()),
        ("created_at", TimestampNTZType()),
        ("amount", DecimalType(18, 2)),
        ("currency", StringType()),
        ("payment_method", StringType()),
        ("status", StringType()),
    ),
    "payment_events": _schema(
        ("transaction_id", LongType()),
        ("event_time", TimestampNTZType()),
        ("event_type", StringType()),
        ("reason_code", StringType()),
    ),
    "settlement_changes": _schema(
        ("change_id", LongType()),
        ("txn_id", LongType()),
        ("changed_at", TimestampNTZType()),
        ("status", StringType()),
    ),
    "fx_rates": _schema(
        ("rate_date", DateType()),
        ("currency", StringType()),
        ("rate_to_eur", DecimalType(12, 6)),
    ),
    "calendar_days": _schema(("cal_date", DateType()), ("cal_month", DateType())),
    "org_members": _schema(
        ("employee_id", LongType()),
        ("manager_id", LongType()),
        ("name", StringType()),
        ("company", StringType()),
        ("salary", IntegerType()),
    ),
    "stock_levels": _schema(
        ("sku", StringType()),
        ("inventory_date", DateType()),
        ("inventory_qty", IntegerType()),
        ("recorded_at", TimestampNTZType()),
    ),
}

def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder or object-store prefix)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
