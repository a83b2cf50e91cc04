"""Shared parameters and table access for the named jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import read_table

REPORT_START = dt.date(2024, 1, 1)
REPORT_END = dt.date(2025, 12, 31)


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The raw tables ``names`` under ``root``, read with their declared schemas."""
    return [read_table(spark, root, n) for n in names]
