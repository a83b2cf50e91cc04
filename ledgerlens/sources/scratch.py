"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, or one beside the warehouse where none is configured."""
    chosen = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (chosen or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the shared folder if the session has set no other."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on how rows were dealt to tasks stay as first written.
    """
    path = f"{shared_folder(df.sparkSession)}/ledgerlens/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed now, kept in the shared folder, and cut off from its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
