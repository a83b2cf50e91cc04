"""Writing result tables to shared storage, idempotently.

Two table disciplines cover every job:

* **Append-only tables** (event stores, quarantines).  ``append_new`` writes
  only the rows whose key is not in the table yet (a left anti-join), so a
  rerun, or a restart after a stopped run, adds nothing twice and never
  rewrites existing files.
* **Snapshot tables** (current state).  ``write_snapshot`` writes a complete new
  version under ``<path>/snapshot=<n>``. ``merge_snapshot`` writes only the recomputed
  rows, under ``<path>/changes=<n>``: for readers they take the place of all earlier rows
  with the same keys, which is what ``MERGE INTO ... WHEN MATCHED UPDATE WHEN NOT
  MATCHED INSERT`` does on table formats that support it.  When the changes have grown to
  a good part of the version below them, they are written out as a new one, so
  over time each row is rewritten only a few times.  Only parts with a commit
  marker (``_SUCCESS``) count.  Older versions stay
  in place for readers that are still using them; expiring them is left to the
  table's owner.

Paths are folders or object-store prefixes; listing goes through the Hadoop
file system of the session, so the same code runs on local disks, HDFS or
object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.scratch import shared_folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _parts(spark: SparkSession, path: str, kind: str) -> list[tuple[tuple[int, ...], str, bool]]:
    """Numbers, folder and state of the parts ``<kind>=<n>[.<m>]`` of the table at ``path``, in order.

    A part counts only when its write was committed. One that a stopped run left
    unfinished stays where it is and is never read; the next write takes a new number.
    """
    fs, p = _fs(spark, path)
    found = []
    for status in fs.listStatus(p) if fs.exists(p) else []:
        folder, name = status.getPath().toString(), status.getPath().getName()
        numbers = name.removeprefix(f"{kind}=").split(".")
        if name.startswith(f"{kind}=") and all(n.isdigit() for n in numbers):
            found.append((tuple(map(int, numbers)), folder, exists(spark, f"{folder}/_SUCCESS")))
    return sorted(found)


def _next(parts: list) -> int:
    return parts[-1][0][0] + 1 if parts else 0


def anti_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` (compared null-safely) do not occur in ``right``."""
    renamed = right.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left_anti")


def read_loads(spark: SparkSession, path: str, schema: StructType, start: int = 0) -> DataFrame:
    """What was appended to the table at ``path``, from load ``start`` on."""
    folders = [folder for (n, *_), folder, done in _parts(spark, path, "load") if done and n >= start]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def load_count(spark: SparkSession, path: str) -> int:
    """The number that the next load of the table at ``path`` gets."""
    return _next(_parts(spark, path, "load"))


def append_new(df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the table at ``path``, as a load of its own.

    Keys compare null-safely.  ``df`` should already hold each key once.  A run
    that stops halfway leaves nothing that counts, so it can simply run again.
    A partitioned write is range-partitioned on (partition columns, keys)
    first: each task then writes a contiguous run of partition folders, which
    keeps files few and large, and a partition value holding many rows is
    still split across tasks.
    """
    spark = df.sparkSession
    parts = _parts(spark, path, "load")
    new = df
    if any(done for *_, done in parts):
        new = anti_join_keys(df, read_loads(spark, path, df.schema), keys)
    if partition_by:
        new = new.repartitionByRange(*partition_by, *keys)
    writer = new.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/load={_next(parts)}")


def append(df: DataFrame, path: str) -> None:
    """Append all rows of ``df`` to the table at ``path``, as a load of its own."""
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/load={load_count(df.sparkSession, path)}")


def read_batches(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """What the batches of a stream wrote to the table at ``path``, optionally only those before one."""
    parts = _parts(spark, path, "batch")
    folders = [folder for (n, *_), folder, done in parts if done and (before is None or n < before)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as one batch of the table at ``path``, unless that batch is committed already."""
    tries = [(n[1], done) for n, _, done in _parts(df.sparkSession, path, "batch") if n[0] == batch_id]
    if not any(done for _, done in tries):
        df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/batch={batch_id}.{len(tries)}")


#: Changes are written out as a new version when there are so many parts of them, or when they have this share of its bytes.
MOST_CHANGES = 20
MOST_SHARE = 0.5


def _versions(spark: SparkSession, path: str) -> tuple[list, list]:
    """The newest committed version of the snapshot table at ``path`` and the committed changes since."""
    base = [(n, folder) for n, folder, done in _parts(spark, path, "snapshot") if done][-1:]
    changes = [(n, folder) for n, folder, done in _parts(spark, path, "changes") if done and base and n[0] > base[0][0][0]]
    return base, changes


def _next_version(spark: SparkSession, path: str) -> int:
    return max(_next(_parts(spark, path, kind)) for kind in ("snapshot", "changes"))


def read_snapshot(spark: SparkSession, path: str, keys: Sequence[str] = ()) -> DataFrame | None:
    """The current rows of the snapshot table at ``path`` (None if there is none).

    ``keys`` must be those that the table is merged by, if it is.
    """
    base, changes = _versions(spark, path)
    if not base:
        return None
    table = spark.read.parquet(base[0][1])
    if not changes:
        return table
    parts = [spark.read.schema(table.schema).parquet(folder).withColumn("_version", F.lit(n[0])) for n, folder in changes]
    changed = parts[0]
    for part in parts[1:]:
        changed = changed.union(part)
    newest = changed.groupBy(*keys).agg(F.max("_version").alias("_version"))
    kept = anti_join_keys(table, newest, keys)
    if len(parts) > 1:
        newest = newest.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_version").alias("_newest"))
        same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
        changed = changed.join(newest, [F.col("_version") == F.col("_newest"), *same], "left_semi")
    return kept.unionByName(changed.drop("_version"))


def covered_loads(spark: SparkSession, path: str) -> int:
    """How many loads of its source table the snapshot table at ``path`` covers."""
    base, changes = _versions(spark, path)
    return (base + changes)[-1][0][1] if base else 0


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (), loads: int = 0) -> DataFrame:
    """Commit ``df`` as the next version of the snapshot table at ``path`` and return it read back.

    ``loads`` tells how many loads of a source table the version covers.
    """
    target = f"{path.rstrip('/')}/snapshot={_next_version(df.sparkSession, path)}.{loads}"
    if partition_by:
        df = df.repartitionByRange(*partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def _bytes(spark: SparkSession, folder: str) -> int:
    fs, p = _fs(spark, folder)
    return fs.getContentSummary(p).getLength()


def merge_snapshot(updates: DataFrame, path: str, keys: Sequence[str], loads: int = 0) -> DataFrame:
    """Upsert ``updates`` into the snapshot table at ``path`` and return its current rows.

    All rows whose key appears in ``updates`` are replaced; all others are kept and, as a rule, not written again.
    """
    spark = updates.sparkSession
    base, _ = _versions(spark, path)
    if not base:
        return write_snapshot(updates, path, loads=loads)
    columns = spark.read.parquet(base[0][1]).columns
    updates.select(*columns).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/changes={_next_version(spark, path)}.{loads}")
    _, changes = _versions(spark, path)
    current = read_snapshot(spark, path, keys)
    if len(changes) >= MOST_CHANGES or sum(_bytes(spark, x) for _, x in changes) > MOST_SHARE * _bytes(spark, base[0][1]):
        return write_snapshot(current, path, loads=loads)
    return current
