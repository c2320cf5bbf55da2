"""Versioned ledger snapshots on Parquet.

Parquet has no in-place upsert, so every change to the ledger writes a whole
new snapshot folder ``v<number>`` next to the earlier ones; a reader takes the
newest folder that holds ``_SUCCESS``.  A job therefore never overwrites the
folder it is reading, a failed write leaves the previous snapshot current,
and an older snapshot stays readable for audits until it is pruned.

The rows of the work queue have a folder of their own, so reading the queue
skips the rest.  Within it snapshots are range-partitioned and sorted by (owner_id, url), so every file holds a contiguous key range: Parquet min/max
statistics then let a lookup of one owner skip most files and row groups.
Range partitioning also splits a very large owner over several files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from inboxsweep.operators.ledger import is_queued
from inboxsweep.schemas import LEDGER

# Snapshots are partitioned by whether a row is in the work queue.
_STORED = T.StructType(LEDGER.fields + [T.StructField("queued", T.BooleanType())])

_VERSION = re.compile(r"^v(\d+)$")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, for listing and existence checks."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_whole(writer: DataFrameWriter, spark: SparkSession, path: str) -> None:
    """Write Parquet to a new folder beside ``path`` and rename it, so ``path`` has all files or doesn't exist.

    What a stopped write of an earlier run left at ``path`` is set aside under
    a name that readers skip; nothing is deleted.
    """
    parent, token = path.rstrip("/").rsplit("/", 1)[0], uuid.uuid4().hex
    fresh = f"{parent}/_writing-{token}"
    writer.parquet(fresh)
    fs, target = hadoop_fs(spark, path)
    if fs.exists(target) and not fs.rename(target, hadoop_fs(spark, f"{parent}/_stopped-{token}")[1]):
        raise OSError(f"cannot set aside the unfinished {path}")
    if not fs.rename(hadoop_fs(spark, fresh)[1], target):
        raise OSError(f"cannot move {fresh} to {path}")


def snapshot_versions(spark: SparkSession, root: str, unfinished: bool = False) -> list[int]:
    """Committed snapshot versions under ``root``, oldest first; with ``unfinished`` also those of stopped writes."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory() and (unfinished or fs.exists(status.getPath().suffix("/_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def snapshot_path(root: str, version: int) -> str:
    """Folder of snapshot ``version`` under ``root`` (``v`` and eight digits, so names sort by version)."""
    return f"{root.rstrip('/')}/v{version:08d}"


def read_ledger(spark: SparkSession, root: str | None) -> DataFrame:
    """The newest committed snapshot under ``root``; an empty ledger when there is none."""
    versions = snapshot_versions(spark, root) if root else []
    if not versions:
        return spark.createDataFrame([], LEDGER)
    return read_version(spark, root, versions[-1])


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Snapshot ``version`` under ``root``."""
    return spark.read.schema(_STORED).parquet(snapshot_path(root, version)).select(*LEDGER.fieldNames())


def read_queue(spark: SparkSession, root: str) -> DataFrame:
    """The work queue's rows of the newest snapshot under ``root``; the other rows' files are not read."""
    versions = snapshot_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(_STORED).parquet(snapshot_path(root, versions[-1])).filter("queued").select(*LEDGER.fieldNames())


def _clustered(ledger: DataFrame) -> DataFrameWriter:
    order = ["queued", "owner_id", "url"]
    rows = ledger.select(*LEDGER.fieldNames()).withColumn("queued", is_queued())
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("queued")


def save_in_buckets(ledger: DataFrame, table: str, buckets: int) -> DataFrame:
    """Store ``ledger`` as the new table ``table`` of the session's catalog, in ``buckets`` of (owner_id, url).

    `fold_writes` then joins new writes to it without moving it.  Choose buckets of a few hundred MB.
    """
    keys = ["owner_id", "url"]
    (ledger.select(*LEDGER.fieldNames()).repartition(buckets, *keys).write.mode("errorifexists")
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table))
    return ledger.sparkSession.table(table)


def write_snapshot(ledger: DataFrame, root: str) -> str:
    """Write ``ledger`` as the next snapshot version under ``root`` and return its path.

    The version is above every folder there, that of a stopped write included,
    and must not exist yet (``errorifexists``), so a concurrent writer fails
    instead of mixing files.
    """
    spark = ledger.sparkSession
    versions = snapshot_versions(spark, root, unfinished=True)
    path = snapshot_path(root, (versions[-1] + 1) if versions else 1)
    _clustered(ledger).mode("errorifexists").parquet(path)
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p = hadoop_fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def write_ledger_version(ledger: DataFrame, root: str, version: int) -> str:
    """Write ``ledger`` as snapshot ``version`` unless that version is already committed.

    Used by streams: a replayed micro-batch computes the same snapshot from
    the same input, so a committed version is kept as it is, and what a
    stopped write left of it is replaced.
    """
    path = snapshot_path(root, version)
    if not is_committed(ledger.sparkSession, path):
        write_whole(_clustered(ledger), ledger.sparkSession, path)
    return path


def report_path(snapshot: str, name: str) -> str:
    """Folder for a report that belongs to the snapshot at ``snapshot`` (``<root>/reports/v<n>/<name>``)."""
    root, version = snapshot.rstrip("/").rsplit("/", 1)
    return f"{root}/reports/{version}/{name}"
