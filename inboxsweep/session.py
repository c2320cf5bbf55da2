"""Session settings and the shared work folder.

Jobs never pick a machine-local folder on a cluster: intermediate tables,
ledger snapshots and streaming checkpoints live under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Keeps the state of streams on disk; stateful processors run with no other store.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings recommended for the jobs of this library.  AQE re-plans joins from
# runtime sizes (a side is broadcast only when its measured size is below the
# threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **ROCKSDB_STATE,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


# Extra settings for tens of terabytes on a large cluster: many shuffle partitions that AQE
# coalesces, reduce partitions sized to fit executor memory, large scan splits.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(app_name: str = "inboxsweep", master: str | None = None,
                  conf: dict[str, str] | None = None, large_data: bool = False) -> SparkSession:
    """Return a session with the recommended settings applied (and ``LARGE_DATA_CONF`` if asked)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    preset = {**RECOMMENDED_CONF, **(LARGE_DATA_CONF if large_data else {})}
    for key, value in {**preset, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a private temporary folder is created and
    registered; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="inboxsweep-")
        sc.getConf().set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def spread_for_python(df):
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than cores.

    Parsing in Python costs far more per row than moving the row, so a table
    stored as one large file is spread before a Python stage; a table that is
    already split into enough input partitions is left alone (no shuffle).
    """
    sc = df.sparkSession.sparkContext
    target = sc.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
