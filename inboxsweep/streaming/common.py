"""Shared pieces of the streaming jobs: running to completion and batch-id logs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from inboxsweep.session import work_dir
from inboxsweep.sources.ledger_store import hadoop_fs, is_committed, write_whole


def output_root(spark: SparkSession, name: str, out_root: str | None) -> str:
    """``out_root``, or a new folder under the session's checkpoint folder when none is given."""
    return out_root or work_dir(spark, name)


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Runtime settings that hold inside the block; afterwards the session has its own again."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", conf: dict[str, str] | None = None) -> None:
    """Process everything available now through ``sink`` (``foreachBatch``), then stop.

    ``conf`` holds settings for this stream alone: a stream keeps those that the session has when it starts.
    """
    with session_conf(stream.sparkSession, conf or {}):
        query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
                 .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int, key: str = "batch_id",
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``root/<key>=<id>`` unless that batch is already committed.

    A replayed micro-batch reads the same input files and so produces the
    same rows; keeping the committed folder makes the replay harmless.  Use
    another ``key`` when the rows themselves have a ``batch_id`` column.
    """
    path = f"{root.rstrip('/')}/{key}={batch_id}"
    if not is_committed(df.sparkSession, path):
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        write_whole(writer, df.sparkSession, path)


def batch_ids(spark: SparkSession, root: str, key: str = "batch_id") -> list[int]:
    """Batch ids committed under a batch log, ascending."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(f"{key}=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every batch written under ``root``, with its batch id column; empty when there is none.

    The id column is ``batch_id`` unless ``schema`` already has one, then ``batch_id_log``.
    """
    key = "batch_id_log" if "batch_id" in schema.fieldNames() else "batch_id"
    full = T.StructType(schema.fields + [T.StructField(key, T.LongType())])
    ids = batch_ids(spark, root, key)
    if not ids:
        return spark.createDataFrame([], full)
    # Only committed batches: a stopped write's folder may hold some of its files.
    return spark.read.schema(full).option("basePath", root).parquet(*(f"{root.rstrip('/')}/{key}={k}" for k in ids))
