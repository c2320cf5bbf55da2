"""Streaming conversation summary: message export rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxsweep.operators.inbox import summary_from_counts
from inboxsweep.sources.ledger_store import hadoop_fs, is_committed, write_whole
from inboxsweep.sources.tables import read_table, stream_table
from inboxsweep.streaming.common import output_root, read_log, run_available, write_batch

_COUNTS = T.StructType([
    T.StructField("owner_id", T.LongType()), T.StructField("conversation_id", T.StringType()),
    T.StructField("sender", T.StringType()), T.StructField("n", T.LongType()),
])
# Fold the logged count updates into one table of current counts after this many micro-batches.
COMPACT_EVERY = 8


def _compacted_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("upto=") and is_committed(spark, status.getPath().toString()):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """Newest count per (owner_id, conversation_id, sender): the last compaction plus later updates."""
    done = _compacted_versions(spark, f"{root}/current")
    upto = done[-1] if done else -1
    with_batch = T.StructType(_COUNTS.fields + [T.StructField("batch_id", T.LongType())])
    if done:
        base = (spark.read.schema(_COUNTS).parquet(f"{root}/current/upto={upto}")
                .withColumn("batch_id", F.lit(upto).cast("long")))
    else:
        base = spark.createDataFrame([], with_batch)
    tail = read_log(spark, f"{root}/counts", _COUNTS).filter(F.col("batch_id") > upto)
    newest = Window.partitionBy("owner_id", "conversation_id", "sender").orderBy(F.desc("batch_id"))
    return (base.unionByName(tail).withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1)
            .select("owner_id", "conversation_id", "sender", "n"))


def stream_conversation_summary(spark: SparkSession, data_dir: str, out_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-thread message counts current as export rows arrive, and summarise them.

    The stream drops repeated ``msg_id`` rows with a state-store
    deduplication (never forgotten, so a copy arriving much later still
    counts once), counts messages per (owner_id, conversation_id, sender) in
    a streaming aggregate and logs every changed count by batch id; every
    ``COMPACT_EVERY`` micro-batches the newest counts are stored as one table
    (``current/upto=<batch id>``).  The summary is built from the newest count
    of each key, so an owner reply that arrives late sets the thread's
    user_count.
    """
    root = output_root(spark, "stream-summary", out_root)
    counts = (stream_table(spark, data_dir, "inbox_messages", max_files_per_trigger)
              .select("msg_id", "owner_id", "conversation_id", "sender")
              .dropDuplicates(["msg_id"])
              .groupBy("owner_id", "conversation_id", "sender").agg(F.count(F.lit(1)).alias("n")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/counts", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            path = f"{root}/current/upto={batch_id}"
            if not is_committed(spark, path):
                write_whole(current_counts(spark, root).write, spark, path)

    run_available(counts, sink, f"{root}/_checkpoint", output_mode="update")
    return summary_from_counts(current_counts(spark, root), read_table(spark, data_dir, "accounts"))
