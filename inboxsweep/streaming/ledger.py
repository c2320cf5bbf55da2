"""Streaming ledger jobs: status writes and URL-list loads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxsweep.operators import ledger as L
from inboxsweep.schemas import LEDGER
from inboxsweep.sources.ledger_store import read_ledger, report_path, snapshot_versions, write_ledger_version, write_snapshot
from inboxsweep.sources.tables import read_table, stream_table
from inboxsweep.streaming.common import batch_ids, output_root, read_log, run_available, write_batch

# Snapshot the ledger after this many micro-batches; between snapshots the
# current ledger is the newest snapshot folded with the later batch logs.
COMPACT_EVERY = 8


def current_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot under ``root`` folded with the logged batches it does not cover yet."""
    versions = snapshot_versions(spark, root)
    base = read_ledger(spark, root)
    covered = versions[-1] if versions else 0
    tail = read_log(spark, f"{root}/log", LEDGER).filter(F.col("batch_id") >= covered).drop("batch_id")
    return L.latest_writes(base.unionByName(tail))


def stream_status_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the ledger current as status writes arrive; resumable, replay-safe.

    Each micro-batch is reduced to its last write per (owner_id, url) and
    logged under its batch id; every ``COMPACT_EVERY`` batches (and at the
    end) the log is folded into a snapshot ``v<batch id + 1>``.  A write that
    arrives after a higher seq for its key loses, and a replayed write (same
    seq) changes nothing, because folding is "max by seq".
    """
    root = output_root(spark, "stream-ledger", out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(L.latest_writes(batch), f"{root}/log", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            write_ledger_version(current_from_log(spark, root), root, batch_id + 1)

    run_available(stream_table(spark, data_dir, "status_log", max_files_per_trigger), sink, f"{root}/_checkpoint")
    ids = batch_ids(spark, f"{root}/log")
    if ids and ids[-1] + 1 not in snapshot_versions(spark, root):
        write_ledger_version(current_from_log(spark, root), root, ids[-1] + 1)
    return read_ledger(spark, root)


_FIRSTS = T.StructType([
    T.StructField("owner_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType()),
])
_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("owner_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()), T.StructField("total_rows", T.LongType()),
    T.StructField("rejected", T.LongType()),
])


def stream_enqueue_urls(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Queue unseen URLs from each uploaded list as it arrives; resumable, replay-safe.

    Each micro-batch logs two reductions of itself under its batch id:
    ``firsts`` (per owner and URL, the earliest uploaded list holding it) and
    ``lists`` (per uploaded list, its time, rows and rejected rows).  The
    loaded ledger follows from the ledger before loading and these two logs,
    because ranks depend on every list seen so far: a list that arrives late
    can precede others.  Each call folds ``status_log`` as it is then into
    that ledger and takes its highest seq, so later status writes count too.
    The result is stored as a new snapshot every ``COMPACT_EVERY``
    micro-batches and at the end, each time with the load report of every
    uploaded list seen so far beside it.
    """
    root = output_root(spark, "stream-enqueue", out_root)
    write_snapshot(L.latest_writes(read_table(spark, data_dir, "status_log")), f"{root}/before")
    before = read_ledger(spark, f"{root}/before")

    def loaded() -> tuple[DataFrame, DataFrame]:
        firsts = read_log(spark, f"{root}/firsts", _FIRSTS).drop("batch_id_log")
        lists = read_log(spark, f"{root}/lists", _BATCHES).drop("batch_id_log")
        added = L.added_urls(firsts, lists, before, before.agg(F.max("seq")).scalar())
        return L.load_queue(before, added), L.load_report_from(lists, added)

    def store() -> None:
        # The ledger as a new snapshot and, beside it, the load report of every list seen so far.
        ledger, report = loaded()
        report.write.parquet(report_path(write_snapshot(ledger, root), "load"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(L.upload_firsts(batch), f"{root}/firsts", batch_id, "batch_id_log")
        write_batch(L.upload_batches(batch), f"{root}/lists", batch_id, "batch_id_log")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store()

    run_available(stream_table(spark, data_dir, "url_uploads", max_files_per_trigger), sink, f"{root}/_checkpoint")
    store()
    return read_ledger(spark, root)
