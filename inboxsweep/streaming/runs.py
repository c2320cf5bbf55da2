"""Streaming removal-run jobs: fold attempts into the ledger and keep run tallies current.

Attempts may arrive in any order and in any batches, and a run's cutoff is
decided by ``seq`` order: a fatal attempt that arrives late removes the
writes and tallies of the later attempts of its run.  Both streams keep two
small per-run tables next to a log of the raw attempts:

* ``ends``: the lowest fatal ``seq`` seen per run (the run's end so far);
* ``runs``: the highest ``seq`` seen per run.

A micro-batch is folded in incrementally unless it brings a fatal attempt
below the highest ``seq`` already seen for that run: only then can earlier
decisions change.  The ledger stream then recomputes from the log; the tally
stream recomputes just the affected runs, reading only their buckets of the
attempt log (partitioned by a hash of ``run_id``).  In the common case a micro-batch
costs its own size plus the per-run tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inboxsweep.operators import ledger as L
from inboxsweep.operators import outcomes as O
from inboxsweep.schemas import LEDGER, REMOVAL_ATTEMPTS
from inboxsweep.sources.ledger_store import read_ledger, read_version, snapshot_versions, write_ledger_version, write_snapshot
from inboxsweep.sources.tables import read_table, stream_table
from inboxsweep.streaming.common import batch_ids, output_root, read_log, run_available, write_batch

TALLY_COLUMNS = ["run_id", "owner_id", "dry_run", "kept_attempts", "success_count", "failed_count",
                 "skipped_count", "ended_early"]
# The attempt log is partitioned by a hash bucket of run_id, so re-reading the
# attempts of a few runs reads only their buckets.
RUN_BUCKETS = 64
_LOGGED_ATTEMPTS = T.StructType(REMOVAL_ATTEMPTS.fields + [T.StructField("run_bucket", T.IntegerType())])
_RUN_STATE = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("end_seq", T.LongType()),
                           T.StructField("max_seq", T.LongType())])
# Fold the write log into a full ledger snapshot after this many micro-batches.
COMPACT_EVERY = 8


def _newest(spark: SparkSession, root: str, schema: T.StructType, key: str, before_batch: int) -> DataFrame:
    # The newest row per key across the batches of a log that precede ``before_batch``.
    rows = read_log(spark, root, schema).filter(F.col("batch_id") < before_batch)
    newest = Window.partitionBy(key).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn", "batch_id")


def _advance_runs(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Update the per-run state with ``batch``; return (new state of the touched runs, runs that need a recompute)."""
    before = _newest(spark, f"{root}/runs", _RUN_STATE, "run_id", batch_id)
    seen = batch.groupBy("run_id").agg(F.min(F.when(O.is_fatal(), F.col("seq"))).alias("b_end"),
                                       F.max("seq").alias("b_max"))
    merged = (seen.join(before, "run_id", "left")
              .select("run_id", F.least("end_seq", "b_end").alias("end_seq"),
                      F.greatest("max_seq", "b_max").alias("max_seq"),
                      # a new, lower end behind attempts seen in earlier batches can retract their effects
                      (F.col("b_end").isNotNull() & F.col("max_seq").isNotNull() & (F.col("b_end") < F.col("max_seq"))
                       & (F.col("end_seq").isNull() | (F.col("b_end") < F.col("end_seq")))).alias("retract")))
    write_batch(merged.select("run_id", "end_seq", "max_seq"), f"{root}/runs", batch_id)
    return merged.drop("retract"), merged.filter("retract").select("run_id")


def _run_bucket() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_BUCKETS)).cast("int")


def _log_attempts(batch: DataFrame, root: str, batch_id: int) -> None:
    # One writer per bucket, so a micro-batch adds at most RUN_BUCKETS files to the log.
    bucketed = batch.withColumn("run_bucket", _run_bucket()).repartition("run_bucket")
    write_batch(bucketed, f"{root}/log", batch_id, partition_by=["run_bucket"])


def _logged_attempts(spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    """Logged attempts, all of them or only those of ``runs`` (reading only their buckets)."""
    log = read_log(spark, f"{root}/log", _LOGGED_ATTEMPTS)
    if runs is not None:
        buckets = [r[0] for r in runs.select(_run_bucket()).distinct().collect()]
        log = log.filter(F.col("run_bucket").isin(buckets)).join(runs, "run_id", "left_semi")
    return log.drop("batch_id", "run_bucket")


def _kept_in_batch(batch: DataFrame, state: DataFrame) -> DataFrame:
    # Outcomes of the batch's attempts that lie within their run's end as known now.
    ends = state.select("run_id", "end_seq")
    kept = (batch.join(ends, "run_id", "left")
            .filter(F.col("end_seq").isNull() | (F.col("seq") <= F.col("end_seq"))).drop("end_seq"))
    return O.attempt_outcomes(kept)


def _current_ledger(spark: SparkSession, root: str) -> DataFrame:
    # Snapshot v<n> covers the micro-batches before n - 1 (v1 is the ledger before any run).
    versions = snapshot_versions(spark, root)
    covered = versions[-1] - 1 if versions else 0
    tail = read_log(spark, f"{root}/writes", LEDGER).filter(F.col("batch_id") >= covered).drop("batch_id")
    return L.latest_writes(read_ledger(spark, root).unionByName(tail))


def stream_run_outcomes(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold removal attempts into the ledger as they arrive; resumable and replay-safe.

    The ledger before the runs (the fold of ``status_log``) is stored as
    snapshot ``v1`` of the output when the stream first runs; each later call
    folds the writes that ``status_log`` has gained into the result.  Each micro-batch logs its raw attempts
    and updates the per-run tables; normally it then logs only its own kept
    writes under ``writes/batch_id=<id>``, and every ``COMPACT_EVERY`` batches
    the write log is folded into a snapshot ``v<batch id + 2>``.  When a late
    fatal attempt retracts earlier writes, the ledger is recomputed from the
    stored base and the whole attempt log instead.
    """
    root = output_root(spark, "stream-runs", out_root)
    if not snapshot_versions(spark, root):
        write_snapshot(L.latest_writes(read_table(spark, data_dir, "status_log")), root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 2
        if version in snapshot_versions(spark, root):
            return
        _log_attempts(batch, root, batch_id)
        state, retracted = _advance_runs(spark, root, batch, batch_id)
        if retracted.limit(1).count():
            attempts = _logged_attempts(spark, root)
            write_ledger_version(O.apply_run(_base(spark, root), O.kept_outcomes(attempts)), root, version)
            return
        write_batch(O.attempt_writes(_kept_in_batch(batch, state)), f"{root}/writes", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            write_ledger_version(_current_ledger(spark, root), root, version)

    run_available(stream_table(spark, data_dir, "removal_attempts", max_files_per_trigger), sink,
                  f"{root}/_checkpoint")
    return L.latest_writes(_current_ledger(spark, root).unionByName(read_table(spark, data_dir, "status_log").select(*L.LEDGER_COLUMNS)))


def _base(spark: SparkSession, root: str) -> DataFrame:
    return read_version(spark, root, 1)


def stream_run_tally(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Running success, failure and skip counts per run as attempts arrive.

    Each micro-batch adds the tallies of its kept attempts to ``deltas``.  A
    run whose end moved below attempts seen earlier has its tally recomputed
    from the attempt log (that run only) and written to ``resets``; the
    current tally of a run is its newest reset plus the deltas after it.
    """
    root = output_root(spark, "stream-tally", out_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _log_attempts(batch, root, batch_id)
        state, retracted = _advance_runs(spark, root, batch, batch_id)
        fresh = _kept_in_batch(batch.join(retracted, "run_id", "left_anti"), state)
        write_batch(_tally_delta(fresh), f"{root}/deltas", batch_id)
        redo = _logged_attempts(spark, root, retracted)
        write_batch(_tally_delta(O.kept_outcomes(redo)), f"{root}/resets", batch_id)

    run_available(stream_table(spark, data_dir, "removal_attempts", max_files_per_trigger), sink,
                  f"{root}/_checkpoint")
    return current_tallies(spark, root)


_DELTA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("owner_id", T.LongType()),
    T.StructField("dry_run", T.BooleanType()), T.StructField("kept_attempts", T.LongType()),
    T.StructField("success_count", T.LongType()), T.StructField("failed_count", T.LongType()),
    T.StructField("skipped_count", T.LongType()), T.StructField("ended_early", T.BooleanType()),
])


def _tally_delta(kept: DataFrame) -> DataFrame:
    return O.run_tally(kept).select(*TALLY_COLUMNS)


def current_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Per run: its newest reset (if any) plus the deltas of later micro-batches."""
    resets = read_log(spark, f"{root}/resets", _DELTA)
    last_reset = resets.groupBy("run_id").agg(F.max("batch_id").alias("reset_batch"))
    base = resets.join(last_reset, "run_id").filter(F.col("batch_id") == F.col("reset_batch")).drop("batch_id")
    deltas = (read_log(spark, f"{root}/deltas", _DELTA).join(last_reset, "run_id", "left")
              .filter(F.col("reset_batch").isNull() | (F.col("batch_id") > F.col("reset_batch"))).drop("batch_id"))
    parts = base.unionByName(deltas)
    if not batch_ids(spark, f"{root}/deltas") and not batch_ids(spark, f"{root}/resets"):
        parts = spark.createDataFrame([], _DELTA).withColumn("reset_batch", F.lit(None).cast("long"))
    return (parts.groupBy("run_id")
            .agg(F.min("owner_id").alias("owner_id"), F.bool_or("dry_run").alias("dry_run"),
                 *[F.sum(c).cast("long").alias(c) for c in ("kept_attempts", "success_count", "failed_count",
                                                               "skipped_count")],
                 F.bool_or("ended_early").alias("ended_early"))
            .select(*TALLY_COLUMNS))
