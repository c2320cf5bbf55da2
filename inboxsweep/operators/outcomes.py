"""Removal runs: what each attempt found, what it wrote and how runs end.

A run visits profiles in ``seq`` order and ends at its first fatal attempt: a
timeout or an HTTP error.  That attempt is still part of the run (a timeout
writes ``failed``), later ones are not.  Each kept attempt is classified
(:func:`inboxsweep.functions.classify_attempt`) and mapped to a ledger write
and a tally bucket (:func:`inboxsweep.functions.outcome_to_ledger`).

The cutoff is a per-run minimum (partial aggregate) joined back to the
attempts, not a window, so a run with very many attempts is never gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxsweep.functions.status import classify_attempt, label_http_error, outcome_to_ledger
from inboxsweep.operators.ledger import latest_writes, writes_of
from inboxsweep.schemas import QUEUED_STATUSES

SLICE = 1_000_000  # write positions that one task looks through for one URL


def is_fatal() -> Column:
    """True for an attempt that ends its run: a timeout or an HTTP error."""
    return F.coalesce(F.col("timed_out"), F.lit(False)) | F.coalesce(F.col("http_status") >= 400, F.lit(False))


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with ``status``, ``success`` and ``message`` of the classification."""
    return (attempts.withColumn("_c", classify_attempt())
            .withColumn("status", F.col("_c.status")).withColumn("success", F.col("_c.success"))
            .withColumn("message", F.col("_c.message")).drop("_c"))


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Classified attempts with ``write``, ``ledger_status``, ``ledger_message``, ``tally`` and ``fatal``."""
    c = classify_attempts(attempts)
    return (c.withColumn("_o", outcome_to_ledger(F.col("status"), F.col("success"), F.col("message")))
            .select("*", "_o.write", "_o.ledger_status", "_o.ledger_message", "_o.tally")
            .drop("_o").withColumn("fatal", is_fatal()))


def run_cutoff(attempts: DataFrame) -> DataFrame:
    """Attempts each run actually made: up to and including its first fatal one, with ``fatal``."""
    ends = attempts.filter(is_fatal()).groupBy("run_id").agg(F.min("seq").alias("_end_seq"))
    return (attempts.join(ends, "run_id", "left")
            .filter(F.col("_end_seq").isNull() | (F.col("seq") <= F.col("_end_seq")))
            .drop("_end_seq").withColumn("fatal", is_fatal()))


def kept_outcomes(attempts: DataFrame) -> DataFrame:
    """Outcomes of the attempts kept by :func:`run_cutoff`."""
    return attempt_outcomes(run_cutoff(attempts).drop("fatal"))


def run_tally(kept: DataFrame) -> DataFrame:
    """Per run: kept attempts and success, failed and skipped counts; timeouts and HTTP errors count nowhere."""
    def n(t: str):
        return F.count_if(F.col("tally") == t).alias(f"{t}_count")
    return (kept.groupBy("run_id")
            .agg(F.min("owner_id").alias("owner_id"), F.bool_or("dry_run").alias("dry_run"),
                 F.count(F.lit(1)).alias("kept_attempts"), n("success"), n("failed"), n("skipped"),
                 F.bool_or("fatal").alias("ended_early")))


def attempt_writes(kept: DataFrame) -> DataFrame:
    """Ledger writes caused by kept attempts, in ledger column order."""
    return kept.filter("write").select("owner_id", "url", F.col("ledger_status").alias("status"),
                                       F.col("ledger_message").alias("message"),
                                       F.col("attempted_at").alias("updated_at"), "seq")


def apply_run(writes: DataFrame, kept: DataFrame) -> DataFrame:
    """The ledger after folding the runs' writes into earlier ledger writes (or a snapshot)."""
    base = writes.select("owner_id", "url", "status", "message", "updated_at", "seq")
    return latest_writes(base.unionByName(attempt_writes(kept)))


def dry_run_preview(kept: DataFrame) -> DataFrame:
    """Attempts of dry runs that found a profile removable: seq, run_id, owner_id, url."""
    return (kept.filter(F.col("dry_run") & ~F.col("fatal") & F.col("unexpected_error").isNull()
                        & (F.col("status") == "connected") & F.col("success"))
            .select("seq", "run_id", "owner_id", "url"))


def label_http_errors(attempts: DataFrame) -> DataFrame:
    """Error message of every attempt whose page load returned HTTP 400 or above."""
    return (attempts.filter(F.col("http_status") >= 400)
            .select("seq", "run_id", "http_status", label_http_error("http_status", "url").alias("message")))


def http_error_summary(kept: DataFrame) -> DataFrame:
    """How often each HTTP error code ended a run, per owner."""
    return (kept.filter(F.col("http_status") >= 400)
            .groupBy("owner_id", "http_status").agg(F.count(F.lit(1)).alias("runs_stopped")))


def attempts_per_url(kept: DataFrame) -> DataFrame:
    """Per owner and URL: kept attempts, failed ones, and the tally of the latest one."""
    return (kept.groupBy("owner_id", "url")
            .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("tally") == "failed").alias("failures"),
                 F.max(F.struct("seq", "tally")).alias("_last"))
            .select("owner_id", "url", "attempts", "failures", F.col("_last.tally").alias("last_tally")))


def owner_removal_progress(kept: DataFrame) -> DataFrame:
    """Per owner and day of real (not dry) runs: successes, failures and skips among kept attempts."""
    def n(t: str):
        return F.count_if(F.col("tally") == t).alias(f"{t}_count")
    return (kept.filter(~F.col("dry_run"))
            .groupBy("owner_id", F.to_date("attempted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"), n("success"), n("failed"), n("skipped")))


def status_before(writes: DataFrame, moments: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """``moments`` (owner_id, url, seq and others) with ``found``: the URL's latest write below that seq.

    ``found`` is a struct of the write's seq and status, null without such a write.  Writes and moments
    are sorted together once instead of being joined pair by pair.  Write order is cut into slices, so a
    URL written very often is spread over many tasks; a slice starts from the last write of those before it.
    """
    pair = ["owner_id", "url"]
    asked = F.struct(*[c for c in moments.columns if c not in (*pair, "seq")])
    events = (writes.select(*pair, "seq", F.struct("seq", "status").alias("write"))
              .unionByName(moments.select(*pair, "seq", asked.alias("asked")), allowMissingColumns=True)
              .withColumn("slice", F.floor(F.col("seq") / slice_size)))
    # At the same seq a moment comes before the write, which it doesn't see.
    within = (Window.partitionBy(*pair, "slice").orderBy("seq", F.col("asked").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*pair).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*pair, "slice").agg(F.max("write").alias("write"))
               .select(*pair, "slice", F.last("write", ignorenulls=True).over(earlier).alias("carried")))
    return (events.withColumn("latest", F.last("write", ignorenulls=True).over(within))
            .filter(F.col("asked").isNotNull()).join(carried, [*pair, "slice"])
            .select(*pair, "seq", "asked.*", F.coalesce("latest", "carried").alias("found")))


def visit_audit(attempts: DataFrame, log: DataFrame) -> DataFrame:
    """Every attempt that runs made, judged by the ledger that its run found when it began.

    ``verdict`` is ``repeated`` for a profile that the run had visited before, ``untracked`` without a ledger
    row, ``queued`` if the profile was in the work queue, else ``not_queued``.
    """
    visit = ["run_id", "owner_id", "url"]
    kept = kept_outcomes(attempts)
    begins = attempts.groupBy("run_id").agg(F.min("seq").alias("seq"))
    visits = kept.groupBy(*visit).agg(F.min("seq").alias("first_seq")).join(begins, "run_id")
    writes = log.select("owner_id", "url", "seq", "status").unionByName(
        attempt_writes(kept).select("owner_id", "url", "seq", "status"))
    found = status_before(writes_of(writes, visits), visits).drop("seq")
    status = F.col("found.status")
    verdict = (F.when(F.col("seq") > F.col("first_seq"), "repeated").when(F.col("found").isNull(), "untracked")
               .when(status.isin(*QUEUED_STATUSES), "queued").otherwise("not_queued"))
    return (kept.select("seq", *visit).join(found, visit, "left")
            .select("seq", *visit, status.alias("ledger_status"), verdict.alias("verdict")))
