"""Removal-run jobs over ``removal_attempts`` (and ``status_log`` for the ledger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxsweep.operators import ledger as L
from inboxsweep.operators import outcomes as O
from inboxsweep.session import work_dir
from inboxsweep.sources.ledger_store import read_ledger, report_path, write_snapshot
from inboxsweep.sources.tables import read_table


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "removal_attempts")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.kept_outcomes(_attempts(spark, data_dir))


def classify_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each attempt found: status, success flag and message."""
    return O.classify_attempts(_attempts(spark, data_dir)).select(
        "seq", "run_id", "url", "status", "success", "message")


def outcome_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every attempt: the ledger write it causes, if any, and its tally bucket."""
    return O.attempt_outcomes(_attempts(spark, data_dir)).select(
        "seq", "run_id", "owner_id", "url", "write", "ledger_status", "ledger_message", "tally")


def run_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts each run made, up to and including its first timeout or HTTP error."""
    return O.run_cutoff(_attempts(spark, data_dir)).select("seq", "run_id", "url", "fatal")


def run_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: successes, failures and skips among the attempts it made."""
    return O.run_tally(_kept(spark, data_dir)).select(
        "run_id", "owner_id", "dry_run", "kept_attempts", "success_count", "failed_count",
        "skipped_count", "ended_early")


def applied_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after folding every recorded run into ``status_log`` (not stored)."""
    return O.apply_run(read_table(spark, data_dir, "status_log"), _kept(spark, data_dir))


def apply_run(spark: SparkSession, data_dir: str, ledger_root: str | None = None) -> DataFrame:
    """Fold every recorded run into the ledger and store it as a new snapshot.

    The run tally and the ledger totals after the runs are written beside the
    snapshots, under ``reports/v<snapshot version>/run_tally`` and ``.../ledger_totals``.
    """
    root = ledger_root or work_dir(spark, "ledger")
    kept = _kept(spark, data_dir)
    snapshot = write_snapshot(O.apply_run(read_table(spark, data_dir, "status_log"), kept), root)
    ledger = read_ledger(spark, root)
    O.run_tally(kept).write.mode("errorifexists").parquet(report_path(snapshot, "run_tally"))
    L.ledger_totals(ledger).write.mode("errorifexists").parquet(report_path(snapshot, "ledger_totals"))
    return ledger


def owner_removal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and day: outcomes of the attempts real runs made."""
    return O.owner_removal_progress(_kept(spark, data_dir))


def ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What folding every recorded run changed in the ledger, per owner and URL."""
    writes = O.attempt_writes(_kept(spark, data_dir))
    touched = writes.select("owner_id", "url").distinct()  # no other row can change
    before = L.latest_writes(read_table(spark, data_dir, "status_log").join(touched, ["owner_id", "url"], "left_semi"))
    return L.ledger_changes(before, L.latest_writes(before.unionByName(writes)))


def queue_after_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work queue for the next run after all recorded runs, numbered per owner."""
    return L.queue_positions(applied_ledger(spark, data_dir))


def dry_run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles dry runs found removable."""
    return O.dry_run_preview(_kept(spark, data_dir))


def label_http_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error message of every attempt whose page load returned an HTTP error."""
    return O.label_http_errors(_attempts(spark, data_dir))


def http_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each HTTP error code ended a run, per owner."""
    return O.http_error_summary(_kept(spark, data_dir))


def attempts_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL: attempts, failures and the latest tally."""
    return O.attempts_per_url(_kept(spark, data_dir))


def visit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that runs made, and whether the profile was in the work queue when the run began."""
    return O.visit_audit(_attempts(spark, data_dir), read_table(spark, data_dir, "status_log"))


# What the jobs above return, stated as DuckDB SQL over the stored tables registered as views under
# their names; the tests compare the jobs above with these statements.

OUTCOME_CTE = """
classified AS (
  SELECT a.*,
    CASE WHEN error IS NOT NULL THEN 'unknown'
         WHEN NOT coalesce(more_visible, false) AND coalesce(contains(connect_text, 'Connect'), false)
              THEN 'not_connected'
         WHEN NOT coalesce(more_visible, false) THEN 'unknown'
         ELSE 'connected' END AS status,
    CASE WHEN error IS NOT NULL THEN false
         WHEN NOT coalesce(more_visible, false) THEN false
         WHEN NOT coalesce(remove_found, false) THEN false
         WHEN dry_run THEN true
         WHEN coalesce(contains(connect_text_after, 'Connect'), false) OR more_visible_after = false THEN true
         ELSE false END AS success,
    CASE WHEN error IS NOT NULL THEN 'Error: ' || error
         WHEN NOT coalesce(more_visible, false) AND coalesce(contains(connect_text, 'Connect'), false)
              THEN 'Already not connected'
         WHEN NOT coalesce(more_visible, false) THEN 'Could not determine connection status'
         WHEN NOT coalesce(remove_found, false) THEN 'Could not find ''Remove connection'' option'
         WHEN dry_run THEN '[DRY RUN] Successfully found all selectors - would remove connection'
         WHEN coalesce(contains(connect_text_after, 'Connect'), false) OR more_visible_after = false
              THEN 'Successfully removed'
         ELSE 'Removal verification failed' END AS message,
    coalesce(timed_out, false) OR coalesce(http_status >= 400, false) AS fatal
  FROM removal_attempts a),
outcomes AS (
  SELECT c.*,
    CASE WHEN http_status >= 400 THEN false
         WHEN timed_out THEN true
         WHEN unexpected_error IS NOT NULL THEN true
         WHEN status IN ('not_connected', 'unknown') THEN true
         ELSE NOT dry_run END AS write,
    CASE WHEN http_status >= 400 THEN NULL
         WHEN timed_out THEN 'failed'
         WHEN unexpected_error IS NOT NULL THEN 'failed'
         WHEN status = 'not_connected' THEN 'not_connected'
         WHEN status = 'unknown' THEN 'failed'
         WHEN dry_run THEN NULL
         WHEN success THEN 'success' ELSE 'failed' END AS ledger_status,
    CASE WHEN http_status >= 400 THEN NULL
         WHEN timed_out THEN 'Timeout after 90.0s'
         WHEN unexpected_error IS NOT NULL THEN 'Unexpected error: ' || unexpected_error
         WHEN status IN ('not_connected', 'unknown') THEN message
         WHEN dry_run THEN NULL
         ELSE message END AS ledger_message,
    CASE WHEN http_status >= 400 THEN NULL
         WHEN timed_out THEN NULL
         WHEN unexpected_error IS NOT NULL THEN 'failed'
         WHEN status = 'not_connected' THEN 'skipped'
         WHEN status = 'unknown' THEN 'failed'
         WHEN success THEN 'success' ELSE 'failed' END AS tally
  FROM classified c),
ends AS (SELECT run_id, min(seq) AS end_seq FROM classified WHERE fatal GROUP BY run_id),
kept AS (SELECT o.* FROM outcomes o LEFT JOIN ends e USING (run_id) WHERE e.end_seq IS NULL OR o.seq <= e.end_seq)
"""

CLASSIFY_ATTEMPTS_SQL = f"WITH {OUTCOME_CTE} SELECT seq, run_id, url, status, success, message FROM classified"

OUTCOME_TO_LEDGER_SQL = f"""WITH {OUTCOME_CTE}
SELECT seq, run_id, owner_id, url, write, ledger_status, ledger_message, tally FROM outcomes"""

RUN_CUTOFF_SQL = f"WITH {OUTCOME_CTE} SELECT seq, run_id, url, fatal FROM kept"

RUN_TALLY_SQL = f"""WITH {OUTCOME_CTE}
SELECT run_id, min(owner_id) AS owner_id, bool_or(dry_run) AS dry_run, count(*) AS kept_attempts,
       CAST(count(*) FILTER (WHERE tally = 'success') AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE tally = 'failed') AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE tally = 'skipped') AS BIGINT) AS skipped_count,
       bool_or(fatal) AS ended_early
FROM kept GROUP BY run_id"""

APPLIED_LEDGER_CTE = f"""{OUTCOME_CTE},
writes AS (SELECT owner_id, url, status, message, updated_at, seq FROM status_log
           UNION ALL
           SELECT owner_id, url, ledger_status, ledger_message, attempted_at, seq FROM kept WHERE write),
applied AS (SELECT owner_id, url, status, coalesce(message, '') AS message, updated_at, seq
            FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, url ORDER BY seq DESC) AS rn FROM writes)
            WHERE rn = 1)
"""

APPLY_RUN_SQL = f"WITH {APPLIED_LEDGER_CTE} SELECT * FROM applied"

QUEUE_AFTER_RUNS_SQL = f"""WITH {APPLIED_LEDGER_CTE}
SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY seq, url) AS position, url, status
FROM applied WHERE status IS NULL OR status IN ('pending', 'failed')"""

DRY_RUN_PREVIEW_SQL = f"""WITH {OUTCOME_CTE}
SELECT seq, run_id, owner_id, url FROM kept
WHERE dry_run AND NOT fatal AND unexpected_error IS NULL AND status = 'connected' AND success"""

LABEL_HTTP_ERRORS_SQL = """
SELECT seq, run_id, http_status,
       'HTTP ' || http_status || ' error when accessing ' || url ||
       CASE http_status WHEN 403 THEN ' - Access forbidden (may be rate limited or blocked)'
                        WHEN 429 THEN ' - Rate limited (too many requests)'
                        WHEN 500 THEN ' - Server error'
                        WHEN 503 THEN ' - Service unavailable' ELSE '' END AS message
FROM removal_attempts WHERE http_status >= 400"""

HTTP_ERROR_SUMMARY_SQL = f"""WITH {OUTCOME_CTE}
SELECT owner_id, http_status, count(*) AS runs_stopped FROM kept WHERE http_status >= 400
GROUP BY owner_id, http_status"""

ATTEMPTS_PER_URL_SQL = f"""WITH {OUTCOME_CTE}
SELECT owner_id, url, count(*) AS attempts,
       CAST(count(*) FILTER (WHERE tally = 'failed') AS BIGINT) AS failures,
       arg_max(struct_pack(t := tally), seq).t AS last_tally
FROM kept GROUP BY owner_id, url"""

OWNER_REMOVAL_PROGRESS_SQL = f"""WITH {OUTCOME_CTE}
SELECT owner_id, CAST(attempted_at AS DATE) AS day, count(*) AS attempts,
       CAST(count(*) FILTER (WHERE tally = 'success') AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE tally = 'failed') AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE tally = 'skipped') AS BIGINT) AS skipped_count
FROM kept WHERE NOT dry_run GROUP BY owner_id, CAST(attempted_at AS DATE)"""

LEDGER_CHANGES_SQL = f"""WITH {APPLIED_LEDGER_CTE},
before AS (SELECT owner_id, url, status, coalesce(message, '') AS message
           FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, url ORDER BY seq DESC) AS rn FROM status_log)
           WHERE rn = 1)
SELECT coalesce(b.owner_id, a.owner_id) AS owner_id, coalesce(b.url, a.url) AS url,
       b.status AS status_before, a.status AS status_after, b.message AS message_before,
       a.message AS message_after, a.seq AS seq_after
FROM before b FULL OUTER JOIN applied a ON a.owner_id = b.owner_id AND a.url = b.url
WHERE b.status IS DISTINCT FROM a.status OR b.message IS DISTINCT FROM a.message"""

VISIT_AUDIT_SQL = f"""WITH {APPLIED_LEDGER_CTE},
begins AS (SELECT run_id, min(seq) AS begin_seq FROM removal_attempts GROUP BY run_id),
found AS (SELECT k.seq, arg_max(struct_pack(s := w.status), w.seq) AS write
          FROM kept k JOIN begins b USING (run_id)
          JOIN writes w ON w.owner_id = k.owner_id AND w.url = k.url AND w.seq < b.begin_seq GROUP BY k.seq)
SELECT k.seq, k.run_id, k.owner_id, k.url, f.write.s AS ledger_status,
       CASE WHEN row_number() OVER (PARTITION BY k.run_id, k.owner_id, k.url ORDER BY k.seq) > 1 THEN 'repeated'
            WHEN f.seq IS NULL THEN 'untracked'
            WHEN f.write.s IN ('pending', 'failed') THEN 'queued' ELSE 'not_queued' END AS verdict
FROM kept k LEFT JOIN found f ON f.seq = k.seq"""
