"""Jobs that span the inbox, the ledger and the removal runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.functions.status import decode_status
from inboxsweep.operators import inbox as I
from inboxsweep.operators import ledger as L
from inboxsweep.operators import outcomes as O
from inboxsweep.plans.inbox import REMOVAL_CANDIDATES_SQL, TOLD_APART_CTE
from inboxsweep.plans.ledger import KNOWN_STATUSES_SQL, LEDGER_CTE
from inboxsweep.plans.outcomes import APPLIED_LEDGER_CTE
from inboxsweep.schemas import DEFAULT_MIN_MESSAGES
from inboxsweep.session import work_dir
from inboxsweep.sources.ledger_store import report_path, write_snapshot
from inboxsweep.sources.sinks import write_candidates
from inboxsweep.sources.tables import read_table, stored


def _candidates(spark: SparkSession, data_dir: str, min_messages: int) -> DataFrame:
    summary = I.conversation_summary(read_table(spark, data_dir, "inbox_messages"),
                                     read_table(spark, data_dir, "accounts"))
    return I.removal_candidates(summary, read_table(spark, data_dir, "contacts"), min_messages)


def enqueue_candidates(spark: SparkSession, data_dir: str, min_messages: int = DEFAULT_MIN_MESSAGES,
                       ledger_root: str | None = None, as_of: str | None = None) -> DataFrame:
    """Queue every removal candidate's URL into its owner's ledger.

    Writes the candidate list (CSV per owner) and a new ledger snapshot in
    which every candidate URL without a known status is pending with message
    ''; the new rows share seq = the ledger's maximum + 1 and ``updated_at`` =
    ``as_of`` (default: the query's current local time).  Returns one row per
    (owner_id, url) with its known status and whether it was added.
    """
    root = ledger_root or work_dir(spark, "ledger")
    candidates = stored(_candidates(spark, data_dir, min_messages), "candidates")
    log = read_table(spark, data_dir, "status_log")
    ledger = L.latest_writes(log)
    report = stored(L.enqueue_urls(candidates, ledger), "report")
    stamp = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    next_seq = F.coalesce(log.agg(F.max("seq")).scalar(), F.lit(0)) + 1
    snapshot = write_snapshot(L.latest_writes(ledger.unionByName(L.pending_rows(report, next_seq, stamp))), root)
    write_candidates(candidates, report_path(snapshot, "candidates"))
    return report


def cleanup_funnel(spark: SparkSession, data_dir: str, min_messages: int = DEFAULT_MIN_MESSAGES) -> DataFrame:
    """Per owner: candidate URLs, how many the ledger already tracked, how many the runs removed."""
    pairs = stored(_candidates(spark, data_dir, min_messages).select("owner_id", "url").distinct(), "candidates")
    # Only the candidates' own writes are folded, not the whole ledger.
    ledger = L.latest_writes(read_table(spark, data_dir, "status_log").join(pairs, ["owner_id", "url"], "left_semi"))
    writes = O.attempt_writes(O.kept_outcomes(read_table(spark, data_dir, "removal_attempts")))
    before = ledger.select("owner_id", "url", decode_status("status").alias("known"))
    after = (L.latest_writes(ledger.unionByName(writes.join(pairs, ["owner_id", "url"], "left_semi")))
             .select("owner_id", "url", F.col("status").alias("final_status")))
    per_owner = (pairs.join(before, ["owner_id", "url"], "left").join(after, ["owner_id", "url"], "left")
                 .groupBy("owner_id")
                 .agg(F.count(F.lit(1)).alias("candidate_urls"),
                      F.count("known").alias("tracked"),
                      F.count_if(F.col("final_status") == "success").alias("removed")))
    return (read_table(spark, data_dir, "accounts").select("owner_id")
            .join(per_owner, "owner_id", "left")
            .select("owner_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ("candidate_urls", "tracked", "removed")]))


def contact_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contact: messages received and sent, the last of each, and the status after all recorded runs."""
    found = I.contact_overview(read_table(spark, data_dir, "inbox_messages"), read_table(spark, data_dir, "accounts"),
                               read_table(spark, data_dir, "contacts"))
    pairs = read_table(spark, data_dir, "contacts").select("owner_id", "url")
    kept = O.kept_outcomes(read_table(spark, data_dir, "removal_attempts"))
    writes = read_table(spark, data_dir, "status_log").select(*L.LEDGER_COLUMNS).unionByName(O.attempt_writes(kept))
    ledger = L.latest_writes(L.writes_of(writes, pairs)).select("owner_id", "url", "status")
    return found.join(ledger, ["owner_id", "url"], "left")


# What the jobs above return, stated as DuckDB SQL over the stored tables registered as views under
# their names; the tests compare the jobs above with these statements.

def _funnel_sql() -> tuple[str, str]:
    pairs = f"pairs AS (SELECT DISTINCT owner_id, url FROM ({REMOVAL_CANDIDATES_SQL}))"
    enqueue = f"""WITH {LEDGER_CTE}, {pairs}
SELECT p.owner_id, p.url, CASE WHEN l.status IN {KNOWN_STATUSES_SQL} THEN l.status END AS known_status,
       (l.status IS NULL OR l.status NOT IN {KNOWN_STATUSES_SQL}) AS added
FROM pairs p LEFT JOIN ledger l ON l.owner_id = p.owner_id AND l.url = p.url"""
    funnel = f"""WITH {LEDGER_CTE}, {APPLIED_LEDGER_CTE}, {pairs},
per_owner AS (
  SELECT p.owner_id, count(*) AS candidate_urls,
         count(*) FILTER (WHERE l.status IN {KNOWN_STATUSES_SQL}) AS tracked,
         count(*) FILTER (WHERE a.status = 'success') AS removed
  FROM pairs p LEFT JOIN ledger l ON l.owner_id = p.owner_id AND l.url = p.url
               LEFT JOIN applied a ON a.owner_id = p.owner_id AND a.url = p.url
  GROUP BY p.owner_id)
SELECT acc.owner_id, CAST(coalesce(candidate_urls, 0) AS BIGINT) AS candidate_urls,
       CAST(coalesce(tracked, 0) AS BIGINT) AS tracked, CAST(coalesce(removed, 0) AS BIGINT) AS removed
FROM accounts acc LEFT JOIN per_owner USING (owner_id)"""
    return enqueue, funnel


ENQUEUE_CANDIDATES_SQL, CLEANUP_FUNNEL_SQL = _funnel_sql()

CONTACT_OVERVIEW_SQL = f"""WITH {APPLIED_LEDGER_CTE}, {TOLD_APART_CTE},
received AS (SELECT owner_id, sender_profile_url AS url, count(*) AS n, max(sent_at) AS last_at
             FROM told WHERE NOT own GROUP BY owner_id, sender_profile_url),
addressed AS (SELECT owner_id, msg_id, sent_at, trim(unnest(string_split(recipients, ',')), ' ') AS name FROM told WHERE own),
reached AS (SELECT DISTINCT c.owner_id, c.url, a.msg_id, a.sent_at
            FROM contacts c JOIN addressed a
              ON a.owner_id = c.owner_id AND a.name = trim(c.first_name || ' ' || c.last_name, ' ') AND a.name <> ''),
sent AS (SELECT owner_id, url, count(*) AS n, max(sent_at) AS last_at FROM reached GROUP BY owner_id, url)
SELECT c.owner_id, c.url, coalesce(r.n, 0) AS received, coalesce(s.n, 0) AS sent,
       r.last_at AS last_received_at, s.last_at AS last_sent_at, l.status
FROM (SELECT DISTINCT owner_id, url FROM contacts WHERE url IS NOT NULL) c
LEFT JOIN received r ON r.owner_id = c.owner_id AND r.url = c.url
LEFT JOIN sent s ON s.owner_id = c.owner_id AND s.url = c.url
LEFT JOIN applied l ON l.owner_id = c.owner_id AND l.url = c.url"""
