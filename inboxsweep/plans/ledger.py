"""Status-ledger jobs over ``status_log`` and ``url_uploads``.

Jobs that change the ledger write a new snapshot version under a ledger
folder (see :mod:`inboxsweep.sources.ledger_store`) and return the snapshot
read back from storage.  Without an explicit folder they use a new folder
under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxsweep.operators import ledger as L
from inboxsweep.schemas import DRY_RUN_BATCH, UNICODE_WHITESPACE
from inboxsweep.session import work_dir
from inboxsweep.sources.ledger_store import read_ledger, read_queue, report_path, write_snapshot
from inboxsweep.sources.tables import read_table


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger folded from every write in ``status_log`` (not stored)."""
    return L.latest_writes(read_table(spark, data_dir, "status_log"))


def refresh_ledger(spark: SparkSession, writes: DataFrame, ledger_root: str) -> DataFrame:
    """Fold ``writes`` into the newest snapshot under ``ledger_root`` and store the result as the next version.

    Folding is "max by seq", so replaying writes that are already in the
    snapshot changes nothing and re-running adds nothing.
    """
    base = read_ledger(spark, ledger_root)
    write_snapshot(L.latest_writes(base.unionByName(writes.select(*L.LEDGER_COLUMNS))), ledger_root)
    return read_ledger(spark, ledger_root)


def ledger_snapshot(spark: SparkSession, data_dir: str, ledger_root: str | None = None) -> DataFrame:
    """The current ledger (last write per owner and URL), stored as a new snapshot version."""
    root = ledger_root or work_dir(spark, "ledger")
    return refresh_ledger(spark, read_table(spark, data_dir, "status_log"), root)


def decode_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger status read as one of the six known values, else null."""
    return L.decode_statuses(current_ledger(spark, data_dir))


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The work queue: ledger rows with status null, pending or failed."""
    return L.pending_urls(current_ledger(spark, data_dir))


def stored_queue(spark: SparkSession, ledger_root: str) -> DataFrame:
    """The work queue of the newest snapshot under ``ledger_root``, read without the rest of the ledger."""
    return L.pending_urls(read_queue(spark, ledger_root))


def next_batch(spark: SparkSession, data_dir: str, n: int = DRY_RUN_BATCH) -> DataFrame:
    """The first ``n`` queued URLs per owner (5 on a dry run)."""
    return L.next_batch(current_ledger(spark, data_dir), n)


def ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time success, failed and not_connected counts per owner."""
    return L.ledger_totals(current_ledger(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows per owner and exact status value."""
    return L.status_distribution(current_ledger(spark, data_dir))


def lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known ledger status of every uploaded URL row."""
    uploads = read_table(spark, data_dir, "url_uploads")
    return L.lookup_status(uploads, L.latest_writes(L.writes_of(read_table(spark, data_dir, "status_log"), uploads)))


def _added(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    log = read_table(spark, data_dir, "status_log")
    uploads = read_table(spark, data_dir, "url_uploads")
    ledger = L.latest_writes(log)
    base_seq = log.agg(F.max("seq")).scalar()
    return uploads, ledger, L.enqueue_new_urls(uploads, ledger, base_seq)


def enqueue_new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (owner_id, url) pairs that loading every uploaded list adds as pending."""
    log = read_table(spark, data_dir, "status_log")
    uploads = read_table(spark, data_dir, "url_uploads")
    added = L.enqueue_new_urls(uploads, L.latest_writes(L.writes_of(log, uploads)), log.agg(F.max("seq")).scalar())
    return added.select("owner_id", "url", "batch_id", "seq")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded list: rows, new URLs, known URLs and rejected rows."""
    uploads = read_table(spark, data_dir, "url_uploads")
    ledger = L.latest_writes(L.writes_of(read_table(spark, data_dir, "status_log"), uploads))
    return L.load_report(uploads, L.added_pairs(L.upload_firsts(uploads), ledger))


def load_queue(spark: SparkSession, data_dir: str, ledger_root: str | None = None) -> DataFrame:
    """The ledger after loading every uploaded URL list, stored as a new snapshot.

    The load report is written beside the snapshots, under
    ``reports/v<snapshot version>/load``.
    """
    uploads, ledger, added = _added(spark, data_dir)
    root = ledger_root or work_dir(spark, "ledger")
    snapshot = write_snapshot(L.load_queue(ledger, added), root)
    L.load_report(uploads, added).write.mode("errorifexists").parquet(report_path(snapshot, "load"))
    return read_ledger(spark, root)


# What the jobs above return, stated as DuckDB SQL over the stored tables registered as views under
# their names; the tests compare the jobs above with these statements.

KNOWN_STATUSES_SQL = "('connected', 'not_connected', 'unknown', 'pending', 'success', 'failed')"
_URL_TOKENS = "('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"

LEDGER_CTE = """
ledger AS (SELECT owner_id, url, status, coalesce(message, '') AS message, updated_at, seq
           FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, url ORDER BY seq DESC) AS rn
                 FROM status_log) WHERE rn = 1)
"""

LEDGER_SNAPSHOT_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

DECODE_STATUSES_SQL = f"""WITH {LEDGER_CTE}
SELECT owner_id, url, status, CASE WHEN status IN {KNOWN_STATUSES_SQL} THEN status END AS known_status FROM ledger"""

PENDING_URLS_SQL = f"""WITH {LEDGER_CTE}
SELECT owner_id, url, status, seq FROM ledger WHERE status IS NULL OR status IN ('pending', 'failed')"""

NEXT_BATCH_SQL = f"""WITH {LEDGER_CTE}
SELECT owner_id, CAST(position AS INTEGER) AS position, url, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY owner_id ORDER BY seq, url) AS position
  FROM ledger WHERE status IS NULL OR status IN ('pending', 'failed')) WHERE position <= 5"""

LEDGER_TOTALS_SQL = f"""WITH {LEDGER_CTE}
SELECT owner_id,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE status = 'not_connected') AS BIGINT) AS not_connected_count
FROM ledger GROUP BY owner_id"""

STATUS_DISTRIBUTION_SQL = f"""WITH {LEDGER_CTE}
SELECT owner_id, status, status IN {KNOWN_STATUSES_SQL} AS known, count(*) AS url_count
FROM ledger GROUP BY owner_id, status"""

LOOKUP_STATUS_SQL = f"""WITH {LEDGER_CTE}
SELECT u.entry_id, u.owner_id, u.url, CASE WHEN l.status IN {KNOWN_STATUSES_SQL} THEN l.status END AS status
FROM url_uploads u LEFT JOIN ledger l ON l.owner_id = u.owner_id AND l.url = u.url"""


def _load_ctes() -> str:
    return f"""{LEDGER_CTE},
valid AS (SELECT * FROM url_uploads WHERE url IS NOT NULL AND trim(url, '{UNICODE_WHITESPACE}') <> ''
          AND url NOT IN {_URL_TOKENS}),
batches AS (SELECT batch_id, min(owner_id) AS owner_id, min(submitted_at) AS submitted_at,
                   row_number() OVER (ORDER BY min(submitted_at), batch_id) AS rnk
            FROM url_uploads GROUP BY batch_id),
firsts AS (SELECT v.owner_id, v.url, min(b.rnk) AS rnk FROM valid v JOIN batches b USING (batch_id)
           GROUP BY v.owner_id, v.url),
added AS (SELECT f.owner_id, f.url, b.batch_id, b.submitted_at,
                 CAST((SELECT max(seq) FROM status_log) + f.rnk AS BIGINT) AS seq
          FROM firsts f JOIN batches b ON b.rnk = f.rnk
          WHERE NOT EXISTS (SELECT 1 FROM ledger l WHERE l.owner_id = f.owner_id AND l.url = f.url
                            AND l.status IN {KNOWN_STATUSES_SQL}))
"""


ENQUEUE_NEW_URLS_SQL = f"WITH {_load_ctes()} SELECT owner_id, url, batch_id, seq FROM added"

LOAD_QUEUE_SQL = f"""WITH {_load_ctes()}
SELECT * FROM ledger l WHERE NOT EXISTS (SELECT 1 FROM added a WHERE a.owner_id = l.owner_id AND a.url = l.url)
UNION ALL
SELECT owner_id, url, 'pending' AS status, '' AS message, submitted_at AS updated_at, seq FROM added"""

LOAD_REPORT_SQL = f"""WITH {_load_ctes()},
per_batch AS (SELECT batch_id, min(owner_id) AS owner_id, count(*) AS total_rows,
                     count(*) FILTER (WHERE NOT (url IS NOT NULL AND trim(url, '{UNICODE_WHITESPACE}') <> ''
                                                 AND url NOT IN {_URL_TOKENS})) AS rejected
              FROM url_uploads GROUP BY batch_id),
new AS (SELECT batch_id, count(*) AS new_urls FROM added GROUP BY batch_id)
SELECT p.batch_id, p.owner_id, p.total_rows, coalesce(n.new_urls, 0) AS new_urls,
       p.total_rows - p.rejected - coalesce(n.new_urls, 0) AS existing, p.rejected
FROM per_batch p LEFT JOIN new n USING (batch_id)"""
