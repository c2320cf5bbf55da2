"""The per-owner status ledger: last write wins, by write order.

A ledger row is keyed by (owner_id, url).  Every write carries ``seq``, its
position in write order; the write with the highest ``seq`` wins the whole
row, message included.  ``updated_at`` is the writer's clock and is never
compared.  Rows with the same ``seq`` are replays of one write.  Because the
rule is "max by seq", folding a snapshot with later writes gives the same
ledger as folding all writes.

Queue and load rules:

* the work queue holds rows whose status is null, ``pending`` or ``failed``;
* a stored status outside the six known values reads as absent;
* loading URL lists adds an (owner, url) as ``pending`` when its status reads
  as absent; batches load in (submitted_at, batch_id) order and the rows a
  batch adds share ``seq`` = base + its rank in that order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxsweep.functions.status import decode_status, status_defaults, time_default
from inboxsweep.functions.text import trim_unicode
from inboxsweep.operators.inbox import top_per_owner
from inboxsweep.operators.ordering import positions
from inboxsweep.schemas import DRY_RUN_BATCH, QUEUED_STATUSES, STATUSES, URL_NULL_TOKENS

LEDGER_COLUMNS = ["owner_id", "url", "status", "message", "updated_at", "seq"]


def latest_writes(writes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Fold writes (owner_id, url, status, message, updated_at, seq) into a ledger.

    ``row_number() == 1`` per key is planned with a window group limit that
    also runs before the shuffle, so a URL written a million times contributes
    one row per map task.  Writes with the same ``seq`` are replays; the other
    columns break such ties only so that a re-run task picks the same row.
    Writes without a time get that of the job, ``as_of``, if given.
    """
    w = Window.partitionBy("owner_id", "url").orderBy(
        F.desc("seq"), F.asc_nulls_last("status"), F.asc_nulls_last("message"), F.asc_nulls_last("updated_at"))
    return (writes.select(*LEDGER_COLUMNS)
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("owner_id", "url", "status", status_defaults("message").alias("message"),
                    time_default("updated_at", as_of).alias("updated_at"), "seq"))


def fold_writes(ledger: DataFrame, writes: DataFrame) -> DataFrame:
    """``ledger`` with later ``writes`` folded in; the same rows as folding all writes at once.

    Both sides are joined by key, so a ledger stored in buckets of (owner_id, url) stays where it is
    and only the new writes are shuffled.
    """
    new = latest_writes(writes)
    old = ledger.select(*LEDGER_COLUMNS)
    newer = new["seq"].isNotNull() & (old["seq"].isNull() | (new["seq"] > old["seq"]))
    same = (old["owner_id"] == new["owner_id"]) & (old["url"] == new["url"])
    return old.join(new, same, "full_outer").select(*(F.when(newer, new[c]).otherwise(old[c]).alias(c) for c in LEDGER_COLUMNS))


def writes_of(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """The writes of ``log`` to the (owner_id, url) of ``pairs``; the others need no folding to look these up."""
    return log.join(pairs.select("owner_id", "url").distinct(), ["owner_id", "url"], "left_semi")


def decode_statuses(ledger: DataFrame) -> DataFrame:
    """Ledger rows with ``known_status``: the status if it is one of the six values, else null."""
    return ledger.select("owner_id", "url", "status", decode_status("status").alias("known_status"))


def is_queued() -> Column:
    """Whether a ledger row is in the work queue: status null, ``pending`` or ``failed`` exactly."""
    return F.col("status").isNull() | F.col("status").isin(*QUEUED_STATUSES)


def queued(ledger: DataFrame) -> DataFrame:
    """Ledger rows in the work queue."""
    return ledger.filter(is_queued())


def pending_urls(ledger: DataFrame) -> DataFrame:
    """The work queue: owner_id, url, status, seq."""
    return queued(ledger).select("owner_id", "url", "status", "seq")


def next_batch(ledger: DataFrame, n: int = DRY_RUN_BATCH) -> DataFrame:
    """The first ``n`` queued URLs per owner, by seq then url."""
    if n < 1:
        raise ValueError("the batch size must be 1 or more")
    return (top_per_owner(queued(ledger), [F.asc("seq"), F.asc("url")], n, "position")
            .select("owner_id", "position", "url", "seq"))


def queue_positions(ledger: DataFrame) -> DataFrame:
    """The whole work queue per owner, numbered by seq then url (distributed numbering)."""
    return (positions(queued(ledger), ["seq", "url"], ["owner_id"], "position")
            .select("owner_id", "position", "url", "status"))


def lookup_status(uploads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Known ledger status of each uploaded row, matched on owner and exact URL; else null."""
    return (uploads.select("entry_id", "owner_id", "url")
            .join(ledger.select("owner_id", "url", "status"), ["owner_id", "url"], "left")
            .select("entry_id", "owner_id", "url", decode_status("status").alias("status")))


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """All-time success, failed and not_connected rows per owner (exact values only)."""
    def n(status: str) -> Column:
        return F.count_if(F.col("status") == status).alias(f"{status}_count")
    return ledger.groupBy("owner_id").agg(n("success"), n("failed"), n("not_connected"))


def status_distribution(ledger: DataFrame) -> DataFrame:
    """Ledger rows per owner and exact status value, flagged when the value is known."""
    return (ledger.groupBy("owner_id", "status").agg(F.count(F.lit(1)).alias("url_count"))
            .select("owner_id", "status", F.col("status").isin(*STATUSES).alias("known"), "url_count"))


def valid_upload_url(url: Column | str = "url") -> Column:
    """False for null, empty, blank and null-token values of an uploaded URL list."""
    u = F.col(url) if isinstance(url, str) else url
    return F.coalesce(u.isNotNull() & (trim_unicode(u) != "") & ~u.isin(*URL_NULL_TOKENS), F.lit(False))


def upload_firsts(uploads: DataFrame) -> DataFrame:
    """Per (owner_id, url) with a valid value: the earliest batch containing it, by (submitted_at, batch_id)."""
    return (uploads.filter(valid_upload_url("url"))
            .groupBy("owner_id", "url")
            .agg(F.min(F.struct("submitted_at", "batch_id")).alias("_first"))
            .select("owner_id", "url", F.col("_first.submitted_at").alias("submitted_at"),
                    F.col("_first.batch_id").alias("batch_id")))


def upload_batches(uploads: DataFrame) -> DataFrame:
    """Per uploaded batch: owner, submission time, rows and rejected rows."""
    return (uploads.groupBy("batch_id")
            .agg(F.min("owner_id").alias("owner_id"), F.min("submitted_at").alias("submitted_at"),
                 F.count(F.lit(1)).alias("total_rows"), F.count_if(~valid_upload_url("url")).alias("rejected")))


def _merged_batches(batches: DataFrame) -> DataFrame:
    # A batch seen in pieces (for example over several micro-batches) counts once.
    return (batches.groupBy("batch_id")
            .agg(F.min("owner_id").alias("owner_id"), F.min("submitted_at").alias("submitted_at"),
                 F.sum("total_rows").alias("total_rows"), F.sum("rejected").alias("rejected")))


def batch_ranks(batches: DataFrame) -> DataFrame:
    """Batches (from :func:`upload_batches`) with their load ``rank`` in (submitted_at, batch_id) order."""
    return positions(_merged_batches(batches), ["submitted_at", "batch_id"], (), "rank")


def added_pairs(firsts: DataFrame, ledger: DataFrame) -> DataFrame:
    """(owner_id, url, batch_id): pairs whose status reads as absent, with the earliest batch holding them.

    ``firsts`` may hold several rows per pair (reductions of separate pieces);
    the earliest (submitted_at, batch_id) wins.
    """
    first = (firsts.groupBy("owner_id", "url")
             .agg(F.min(F.struct("submitted_at", "batch_id")).alias("_first"))
             .select("owner_id", "url", F.col("_first.batch_id").alias("batch_id")))
    known = ledger.filter(decode_status("status").isNotNull()).select("owner_id", "url")
    return first.join(known, ["owner_id", "url"], "left_anti")


def added_urls(firsts: DataFrame, batches: DataFrame, ledger: DataFrame, base_seq: Column) -> DataFrame:
    """Pairs that loading adds as pending, from :func:`upload_firsts` and :func:`upload_batches` rows.

    Columns: owner_id, url, batch_id, seq, submitted_at (``seq`` = ``base_seq``
    + the batch's rank in load order).
    """
    ranks = batch_ranks(batches).select("batch_id", "rank", "submitted_at")
    return (added_pairs(firsts, ledger).join(ranks, "batch_id")
            .select("owner_id", "url", "batch_id", (F.coalesce(base_seq, F.lit(0)) + F.col("rank")).alias("seq"),
                    "submitted_at"))


def enqueue_new_urls(uploads: DataFrame, ledger: DataFrame, base_seq: Column) -> DataFrame:
    """(owner_id, url) pairs that loading every batch adds as pending.

    A pair is added by the first batch of its owner that contains it, when its
    ledger status reads as absent.  Columns: owner_id, url, batch_id, seq,
    submitted_at (``seq`` = ``base_seq`` + the batch's rank).
    """
    return added_urls(upload_firsts(uploads), upload_batches(uploads), ledger, base_seq)


def load_queue(ledger: DataFrame, added: DataFrame) -> DataFrame:
    """The ledger after loading: added pairs become pending with message ''; other rows stay."""
    new_rows = added.select("owner_id", "url", F.lit("pending").alias("status"), F.lit("").alias("message"),
                            F.col("submitted_at").alias("updated_at"), "seq")
    return (ledger.select(*LEDGER_COLUMNS)
            .join(added.select("owner_id", "url"), ["owner_id", "url"], "left_anti")
            .unionByName(new_rows))


def load_report(uploads: DataFrame, added: DataFrame) -> DataFrame:
    """Per batch: rows, new URLs, already known rows and rejected rows.

    ``added`` needs only (batch_id) per added pair, e.g. :func:`added_pairs`.
    ``new_urls + existing + rejected = total_rows``: a URL repeated in a batch
    counts once as new and then as existing.
    """
    return load_report_from(upload_batches(uploads), added)


def load_report_from(batches: DataFrame, added: DataFrame) -> DataFrame:
    """:func:`load_report` from :func:`upload_batches` rows (possibly several per batch)."""
    new = added.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_urls"))
    new_urls = F.coalesce("new_urls", F.lit(0))
    return (_merged_batches(batches).join(new, "batch_id", "left")
            .select("batch_id", "owner_id", "total_rows", new_urls.alias("new_urls"),
                    (F.col("total_rows") - F.col("rejected") - new_urls).alias("existing"), "rejected"))


def enqueue_urls(pairs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (owner_id, url) pairs with their known ledger status; ``added`` when none."""
    return (pairs.select("owner_id", "url").distinct()
            .join(ledger.select("owner_id", "url", "status"), ["owner_id", "url"], "left")
            .select("owner_id", "url", decode_status("status").alias("known_status"))
            .withColumn("added", F.col("known_status").isNull()))


def pending_rows(added: DataFrame, seq: Column, updated_at: Column) -> DataFrame:
    """Ledger writes that queue the ``added`` pairs as pending with message ''."""
    return added.filter("added").select("owner_id", "url", F.lit("pending").alias("status"),
                                        F.lit("").alias("message"), updated_at.alias("updated_at"),
                                        seq.alias("seq"))


def ledger_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows whose status or message differ between two ledgers (for example before and after a run).

    Columns: owner_id, url, status_before, status_after, message_before,
    message_after, seq_after; a row only in one ledger has nulls on the other
    side.  Equal rows are left out.
    """
    b = before.select("owner_id", "url", F.col("status").alias("status_before"),
                      F.col("message").alias("message_before"))
    a = after.select("owner_id", "url", F.col("status").alias("status_after"),
                     F.col("message").alias("message_after"), F.col("seq").alias("seq_after"))
    same = (F.col("status_before").eqNullSafe(F.col("status_after"))
            & F.col("message_before").eqNullSafe(F.col("message_after")))
    return (b.join(a, ["owner_id", "url"], "full_outer").filter(~same)
            .select("owner_id", "url", "status_before", "status_after", "message_before", "message_after",
                    "seq_after"))
