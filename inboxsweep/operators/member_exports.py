"""Repeated exports of the same members: one inbox, the history of their contacts, checks of removals.

Every export of a member covers the whole history so far, so files overlap.  ``files`` has one row
per file (``upload_id``, ``owner_id``, ``uploaded_at``); a member's files are ordered by
``uploaded_at``, then ``upload_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inboxsweep.operators.ledger import enqueue_urls, pending_rows
from inboxsweep.schemas import QUEUED_STATUSES
from inboxsweep.sources.csv_exports import MESSAGE_COLUMNS

# Fields that make two records the same message; threads move between folders.
MESSAGE_FIELDS = [c for c in MESSAGE_COLUMNS.values() if c != "folder"]
CONTACT_STATE = ["first_name", "last_name", "company", "position"]
STILL_LISTED = "Removal verification failed"


def merged_inbox(messages: DataFrame, files: DataFrame) -> DataFrame:
    """One row per owner and message, from the rows of all message exports.

    ``copies`` is the most often that one file holds the message; ``folder``
    comes from its first record in the newest file that has it.  Each file is
    reduced first, so a record repeated very often costs one row per task.
    """
    same = ["owner_id", *MESSAGE_FIELDS]
    per_file = (messages.join(files.select("upload_id", "owner_id", "uploaded_at"), "upload_id")
                .groupBy(*same, "uploaded_at", "upload_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("record_no", "folder")).alias("first")))
    newest = F.max(F.struct("uploaded_at", "upload_id", F.col("first.folder").alias("folder")))
    is_time = F.col("date_text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z")
    return (per_file.groupBy(*same).agg(F.max("n").alias("copies"), newest.alias("last"))
            .select(*same, "last.folder",
                    F.when(is_time, F.substring("date_text", 1, 19).try_cast("timestamp_ntz")).alias("sent_at"),
                    "copies", F.col("last.upload_id").alias("last_upload_id")))


def contact_history(contacts: DataFrame, files: DataFrame) -> DataFrame:
    """One row per longest run of a member's consecutive files that hold a contact in one state.

    A contact is a URL; its first record in a file counts.  ``ended_by`` tells
    whether the next file lacks the contact (``left``) or has another state
    (``changed``); it is null while the run lasts.
    """
    in_order = Window.partitionBy("owner_id").orderBy("uploaded_at", "upload_id")
    numbered = files.select("upload_id", "owner_id", "uploaded_at", F.row_number().over(in_order).alias("file_no"),
                            F.lead("uploaded_at").over(in_order).alias("next_at"))
    held = (contacts.filter(F.col("url").isNotNull())
            .groupBy("upload_id", "url").agg(F.min(F.struct("record_no", F.struct(*CONTACT_STATE).alias("state"))).alias("first"))
            .join(numbered, "upload_id")
            .select("owner_id", "url", "upload_id", "uploaded_at", "file_no", "next_at", "first.state"))
    of_contact = Window.partitionBy("owner_id", "url").orderBy("file_no")
    goes_on = ((F.lag("file_no").over(of_contact) == F.col("file_no") - 1)
               & F.lag("state").over(of_contact).eqNullSafe(F.col("state")))
    in_next = F.lead("file_no").over(of_contact) == F.col("file_no") + 1
    runs = (held.withColumn("starts", F.when(goes_on, 0).otherwise(1))
            .withColumn("in_next", F.coalesce(in_next, F.lit(False)))
            .withColumn("run", F.sum("starts").over(of_contact))
            .groupBy("owner_id", "url", "run")
            .agg(F.min(F.struct("file_no", "upload_id", "uploaded_at", "state")).alias("first"),
                 F.max(F.struct("file_no", "next_at", "in_next")).alias("last")))
    ended_by = F.when(F.col("last.next_at").isNotNull(), F.when(F.col("last.in_next"), "changed").otherwise("left"))
    return runs.select("owner_id", "url", F.col("first.upload_id").alias("first_upload_id"),
                       *[F.col(f"first.state.{c}").alias(c) for c in CONTACT_STATE],
                       F.col("first.uploaded_at").alias("valid_from"), F.col("last.next_at").alias("valid_to"),
                       ended_by.alias("ended_by"))


def newest_files(files: DataFrame) -> DataFrame:
    """Each owner's newest file: owner_id, upload_id and its time as ``checked_at``."""
    return (files.groupBy("owner_id").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("file"))
            .select("owner_id", "file.upload_id", F.col("file.uploaded_at").alias("checked_at")))


def check_removals(ledger: DataFrame, contacts: DataFrame, files: DataFrame) -> DataFrame:
    """Removals in ``ledger`` that the owner's newest contact export can confirm or refute.

    Only removals before that export are judged.  ``status`` and ``message``
    are those after the check; ``checked_at`` is the time of the export.
    """
    newest = newest_files(files)
    listed = (contacts.filter(F.col("url").isNotNull()).join(newest.select("upload_id"), "upload_id", "left_semi")
              .select("upload_id", "url").distinct().withColumn("listed", F.lit(True)))
    still = F.coalesce("listed", F.lit(False))
    return (ledger.filter(F.col("status") == "success").join(newest, "owner_id")
            .filter(F.col("updated_at") < F.col("checked_at"))
            .join(listed, ["upload_id", "url"], "left")
            .select("owner_id", "url", "upload_id", still.alias("still_contact"),
                    F.when(still, "failed").otherwise(F.col("status")).alias("status"),
                    F.when(still, STILL_LISTED).otherwise(F.col("message")).alias("message"), "checked_at"))


def round_writes(ledger: DataFrame, checked: DataFrame, candidates: DataFrame, as_of: Column) -> DataFrame:
    """What a cleanup round writes to ``ledger``, with the ``reason`` of each write.

    People that :func:`check_removals` finds still listed are ``failed`` again (``still_contact``), and
    candidates without a known status become ``pending`` (``new``).  A known status is never replaced by the
    latter, so no URL is written twice, and a second round over the resulting ledger writes nothing.
    """
    seq = F.coalesce(ledger.agg(F.max("seq")).scalar(), F.lit(0)) + 1
    again = checked.filter("still_contact").select(
        "owner_id", "url", "status", "message", as_of.alias("updated_at"), seq.alias("seq"))
    return (again.withColumn("reason", F.lit("still_contact"))
            .unionByName(pending_rows(enqueue_urls(candidates, ledger), seq, as_of).withColumn("reason", F.lit("new"))))


def round_queue(ledger: DataFrame, writes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Whom the next run must visit, from the ledger after a round's ``writes``, with the reason and message count."""
    counts = candidates.groupBy("owner_id", "url").agg(F.max("from_count").alias("from_count"))
    return (ledger.filter(F.col("status").isin(*QUEUED_STATUSES))
            .join(writes.select("owner_id", "url", "reason"), ["owner_id", "url"], "left")
            .join(counts, ["owner_id", "url"], "left")
            .select("owner_id", "url", "status", "message", "updated_at", F.coalesce("reason", F.lit("kept")).alias("reason"),
                    "from_count"))
