"""Schemas of the input tables and the constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The six ledger status values the service writes.  Anything else stored in
# the ledger (legacy values, other case, trailing spaces) reads as absent.
STATUSES = ("connected", "not_connected", "unknown", "pending", "success", "failed")

# Statuses that put a URL in the work queue (besides a missing status).
QUEUED_STATUSES = ("pending", "failed")

# pandas' default missing-value tokens; CSV export values equal to one of these
# read as null.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values of an uploaded URL list that count as "no URL" besides null and blank.
URL_NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Every character Python's str.strip() removes: the Unicode white space used
# when names and locations are trimmed.  Derived from the rule, not listed.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

DEFAULT_BASE_URL = "https://www.example.com"
DEFAULT_MIN_MESSAGES = 3
DEFAULT_MAX_PAGES = 100
DRY_RUN_MAX_PAGES = 2
DRY_RUN_BATCH = 5

_ts = T.TimestampNTZType()

ACCOUNTS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("profile_url", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("created_at", _ts),
])

INBOX_MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("conversation_id", T.StringType()),
    T.StructField("conversation_title", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("sender_profile_url", T.StringType()),
    T.StructField("recipients", T.StringType()),
    T.StructField("sent_at", _ts),
    T.StructField("subject", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("folder", T.StringType()),
])

CONTACTS = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("email_address", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("connected_on", T.DateType()),
])

STATUS_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("updated_at", _ts),
])

# A ledger snapshot: one row per (owner_id, url), the last write by seq.
LEDGER = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("updated_at", _ts),
    T.StructField("seq", T.LongType()),
])

URL_UPLOADS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("submitted_at", _ts),
])

REMOVAL_ATTEMPTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempted_at", _ts),
    T.StructField("dry_run", T.BooleanType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("timed_out", T.BooleanType()),
    T.StructField("error", T.StringType()),
    T.StructField("unexpected_error", T.StringType()),
    T.StructField("more_visible", T.BooleanType()),
    T.StructField("connect_text", T.StringType()),
    T.StructField("remove_found", T.BooleanType()),
    T.StructField("connect_text_after", T.StringType()),
    T.StructField("more_visible_after", T.BooleanType()),
])

SAVED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", _ts),
    T.StructField("timed_out", T.BooleanType()),
    T.StructField("html", T.StringType()),
])

CSV_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", _ts),
    T.StructField("body", T.StringType()),
])

# Saved pages of searches that were crawled several times.
RECRAWLED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("crawl_no", T.IntegerType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", _ts),
    T.StructField("timed_out", T.BooleanType()),
    T.StructField("html", T.StringType()),
])

TABLES = {
    "accounts": ACCOUNTS,
    "inbox_messages": INBOX_MESSAGES,
    "contacts": CONTACTS,
    "status_log": STATUS_LOG,
    "url_uploads": URL_UPLOADS,
    "removal_attempts": REMOVAL_ATTEMPTS,
    "saved_pages": SAVED_PAGES,
    "csv_uploads": CSV_UPLOADS,
    "member_exports": CSV_UPLOADS,
    "recrawled_pages": RECRAWLED_PAGES,
}
