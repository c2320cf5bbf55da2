"""Ledger status and removal-outcome expressions.

``classify_attempt`` turns what a removal attempt observed on a profile page
into a connection status, a success flag and a message; ``outcome_to_ledger``
turns that into the ledger write it causes and the bucket it is tallied in.
In both, the first matching rule wins, so each is one ordered ``when`` chain.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from inboxsweep.schemas import STATUSES

# Messages written by the removal tool, as the service stores them.
MSG_ALREADY_NOT_CONNECTED = "Already not connected"
MSG_STATUS_UNDETERMINED = "Could not determine connection status"
MSG_NO_REMOVE_OPTION = "Could not find 'Remove connection' option"
MSG_DRY_RUN_OK = "[DRY RUN] Successfully found all selectors - would remove connection"
MSG_REMOVED = "Successfully removed"
MSG_VERIFY_FAILED = "Removal verification failed"
MSG_TIMEOUT = "Timeout after 90.0s"

# Extra words appended to the HTTP error message for some status codes.
HTTP_ERROR_REASONS = {
    403: "Access forbidden (may be rate limited or blocked)",
    429: "Rate limited (too many requests)",
    500: "Server error",
    503: "Service unavailable",
}


def decode_status(status: Column | str) -> Column:
    """The status when it is exactly one of the six known values, else null."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.isin(*STATUSES), s)


def status_defaults(message: Column | str) -> Column:
    """A ledger message as stored: null becomes the empty string."""
    m = F.col(message) if isinstance(message, str) else message
    return F.coalesce(m, F.lit(""))


def time_default(updated_at: Column | str, as_of: datetime | None) -> Column:
    """A write's time as stored: null becomes ``as_of``, the time of the job, if there is one."""
    t = F.col(updated_at) if isinstance(updated_at, str) else updated_at
    return t if as_of is None else F.coalesce(t, F.lit(as_of).cast("timestamp_ntz"))


def label_http_error(http_status: Column | str, url: Column | str) -> Column:
    """'HTTP {code} error when accessing {url}', plus a reason for some codes; null below 400."""
    code = F.col(http_status) if isinstance(http_status, str) else http_status
    u = F.col(url) if isinstance(url, str) else url
    reasons = F.create_map(*[x for k, v in HTTP_ERROR_REASONS.items() for x in (F.lit(k), F.lit(" - " + v))])
    reason = F.coalesce(F.try_element_at(reasons, code), F.lit(""))
    return F.when(code >= 400, F.concat(F.lit("HTTP "), code.cast("string"),
                                        F.lit(" error when accessing "), u, reason))


def _has_connect(text: Column) -> Column:
    # Case-sensitive substring test: 'Connected' and '+ Connect' match; null holds nothing.
    return F.coalesce(text.contains("Connect"), F.lit(False))


def classify_attempt(prefix: str = "") -> Column:
    """struct<status, success, message> of one attempt, from the observation columns.

    ``prefix`` qualifies the observation column names (e.g. ``"a."``).
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    more_visible = F.coalesce(c("more_visible"), F.lit(False))
    remove_found = F.coalesce(c("remove_found"), F.lit(False))
    removed = _has_connect(c("connect_text_after")) | c("more_visible_after").eqNullSafe(False)

    def res(status, success, message):
        return F.struct(F.lit(status).alias("status"), F.lit(success).alias("success"),
                        (message if isinstance(message, Column) else F.lit(message)).alias("message"))

    return (
        F.when(c("error").isNotNull(), res("unknown", False, F.concat(F.lit("Error: "), c("error"))))
        .when(~more_visible & _has_connect(c("connect_text")), res("not_connected", False, MSG_ALREADY_NOT_CONNECTED))
        .when(~more_visible, res("unknown", False, MSG_STATUS_UNDETERMINED))
        .when(~remove_found, res("connected", False, MSG_NO_REMOVE_OPTION))
        .when(F.coalesce(c("dry_run"), F.lit(False)), res("connected", True, MSG_DRY_RUN_OK))
        .when(removed, res("connected", True, MSG_REMOVED))
        .otherwise(res("connected", False, MSG_VERIFY_FAILED))
    )


def outcome_to_ledger(status: Column, success: Column, message: Column, prefix: str = "") -> Column:
    """struct<write, ledger_status, ledger_message, tally> for one attempt.

    ``status``, ``success`` and ``message`` come from :func:`classify_attempt`.
    Ledger fields are null when nothing is written.  A dry run still writes
    every outcome except a connected one.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    null_s = F.lit(None).cast("string")

    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    def res(write, ledger_status, ledger_message, tally):
        return F.struct(lit(write).alias("write"),
                        (lit(ledger_status) if ledger_status is not None else null_s).alias("ledger_status"),
                        (lit(ledger_message) if ledger_message is not None else null_s).alias("ledger_message"),
                        (lit(tally) if tally is not None else null_s).alias("tally"))

    connected_status = F.when(success, F.lit("success")).otherwise(F.lit("failed"))
    connected_write = ~F.coalesce(c("dry_run"), F.lit(False))
    return (
        F.when(c("http_status") >= 400, res(False, None, None, None))
        .when(F.coalesce(c("timed_out"), F.lit(False)), res(True, "failed", MSG_TIMEOUT, None))
        .when(c("unexpected_error").isNotNull(),
              res(True, "failed", F.concat(F.lit("Unexpected error: "), c("unexpected_error")), "failed"))
        .when(status == "not_connected", res(True, "not_connected", message, "skipped"))
        .when(status == "unknown", res(True, "failed", message, "failed"))
        .when(status == "connected",
              F.struct(connected_write.alias("write"),
                       F.when(connected_write, connected_status).alias("ledger_status"),
                       F.when(connected_write, message).alias("ledger_message"),
                       connected_status.alias("tally")))
        .otherwise(res(True, "failed", message, "failed"))
    )
