"""Column rules and ledger/run operators on small tables built here, odd rows included.

Names, URLs and messages in these tables are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from inboxsweep.functions.status import classify_attempt, label_http_error, outcome_to_ledger
from inboxsweep.functions.text import clean_profile_name, full_name, normalize_profile_url
from inboxsweep.operators import inbox as I
from inboxsweep.operators import ledger as L
from inboxsweep.operators import outcomes as O
from inboxsweep.schemas import LEDGER, REMOVAL_ATTEMPTS, STATUS_LOG, URL_UPLOADS

BASE = "https://www.example.com"
T0 = dt.datetime(2024, 1, 1)


def _col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_profile_url_rules(spark):
    cases = {
        "//host/in/x": BASE + "//host/in/x",  # starts with a slash, so the base goes before it
        "https://people.example/in/zoë/?a=/in/b&a=c": "https://people.example/in/zoë/",
        "/x?next=/in/y": BASE + "/x",  # the marker may stand in the query
        "http://other.example/in/x/#top": "http://other.example/in/x/#top",
        "/IN/case": None,
        "in/x": None,
        "www.example.com/in/x": None,
        "": None,
    }
    assert _col(spark, [*cases, None], normalize_profile_url) == [*cases.values(), None]


def test_name_rules(spark):
    cases = {"Bo\u3000": "Bo", "\nTessa": "", " Jun Abara • 2nd\nFriend": "Jun Abara", "•": "", "Noor • Sand • 1st": "Noor", "": ""}
    assert _col(spark, [*cases, None], clean_profile_name) == [*cases.values(), ""]
    df = spark.createDataFrame([(None, "Wu"), ("Cy ", " Fox"), ("Bo", None), ("", "")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == [None, "Cy   Fox", None, " "]


def _attempts(spark, rows):
    base = dict(seq=None, run_id=1, owner_id=7, url="u", attempted_at=T0, dry_run=False, http_status=200,
                timed_out=False, error=None, unexpected_error=None, more_visible=True, connect_text=None,
                remove_found=True, connect_text_after=None, more_visible_after=None)
    full = [{**base, "seq": i + 1, **r} for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f] for f in REMOVAL_ATTEMPTS.fieldNames()) for r in full], REMOVAL_ATTEMPTS)


def test_classification_table(spark):
    rows = [
        dict(error="boom"),
        dict(more_visible=False, connect_text="Connected"),
        dict(more_visible=None, connect_text="+ Connect"),
        dict(more_visible=False, connect_text="Follow"),
        dict(more_visible=False),
        dict(remove_found=False),
        dict(remove_found=None),
        dict(dry_run=True),
        dict(connect_text_after="Connect"),
        dict(more_visible_after=False),
        dict(more_visible_after=None),
        dict(more_visible_after=True),
    ]
    got = [tuple(r[0]) for r in _attempts(spark, rows).select(classify_attempt()).collect()]
    assert got == [
        ("unknown", False, "Error: boom"),
        ("not_connected", False, "Already not connected"),
        ("not_connected", False, "Already not connected"),
        ("unknown", False, "Could not determine connection status"),
        ("unknown", False, "Could not determine connection status"),
        ("connected", False, "Could not find 'Remove connection' option"),
        ("connected", False, "Could not find 'Remove connection' option"),
        ("connected", True, "[DRY RUN] Successfully found all selectors - would remove connection"),
        ("connected", True, "Successfully removed"),
        ("connected", True, "Successfully removed"),
        ("connected", False, "Removal verification failed"),
        ("connected", False, "Removal verification failed"),
    ]


def test_outcome_table(spark):
    rows = [
        dict(http_status=429), dict(timed_out=True), dict(unexpected_error="disk full"),
        dict(more_visible=False, connect_text="Connect", dry_run=True), dict(more_visible=False),
        dict(dry_run=True), dict(more_visible_after=False), dict(more_visible_after=True),
    ]
    c = O.classify_attempts(_attempts(spark, rows))
    got = [tuple(r[0]) for r in c.select(outcome_to_ledger(F.col("status"), F.col("success"), F.col("message")))
           .collect()]
    assert got == [
        (False, None, None, None),
        (True, "failed", "Timeout after 90.0s", None),
        (True, "failed", "Unexpected error: disk full", "failed"),
        (True, "not_connected", "Already not connected", "skipped"),
        (True, "failed", "Could not determine connection status", "failed"),
        (False, None, None, "success"),
        (True, "success", "Successfully removed", "success"),
        (True, "failed", "Removal verification failed", "failed"),
    ]
    labels = c.select(label_http_error("http_status", "url")).collect()
    assert labels[0][0] == "HTTP 429 error when accessing u - Rate limited (too many requests)"
    assert labels[1][0] is None


def test_run_cutoff_and_tally(spark):
    # success, timeout, success: the run ends at the timeout, which is written but not tallied
    attempts = _attempts(spark, [dict(url="a", more_visible_after=False), dict(url="b", timed_out=True),
                                 dict(url="c", more_visible_after=False)])
    kept = O.kept_outcomes(attempts)
    assert sorted(r.url for r in kept.collect()) == ["a", "b"]
    (t,) = O.run_tally(kept).collect()
    assert (t.kept_attempts, t.success_count, t.failed_count, t.skipped_count, t.ended_early) == (2, 1, 0, 0, True)
    ledger = O.apply_run(spark.createDataFrame([], LEDGER), kept)
    assert sorted((r.url, r.status) for r in ledger.collect()) == [("a", "success"), ("b", "failed")]


def test_dry_run_writes_only_non_connected(spark):
    attempts = _attempts(spark, [dict(url="a", dry_run=True, more_visible=False, connect_text="Connect"),
                                 dict(url="b", dry_run=True)])
    writes = O.attempt_writes(O.kept_outcomes(attempts)).collect()
    assert [(w.url, w.status) for w in writes] == [("a", "not_connected")]


def test_last_write_wins_by_seq(spark):
    log = spark.createDataFrame([
        (1, 7, "p", "pending", "Test message", T0),
        (2, 7, "p", "success", None, T0 - dt.timedelta(days=30)),
        (2, 7, "p", "success", None, T0 - dt.timedelta(days=30)),
        (3, 7, "q", "legacy", "x", T0),
        (1, 8, "p", "failed", None, T0),
    ], STATUS_LOG)
    ledger = {(r.owner_id, r.url): (r.status, r.message, r.seq) for r in L.latest_writes(log).collect()}
    assert ledger == {(7, "p"): ("success", "", 2), (7, "q"): ("legacy", "x", 3), (8, "p"): ("failed", "", 1)}
    snapshot_then_more = L.latest_writes(L.latest_writes(log.filter("seq <= 1")).unionByName(
        log.filter("seq > 1").select(*L.LEDGER_COLUMNS)))
    assert sorted(map(tuple, snapshot_then_more.collect())) == sorted(map(tuple, L.latest_writes(log).collect()))


def test_load_rules(spark):
    ledger = spark.createDataFrame([(7, "b", "failed", "", T0, 10), (7, "c", "legacy", "", T0, 11)], LEDGER)
    t1, t2 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    uploads = spark.createDataFrame([
        (1, 100, 7, 1, "a", t1), (2, 100, 7, 2, "a", t1), (3, 100, 7, 3, "b", t1), (4, 100, 7, 4, "c", t1),
        (5, 100, 7, 5, None, t1), (6, 101, 7, 1, "  ", t2), (7, 101, 7, 2, "N/A", t2), (8, 101, 7, 3, "a", t2),
        (9, 99, 7, 1, "d", t2),
    ], URL_UPLOADS)
    added = L.enqueue_new_urls(uploads, ledger, F.lit(11))
    assert sorted((r.url, r.batch_id, r.seq) for r in added.collect()) == [("a", 100, 12), ("c", 100, 12), ("d", 99, 13)]
    report = {r.batch_id: (r.total_rows, r.new_urls, r.existing, r.rejected) for r in L.load_report(uploads, added).collect()}
    assert report == {100: (5, 2, 2, 1), 101: (3, 0, 1, 2), 99: (1, 1, 0, 0)}
    loaded = {r.url: (r.status, r.seq) for r in L.load_queue(ledger, added).collect()}
    assert loaded == {"a": ("pending", 12), "b": ("failed", 10), "c": ("pending", 12), "d": ("pending", 13)}
    again = L.enqueue_new_urls(uploads, L.load_queue(ledger, added), F.lit(13))
    assert again.count() == 0


def test_summary_and_candidates_edge_cases(spark):
    me = "Me"
    msgs = []
    def add(conv, sender, n):
        for _ in range(n):
            msgs.append((len(msgs) + 1, 1, conv, sender))
    add("c1", "Ann Lee", 3); add("c2", "Ann Lee", 4); add("c2", me, 1); add("c3", "Bo Wu", 5); add("c3", "Cy Fox", 2)
    add("c4", "Cy Fox", 2); add("c5", me, 2); add("c6", None, 3); add("c7", "Di Ng", 3); add("c7", "Ed Oz", 3)
    add("c8", "Ann Lee", 3); add(None, "Ann Lee", 3)
    msgs.append(msgs[0])  # an overlapping export repeats a message
    messages = spark.createDataFrame(msgs, "msg_id long, owner_id long, conversation_id string, sender string")
    accounts = spark.createDataFrame([(1, me)], "owner_id long, display_name string")
    contacts = spark.createDataFrame([(1, "Ann", "Lee", "u1"), (1, "Bo", "Wu", "u2"), (1, "Bo", "Wu", "u3"),
                                      (1, "Cy", "Fox", "u4"), (1, "Di", "Ng", None)],
                                     "owner_id long, first_name string, last_name string, url string")
    summary = I.conversation_summary(messages, accounts)
    rows = sorted(((r.conversation_id or ""), r.from_name or "", r.from_count, r.user_count) for r in summary.collect())
    assert rows == sorted([("c1", "Ann Lee", 3, 0), ("c2", "Ann Lee", 4, 1), ("c3", "Bo Wu", 5, 0), ("c3", "Cy Fox", 2, 0),
                           ("c4", "Cy Fox", 2, 0), ("c5", "", 0, 2), ("c6", "", 0, 0), ("c7", "Di Ng", 3, 0),
                           ("c7", "Ed Oz", 3, 0), ("c8", "Ann Lee", 3, 0), ("", "", 0, 0)])
    cands = sorted(tuple(r) for r in I.removal_candidates(summary, contacts).collect())
    assert cands == [(1, "Ann Lee", 3, "u1"), (1, "Ann Lee", 3, "u1"), (1, "Bo Wu", 5, "u2"), (1, "Bo Wu", 5, "u3")]
