"""Streams equal their batch twins, over many micro-batches, shuffled arrival and a restart."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inboxsweep.plans import inbox, ledger, outcomes, profiles
from inboxsweep.streaming import conversations, profiles as stream_profiles, runs
from inboxsweep.streaming import ledger as stream_ledger
from inboxsweep.streaming.common import session_conf

FOLDER = "sf0.01"


def _split(src_dir, dst_dir, name, parts, seed=1):
    """Write table ``name`` as ``parts`` files of shuffled rows named ``<name>-<i>.parquet``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    step = -(-len(order) // parts)
    return [(os.path.join(dst_dir, f"{name}-{i:03d}.parquet"), table.take(order[i * step:(i + 1) * step]))
            for i in range(parts)]


def _run_twice(spark, job, src_dir, work, name, static=(), parts=6):
    data = os.path.join(work, "data")
    os.makedirs(data)
    for t in static:
        shutil.copy(os.path.join(src_dir, f"{t}.parquet"), data)
    pieces = _split(src_dir, data, name, parts)
    out = os.path.join(work, "out")
    for path, table in pieces[: parts // 2]:
        pq.write_table(table, path)
    job(spark, data, out_root=out, max_files_per_trigger=1)
    for path, table in pieces[parts // 2:]:
        pq.write_table(table, path)
    return job(spark, data, out_root=out, max_files_per_trigger=2)


def _same(a, b):
    ra, rb = sorted(map(repr, map(tuple, a.collect()))), sorted(map(repr, map(tuple, b.collect())))
    assert len(ra) == len(rb)
    assert ra == rb


@pytest.fixture()
def src(data_root):
    return os.path.join(data_root, FOLDER)


def test_status_upsert(spark, src, scratch):
    got = _run_twice(spark, stream_ledger.stream_status_upsert, src, scratch, "status_log", parts=20)
    _same(got, ledger.current_ledger(spark, src))


@pytest.mark.parametrize("parts", [6, 24])
def test_enqueue_urls(spark, src, scratch, parts):
    got = _run_twice(spark, stream_ledger.stream_enqueue_urls, src, scratch, "url_uploads", static=["status_log"],
                     parts=parts)
    _same(got, ledger.load_queue(spark, src, ledger_root=os.path.join(scratch, "batch")))


def test_run_outcomes_and_tally(spark, src, scratch):
    got = _run_twice(spark, runs.stream_run_outcomes, src, os.path.join(scratch, "a"), "removal_attempts",
                     static=["status_log"])
    _same(got, outcomes.applied_ledger(spark, src))
    tally = _run_twice(spark, runs.stream_run_tally, src, os.path.join(scratch, "b"), "removal_attempts")
    _same(tally, outcomes.run_tally(spark, src))


@pytest.mark.parametrize("parts", [6, 24])
def test_conversation_summary(spark, src, scratch, parts):
    got = _run_twice(spark, conversations.stream_conversation_summary, src, scratch, "inbox_messages",
                     static=["accounts"], parts=parts)
    _same(got, inbox.conversation_summary(spark, src))


def test_first_seen(spark, src, scratch):
    got = _run_twice(spark, stream_profiles.stream_first_seen, src, scratch, "saved_pages")
    want = (profiles.page_profiles(spark, src).groupBy("search_id", "url")
            .agg(F.min(F.struct("page_no", "card_no", "name", "location")).alias("f"))
            .select("search_id", "url", "f.page_no", "f.card_no", "f.name", "f.location"))
    _same(got, want)


def test_first_seen_brings_its_own_state_store(spark, src, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    plain = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with session_conf(spark, {key: plain}):
        got = stream_profiles.stream_first_seen(spark, src, out_root=os.path.join(scratch, "out"))
        assert spark.conf.get(key) == plain
        people = profiles.page_profiles(spark, src).select("search_id", "url").distinct()
        _same(got.select("search_id", "url"), people)


def test_late_fatal_attempt_retracts_later_writes(spark, scratch):
    # A made-up run: two successes arrive first, then a timeout between them arrives late.
    import datetime as dt

    from inboxsweep.schemas import REMOVAL_ATTEMPTS, STATUS_LOG

    t0 = dt.datetime(2024, 1, 1)

    def attempt(seq, url, **kw):
        row = dict(seq=seq, run_id=1, owner_id=7, url=url, attempted_at=t0, dry_run=False, http_status=200,
                   timed_out=False, error=None, unexpected_error=None, more_visible=True, connect_text=None,
                   remove_found=True, connect_text_after=None, more_visible_after=False)
        row.update(kw)
        return tuple(row[f] for f in REMOVAL_ATTEMPTS.fieldNames())

    data = os.path.join(scratch, "data")
    os.makedirs(data)
    pq.write_table(spark.createDataFrame([(1, 7, "c", "pending", None, t0)], STATUS_LOG).toArrow(),
                   os.path.join(data, "status_log.parquet"))
    first = spark.createDataFrame([attempt(10, "a"), attempt(30, "c")], REMOVAL_ATTEMPTS).toArrow()
    late = spark.createDataFrame([attempt(20, "b", timed_out=True)], REMOVAL_ATTEMPTS).toArrow()
    pq.write_table(first, os.path.join(data, "removal_attempts-0.parquet"))
    out, tally_out = os.path.join(scratch, "out"), os.path.join(scratch, "tally")
    runs.stream_run_outcomes(spark, data, out_root=out)
    runs.stream_run_tally(spark, data, out_root=tally_out)
    pq.write_table(late, os.path.join(data, "removal_attempts-1.parquet"))
    ledger_rows = {r.url: (r.status, r.seq) for r in runs.stream_run_outcomes(spark, data, out_root=out).collect()}
    assert ledger_rows == {"a": ("success", 10), "b": ("failed", 20), "c": ("pending", 1)}
    (t,) = runs.stream_run_tally(spark, data, out_root=tally_out).collect()
    assert (t.kept_attempts, t.success_count, t.failed_count, t.ended_early) == (2, 1, 0, True)


def test_many_micro_batches(spark, src, scratch):
    got = _run_twice(spark, runs.stream_run_outcomes, src, os.path.join(scratch, "a"), "removal_attempts",
                     static=["status_log"], parts=24)
    _same(got, outcomes.applied_ledger(spark, src))
    tally = _run_twice(spark, runs.stream_run_tally, src, os.path.join(scratch, "b"), "removal_attempts", parts=24)
    _same(tally, outcomes.run_tally(spark, src))


def test_enqueue_stream_writes_load_reports(spark, src, scratch):
    from inboxsweep.sources.ledger_store import snapshot_versions
    out = os.path.join(scratch, "out")
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    shutil.copy(os.path.join(src, "status_log.parquet"), data)
    for path, table in _split(src, data, "url_uploads", 20):
        pq.write_table(table, path)
    stream_ledger.stream_enqueue_urls(spark, data, out_root=out, max_files_per_trigger=1)
    last = snapshot_versions(spark, out)[-1]
    report = spark.read.parquet(os.path.join(out, "reports", f"v{last:08d}", "load"))
    _same(report, ledger.load_report(spark, src))
    assert len([v for v in snapshot_versions(spark, out) if v > 1]) >= 2
