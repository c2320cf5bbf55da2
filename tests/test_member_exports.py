"""Jobs over repeated exports and repeated crawls against loops over single files and crawls."""

import datetime as dt
import io
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from pyspark.sql import functions as F

from inboxsweep.operators.ledger import latest_writes
from inboxsweep.operators.member_exports import round_writes
from inboxsweep.plans import inbox, profiles
from inboxsweep.schemas import LEDGER
from tests.compare import assert_same, duckdb_over


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_second_cleanup_round_writes_nothing(spark):
    # Made-up ledger, check and candidates.
    at = dt.datetime(2024, 1, 2)
    ledger = spark.createDataFrame([(1, "a", "success", "", at, 5), (1, "b", "odd", "", at, 6), (1, "c", "success", "", at, 7)], LEDGER)
    checked = spark.createDataFrame([(1, "a", True, "failed", "listed")], "owner_id long, url string, still_contact boolean, status string, message string")
    candidates = spark.createDataFrame([(1, "b"), (1, "b"), (1, "c"), (2, "d")], "owner_id long, url string")
    stamp = F.lit(at).cast("timestamp_ntz")
    writes = round_writes(ledger, checked, candidates, stamp)
    assert {(r.owner_id, r.url, r.status, r.seq, r.reason) for r in writes.collect()} == {
        (1, "a", "failed", 8, "still_contact"), (1, "b", "pending", 8, "new"), (2, "d", "pending", 8, "new")}
    after = latest_writes(ledger.unionByName(writes.drop("reason")))
    # "a" is failed now, so a check of removals no longer returns it.
    assert round_writes(after, checked.filter("false"), candidates, stamp).count() == 0


def _single_crawls(spark, data_root, scratch):
    # Each crawl as a search of its own.
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "recrawled_pages.parquet"))
    apart = pages.selectExpr("page_id", "search_id * 100 + crawl_no as search_id", "owner_id", "'' as keywords", "page_no", "fetched_at", "timed_out", "html")
    apart.write.parquet(os.path.join(scratch, "saved_pages.parquet"))
    stops = {r.search_id: r.stop_reason for r in profiles.search_summary(spark, scratch).collect()}
    found = defaultdict(dict)
    for r in profiles.search_profiles(spark, scratch, dry_run=True, max_pages=100).collect():
        found[r.search_id][r.url] = r
    return stops, found


def test_search_roster(spark, data_root, scratch):
    stops, found = _single_crawls(spark, data_root, scratch)
    taken, want = defaultdict(list), Counter()
    for crawl in sorted(stops):
        if stops[crawl] == "no_next":
            taken[crawl // 100] = []
        taken[crawl // 100].append(crawl)
    for search, crawls in taken.items():
        seen = {}
        for crawl in reversed(crawls):
            for r in sorted(found[crawl].values(), key=lambda r: r.ordinal):
                seen.setdefault(r.url, (r.name, r.url, r.location, crawl % 100))
        want.update((search, n, *person) for n, person in enumerate(seen.values(), 1))
    lists = os.path.join(scratch, "lists")
    got = profiles.search_roster(spark, os.path.join(data_root, "sf0.01"), out_dir=lists)
    assert want and _rows(got) == want
    assert spark.read.option("header", True).csv(lists).count() == len(want)


def test_search_changes(spark, data_root, scratch):
    stops, found = _single_crawls(spark, data_root, scratch)
    want, previous = Counter(), {}
    for crawl in sorted(found):
        search, number = divmod(crawl, 100)
        if search in previous:
            old, new = found[search * 100 + previous[search]], found[crawl]
            for url in old.keys() | new.keys():
                a, b = old.get(url), new.get(url)
                change = "entered" if not a else "stayed" if b else "left" if stops[crawl] == "no_next" else "not_read"
                want[(search, number, previous[search], url, (b or a).name, (b or a).location, a and a.ordinal, b and b.ordinal, change)] += 1
        previous[search] = number
    assert want and _rows(profiles.search_changes(spark, os.path.join(data_root, "sf0.01"))) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidate_review(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(inbox.candidate_review(spark, data_dir), duckdb_over(data_dir), inbox.CANDIDATE_REVIEW_SQL)
