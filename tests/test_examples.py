"""Small cases through the ledger, the page extraction and the export jobs.

All people, profiles, messages and pages here are made up for these tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from inboxsweep.operators import inbox as I
from inboxsweep.operators import ledger as L
from inboxsweep.operators import profiles as P
from inboxsweep.operators.sketches import approx_distinct_senders
from inboxsweep.schemas import ACCOUNTS, CSV_UPLOADS, LEDGER, SAVED_PAGES, STATUS_LOG
from inboxsweep.sources.html_pages import extract_cards
from inboxsweep.sources.ledger_store import read_ledger, snapshot_path, write_ledger_version, write_snapshot
from inboxsweep.streaming.common import read_log, write_batch

T0 = dt.datetime(2025, 5, 17, 8, 30)
BASE = "https://www.example.com"
HEADER = "CONVERSATION ID,CONVERSATION TITLE,FROM,SENDER PROFILE URL,TO,DATE,SUBJECT,CONTENT,FOLDER\n"


def _ledger(spark, *rows):
    return L.latest_writes(spark.createDataFrame([(seq, 3, url, status, None, T0) for seq, url, status in rows], STATUS_LOG))


@pytest.mark.parametrize("broken", ["<![x[ a", "<![ x", "<![>", "<![", "<![slot[top]> b"])
def test_a_malformed_section_loses_nothing_else(spark, broken):
    card = '<div data-view-name="people-search-result"><a href="/in/pia-holm">Pia Holm</a><p>a</p><p>b</p><p>Aarhus</p></div>'
    pages = [(1, 4, 1, "k", 1, None, False, f"<main>{card}{broken}</main>"), (2, 4, 1, "k", 2, None, False, f"<main>{card}</main>")]
    facts = P.page_facts(extract_cards(spark.createDataFrame(pages, SAVED_PAGES)), BASE)
    found = {r.page_id: [p.url for p in r.profiles] for r in facts.collect()}
    assert found == {1: [f"{BASE}/in/pia-holm"], 2: [f"{BASE}/in/pia-holm"]}


def test_a_stopped_write_blocks_and_doubles_nothing(spark, scratch):
    root = os.path.join(scratch, "ledger")
    ledger = _ledger(spark, (1, "/in/mara-q", "pending"), (5, "/in/mara-q", "success"), (4, "/in/ovid-7", "failed"))
    for version in (1, 4):
        ledger.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(snapshot_path(root, version))
    assert read_ledger(spark, root).count() == 0
    assert write_snapshot(ledger, root) == snapshot_path(root, 5)
    write_ledger_version(ledger, root, 4)
    assert spark.read.schema(LEDGER).parquet(snapshot_path(root, 4)).count() == 2


def test_a_stopped_batch_is_written_anew(spark, scratch):
    rows = spark.range(6)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/log/batch_id=0")
    assert read_log(spark, f"{scratch}/log", rows.schema).count() == 0
    for _ in range(2):
        write_batch(rows, f"{scratch}/log", 0)
        assert sorted(map(tuple, read_log(spark, f"{scratch}/log", rows.schema).collect())) == [(k, 0) for k in range(6)]


def _export(scratch, spark, uploads):
    spark.createDataFrame(uploads, CSV_UPLOADS).write.parquet(f"{scratch}/csv_uploads.parquet")
    spark.createDataFrame([(9, "Tove Lind", "u", "da", None)], ACCOUNTS).write.parquet(f"{scratch}/accounts.parquet")


def test_two_names_of_one_profile_share_a_thread(spark):
    summary = spark.createDataFrame([(9, "t", "Ovid Tarn", 3, 0), (9, "t", "O. Tarn", 4, 0)],
                                    "owner_id long, conversation_id string, from_name string, from_count long, user_count long")
    contacts = spark.createDataFrame([(9, "Ovid", "Tarn", "/in/ovid"), (9, "O.", "Tarn", "/in/ovid")], "owner_id long, first_name string, last_name string, url string")
    assert [tuple(r) for r in I.shared_candidates(summary, contacts).select("url", "owners", "threads", "messages").collect()] == [("/in/ovid", 1, 1, 7)]


def test_distinct_senders_of_many_owners(spark):
    rows = spark.range(3000).select(F.col("id").alias("owner_id"), F.explode(F.sequence(F.lit(1), 10 + F.col("id") % 90)).alias("k"))
    rows = rows.select("owner_id", F.concat_ws("-", "owner_id", "k").alias("sender"))
    assert approx_distinct_senders(rows).where("approx_senders != 10 + owner_id % 90").count() == 0
    many = spark.range(40_000).select(F.lit(1).alias("owner_id"), F.col("id").cast("string").alias("sender"))
    assert abs(approx_distinct_senders(many).first().approx_senders / 40_000 - 1) < 0.05
