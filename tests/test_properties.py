"""Laws of the ledger, checked on generated write logs (hypothesis).

The generated URLs and statuses are made up for these tests.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inboxsweep.operators import ledger as L
from inboxsweep.schemas import STATUS_LOG, URL_UPLOADS

T0 = dt.datetime(2024, 1, 1)
STATUS = st.sampled_from(["pending", "success", "failed", "not_connected", "legacy", "Pending", "success "])

writes = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "c", "d"]), STATUS,
                            st.one_of(st.none(), st.text(max_size=3)), st.integers(0, 1000)),
                  min_size=1, max_size=30, unique_by=lambda w: w[4])

SETTINGS = dict(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _log(spark, rows):
    return spark.createDataFrame([(seq, o, u, s, m, T0 - dt.timedelta(days=seq % 7)) for o, u, s, m, seq in rows],
                                 STATUS_LOG)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(**SETTINGS)
@given(rows=writes, cut=st.integers(0, 1000), replay=st.booleans())
def test_snapshot_plus_later_writes_equals_all_writes(spark, rows, cut, replay):
    log = _log(spark, rows)
    early = log.filter(F.col("seq") <= cut)
    later = log.filter(F.col("seq") > cut)
    if replay:
        later = later.unionByName(early)
    folded = L.latest_writes(L.latest_writes(early).unionByName(later.select(*L.LEDGER_COLUMNS)))
    assert _rows(folded) == _rows(L.latest_writes(log))


@settings(**SETTINGS)
@given(rows=writes, parts=st.integers(1, 7))
def test_ledger_ignores_partitioning(spark, rows, parts):
    log = _log(spark, rows)
    ledger = L.latest_writes(log.repartition(parts))
    assert _rows(ledger) == _rows(L.latest_writes(log))
    keys = [(r.owner_id, r.url) for r in ledger.collect()]
    assert len(keys) == len(set(keys))


@settings(**SETTINGS)
@given(rows=writes, urls=st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "e", " ", "NA", None])),
                                  min_size=1, max_size=12))
def test_reloading_adds_nothing(spark, rows, urls):
    ledger = L.latest_writes(_log(spark, rows))
    uploads = spark.createDataFrame([(i, 10 + i % 2, o, i, u, T0 + dt.timedelta(hours=i % 2))
                                     for i, (o, u) in enumerate(urls)], URL_UPLOADS)
    added = L.enqueue_new_urls(uploads, ledger, F.lit(1000))
    loaded = L.load_queue(ledger, added)
    assert L.enqueue_new_urls(uploads, loaded, F.lit(2000)).count() == 0
    report = L.load_report(uploads, added).collect()
    assert all(r.new_urls + r.existing + r.rejected == r.total_rows for r in report)
