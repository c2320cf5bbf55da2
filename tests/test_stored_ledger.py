"""Ledgers kept in storage: new writes are folded in where the ledger lies, the queue is read alone."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from inboxsweep.operators import ledger as L
from inboxsweep.plans import ledger as plans
from inboxsweep.schemas import STATUS_LOG
from inboxsweep.sources.ledger_store import read_ledger, save_in_buckets
from inboxsweep.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.select(*L.LEDGER_COLUMNS).collect()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_writes_are_folded_into_a_bucketed_ledger_without_moving_it(spark, data_root):
    log = read_table(spark, f"{data_root}/sf0.001", "status_log")
    middle = log.agg(F.percentile_approx("seq", 0.7)).first()[0]
    table = save_in_buckets(L.latest_writes(log.where(F.col("seq") <= middle)), f"ledger_{uuid.uuid4().hex}", 4)
    # Some writes come again, as after a stopped job.
    later = log.where(F.col("seq") > middle - 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folded = L.fold_writes(table, later)
        plan = _plan(folded)
        assert _rows(folded) == _rows(L.latest_writes(log))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_the_stored_queue_is_read_without_the_rest_of_the_ledger(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    plans.ledger_snapshot(spark, data, ledger_root=scratch)
    queue = plans.stored_queue(spark, scratch)
    assert sorted(map(tuple, queue.collect())) == sorted(map(tuple, plans.pending_urls(spark, data).collect()))
    assert "PartitionFilters: [isnotnull(queued" in _plan(queue)
    assert _rows(read_ledger(spark, scratch)) == _rows(plans.current_ledger(spark, data))


def test_writes_without_a_time_get_that_of_the_job(spark):
    now = dt.datetime(2024, 5, 1)
    log = spark.createDataFrame([(1, 7, "a", "pending", None, None), (2, 7, "b", "failed", "x", dt.datetime(2024, 1, 1))], STATUS_LOG)
    assert {r.url: r.updated_at for r in L.latest_writes(log, as_of=now).collect()} == {"a": now, "b": dt.datetime(2024, 1, 1)}
    assert {r.url: r.updated_at for r in L.latest_writes(log).collect()}["a"] is None
