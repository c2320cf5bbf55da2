"""Versioned ledger snapshots: a missing ledger is empty, writes never replace what is read.

The ledger rows built here are made up for these tests.
"""

import datetime as dt
import os

import pytest

from inboxsweep.plans import ledger as plans
from inboxsweep.schemas import LEDGER
from inboxsweep.sources.ledger_store import read_ledger, snapshot_versions, write_ledger_version, write_snapshot

T0 = dt.datetime(2024, 1, 1)


def test_missing_ledger_reads_empty(spark, scratch):
    df = read_ledger(spark, os.path.join(scratch, "nothing-here"))
    assert df.count() == 0 and df.schema == LEDGER


def test_versions_and_newest(spark, scratch):
    root = os.path.join(scratch, "ledger")
    one = spark.createDataFrame([(1, "u", "pending", "", T0, 1)], LEDGER)
    two = spark.createDataFrame([(1, "u", "success", "done", T0, 2)], LEDGER)
    write_snapshot(one, root)
    write_snapshot(two, root)
    assert snapshot_versions(spark, root) == [1, 2]
    assert [tuple(r) for r in read_ledger(spark, root).collect()] == [(1, "u", "success", "done", T0, 2)]
    # a committed stream version is kept as it is when its batch is replayed
    write_ledger_version(one, root, 2)
    assert read_ledger(spark, root).first().status == "success"
    # a folder without the commit marker is not a snapshot
    os.makedirs(os.path.join(root, "v00000009"))
    assert snapshot_versions(spark, root) == [1, 2]


def test_rerunning_the_snapshot_adds_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "ledger")
    first = sorted(map(tuple, plans.ledger_snapshot(spark, data_dir, ledger_root=root).collect()))
    second = sorted(map(tuple, plans.ledger_snapshot(spark, data_dir, ledger_root=root).collect()))
    assert first == second
    assert snapshot_versions(spark, root) == [1, 2]


def test_outputs_never_replace_existing_folders(spark, data_root, scratch):
    from inboxsweep.plans import inbox
    out = os.path.join(scratch, "candidates")
    inbox.removal_candidates(spark, os.path.join(data_root, "sf0.001"), out_dir=out)
    with pytest.raises(Exception):
        inbox.removal_candidates(spark, os.path.join(data_root, "sf0.001"), out_dir=out)
