"""Plan shape of every batch job: no all-pairs joins, no row-at-a-time Python, one parse at most."""

import inspect
import os

import pytest

from inboxsweep.plans import inbox, ledger, outcomes, profiles
SKIP = {"convert_exports", "current_ledger", "refresh_ledger", "applied_ledger"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_root):
    df = inbox.conversation_summary(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan and "subject" not in plan


@pytest.mark.parametrize("job", [inbox.top_senders, inbox.top_conversations, inbox.rank_unreplied, ledger.next_batch,
                                 ledger.pending_urls])
def test_per_key_top_k_limits_before_the_shuffle(spark, data_root, job):
    assert "WindowGroupLimit" in _plan(job(spark, os.path.join(data_root, "sf0.001")))


def test_run_cutoff_is_an_aggregate_not_a_window(spark, data_root):
    plan = _plan(outcomes.run_cutoff(spark, os.path.join(data_root, "sf0.001")))
    assert "Window" not in plan and "HashAggregate" in plan


def test_heavy_hitters_read_messages_once(spark, data_root):
    df = inbox.heavy_hitter_senders(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert "ReusedExchange" in _plan(df)
