"""Every job with a SQL statement of what it returns equals that statement on DuckDB."""

import os

import pytest

from inboxsweep.plans import funnel, inbox, ledger, outcomes
from tests.compare import assert_same, duckdb_over

CASES = {
    "conversation_summary": (inbox.conversation_summary, inbox.CONVERSATION_SUMMARY_SQL),
    "unreplied_conversations": (inbox.unreplied_conversations, inbox.UNREPLIED_CONVERSATIONS_SQL),
    "removal_candidates": (inbox.removal_candidates, inbox.REMOVAL_CANDIDATES_SQL),
    "unmatched_senders": (inbox.unmatched_senders, inbox.UNMATCHED_SENDERS_SQL),
    "split_by_owner": (inbox.split_by_owner, inbox.SPLIT_BY_OWNER_SQL),
    "shared_candidates": (inbox.shared_candidates, inbox.SHARED_CANDIDATES_SQL),
    "owner_removal_progress": (outcomes.owner_removal_progress, outcomes.OWNER_REMOVAL_PROGRESS_SQL),
    "ledger_changes": (outcomes.ledger_changes, outcomes.LEDGER_CHANGES_SQL),
    "messages_per_sender": (inbox.messages_per_sender, inbox.MESSAGES_PER_SENDER_SQL),
    "messages_per_conversation": (inbox.messages_per_conversation, inbox.MESSAGES_PER_CONVERSATION_SQL),
    "top_senders": (inbox.top_senders, inbox.TOP_SENDERS_SQL),
    "top_conversations": (inbox.top_conversations, inbox.TOP_CONVERSATIONS_SQL),
    "rank_unreplied": (inbox.rank_unreplied, inbox.RANK_UNREPLIED_SQL),
    "contact_full_names": (inbox.contact_full_names, inbox.CONTACT_FULL_NAMES_SQL),
    "namesake_contacts": (inbox.namesake_contacts, inbox.NAMESAKE_CONTACTS_SQL),
    "duplicate_message_rows": (inbox.duplicate_message_rows, inbox.DUPLICATE_MESSAGE_ROWS_SQL),
    "column_profile": (inbox.column_profile, inbox.COLUMN_PROFILE_SQL),
    "heavy_hitter_senders": (inbox.heavy_hitter_senders, inbox.HEAVY_HITTER_SENDERS_SQL),
    "ledger_snapshot": (ledger.ledger_snapshot, ledger.LEDGER_SNAPSHOT_SQL),
    "decode_statuses": (ledger.decode_statuses, ledger.DECODE_STATUSES_SQL),
    "pending_urls": (ledger.pending_urls, ledger.PENDING_URLS_SQL),
    "next_batch": (ledger.next_batch, ledger.NEXT_BATCH_SQL),
    "ledger_totals": (ledger.ledger_totals, ledger.LEDGER_TOTALS_SQL),
    "status_distribution": (ledger.status_distribution, ledger.STATUS_DISTRIBUTION_SQL),
    "lookup_status": (ledger.lookup_status, ledger.LOOKUP_STATUS_SQL),
    "enqueue_new_urls": (ledger.enqueue_new_urls, ledger.ENQUEUE_NEW_URLS_SQL),
    "load_queue": (ledger.load_queue, ledger.LOAD_QUEUE_SQL),
    "load_report": (ledger.load_report, ledger.LOAD_REPORT_SQL),
    "classify_attempts": (outcomes.classify_attempts, outcomes.CLASSIFY_ATTEMPTS_SQL),
    "outcome_to_ledger": (outcomes.outcome_to_ledger, outcomes.OUTCOME_TO_LEDGER_SQL),
    "run_cutoff": (outcomes.run_cutoff, outcomes.RUN_CUTOFF_SQL),
    "run_tally": (outcomes.run_tally, outcomes.RUN_TALLY_SQL),
    "apply_run": (outcomes.apply_run, outcomes.APPLY_RUN_SQL),
    "queue_after_runs": (outcomes.queue_after_runs, outcomes.QUEUE_AFTER_RUNS_SQL),
    "dry_run_preview": (outcomes.dry_run_preview, outcomes.DRY_RUN_PREVIEW_SQL),
    "label_http_errors": (outcomes.label_http_errors, outcomes.LABEL_HTTP_ERRORS_SQL),
    "http_error_summary": (outcomes.http_error_summary, outcomes.HTTP_ERROR_SUMMARY_SQL),
    "attempts_per_url": (outcomes.attempts_per_url, outcomes.ATTEMPTS_PER_URL_SQL),
    "enqueue_candidates": (funnel.enqueue_candidates, funnel.ENQUEUE_CANDIDATES_SQL),
    "visit_audit": (outcomes.visit_audit, outcomes.VISIT_AUDIT_SQL),
    "contact_overview": (funnel.contact_overview, funnel.CONTACT_OVERVIEW_SQL),
    "overlooked_candidates": (inbox.overlooked_candidates, inbox.OVERLOOKED_CANDIDATES_SQL),
    "cleanup_funnel": (funnel.cleanup_funnel, funnel.CLEANUP_FUNNEL_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), duckdb_over(data_dir), sql)
