"""Each job against an independent SQL statement of its result, run on DuckDB
over the same tables: the smallest scale and the folder of dirty rows."""

import os

import pytest

from intervalflow.jobs import coverage, feeding, loading, progress, receipts, rechecks, records, reruns, restarts
from tests import compare

CASES = {
    "interval_batch_summary": (records.interval_batch_summary, records.INTERVAL_BATCH_SUMMARY_SQL),
    "scan_events": (records.scan_events, records.SCAN_EVENTS_SQL),
    "scan_messages": (records.scan_messages, records.SCAN_MESSAGES_SQL),
    "select_message_frames": (records.select_message_frames, records.SELECT_MESSAGE_FRAMES_SQL),
    "assign_message_intervals": (records.assign_message_intervals, records.ASSIGN_MESSAGE_INTERVALS_SQL),
    "message_interval_counts": (records.message_interval_counts, records.MESSAGE_INTERVAL_COUNTS_SQL),
    "number_event_batches": (records.number_event_batches, records.NUMBER_EVENT_BATCHES_SQL),
    "event_batch_progress": (records.event_batch_progress, records.EVENT_BATCH_PROGRESS_SQL),
    "next_event_page": (records.next_event_page, records.NEXT_EVENT_PAGE_SQL),
    "next_message_page": (records.next_message_page, records.NEXT_MESSAGE_PAGE_SQL),
    "replay_for_new_version": (reruns.replay_for_new_version, reruns.REPLAY_FOR_NEW_VERSION_SQL),
    "restart_after_upgrade": (reruns.restart_after_upgrade, reruns.RESTART_AFTER_UPGRADE_SQL),
    "repeated_deliveries": (reruns.repeated_deliveries, reruns.REPEATED_DELIVERIES_SQL),
    "continue_with_new_length": (reruns.continue_with_new_length, reruns.CONTINUE_WITH_NEW_LENGTH_SQL),
    "report_with_rechecks": (reruns.report_with_rechecks, reruns.REPORT_WITH_RECHECKS_SQL),
    "ledger_interval_events": (records.ledger_interval_events, records.LEDGER_INTERVAL_EVENTS_SQL),
    "read_ledger_range": (progress.read_ledger_range, progress.READ_LEDGER_RANGE_SQL),
    "compact_ledger": (progress.compact_ledger, progress.COMPACT_LEDGER_SQL),
    "due_for_recheck": (progress.due_for_recheck, progress.DUE_FOR_RECHECK_SQL),
    "earliest_due": (progress.earliest_due, progress.EARLIEST_DUE_SQL),
    "frontier": (progress.frontier, progress.FRONTIER_SQL),
    "reopen_stale_intervals": (progress.reopen_stale_intervals, progress.REOPEN_STALE_INTERVALS_SQL),
    "register_hourly_intervals": (progress.register_hourly_intervals, progress.REGISTER_HOURLY_INTERVALS_SQL),
    "extend_hourly_intervals": (progress.extend_hourly_intervals, progress.EXTEND_HOURLY_INTERVALS_SQL),
    "replay_unfinished_events": (progress.replay_unfinished_events, progress.REPLAY_UNFINISHED_EVENTS_SQL),
    "gaps": (progress.gaps, progress.GAPS_SQL),
    "overlaps": (progress.overlaps, progress.OVERLAPS_SQL),
    "backlog": (progress.backlog, progress.BACKLOG_SQL),
    "stuck": (progress.stuck, progress.STUCK_SQL),
    "matched_acks": (receipts.matched_acks, receipts.MATCHED_ACKS_SQL),
    "event_checkpoint_rows": (receipts.event_checkpoint_rows, receipts.EVENT_CHECKPOINT_ROWS_SQL),
    "session_checkpoint_rows": (receipts.session_checkpoint_rows, receipts.SESSION_CHECKPOINT_ROWS_SQL),
    "merged_session_checkpoints": (receipts.merged_session_checkpoints, receipts.MERGED_SESSION_CHECKPOINTS_SQL),
    "resumable_events": (receipts.resumable_events, receipts.RESUMABLE_EVENTS_SQL),
    "outcomes": (receipts.outcomes, receipts.OUTCOMES_SQL),
    "completed_intervals": (receipts.completed_intervals, receipts.COMPLETED_INTERVALS_SQL),
    "ack_coverage": (receipts.ack_coverage, receipts.ACK_COVERAGE_SQL),
    "orphans": (receipts.orphans, receipts.ORPHANS_SQL),
    "redelivery": (receipts.redelivery, receipts.REDELIVERY_SQL),
    "error_summary": (receipts.error_summary, receipts.ERROR_SUMMARY_SQL),
    "late_arrivals": (receipts.late_arrivals, receipts.LATE_ARRIVALS_SQL),
    "load_test_events": (loading.load_test_events, loading.LOAD_TEST_EVENTS_SQL),
    "load_session_messages": (loading.load_session_messages, loading.LOAD_SESSION_MESSAGES_SQL),
    "validate_configs": (loading.validate_configs, loading.VALIDATE_CONFIGS_SQL),
    "deliver_event_batches": (feeding.deliver_event_batches, feeding.DELIVER_EVENT_BATCHES_SQL),
    "deliver_message_batches": (feeding.deliver_message_batches, feeding.DELIVER_MESSAGE_BATCHES_SQL),
    "echo_event_batches": (feeding.echo_event_batches, feeding.ECHO_EVENT_BATCHES_SQL),
    "backfill_event_range": (feeding.backfill_event_range, feeding.BACKFILL_EVENT_RANGE_SQL),
    "backfill_message_range": (feeding.backfill_message_range, feeding.BACKFILL_MESSAGE_RANGE_SQL),
    "resume_after_failure": (feeding.resume_after_failure, feeding.RESUME_AFTER_FAILURE_SQL),
    "backfill_until_done": (feeding.backfill_until_done, feeding.BACKFILL_UNTIL_DONE_SQL),
    "backfill_with_refused_batches": (restarts.backfill_with_refused_batches, restarts.BACKFILL_WITH_REFUSED_BATCHES_SQL),
    "resend_changed_intervals": (rechecks.resend_changed_intervals, rechecks.RESEND_CHANGED_INTERVALS_SQL),
    "attached_message_resolution": (coverage.attached_message_resolution, coverage.ATTACHED_MESSAGE_RESOLUTION_SQL),
    "version_progress": (coverage.version_progress, coverage.VERSION_PROGRESS_SQL),
}

# The dirty folder holds every table with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def duck_connections(data_root):
    return {name: compare.duck(os.path.join(data_root, name)) for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, duck_connections, name, folder):
    job, statement = CASES[name]
    got = compare.spark_rows(job(spark, os.path.join(data_root, folder)))
    want = compare.duck_rows(duck_connections[folder], statement)
    assert got == want, compare.diff(got, want)
