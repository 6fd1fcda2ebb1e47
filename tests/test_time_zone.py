"""Jobs give the same results when the session runs in another time zone."""

import os

import pytest

from intervalflow.jobs import feeding, loading, receipts, records
from tests import compare

CASES = {
    "interval_batch_summary": (records.interval_batch_summary, records.INTERVAL_BATCH_SUMMARY_SQL),
    "next_event_page": (records.next_event_page, records.NEXT_EVENT_PAGE_SQL),
    "error_summary": (receipts.error_summary, receipts.ERROR_SUMMARY_SQL),
    "session_checkpoint_rows": (receipts.session_checkpoint_rows, receipts.SESSION_CHECKPOINT_ROWS_SQL),
    "load_session_messages": (loading.load_session_messages, loading.LOAD_SESSION_MESSAGES_SQL),
    "validate_configs": (loading.validate_configs, loading.VALIDATE_CONFIGS_SQL),
    "deliver_event_batches": (feeding.deliver_event_batches, feeding.DELIVER_EVENT_BATCHES_SQL),
    "backfill_message_range": (feeding.backfill_message_range, feeding.BACKFILL_MESSAGE_RANGE_SQL),
}


@pytest.fixture
def offset_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", sorted(CASES))
def test_results_do_not_depend_on_session_zone(spark, data_root, offset_zone, name):
    folder = os.path.join(data_root, "sf0.001")
    job, statement = CASES[name]
    df = job(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = compare.spark_rows(df)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    want = compare.duck_rows(compare.duck(folder), statement)
    assert got == want, compare.diff(got, want)
