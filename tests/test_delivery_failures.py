"""Processors that fail, answer wrongly or never accept: nothing may get lost silently."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervalflow import schemas
from intervalflow.operators import delivery
from intervalflow.operators.delivery import ProcessorInfo, Reply
from intervalflow.plans import backfill
from intervalflow.plans.config import duration_seconds
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir

FIRST = 1612345678901234560  # beyond what a double holds exactly
ROWS = T.StructType([T.StructField(n, T.StringType()) for n in ("processor_name", "processor_version")] + [T.StructField("sequence", T.LongType())])


class Answering:
    """Gives the answer that ``answers`` has for a batch's number, else acknowledges its last message."""

    def __init__(self, answers):
        self.answers = answers

    def connect(self, job_name):
        return ProcessorInfo("p", "1")

    def process(self, batch, context):
        answer = self.answers.get(context.batch_no, tuple(batch.iloc[-1][["session_alias", "direction", "sequence"]]))
        if isinstance(answer, Exception):
            raise answer
        return Reply(ack=answer, rows=batch[["sequence"]])


def message_batches(spark, start="2025-02-03 00:00:00"):
    rows = spark.range(10).select(
        F.lit("p").alias("processor_name"), F.lit("1").alias("processor_version"), F.lit("MESSAGES").alias("data_type"),
        F.timestamp_micros(F.unix_micros(F.to_timestamp(F.lit(start + "+00:00")))).alias("interval_start"), F.lit(1).cast("long").alias("attempt"),
        F.expr("id div 2").alias("batch_no"), F.lit("a").alias("session_alias"), F.lit("FIRST").alias("direction"),
        (F.col("id") + FIRST).alias("sequence"), F.timestamp_seconds(F.col("id")).alias("ts"),
    )
    return rows


def receipts(spark, processor, **kwargs):
    path = new_run_dir(spark, "receipts") + "/r"
    columns = ["session_alias", "direction", "sequence"]
    found = delivery.deliver(message_batches(spark, **kwargs), processor, "job", 2, ["ts", "sequence"], columns, path)
    return {r["batch_no"]: r for r in found.collect()}


def test_acknowledged_sequences_stay_exact_beside_missing_ones(spark):
    found = receipts(spark, Answering({0: None, 2: None}))
    assert [found[i]["ack_sequence"] for i in range(5)] == [None, FIRST + 3, None, FIRST + 7, FIRST + 9]


def test_malformed_reply_becomes_an_error_receipt(spark):
    found = receipts(spark, Answering({1: "not a message id"}))
    assert sorted(found) == [0, 1] and found[1]["error"].startswith("ValueError") and found[1]["ack_sequence"] is None


def test_repeated_autumn_hour_is_delivered(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert len(receipts(spark, Answering({}), start="2025-11-02 06:00:00")) == 5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_emitted_rows_are_whole_or_the_job_fails(spark):
    columns = ["session_alias", "direction", "sequence"]
    rows = delivery.apply_processor(message_batches(spark), Answering({}), "job", ["sequence"], columns, ROWS)
    assert sorted(r["sequence"] for r in rows.collect()) == [FIRST + i for i in range(10)]
    with pytest.raises(Exception, match="broken batch"):
        delivery.apply_processor(message_batches(spark), Answering({2: OSError("broken batch")}), "job", ["sequence"], columns, ROWS)


def test_interval_that_is_never_accepted_is_an_error(spark):
    store = LedgerStore(spark, new_run_dir(spark, "never-accepted") + "/ledger")
    start = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    row = {f.name: None for f in schemas.INTERVAL_LEDGER.fields} | {
        "processor_name": "p", "processor_version": "1", "data_type": "EVENTS", "interval_start": start, "interval_end": start + dt.timedelta(hours=1),
        "updated_at": start, "processed": False, "last_messages": [], "n_sent": 0, "n_records": 0, "revision": 1}
    store.append(spark.createDataFrame([row], schemas.INTERVAL_LEDGER))
    before, idle = None, 0
    with pytest.raises(RuntimeError, match="2025-02-03"):
        for _ in range(10):
            before, idle = backfill.progress_since(before, store, idle)


def test_durations_beyond_a_long_are_no_duration(spark):
    texts = {"PT9999999999999999H": None, "PT99999999999999999999S": None, "P1DT2H": 93600, "-PT1H": -3600, "PT": None, "P": None, "P1DT": None, "pt1m1.5s": 61}
    found = spark.createDataFrame(pd.DataFrame({"t": list(texts)})).select("t", duration_seconds(F.col("t")).alias("s")).collect()
    assert {r["t"]: r["s"] for r in found} == texts


class DownOnce:
    """Fails while the file named at construction doesn't exist, as a processor that is down for a while."""

    def __init__(self, up_marker):
        self.up_marker = up_marker

    def connect(self, job_name):
        return ProcessorInfo("p", "1")

    def process(self, batch, context):
        import os

        if not os.path.exists(self.up_marker):
            raise ConnectionError("down")
        return Reply(ack=batch["event_id"].iloc[-1])


def test_open_interval_is_tried_again_without_new_data(spark, tmp_path):
    from intervalflow.streaming.follow import Follower

    start = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    follower = Follower(spark, new_run_dir(spark, "down-once") + "/f", DownOnce(str(tmp_path / "up")), job_name="j", data_type="EVENTS", start=start)
    rows = [{f.name: None for f in schemas.TEST_EVENTS.fields} | {
        "event_id": f"e{i}", "ts": start + dt.timedelta(minutes=i), "ingested_at": start + dt.timedelta(minutes=i), "attached_message_ids": []} for i in range(5)]
    follower.foreach_batch(spark.createDataFrame(rows, schemas.TEST_EVENTS), 0)
    later = start + dt.timedelta(hours=2)
    follower.settle_until(later)
    assert follower.interval_report(later).count() == 0
    (tmp_path / "up").touch()
    follower.settle_until(later)
    assert [r["n_delivered"] for r in follower.interval_report(later).collect()] == [5]
    assert follower.settle_until(later) is None
