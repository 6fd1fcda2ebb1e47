"""Records that several processor keys need are moved once, and each key gets the batches that it would get alone."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.operators import delivery, intervals
from intervalflow.operators.delivery import ProcessorInfo, Reply
from intervalflow.session import new_run_dir

START = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
MINUTE = dt.timedelta(minutes=1)
ATTEMPTS = "processor_name string, processor_version string, data_type string, interval_start timestamp, interval_end timestamp, attempt long, last_event struct<ts:timestamp,event_id:string>, arrived_by timestamp"


class LastOfBatch:
    """Acknowledges the last record of a batch; asks for a handshake at one batch of key b's intervals."""

    def connect(self, job_name):
        return ProcessorInfo("any", "1")

    def process(self, batch: pd.DataFrame, context):
        if context.data_type == schemas.EVENTS:
            return Reply(ack=batch["event_id"].iloc[-1], handshake_required=context.processor_name == "b" and context.batch_no == 3)
        assert batch["sequence"].dtype == "int64"
        return Reply(ack=tuple(batch[["session_alias", "direction", "sequence"]].iloc[-1]))


def attempts(spark, data_type, resumed=None):
    """Intervals of three lengths, some half an hour apart; key c goes on behind an event, key d takes what arrived early."""
    spans = {"a": (60, 0), "b": (60, 30), "c": (120, 30), "d": (360, 0), "e": (10, 0)}
    rows = [
        (name, "1", data_type, START + minute * MINUTE, START + (minute + length) * MINUTE, 2,
         resumed if name == "c" and minute == offset else None, START + 400 * MINUTE if name == "d" else None)
        for name, (length, offset) in spans.items() for minute in range(offset, 720, length)
    ]
    return spark.createDataFrame(rows, ATTEMPTS)


@pytest.fixture
def events(spark):
    """Made-up events, three a minute at the same time, with late copies of every fifth and the first copies of some late."""
    rows = [(f"e{i:05d}", START + i // 3 * MINUTE, START + (i // 3 + late) * MINUTE, i % 2 == 0)
            for i in range(2400) for late in ([1] if i % 5 else [500, 1])]
    return spark.createDataFrame(rows, "event_id string, ts timestamp, ingested_at timestamp, successful boolean").repartition(5)


@pytest.fixture
def messages(spark):
    """Made-up messages, some without a direction, each twice."""
    rows = [("s", None if i % 3 else "FIRST", 2**60 + i, START + i // 2 * MINUTE) for i in range(1500)] * 2
    return spark.createDataFrame(rows, "session_alias string, direction string, sequence long, ts timestamp").repartition(5)


def receipts_of(found):
    return sorted(tuple(map(repr, r)) for r in found.drop("received_at").collect())


@pytest.mark.parametrize("data_type", [schemas.EVENTS, schemas.MESSAGES])
def test_each_key_gets_its_own_batches(spark, events, messages, data_type):
    is_events = data_type == schemas.EVENTS
    records, order = (events, schemas.EVENT_ORDER) if is_events else (messages, schemas.MESSAGE_ORDER)
    due = attempts(spark, data_type, (START + 40 * MINUTE, "e00121") if is_events else None)
    due = due if is_events else due.withColumn("arrived_by", F.lit(None).cast("timestamp"))
    typed, payload, run = records.withColumn("data_type", F.lit(data_type)), records.columns, new_run_dir(spark, "shared")
    after = F.struct(F.col("last_event.ts"), F.col("last_event.event_id"))
    alone = intervals.records_for_intervals(typed, due, on=["data_type"])
    if is_events:
        alone = alone.where(F.col("last_event").isNull() | (F.struct("ts", "event_id") > after))
        alone = alone.where("arrived_by IS NULL OR ingested_at <= arrived_by")
    expected = delivery.deliver(alone, LastOfBatch(), "job", 25, order, payload, f"{run}/alone")
    found = delivery.deliver_shared(typed, due, LastOfBatch(), "job", 25, order, payload, f"{run}/shared", f"{run}/journal")
    assert receipts_of(found) == receipts_of(expected) and found.count() > 100
    counts = delivery.shared_counts(typed, due, order).where("processor_name <> 'b' AND processor_name <> 'c'")
    sent = found.groupBy(*delivery.INTERVAL).agg(F.sum("n_records").alias("n"))
    assert counts.count() > 50 and counts.join(sent, [*delivery.INTERVAL, "n"], "left_anti").count() == 0


def test_more_keys_move_no_more_records(spark, events):
    typed = events.withColumn("data_type", F.lit(schemas.EVENTS))
    few = attempts(spark, schemas.EVENTS)
    many = few.drop("processor_version").crossJoin(spark.range(20).select(F.col("id").cast("string").alias("processor_version")))
    moved = [delivery.in_slots(typed, delivery.slotted(due)).count() for due in (few, many)]
    assert moved[0] == moved[1] <= 4 * events.count()
