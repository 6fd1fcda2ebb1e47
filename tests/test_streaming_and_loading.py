"""The follow job over a small made-up stream, restarts, frame ingestion and
idempotent loading."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.jobs import feeding
from intervalflow.operators import delivery
from intervalflow.session import new_run_dir
from intervalflow.sources import ingest
from intervalflow.streaming.follow import Follower
from intervalflow.streaming.frames import FrameIngest

HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2024, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up events for the test: (event_id, ts, ingested_at) in minutes from
# 2024-01-01 00:00; e3 arrives after its interval settled, e5 is a repeat.
EVENTS = [
    ("e1", 10, 11), ("e2", 50, 52), ("e3", 30, 200), ("e4", 70, 71), ("e5", 100, 101), ("e5", 100, 101),
    ("e6", 130, 131), ("e7", 170, 172), ("e8", 200, 201), ("e9", 250, 251), ("e10", 300, 302),
]


class _AckLast:
    """Made-up processor for the test: acknowledges every batch's last event."""

    def connect(self, job_name):
        return delivery.ProcessorInfo("follow", "1")

    def process(self, batch: pd.DataFrame, context):
        return delivery.Reply(ack=batch["event_id"].iloc[-1])


def _write_chunks(spark, rows, folder, per_chunk):
    ordered = sorted(rows, key=lambda r: r[2])
    for i in range(0, len(ordered), per_chunk):
        chunk = [
            (e, at(t), None, None, "n", "Step", True, None, [], at(a)) for e, t, a in ordered[i:i + per_chunk]
        ]
        spark.createDataFrame(chunk, schemas.TEST_EVENTS).coalesce(1).write.parquet(f"{folder}/chunk-{i:04d}")


def _expected():
    seen = {e: (t, a) for e, t, a in EVENTS}
    clock = max(a for t, a in seen.values())
    out = {}
    for hour in range(0, 10):
        start, settle = hour * 60, hour * 60 + 120
        if settle > clock:
            continue
        inside = [a for t, a in seen.values() if start <= t < start + 60]
        out[at(start)] = (sum(a <= settle for a in inside), sum(a > settle for a in inside))
    return out


def _run(spark, root, source, checkpoint):
    follower = Follower(spark, root, _AckLast(), job_name="j", data_type=schemas.EVENTS, start=at(0), length=HOUR,
                        lag=HOUR, batch_size=2)
    stream = spark.readStream.schema(schemas.TEST_EVENTS).option("maxFilesPerTrigger", 1).parquet(
        f"{source}/chunk-*/*.parquet")
    follower.start_stream(stream, checkpoint, availableNow=True).awaitTermination()
    return follower


@pytest.mark.parametrize("per_chunk", [1, 4])
def test_follow_delivers_settled_intervals_once(spark, per_chunk):
    run = new_run_dir(spark, "test-follow")
    _write_chunks(spark, EVENTS, f"{run}/source", per_chunk)
    follower = _run(spark, f"{run}/job", f"{run}/source", f"{run}/cp")
    follower.settle_until(follower.clock())
    got = {r["interval_start"]: (r["n_delivered"], r["n_missed"])
           for r in follower.interval_report(follower.clock()).collect()}
    assert got == _expected()
    late = [r["event_id"] for r in follower.late_report(follower.clock()).collect()]
    assert late == ["e3"]
    completed = follower.store.read().where("processed").groupBy("interval_start").count()
    assert completed.where(F.col("count") > 1).count() == 0


def test_follow_restart_gives_the_same_rows(spark):
    run = new_run_dir(spark, "test-follow-restart")
    ordered = sorted(EVENTS, key=lambda r: r[2])
    for part in (ordered[:4], ordered[4:8], ordered[8:]):
        _write_chunks(spark, part, f"{run}/staging-{part[0][0]}", 1)
    # Feed the chunks in three runs of the stream from one checkpoint.
    follower = None
    n = 0
    for part in (ordered[:4], ordered[4:8], ordered[8:]):
        for i in range(len(part)):
            src = f"{run}/staging-{part[0][0]}/chunk-{i:04d}"
            spark.read.schema(schemas.TEST_EVENTS).parquet(src).coalesce(1).write.parquet(
                f"{run}/source/chunk-{n:04d}")
            n += 1
        follower = _run(spark, f"{run}/job", f"{run}/source", f"{run}/cp")
    follower.settle_until(follower.clock())
    got = {r["interval_start"]: (r["n_delivered"], r["n_missed"])
           for r in follower.interval_report(follower.clock()).collect()}
    assert got == _expected()
    completed = follower.store.read().where("processed").groupBy("interval_start").count()
    assert completed.where(F.col("count") > 1).count() == 0


def test_frame_ingest_replay_is_idempotent(spark):
    run = new_run_dir(spark, "test-frames")
    # Made-up frames for the test: an event twice, a message, a keep-alive, a timeless event.
    frames = spark.createDataFrame(
        [
            (1, 1, at(0), ("a", at(1), "Step"), None),
            (2, 1, at(0), None, ("s", "FIRST", 7, at(2), "Quote")),
            (3, 1, at(0), None, None),
            (4, 2, at(0), ("a", at(1), "Step"), None),
            (5, 2, at(0), ("b", None, "Step"), None),
        ],
        schemas.PROVIDER_FRAMES,
    )
    job = FrameIngest(spark, f"{run}/job")
    job.foreach_batch(frames.where("frame_id <= 2"), 0)
    job.foreach_batch(frames.where("frame_id > 2"), 1)
    job.foreach_batch(frames.where("frame_id > 2"), 1)
    got = sorted(tuple(r) for r in job.records().collect())
    assert got == [("EVENT", "a", at(1), "Step", 1, 2), ("MESSAGE", "s:FIRST:7", at(2), "Quote", 2, 1)]
    assert [r["record_id"] for r in job.table("quarantine").collect()] == ["b"]


def test_loading_twice_adds_nothing(spark, data_root):
    run = new_run_dir(spark, "test-load")
    source = [os.path.join(data_root, "odd", "test_events.parquet")]
    first = ingest.ingest_test_events(spark, source, f"{run}/t", f"{run}/q").count()
    second = ingest.ingest_test_events(spark, source, f"{run}/t", f"{run}/q").count()
    assert first == second > 0
    quarantine = spark.read.parquet(f"{run}/q")
    assert quarantine.count() > 0 and quarantine.where("ts IS NOT NULL").count() == 0
    assert {r["reason"] for r in quarantine.collect()} == {"null ts"}


def test_idle_stream_settles_as_the_clock_passes(spark):
    run = new_run_dir(spark, "test-follow-idle")
    _write_chunks(spark, EVENTS, f"{run}/source", 4)
    follower = _run(spark, f"{run}/job", f"{run}/source", f"{run}/cp")
    follower.settle_until(follower.clock())
    before = follower.interval_report(follower.clock()).count()
    # No new rows arrive; three more hours pass on the clock.
    later = follower.clock() + dt.timedelta(hours=3)
    follower.settle_until(later)
    report = {r["interval_start"]: (r["n_delivered"], r["n_missed"]) for r in follower.interval_report(later).collect()}
    assert len(report) == before + 3
    # e9 and e10 arrived in time for the 04:00 and 05:00 intervals; 06:00 is empty.
    assert [report[at(m)] for m in (240, 300, 360)] == [(1, 0), (1, 0), (0, 0)]


def test_idle_stream_settles_on_the_given_clock_and_lists_rows_read_too_late(spark):
    """A heartbeat alone settles intervals; a row that is read after that, though it arrived in time, is listed."""
    import time

    from intervalflow.streaming.follow import with_heartbeat

    root = new_run_dir(spark, "idle")
    start = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(hours=1)]

    def write(name, minutes):
        rows = [{f.name: None for f in schemas.TEST_EVENTS.fields} | {
            "event_id": f"{name}{m}", "ts": start + dt.timedelta(minutes=m), "ingested_at": start + dt.timedelta(minutes=m),
            "attached_message_ids": []} for m in minutes]
        spark.createDataFrame(rows, schemas.TEST_EVENTS).coalesce(1).write.mode("append").parquet(f"{root}/in")

    def wait_until(found):
        deadline = time.time() + 90
        while not found() and time.time() < deadline:
            time.sleep(0.5)
        assert found()

    write("a", [1, 2, 3])
    follower = Follower(spark, f"{root}/job", feeding.AckLastProcessor("p", "1"), job_name="j", data_type="EVENTS", start=start,
                        clock=lambda: times[-1])
    stream = with_heartbeat(spark.readStream.schema(schemas.TEST_EVENTS).parquet(f"{root}/in"))
    query = follower.start_stream(stream, f"{root}/checkpoint", processingTime="1 second")
    try:
        wait_until(lambda: follower.staged().count() == 3)
        times.append(start + dt.timedelta(hours=2))
        wait_until(lambda: not follower.store.current().where("processed").isEmpty())
        write("b", [4])
        wait_until(lambda: follower.late().count() == 1)
    finally:
        query.stop()
    assert [(r["n_delivered"], r["n_missed"]) for r in follower.interval_report(times[-1]).collect()] == [(3, 1)]
