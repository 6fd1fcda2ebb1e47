"""Properties over generated inputs, and recovery after a version change or
late rows. All records here are made up for the test."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.operators import batching, delivery, intervals, ledger
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir

T0 = dt.datetime(2024, 1, 1)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(offset=st.integers(0, 300), length=st.integers(1, 240), span=st.integers(1, 3000))
def test_tiles_cover_the_range_without_overlap(spark, offset, length, span):
    start = T0 + dt.timedelta(minutes=offset)
    step = dt.timedelta(minutes=length)
    end = start + dt.timedelta(minutes=max(span, length))
    tiles = sorted(tuple(r) for r in intervals.tile_range(spark, start, end, step).collect())
    assert tiles[0][0] == start and tiles[-1][1] == end
    for (a0, a1), (b0, _) in zip(tiles, tiles[1:]):
        assert a1 == b0 and a1 - a0 == step
    assert tiles[-1][1] - tiles[-1][0] <= step


@SLOW
@given(
    times=st.lists(st.integers(0, 600), min_size=1, max_size=80),
    batch=st.integers(1, 9),
    parts=st.integers(1, 7),
)
def test_every_record_in_one_batch_and_batches_full(spark, times, batch, parts):
    rows = [(f"e{i:03d}", T0 + dt.timedelta(minutes=t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "event_id string, ts timestamp").repartition(parts)
    placed = intervals.assign_intervals(df, T0, T0 + dt.timedelta(hours=11), dt.timedelta(hours=2))
    numbered = batching.number_batches(placed, batch, ["interval_start"], schemas.EVENT_ORDER).collect()
    assert sorted(r["event_id"] for r in numbered) == sorted(e for e, _ in rows)
    by_interval = {}
    for r in numbered:
        by_interval.setdefault(r["interval_start"], []).append(r)
    for members in by_interval.values():
        ordered = sorted(members, key=lambda r: (r["ts"], r["event_id"]))
        assert [r["batch_no"] for r in ordered] == [i // batch for i in range(len(ordered))]


@SLOW
@given(times=st.lists(st.integers(0, 50), min_size=0, max_size=40), size=st.integers(1, 6))
def test_pages_concatenate_to_the_scan(spark, times, size):
    rows = [(f"e{i:03d}", T0 + dt.timedelta(minutes=t)) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "event_id string, ts timestamp")
    seen, cursor = [], None
    while True:
        rest = df if cursor is None else batching.after_cursor(df, {"ts": F.lit(cursor[1]), "event_id": F.lit(cursor[0])})
        page = batching.page(rest, size, schemas.EVENT_ORDER).orderBy("position").collect()
        if not page:
            break
        seen.extend((r["event_id"], r["ts"]) for r in page)
        cursor = seen[-1]
    assert seen == sorted(((e, t) for e, t in rows), key=lambda r: (r[1], r[0]))


class _Switching:
    """Made-up processor for the test: acknowledges every batch's last event; in
    the first attempt of the first interval it asks for a handshake on batch 1
    and from then on reports version 2."""

    def __init__(self):
        self.version = "1"

    def connect(self, job_name):
        return delivery.ProcessorInfo("p", self.version)

    def process(self, batch: pd.DataFrame, context):
        if context.attempt == 1 and context.batch_no == 1 and context.interval_start.hour == 0:
            self.version = "2"
            return delivery.Reply(handshake_required=True)
        return delivery.Reply(ack=batch["event_id"].iloc[-1])


class _AckLast:
    """Made-up processor for the test: acknowledges every batch's last event."""

    def __init__(self, version):
        self.version = version

    def connect(self, job_name):
        return delivery.ProcessorInfo("p", self.version)

    def process(self, batch, context):
        return delivery.Reply(ack=batch["event_id"].iloc[-1])


def _events(spark, n=30):
    return spark.createDataFrame(
        [(f"e{i:03d}", T0 + dt.timedelta(minutes=4 * i), T0 + dt.timedelta(minutes=4 * i + 1)) for i in range(n)],
        "event_id string, ts timestamp, ingested_at timestamp",
    )


def test_version_change_stops_after_saving_and_new_key_replays(spark):
    run = new_run_dir(spark, "test-version")
    store, log = LedgerStore(spark, f"{run}/ledger"), bf.ReceiptLog(spark, f"{run}/receipts")
    common = dict(job_name="j", data_type=schemas.EVENTS, start=T0, end=T0 + dt.timedelta(hours=2),
                  length=dt.timedelta(hours=1), batch_size=4, now=T0 + dt.timedelta(hours=5),
                  lag=dt.timedelta(hours=1), recheck_after=dt.timedelta(hours=1))
    with pytest.raises(bf.ProcessorChanged):
        bf.backfill(_events(spark), store, log, _Switching(), **common)
    old = {r["interval_start"]: r for r in ledger.read_ledger(store.read(), key=("p", "1", schemas.EVENTS)).collect()}
    assert not old[T0]["processed"] and old[T0]["last_event"]["event_id"] == "e003"
    assert old[T0 + dt.timedelta(hours=1)]["processed"]
    new = bf.backfill(_events(spark), store, log, _AckLast("2"), **common)
    assert sorted((r["interval_start"], r["processed"], r["n_records"]) for r in new.collect()) == [
        (T0, True, 15), (T0 + dt.timedelta(hours=1), True, 15)]


def test_bounded_recheck_resends_intervals_with_late_rows(spark):
    run = new_run_dir(spark, "test-late")
    store, log = LedgerStore(spark, f"{run}/ledger"), bf.ReceiptLog(spark, f"{run}/receipts")
    everything = _events(spark)
    early = everything.where(~F.col("event_id").isin("e005", "e020"))
    common = dict(job_name="j", data_type=schemas.EVENTS, start=T0, end=T0 + dt.timedelta(hours=2),
                  length=dt.timedelta(hours=1), batch_size=4, lag=dt.timedelta(hours=1),
                  recheck_after=dt.timedelta(hours=1))
    first = bf.backfill(early, store, log, _AckLast("1"), now=T0 + dt.timedelta(hours=5), **common)
    assert sorted(r["n_records"] for r in first.collect()) == [14, 14]
    # Within the recheck age nothing is due; after it, both intervals are sent whole again.
    same = bf.backfill(everything, store, log, _AckLast("1"), now=T0 + dt.timedelta(hours=5, minutes=30), **common)
    assert sorted(r["n_records"] for r in same.collect()) == [14, 14]
    later = bf.backfill(everything, store, log, _AckLast("1"), now=T0 + dt.timedelta(hours=7), **common)
    assert sorted(r["n_records"] for r in later.collect()) == [15, 15]
    per_attempt = log.read().groupBy("interval_start", "attempt").agg(F.sum("n_records").alias("n")).collect()
    assert sorted((r["attempt"], r["n"]) for r in per_attempt) == [(1, 14), (1, 14), (2, 15), (2, 15)]
