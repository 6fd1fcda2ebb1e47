"""Hand-worked cases: boundaries, ties, tiling, acknowledgements, due work.

All records here are made up for the test: a day starting 2024-01-01 00:00 UTC,
one-hour intervals and batches of two.
"""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.jobs import receipts
from intervalflow.operators import batching, checkpoints, delivery, intervals, ledger
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir

HOUR = dt.timedelta(hours=1)
DAY = dt.datetime(2024, 1, 1)


def at(h=0, m=0, s=0, us=0, day=DAY):
    return day + dt.timedelta(hours=h, minutes=m, seconds=s, microseconds=us)


# Made-up events around the boundaries of 2024-01-01 00:00 .. 02:30.
BOUNDARY_EVENTS = [
    ("e0", at(-1, 59, 59, 999999)),
    ("e1", at(0)),
    ("e2", at(0, 10)),
    ("e3", at(0, 10)),
    ("e4", at(0, 30)),
    ("e5", at(0, 59, 59, 999999)),
    ("e6", at(2)),
    ("e7", at(2, 15)),
    ("e8", at(2, 30)),
]


@pytest.fixture(scope="module")
def boundary_events(spark):
    return spark.createDataFrame(BOUNDARY_EVENTS, "event_id string, ts timestamp")


def test_boundaries_and_batches(spark, boundary_events):
    placed = intervals.assign_intervals(boundary_events, "2024-01-01T00:00:00Z", "2024-01-01T02:30:00Z", HOUR)
    numbered = batching.number_batches(placed, 2, ["interval_start"], schemas.EVENT_ORDER)
    got = {r["event_id"]: (r["interval_start"], r["batch_no"]) for r in numbered.collect()}
    assert got == {
        "e1": (at(0), 0), "e2": (at(0), 0), "e3": (at(0), 1), "e4": (at(0), 1), "e5": (at(0), 2),
        "e6": (at(2), 0), "e7": (at(2), 0),
    }
    grid = intervals.tile_range(spark, "2024-01-01T00:00:00Z", "2024-01-01T02:30:00Z", HOUR)
    summary = intervals.interval_summary(placed, grid, 2, schemas.EVENT_ORDER, F.col("event_id"))
    rows = sorted((r["interval_start"], r["n_records"], r["n_batches"], r["last_id"]) for r in summary.collect())
    assert rows == [(at(0), 5, 3, "e5"), (at(1), 0, 0, None), (at(2), 2, 1, "e7")]


@pytest.mark.parametrize(
    "end, now, lag, expected_ends",
    [
        (at(2, 30), at(12), HOUR, [at(1), at(2), at(2, 30)]),
        (None, at(3, 30), HOUR, [at(1), at(2)]),
        (None, at(3), HOUR, [at(1), at(2)]),
        (None, at(1, 59), HOUR, []),
    ],
)
def test_tiling(spark, end, now, lag, expected_ends):
    if end is not None:
        tiles = intervals.tile_range(spark, at(0), end, HOUR)
    else:
        tiles = intervals.tile_open(spark, at(0), HOUR, now, lag)
    assert sorted(r["interval_end"] for r in tiles.collect()) == expected_ends


def test_bounded_range_checks(spark):
    with pytest.raises(ValueError):
        intervals.tile_range(spark, at(0), at(0, 30), HOUR)
    with pytest.raises(ValueError):
        intervals.tile_range(spark, at(0), at(-2), HOUR)
    with pytest.raises(ValueError):
        bf.check_job("BOTH", at(0), at(5), HOUR, 10)
    with pytest.raises(ValueError):
        bf.check_job(schemas.EVENTS, at(0), at(5), HOUR, 0)


def test_extend_continues_from_last_end(spark):
    key = ("p", "1", schemas.EVENTS)
    stored = spark.createDataFrame(
        [(*key, at(0), at(1)), (*key, at(1), at(2)), (*key, at(2), at(2, 30))],
        "processor_name string, processor_version string, data_type string, interval_start timestamp, "
        "interval_end timestamp",
    ).withColumn("revision", F.lit(1).cast("long"))
    keys = spark.createDataFrame([key], schemas.KEY)
    new = ledger.extend_intervals(stored, keys, at(0), at(4), HOUR, at(12), HOUR)
    assert sorted((r["interval_start"], r["interval_end"]) for r in new.collect()) == [
        (at(2, 30), at(3, 30)), (at(3, 30), at(4))
    ]


def _ledger_rows(spark, rows):
    df = spark.createDataFrame(rows, "interval_start timestamp, processed boolean, updated_at timestamp")
    base = ledger.new_rows(
        df.select(F.lit("p").alias("processor_name"), F.lit("1").alias("processor_version"),
                  F.lit(schemas.EVENTS).alias("data_type"), "interval_start",
                  (F.col("interval_start") + F.expr("INTERVAL 1 HOUR")).alias("interval_end")),
        at(0),
    )
    flags = df.select("interval_start", F.col("processed").alias("_p"), F.col("updated_at").alias("_u"))
    return base.join(flags, "interval_start").withColumn("processed", F.col("_p")).withColumn(
        "updated_at", F.col("_u")).drop("_p", "_u")


def test_due_rules(spark):
    rows = [(at(1), False, at(11, 59)), (at(2), True, at(10, 59, 59)), (at(3), True, at(11)), (at(4), True, at(11, 30))]
    current = ledger.current_state(_ledger_rows(spark, rows))
    bounded = ledger.due_intervals(current, at(12), HOUR, bounded=True)
    open_ended = ledger.due_intervals(current, at(12), HOUR, bounded=False)
    assert sorted((r["interval_start"], r["reason"]) for r in bounded.collect()) == [(at(1), "open"), (at(2), "stale")]
    assert [r["interval_start"] for r in open_ended.collect()] == [at(1)]


def test_register_twice_adds_nothing(spark):
    store = LedgerStore(spark, new_run_dir(spark, "test-register") + "/ledger")
    keys = spark.createDataFrame([("p", "1", schemas.EVENTS)], schemas.KEY)
    tiles = ledger.tile_keys(keys, at(0), at(5), HOUR)
    store.append(ledger.register_intervals(store.read(), tiles, at(6)))
    assert store.read().count() == 5
    assert ledger.register_intervals(store.read(), tiles, at(7)).count() == 0


# Made-up receipts for the 00:00 interval of the boundary events, batches of two.
def _receipts(spark, acks, handshake_at=None, new_version=False):
    rows = []
    for batch_no, ack in enumerate(acks):
        hs = handshake_at == batch_no
        rows.append(("p", "1", schemas.EVENTS, at(0), 1, batch_no, [2, 2, 1][batch_no], None if hs else ack,
                     None, None, None, hs, "p" if hs else None, ("2" if new_version else "1") if hs else None,
                     None, at(5)))
        if hs:
            break
    return spark.createDataFrame(rows, schemas.BATCH_RECEIPTS)


@pytest.mark.parametrize(
    "acks, handshake_at, new_version, checkpoint, n_sent, outcome",
    [
        (["e2", "e4", "e5"], None, False, "e5", 5, "complete"),
        (["e2", "e3", None], None, False, "e3", 4, "complete"),
        (["e2", "e1", None], None, False, "e2", 2, "complete"),
        ([None, None, None], None, False, None, None, "complete"),
        (["e2", "e4"], 1, False, "e2", 2, "retry"),
        (["e2", "e4"], 1, True, "e2", 2, "superseded"),
    ],
)
def test_event_acks(spark, boundary_events, acks, handshake_at, new_version, checkpoint, n_sent, outcome):
    receipts = _receipts(spark, acks, handshake_at, new_version)
    current = ledger.new_rows(
        spark.createDataFrame([("p", "1", schemas.EVENTS, at(0), at(1))],
                              "processor_name string, processor_version string, data_type string, "
                              "interval_start timestamp, interval_end timestamp"),
        at(0),
    )
    records = checkpoints.typed_records(boundary_events, None)
    matched = checkpoints.match_acks(receipts, current, records)
    cps = checkpoints.event_checkpoints(matched).collect()
    if checkpoint is None:
        assert cps == []
    else:
        assert [(r["last_event_id"], r["n_sent"]) for r in cps] == [(checkpoint, n_sent)]
    assert [r["outcome"] for r in checkpoints.delivery_outcomes(receipts).collect()] == [outcome]


def test_session_checkpoints(spark):
    # Made-up messages of two sessions in one interval, batches of two.
    msgs = spark.createDataFrame(
        [
            ("A", "IN", 1, at(0, 0, 1, 250000)),
            ("B", "IN", 1, at(0, 0, 2, 500000)),
            ("A", "OUT", 1, at(0, 0, 3, 750000)),
            ("A", "IN", 2, at(0, 0, 4, 900000)),
            ("B", "IN", 2, at(0, 0, 5, 100000)),
        ],
        "session_alias string, direction string, sequence long, ts timestamp",
    )
    receipts = spark.createDataFrame(
        [
            ("p", "1", schemas.MESSAGES, at(0), 1, 0, 2, None, "A", "IN", 1, False, None, None, None, at(5)),
            ("p", "1", schemas.MESSAGES, at(0), 1, 1, 2, None, "A", "OUT", 1, False, None, None, None, at(5)),
            ("p", "1", schemas.MESSAGES, at(0), 1, 2, 1, None, "B", "IN", 2, False, None, None, None, at(5)),
        ],
        schemas.BATCH_RECEIPTS,
    )
    current = ledger.new_rows(
        spark.createDataFrame([("p", "1", schemas.MESSAGES, at(0), at(1))],
                              "processor_name string, processor_version string, data_type string, "
                              "interval_start timestamp, interval_end timestamp"),
        at(0),
    )
    matched = checkpoints.match_acks(receipts, current, checkpoints.typed_records(None, msgs))
    cps = sorted(
        (r["session_alias"], r["direction"], r["sequence"], r["ts"], r["n_sent"])
        for r in checkpoints.session_checkpoints(matched).collect()
    )
    assert cps == [("A", "OUT", 1, at(0, 0, 3), 5), ("B", "IN", 2, at(0, 0, 5), 5)]


def test_acks_of_many_keys_rank_each_record_once(spark, monkeypatch):
    # Made-up events, one every 10 s. Thirty versions of a processor have intervals that start within a minute and overlap.
    events = spark.createDataFrame([(f"e{i:03d}", at(0, i // 6, i % 6 * 10)) for i in range(90)], "event_id string, ts timestamp")
    starts = {str(v): at(0, 1 + v // 10, 3 * (v % 10), 500) for v in range(30)}
    receipts, want = [], set()
    for version, start in starts.items():
        inside = [r for r in range(90) if at(0, r // 6, r % 6 * 10) >= start]
        for batch in range(3):
            # Batches of four; the second one's acknowledgement names a record of the third.
            named = inside[4 * batch + 3 + (batch == 1)]
            receipts.append(("p", version, schemas.EVENTS, start, 1, batch, 4, f"e{named:03d}", None, None, None, False, None, None, None, at(5)))
            if batch != 1:
                want.add((version, batch, f"e{named:03d}", 4 * batch + 4))
    current = ledger.new_rows(
        spark.createDataFrame([("p", v, schemas.EVENTS, start, at(2)) for v, start in starts.items()],
                              "processor_name string, processor_version string, data_type string, interval_start timestamp, interval_end timestamp"),
        at(3),
    )
    ranked, with_positions = [], batching.with_positions

    def counting(records, *args, **kwargs):
        ranked.append(records.count())
        return with_positions(records, *args, **kwargs)

    monkeypatch.setattr(batching, "with_positions", counting)
    matched = checkpoints.match_acks(spark.createDataFrame(receipts, schemas.BATCH_RECEIPTS), current, checkpoints.typed_records(events, None))
    assert {(r["processor_version"], r["batch_no"], r["record_id"], r["n_sent"]) for r in matched.collect()} == want
    assert ranked == [90 + len(starts)]


def test_positions_do_not_depend_on_partitioning(spark):
    # Made-up records with many ties on time across several groups.
    rows = [(g, at(0, i % 7), f"id{i:04d}") for g in range(3) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, ts timestamp, event_id string")
    want = {(r["g"], r["event_id"]): r["rk"] for r in df.selectExpr(
        "g", "event_id", "row_number() OVER (PARTITION BY g ORDER BY ts, event_id) AS rk").collect()}
    for parts in (1, 5, 13):
        got = batching.with_positions(df.repartition(parts), ["g"], ["ts", "event_id"])
        assert {(r["g"], r["event_id"]): r["position"] for r in got.collect()} == want


def test_page_after_cursor_with_ties(spark):
    # Made-up events: five share one time, so the cursor falls inside a tie.
    df = spark.createDataFrame([(f"e{i}", at(0, 0 if i < 5 else i)) for i in range(12)],
                               "event_id string, ts timestamp")
    rest = batching.after_cursor(df, batching.cursor_of(df, {"event_id": "e2"}, schemas.EVENT_ORDER))
    page = batching.page(rest, 4, schemas.EVENT_ORDER).orderBy("position").collect()
    assert [r["event_id"] for r in page] == ["e3", "e4", "e5", "e6"]
    assert [r["position"] for r in page] == [1, 2, 3, 4]


def test_page_of_messages_after_an_id_with_ties(spark):
    # Made-up messages: all share one time, and one has no direction.
    rows = [("A", None, 1), ("A", "FIRST", 1), ("A", "FIRST", 2), ("A", "SECOND", 1), ("B", None, 1)]
    df = spark.createDataFrame([(*r, at(0)) for r in rows], "session_alias string, direction string, sequence long, ts timestamp")
    for i, row in enumerate(rows):
        cursor = batching.cursor_of(df, dict(zip(schemas.MESSAGE_ID, row)), schemas.MESSAGE_ORDER)
        page = batching.page(batching.after_cursor(df, cursor), 2, schemas.MESSAGE_ORDER).orderBy("position").collect()
        assert [tuple(r[c] for c in schemas.MESSAGE_ID) for r in page] == rows[i + 1 : i + 3]


class _Recorder:
    """Made-up processor for the test: acknowledges every batch's last event."""

    def connect(self, job_name):
        return delivery.ProcessorInfo("p", "1")

    def process(self, batch: pd.DataFrame, context):
        return delivery.Reply(ack=batch["event_id"].iloc[-1])


def test_backfill_second_call_delivers_nothing(spark, boundary_events):
    run = new_run_dir(spark, "test-backfill")
    store, log = LedgerStore(spark, f"{run}/ledger"), bf.ReceiptLog(spark, f"{run}/receipts")
    settings = dict(job_name="j", data_type=schemas.EVENTS, start=at(0), end=at(2, 30), length=HOUR,
                    batch_size=2, now=at(12), lag=HOUR, recheck_after=HOUR)
    first = bf.backfill(boundary_events, store, log, _Recorder(), **settings)
    rows = sorted((r["interval_start"], r["processed"], r["n_records"], r["n_sent"]) for r in first.collect())
    assert rows == [(at(0), True, 5, 5), (at(1), True, 0, 0), (at(2), True, 2, 2)]
    n_receipts = log.read().count()
    assert n_receipts == 4
    second = bf.backfill(boundary_events, store, log, _Recorder(), **settings)
    assert log.read().count() == n_receipts
    assert sorted((r["interval_start"], r["n_records"]) for r in second.collect()) == [
        (at(0), 5), (at(1), 0), (at(2), 2)]
    with pytest.raises(ValueError):
        bf.backfill(boundary_events, store, log, _Recorder(), **{**settings, "data_type": "OTHER"})


def test_range_join_shuffled_fallback_matches_broadcast(spark):
    # Made-up stored intervals of uneven lengths, one overlapping another.
    stored = spark.createDataFrame(
        [("a", at(0), at(1)), ("b", at(0, 30), at(3)), ("c", at(2), at(2, 5))],
        "name string, interval_start timestamp, interval_end timestamp",
    )
    records = spark.createDataFrame([(f"r{i}", at(0, 7 * i)) for i in range(30)], "event_id string, ts timestamp")
    wide = intervals.records_for_intervals(records, stored)
    narrow = intervals.records_for_intervals(records, stored, max_broadcast_rows=0)
    expected = sorted(
        (name, f"r{i}") for i in range(30) for name, s, e in (("a", 0, 60), ("b", 30, 180), ("c", 120, 125))
        if s <= 7 * i < e
    )
    assert sorted((r["name"], r["event_id"]) for r in wide.collect()) == expected
    assert sorted((r["name"], r["event_id"]) for r in narrow.collect()) == expected


def test_checkpoints_read_only_the_records_they_are_about(spark, tmp_path):
    # Made-up, empty tables: only the files that a job opens matter.
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job, other in ((receipts.event_checkpoint_rows, "session_messages"), (receipts.session_checkpoint_rows, "test_events")):
        assert not [path for path in job(spark, str(tmp_path)).inputFiles() if other in path]
