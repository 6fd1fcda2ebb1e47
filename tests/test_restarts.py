"""Passes of limited size, jobs that are killed, and tasks that are tried again."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.jobs import restarts
from intervalflow.operators import delivery, journal, ledger
from intervalflow.operators.delivery import ProcessorInfo, Reply
from intervalflow.plans import backfill
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir
from tests import compare

START = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
KEY = ("p", "1", "EVENTS")


def greedy_passes(counts, limit):
    """Pass number of each interval: the next ones in order as long as they hold at most ``limit`` together."""
    numbers, number, total = [], 0, None
    for count in counts:
        if total is None or total + count > limit:
            number, total = number + 1, 0
        total += count
        numbers.append(number)
    return numbers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_limited_passes_take_the_earliest_intervals(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = restarts.backfill_by_volume(spark, path).orderBy("interval_start").collect()
    counts = [n for _, n in compare.duck(path).execute("""
        SELECT g.a, count(m.ts) FROM (SELECT TIMESTAMPTZ '2025-02-03 00:30:00+00' + i * INTERVAL 6 HOUR AS a FROM range(0, 56) t(i)) g
        LEFT JOIN (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages) m
        ON m.ts >= g.a AND m.ts < least(g.a + INTERVAL 6 HOUR, TIMESTAMPTZ '2025-02-17 00:00:00+00')
        GROUP BY g.a ORDER BY g.a""").fetchall()]
    assert [r["n_records"] for r in rows] == counts and all(r["processed"] for r in rows)
    assert [r["pass_no"] for r in rows] == greedy_passes(counts, max(1, -(-sum(counts) // 8)))


def test_a_killed_backfill_sends_almost_nothing_again(spark, data_root):
    rows = restarts.backfill_killed_twice(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) == 56
    assert all(r["processed"] and r["n_delivered"] == r["n_records"] and 0 <= r["n_resent"] <= 50 for r in rows)
    assert sum(r["n_resent"] for r in rows) > 0  # the batches that the processor had when the job died


class Recording:
    """Made-up processor: notes the events it receives and acknowledges the last; may fail hard at one event."""

    def __init__(self, folder, dies_at=None):
        self.folder, self.dies_at = folder, dies_at

    def connect(self, job_name):
        return ProcessorInfo("p", "1")

    def process(self, batch: pd.DataFrame, context):
        with open(f"{self.folder}/received", "a") as out:
            out.write("".join(f"{event}\n" for event in batch["event_id"]))
        if self.dies_at in set(batch["event_id"]):
            raise KeyboardInterrupt  # no error receipt: the task itself ends
        return Reply(ack=batch["event_id"].iloc[-1])


@pytest.fixture
def events(spark):
    """Made-up events: 40 in each of three hours."""
    rows = [(f"e{i:03d}", START + i // 40 * HOUR + dt.timedelta(seconds=i)) for i in range(120)]
    return spark.createDataFrame(rows, "event_id string, ts timestamp").coalesce(1)


def settings(**more):
    return dict(job_name="job", data_type="EVENTS", start=START, end=START + 3 * HOUR, length=HOUR, batch_size=10,
                now=START + 9 * HOUR, **more)


def test_the_next_pass_goes_on_from_the_journal_of_a_dead_one(spark, events, tmp_path):
    run = new_run_dir(spark, "dead-pass")
    store, log = LedgerStore(spark, f"{run}/ledger"), backfill.ReceiptLog(spark, f"{run}/receipts")
    with pytest.raises(Exception, match="KeyboardInterrupt|Python worker|aborted"):
        backfill.backfill(events, store, log, Recording(tmp_path, "e065"), journaled=True, **settings())
    assert store.current().where("processed").count() == 0 and len(log.open_journals()) == 1
    backfill.recover_dead_passes(store, log, START + 9 * HOUR)
    state = {r["interval_start"].hour: r for r in store.current().collect()}
    assert state[1]["last_event"]["event_id"] == "e059" and not state[1]["processed"]
    assert log.open_journals() == []
    before = store.read().count()
    backfill.recover_dead_passes(store, log, START + 9 * HOUR)
    assert store.read().count() == before
    final = backfill.backfill(events, store, log, Recording(tmp_path), **settings()).collect()
    assert all(r["processed"] and r["n_records"] == 40 for r in final)
    received = open(tmp_path / "received").read().split()
    assert set(received) == {f"e{i:03d}" for i in range(120)}
    assert [e for e in sorted(set(received)) if received.count(e) > 1 and "e040" <= e < "e080"] == [f"e{i:03d}" for i in range(60, 70)]


def test_a_task_that_is_tried_again_skips_answered_batches(spark, events, tmp_path):
    folder = new_run_dir(spark, "journal")
    keyed = events.where("event_id < 'e040'").select(
        *[F.lit(v).alias(c) for c, v in zip(schemas.KEY, KEY)], F.lit(START).alias("interval_start"), F.lit(1).cast("long").alias("attempt"), "*")
    send = lambda name: delivery.deliver(keyed, Recording(tmp_path), "job", 10, schemas.EVENT_ORDER, ["event_id"], f"{folder}/{name}", f"{folder}/journal")
    first = sorted(map(tuple, send("one").collect()))
    assert sorted(map(tuple, send("two").collect())) == first and len(first) == 4
    assert len(open(tmp_path / "received").read().split()) == 40
    assert journal.read_journal(spark, f"{folder}/journal").count() == 5  # four receipts and the end of the interval


def test_lines_cut_off_in_a_journal_are_left_out(spark, tmp_path):
    receipt = dict.fromkeys(f.name for f in schemas.DELIVERY_RECEIPTS) | {"batch_no": 1, "attempt": 1, "received_at": START, "data_type": "EVENTS"}
    task = journal.TaskJournal(str(tmp_path), 0)
    task.append(receipt)
    with open(task.path, "a") as out:
        out.write('\n{"batch_no": 2, "attempt": 1, "rec')
    task.append(receipt | {"batch_no": 3})
    assert [row["batch_no"] for row in task.receipts()] == [1, 3]
    assert task.receipts()[0] == receipt
    assert sorted(r["batch_no"] for r in journal.read_journal(spark, str(tmp_path)).collect()) == [1, 3]


def test_a_pass_takes_a_large_first_interval_but_no_more(spark):
    # Made-up ledger rows of two processors; the last interval has no records.
    due = spark.createDataFrame([(name, "1", "EVENTS", START + i * HOUR) for name in "ab" for i in range(4)], "processor_name string, processor_version string, data_type string, interval_start timestamp")
    sizes = {"a": [50, 1, 1], "b": [3, 4, 9]}
    volumes = spark.createDataFrame([(name, "1", "EVENTS", START + i * HOUR, n) for name, ns in sizes.items() for i, n in enumerate(ns)], due.schema.simpleString()[7:-1].replace(":", " ") + ", n long")
    taken = ledger.due_up_to(due, volumes, 7).collect()
    assert sorted((r["processor_name"], r["interval_start"].hour) for r in taken) == [("a", 0), ("b", 0), ("b", 1)]
