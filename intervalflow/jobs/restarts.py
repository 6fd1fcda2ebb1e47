"""Backfills in several passes: of limited size, killed and started again, or never accepted.

The processors are stand-ins with fixed behaviour, as in :mod:`intervalflow.jobs.feeding`.
"""

from __future__ import annotations

import time
import uuid

import pandas as pd
from pyarrow import fs
from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.jobs import feeding, sql
from intervalflow.operators import ledger
from intervalflow.operators.delivery import BatchContext, Reply
from intervalflow.operators.journal import append_line
from intervalflow.operators.volumes import tile_by_volume
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir, stored_paths
from intervalflow.sources import tables

KEY = schemas.KEY
SETTINGS = dict(job_name=feeding.JOB_NAME, start=feeding.SPAN_START, end=feeding.SPAN_END, length=feeding.SIX_HOURS,
                now=feeding.BACKFILL_NOW, lag=feeding.LAG, recheck_after=feeding.RECHECK)


def _stores(spark: SparkSession, run: str) -> tuple[LedgerStore, bf.ReceiptLog]:
    return LedgerStore(spark, f"{run}/ledger"), bf.ReceiptLog(spark, f"{run}/receipts")


def _pass_size(records: DataFrame, ids: list[str], passes: int) -> int:
    """The range's records divided by ``passes``, rounded up."""
    in_range = records.where((F.col("ts") >= tf.ts_lit(feeding.SPAN_START)) & (F.col("ts") < tf.ts_lit(feeding.SPAN_END)))
    return max(1, -(-in_range.select(*ids, "ts").distinct().count() // passes))


def backfill_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill two weeks of messages in passes of at most an eighth of them, earliest intervals first.

    Per interval: the pass that sent and finished it, and its messages.
    """
    store, log = _stores(spark, new_run_dir(spark, "limited-passes"))
    messages = tables.read_messages(spark, folder)
    key = (*feeding.BENCH_KEY, schemas.MESSAGES)
    passes = bf.backfill_passes(messages, schemas.MESSAGES, spark.createDataFrame([key], KEY), store, log,
                                feeding.AckLastProcessor(*feeding.BENCH_KEY), batch_size=300,
                                max_records=_pass_size(messages, schemas.MESSAGE_ID, 8), **SETTINGS)
    sent = None
    for number, result in enumerate(passes, 1):
        attempted = result.attempted.select("interval_start", F.lit(number).cast("long").alias("pass_no"))
        sent = attempted if sent is None else sent.unionByName(attempted)
    state = ledger.read_ledger(store.read(), key=key)
    return sent.join(state, on="interval_start").select("interval_start", "pass_no", "n_records", "processed")


EVEN_RANGE = dict(start="2025-02-03T00:00:00Z", end="2025-03-03T00:00:00Z")


def backfill_even_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill four weeks of messages over intervals of at most 1,000 messages each; bounds and messages per interval."""
    store, log = _stores(spark, new_run_dir(spark, "even-intervals"))
    messages = tables.read_messages(spark, folder)
    key = (*feeding.BENCH_KEY, schemas.MESSAGES)
    keys = spark.createDataFrame([key], KEY)
    tiles = tile_by_volume(messages, schemas.MESSAGE_ID, max_records=1000, **EVEN_RANGE)
    store.append(ledger.register_intervals(store.read(), tiles.select(*[F.lit(value).alias(name) for name, value in zip(KEY, key)], "*"), feeding.BACKFILL_NOW))
    bf.run_pass(messages, schemas.MESSAGES, keys, store, log, feeding.AckLastProcessor(*feeding.BENCH_KEY), batch_size=300,
                prepared=True, **SETTINGS | EVEN_RANGE)
    return ledger.read_ledger(store.read(), key=key).where("processed").select("interval_start", "interval_end", "n_records")


def _latest_micros(batch: pd.DataFrame) -> int:
    """The latest time in a batch, in a session that shows times in UTC."""
    return tf.to_micros(batch["ts"].max().to_pydatetime())


class KilledProcessor(feeding.AckLastProcessor):
    """Stand-in processor that notes the events of each batch it receives in ``folder``.

    When it gets an event from ``moment`` on, the whole job dies: from then on nobody
    answers any more, and a file tells the outside that it is time to end the job.
    """

    def __init__(self, name: str, version: str, folder: str, moment: str | None):
        super().__init__(name, version)
        self.folder = folder
        self.moment_micros = tf.to_micros(moment) if moment else None
        self.signal = f"killed-{uuid.uuid4().hex[:8]}"

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        files, root = fs.FileSystem.from_uri(self.folder)
        dead = lambda: files.get_file_info(f"{root}/{self.signal}").type != fs.FileType.NotFound
        while dead():
            time.sleep(1)
        started = tf.to_micros(context.interval_start)
        files.create_dir(f"{root}/received")
        append_line(files, f"{root}/received/{uuid.uuid4().hex}.json", {"started": started, "event_ids": batch["event_id"].tolist()})
        if self.moment_micros is not None and _latest_micros(batch) >= self.moment_micros:
            append_line(files, f"{root}/{self.signal}", {})
            while dead():
                time.sleep(1)
        return super().process(batch, context)


def run_until_killed(spark: SparkSession, job, signal: str) -> None:
    """Run ``job`` to its end, or until a file named ``signal`` appears; then cancel all it does."""
    group, errors = uuid.uuid4().hex, []

    def run() -> None:
        spark.sparkContext.setJobGroup(group, "job to be killed", interruptOnCancel=True)
        try:
            job()
        except Exception as error:
            errors.append(error)

    thread = InheritableThread(target=run)
    thread.start()
    while thread.is_alive() and not stored_paths(spark, signal):
        thread.join(0.2)
    if stored_paths(spark, signal):
        while thread.is_alive():
            spark.sparkContext.cancelJobGroup(group)
            thread.join(0.5)
    elif errors:
        raise errors[0]


KILLED_AT = ("2025-02-06T12:00:00Z", "2025-02-12T12:00:00Z", None)


def backfill_killed_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill events in batches of 25 while the whole job is killed twice, then run it to its end.

    Per interval: its events, those the processor received over all runs, and how many of them again.
    """
    run = new_run_dir(spark, "killed")
    events = tables.read_events(spark, folder)
    size = _pass_size(events, schemas.EVENT_ID, 4)
    for moment in KILLED_AT:
        processor = KilledProcessor(*feeding.BENCH_KEY, run, moment)
        # Nothing but the stored tables is left of the run before.
        store, log = _stores(spark, run)
        job = lambda: bf.backfill(events, store, log, processor, data_type=schemas.EVENTS, batch_size=25, max_records=size,
                                  payload=["event_id", "ts"], journaled=True, **SETTINGS)
        run_until_killed(spark, job, f"{run}/{processor.signal}")
    state = ledger.read_ledger(store.read(), key=(*feeding.BENCH_KEY, schemas.EVENTS))
    received = spark.createDataFrame([], "started long, event_ids array<string>")
    if stored_paths(spark, f"{run}/received"):
        received = spark.read.schema(received.schema).json(f"{run}/received")
    per_interval = received.select(F.timestamp_micros("started").alias("interval_start"), F.explode("event_ids").alias("event_id")).groupBy(
        "interval_start", "event_id").agg(F.count(F.lit(1)).alias("n")).groupBy("interval_start").agg(
        F.count(F.lit(1)).alias("delivered"), F.sum(F.col("n") - 1).alias("again"))
    return state.join(per_interval, on="interval_start", how="left").select(
        "interval_start", "n_records", F.coalesce("delivered", F.lit(0)).cast("long").alias("n_delivered"),
        F.coalesce("again", F.lit(0)).cast("long").alias("n_resent"), "processed")


class RefusingProcessor(feeding.AckLastProcessor):
    """Stand-in processor that asks for a handshake at every batch with an event between two times."""

    def __init__(self, name: str, version: str, start: str, end: str):
        super().__init__(name, version)
        self.start_micros, self.end_micros = tf.to_micros(start), tf.to_micros(end)

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        if batch["ts_micros"].between(self.start_micros, self.end_micros, inclusive="left").any():
            return Reply(handshake_required=True)
        return super().process(batch, context)


def backfill_with_refused_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat backfill passes with a processor that never accepts six hours of events, until they end with an error.

    Per interval: its events, those in accepted batches, whether it is finished, and whether the error names it.
    """
    store, log = _stores(spark, new_run_dir(spark, "refused"))
    events = tables.read_events(spark, folder).withColumn("ts_micros", F.unix_micros("ts"))
    key = (*feeding.BENCH_KEY, schemas.EVENTS)
    processor = RefusingProcessor(*feeding.BENCH_KEY, "2025-02-10T10:00:00Z", "2025-02-10T16:00:00Z")
    named = []
    try:
        for _ in bf.backfill_passes(events, schemas.EVENTS, spark.createDataFrame([key], KEY), store, log, processor,
                                    batch_size=25, payload=["event_id", "ts_micros"], **SETTINGS):
            pass
    except bf.NotAccepted as error:
        named = error.intervals
    state = ledger.read_ledger(store.read(), key=key)
    volumes = bf.due_volumes(events, state, schemas.EVENTS)
    accepted = log.read().where(~F.col("handshake_required") & F.col("error").isNull()).groupBy("interval_start").agg(
        F.sum("n_records").alias("accepted"))
    return state.join(volumes.select("interval_start", "n"), on="interval_start", how="left").join(
        accepted, on="interval_start", how="left").select(
        "interval_start", F.coalesce("n", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("accepted", F.lit(0)).cast("long").alias("n_accepted"), "processed",
        F.unix_micros("interval_start").isin([tf.to_micros(start) for start in named]).alias("in_error"))


BACKFILL_WITH_REFUSED_BATCHES_SQL = feeding._EVENTS_RANKED + f""",
b AS (SELECT *, (rk - 1) // 25 AS batch_no FROM ranked),
refused AS (SELECT interval_start, min(batch_no) AS stop FROM b
            WHERE ts >= {sql.ts("2025-02-10 10:00:00")} AND ts < {sql.ts("2025-02-10 16:00:00")} GROUP BY ALL)
SELECT g.interval_start, count(b.ts) AS n_records, count(b.ts) FILTER (stop IS NULL OR b.batch_no < stop) AS n_accepted,
       any_value(stop) IS NULL AS processed, any_value(stop) IS NOT NULL AS in_error
FROM grid g LEFT JOIN b USING (interval_start) LEFT JOIN refused USING (interval_start)
GROUP BY g.interval_start
"""
