"""Feeding jobs: deliver ordered batches to processors and run backfills.

The processors here are stand-ins with fixed, documented behaviour (which
batches they acknowledge, where they ask for a handshake or fail), so that a
job's receipts and ledger are reproducible. Real deployments pass their own
:class:`~intervalflow.operators.delivery.Processor`.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import batching, delivery, intervals, ledger
from intervalflow.operators.delivery import BatchContext, ProcessorInfo, Reply
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir
from intervalflow.sources import tables

KEY = schemas.KEY
INTERVAL = [*KEY, "interval_start"]

SIX_HOURS = dt.timedelta(hours=6)
SPAN_START = "2025-02-03T00:30:00Z"
SPAN_END = "2025-02-17T00:00:00Z"
JOB_NAME = "bench-job"
BENCH_KEY = ("bench-proc", "1")
BACKFILL_NOW = "2025-03-10T00:00:00Z"
LAG = dt.timedelta(hours=1)
RECHECK = dt.timedelta(hours=1)


def _interval_index(ctx: BatchContext, origin: str, length: dt.timedelta) -> int:
    return (tf.to_micros(ctx.interval_start) - tf.to_micros(origin)) // tf.duration_micros(length)


def _last_ack(batch: pd.DataFrame, data_type: str):
    last = batch.iloc[-1]
    if data_type == schemas.EVENTS:
        return last["event_id"]
    return (last["session_alias"], last["direction"], int(last["sequence"]))


class AckLastProcessor:
    """Stand-in processor: acknowledges the last record of every batch."""

    def __init__(self, name: str, version: str):
        self.info = ProcessorInfo(name, version)

    def connect(self, job_name: str) -> ProcessorInfo:
        return self.info

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        return Reply(ack=_last_ack(batch, context.data_type))


class EvenAckProcessor(AckLastProcessor):
    """Stand-in processor: acknowledges the last record of even-numbered batches
    only; optionally asks for a handshake on batch 3 of every 7th interval."""

    def __init__(self, name: str, version: str, handshake_every: int | None = None,
                 origin: str = SPAN_START, length: dt.timedelta = SIX_HOURS):
        super().__init__(name, version)
        self.handshake_every = handshake_every
        self.origin, self.length = origin, length

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        if self.handshake_every and context.batch_no == 3:
            if _interval_index(context, self.origin, self.length) % self.handshake_every == 0:
                return Reply(handshake_required=True)
        if context.batch_no % 2 == 0:
            return Reply(ack=_last_ack(batch, context.data_type))
        return Reply()


class FailOnceProcessor(AckLastProcessor):
    """Stand-in processor: acknowledges every batch's last record, but fails on
    batch ``fail_batch`` during an interval's first attempt."""

    def __init__(self, name: str, version: str, fail_batch: int):
        super().__init__(name, version)
        self.fail_batch = fail_batch

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        if context.attempt == 1 and context.batch_no == self.fail_batch:
            raise RuntimeError(f"delivery of batch {context.batch_no} failed")
        return super().process(batch, context)


class HandshakeOnceProcessor(AckLastProcessor):
    """Stand-in processor: acknowledges every batch's last record, except that in
    an interval's first attempt, for every ``every``-th interval at position
    ``at`` (by start), batch 1 asks for a handshake with the same identity."""

    def __init__(self, name: str, version: str, every: int, at: int, origin: str, length: dt.timedelta):
        super().__init__(name, version)
        self.every, self.at, self.origin, self.length = every, at, origin, length

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        if context.attempt == 1 and context.batch_no == 1:
            if _interval_index(context, self.origin, self.length) % self.every == self.at:
                return Reply(handshake_required=True)
        return super().process(batch, context)


class EchoProcessor:
    """Stand-in processor: reports 'echo-proc' version '3' and emits one row per
    record it receives, numbered by place in the batch."""

    info = ProcessorInfo("echo-proc", "3")

    def connect(self, job_name: str) -> ProcessorInfo:
        return self.info

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        rows = pd.DataFrame(
            {
                "data_type": context.data_type,
                "interval_start": context.interval_start,
                "batch_no": context.batch_no,
                "position": range(1, len(batch) + 1),
                "event_id": batch["event_id"].to_numpy(),
            }
        )
        return Reply(ack=batch["event_id"].iloc[-1], rows=rows)


def _keyed(records: DataFrame, key: tuple[str, str, str]) -> DataFrame:
    """The records of two weeks in their 6-hour intervals, for the first attempt of one processor."""
    placed = intervals.assign_intervals(records, SPAN_START, SPAN_END, SIX_HOURS)
    keyed = placed.select(*[F.lit(v).alias(k) for k, v in zip(KEY, key)], *placed.columns)
    return delivery.with_attempt(keyed, 1)


def deliver_event_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver two weeks of events in batches of 25 per 6-hour interval; the receipts."""
    events = tables.read_events(spark, folder)
    proc = EvenAckProcessor(*BENCH_KEY, handshake_every=7)
    receipts = delivery.deliver(_keyed(events, (*BENCH_KEY, schemas.EVENTS)), proc, JOB_NAME, 25, schemas.EVENT_ORDER,
                                events.columns, new_run_dir(spark, "deliver-events") + "/receipts")
    return receipts.select("interval_start", "attempt", "batch_no", "n_records", "ack_event_id", "handshake_required")


def deliver_message_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver two weeks of messages in batches of 300 per 6-hour interval; the receipts."""
    messages = tables.read_messages(spark, folder)
    proc = EvenAckProcessor(*BENCH_KEY)
    receipts = delivery.deliver(_keyed(messages, (*BENCH_KEY, schemas.MESSAGES)), proc, JOB_NAME, 300,
                                schemas.MESSAGE_ORDER, messages.columns,
                                new_run_dir(spark, "deliver-messages") + "/receipts")
    return receipts.select(
        "interval_start", "attempt", "batch_no", "n_records", "ack_session_alias", "ack_direction", "ack_sequence",
        "handshake_required",
    )


ECHO_ROWS = T.StructType(
    [
        T.StructField("processor_name", T.StringType()),
        T.StructField("processor_version", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("interval_start", T.TimestampType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("event_id", T.StringType()),
    ]
)


def echo_event_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Run the echo processor over two weeks of event batches; the rows it emits."""
    events = tables.placeable_events(tables.read_events(spark, folder))
    proc = EchoProcessor()
    key = (proc.info.name, proc.info.version, schemas.EVENTS)
    batches = batching.number_batches(_keyed(events, key), 25, INTERVAL, schemas.EVENT_ORDER)
    return delivery.apply_processor(batches, proc, JOB_NAME, schemas.EVENT_ORDER, events.columns, ECHO_ROWS)


def _stores(spark: SparkSession, label: str) -> tuple[LedgerStore, bf.ReceiptLog]:
    run = new_run_dir(spark, label)
    return LedgerStore(spark, f"{run}/ledger"), bf.ReceiptLog(spark, f"{run}/receipts")


def backfill_event_range(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill two weeks of events for one processor; the resulting ledger state."""
    store, log = _stores(spark, "backfill-events")
    state = bf.backfill(tables.read_events(spark, folder), store, log, AckLastProcessor(*BENCH_KEY), job_name=JOB_NAME,
                        data_type=schemas.EVENTS, start=SPAN_START, end=SPAN_END, length=SIX_HOURS,
                        batch_size=300, now=BACKFILL_NOW, lag=LAG, recheck_after=RECHECK)
    return state.select(*KEY, "interval_start", "interval_end", "processed", "last_event", "n_records", "n_sent")


def backfill_message_range(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill two weeks of messages for one processor; the resulting ledger state."""
    store, log = _stores(spark, "backfill-messages")
    state = bf.backfill(tables.read_messages(spark, folder), store, log, AckLastProcessor(*BENCH_KEY), job_name=JOB_NAME,
                        data_type=schemas.MESSAGES, start=SPAN_START, end=SPAN_END, length=SIX_HOURS,
                        batch_size=300, now=BACKFILL_NOW, lag=LAG, recheck_after=RECHECK)
    return state.select(
        *KEY, "interval_start", "interval_end", "processed", "last_messages", "n_records", "n_sent"
    )


def resume_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill events in batches of 10 with a processor that fails on batch 2 of each
    interval's first attempt, then call again; the events the second call delivers."""
    store, log = _stores(spark, "backfill-resume")
    events = tables.read_events(spark, folder)
    proc = FailOnceProcessor(*BENCH_KEY, fail_batch=2)
    keys = spark.createDataFrame([(*BENCH_KEY, schemas.EVENTS)], KEY)
    settings = dict(job_name=JOB_NAME, start=SPAN_START, end=SPAN_END, length=SIX_HOURS, batch_size=10,
                    now=BACKFILL_NOW, lag=LAG, recheck_after=RECHECK)
    bf.run_pass(events, schemas.EVENTS, keys, store, log, proc, **settings)
    second = bf.run_pass(events, schemas.EVENTS, keys, store, log, proc, **settings)
    return second.delivered.select("interval_start", "event_id", "ts", "batch_no")


def backfill_until_done(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat event backfill passes (batches of 25) until nothing is due; per interval
    the passes that attempted it, its records, and the records sent over all passes."""
    store, log = _stores(spark, "backfill-repeat")
    events = tables.read_events(spark, folder)
    proc = HandshakeOnceProcessor(*BENCH_KEY, every=5, at=3, origin=SPAN_START, length=SIX_HOURS)
    keys = spark.createDataFrame([(*BENCH_KEY, schemas.EVENTS)], KEY)
    attempted, before, idle = None, None, 0
    while True:
        result = bf.run_pass(events, schemas.EVENTS, keys, store, log, proc, job_name=JOB_NAME, start=SPAN_START,
                             end=SPAN_END, length=SIX_HOURS, batch_size=25, now=BACKFILL_NOW, lag=LAG,
                             recheck_after=RECHECK)
        if result.n_due == 0:
            break
        attempted = result.attempted if attempted is None else attempted.unionByName(result.attempted)
        before, idle = bf.progress_since(before, store, idle)
    passes = attempted.groupBy("interval_start").agg(F.count(F.lit(1)).alias("passes"))
    sent = log.read().groupBy("interval_start").agg(F.sum("n_records").alias("n_sent_total"))
    state = ledger.read_ledger(store.read(), SPAN_START, SPAN_END, (*BENCH_KEY, schemas.EVENTS))
    return state.join(passes, on="interval_start", how="left").join(sent, on="interval_start", how="left").select(
        "interval_start",
        F.coalesce("passes", F.lit(0)).cast("long").alias("passes"),
        "n_records",
        F.coalesce("n_sent_total", F.lit(0)).cast("long").alias("n_sent_total"),
        "processed",
    )


ALL_KEYS_START = "2025-02-03T00:00:00Z"
ALL_KEYS_END = "2025-03-03T00:00:00Z"
ALL_KEYS_NOW = "2025-03-05T00:00:00Z"
ALL_KEYS_RECHECK = dt.timedelta(days=3)
HOUR = dt.timedelta(hours=1)


class KeyEchoProcessor:
    """Stand-in processor for many keys: acknowledges every batch's last record
    and never asks for a handshake. The keys come from the ledger rows, so the
    identity it reports on connecting is not used to key the work."""

    def connect(self, job_name: str) -> ProcessorInfo:
        return ProcessorInfo(job_name, "")

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        return Reply(ack=_last_ack(batch, context.data_type))


def backfill_every_key(spark: SparkSession, folder: str) -> DataFrame:
    """One production pass over every key of the ledger (layered, never modified);
    the ledger's current state afterwards."""
    run = new_run_dir(spark, "backfill-all")
    store = LedgerStore(spark, f"{run}/ledger", (tables.table_path(folder, "interval_ledger"),))
    log = bf.ReceiptLog(spark, f"{run}/receipts", (tables.table_path(folder, "batch_receipts"),))
    keys = ledger.keys_of(store.read())
    sources = {schemas.EVENTS: tables.read_events(spark, folder), schemas.MESSAGES: tables.read_messages(spark, folder)}
    for data_type, records in sources.items():
        typed_keys = keys.where(F.col("data_type") == F.lit(data_type))
        bf.run_pass(records, data_type, typed_keys, store, log, KeyEchoProcessor(), job_name=JOB_NAME,
                    start=ALL_KEYS_START, end=ALL_KEYS_END, length=HOUR, batch_size=300, now=ALL_KEYS_NOW,
                    lag=LAG, recheck_after=ALL_KEYS_RECHECK, raise_on_change=False)
    return store.current().select(*schemas.LEDGER_COLUMNS)


def _ranked_sql(table: str, cols: str, order: str) -> str:
    from intervalflow.jobs import sql

    return f"""
WITH rec AS (SELECT DISTINCT {cols} FROM {table} WHERE ts IS NOT NULL),
grid AS ({sql.grid("2025-02-03 00:30:00", "2025-02-17 00:00:00", 6, 56)}),
ranked AS (
  SELECT g.interval_start, g.interval_end, r.*,
         CAST(epoch(g.interval_start - TIMESTAMPTZ '2025-02-03 00:30:00+00') / 21600 AS BIGINT) AS idx,
         row_number() OVER (PARTITION BY g.interval_start ORDER BY {order}) AS rk
  FROM rec r JOIN grid g ON r.ts >= g.interval_start AND r.ts < g.interval_end
)"""


_EVENTS_RANKED = _ranked_sql("test_events", "event_id, ts", "r.ts, r.event_id")
_MESSAGES_RANKED = _ranked_sql(
    "session_messages", "session_alias, direction, sequence, ts",
    "r.ts, r.session_alias, r.direction NULLS FIRST, r.sequence",
)

DELIVER_EVENT_BATCHES_SQL = _EVENTS_RANKED + """,
b AS (SELECT interval_start, idx, CAST((rk - 1) // 25 AS BIGINT) AS batch_no, count(*) AS n,
             arg_max(event_id, rk) AS last_id FROM ranked GROUP BY ALL)
SELECT interval_start, CAST(1 AS BIGINT) AS attempt, batch_no, n AS n_records,
       CASE WHEN idx % 7 = 0 AND batch_no = 3 THEN NULL WHEN batch_no % 2 = 0 THEN last_id END AS ack_event_id,
       (idx % 7 = 0 AND batch_no = 3) AS handshake_required
FROM b WHERE NOT (idx % 7 = 0 AND batch_no > 3)
"""

DELIVER_MESSAGE_BATCHES_SQL = _MESSAGES_RANKED + """,
b AS (SELECT interval_start, CAST((rk - 1) // 300 AS BIGINT) AS batch_no, count(*) AS n,
             arg_max(session_alias, rk) AS a, arg_max(direction, rk) AS d, arg_max(sequence, rk) AS s
      FROM ranked GROUP BY ALL)
SELECT interval_start, CAST(1 AS BIGINT) AS attempt, batch_no, n AS n_records,
       CASE WHEN batch_no % 2 = 0 THEN a END AS ack_session_alias,
       CASE WHEN batch_no % 2 = 0 THEN d END AS ack_direction,
       CASE WHEN batch_no % 2 = 0 THEN s END AS ack_sequence,
       false AS handshake_required
FROM b
"""

ECHO_EVENT_BATCHES_SQL = _EVENTS_RANKED + """
SELECT 'echo-proc' AS processor_name, '3' AS processor_version, 'EVENTS' AS data_type, interval_start,
       CAST((rk - 1) // 25 AS BIGINT) AS batch_no, CAST((rk - 1) % 25 + 1 AS BIGINT) AS position, event_id
FROM ranked
"""

_GRID_COUNTS = """
SELECT g.interval_start, g.interval_end, count(r.ts) AS n
FROM grid g LEFT JOIN rec r ON r.ts >= g.interval_start AND r.ts < g.interval_end
GROUP BY ALL
"""

BACKFILL_EVENT_RANGE_SQL = _EVENTS_RANKED + """,
c AS (""" + _GRID_COUNTS + """)
SELECT 'bench-proc' AS processor_name, '1' AS processor_version, 'EVENTS' AS data_type, interval_start,
       interval_end, true AS processed, NULL::STRUCT(ts TIMESTAMPTZ, event_id VARCHAR) AS last_event,
       n AS n_records, n AS n_sent
FROM c
"""

BACKFILL_MESSAGE_RANGE_SQL = _MESSAGES_RANKED + """,
c AS (""" + _GRID_COUNTS + """),
lastmsg AS (
  SELECT interval_start, (rk - 1) // 300 AS batch_no, arg_max(session_alias, rk) AS a, arg_max(direction, rk) AS d,
         arg_max(sequence, rk) AS s, arg_max(ts, rk) AS t
  FROM ranked GROUP BY ALL
),
per_alias AS (
  SELECT interval_start, a, arg_max(d, batch_no) AS d, arg_max(s, batch_no) AS s, arg_max(t, batch_no) AS t
  FROM lastmsg GROUP BY ALL
),
lists AS (
  SELECT interval_start,
         list(struct_pack(session_alias := a, message_id := a || ':' || d || ':' || CAST(s AS VARCHAR),
                          ts := date_trunc('second', t), direction := d, sequence := s) ORDER BY a) AS lm
  FROM per_alias GROUP BY ALL
)
SELECT 'bench-proc' AS processor_name, '1' AS processor_version, 'MESSAGES' AS data_type, c.interval_start,
       c.interval_end, true AS processed,
       coalesce(lists.lm, []::STRUCT(session_alias VARCHAR, message_id VARCHAR, ts TIMESTAMPTZ, direction VARCHAR,
                                      sequence BIGINT)[]) AS last_messages,
       n AS n_records, n AS n_sent
FROM c LEFT JOIN lists USING (interval_start)
"""

RESUME_AFTER_FAILURE_SQL = _EVENTS_RANKED + """,
c AS (SELECT interval_start, count(*) AS n FROM ranked GROUP BY ALL)
SELECT r.interval_start, r.event_id, r.ts, CAST((r.rk - 20 - 1) // 10 AS BIGINT) AS batch_no
FROM ranked r JOIN c USING (interval_start)
WHERE c.n > 20 AND r.rk > 20
"""

BACKFILL_UNTIL_DONE_SQL = _EVENTS_RANKED + """,
c AS (""" + _GRID_COUNTS + """),
x AS (
  SELECT interval_start, n,
         (CAST(epoch(interval_start - TIMESTAMPTZ '2025-02-03 00:30:00+00') / 21600 AS BIGINT) % 5 = 3 AND n > 25)
           AS retried
  FROM c
)
SELECT interval_start, CAST(CASE WHEN retried THEN 2 ELSE 1 END AS BIGINT) AS passes, n AS n_records,
       CAST(n + CASE WHEN retried THEN least(25, n - 25) ELSE 0 END AS BIGINT) AS n_sent_total, true AS processed
FROM x
"""


def run_first_valid_config(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored configurations and run the lowest-numbered valid one
    (bounded backfill or open-ended job) with a stand-in processor named after it."""
    from intervalflow.plans import config

    settings = config.load_settings(config.validate_job_settings(tables.read_job_settings(spark, folder)))
    store, log = _stores(spark, "configured")
    processor = AckLastProcessor(settings.job_name, "1")
    return bf.run_configured(settings, tables.read_events(spark, folder), tables.read_messages(spark, folder), store, log, processor)
