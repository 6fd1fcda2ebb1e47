"""Jobs that deliver parts of a range again: for a newer processor version, after
a failure, or because records arrived late.

The processors are stand-ins with fixed behaviour, as in :mod:`intervalflow.jobs.feeding`.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.jobs import feeding, sql
from intervalflow.operators import ledger
from intervalflow.operators.delivery import BatchContext, ProcessorInfo, Reply
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir
from intervalflow.sources import tables
from intervalflow.streaming.follow import Follower

KEY = schemas.KEY
MONTH_START = "2025-02-03T00:00:00Z"
MONTH_END = "2025-03-03T00:00:00Z"
NEW_VERSION = ("risk-rules-00", "2.0.0")
UPGRADE_AT = "2025-02-10T10:00:00Z"
FAILS_AFTER = dt.timedelta(hours=3)
SETTINGS = dict(job_name=feeding.JOB_NAME, start=feeding.SPAN_START, end=feeding.SPAN_END, length=feeding.SIX_HOURS,
                lag=feeding.LAG)


def _timed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events with their time in microseconds too, which a processor can compare in any session time zone."""
    return tables.read_events(spark, folder).withColumn("ts_micros", F.unix_micros("ts"))


def _stores(spark: SparkSession, label: str, base: tuple[str, ...] = ()) -> tuple[LedgerStore, bf.ReceiptLog]:
    run = new_run_dir(spark, label)
    return LedgerStore(spark, f"{run}/ledger", base), bf.ReceiptLog(spark, f"{run}/receipts")


def _keys(spark: SparkSession, name: str, version: str) -> DataFrame:
    return spark.createDataFrame([(name, version, schemas.EVENTS)], KEY)


def replay_for_new_version(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a month for a processor's new version on top of the stored ledger; the events sent.

    Finished intervals of that version send nothing, open ones go on after their
    checkpoint. Other versions' progress neither counts nor changes.
    """
    store, log = _stores(spark, "new-version", (tables.table_path(folder, "interval_ledger"),))
    processor = feeding.AckLastProcessor(*NEW_VERSION)
    result = bf.run_pass(tables.read_events(spark, folder), schemas.EVENTS, _keys(spark, *NEW_VERSION), store, log, processor,
                         **SETTINGS | dict(start=MONTH_START, end=MONTH_END), batch_size=300, now=feeding.BACKFILL_NOW,
                         recheck_after=None)
    return result.delivered.select("interval_start", "interval_end", "event_id", "ts")


REPLAY_FOR_NEW_VERSION_SQL = f"""
WITH mine AS (
  SELECT * FROM ({sql.CURRENT_LEDGER})
  WHERE processor_name = 'risk-rules-00' AND processor_version = '2.0.0' AND data_type = 'EVENTS'
    AND interval_start >= {sql.ts("2025-02-03 00:00:00")} AND interval_start < {sql.ts("2025-03-03 00:00:00")}
),
o AS (SELECT coalesce(max_by(interval_end, interval_start), {sql.ts("2025-02-03 00:00:00")}) AS f FROM mine),
due AS (
  SELECT interval_start, interval_end, last_event.ts AS t, last_event.event_id AS e FROM mine WHERE NOT processed
  UNION ALL
  SELECT f + i * INTERVAL 6 HOUR, least(f + (i + 1) * INTERVAL 6 HOUR, {sql.ts("2025-03-03 00:00:00")}), NULL, NULL
  FROM o, range(0, 113) r(i) WHERE f + i * INTERVAL 6 HOUR < {sql.ts("2025-03-03 00:00:00")}
),
ev AS (SELECT DISTINCT event_id, ts FROM test_events WHERE ts IS NOT NULL)
SELECT interval_start, interval_end, event_id, ts
FROM due JOIN ev ON ts >= interval_start AND ts < interval_end
WHERE t IS NULL OR ts > t OR (ts = t AND event_id > e)
"""


class UpgradedProcessor(feeding.AckLastProcessor):
    """Stand-in processor that is upgraded while it runs: it asks for a handshake at any
    batch with an event from ``moment`` on and then reports ``next_version``."""

    def __init__(self, name: str, version: str, next_version: str, moment: str):
        super().__init__(name, version)
        self.next_info = ProcessorInfo(name, next_version)
        self.moment_micros = tf.to_micros(moment)

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        if batch["ts_micros"].max() >= self.moment_micros:
            self.info = self.next_info
            return Reply(handshake_required=True)
        return super().process(batch, context)


def restart_after_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill with a processor that is upgraded midway, then again under its new version.

    The first pass ends with an error once its progress is saved. Per interval: its
    events, those that the old version accepted and its checkpoint, and those sent to the new one.
    """
    store, log = _stores(spark, "upgrade")
    events = _timed_events(spark, folder)
    name, old = feeding.BENCH_KEY
    settings = SETTINGS | dict(data_type=schemas.EVENTS, batch_size=25, now=feeding.BACKFILL_NOW, recheck_after=None)
    processor = UpgradedProcessor(name, old, "2", UPGRADE_AT)
    try:
        bf.backfill(events, store, log, processor, **settings)
    except bf.ProcessorChanged:
        processor = feeding.AckLastProcessor(name, "2")
    state = bf.backfill(events, store, log, processor, **settings)
    before = ledger.read_ledger(store.read(), key=(name, old, schemas.EVENTS)).select(
        "interval_start", F.when(~F.col("processed"), F.col("last_event.event_id")).alias("old_checkpoint")
    )
    accepted = log.read().where(~F.col("handshake_required") & F.col("error").isNull())
    sent = accepted.groupBy("interval_start").agg(
        F.sum(F.when(F.col("processor_version") == old, F.col("n_records"))).alias("n_old"),
        F.sum(F.when(F.col("processor_version") != old, F.col("n_records"))).alias("n_new"),
    )
    joined = state.select("interval_start", "n_records").join(before, on="interval_start", how="left").join(
        sent, on="interval_start", how="left"
    )
    return joined.select("interval_start", "n_records", F.coalesce("n_old", F.lit(0)).cast("long").alias("n_old"),
                         "old_checkpoint", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"))


RESTART_AFTER_UPGRADE_SQL = feeding._EVENTS_RANKED + f""",
b AS (SELECT *, (rk - 1) // 25 AS batch_no FROM ranked),
s AS (SELECT interval_start, min(batch_no) FILTER (ts >= {sql.ts("2025-02-10 10:00:00")}) AS stop FROM b GROUP BY ALL)
SELECT g.interval_start, count(b.ts) AS n_records, count(b.ts) FILTER (s.stop IS NULL OR b.batch_no < s.stop) AS n_old,
       max_by(b.event_id, b.rk) FILTER (b.batch_no < s.stop) AS old_checkpoint, count(b.ts) AS n_new
FROM grid g LEFT JOIN b USING (interval_start) LEFT JOIN s USING (interval_start)
GROUP BY g.interval_start
"""


class FailsLateProcessor(feeding.EvenAckProcessor):
    """Stand-in processor that acknowledges even-numbered batches; in an interval's first
    attempt it fails on batches with an event at least ``after`` past the interval's start."""

    def __init__(self, name: str, version: str, after: dt.timedelta):
        super().__init__(name, version)
        self.after_micros = tf.duration_micros(after)

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply:
        late = batch["ts_micros"].max() >= tf.to_micros(context.interval_start) + self.after_micros
        if context.attempt == 1 and late:
            raise ConnectionError("the processor went away")
        return super().process(batch, context)


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver a range in two passes, the first of which fails midway and misses late events.

    Per interval: events sent, distinct events, and events sent more than once. They are
    told apart by id, since a resumed interval numbers its batches anew.
    """
    store, log = _stores(spark, "repeated")
    settings = SETTINGS | dict(batch_size=25, now=feeding.BACKFILL_NOW, recheck_after=None)
    processor = FailsLateProcessor(*feeding.BENCH_KEY, FAILS_AFTER)
    passes = [
        bf.run_pass(_timed_events(spark, folder), schemas.EVENTS, _keys(spark, *feeding.BENCH_KEY), store, log, processor,
                    arrival_lag=arrival_lag, **settings).delivered.select("interval_start", "event_id")
        for arrival_lag in (feeding.LAG, None)
    ]
    per_event = passes[0].unionAll(passes[1]).groupBy("interval_start", "event_id").agg(F.count(F.lit(1)).alias("n"))
    per_interval = per_event.groupBy("interval_start").agg(
        F.sum("n").alias("sent"), F.count(F.lit(1)).alias("distinct"), F.count_if(F.col("n") > 1).alias("repeated")
    )
    state = ledger.read_ledger(store.read(), key=(*feeding.BENCH_KEY, schemas.EVENTS)).select("interval_start")
    return state.join(per_interval, on="interval_start", how="left").select(
        "interval_start",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(f"n_{name}")
          for c, name in (("sent", "deliveries"), ("distinct", "distinct"), ("repeated", "repeated"))],
    )


REPEATED_DELIVERIES_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, ts, ingested_at FROM test_events WHERE ts IS NOT NULL),
grid AS ({sql.grid("2025-02-03 00:30:00", "2025-02-17 00:00:00", 6, 56)}),
placed AS (SELECT * FROM ev JOIN grid ON ts >= interval_start AND ts < interval_end),
early AS (
  SELECT *, (row_number() OVER (PARTITION BY interval_start ORDER BY ts, event_id) - 1) // 25 AS batch_no
  FROM placed WHERE ingested_at <= interval_end + INTERVAL 1 HOUR
),
s AS (SELECT interval_start, min(batch_no) FILTER (ts >= interval_start + INTERVAL 3 HOUR) AS stop FROM early GROUP BY ALL),
acked AS (
  SELECT interval_start, max(struct_pack(ts := ts, event_id := event_id)) AS a
  FROM early JOIN s USING (interval_start)
  WHERE batch_no < stop AND batch_no <= (stop - 1) // 2 * 2 GROUP BY ALL
),
sent AS (
  SELECT interval_start, event_id FROM early JOIN s USING (interval_start) WHERE stop IS NULL OR batch_no <= stop
  UNION ALL
  SELECT interval_start, event_id FROM placed JOIN s USING (interval_start) LEFT JOIN acked USING (interval_start)
  WHERE stop IS NOT NULL AND (a IS NULL OR ts > a.ts OR (ts = a.ts AND event_id > a.event_id))
),
per_event AS (SELECT interval_start, event_id, count(*) AS n FROM sent GROUP BY ALL)
SELECT g.interval_start, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_deliveries, count(n) AS n_distinct,
       count(n) FILTER (n > 1) AS n_repeated
FROM grid g LEFT JOIN per_event USING (interval_start) GROUP BY g.interval_start
"""

INDEXER = ("msg-index-00", "1.1.0")
CATCH_UP_CLOCK = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)


def continue_with_new_length(spark: SparkSession, folder: str) -> DataFrame:
    """Restart an open-ended messages job from its stored ledger with intervals of 5 hours.

    Intervals left open are delivered within their stored bounds, then full new ones follow
    the last stored one up to the lagged clock. Returns each delivered interval.
    """
    root = new_run_dir(spark, "continued")
    follower = Follower(spark, f"{root}/job", feeding.AckLastProcessor(*INDEXER), job_name=feeding.JOB_NAME,
                        data_type=schemas.MESSAGES, start=MONTH_START, length=dt.timedelta(hours=5), lag=feeding.LAG,
                        batch_size=300, clock=lambda: CATCH_UP_CLOCK,
                        stored_ledgers=(tables.table_path(folder, "interval_ledger"),))
    stream = tables.stream_table(spark, folder, "session_messages")
    follower.start_stream(stream, f"{root}/checkpoint", availableNow=True).awaitTermination()
    stored = ledger.read_ledger(tables.read_ledger_table(spark, folder), key=follower.key)
    known = stored.select("interval_start", F.lit(False).alias("is_new"))
    finished = follower.store.appended().where("processed")
    return finished.join(known, on="interval_start", how="left").select(
        "interval_start", "interval_end", F.coalesce("is_new", F.lit(True)).alias("is_new"), F.col("n_records").alias("n_delivered")
    )


CONTINUE_WITH_NEW_LENGTH_SQL = f"""
WITH mine AS (
  SELECT * FROM ({sql.CURRENT_LEDGER})
  WHERE processor_name = 'msg-index-00' AND processor_version = '1.1.0' AND data_type = 'MESSAGES'
    AND interval_start >= {sql.ts("2025-02-03 00:00:00")} AND interval_start < {sql.ts("2025-03-04 23:00:00")}
),
o AS (SELECT coalesce(max_by(interval_end, interval_start), {sql.ts("2025-02-03 00:00:00")}) AS f FROM mine),
due AS (
  SELECT interval_start, interval_end, false AS is_new FROM mine WHERE NOT processed
  UNION ALL
  SELECT f + i * INTERVAL 5 HOUR, f + (i + 1) * INTERVAL 5 HOUR, true
  FROM o, range(0, 200) r(i) WHERE f + (i + 1) * INTERVAL 5 HOUR <= {sql.ts("2025-03-04 23:00:00")}
),
m AS (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages
      WHERE ts IS NOT NULL AND ingested_at <= {sql.ts("2025-03-05 00:00:00")})
SELECT interval_start, interval_end, is_new, count(m.ts) AS n_delivered
FROM due LEFT JOIN m ON ts >= interval_start AND ts < interval_end GROUP BY ALL
"""

REPORT_KEY = ("report-proc", "1")
REPORT_CLOCKS = ("2025-02-17T01:00:00Z", "2025-02-21T01:00:00Z")


def report_with_rechecks(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a report of events per interval and type right when a recheck sends intervals again.

    Each pass writes the report anew: the intervals it delivered replace their earlier
    rows. Returns the report after the recheck beside the earlier number of events.
    """
    store, log = _stores(spark, "report")
    root = new_run_dir(spark, "report-table")
    events = tables.read_events(spark, folder)
    reports: list[DataFrame] = []
    for clock in REPORT_CLOCKS:
        arrived = events.where(F.col("ingested_at") <= tf.ts_lit(clock))
        result = bf.run_pass(arrived, schemas.EVENTS, _keys(spark, *REPORT_KEY), store, log,
                             feeding.AckLastProcessor(*REPORT_KEY), **SETTINGS, batch_size=300, now=clock,
                             recheck_after=feeding.RECHECK)
        report = result.delivered.groupBy("interval_start", "event_type").agg(
            F.count(F.lit(1)).alias("n_events"), F.count_if(~F.col("successful")).alias("n_failed")
        )
        if reports:
            kept = reports[-1].join(result.attempted.select("interval_start"), on="interval_start", how="left_anti")
            report = report.unionByName(kept)
        path = f"{root}/version-{len(reports) + 1}"
        report.write.parquet(path)
        reports.append(spark.read.schema(report.schema).parquet(path))
    first = reports[0].select("interval_start", "event_type", F.col("n_events").alias("n_first"))
    return reports[1].join(first, on=["interval_start", "event_type"], how="left").select(
        "interval_start", "event_type", "n_events", "n_failed", F.coalesce("n_first", F.lit(0)).cast("long").alias("n_first")
    )


REPORT_WITH_RECHECKS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, ts, ingested_at, event_type, successful FROM test_events WHERE ts IS NOT NULL),
grid AS ({sql.grid("2025-02-03 00:30:00", "2025-02-17 00:00:00", 6, 56)})
SELECT interval_start, event_type, count(*) AS n_events, count(*) FILTER (NOT successful) AS n_failed,
       count(*) FILTER (ingested_at <= {sql.ts("2025-02-17 01:00:00")}) AS n_first
FROM ev JOIN grid ON ts >= interval_start AND ts < interval_end
WHERE ingested_at <= {sql.ts("2025-02-21 01:00:00")}
GROUP BY ALL
"""
