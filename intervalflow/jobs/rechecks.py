"""A nightly job that extends its range by a day and looks after older intervals.

The processor is a stand-in with fixed behaviour, as in :mod:`intervalflow.jobs.feeding`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.jobs import feeding, sql
from intervalflow.operators.digests import DigestStore
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.plans.recheck import recheck_pass
from intervalflow.session import new_run_dir
from intervalflow.sources import tables

PROCESSOR = ("recheck-proc", "1")
START = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)
NIGHTS = 14


def resend_changed_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Run an events job on 14 nights; late events make it send their interval again, others stay.

    Per night and interval sent: the events sent, and those that were never sent before.
    """
    run = new_run_dir(spark, "rechecks")
    store, log, digests = LedgerStore(spark, f"{run}/ledger"), bf.ReceiptLog(spark, f"{run}/receipts"), DigestStore(spark, f"{run}/digests")
    keys = spark.createDataFrame([(*PROCESSOR, schemas.EVENTS)], schemas.KEY)
    events = tables.read_events(spark, folder)
    for night in range(1, NIGHTS + 1):
        end = START + dt.timedelta(days=night)
        now = end + dt.timedelta(hours=1)
        result = recheck_pass(
            events.where(F.col("ingested_at") <= tf.ts_lit(now)), schemas.EVENTS, keys, store, log, digests, feeding.AckLastProcessor(*PROCESSOR),
            job_name=feeding.JOB_NAME, start=START, end=end, length=feeding.SIX_HOURS, batch_size=300, now=now, lag=feeding.LAG,
            recheck_after=feeding.RECHECK)
        sent = result.attempted.select("interval_start").join(result.delivered.select("interval_start", "event_id"), on="interval_start", how="left")
        sent.withColumn("run_at", tf.ts_lit(now)).write.mode("append").parquet(f"{run}/sent")
    sent = spark.read.schema("interval_start timestamp, event_id string, run_at timestamp").parquet(f"{run}/sent")
    first = sent.where("event_id IS NOT NULL").groupBy("interval_start", "event_id").agg(F.min("run_at").alias("run_at"))
    new = first.groupBy("run_at", "interval_start").agg(F.count(F.lit(1)).alias("new"))
    return sent.groupBy("run_at", "interval_start").agg(F.count("event_id").alias("n_delivered")).join(
        new, on=["run_at", "interval_start"], how="left").select(
        "run_at", "interval_start", "n_delivered", F.coalesce("new", F.lit(0)).cast("long").alias("n_new"))


RESEND_CHANGED_INTERVALS_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, ts, ingested_at FROM test_events WHERE ts IS NOT NULL),
grid AS ({sql.grid("2025-02-03 00:00:00", "2025-02-17 00:00:00", 6, 56)}),
runs AS (SELECT {sql.ts("2025-02-04 01:00:00")} + i * INTERVAL 24 HOUR AS run_at FROM range(0, 14) t(i)),
seen AS (
  SELECT run_at, interval_start, interval_end, count(event_id) FILTER (ingested_at <= run_at) AS n,
         count(event_id) FILTER (ingested_at <= run_at - INTERVAL 24 HOUR) AS before
  FROM runs JOIN grid ON interval_end < run_at LEFT JOIN ev ON ts >= interval_start AND ts < interval_end GROUP BY ALL
)
SELECT run_at, interval_start, n AS n_delivered, CASE WHEN interval_end > run_at - INTERVAL 25 HOUR THEN n ELSE n - before END AS n_new
FROM seen WHERE interval_end > run_at - INTERVAL 25 HOUR OR n > before
"""
