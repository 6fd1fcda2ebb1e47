"""Sizing statistics: records per interval, sessions per interval, arrival delay.

These guide the choice of interval length, lag and recheck age. Quantiles and
distinct counts use Spark's mergeable sketches (``percentile_approx``,
``approx_count_distinct``), which are partial aggregates: each task summarises
its own rows and only the summaries are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import intervals
from intervalflow.sources import tables

HOUR = dt.timedelta(hours=1)
SIX_HOURS = dt.timedelta(hours=6)
MONTH_START = "2025-02-03T00:00:00Z"
MONTH_END = "2025-03-03T00:00:00Z"
SPAN_START = "2025-02-03T00:30:00Z"
SPAN_END = "2025-02-17T00:00:00Z"

# Relative accuracy of the sketches: 1/10000 of the rank for quantiles,
# 1% relative standard deviation for distinct counts.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def interval_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per data type: distribution of records per hourly interval, empty ones as 0."""
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts")
    messages = tables.placeable_messages(tables.read_messages(spark, folder), *schemas.MESSAGE_ID, "ts")
    typed = events.select(F.lit(schemas.EVENTS).alias("data_type"), "ts").unionByName(
        messages.select(F.lit(schemas.MESSAGES).alias("data_type"), "ts")
    )
    placed = intervals.assign_intervals(typed, MONTH_START, MONTH_END, HOUR)
    counts = placed.groupBy("data_type", "interval_start").agg(F.count(F.lit(1)).alias("n"))
    grid = intervals.tile_range(spark, MONTH_START, MONTH_END, HOUR)
    every = grid.select(
        F.explode(F.array(*[F.lit(t) for t in schemas.DATA_TYPES])).alias("data_type"), "interval_start"
    )
    full = every.join(counts, on=["data_type", "interval_start"], how="left").select(
        "data_type", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = full.groupBy("data_type").agg(
        F.count(F.lit(1)).alias("n_intervals"), q.alias("_q"), F.max("n").alias("max")
    )
    return out.select(
        "data_type",
        "n_intervals",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max").cast("long"),
    )


def approx_distinct_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Per 6-hour interval: exact message count and estimated distinct sessions."""
    messages = tables.placeable_messages(tables.read_messages(spark, folder), *schemas.MESSAGE_ID, "ts")
    placed = intervals.assign_intervals(messages, SPAN_START, SPAN_END, SIX_HOURS)
    per = placed.groupBy("interval_start").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("session_alias", DISTINCT_RSD).alias("approx_aliases"),
    )
    grid = intervals.tile_range(spark, SPAN_START, SPAN_END, SIX_HOURS).select("interval_start")
    return grid.join(per, on="interval_start", how="left").select(
        "interval_start",
        F.coalesce("n_messages", F.lit(0)).cast("long").alias("n_messages"),
        F.coalesce("approx_aliases", F.lit(0)).cast("double").alias("approx_aliases"),
    )


def ingestion_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: message count, largest and approximate median and 99th arrival delay."""
    messages = tables.placeable_messages(tables.read_messages(spark, folder), *schemas.MESSAGE_ID, "ts", "ingested_at")
    delays = messages.select(
        tf.utc_date("ts").alias("day"), tf.seconds_between("ingested_at", "ts").alias("delay")
    )
    q = F.percentile_approx("delay", [0.5, 0.99], QUANTILE_ACCURACY)
    out = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"), F.max("delay").alias("max_delay_seconds"), q.alias("_q")
    )
    return out.select(
        "day",
        "n_messages",
        "max_delay_seconds",
        F.col("_q")[0].alias("p50_delay_seconds"),
        F.col("_q")[1].alias("p99_delay_seconds"),
    )
