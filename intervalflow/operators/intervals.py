"""Interval tiling, assignment of records to intervals, and per-interval counts.

A job's time range is cut into contiguous half-open intervals of a fixed length
aligned to the range start. A bounded range keeps a short last interval; an
open-ended range only ever has full intervals that end at or before the
horizon (``now - lag``). A record belongs to the one interval with
``interval_start <= ts < interval_end``: a record exactly on a boundary belongs
to the interval that starts there.

Records are placed by arithmetic on their timestamp, never by joining against
the interval list, so assignment is a narrow projection that runs inside the
scan stage. The interval list itself has one row per interval and is only
joined after aggregation, when both sides are as small as the interval count.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow.functions import time as tf

# Width of the time buckets used to range-join records to stored intervals:
# hours when the interval side is broadcast, minutes when it must be shuffled.
DEFAULT_BUCKET = dt.timedelta(hours=1)
FALLBACK_BUCKET = dt.timedelta(minutes=1)

# Largest interval-side row count that is broadcast to every task. Interval
# rows are narrow (a key, two times, a bucket), so this stays far below the
# memory of one executor.
BROADCAST_INTERVAL_ROWS = 2_000_000


def check_range(start, end, length: dt.timedelta) -> None:
    """Reject a bounded range that is inverted or shorter than one interval."""
    if length <= dt.timedelta(0):
        raise ValueError(f"interval length must be positive, got {length}")
    if end is not None:
        span = tf.as_utc(end) - tf.as_utc(start)
        if span < dt.timedelta(0):
            raise ValueError(f"range end {end} is before its start {start}")
        if span < length:
            raise ValueError(f"range [{start}, {end}) is shorter than one interval of {length}")


def interval_count(start, end, length: dt.timedelta) -> int:
    span = tf.to_micros(end) - tf.to_micros(start)
    return max(0, math.ceil(span / tf.duration_micros(length)))


def tile_range(spark: SparkSession, start, end, length: dt.timedelta) -> DataFrame:
    """Contiguous intervals covering ``[start, end)``, the last cut short at ``end``.

    Empty intervals are included: the result depends only on the arguments.
    """
    check_range(start, end, length)
    return _tiles(spark, tf.to_micros(start), interval_count(start, end, length), length, tf.to_micros(end))


def tile_open(spark: SparkSession, start, length: dt.timedelta, now, lag: dt.timedelta) -> DataFrame:
    """Full intervals from ``start`` that end at or before the horizon ``now - lag``."""
    if length <= dt.timedelta(0):
        raise ValueError(f"interval length must be positive, got {length}")
    horizon_us = tf.to_micros(now) - tf.duration_micros(lag)
    n = max(0, (horizon_us - tf.to_micros(start)) // tf.duration_micros(length))
    return _tiles(spark, tf.to_micros(start), n, length, None)


def _tiles(spark: SparkSession, start_us: int, n: int, length: dt.timedelta, end_us: int | None) -> DataFrame:
    length_us = tf.duration_micros(length)
    start_col = F.lit(start_us) + F.col("id") * F.lit(length_us)
    end_col = start_col + F.lit(length_us)
    if end_us is not None:
        end_col = F.least(end_col, F.lit(end_us))
    return spark.range(n).select(
        tf.from_micros(start_col).alias("interval_start"),
        tf.from_micros(end_col).alias("interval_end"),
    )


def scan_range(records: DataFrame, start, end, ids: list[str], ts_col: str = "ts") -> DataFrame:
    """Records with ``start <= ts < end``, full payloads, each record once.

    The range test comes before the de-duplication so it is pushed to the
    scan; adjacent ranges partition the records.
    """
    in_range = records.where((F.col(ts_col) >= tf.ts_lit(start)) & (F.col(ts_col) < tf.ts_lit(end)))
    return in_range.dropDuplicates(ids)


def assign_intervals(records: DataFrame, start, end, length: dt.timedelta, ts_col: str = "ts") -> DataFrame:
    """Label each record in ``[start, end)`` with its interval's start and end.

    Records outside the range (and records without a time) are dropped; the
    range filter is a plain comparison on ``ts`` so it reaches the Parquet scan.
    """
    start_lit, end_lit = tf.ts_lit(start), tf.ts_lit(end)
    interval_start = tf.aligned_start(ts_col, start, length)
    interval_end = F.least(tf.add_micros(interval_start, tf.duration_micros(length)), end_lit)
    return (
        records.where((F.col(ts_col) >= start_lit) & (F.col(ts_col) < end_lit))
        .withColumn("interval_start", interval_start)
        .withColumn("interval_end", interval_end)
    )


def assign_open_intervals(records: DataFrame, start, length: dt.timedelta, ts_col: str = "ts") -> DataFrame:
    """Label each record at or after ``start`` with its full interval."""
    interval_start = tf.aligned_start(ts_col, start, length)
    return (
        records.where(F.col(ts_col) >= tf.ts_lit(start))
        .withColumn("interval_start", interval_start)
        .withColumn("interval_end", tf.add_micros(interval_start, tf.duration_micros(length)))
    )


def clip_to_interval(records: DataFrame, intervals: DataFrame, ts_col: str = "ts",
                     bucket: dt.timedelta = DEFAULT_BUCKET) -> DataFrame:
    """Pair records with the intervals that hold them, ``start <= ts < end``.

    A record exactly at an interval's end is left to the next interval, so
    records on boundaries are placed exactly once.
    """
    return records_for_intervals(records, intervals, ts_col=ts_col, bucket=bucket)


def records_for_intervals(records: DataFrame, intervals: DataFrame, ts_col: str = "ts",
                          bucket: dt.timedelta = DEFAULT_BUCKET, on: list[str] | tuple = (),
                          max_broadcast_rows: int | None = None,
                          fallback_bucket: dt.timedelta = FALLBACK_BUCKET) -> DataFrame:
    """Range join: each record with every interval of ``intervals`` holding it.

    Intervals may have any length, overlap or leave gaps. Each interval is
    expanded into the fixed-width time buckets it touches and joined to the
    records on the bucket number, followed by the exact half-open range test;
    this keeps the join an equi-join (hash or sort-merge, chosen at run time by
    adaptive execution from measured sizes) instead of a nested loop. The
    interval side grows with the number of intervals, not with the records.
    Other columns of ``intervals`` are carried along; ``on`` names further
    columns both sides must agree on (such as the data type).

    A proven-small interval side is broadcast, so the records are not
    shuffled. A larger one is joined by shuffle on ``fallback_bucket``-wide
    buckets instead: finer buckets give the record side many more join keys
    (parallelism), and adaptive execution splits any bucket that is still hot.
    """
    limit = BROADCAST_INTERVAL_ROWS if max_broadcast_rows is None else max_broadcast_rows
    ivl = _bucketed(intervals, bucket)
    if _fits(ivl, limit):
        chosen, width = F.broadcast(ivl), bucket
    else:
        chosen, width = _bucketed(intervals, fallback_bucket), fallback_bucket
    width_us = tf.duration_micros(width)
    rec = records.withColumn("_bucket", F.floor(tf.micros(ts_col) / width_us).cast("long"))
    joined = rec.join(chosen, on=["_bucket", *on], how="inner").where(
        (F.col(ts_col) >= F.col("interval_start")) & (F.col(ts_col) < F.col("interval_end"))
    )
    return joined.drop("_bucket")


def _bucketed(intervals: DataFrame, bucket: dt.timedelta) -> DataFrame:
    """One row per interval and time bucket it touches."""
    bucket_us = tf.duration_micros(bucket)
    return intervals.withColumn(
        "_bucket",
        F.explode(
            F.sequence(
                F.floor(tf.micros("interval_start") / bucket_us).cast("long"),
                F.floor((tf.micros("interval_end") - 1) / bucket_us).cast("long"),
            )
        ),
    ).where(F.col("interval_end") > F.col("interval_start"))


def _fits(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def interval_summary(records: DataFrame, intervals: DataFrame, batch_size: int,
                     order: list[str], last_id: F.Column) -> DataFrame:
    """Per interval: record count, number of batches and the last record's id.

    ``records`` must already carry ``interval_start``. The aggregation is a
    partial (map-side) aggregate keyed by interval, so each task sends one row
    per interval it saw; the interval list is then left-joined so empty
    intervals appear with zero records. ``last_id`` is evaluated on the record
    that is greatest in ``order``.
    """
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    per_interval = records.groupBy("interval_start").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max_by(last_id, F.struct(*[F.col(c) for c in order])).alias("last_id"),
    )
    return (
        intervals.join(per_interval, on="interval_start", how="left")
        .select(
            "interval_start",
            "interval_end",
            F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
            F.ceil(F.coalesce(F.col("n_records"), F.lit(0)) / F.lit(batch_size)).cast("long").alias("n_batches"),
            F.col("last_id"),
        )
    )
