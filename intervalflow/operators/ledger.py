"""The interval ledger: append-only progress per processor key and interval.

Every change to an interval is a new row with the next ``revision``; the row
with the highest revision of ``(key, interval_start)`` is the interval's
current state, and repeated appends of the same row count once. Nothing here
rewrites earlier rows; operators return the rows to append.

The ledger grows with the number of processors and intervals, not with the
record volume, so its operators are small next to the record jobs. They still
run as partial aggregates keyed by interval, so each task ships one row per
interval it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators.intervals import check_range, interval_count, records_for_intervals

KEY = schemas.KEY
INTERVAL = [*KEY, "interval_start"]
_STATE = [c for c in schemas.LEDGER_COLUMNS if c not in INTERVAL]


def current_state(ledger: DataFrame) -> DataFrame:
    """One row per (key, interval_start): its highest revision, all columns unchanged."""
    latest = ledger.groupBy(*INTERVAL).agg(
        F.max_by(F.struct(*[F.col(c) for c in _STATE]), F.col("revision")).alias("_s")
    )
    return latest.select(*INTERVAL, *[F.col(f"_s.{c}").alias(c) for c in _STATE])


def read_ledger(ledger: DataFrame, start=None, end=None, key: tuple[str, str, str] | None = None) -> DataFrame:
    """Current state of the intervals that start in ``[start, end)``, optionally of one key.

    The range and key filters are on grouping columns, so Catalyst applies
    them below the aggregate and they reach the scan.
    """
    rows = ledger
    if start is not None:
        rows = rows.where(F.col("interval_start") >= tf.ts_lit(start))
    if end is not None:
        rows = rows.where(F.col("interval_start") < tf.ts_lit(end))
    if key is not None:
        rows = rows.where(_key_is(key))
    return current_state(rows)


def _key_is(key: tuple[str, str, str]) -> Column:
    name, version, data_type = key
    return (
        (F.col("processor_name") == F.lit(name))
        & (F.col("processor_version") == F.lit(version))
        & (F.col("data_type") == F.lit(data_type))
    )


def empty_sessions() -> Column:
    return F.array().cast(T.ArrayType(schemas.SESSION_CHECKPOINT))


def no_event() -> Column:
    return F.lit(None).cast(schemas.LAST_EVENT)


def new_rows(candidates: DataFrame, now) -> DataFrame:
    """Ledger rows for newly registered intervals: open, no checkpoint, zero counts."""
    return candidates.select(
        *INTERVAL,
        "interval_end",
        tf.ts_lit(now).alias("updated_at"),
        F.lit(False).alias("processed"),
        no_event().alias("last_event"),
        empty_sessions().alias("last_messages"),
        F.lit(0).cast("long").alias("n_sent"),
        F.lit(0).cast("long").alias("n_records"),
        F.lit(1).cast("long").alias("revision"),
    )


def register_intervals(ledger: DataFrame, candidates: DataFrame, now) -> DataFrame:
    """Rows to append for candidate intervals whose (key, interval_start) has no row at all.

    Existing rows are never changed, even where the candidate's end differs.
    Appending the result and calling again yields nothing.
    """
    absent = candidates.join(ledger.select(*INTERVAL).distinct(), on=INTERVAL, how="left_anti")
    return new_rows(absent, now)


def tile_keys(keys: DataFrame, start, end, length: dt.timedelta) -> DataFrame:
    """For each key row, the intervals tiling ``[start, end)``; the last cut short.

    Generated per key with ``sequence`` + ``explode``, not by a join.
    """
    check_range(start, end, length)
    n = interval_count(start, end, length)
    length_us = tf.duration_micros(length)
    start_us, end_us = tf.to_micros(start), tf.to_micros(end)
    i = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    return keys.select(*KEY, i.alias("_i")).select(
        *KEY,
        tf.from_micros(F.lit(start_us) + F.col("_i") * length_us).alias("interval_start"),
        tf.from_micros(F.least(F.lit(start_us) + (F.col("_i") + 1) * length_us, F.lit(end_us))).alias("interval_end"),
    )


def due_intervals(current: DataFrame, now, recheck_after: dt.timedelta, bounded: bool = True) -> DataFrame:
    """Intervals to (re)process: open ones, and in bounded mode finished ones
    last updated strictly before ``now - recheck_after``. Adds ``reason``."""
    cutoff = tf.ts_lit(tf.as_utc(now) - recheck_after)
    stale = F.col("processed") & (F.col("updated_at") < cutoff) if bounded else F.lit(False)
    reason = F.when(~F.col("processed"), F.lit("open")).when(stale, F.lit("stale"))
    return current.withColumn("reason", reason).where(F.col("reason").isNotNull())


def next_due(due: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` earliest due intervals of each key; open and stale rank equally."""
    if n == 1:
        first = due.groupBy(*KEY).agg(
            F.min_by(F.struct("interval_start", "interval_end"), F.col("interval_start")).alias("_f")
        )
        return first.select(*KEY, "_f.interval_start", "_f.interval_end")
    w = Window.partitionBy(*KEY).orderBy("interval_start")
    return due.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def due_up_to(due: DataFrame, volumes: DataFrame, max_records: int) -> DataFrame:
    """Per key, the earliest due intervals that together hold at most ``max_records`` records.

    The first one is taken however large it is; none is skipped or split. ``volumes`` has
    ``n`` records per interval; intervals without a row there count as empty.
    """
    in_order = Window.partitionBy(*KEY).orderBy("interval_start")
    ranked = due.join(volumes, on=INTERVAL, how="left").withColumns(
        {"_total": F.sum(F.coalesce("n", F.lit(0))).over(in_order), "_place": F.row_number().over(in_order)}
    )
    return ranked.where((F.col("_total") <= max_records) | (F.col("_place") == 1)).drop("n", "_total", "_place")


def with_completion_times(due: DataFrame, ticks: DataFrame, lag: dt.timedelta) -> DataFrame:
    """Due intervals with ``cutoff``: the first ``tick`` at least ``lag`` after their end.

    Those without such a tick are left out. An as-of join over ledger rows and clock ticks only.
    """
    settled = tf.add_micros("interval_end", tf.duration_micros(lag))
    rows = due.select(settled.alias("_at"), F.struct(*due.columns).alias("_due"), F.lit(None).cast("timestamp").alias("cutoff"))
    rows = rows.unionByName(ticks.select(F.col("tick").alias("_at"), F.col("tick").alias("cutoff")), allowMissingColumns=True)
    # From the latest time backwards, the last tick seen is the next one.
    from_here = Window.partitionBy(F.lit(0)).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("cutoff", F.min("cutoff").over(from_here))
    return rows.where(F.col("_due").isNotNull() & F.col("cutoff").isNotNull()).select("_due.*", "cutoff")


def ledger_frontier(current: DataFrame) -> DataFrame:
    """Per key: interval count, greatest start, that interval's end, processed count."""
    return current.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.max("interval_start").alias("last_start"),
        F.max_by("interval_end", "interval_start").alias("last_end"),
        F.count_if(F.col("processed")).alias("n_processed"),
    )


def reopen_stale(current: DataFrame, now, recheck_after: dt.timedelta) -> DataFrame:
    """New revisions that mark finished intervals older than the recheck age as open.

    Checkpoints and counts are copied, so the whole interval is sent again.
    """
    cutoff = tf.ts_lit(tf.as_utc(now) - recheck_after)
    stale = current.where(F.col("processed") & (F.col("updated_at") < cutoff))
    return stale.withColumns(
        {
            "processed": F.lit(False),
            "updated_at": tf.ts_lit(now),
            "revision": F.col("revision") + 1,
        }
    ).select(*schemas.LEDGER_COLUMNS)


def extend_intervals(ledger: DataFrame, keys: DataFrame, start, end, length: dt.timedelta,
                     now, lag: dt.timedelta) -> DataFrame:
    """New intervals continuing each key from the end of its last stored interval.

    The last interval of a key is the one with the greatest start in
    ``[start, end)``, processed or not; a key without one starts at ``start``.
    New intervals follow in steps of ``length`` (a new length applies from
    there on), the last is cut short at ``end``, and none ends after the
    horizon ``now - lag``. Without an ``end`` there are only full intervals.
    Earlier gaps are not filled.
    """
    if length <= dt.timedelta(0):
        raise ValueError(f"interval length must be positive, got {length}")
    start_us = tf.to_micros(start)
    horizon_us = tf.to_micros(now) - tf.duration_micros(lag)
    length_us = tf.duration_micros(length)
    # A full interval that ends by the horizon is never cut at this end.
    end_us = tf.to_micros(end) if end is not None else max(start_us, horizon_us) + length_us
    in_range = ledger.where(
        (tf.micros("interval_start") >= F.lit(start_us)) & (tf.micros("interval_start") < F.lit(end_us))
    )
    last = in_range.groupBy(*KEY).agg(
        F.max_by("interval_end", F.struct("interval_start", "revision")).alias("_last_end")
    )
    origins = keys.select(*KEY).distinct().join(last, on=KEY, how="left").select(
        *KEY, F.coalesce(tf.micros("_last_end"), F.lit(start_us)).alias("_from")
    )
    # Number of new intervals per key: up to the range end, none past the horizon.
    upto = F.lit(min(end_us, horizon_us))
    n_new = F.when(
        F.lit(end_us) <= F.lit(horizon_us),
        F.ceil((F.lit(end_us) - F.col("_from")) / F.lit(length_us)),
    ).otherwise(F.floor((upto - F.col("_from")) / F.lit(length_us)))
    steps = origins.where((F.col("_from") < F.lit(end_us)) & (n_new > 0)).select(
        *KEY, "_from", F.explode(F.sequence(F.lit(0).cast("long"), (n_new - 1).cast("long"))).alias("_i")
    )
    s = F.col("_from") + F.col("_i") * F.lit(length_us)
    return steps.select(
        *KEY,
        tf.from_micros(s).alias("interval_start"),
        tf.from_micros(F.least(s + F.lit(length_us), F.lit(end_us))).alias("interval_end"),
    )


def ledger_gaps(current: DataFrame) -> DataFrame:
    """Holes between consecutive stored intervals of each key."""
    w = Window.partitionBy(*KEY).orderBy("interval_start")
    prev = current.select(*KEY, "interval_start", F.lag("interval_end").over(w).alias("_prev_end"))
    return prev.where(F.col("interval_start") > F.col("_prev_end")).select(
        *KEY, F.col("_prev_end").alias("gap_start"), F.col("interval_start").alias("gap_end")
    )


def ledger_overlaps(current: DataFrame, bucket: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Pairs of intervals a, b of one key with ``a.start < b.start < a.end``.

    Each interval a is expanded into the time buckets it spans and b is looked
    up by the bucket of its start, so only intervals that share a bucket are
    compared; each overlapping pair is found once.
    """
    bucket_us = tf.duration_micros(bucket)
    a = current.select(
        *KEY,
        F.col("interval_start").alias("start_a"),
        F.col("interval_end").alias("end_a"),
        F.explode(
            F.sequence(
                F.floor(tf.micros("interval_start") / bucket_us).cast("long"),
                F.floor((tf.micros("interval_end") - 1) / bucket_us).cast("long"),
            )
        ).alias("_bucket"),
    ).where(F.col("end_a") > F.col("start_a"))
    b = current.select(
        *KEY,
        F.col("interval_start").alias("start_b"),
        F.col("interval_end").alias("end_b"),
        F.floor(tf.micros("interval_start") / bucket_us).cast("long").alias("_bucket"),
    )
    pairs = a.join(b, on=[*KEY, "_bucket"], how="inner").where(
        (F.col("start_a") < F.col("start_b")) & (F.col("start_b") < F.col("end_a"))
    )
    return pairs.select(*KEY, "start_a", "end_a", "start_b", "end_b")


def processor_backlog(current: DataFrame, now, recheck_after: dt.timedelta, lag: dt.timedelta) -> DataFrame:
    """Per key: open and stale counts, last end and hours behind the lagged clock."""
    cutoff = tf.ts_lit(tf.as_utc(now) - recheck_after)
    horizon_us = tf.to_micros(now) - tf.duration_micros(lag)
    per_key = current.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(~F.col("processed")).alias("n_open"),
        F.count_if(F.col("processed") & (F.col("updated_at") < cutoff)).alias("n_stale"),
        F.max_by("interval_end", "interval_start").alias("last_end"),
    )
    return per_key.withColumn(
        "behind_hours", (F.lit(horizon_us) - tf.micros("last_end")).cast("double") / F.lit(3_600_000_000.0)
    )


def stuck_intervals(current: DataFrame, now, idle: dt.timedelta) -> DataFrame:
    """Open intervals not updated for longer than ``idle``, with their stored progress."""
    cutoff = tf.ts_lit(tf.as_utc(now) - idle)
    stuck = current.where(~F.col("processed") & (F.col("updated_at") < cutoff))
    return stuck.select(
        *INTERVAL,
        "interval_end",
        "updated_at",
        "n_sent",
        (F.col("last_event").isNotNull() | (F.coalesce(F.size("last_messages"), F.lit(0)) > 0)).alias(
            "has_checkpoint"
        ),
        ((F.lit(tf.to_micros(now)) - tf.micros("updated_at")).cast("double") / F.lit(3_600_000_000.0)).alias(
            "idle_hours"
        ),
    )


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.INTERVAL_LEDGER)


def keys_of(ledger: DataFrame, data_type: str | None = None) -> DataFrame:
    rows = ledger if data_type is None else ledger.where(F.col("data_type") == F.lit(data_type))
    return rows.select(*KEY).distinct()


def unfinished_ranges(current: DataFrame, keys: DataFrame, start, end) -> DataFrame:
    """The parts of ``[start, end)`` that no processed interval of a key covers.

    Returned as ``interval_start`` and ``interval_end`` per key; a key's ranges
    don't overlap. Works on ledger rows only.
    """
    lo, hi = tf.ts_lit(start), tf.ts_lit(end)
    done = current.where(F.col("processed") & (F.col("interval_start") < hi)).select(
        *KEY, "interval_start", "interval_end"
    )
    # An empty interval at the end of the range closes each key's last free part.
    closed = done.unionByName(keys.select(*KEY, hi.alias("interval_start"), hi.alias("interval_end")).distinct())
    earlier = Window.partitionBy(*KEY).orderBy("interval_start").rowsBetween(Window.unboundedPreceding, -1)
    free_from = F.greatest(lo, F.max("interval_end").over(earlier))
    free = closed.select(*KEY, free_from.alias("_from"), F.col("interval_start").alias("interval_end"))
    return free.where(F.col("_from") < F.col("interval_end")).select(
        *KEY, F.col("_from").alias("interval_start"), "interval_end"
    )


def replay_for_version(records: DataFrame, current: DataFrame, keys: DataFrame, data_type: str, start, end) -> DataFrame:
    """Per key, the records of ``[start, end)`` that lie in no processed interval of that key.

    A new processor name or version has no intervals, so all records come back
    and history is replayed from the start; other keys' progress never counts.
    Records in gaps between stored intervals are returned. Records are joined
    to the unfinished ranges, so the work follows what is left to do.
    """
    typed = keys.where(F.col("data_type") == F.lit(data_type))
    mine = current.where(F.col("data_type") == F.lit(data_type))
    in_range = records.where((F.col("ts") >= tf.ts_lit(start)) & (F.col("ts") < tf.ts_lit(end)))
    placed = records_for_intervals(in_range, unfinished_ranges(mine, typed, start, end))
    return placed.select(*KEY, *records.columns)
