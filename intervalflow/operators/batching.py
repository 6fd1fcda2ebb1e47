"""Ordered positions, delivery batches and pages within intervals.

An interval's records are delivered in record order in consecutive batches of
``batch_size``; only the last batch may be short and no batch crosses an
interval. The position of a record inside its interval is the one quantity
that needs an order over the whole interval, and a window partitioned by
interval would put a whole interval (possibly a third of the data) into one
task. ``with_positions`` therefore ranks in two levels that depend only on the
row values: records are cut into fine time slices, each slice is numbered by
its own window (many small tasks even for a hot interval), and a prefix sum
over per-slice counts (a partial aggregate, one row per slice) shifts the
local numbers to exact positions. Re-running any task gives the same numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intervalflow.functions import time as tf

# Width of the time slices used for ranking inside an interval.
DEFAULT_SLICE = dt.timedelta(minutes=1)


def with_positions(records: DataFrame, group: list[str], order: list[str],
                   position_col: str = "position", slice_width: dt.timedelta = DEFAULT_SLICE,
                   broadcast_offsets: bool = False, counted: str | None = None) -> DataFrame:
    """Add the 1-based position of each record within its group in ``order``.

    ``order`` must start with the record time and, with ``group``, identify a
    record; the time must not be null. ``broadcast_offsets`` asks for the
    per-slice offsets to be broadcast; callers set it only when they have
    bounded the number of (group, slice) pairs. A broadcast join keeps the
    records' partitioning, so records already hash-partitioned by ``group``
    are numbered without another shuffle and stay co-located.

    With ``counted``, a boolean column, only the rows where it is true take up a
    position; the others get the number of counted rows before them.
    """
    slice_us = tf.duration_micros(slice_width)
    sliced = records.withColumn("_slice", F.floor(tf.micros(order[0]) / F.lit(slice_us)).cast("long"))
    counts = sliced.groupBy(*group, "_slice").agg((F.count_if(counted) if counted else F.count(F.lit(1))).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    so_far = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.count_if(counted).over(so_far) if counted else F.row_number().over(local)
    numbered = sliced.withColumn("_rn", number)
    # Null-safe keys: an ordinary equi-join would add inferred not-null filters
    # to one branch only, and the two branches would then no longer share the
    # scan and shuffle below them.
    keys = [*group, "_slice"]
    right = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_offset")
    if broadcast_offsets:
        right = F.broadcast(right)
    cond = [numbered[k].eqNullSafe(right[f"_o_{k}"]) for k in keys]
    joined = numbered.join(right, on=cond, how="inner")
    return joined.withColumn(position_col, (F.col("_offset") + F.col("_rn")).cast("long")).drop(
        "_slice", "_rn", "_offset", *[f"_o_{k}" for k in keys]
    )


def number_batches(records: DataFrame, batch_size: int, group: list[str], order: list[str],
                   broadcast_offsets: bool = False) -> DataFrame:
    """Add ``position`` and ``batch_no = (position - 1) div batch_size`` per group."""
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    ranked = with_positions(records, group, order, broadcast_offsets=broadcast_offsets)
    return ranked.withColumn("batch_no", F.floor((F.col("position") - 1) / F.lit(batch_size)).cast("long"))


def batch_progress(batches: DataFrame, group: list[str], order: list[str], last_id) -> DataFrame:
    """Per batch: size, last record (the next cursor) and records sent so far.

    ``batches`` carries ``batch_no``; the running count is a window over the
    per-batch rows, which number at most records / batch_size.
    """
    per_batch = batches.groupBy(*group, "batch_no").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max_by(last_id, F.struct(*[F.col(c) for c in order])).alias("last_id"),
    )
    running = Window.partitionBy(*group).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.withColumn("n_sent", F.sum("n_records").over(running).cast("long"))


def after_cursor(records: DataFrame, cursor: dict[str, Column]) -> DataFrame:
    """Records strictly after a cursor that gives a value for each order column.

    The columns count in the order of ``cursor``, nulls first. The bound on the
    first one, the record time, is stated by itself so that it reaches the scan.
    """
    after, equal = F.lit(False), F.lit(True)
    for name, value in cursor.items():
        greater = F.coalesce(F.col(name) > value, value.isNull() & F.col(name).isNotNull())
        after = after | (equal & greater)
        equal = equal & F.col(name).eqNullSafe(value)
    first = next(iter(cursor))
    return records.where(F.col(first) >= cursor[first]).where(after)


def cursor_of(records: DataFrame, record_id: dict, order: list[str]) -> dict[str, Column] | None:
    """The cursor of the record with this id, whose time is looked up; None if there is none."""
    named = F.lit(True)
    for name, value in record_id.items():
        named = named & F.col(name).eqNullSafe(F.lit(value))
    found = records.where(named).select(F.unix_micros(order[0]).alias("micros")).first()
    if found is None:
        return None
    return {order[0]: F.timestamp_micros(F.lit(found["micros"]))} | {name: F.lit(record_id[name]) for name in order[1:]}


def page(records: DataFrame, batch_size: int, order: list[str]) -> DataFrame:
    """The first ``batch_size`` records in ``order``, numbered from 1.

    Plans as a top-k (``TakeOrderedAndProject``): each task keeps its own best
    ``batch_size`` rows, so no full sort or shuffle of the records happens.
    """
    top = records.orderBy(*order).limit(batch_size)
    numbered = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(numbered).cast("long"))
