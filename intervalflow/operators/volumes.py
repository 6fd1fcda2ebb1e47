"""Intervals that hold about equally many records instead of lasting equally long.

Records are counted by time, and the counts are sorted and cut in parallel: each task fills one
interval after the other from its own stretch of time. Only the first and last interval of each
task can be too small, so those alone are looked at together, two rows per task.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow.functions import time as tf
from intervalflow.session import new_run_dir, ship_package

PIECES = "begin long, finish long, n long, leading boolean"


@dataclasses.dataclass
class Piece:
    """Records from ``begin`` up to ``finish`` (microseconds; None: up to the next piece).

    ``leading`` says that it is the first of its task, so it may go on with the one before."""

    begin: int
    finish: int | None
    n: int
    leading: bool


def filled(times: Iterator[tuple[np.ndarray, np.ndarray]], limit: int) -> Iterator[Piece]:
    """Cut ascending times with their counts into pieces of at most ``limit`` records, each as full as possible.

    A single time with more records than that is a piece by itself."""
    piece = None
    for moments, counts in times:
        sums, at = np.concatenate([[0], np.cumsum(counts)]), 0
        while at < len(moments):
            if piece is None:
                piece = Piece(int(moments[at]), None, 0, True)
            upto = int(np.searchsorted(sums, sums[at] + limit - piece.n, side="right")) - 1
            upto = max(upto, at + (piece.n == 0))
            piece.n += int(sums[upto] - sums[at])
            at = upto
            if at < len(moments):
                piece.finish = int(moments[at])
                yield piece
                piece = Piece(piece.finish, None, 0, False)
    if piece is not None:
        yield piece


def joined(pieces: list[Piece], limit: int) -> list[Piece]:
    """Join the last piece of a task with the first ones of the next tasks while they fit together."""
    out: list[Piece] = []
    for piece in pieces:
        if out and piece.leading and out[-1].n + piece.n <= limit:
            out[-1] = dataclasses.replace(out[-1], finish=piece.finish, n=out[-1].n + piece.n)
            continue
        if out and out[-1].finish is None:
            out[-1] = dataclasses.replace(out[-1], finish=piece.begin)
        out.append(piece)
    return out


def tile_by_volume(records: DataFrame, ids: list[str], start, end, max_records: int) -> DataFrame:
    """Intervals that cover ``[start, end)`` and hold at most ``max_records`` records each.

    Records with equal times stay together, so an interval with a single time may hold more. Two
    neighbours always hold more than ``max_records`` together. Copies, told by ``ids``, count once.
    Without records the whole range is one interval.
    """
    if max_records <= 0:
        raise ValueError(f"max_records must be positive, got {max_records}")
    if tf.to_micros(start) >= tf.to_micros(end):
        raise ValueError(f"range end {end} is not after its start {start}")
    spark = records.sparkSession
    ship_package(spark)
    in_range = records.where((F.col("ts") >= tf.ts_lit(start)) & (F.col("ts") < tf.ts_lit(end)))
    counts = in_range.select(*ids, "ts").distinct().groupBy(F.unix_micros("ts").alias("moment")).agg(F.count(F.lit(1)).alias("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = filled(((b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches), max_records)
        for piece in found:
            yield pa.RecordBatch.from_pylist([dataclasses.asdict(piece)], schema=pa.schema(
                [("begin", pa.int64()), ("finish", pa.int64()), ("n", pa.int64()), ("leading", pa.bool_())]))

    # Written once: the bounds of a range shuffle can differ from one evaluation to the next.
    path = f"{new_run_dir(spark, 'intervals-by-volume')}/pieces"
    counts.repartitionByRange("moment").sortWithinPartitions("moment").mapInArrow(cut, PIECES).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    at_edge = F.col("leading") | F.col("finish").isNull()
    edges = joined([Piece(*row) for row in pieces.where(at_edge).orderBy("begin").collect()], max_records)
    return _covering(spark, pieces.where(~at_edge), edges, tf.to_micros(start), tf.to_micros(end))


def _covering(spark: SparkSession, inner: DataFrame, edges: list[Piece], start: int, end: int) -> DataFrame:
    """All pieces as intervals, with the first and last one drawn out to the ends of the range."""
    edges = edges or [Piece(start, end, 0, True)]
    edges[0] = dataclasses.replace(edges[0], begin=start)
    edges[-1] = dataclasses.replace(edges[-1], finish=end)
    outer = spark.createDataFrame([(e.begin, e.finish) for e in edges], "begin long, finish long")
    return inner.select("begin", "finish").unionByName(outer).select(
        tf.from_micros(F.col("begin")).alias("interval_start"), tf.from_micros(F.col("finish")).alias("interval_end")
    )
