"""Helpers shared by the corpus operators: written intermediate tables and
broadcasts that are taken only after a count proves them small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow.session import new_run_dir, ship_package

#: Rows of a two-column key table that may be broadcast (about 32 MB).
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and an
    expensive narrow step is not computed once per consumer.
    """
    path = f"{new_run_dir(frame.sparkSession, label)}/table"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most
    ``limit`` rows; beyond that the join is shuffled and nothing else changes."""
    return F.broadcast(frame) if frame.count() <= limit else frame


def python_ready(spark: SparkSession) -> None:
    """Let Python workers import this package before code is sent to them."""
    ship_package(spark)
