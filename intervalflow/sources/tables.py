"""Readers for the feeder's tables and the record clean-up every job shares.

Records are placed in time by ``ts``; a record without a time can never be
placed in an interval, so jobs that deliver records drop it. Exact repeats of a
record (same id) are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the feeder's tables from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the feeder's tables as a stream of its files.

    The path is given as a pattern, since a stream can't be read from the plain path of a single file."""
    return spark.readStream.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_events")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_messages")


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_frames")


def read_ledger_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interval_ledger")


def read_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_receipts")


def read_job_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_settings")


def placeable_events(events: DataFrame, *columns: str) -> DataFrame:
    """Events that have a time, one row per ``event_id``.

    Projects to ``columns`` (default: all) before the de-duplication so the
    scan reads only what the caller needs and the shuffle carries no payload
    it does not use. Rows sharing an id are exact copies, so the repeats are
    removed with ``distinct`` over the projected columns: every column is then
    a grouping column, and time filters applied later are pushed through the
    de-duplication into the Parquet scan.
    """
    cols = list(dict.fromkeys(["event_id", "ts", *columns])) if columns else events.columns
    return events.where(F.col("ts").isNotNull()).select(*cols).distinct()


def placeable_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Messages that have a time, one row per (session_alias, direction, sequence)."""
    base = [*schemas.MESSAGE_ID, "ts"]
    cols = list(dict.fromkeys([*base, *columns])) if columns else messages.columns
    return messages.where(F.col("ts").isNotNull()).select(*cols).distinct()


def message_id(alias="session_alias", direction="direction", sequence="sequence"):
    """Text id of a message: ``alias:direction:sequence``; null if a part is null."""
    return F.concat(F.col(alias), F.lit(":"), F.col(direction), F.lit(":"), F.col(sequence).cast("string"))
