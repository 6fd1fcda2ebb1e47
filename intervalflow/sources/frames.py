"""The record provider's reply frames.

A frame carries an event, a message, or neither (a keep-alive). Selecting a
kind keeps the frames that carry that kind and unwraps the nested record into
flat columns; it is a narrow projection with the null test pushed to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.sources.tables import message_id


def select_kind(frames: DataFrame, data_type: str) -> DataFrame:
    """Frames of ``data_type`` unwrapped to ``frame_id`` plus the record's fields."""
    if data_type == schemas.EVENTS:
        field, struct = "event", schemas.FRAME_EVENT
    elif data_type == schemas.MESSAGES:
        field, struct = "message", schemas.FRAME_MESSAGE
    else:
        raise ValueError(f"unknown data type {data_type!r}; expected one of {schemas.DATA_TYPES}")
    return frames.where(F.col(field).isNotNull()).select(
        "frame_id", *[F.col(f"{field}.{f.name}").alias(f.name) for f in struct.fields]
    )


def frame_records(frames: DataFrame) -> DataFrame:
    """One row per frame that carries a record: kind, record id, time and type.

    Keep-alive frames (neither kind) are dropped.
    """
    events = frames.where(F.col("event").isNotNull()).select(
        "frame_id",
        F.lit("EVENT").alias("kind"),
        F.col("event.event_id").alias("record_id"),
        F.col("event.ts").alias("ts"),
        F.col("event.event_type").alias("type"),
    )
    messages = frames.where(F.col("event").isNull() & F.col("message").isNotNull()).select(
        "frame_id",
        F.lit("MESSAGE").alias("kind"),
        message_id("message.session_alias", "message.direction", "message.sequence").alias("record_id"),
        F.col("message.ts").alias("ts"),
        F.col("message.message_type").alias("type"),
    )
    return events.unionByName(messages)
