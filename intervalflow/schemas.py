"""Declared schemas of the tables the interval feeder reads and writes.

Files are always read with these schemas, never with an inferred one, so a
malformed file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A processor's progress is scoped by these three columns.
KEY = ["processor_name", "processor_version", "data_type"]

EVENTS = "EVENTS"
MESSAGES = "MESSAGES"
DATA_TYPES = (EVENTS, MESSAGES)

# Record identity and delivery order of each data type.
EVENT_ID = ["event_id"]
EVENT_ORDER = ["ts", "event_id"]
MESSAGE_ID = ["session_alias", "direction", "sequence"]
MESSAGE_ORDER = ["ts", "session_alias", "direction", "sequence"]

TEST_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("parent_event_id", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("successful", T.BooleanType()),
        T.StructField("body", T.StringType()),
        T.StructField("attached_message_ids", T.ArrayType(T.StringType())),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SESSION_MESSAGES = T.StructType(
    [
        T.StructField("session_alias", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("message_type", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("body_size", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FRAME_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
    ]
)

FRAME_MESSAGE = T.StructType(
    [
        T.StructField("session_alias", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("sequence", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("message_type", T.StringType()),
    ]
)

PROVIDER_FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("event", FRAME_EVENT),
        T.StructField("message", FRAME_MESSAGE),
    ]
)

LAST_EVENT = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_id", T.StringType()),
    ]
)

SESSION_CHECKPOINT = T.StructType(
    [
        T.StructField("session_alias", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("direction", T.StringType()),
        T.StructField("sequence", T.LongType()),
    ]
)

INTERVAL_LEDGER = T.StructType(
    [
        T.StructField("processor_name", T.StringType()),
        T.StructField("processor_version", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("interval_start", T.TimestampType()),
        T.StructField("interval_end", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("processed", T.BooleanType()),
        T.StructField("last_event", LAST_EVENT),
        T.StructField("last_messages", T.ArrayType(SESSION_CHECKPOINT)),
        T.StructField("n_sent", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("revision", T.LongType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in INTERVAL_LEDGER.fields]

BATCH_RECEIPTS = T.StructType(
    [
        T.StructField("processor_name", T.StringType()),
        T.StructField("processor_version", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("interval_start", T.TimestampType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("ack_event_id", T.StringType()),
        T.StructField("ack_session_alias", T.StringType()),
        T.StructField("ack_direction", T.StringType()),
        T.StructField("ack_sequence", T.LongType()),
        T.StructField("handshake_required", T.BooleanType()),
        T.StructField("reply_name", T.StringType()),
        T.StructField("reply_version", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
RECEIPT_COLUMNS = [f.name for f in BATCH_RECEIPTS.fields]
#: A delivery also stores the time of the acknowledged record if the batch held it.
DELIVERY_RECEIPTS = T.StructType([*BATCH_RECEIPTS.fields, T.StructField("ack_ts", T.TimestampType())])

JOB_SETTINGS = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("from_ts", T.StringType()),
        T.StructField("to_ts", T.StringType()),
        T.StructField("default_length", T.StringType()),
        T.StructField("last_update_offset", T.IntegerType()),
        T.StructField("last_update_offset_unit", T.StringType()),
        T.StructField("delay", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("to_lag", T.IntegerType()),
        T.StructField("to_lag_offset_unit", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

TABLES = {
    "test_events": TEST_EVENTS,
    "session_messages": SESSION_MESSAGES,
    "provider_frames": PROVIDER_FRAMES,
    "interval_ledger": INTERVAL_LEDGER,
    "batch_receipts": BATCH_RECEIPTS,
    "job_settings": JOB_SETTINGS,
}
