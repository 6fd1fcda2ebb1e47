"""Record-level jobs: scans, interval assignment, batch numbering and paging.

Each job takes a session and the folder that holds the feeder's tables and
returns a DataFrame. The settings of each job (range, length, batch size) are
module constants so a scheduler can run it as is. Where a job's result can be
stated in SQL, the statement is kept next to it for testing against an
independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import batching, intervals, ledger
from intervalflow.jobs import sql
from intervalflow.sources import frames, tables

SIX_HOURS = dt.timedelta(hours=6)

# The flagship summary: one week of 6-hour intervals, batches of 25.
WEEK_START = "2025-02-03T00:30:00Z"
WEEK_END = "2025-02-10T00:00:00Z"
SUMMARY_BATCH = 25

# Two weeks of 6-hour intervals, used by the batching and counting jobs.
SPAN_START = "2025-02-03T00:30:00Z"
SPAN_END = "2025-02-17T00:00:00Z"

# One day, used by the scan jobs.
DAY_START = "2025-02-10T00:00:00Z"
DAY_END = "2025-02-11T00:00:00Z"


def interval_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For each 6-hour interval of a week: events, batches of 25, last event.

    Events are placed in intervals arithmetically and counted with a partial
    aggregate, so the only shuffle carries one row per interval per task.
    """
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts")
    placed = intervals.assign_intervals(events, WEEK_START, WEEK_END, SIX_HOURS)
    grid = intervals.tile_range(spark, WEEK_START, WEEK_END, SIX_HOURS)
    summary = intervals.interval_summary(placed, grid, SUMMARY_BATCH, schemas.EVENT_ORDER, F.col("event_id"))
    return summary.withColumnRenamed("last_id", "last_event_id")


INTERVAL_BATCH_SUMMARY_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, ts FROM test_events WHERE ts IS NOT NULL),
grid AS ({sql.grid("2025-02-03 00:30:00", "2025-02-10 00:00:00", 6, 28)})
SELECT g.interval_start, g.interval_end,
       count(e.event_id) AS n_records,
       CAST(ceil(count(e.event_id) / 25.0) AS BIGINT) AS n_batches,
       last(e.event_id ORDER BY e.ts, e.event_id) AS last_event_id
FROM grid g LEFT JOIN ev e ON e.ts >= g.interval_start AND e.ts < g.interval_end
GROUP BY g.interval_start, g.interval_end
"""


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """All events of one day with full payloads, start inclusive, end exclusive."""
    return intervals.scan_range(tables.read_events(spark, folder), DAY_START, DAY_END, schemas.EVENT_ID)


SCAN_EVENTS_SQL = f"""
SELECT DISTINCT * FROM test_events
WHERE ts >= {sql.ts("2025-02-10 00:00:00")} AND ts < {sql.ts("2025-02-11 00:00:00")}
"""


def scan_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of one day with full payloads, every session and direction."""
    return intervals.scan_range(tables.read_messages(spark, folder), DAY_START, DAY_END, schemas.MESSAGE_ID)


SCAN_MESSAGES_SQL = f"""
SELECT DISTINCT * FROM session_messages
WHERE ts >= {sql.ts("2025-02-10 00:00:00")} AND ts < {sql.ts("2025-02-11 00:00:00")}
"""


def select_message_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The provider's message frames, unwrapped into flat message rows."""
    return frames.select_kind(tables.read_frames(spark, folder), schemas.MESSAGES)


SELECT_MESSAGE_FRAMES_SQL = """
SELECT frame_id, message.session_alias AS session_alias, message.direction AS direction,
       message.sequence AS sequence, message.ts AS ts, message.message_type AS message_type
FROM provider_frames WHERE message IS NOT NULL
"""


def assign_message_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each message of two weeks labelled with its aligned 6-hour interval."""
    messages = tables.placeable_messages(tables.read_messages(spark, folder), "ts")
    placed = intervals.assign_intervals(messages.select(*schemas.MESSAGE_ID, "ts"), SPAN_START, SPAN_END, SIX_HOURS)
    return placed.select(*schemas.MESSAGE_ID, "interval_start", "interval_end")


_SPAN_GRID = sql.grid("2025-02-03 00:30:00", "2025-02-17 00:00:00", 6, 56)

ASSIGN_MESSAGE_INTERVALS_SQL = f"""
WITH m AS (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages WHERE ts IS NOT NULL),
grid AS ({_SPAN_GRID})
SELECT session_alias, direction, sequence, interval_start, interval_end
FROM m JOIN grid ON m.ts >= grid.interval_start AND m.ts < grid.interval_end
"""

MESSAGE_BATCH = 300


def message_interval_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per 6-hour interval of two weeks: messages, batches of 300, last message id."""
    messages = tables.placeable_messages(tables.read_messages(spark, folder), "ts")
    placed = intervals.assign_intervals(messages.select(*schemas.MESSAGE_ID, "ts"), SPAN_START, SPAN_END, SIX_HOURS)
    grid = intervals.tile_range(spark, SPAN_START, SPAN_END, SIX_HOURS)
    summary = intervals.interval_summary(placed, grid, MESSAGE_BATCH, schemas.MESSAGE_ORDER, tables.message_id())
    return summary.withColumnRenamed("last_id", "last_message_id")


MESSAGE_INTERVAL_COUNTS_SQL = f"""
WITH m AS (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages WHERE ts IS NOT NULL),
grid AS ({_SPAN_GRID})
SELECT g.interval_start, g.interval_end, count(m.ts) AS n_records,
       CAST(ceil(count(m.ts) / 300.0) AS BIGINT) AS n_batches,
       last({sql.MESSAGE_ID} ORDER BY {sql.MESSAGE_ORDER}) AS last_message_id
FROM grid g LEFT JOIN m ON m.ts >= g.interval_start AND m.ts < g.interval_end
GROUP BY g.interval_start, g.interval_end
"""

EVENT_BATCH = 25


def _numbered_events(spark: SparkSession, folder: str) -> DataFrame:
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts")
    placed = intervals.assign_intervals(events, SPAN_START, SPAN_END, SIX_HOURS)
    return batching.number_batches(placed, EVENT_BATCH, ["interval_start"], schemas.EVENT_ORDER)


def number_event_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each event of two weeks with its batch of 25 inside its 6-hour interval."""
    return _numbered_events(spark, folder).select("interval_start", "event_id", "ts", "batch_no")


_RANKED_EVENTS = f"""
WITH ev AS (SELECT DISTINCT event_id, ts FROM test_events WHERE ts IS NOT NULL),
grid AS ({_SPAN_GRID}),
ranked AS (
  SELECT g.interval_start, e.event_id, e.ts,
         row_number() OVER (PARTITION BY g.interval_start ORDER BY e.ts, e.event_id) AS rk
  FROM ev e JOIN grid g ON e.ts >= g.interval_start AND e.ts < g.interval_end
)
"""

NUMBER_EVENT_BATCHES_SQL = _RANKED_EVENTS + """
SELECT interval_start, event_id, ts, CAST((rk - 1) // 25 AS BIGINT) AS batch_no FROM ranked
"""


def event_batch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of 25: size, last event (the next cursor) and events sent so far."""
    numbered = _numbered_events(spark, folder)
    progress = batching.batch_progress(numbered, ["interval_start"], schemas.EVENT_ORDER, F.col("event_id"))
    return progress.select("interval_start", "batch_no", "n_records", F.col("last_id").alias("last_event_id"), "n_sent")


EVENT_BATCH_PROGRESS_SQL = _RANKED_EVENTS + """,
batches AS (
  SELECT interval_start, CAST((rk - 1) // 25 AS BIGINT) AS batch_no, count(*) AS n_records,
         last(event_id ORDER BY ts, event_id) AS last_event_id
  FROM ranked GROUP BY 1, 2
)
SELECT interval_start, batch_no, n_records, last_event_id,
       CAST(sum(n_records) OVER (PARTITION BY interval_start ORDER BY batch_no) AS BIGINT) AS n_sent
FROM batches
"""

PAGE_START = "2025-02-10T06:00:00Z"
PAGE_END = "2025-02-10T12:00:00Z"
PAGE_CURSOR_RANK = 10
PAGE_SIZE = 25


def _next_page(records: DataFrame, ids: list[str], order: list[str], size: int) -> DataFrame:
    """The page of ``size`` records of one interval after its 10th record, oldest first.

    The 10th record is found with a top-k and the page starts after its id, as a
    provider is asked for it. A second top-k takes the page, so neither step sorts the interval.
    """
    in_interval = records.where((F.col("ts") >= tf.ts_lit(PAGE_START)) & (F.col("ts") < tf.ts_lit(PAGE_END)))
    head = in_interval.orderBy(*order).limit(PAGE_CURSOR_RANK).select(*ids).collect()
    if len(head) == PAGE_CURSOR_RANK:
        in_interval = batching.after_cursor(in_interval, batching.cursor_of(in_interval, head[-1].asDict(), order))
    return batching.page(in_interval, size, order).select("position", *ids, "ts")


def next_event_page(spark: SparkSession, folder: str) -> DataFrame:
    """The page of 25 events of one interval after its 10th event, oldest first."""
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts")
    return _next_page(events, schemas.EVENT_ID, schemas.EVENT_ORDER, PAGE_SIZE)


def next_message_page(spark: SparkSession, folder: str) -> DataFrame:
    """The page of 300 messages, of all sessions, after an interval's 10th message."""
    messages = tables.placeable_messages(tables.read_messages(spark, folder), "ts")
    return _next_page(messages, schemas.MESSAGE_ID, schemas.MESSAGE_ORDER, MESSAGE_BATCH)


NEXT_MESSAGE_PAGE_SQL = f"""
WITH m AS (
  SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages
  WHERE ts >= {sql.ts("2025-02-10 06:00:00")} AND ts < {sql.ts("2025-02-10 12:00:00")}
),
r AS (SELECT *, row_number() OVER (ORDER BY {sql.MESSAGE_ORDER}) AS rk FROM m),
c AS (SELECT CASE WHEN count(*) >= 10 THEN 10 ELSE 0 END AS skip FROM m)
SELECT CAST(rk - skip AS BIGINT) AS position, session_alias, direction, sequence, ts
FROM r, c WHERE rk > skip AND rk <= skip + 300
"""

NEXT_EVENT_PAGE_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, ts FROM test_events
  WHERE ts >= {sql.ts("2025-02-10 06:00:00")} AND ts < {sql.ts("2025-02-10 12:00:00")}
),
r AS (SELECT event_id, ts, row_number() OVER (ORDER BY ts, event_id) AS rk FROM ev),
c AS (SELECT CASE WHEN count(*) >= 10 THEN 10 ELSE 0 END AS skip FROM ev)
SELECT CAST(rk - skip AS BIGINT) AS position, event_id, ts FROM r, c WHERE rk > skip AND rk <= skip + 25
"""


def ledger_interval_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every stored EVENTS interval, by that interval's own bounds."""
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts")
    current = ledger.current_state(tables.read_ledger_table(spark, folder))
    stored = current.where(F.col("data_type") == F.lit(schemas.EVENTS)).select(
        *schemas.KEY, "interval_start", "interval_end"
    )
    joined = intervals.records_for_intervals(events, stored)
    return joined.select(*schemas.KEY, "interval_start", "event_id", "ts")


LEDGER_INTERVAL_EVENTS_SQL = f"""
WITH cur AS ({sql.CURRENT_LEDGER}),
ev AS (SELECT DISTINCT event_id, ts FROM test_events WHERE ts IS NOT NULL)
SELECT c.processor_name, c.processor_version, c.data_type, c.interval_start, e.event_id, e.ts
FROM cur c JOIN ev e ON e.ts >= c.interval_start AND e.ts < c.interval_end
WHERE c.data_type = 'EVENTS'
"""
