"""Ledger jobs: current state, due work, frontiers, integrity checks and backlog.

Jobs that produce new ledger revisions (registering, reopening) append them to
a ledger store layered over the given ledger, which stays untouched, and
return the appended rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.jobs import sql
from intervalflow.operators import ledger
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import new_run_dir
from intervalflow.sources import tables

KEY = schemas.KEY

READ_START = "2025-02-10T00:00:00Z"
READ_END = "2025-02-20T00:00:00Z"

# Settings of the scheduling checks: the clock and the recheck age.
CHECK_NOW = "2025-03-01T00:00:00Z"
RECHECK_AFTER = dt.timedelta(days=3)
LAG = dt.timedelta(hours=1)

# The hourly month that registration and extension cover.
MONTH_START = "2025-02-03T00:00:00Z"
MONTH_END = "2025-03-03T00:00:00Z"
HOUR = dt.timedelta(hours=1)
REGISTER_NOW = "2025-03-05T00:00:00Z"
NEW_KEY = ("new-proc", "1", schemas.EVENTS)

STUCK_NOW = "2025-03-03T12:00:00Z"
STUCK_IDLE = dt.timedelta(hours=6)


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_ledger_table(spark, folder)


def _layered_store(spark: SparkSession, folder: str, label: str) -> LedgerStore:
    return LedgerStore(spark, new_run_dir(spark, label) + "/ledger", (tables.table_path(folder, "interval_ledger"),))


def read_ledger_range(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every key's intervals that start within ten days."""
    return ledger.read_ledger(_ledger(spark, folder), READ_START, READ_END).select(*schemas.LEDGER_COLUMNS)


READ_LEDGER_RANGE_SQL = f"""
SELECT * FROM ({sql.CURRENT_LEDGER})
WHERE interval_start >= {sql.ts("2025-02-10 00:00:00")} AND interval_start < {sql.ts("2025-02-20 00:00:00")}
"""


def compact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rewritten as its current state, written as a new table version."""
    store = LedgerStore(spark, new_run_dir(spark, "compact") + "/source", (tables.table_path(folder, "interval_ledger"),))
    store.compact()
    return store.read().select(*schemas.LEDGER_COLUMNS)


COMPACT_LEDGER_SQL = f"SELECT * FROM ({sql.CURRENT_LEDGER})"


def due_for_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals a bounded job must (re)process, with the reason."""
    current = ledger.current_state(_ledger(spark, folder))
    due = ledger.due_intervals(current, CHECK_NOW, RECHECK_AFTER, bounded=True)
    return due.select(*KEY, "interval_start", "interval_end", "processed", "updated_at", "reason")


DUE_FOR_RECHECK_SQL = f"""
SELECT processor_name, processor_version, data_type, interval_start, interval_end, processed, updated_at,
       CASE WHEN NOT processed THEN 'open' ELSE 'stale' END AS reason
FROM ({sql.CURRENT_LEDGER})
WHERE NOT processed OR updated_at < {sql.ts("2025-03-01 00:00:00")} - INTERVAL 3 DAY
"""


def earliest_due(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the earliest due interval."""
    current = ledger.current_state(_ledger(spark, folder))
    due = ledger.due_intervals(current, CHECK_NOW, RECHECK_AFTER, bounded=True)
    return ledger.next_due(due, 1).select(*KEY, "interval_start", "interval_end")


EARLIEST_DUE_SQL = f"""
SELECT processor_name, processor_version, data_type,
       min(interval_start) AS interval_start, arg_min(interval_end, interval_start) AS interval_end
FROM ({sql.CURRENT_LEDGER})
WHERE NOT processed OR updated_at < {sql.ts("2025-03-01 00:00:00")} - INTERVAL 3 DAY
GROUP BY processor_name, processor_version, data_type
"""


def frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: interval count, last start and end, processed count."""
    return ledger.ledger_frontier(ledger.current_state(_ledger(spark, folder)))


FRONTIER_SQL = f"""
SELECT processor_name, processor_version, data_type, count(*) AS n_intervals,
       max(interval_start) AS last_start, arg_max(interval_end, interval_start) AS last_end,
       count(*) FILTER (WHERE processed) AS n_processed
FROM ({sql.CURRENT_LEDGER})
GROUP BY processor_name, processor_version, data_type
"""


def reopen_stale_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """New open revisions of finished intervals older than the recheck age, appended."""
    store = _layered_store(spark, folder, "reopen")
    store.append(ledger.reopen_stale(store.current(), CHECK_NOW, RECHECK_AFTER))
    return store.appended()


REOPEN_STALE_INTERVALS_SQL = f"""
SELECT processor_name, processor_version, data_type, interval_start, interval_end,
       {sql.ts("2025-03-01 00:00:00")} AS updated_at, false AS processed, last_event, last_messages,
       n_sent, n_records, revision + 1 AS revision
FROM ({sql.CURRENT_LEDGER})
WHERE processed AND updated_at < {sql.ts("2025-03-01 00:00:00")} - INTERVAL 3 DAY
"""


def register_hourly_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Register the month's hourly intervals for every EVENTS key; returns the new rows.

    The rows are appended to a ledger layered over the given one; calling the
    registration again on that ledger adds nothing.
    """
    store = _layered_store(spark, folder, "register")
    candidates = ledger.tile_keys(ledger.keys_of(store.read(), schemas.EVENTS), MONTH_START, MONTH_END, HOUR)
    store.append(ledger.register_intervals(store.read(), candidates, REGISTER_NOW))
    return store.appended()


REGISTER_HOURLY_INTERVALS_SQL = f"""
WITH keys AS (SELECT DISTINCT processor_name, processor_version, data_type FROM interval_ledger
              WHERE data_type = 'EVENTS'),
grid AS ({sql.grid("2025-02-03 00:00:00", "2025-03-03 00:00:00", 1, 672)}),
cand AS (SELECT * FROM keys, grid)
SELECT c.processor_name, c.processor_version, c.data_type, c.interval_start, c.interval_end,
       {sql.ts("2025-03-05 00:00:00")} AS updated_at, false AS processed,
       NULL::STRUCT(ts TIMESTAMPTZ, event_id VARCHAR) AS last_event,
       []::STRUCT(session_alias VARCHAR, message_id VARCHAR, ts TIMESTAMPTZ, direction VARCHAR, sequence BIGINT)[]
         AS last_messages,
       0::BIGINT AS n_sent, 0::BIGINT AS n_records, 1::BIGINT AS revision
FROM cand c ANTI JOIN interval_ledger l
  ON c.processor_name = l.processor_name AND c.processor_version = l.processor_version
 AND c.data_type = l.data_type AND c.interval_start = l.interval_start
"""


def extend_hourly_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """New hourly intervals continuing each key (and a new key) up to the month's end."""
    ledger_rows = _ledger(spark, folder)
    new_key = spark.createDataFrame([NEW_KEY], KEY)
    keys = ledger.keys_of(ledger_rows).unionByName(new_key)
    return ledger.extend_intervals(ledger_rows, keys, MONTH_START, MONTH_END, HOUR, REGISTER_NOW, LAG)


EXTEND_HOURLY_INTERVALS_SQL = f"""
WITH keys AS (SELECT DISTINCT processor_name, processor_version, data_type FROM interval_ledger
              UNION SELECT 'new-proc', '1', 'EVENTS'),
last AS (SELECT processor_name, processor_version, data_type,
                arg_max(interval_end, interval_start) AS last_end
         FROM ({sql.CURRENT_LEDGER})
         WHERE interval_start >= {sql.ts("2025-02-03 00:00:00")} AND interval_start < {sql.ts("2025-03-03 00:00:00")}
         GROUP BY ALL),
o AS (SELECT k.*, coalesce(l.last_end, {sql.ts("2025-02-03 00:00:00")}) AS f
      FROM keys k LEFT JOIN last l USING (processor_name, processor_version, data_type)),
steps AS (SELECT o.*, unnest(range(0, CAST(ceil(epoch({sql.ts("2025-03-03 00:00:00")} - f) / 3600.0) AS BIGINT))) AS i
          FROM o WHERE f < {sql.ts("2025-03-03 00:00:00")})
SELECT processor_name, processor_version, data_type, f + i * INTERVAL 1 HOUR AS interval_start,
       least(f + (i + 1) * INTERVAL 1 HOUR, {sql.ts("2025-03-03 00:00:00")}) AS interval_end
FROM steps
WHERE least(f + (i + 1) * INTERVAL 1 HOUR, {sql.ts("2025-03-03 00:00:00")})
      <= {sql.ts("2025-03-05 00:00:00")} - INTERVAL 1 HOUR
"""


def replay_unfinished_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per EVENTS key, the month's events outside that key's processed intervals."""
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts")
    ledger_rows = _ledger(spark, folder)
    current = ledger.current_state(ledger_rows)
    missing = ledger.replay_for_version(events, current, ledger.keys_of(ledger_rows), schemas.EVENTS, MONTH_START, MONTH_END)
    return missing.select(*KEY, "event_id", "ts")


REPLAY_UNFINISHED_EVENTS_SQL = f"""
WITH cur AS ({sql.CURRENT_LEDGER}),
keys AS (SELECT DISTINCT processor_name, processor_version, data_type FROM interval_ledger WHERE data_type = 'EVENTS'),
ev AS (SELECT DISTINCT event_id, ts FROM test_events
       WHERE ts >= {sql.ts("2025-02-03 00:00:00")} AND ts < {sql.ts("2025-03-03 00:00:00")})
SELECT k.processor_name, k.processor_version, k.data_type, e.event_id, e.ts
FROM keys k, ev e
WHERE NOT EXISTS (
  SELECT 1 FROM cur c
  WHERE c.processor_name = k.processor_name AND c.processor_version = k.processor_version
    AND c.data_type = k.data_type AND c.processed AND e.ts >= c.interval_start AND e.ts < c.interval_end)
"""


def gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes between consecutive stored intervals of each key."""
    return ledger.ledger_gaps(ledger.current_state(_ledger(spark, folder)))


GAPS_SQL = f"""
SELECT processor_name, processor_version, data_type, prev_end AS gap_start, interval_start AS gap_end
FROM (SELECT *, lag(interval_end) OVER (PARTITION BY processor_name, processor_version, data_type
                                        ORDER BY interval_start) AS prev_end
      FROM ({sql.CURRENT_LEDGER}))
WHERE interval_start > prev_end
"""


def overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stored intervals of one key that overlap in time."""
    return ledger.ledger_overlaps(ledger.current_state(_ledger(spark, folder)))


OVERLAPS_SQL = f"""
WITH cur AS ({sql.CURRENT_LEDGER})
SELECT a.processor_name, a.processor_version, a.data_type,
       a.interval_start AS start_a, a.interval_end AS end_a, b.interval_start AS start_b, b.interval_end AS end_b
FROM cur a JOIN cur b
  ON a.processor_name = b.processor_name AND a.processor_version = b.processor_version
 AND a.data_type = b.data_type AND a.interval_start < b.interval_start AND b.interval_start < a.interval_end
"""


def backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: open and stale intervals, last end and hours behind the lagged clock."""
    current = ledger.current_state(_ledger(spark, folder))
    return ledger.processor_backlog(current, CHECK_NOW, RECHECK_AFTER, LAG)


BACKLOG_SQL = f"""
SELECT processor_name, processor_version, data_type, count(*) AS n_intervals,
       count(*) FILTER (WHERE NOT processed) AS n_open,
       count(*) FILTER (WHERE processed AND updated_at < {sql.ts("2025-03-01 00:00:00")} - INTERVAL 3 DAY) AS n_stale,
       arg_max(interval_end, interval_start) AS last_end,
       epoch({sql.ts("2025-03-01 00:00:00")} - INTERVAL 1 HOUR - arg_max(interval_end, interval_start)) / 3600.0
         AS behind_hours
FROM ({sql.CURRENT_LEDGER})
GROUP BY processor_name, processor_version, data_type
"""


def stuck(spark: SparkSession, folder: str) -> DataFrame:
    """Open intervals idle for more than six hours, with their stored progress."""
    current = ledger.current_state(_ledger(spark, folder))
    return ledger.stuck_intervals(current, STUCK_NOW, STUCK_IDLE)


STUCK_SQL = f"""
SELECT processor_name, processor_version, data_type, interval_start, interval_end, updated_at, n_sent,
       (last_event IS NOT NULL OR coalesce(len(last_messages), 0) > 0) AS has_checkpoint,
       epoch({sql.ts("2025-03-03 12:00:00")} - updated_at) / 3600.0 AS idle_hours
FROM ({sql.CURRENT_LEDGER})
WHERE NOT processed AND updated_at < {sql.ts("2025-03-03 12:00:00")} - INTERVAL 6 HOUR
"""
