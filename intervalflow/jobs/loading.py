"""Loading and configuration jobs: raw record files into clean tables, and
validation of submitted job settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intervalflow.plans import config
from intervalflow.session import new_run_dir
from intervalflow.sources import ingest, tables


def load_test_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event files into a clean day-partitioned table; returns the table."""
    run = new_run_dir(spark, "events-load")
    return ingest.ingest_test_events(
        spark, [tables.table_path(folder, "test_events")], f"{run}/events", f"{run}/events_quarantine"
    )


LOAD_TEST_EVENTS_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM test_events WHERE ts IS NOT NULL
"""


def load_session_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the message files into a clean day-partitioned table; returns the table."""
    run = new_run_dir(spark, "messages-load")
    return ingest.ingest_session_messages(
        spark, [tables.table_path(folder, "session_messages")], f"{run}/messages", f"{run}/messages_quarantine"
    )


LOAD_SESSION_MESSAGES_SQL = """
SELECT DISTINCT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM session_messages
WHERE ts IS NOT NULL AND direction IN ('FIRST', 'SECOND')
"""


def validate_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted configuration checked, with defaults filled and the first error."""
    return config.validate_job_settings(tables.read_job_settings(spark, folder))


def _groups() -> str:
    return ", ".join(
        f"regexp_extract(len_txt, '{config.DURATION_PATTERN}', {i}) AS g{i}" for i in range(1, 6)
    )


_UNIT = "CASE {u} WHEN 'SECONDS' THEN 1 WHEN 'MINUTES' THEN 60 WHEN 'HOURS' THEN 3600 WHEN 'DAYS' THEN 86400 END"

VALIDATE_CONFIGS_SQL = f"""
WITH s AS (
  SELECT *, coalesce(type, 'EVENTS') AS data_type_d, coalesce(default_length, 'PT1H') AS len_txt,
         coalesce(last_update_offset_unit, 'HOURS') AS ou, coalesce(to_lag_offset_unit, 'HOURS') AS lu,
         coalesce(batch_size, 300) AS bs,
         CASE WHEN regexp_full_match(from_ts, '{config.INSTANT_PATTERN}') THEN TRY_CAST(from_ts AS TIMESTAMPTZ) END AS rs,
         CASE WHEN regexp_full_match(to_ts, '{config.INSTANT_PATTERN}') THEN TRY_CAST(to_ts AS TIMESTAMPTZ) END AS re
  FROM job_settings
),
g AS (SELECT *, {_groups()}, regexp_full_match(len_txt, '{config.DURATION_PATTERN}') AS ok FROM s),
l AS (
  SELECT *,
    CASE WHEN ok AND regexp_matches(len_txt, '{config.ENDS_WITH_UNIT}')
      THEN (CASE WHEN g1 = '-' THEN -1 ELSE 1 END) *
           (coalesce(TRY_CAST(nullif(g2, '') AS BIGINT), 0) * 86400 + coalesce(TRY_CAST(nullif(g3, '') AS BIGINT), 0) * 3600
            + coalesce(TRY_CAST(nullif(g4, '') AS BIGINT), 0) * 60 + coalesce(TRY_CAST(nullif(g5, '') AS BIGINT), 0))
    END AS length_seconds
  FROM g
),
e AS (
  SELECT *,
    CASE WHEN data_type_d NOT IN ('EVENTS', 'MESSAGES') THEN 'type'
         WHEN rs IS NULL THEN 'from'
         WHEN length_seconds IS NULL OR length_seconds <= 0 THEN 'length'
         WHEN to_ts IS NOT NULL AND (re IS NULL OR re <= rs) THEN 'to'
         WHEN to_ts IS NOT NULL AND epoch(re - rs) < length_seconds THEN 'range'
         WHEN bs <= 0 THEN 'batch_size'
         WHEN ou NOT IN ('SECONDS', 'MINUTES', 'HOURS', 'DAYS') OR lu NOT IN ('SECONDS', 'MINUTES', 'HOURS', 'DAYS')
           THEN 'unit'
    END AS error
  FROM l
)
SELECT config_id, job_name, error IS NULL AS valid, error, data_type_d AS data_type, rs AS range_start,
       re AS range_end, length_seconds,
       CAST(coalesce(last_update_offset, 1) AS BIGINT) * {_UNIT.format(u="ou")} AS recheck_after_seconds,
       CAST(coalesce(to_lag, 1) AS BIGINT) * {_UNIT.format(u="lu")} AS lag_seconds,
       CAST(bs AS INTEGER) AS batch_size, CAST(coalesce(delay, 10) AS INTEGER) AS delay_seconds
FROM e
"""
