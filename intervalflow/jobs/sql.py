"""Shared SQL fragments for the statements that state job results.

The statements run on DuckDB over the feeder's tables registered as views
under their own names; they are an independent formulation used in tests.
"""

from __future__ import annotations


def ts(value: str) -> str:
    """A UTC timestamp literal."""
    return f"TIMESTAMPTZ '{value}+00'"


# Events and messages that can be placed in time, each record once.
PLACEABLE_EVENTS = "SELECT DISTINCT * FROM test_events WHERE ts IS NOT NULL"
PLACEABLE_MESSAGES = "SELECT DISTINCT * FROM session_messages WHERE ts IS NOT NULL"

# Current state of every ledger interval: its highest revision, repeats once.
CURRENT_LEDGER = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY processor_name, processor_version, data_type, interval_start
    ORDER BY revision DESC) AS rn
  FROM (SELECT DISTINCT * FROM interval_ledger)
) WHERE rn = 1
"""

# Batch receipts, exact repeats once.
RECEIPTS = "SELECT DISTINCT * FROM batch_receipts"


def grid(start: str, end: str, hours: int, count: int) -> str:
    """Intervals of ``hours`` tiling [start, end) from start, the last cut short."""
    return f"""
SELECT {ts(start)} + i * INTERVAL {hours} HOUR AS interval_start,
       least({ts(start)} + (i + 1) * INTERVAL {hours} HOUR, {ts(end)}) AS interval_end
FROM range(0, {count}) t(i)
"""


MESSAGE_ID = "session_alias || ':' || direction || ':' || CAST(sequence AS VARCHAR)"
MESSAGE_ORDER = "ts, session_alias, direction NULLS FIRST, sequence"
