"""Time arithmetic on timestamp columns, done in whole microseconds.

Intervals are half-open ``[start, end)`` spans aligned to a job's own origin
(its range start), not to the epoch. All arithmetic is integer microseconds so
it stays inside whole-stage code generation and never rounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
UTC = dt.timezone.utc


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO-8601 string."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def to_micros(value: dt.datetime | str) -> int:
    """Microseconds since the epoch of a UTC instant."""
    delta = as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def duration_micros(value: dt.timedelta) -> int:
    return (value.days * 86_400 + value.seconds) * MICROS_PER_SECOND + value.microseconds


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def micros(col: Column | str) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def from_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def aligned_start(ts: Column | str, origin: dt.datetime | str, length: dt.timedelta) -> Column:
    """Start of the interval of ``length`` aligned to ``origin`` that holds ``ts``.

    ``pmod`` keeps the result right for times before the origin as well.
    """
    origin_us = to_micros(origin)
    length_us = duration_micros(length)
    us = micros(ts)
    return from_micros(us - F.pmod(us - F.lit(origin_us), F.lit(length_us)))


def add_micros(ts: Column | str, amount_us: int | Column) -> Column:
    amount = amount_us if isinstance(amount_us, Column) else F.lit(amount_us)
    return from_micros(micros(ts) + amount)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (micros(later) - micros(earlier)).cast("double") / MICROS_PER_SECOND


def truncate_micros(ts: Column | str, unit_us: int) -> Column:
    """``ts`` cut down to a whole multiple of ``unit_us`` since the epoch.

    Pure microsecond arithmetic, so the result does not depend on the
    session time zone.
    """
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(unit_us)))


def truncate_to_second(ts: Column | str) -> Column:
    return truncate_micros(ts, MICROS_PER_SECOND)


def truncate_to_hour(ts: Column | str) -> Column:
    return truncate_micros(ts, 3600 * MICROS_PER_SECOND)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    days = F.floor(micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)
