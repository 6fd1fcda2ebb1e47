"""Validation of submitted job settings, as the job's entry point checks them.

Settings arrive as rows (instants and durations as ISO-8601 text). Validation
is a single projection of Spark expressions over the settings table: defaults
are filled, text is parsed, and the first failing check is reported. A job is
started only from a valid row.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intervalflow import schemas

# Defaults of the settings, applied to null values.
DEFAULT_TYPE = schemas.EVENTS
DEFAULT_LENGTH = "PT1H"
DEFAULT_OFFSET = 1
DEFAULT_UNIT = "HOURS"
DEFAULT_DELAY = 10
DEFAULT_BATCH_SIZE = 300

# Seconds per accepted unit name.
UNIT_SECONDS = {"SECONDS": 1, "MINUTES": 60, "HOURS": 3600, "DAYS": 86400}

# PnDTnHnMnS in either case, with signs: a sign, then days, hours, minutes and seconds.
# The last letter must be a unit, so neither P nor T can stand without a part.
_PART = r"(?:([+-]?\d+){unit})?"
DURATION_PATTERN = (
    r"(?i)^([+-]?)P" + _PART.format(unit="D") + r"(?:T" + _PART.format(unit="H") + _PART.format(unit="M")
    + _PART.format(unit=r"(?:[.,]\d{0,9})?S") + r")?$"
)
ENDS_WITH_UNIT = r"(?i)[DHMS]$"
# ISO-8601 UTC instant such as 2025-02-17T12:00:00.00Z.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_instant(text: Column) -> Column:
    """A timestamp from ISO-8601 text, null when the text is not an instant."""
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def duration_seconds(text: Column) -> Column:
    """Seconds of an ISO-8601 day-time duration, null when unparsable or beyond a long."""
    total = F.lit(0).cast("long")
    for i, seconds in ((2, 86400), (3, 3600), (4, 60), (5, 1)):
        part = F.regexp_extract(text, DURATION_PATTERN, i)
        number = F.when(part == "", F.lit(0).cast("long")).otherwise(part.try_cast("long"))
        total = F.try_add(total, F.try_multiply(number, F.lit(seconds).cast("long")))
    signed = F.when(F.regexp_extract(text, DURATION_PATTERN, 1) == "-", F.try_subtract(F.lit(0).cast("long"), total)).otherwise(total)
    return F.when(text.rlike(DURATION_PATTERN) & text.rlike(ENDS_WITH_UNIT), signed)


def unit_seconds(unit: Column) -> Column:
    out = F.lit(None).cast("long")
    for name, seconds in reversed(UNIT_SECONDS.items()):
        out = F.when(unit == F.lit(name), F.lit(seconds).cast("long")).otherwise(out)
    return out


def validate_job_settings(settings: DataFrame) -> DataFrame:
    """One row per configuration with defaults filled, parsed values and the first error."""
    data_type = F.coalesce(F.col("type"), F.lit(DEFAULT_TYPE))
    length_s = duration_seconds(F.coalesce(F.col("default_length"), F.lit(DEFAULT_LENGTH)))
    start = parse_instant(F.col("from_ts"))
    end = parse_instant(F.col("to_ts"))
    offset_unit = F.coalesce(F.col("last_update_offset_unit"), F.lit(DEFAULT_UNIT))
    lag_unit = F.coalesce(F.col("to_lag_offset_unit"), F.lit(DEFAULT_UNIT))
    batch_size = F.coalesce(F.col("batch_size"), F.lit(DEFAULT_BATCH_SIZE))
    recheck_s = F.coalesce(F.col("last_update_offset"), F.lit(DEFAULT_OFFSET)).cast("long") * unit_seconds(offset_unit)
    lag_s = F.coalesce(F.col("to_lag"), F.lit(DEFAULT_OFFSET)).cast("long") * unit_seconds(lag_unit)
    span_s = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)
    units_ok = offset_unit.isin(*UNIT_SECONDS) & lag_unit.isin(*UNIT_SECONDS)
    error = (
        F.when(~data_type.isin(*schemas.DATA_TYPES), F.lit("type"))
        .when(start.isNull(), F.lit("from"))
        .when(length_s.isNull() | (length_s <= 0), F.lit("length"))
        .when(F.col("to_ts").isNotNull() & (end.isNull() | (end <= start)), F.lit("to"))
        .when(F.col("to_ts").isNotNull() & (span_s < length_s), F.lit("range"))
        .when(batch_size <= 0, F.lit("batch_size"))
        .when(~units_ok, F.lit("unit"))
    )
    return settings.select(
        "config_id",
        "job_name",
        error.isNull().alias("valid"),
        error.alias("error"),
        data_type.alias("data_type"),
        start.alias("range_start"),
        end.alias("range_end"),
        length_s.alias("length_seconds"),
        recheck_s.alias("recheck_after_seconds"),
        lag_s.alias("lag_seconds"),
        batch_size.cast("int").alias("batch_size"),
        F.coalesce(F.col("delay"), F.lit(DEFAULT_DELAY)).cast("int").alias("delay_seconds"),
    )


@dataclasses.dataclass(frozen=True)
class JobSettings:
    """A validated configuration, ready to start a job."""

    config_id: int
    job_name: str
    data_type: str
    start: dt.datetime
    end: dt.datetime | None
    length: dt.timedelta
    recheck_after: dt.timedelta
    lag: dt.timedelta
    batch_size: int
    delay: dt.timedelta

    @classmethod
    def from_row(cls, row) -> JobSettings:
        """Settings from a validated row carrying ``range_start_us`` and ``range_end_us``
        (epoch microseconds, so no local time zone is involved)."""
        if not row["valid"]:
            raise ValueError(f"configuration {row['config_id']} is invalid: {row['error']}")
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        end_us = row["range_end_us"]
        return cls(
            config_id=row["config_id"],
            job_name=row["job_name"],
            data_type=row["data_type"],
            start=epoch + dt.timedelta(microseconds=row["range_start_us"]),
            end=None if end_us is None else epoch + dt.timedelta(microseconds=end_us),
            length=dt.timedelta(seconds=row["length_seconds"]),
            recheck_after=dt.timedelta(seconds=row["recheck_after_seconds"]),
            lag=dt.timedelta(seconds=row["lag_seconds"]),
            batch_size=row["batch_size"],
            delay=dt.timedelta(seconds=row["delay_seconds"]),
        )


def load_settings(validated: DataFrame, config_id: int | None = None) -> JobSettings:
    """One configuration, ready to run: the given id, or the lowest valid id.

    Raises ``ValueError`` for an invalid configuration, so a job never starts
    from one.
    """
    rows = validated.withColumns(
        {"range_start_us": F.unix_micros("range_start"), "range_end_us": F.unix_micros("range_end")}
    )
    if config_id is None:
        rows = rows.where(F.col("valid"))
    else:
        rows = rows.where(F.col("config_id") == F.lit(config_id))
    picked = rows.orderBy("config_id").limit(1).collect()
    if not picked:
        raise ValueError("no such configuration" if config_id is not None else "no valid configuration")
    return JobSettings.from_row(picked[0])
