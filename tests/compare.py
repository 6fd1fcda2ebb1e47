"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = (
    "test_events",
    "session_messages",
    "provider_frames",
    "interval_ledger",
    "batch_receipts",
    "job_settings",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df) -> list[tuple]:
    return sorted((canon(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((canon(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    lc, rc = Counter(left), Counter(right)
    only_l = list((lc - rc).elements())[:limit]
    only_r = list((rc - lc).elements())[:limit]
    return f"spark-only {len(list((lc - rc).elements()))}: {only_l}\nsql-only {len(list((rc - lc).elements()))}: {only_r}"
