"""Jobs whose result has no single SQL statement, checked by recounting every
interval they completed from the tables."""

import datetime as dt
import os

import pytest

from intervalflow.jobs import feeding, loading
from tests import compare

COUNT_SQL = {
    "EVENTS": "SELECT count(*) FROM (SELECT DISTINCT event_id, ts, ingested_at FROM test_events WHERE ts IS NOT NULL) "
              "WHERE ts >= $1 AND ts < $2 AND ingested_at <= $3",
    "MESSAGES": "SELECT count(*) FROM (SELECT DISTINCT session_alias, direction, sequence, ts, ingested_at "
                "FROM session_messages WHERE ts IS NOT NULL) WHERE ts >= $1 AND ts < $2 AND ingested_at <= $3",
}
FAR_FUTURE = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _count(con, data_type, start, end, arrived_by=FAR_FUTURE):
    return con.execute(COUNT_SQL[data_type], [start.replace(tzinfo=UTC), end.replace(tzinfo=UTC), arrived_by]).fetchone()[0]


def test_every_key_pass_completes_due_intervals_with_true_counts(spark, folder):
    con = compare.duck(folder)
    rows = feeding.backfill_every_key(spark, folder).collect()
    now = dt.datetime.fromisoformat(feeding.ALL_KEYS_NOW.replace("Z", ""))
    completed = [r for r in rows if r["updated_at"] == now and r["processed"]]
    assert completed
    for r in completed:
        assert r["n_records"] == _count(con, r["data_type"], r["interval_start"], r["interval_end"])
    start = dt.datetime.fromisoformat(feeding.ALL_KEYS_START.replace("Z", ""))
    end = dt.datetime.fromisoformat(feeding.ALL_KEYS_END.replace("Z", ""))
    open_in_range = [r for r in rows if not r["processed"] and start <= r["interval_start"] < end]
    assert open_in_range == []


def test_configured_job_runs_the_lowest_valid_configuration(spark, folder):
    con = compare.duck(folder)
    valid = con.execute(
        f"SELECT config_id, job_name, range_end, lag_seconds FROM ({loading.VALIDATE_CONFIGS_SQL}) "
        "WHERE valid ORDER BY config_id LIMIT 1"
    ).fetchone()
    _, job_name, range_end, lag_seconds = valid
    rows = feeding.run_first_valid_config(spark, folder).collect()
    assert rows and {r["processor_name"] for r in rows} == {job_name}
    lag = dt.timedelta(seconds=lag_seconds)
    for r in rows:
        assert r["processed"]
        arrived_by = FAR_FUTURE if range_end is not None else (r["interval_end"] + lag).replace(tzinfo=UTC)
        assert r["n_records"] == _count(con, r["data_type"], r["interval_start"], r["interval_end"], arrived_by)
