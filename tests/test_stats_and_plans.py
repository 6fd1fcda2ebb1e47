"""Sketch-based statistics within their stated error, and plan shapes."""

import math
import os

import pytest
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.jobs import feeding, progress, receipts, records, stats
from intervalflow.operators import delivery
from intervalflow.sources import tables
from tests import compare


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(value, values, q, slack):
    ordered = sorted(values)
    target = math.ceil(q * len(ordered))
    ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - value) <= 1e-6]
    return any(abs(r - target) <= slack for r in ranks)


def test_interval_size_quantiles(spark, folder):
    con = compare.duck(folder)
    got = {r["data_type"]: r for r in stats.interval_size_quantiles(spark, folder).collect()}
    for data_type, table, ident in (("EVENTS", "test_events", "event_id"),
                                    ("MESSAGES", "session_messages", "session_alias, direction, sequence")):
        counts = [c for (c,) in con.execute(f"""
            WITH rec AS (SELECT DISTINCT {ident}, ts FROM {table} WHERE ts IS NOT NULL),
            g AS (SELECT TIMESTAMPTZ '2025-02-03 00:00:00+00' + i * INTERVAL 1 HOUR AS a FROM range(0, 672) t(i))
            SELECT count(r.ts) FROM g LEFT JOIN rec r ON r.ts >= a AND r.ts < a + INTERVAL 1 HOUR GROUP BY a
        """).fetchall()]
        row = got[data_type]
        assert row["n_intervals"] == 672 and row["max"] == max(counts)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(row[col], counts, q, 7), (data_type, col)


def test_approx_distinct_aliases(spark, folder):
    con = compare.duck(folder)
    exact = dict(con.execute("""
        WITH m AS (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages WHERE ts IS NOT NULL),
        g AS (SELECT TIMESTAMPTZ '2025-02-03 00:30:00+00' + i * INTERVAL 6 HOUR AS a FROM range(0, 56) t(i))
        SELECT a, count(DISTINCT session_alias) FROM g LEFT JOIN m ON m.ts >= a AND m.ts < least(a + INTERVAL 6 HOUR,
          TIMESTAMPTZ '2025-02-17 00:00:00+00') GROUP BY a
    """).fetchall())
    rows = stats.approx_distinct_aliases(spark, folder).collect()
    assert len(rows) == 56
    exact = {compare.canon(k): v for k, v in exact.items()}
    for r in rows:
        want = exact[r["interval_start"]]
        assert abs(r["approx_aliases"] - want) <= 0.05 * want


def test_ingestion_delay_quantiles(spark, folder):
    con = compare.duck(folder)
    per_day = {}
    for day, delay in con.execute("""
        SELECT CAST(timezone('UTC', ts) AS DATE), epoch(ingested_at - ts)
        FROM (SELECT DISTINCT session_alias, direction, sequence, ts, ingested_at FROM session_messages
              WHERE ts IS NOT NULL)
    """).fetchall():
        per_day.setdefault(day, []).append(delay)
    rows = stats.ingestion_delay_quantiles(spark, folder).collect()
    assert {r["day"] for r in rows} == set(per_day)
    for r in rows:
        values = per_day[r["day"]]
        slack = max(1, int(0.01 * len(values)))
        assert r["n_messages"] == len(values)
        assert abs(r["max_delay_seconds"] - max(values)) < 1e-6
        assert _rank_ok(r["p50_delay_seconds"], values, 0.5, slack)
        assert _rank_ok(r["p99_delay_seconds"], values, 0.99, slack)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PLANNED = [
    records.interval_batch_summary, records.number_event_batches, records.ledger_interval_events,
    progress.overlaps, progress.replay_unfinished_events, receipts.matched_acks, receipts.late_arrivals,
    receipts.completed_intervals,
]


@pytest.mark.parametrize("job", PLANNED, ids=lambda j: j.__name__)
def test_no_nested_loop_or_cartesian_joins(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_pushes_range_and_prunes_columns(spark, folder):
    plan = _plan(records.interval_batch_summary(spark, folder))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<event_id:string,ts:timestamp>" in plan


def test_positions_have_no_window_over_a_whole_interval(spark, folder):
    plan = _plan(records.number_event_batches(spark, folder))
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "_slice" in line


def test_receipts_are_read_back_not_recomputed(spark, folder):
    plan = _plan(feeding.deliver_event_batches(spark, folder))
    assert "MapInPandas" not in plan and "FileScan parquet" in plan


def test_numbering_batches_shuffles_records_once(spark, folder):
    """Delivery runs behind this plan without moving the records again."""
    events = tables.read_events(spark, folder).select(
        *[F.lit("x").alias(c) for c in schemas.KEY], F.date_trunc("hour", "ts").alias("interval_start"), F.lit(1).alias("attempt"), "*"
    )
    plan = _plan(delivery.in_batches(events, 25, schemas.EVENT_ORDER).sortWithinPartitions(*delivery.ATTEMPT, *schemas.EVENT_ORDER))
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1
