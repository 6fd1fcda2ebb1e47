"""Compaction of the ledger while others read and append."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.operators import ledger
from intervalflow.plans import ledger_store
from intervalflow.plans.ledger_store import LedgerStore

START = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)


def row(spark, hour, revision=1):
    start = START + dt.timedelta(hours=hour)
    bounds = spark.createDataFrame([("p", "1", "EVENTS", start, start + dt.timedelta(hours=1))], [*schemas.KEY, "interval_start", "interval_end"])
    return ledger.new_rows(bounds, START).withColumn("revision", F.lit(revision).cast("long"))


def revisions(store):
    return sorted((r["hour"], r["revision"]) for r in store.read().select(F.hour("interval_start").alias("hour"), "revision").collect())


def during_compaction(monkeypatch, action):
    """Run ``action`` once, after a compaction has chosen what to read and before it writes."""
    current_state, waiting = ledger.current_state, [action]

    def state(rows):
        if waiting:
            waiting.pop()()
        return current_state(rows)

    monkeypatch.setattr(ledger_store.ledger_ops, "current_state", state)


def test_rows_appended_during_a_compaction_are_kept(monkeypatch, spark, tmp_path):
    base = LedgerStore(spark, str(tmp_path / "base"))
    base.append(row(spark, 0))
    store = LedgerStore(spark, str(tmp_path / "ledger"), (base.path,))
    store.append(row(spark, 0, 2))
    store.append(row(spark, 1))
    during_compaction(monkeypatch, lambda: store.append(row(spark, 1, 2)))
    store.compact()
    assert revisions(store) == [(0, 2), (1, 1), (1, 2)]
    reopened = LedgerStore(spark, store.path, (base.path,))
    reopened.compact()
    assert revisions(store) == revisions(reopened) == [(0, 2), (1, 2)]
    assert revisions(base) == [(0, 1)]


def test_of_two_compactions_one_fails(monkeypatch, spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.append(row(spark, 0))
    store.append(row(spark, 0, 2))
    during_compaction(monkeypatch, store.compact)
    with pytest.raises(ledger_store.CompactionConflict):
        store.compact()
    assert revisions(store) == [(0, 2)]


def test_an_unfinished_pointer_is_passed_over(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.append(row(spark, 0))
    (tmp_path / "ledger-versions").mkdir()
    (tmp_path / "ledger-versions" / "pointer-000000001").touch()
    assert revisions(store) == [(0, 1)]
    store.append(row(spark, 0, 2))
    store.compact()
    assert revisions(store) == [(0, 2)]
