"""A regular pass that sends finished intervals again only if their records have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import delivery, digests
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import checkpoint_root

INTERVAL = digests.INTERVAL


def recheck_pass(records: DataFrame, data_type: str, keys: DataFrame, store: LedgerStore, log: bf.ReceiptLog,
                 sent: digests.DigestStore, processor: delivery.Processor, *, start, end, length: dt.timedelta, now,
                 lag: dt.timedelta, recheck_after: dt.timedelta, **settings) -> bf.PassResult:
    """Send the new intervals of ``[start, end)`` and, whole, those whose set of record ids has changed.

    Finished intervals last checked before ``now - recheck_after`` are compared with the digest of
    what was sent; unchanged ones only get a new check time. One without a digest counts as changed, which
    also covers a job that died before it could store the digests. ``settings`` are those of
    :func:`intervalflow.plans.backfill.run_pass`.
    """
    bf.recover_dead_passes(store, log, now)
    bf.prepare_intervals(store, keys, start=start, end=end, length=length, now=now, lag=lag, recheck_after=None)
    in_range = (F.col("interval_start") >= tf.ts_lit(start)) & (F.col("interval_start") < tf.ts_lit(end))
    to_check = ~F.col("processed") | (F.col("updated_at") < tf.ts_lit(tf.as_utc(now) - recheck_after))
    state = store.current().join(keys, on=schemas.KEY, how="left_semi").where(in_range & to_check)
    ids = schemas.EVENT_ID if data_type == schemas.EVENTS else schemas.MESSAGE_ID
    checkpoint_root(records.sparkSession)
    state = state.checkpoint(eager=True)
    bounds = state.agg(F.unix_micros(F.min("interval_start")), F.unix_micros(F.max("interval_end"))).first()
    low, high = (F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
    near = records.where((F.col("ts") >= low) & (F.col("ts") < high))
    digested = digests.interval_digests(near, state, ids, data_type).checkpoint(eager=True)
    store.append(digests.recheck(digested, sent.current(), now))
    result = bf.run_pass(records, data_type, keys, store, log, processor, start=start, end=end, length=length, now=now,
                         lag=lag, recheck_after=None, prepared=True, **settings)
    finished = store.current().where("processed").select(*INTERVAL, "revision")
    done = result.attempted.select(*INTERVAL).join(finished, on=INTERVAL)
    sent.append(digested.select(*INTERVAL, "digest").join(done, on=INTERVAL))
    return result
