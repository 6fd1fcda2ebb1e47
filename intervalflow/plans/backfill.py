"""Bounded, resumable processing of a time range: the backfill pass.

One pass over one data type, for one or more processor keys:

1. read the ledger; reopen stale finished intervals (bounded mode);
2. extend each key with new settled intervals and register them;
3. select the due intervals and their records (events resume after the
   interval's stored checkpoint; messages restart at the interval start);
4. number the records into batches and deliver them, writing the receipts
   once, before anything is written to the ledger;
5. from the stored receipts, derive checkpoints and outcomes and append the
   new ledger revisions.

A later pass does only due and new intervals. Delivery is at least once: an
interval that fails, or whose processor asks for a handshake, stays open with
the checkpoint of its last acknowledged batch and is resumed from there.

A large backfill can run as several passes of limited size, earliest intervals first.
A pass with a journal saves every receipt as soon as its batch is answered. If the whole
job dies, the next pass first brings the ledger up to date from the journal it left.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import checkpoints, delivery, intervals, ledger
from intervalflow.operators.journal import INTERVAL_DONE, read_journal
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import checkpoint_root, new_run_dir, stored_paths

KEY = schemas.KEY
INTERVAL = [*KEY, "interval_start"]
ATTEMPT = [*INTERVAL, "attempt"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class ProcessorChanged(RuntimeError):
    """The processor reported a new name or version; the ledger was saved first."""


@dataclasses.dataclass
class PassResult:
    attempted: DataFrame  # key, interval_start, interval_end, attempt of every due interval
    receipts: DataFrame  # receipts written by this pass
    delivered: DataFrame  # records of the delivered batches, with batch_no
    revisions: DataFrame  # ledger rows appended at the end of the pass
    n_due: int


class ReceiptLog:
    """Receipts of all passes: one write-once folder per pass under ``root``,
    layered over the receipts in ``base``, which are only read.

    A log serves one job at a time: a pass takes the journals it finds open for those of dead passes."""

    def __init__(self, spark: SparkSession, root: str, base: tuple[str, ...] = ()):
        self.base = base
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], schemas.BATCH_RECEIPTS).write.mode("append").parquet(f"{self.root}/pass-init")

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.BATCH_RECEIPTS).parquet(*self.base, f"{self.root}/pass-*")

    def new_pass_path(self) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/pass-{stamp}-{uuid.uuid4().hex[:8]}"

    def journal_path(self, pass_path: str) -> str:
        return f"{self.root}/journal-{pass_path.rsplit('/pass-', 1)[1]}"

    def close_journal(self, journal: str) -> None:
        """Note that the ledger holds all that a journal tells."""
        self.spark.range(0).write.mode("overwrite").parquet(f"{self.root}/closed-{journal.rsplit('/journal-', 1)[1]}")

    def open_journals(self) -> list[str]:
        """Journals of passes that died before they updated the ledger, oldest first."""
        closed = {path.rsplit("/closed-", 1)[1] for path in stored_paths(self.spark, f"{self.root}/closed-*")}
        return [path for path in stored_paths(self.spark, f"{self.root}/journal-*") if path.rsplit("/journal-", 1)[1] not in closed]


IDLE_PASSES = 3


class NotAccepted(RuntimeError):
    """Repeated passes got no further; ``intervals`` are the starts of those still open."""

    def __init__(self, intervals: list[dt.datetime]):
        self.intervals = intervals
        super().__init__(f"the processor does not accept the intervals that start at {', '.join(map(str, intervals))}")


def progress_since(before: tuple | None, store: LedgerStore, idle: int) -> tuple[tuple, int]:
    """Current progress of the open intervals and the number of passes without any.

    Raises an error that names the open intervals after ``IDLE_PASSES`` passes in
    a row that completed nothing and moved no checkpoint: their processor doesn't accept them.
    """
    opened = store.current().where(~F.col("processed"))
    state = F.xxhash64(*KEY, "interval_start", "last_event", "last_messages")
    now = tuple(opened.agg(F.count("*"), F.bit_xor(state)).first())
    idle = idle + 1 if now == before and now[0] else 0
    if idle >= IDLE_PASSES:
        starts = opened.select(F.unix_micros("interval_start").alias("us")).distinct().orderBy("us").collect()
        raise NotAccepted([EPOCH + dt.timedelta(microseconds=row["us"]) for row in starts])
    return now, idle


def check_job(data_type: str, start, end, length: dt.timedelta, batch_size: int) -> None:
    """Reject an unknown data type, a bad batch size or a range shorter than one interval."""
    if data_type not in schemas.DATA_TYPES:
        raise ValueError(f"unknown data type {data_type!r}; expected one of {schemas.DATA_TYPES}")
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    intervals.check_range(start, end, length)


def _order(data_type: str) -> list[str]:
    return schemas.EVENT_ORDER if data_type == schemas.EVENTS else schemas.MESSAGE_ORDER


def _starts_in(start, end):
    return (F.col("interval_start") >= tf.ts_lit(start)) & (F.col("interval_start") < tf.ts_lit(end))


def prepare_intervals(store: LedgerStore, keys: DataFrame, *, start, end, length: dt.timedelta, now,
                      lag: dt.timedelta, recheck_after: dt.timedelta | None) -> None:
    """Reopen stale intervals (when ``recheck_after`` is set) and register new ones."""
    rows = store.read().join(keys, on=KEY, how="left_semi")
    fresh = ledger.extend_intervals(rows, keys, start, end, length, now, lag)
    changes = ledger.register_intervals(rows, fresh, now)
    if recheck_after is not None:
        in_range = ledger.current_state(rows).where(_starts_in(start, end))
        changes = ledger.reopen_stale(in_range, now, recheck_after).unionByName(changes)
    # One write for both kinds of revision: reopened intervals already have
    # rows, registered ones have none, so the two sets never share an interval.
    store.append(changes)


def run_pass(records: DataFrame, data_type: str, keys: DataFrame, store: LedgerStore, log: ReceiptLog,
             processor: delivery.Processor, *, job_name: str, start, end, length: dt.timedelta,
             batch_size: int, now, lag: dt.timedelta, recheck_after: dt.timedelta | None,
             payload: list[str] | None = None, raise_on_change: bool = True,
             arrival_lag: dt.timedelta | None = None,
             cutoffs: Callable[[DataFrame], DataFrame] | None = None, max_records: int | None = None,
             volumes: DataFrame | None = None, journaled: bool = False, prepared: bool = False) -> PassResult:
    """One backfill pass for every key of ``keys`` (all of ``data_type``).

    ``records`` are the records of that type. Copies are sent once; records without a time belong nowhere.
    ``recheck_after`` None means open-ended mode: finished intervals are never
    reopened. ``end`` None means full intervals up to the horizon ``now - lag``,
    continued from the key's last stored one; it goes with ``recheck_after`` None.
    ``arrival_lag`` set means an interval takes only the records that arrived
    (``ingested_at``) by its settling time ``interval_end + arrival_lag``.
    ``cutoffs`` adds a time ``cutoff`` to the due intervals and leaves out those that can't be done
    yet. An interval then takes the records that arrived by its own cutoff, and the ledger says it was updated then.
    ``max_records`` limits the pass to the earliest due intervals of each key that hold no
    more together, by the ``volumes`` (``n`` per interval) or else by a count of its own.
    ``journaled`` saves each receipt at once, at the price of a small write per batch.
    ``prepared`` says that the ledger has all due intervals already.
    """
    spark = records.sparkSession
    order = _order(data_type)
    payload = payload or records.columns
    keys = keys.select(*KEY).distinct()
    if not prepared:
        recover_dead_passes(store, log, now, cutoffs)
        prepare_intervals(store, keys, start=start, end=end, length=length, now=now, lag=lag, recheck_after=recheck_after)

    current = ledger.current_state(store.read().join(keys, on=KEY, how="left_semi"))
    due = current.where(_starts_in(start, end if end is not None else tf.as_utc(now) - lag) & ~F.col("processed"))
    if cutoffs is not None:
        due = cutoffs(due)
    if max_records is not None:
        volumes = due_volumes(records, due, data_type) if volumes is None else volumes
        due = ledger.due_up_to(due, volumes, max_records)
    # The span of the due intervals (one small aggregate over the ledger)
    # becomes literal time ranges on the receipt log and on the records, so a
    # pass reads only the part of either that it can touch, however long the
    # job has been running.
    span = due.agg(
        F.unix_micros(F.min("interval_start")).alias("lo"),
        F.unix_micros(F.max("interval_start")).alias("last"),
        F.unix_micros(F.max("interval_end")).alias("hi"),
        F.count("last_event").alias("resumed"),
    ).collect()[0]
    lo, last, hi = (span["lo"], span["last"], span["hi"]) if span["lo"] is not None else (0, -1, 0)
    previous = (
        log.read()
        .where(F.col("interval_start").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(last))))
        .join(keys, on=KEY, how="left_semi")
        .groupBy(*INTERVAL)
        .agg(F.max("attempt").alias("_prev"))
    )
    # Frozen with a reliable checkpoint: the attempt numbers are read from the
    # receipt log, which this pass is about to extend, and the ledger rows are
    # read from the store, which it appends to.
    checkpoint_root(spark)
    attempted = (
        due.join(previous, on=INTERVAL, how="left")
        .withColumn("attempt", (F.coalesce("_prev", F.lit(0)) + 1).cast("long"))
        .drop("_prev")
        .checkpoint(eager=True)
    )
    n_due = attempted.count()

    due_span = (F.col("ts") >= F.timestamp_micros(F.lit(lo))) & (F.col("ts") < F.timestamp_micros(F.lit(hi)))
    typed = records.where(due_span).withColumn("data_type", F.lit(data_type))
    placed = intervals.records_for_intervals(typed, attempted, on=["data_type"])
    if arrival_lag is not None:
        placed = placed.where(
            F.col("ingested_at") <= tf.add_micros("interval_end", tf.duration_micros(arrival_lag))
        )
    if cutoffs is not None:
        placed = placed.where(F.col("ingested_at") <= F.col("cutoff"))
    to_send = placed
    if data_type == schemas.EVENTS:
        cp = F.col("last_event")
        to_send = placed.where(
            cp.isNull()
            | (F.col("ts") > cp.getField("ts"))
            | ((F.col("ts") == cp.getField("ts")) & (F.col("event_id") > cp.getField("event_id")))
        )
    # Only used by callers that ask which records went out; the columns that they don't select are not read.
    numbered = delivery.in_batches(to_send, batch_size, order)
    if n_due == 0:
        empty = spark.createDataFrame([], schemas.DELIVERY_RECEIPTS)
        return PassResult(attempted=attempted.select(*ATTEMPT, "interval_end"), receipts=empty,
                          delivered=numbered.limit(0), revisions=store.appended(), n_due=0)

    path = log.new_pass_path()
    journal = log.journal_path(path) if journaled else None
    limits = [F.col("cutoff")] if cutoffs is not None else []
    if arrival_lag is not None:
        limits.append(tf.add_micros("interval_end", tf.duration_micros(arrival_lag)))
    arrived_by = F.least(*limits) if len(limits) > 1 else limits[0] if limits else F.lit(None).cast("timestamp")
    needed = attempted.withColumn("arrived_by", arrived_by)
    if data_type != schemas.EVENTS:
        needed = needed.withColumn("last_event", F.lit(None).cast(schemas.LAST_EVENT))
    receipts = delivery.deliver_shared(typed, needed, processor, job_name, batch_size, order, payload, path, journal)
    delivered = numbered.join(receipts.select(*ATTEMPT, "batch_no"), on=[*ATTEMPT, "batch_no"], how="left_semi")
    # An interval that was sent from its start has as many records as its receipts say.
    # Only resumed ones are counted again, by their ids.
    resumed = None
    if span["resumed"]:
        whole = needed.join(attempted.where(F.col("last_event").isNotNull()), on=ATTEMPT, how="left_semi")
        resumed = delivery.shared_counts(typed, whole, order).withColumnRenamed("n", "_count")
    store.append(_revisions(data_type, attempted, resumed, receipts, now))
    if journal:
        log.close_journal(journal)
    stored = store.appended()

    if raise_on_change:
        changed = checkpoints.delivery_outcomes(receipts).where(F.col("outcome") == F.lit("superseded"))
        first = changed.select("processor_name", "processor_version", "new_name", "new_version").first()
        if first:
            raise ProcessorChanged("processor {!r} {!r} now reports {!r} {!r}; ledger saved".format(*first))
    return PassResult(attempted=attempted.select(*ATTEMPT, "interval_end"), receipts=receipts, delivered=delivered,
                      revisions=stored, n_due=n_due)


def due_volumes(records: DataFrame, due: DataFrame, data_type: str) -> DataFrame:
    """``n`` records of every due interval, copies once. Reads ids and times only, and is written once."""
    typed = records.select(*_order(data_type)).withColumn("data_type", F.lit(data_type))
    placed = intervals.records_for_intervals(typed, due.select(*INTERVAL, "interval_end"), on=["data_type"])
    counts = placed.select(*INTERVAL, *_order(data_type)).distinct().groupBy(*INTERVAL).agg(F.count(F.lit(1)).alias("n"))
    path = f"{new_run_dir(records.sparkSession, 'volumes')}/table"
    counts.write.parquet(path)
    return records.sparkSession.read.schema(counts.schema).parquet(path)


def recover_dead_passes(store: LedgerStore, log: ReceiptLog, now, cutoffs: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Bring the ledger up to date with passes that died before they could do it themselves.

    Intervals that were sent from their start to their end are finished. The others stay
    open, events with the checkpoint of the last acknowledged batch. Safe to repeat.
    """
    for journal in log.open_journals():
        saved = read_journal(log.spark, journal)
        first = saved.select("data_type").first()
        if first:
            path = log.new_pass_path()
            saved.where(F.col("batch_no") != INTERVAL_DONE).write.parquet(path)
            receipts = log.spark.read.schema(schemas.DELIVERY_RECEIPTS).parquet(path)
            opened = store.current().where(~F.col("processed"))
            attempted = opened.join(saved.select(*ATTEMPT).distinct(), on=INTERVAL, how="inner")
            attempted = (cutoffs(attempted) if cutoffs else attempted).checkpoint(eager=True)
            whole = saved.where(F.col("batch_no") == INTERVAL_DONE).select(*ATTEMPT)
            whole = whole.join(attempted.where("last_event IS NULL"), on=ATTEMPT, how="left_semi")
            store.append(_revisions(first["data_type"], attempted, None, receipts, now, whole))
        log.close_journal(journal)


def _revisions(data_type: str, attempted: DataFrame, resumed: DataFrame | None, receipts: DataFrame, now,
               whole: DataFrame | None = None) -> DataFrame:
    """New ledger rows for every attempted interval, from the stored receipts.

    ``resumed`` has the record counts of intervals that were not sent from their start.
    ``whole`` names the attempts that can have finished their interval; by default all.
    """
    offsets = checkpoints.with_batch_offsets(receipts)
    matched = offsets.where(F.col("ack_ts").isNotNull()).select(
        *ATTEMPT, "batch_no", "n_sent", F.col("ack_ts").alias("ts"), F.col("ack_event_id").alias("event_id"),
        F.col("ack_session_alias").alias("session_alias"), F.col("ack_direction").alias("direction"),
        F.col("ack_sequence").alias("sequence"),
    )
    outcome = checkpoints.delivery_outcomes(receipts).select(*ATTEMPT, "outcome")
    counts = receipts.groupBy(*INTERVAL).agg(F.sum("n_records").alias("_count"))
    if resumed is not None:
        started = attempted.where(F.col("last_event").isNull()).select(*INTERVAL)
        counts = counts.join(started, on=INTERVAL, how="left_semi").unionByName(resumed)

    if data_type == schemas.EVENTS:
        last = matched.groupBy(*ATTEMPT).agg(
            F.max_by(F.struct("ts", "event_id"), "batch_no").alias("_cp"),
            F.max_by("n_sent", "batch_no").alias("_sent"),
        )
        sessions = None
    else:
        last = matched.groupBy(*ATTEMPT).agg(F.max_by("n_sent", "batch_no").alias("_sent")).withColumn(
            "_cp", F.lit(None).cast(schemas.LAST_EVENT)
        )
        sessions = matched.groupBy(*ATTEMPT, "session_alias").agg(
            F.max_by(F.struct("ts", "direction", "sequence"), "batch_no").alias("_m")
        ).select(
            *INTERVAL,
            "session_alias",
            F.concat(
                F.col("session_alias"), F.lit(":"), F.col("_m.direction"), F.lit(":"), F.col("_m.sequence").cast("string")
            ).alias("message_id"),
            tf.truncate_to_second(F.col("_m.ts")).alias("ts"),
            F.col("_m.direction").alias("direction"),
            F.col("_m.sequence").alias("sequence"),
            F.lit(0).cast("long").alias("n_sent"),
        )

    base = (
        attempted.join(outcome, on=ATTEMPT, how="left")
        .join(last, on=ATTEMPT, how="left")
        .join(counts, on=INTERVAL, how="left")
    )
    done = F.coalesce(F.col("outcome"), F.lit("complete")) == F.lit("complete")
    if whole is not None:
        base = base.join(whole.withColumn("_whole", F.lit(True)), on=ATTEMPT, how="left")
        done = done & F.col("_whole").isNotNull()
    rows = base.withColumns(
        {
            "processed": done,
            "updated_at": F.col("cutoff") if "cutoff" in attempted.columns else tf.ts_lit(now),
            "revision": F.col("revision") + 1,
            "n_records": F.when(done, F.coalesce("_count", F.lit(0)).cast("long")).otherwise(F.col("n_records")),
            "n_sent": F.when(done, F.coalesce("_sent", F.lit(0)).cast("long")).otherwise(
                F.coalesce("_sent", "n_sent").cast("long")
            ),
            "last_event": F.when(done, F.lit(None).cast(schemas.LAST_EVENT)).otherwise(
                F.coalesce("_cp", "last_event")
            ),
        }
    )
    if sessions is not None:
        merged = checkpoints.merge_session_checkpoints(rows.withColumn("processed", F.lit(False)), sessions)
        rows = rows.join(merged.select(*INTERVAL, F.col("last_messages").alias("_lm")), on=INTERVAL, how="left")
        rows = rows.withColumn("last_messages", F.coalesce("_lm", "last_messages"))
    return rows.select(*schemas.LEDGER_COLUMNS)


def backfill_passes(records: DataFrame, data_type: str, keys: DataFrame, store: LedgerStore, log: ReceiptLog,
                    processor: delivery.Processor, *, max_records: int | None = None, **settings) -> Iterator[PassResult]:
    """Passes of at most ``max_records`` records per key, earliest intervals first, until nothing is due.

    Each result comes after its ledger rows are saved. The records are counted once, for all
    passes. ``settings`` are those of :func:`run_pass`. Ends with an error that names every open
    interval if the processor doesn't accept them.
    """
    prepare = {name: settings[name] for name in ("start", "end", "length", "now", "lag", "recheck_after")}
    recover_dead_passes(store, log, prepare["now"])
    prepare_intervals(store, keys, **prepare)
    due = store.current().join(keys, on=KEY, how="left_semi").where(~F.col("processed"))
    volumes = due_volumes(records, due, data_type) if max_records else None
    before, idle = None, 0
    while before is None or before[0]:
        result = run_pass(records, data_type, keys, store, log, processor, max_records=max_records, volumes=volumes,
                          prepared=True, **settings)
        if result.n_due == 0:
            return
        yield result
        before, idle = progress_since(before, store, idle)


def backfill(records: DataFrame, store: LedgerStore, log: ReceiptLog, processor: delivery.Processor, *,
             job_name: str, data_type: str, start, end, length: dt.timedelta, batch_size: int, now,
             lag: dt.timedelta = dt.timedelta(hours=1), recheck_after: dt.timedelta = dt.timedelta(hours=1),
             payload: list[str] | None = None, max_records: int | None = None, journaled: bool = False) -> DataFrame:
    """Process ``[start, end)`` for the processor that connects; return its ledger state.

    The key is the processor's reported identity plus ``data_type``. Returns
    the current state of the key's intervals that start in the range. With
    ``max_records`` the range is done in passes of that size until nothing is due.
    """
    check_job(data_type, start, end, length, batch_size)
    info = processor.connect(job_name)
    spark = records.sparkSession
    keys = spark.createDataFrame([(info.name, info.version, data_type)], KEY)
    settings = dict(job_name=job_name, start=start, end=end, length=length, batch_size=batch_size, now=now, lag=lag,
                    recheck_after=recheck_after, payload=payload, journaled=journaled)
    if max_records is None:
        run_pass(records, data_type, keys, store, log, processor, **settings)
    else:
        for _ in backfill_passes(records, data_type, keys, store, log, processor, max_records=max_records, **settings):
            pass
    return ledger.read_ledger(store.read(), start, end, (info.name, info.version, data_type))


def run_configured(settings, events: DataFrame, messages: DataFrame, store: LedgerStore, log: ReceiptLog,
                   processor: delivery.Processor, now=None) -> DataFrame:
    """Run the job a validated configuration describes; return the key's ledger state.

    A configuration with an end runs a bounded backfill. One without runs the
    open-ended job over the records available now: full intervals settled by
    ``now - lag`` (``now`` defaults to the latest arrival time in the records),
    each with the records that arrived by its settling time.
    """
    records = events if settings.data_type == schemas.EVENTS else messages
    if settings.end is not None:
        return backfill(records, store, log, processor, job_name=settings.job_name, data_type=settings.data_type,
                        start=settings.start, end=settings.end, length=settings.length,
                        batch_size=settings.batch_size, now=now or settings.end + settings.lag,
                        lag=settings.lag, recheck_after=settings.recheck_after)
    check_job(settings.data_type, settings.start, None, settings.length, settings.batch_size)
    if now is None:
        latest = records.agg(F.unix_micros(F.max("ingested_at")).alias("m")).collect()[0]["m"]
        now = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)
    info = processor.connect(settings.job_name)
    key = (info.name, info.version, settings.data_type)
    keys = records.sparkSession.createDataFrame([key], KEY)
    run_pass(records, settings.data_type, keys, store, log, processor, job_name=settings.job_name,
             start=settings.start, end=None, length=settings.length, batch_size=settings.batch_size, now=now,
             lag=settings.lag, recheck_after=None, arrival_lag=settings.lag)
    return ledger.read_ledger(store.read(), key=key)
