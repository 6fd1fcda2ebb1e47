"""Handing ordered batches to a user-supplied processor on the executors.

The processor is the extension point: user code that connects (reporting its
name and version) and then receives one batch of records at a time, in record
order, answering each batch with a :class:`Reply`. A reply may acknowledge one
record of the batch, ask for a handshake (which stops the interval and makes
the runner ask the processor for its identity again), and carry output rows.
An exception from the processor becomes an error receipt and also stops the
interval, so progress made before it survives.

Delivery is one ``mapInPandas`` stage behind one shuffle. A window over each
interval drops copies of a record, numbers the batches and leaves the interval
whole and in record order in one task. Arrow chunks do not line up with
batches, so the runner carries the tail of a chunk over to the next one and
only ever holds a single batch. Intervals run in parallel; the batches of one
interval run in sequence, as a handshake or an error must stop the rest of the
interval. The runner looks up each acknowledged record in the batch that it
holds and stores the record's time in the receipt, so that checkpoints come
from receipts alone.

``deliver_shared`` sends the same records to many processor keys without moving them once
per key. Intervals of several keys that start close together share a slot of time. A slot's records go to
one task once, behind a row for each of its intervals, and the task cuts every interval's
own batches from them. It holds less than a batch of each interval that is under way.

Calling the processor is a side effect, so receipts must be written once and
read back: every action on an unwritten receipts DataFrame would call the
processor again. ``deliver`` therefore writes the receipts and returns the
written table. A task that is retried after an executor loss delivers its
batches again (at-least-once), and Spark's commit protocol keeps only one
attempt's receipts. With a journal, a retried task goes on behind the last
batch that it saved.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections.abc import Iterator
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervalflow import schemas
from intervalflow.operators import intervals
from intervalflow.operators.journal import INTERVAL_DONE, TaskJournal
from intervalflow.session import new_run_dir, ship_package

KEY = schemas.KEY
INTERVAL = [*KEY, "interval_start"]
ATTEMPT = [*INTERVAL, "attempt"]
BATCH = [*ATTEMPT, "batch_no"]
START_MICROS = "interval_start_micros"
RECORD_MICROS = "record_time_micros"
ARRIVED_MICROS = "arrival_time_micros"
#: Columns of shared records: their slot, their place in it, and on the rows of intervals what they need.
SLOT, PLACE, DUE = "delivery_slot", "place_in_slot", "due_interval"
#: Each width of slots is so many times the next one.
SLOT_WIDTHS = 16
NEVER = 2**63 - 1
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclasses.dataclass(frozen=True)
class ProcessorInfo:
    name: str
    version: str


@dataclasses.dataclass(frozen=True)
class BatchContext:
    job_name: str
    processor_name: str
    processor_version: str
    data_type: str
    interval_start: dt.datetime
    attempt: int
    batch_no: int

    @property
    def interval_key(self) -> tuple:
        return self.processor_name, self.processor_version, self.data_type, self.interval_start, self.attempt

    @classmethod
    def of(cls, job_name: str, row) -> BatchContext:
        """The context that the columns of a row tell of; times are in microseconds there."""
        return cls(
            job_name=job_name,
            processor_name=row["processor_name"],
            processor_version=row["processor_version"],
            data_type=row["data_type"],
            interval_start=EPOCH + dt.timedelta(microseconds=int(row[START_MICROS])),
            attempt=int(row["attempt"]),
            batch_no=int(row["batch_no"]),
        )


@dataclasses.dataclass
class Reply:
    """A processor's answer to one batch.

    ``ack`` names the acknowledged record: an event id, or a
    ``(session_alias, direction, sequence)`` tuple for messages.
    """

    ack: Any = None
    handshake_required: bool = False
    rows: pd.DataFrame | None = None


class Processor(Protocol):
    def connect(self, job_name: str) -> ProcessorInfo: ...

    def process(self, batch: pd.DataFrame, context: BatchContext) -> Reply: ...


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _acknowledged(ack: Any, batch: pd.DataFrame, data_type: str) -> dict:
    """Receipt columns of an acknowledged record, with its time if the batch holds it.

    Raises if the acknowledgement doesn't name a record."""
    if ack is None:
        return {}
    if data_type == schemas.EVENTS:
        named = {"event_id": str(ack)}
    else:
        alias, direction, sequence = ack
        named = {
            "session_alias": str(alias),
            "direction": None if pd.isna(direction) else str(direction),
            "sequence": int(sequence),
        }
    found = pd.Series(True, index=batch.index)
    for column, value in named.items():
        found &= batch[column].isna() if value is None else batch[column] == value
    times = batch.loc[found, RECORD_MICROS]
    ack_ts = EPOCH + dt.timedelta(microseconds=int(times.iloc[0])) if len(times) else None
    return {f"ack_{column}": value for column, value in named.items()} | {"ack_ts": ack_ts}


def _receipt(ctx: BatchContext, n: int, acknowledged: dict, handshake: bool, info: ProcessorInfo | None, error: str | None) -> dict:
    row = {
        "processor_name": ctx.processor_name,
        "processor_version": ctx.processor_version,
        "data_type": ctx.data_type,
        "interval_start": ctx.interval_start,
        "attempt": ctx.attempt,
        "batch_no": ctx.batch_no,
        "n_records": n,
        "ack_event_id": None,
        "ack_session_alias": None,
        "ack_direction": None,
        "ack_sequence": None,
        "handshake_required": handshake,
        "reply_name": info.name if info is not None else None,
        "reply_version": info.version if info is not None else None,
        "error": error,
        "received_at": _now(),
        "ack_ts": None,
    }
    return row | acknowledged


def _batches(chunks: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup a sorted stream of chunks into whole groups of equal ``keys``."""
    carry: pd.DataFrame | None = None
    for chunk in chunks:
        if chunk.empty:
            continue
        if carry is not None:
            chunk = pd.concat([carry, chunk], ignore_index=True)
        k = chunk[keys]
        starts = (k != k.shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        bounds = [*starts, len(chunk)]
        for a, b in zip(bounds[:-2], bounds[1:-1]):
            yield chunk.iloc[a:b].reset_index(drop=True)
        carry = chunk.iloc[bounds[-2]:].reset_index(drop=True)
    if carry is not None and not carry.empty:
        yield carry


def _keyed_batches(chunks: Iterator[pd.DataFrame], job_name: str) -> Iterator[tuple[BatchContext, pd.DataFrame | None]]:
    """Batches of records that carry their interval and batch number; None follows an interval's last one."""
    last: BatchContext | None = None
    for batch in _batches(chunks, BATCH):
        context = BatchContext.of(job_name, batch.iloc[0])
        if last and last.interval_key != context.interval_key:
            yield last, None
        yield context, batch
        last = context
    if last:
        yield last, None


class _SharedInterval:
    """One of the intervals that take their records from the same slot."""

    def __init__(self, job_name: str, due: dict):
        self.context = BatchContext.of(job_name, due | {"batch_no": 0})
        self.start, self.end, self.arrived_by = due[START_MICROS], due["end"], due.get("arrived_by")
        self.after = (due["after"], due.get("after_id")) if "after" in due else None
        self.place = 0  # of the last record taken
        self.held: list[pd.DataFrame] = []

    def take(self, records: pd.DataFrame) -> None:
        """Keep those of the next records that belong to the interval and were not sent before, copies once."""
        times = records[RECORD_MICROS].to_numpy()
        own = records.iloc[np.searchsorted(times, self.start) : np.searchsorted(times, self.end)]
        if self.arrived_by is not None:
            own = own[own[ARRIVED_MICROS] <= self.arrived_by]
        if self.after:
            time, event_id = self.after
            own = own[own[RECORD_MICROS] >= time]
            at_once = [own_id is not None and event_id is not None and own_id > event_id for own_id in own.loc[own[RECORD_MICROS] == time, "event_id"]]
            own = own[np.concatenate([at_once, np.ones(len(own) - len(at_once))]).astype(bool)]
        if len(own):
            places = own[PLACE].to_numpy()
            self.held.append(own[places != np.concatenate([[self.place], places[:-1]])])
            self.place = places[-1]

    def batches(self, size: int, over: bool) -> Iterator[tuple[BatchContext, pd.DataFrame | None]]:
        """Whole batches of what is held; when the interval is over, also the rest, and None after the last."""
        if sum(map(len, self.held)) >= (1 if over else size):
            held = pd.concat(self.held, ignore_index=True)
            whole = len(held) if over else len(held) - len(held) % size
            for begin in range(0, whole, size):
                yield self.context, held.iloc[begin : min(begin + size, whole)].reset_index(drop=True)
                self.context = dataclasses.replace(self.context, batch_no=self.context.batch_no + 1)
            self.held = [held.iloc[whole:]]
        if over and self.context.batch_no:
            yield dataclasses.replace(self.context, batch_no=self.context.batch_no - 1), None


def _slot_parts(chunks: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """The chunks cut where a new slot begins, and whether one does."""
    last = None
    for chunk in chunks:
        slots = chunk[SLOT].to_numpy()
        cuts = [0, *(np.flatnonzero(slots[1:] != slots[:-1]) + 1).tolist(), len(slots)]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield slots[begin] != last, chunk.iloc[begin:end]
                last = slots[begin]


def _shared_batches(chunks: Iterator[pd.DataFrame], job_name: str, size: int) -> Iterator[tuple[BatchContext, pd.DataFrame | None]]:
    """Every interval's batches from slots of records in order, each behind the rows of its intervals."""
    under_way: list[_SharedInterval] = []
    for is_new, rows in _slot_parts(chunks):
        if is_new:
            for interval in under_way:
                yield from interval.batches(size, over=True)
            under_way = []
        is_interval = rows[DUE].notna().to_numpy()
        under_way += [_SharedInterval(job_name, json.loads(due)) for due in rows.loc[is_interval, DUE]]
        records = rows[~is_interval]
        if len(records):
            reached = records[RECORD_MICROS].iloc[-1]
            for interval in under_way:
                if reached < interval.start:
                    continue
                interval.take(records)
                yield from interval.batches(size, over=reached >= interval.end)
            under_way = [interval for interval in under_way if reached < interval.end]
    for interval in under_way:
        yield from interval.batches(size, over=True)


# Receipts (or output frames) are handed back to Spark in groups of this many
# batches, so the Arrow conversion is not paid per batch.
FLUSH_EVERY = 256


def _frame(pending: list, emit_rows: bool) -> pd.DataFrame:
    if emit_rows:
        return pd.concat(pending, ignore_index=True)
    frame = pd.DataFrame(pending)
    # Beside nulls, whole numbers would turn into doubles, which are exact up to 2^53 only.
    frame["ack_sequence"] = pd.array([row["ack_sequence"] for row in pending], dtype="Int64")
    frame["ack_ts"] = pd.to_datetime(frame["ack_ts"], utc=True)
    return frame


def _runner(processor: Processor, job_name: str, payload: list[str], emit_rows: bool,
            row_schema: T.StructType | None, journal_folder: str | None = None, shared_size: int | None = None):
    """The per-partition function: deliver each batch, emit receipts or rows.

    Rows carry the interval's start in microseconds too: pandas gets timestamps in
    the session's time zone, where an hour can occur twice. When rows are
    emitted, there is no receipt that could tell of a failed batch, so it fails the task.
    With a ``shared_size``, intervals share their records and get batches of that size.
    """

    def run(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        identity = processor.connect(job_name)
        journal = TaskJournal(journal_folder, TaskContext.get().partitionId()) if journal_folder else None
        saved = {tuple(row[c] for c in BATCH): row for row in (journal.receipts() if journal else [])}
        stopped: set[tuple] = set()
        pending: list = []  # receipts (dicts) or output frames not yet handed back
        batches = _shared_batches(chunks, job_name, shared_size) if shared_size else _keyed_batches(chunks, job_name)
        for ctx, batch in batches:
            if ctx.interval_key in stopped:
                continue
            if batch is None:
                if journal:
                    _end_interval(journal, ctx, saved)
                continue
            answered = saved.get((*ctx.interval_key, ctx.batch_no))
            if answered:
                if answered["error"] is not None or answered["handshake_required"]:
                    stopped.add(ctx.interval_key)
                pending.append(answered)
                continue
            records = batch[payload]
            if emit_rows:
                reply = processor.process(records, ctx) or Reply()
                if reply.handshake_required:
                    identity = processor.connect(job_name)
                    reply = processor.process(records, ctx) or Reply()
                    if reply.handshake_required:
                        raise RuntimeError(f"batch {ctx.batch_no} of the interval at {ctx.interval_start} asks for a handshake again")
                if reply.rows is not None and len(reply.rows):
                    out = reply.rows.copy()
                    out.insert(0, "processor_version", identity.version)
                    out.insert(0, "processor_name", identity.name)
                    pending.append(out[[f.name for f in row_schema.fields]])
            else:
                handshake, acknowledged, info, error = False, {}, None, None
                try:
                    reply = processor.process(records, ctx) or Reply()
                    handshake = bool(reply.handshake_required)
                    if handshake:
                        info = processor.connect(job_name)
                    else:
                        acknowledged = _acknowledged(reply.ack, batch, ctx.data_type)
                except Exception as exc:  # a failing batch becomes an error receipt
                    error = f"{type(exc).__name__}: {exc}"
                if error is not None or handshake:
                    stopped.add(ctx.interval_key)
                pending.append(_receipt(ctx, len(batch), acknowledged, handshake, info, error))
                if journal:
                    journal.append(pending[-1])
            if len(pending) >= FLUSH_EVERY:
                yield _frame(pending, emit_rows)
                pending = []
        if pending:
            yield _frame(pending, emit_rows)

    return run


def _end_interval(journal: TaskJournal, last: BatchContext, saved: dict) -> None:
    """Note that all batches of an interval were answered, unless an earlier try did."""
    if (*last.interval_key, INTERVAL_DONE) not in saved:
        journal.append(_receipt(dataclasses.replace(last, batch_no=INTERVAL_DONE), 0, {}, False, None, None))


def _columns(records: DataFrame, order: list[str], payload: list[str], keys: list[str]) -> DataFrame:
    """What the runner needs of the records."""
    cols = list(dict.fromkeys([*keys, *order, *payload]))
    return records.select(*cols, F.unix_micros("interval_start").alias(START_MICROS))


def in_batches(records: DataFrame, batch_size: int, order: list[str]) -> DataFrame:
    """Number each attempt's records into batches by ``batch_no``, copies of a record once.

    Records that agree in all ``order`` columns are copies. The window brings
    every interval whole into one task, in record order.
    """
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    interval = Window.partitionBy(*ATTEMPT).orderBy(*order)
    ranked = records.withColumns(
        {
            "_row": F.row_number().over(interval),
            "_rank": F.rank().over(interval),
            "_place": F.dense_rank().over(interval),
        }
    )
    first_copies = ranked.where(F.col("_row") == F.col("_rank"))
    return first_copies.withColumn("batch_no", F.floor((F.col("_place") - 1) / F.lit(batch_size)).cast("long")).drop(
        "_row", "_rank", "_place"
    )


def deliver(records: DataFrame, processor: Processor, job_name: str, batch_size: int, order: list[str],
            payload: list[str], receipts_path: str, journal_folder: str | None = None) -> DataFrame:
    """Deliver records in batches, write the receipts once to ``receipts_path``
    and return the written receipts (reading them never calls the processor).
    With a ``journal_folder``, each receipt is saved there too as soon as its batch is answered.

    ``records`` carry key, interval_start and attempt, their ``ts`` and the
    ``payload`` columns, which the processor gets."""
    spark = records.sparkSession
    ship_package(spark)
    fn = _runner(processor, job_name, payload, emit_rows=False, row_schema=None, journal_folder=journal_folder)
    needed = _columns(records, order, payload, ATTEMPT).withColumn(RECORD_MICROS, F.unix_micros("ts"))
    # The window sorts this way already, so the sort costs nothing; it states what the runner relies on.
    batches = in_batches(needed, batch_size, order).sortWithinPartitions(*ATTEMPT, *order)
    batches.mapInPandas(fn, schemas.DELIVERY_RECEIPTS).write.mode("errorifexists").parquet(receipts_path)
    return spark.read.schema(schemas.DELIVERY_RECEIPTS).parquet(receipts_path)


def slotted(attempts: DataFrame) -> DataFrame:
    """Add the slot of each interval.

    The intervals of a single key have nothing to share and get slots of their own. Those of several keys
    share slots as wide as the longest interval. Much shorter ones share narrower slots, so that one very long
    interval doesn't put all work into a few tasks. For each width, a record is in two slots at most."""
    begin = F.unix_micros("interval_start")
    length = F.unix_micros("interval_end") - begin
    filled = attempts.where("interval_end > interval_start")
    longest, keys = filled.agg(F.max(length), F.count_distinct(*KEY)).first()
    if keys <= 1:
        return filled.withColumn(SLOT, begin.cast("string"))
    divided = F.floor(F.log(float(SLOT_WIDTHS), F.lit(longest) / length))
    number = F.floor(begin * F.pow(F.lit(float(SLOT_WIDTHS)), divided) / F.lit(longest))
    return filled.withColumn(SLOT, F.concat_ws("/", "data_type", divided.cast("string"), number.cast("string")))


def in_slots(records: DataFrame, by_slot: DataFrame) -> DataFrame:
    """The records of each slot, from the first time that one of its intervals needs."""
    begin = F.greatest("interval_start", F.col("last_event.ts"))  # skips nulls
    # Without a limit on their arrival in one interval, the slot takes all.
    arrived_by = F.when(F.count("arrived_by") == F.count(F.lit(1)), F.max("arrived_by"))
    slots = by_slot.groupBy("data_type", SLOT).agg(
        F.min(begin).alias("interval_start"), F.max("interval_end").alias("interval_end"), arrived_by.alias("arrived_by")
    )
    placed = intervals.records_for_intervals(records, slots, on=["data_type"])
    if "ingested_at" in records.columns:
        placed = placed.where(F.col("arrived_by").isNull() | (F.col("ingested_at") <= F.col("arrived_by")))
    return placed


def _filler(field: T.StructField) -> Column:
    """Numbers and booleans stay what they are in pandas only beside values, not beside nulls."""
    plain = isinstance(field.dataType, (T.IntegralType, T.FractionalType, T.BooleanType)) and not isinstance(field.dataType, T.DecimalType)
    return (F.lit(0) if plain else F.lit(None)).cast(field.dataType).alias(field.name)


def deliver_shared(records: DataFrame, attempts: DataFrame, processor: Processor, job_name: str, batch_size: int, order: list[str],
                   payload: list[str], receipts_path: str, journal_folder: str | None = None) -> DataFrame:
    """Like :func:`deliver`, but ``records`` of a ``data_type`` are moved once for all ``attempts`` that need them.

    ``attempts`` has key, interval_start, interval_end, attempt, the event after which to go on
    (``last_event``, or null) and the time by which records must have arrived (``arrived_by``, or null)."""
    if batch_size <= 0:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    spark = records.sparkSession
    ship_package(spark)
    by_slot = slotted(attempts)
    arrived = F.coalesce(F.unix_micros("ingested_at"), F.lit(NEVER)) if "ingested_at" in records.columns else F.lit(0).cast("long")
    needed = in_slots(records, by_slot).select(
        SLOT, *dict.fromkeys([*order, *payload]), F.unix_micros("ts").alias(RECORD_MICROS), arrived.alias(ARRIVED_MICROS), F.lit(None).cast("string").alias(DUE)
    )
    due = F.struct(
        *KEY, "attempt", F.unix_micros("interval_start").alias(START_MICROS), F.unix_micros("interval_end").alias("end"),
        F.unix_micros("last_event.ts").alias("after"), F.col("last_event.event_id").alias("after_id"), F.unix_micros("arrived_by").alias("arrived_by"),
    )
    own = {SLOT: F.col(SLOT), DUE: F.to_json(due).alias(DUE)}
    # Their missing time puts the rows of the intervals before all records.
    rows = needed.union(by_slot.select(*[own.get(field.name, _filler(field)) for field in needed.schema]))
    placed = rows.withColumn(PLACE, F.dense_rank().over(Window.partitionBy(SLOT).orderBy(*order))).sortWithinPartitions(SLOT, *order)
    fn = _runner(processor, job_name, payload, emit_rows=False, row_schema=None, journal_folder=journal_folder, shared_size=batch_size)
    placed.mapInPandas(fn, schemas.DELIVERY_RECEIPTS).write.mode("errorifexists").parquet(receipts_path)
    return spark.read.schema(schemas.DELIVERY_RECEIPTS).parquet(receipts_path)


def shared_counts(records: DataFrame, attempts: DataFrame, order: list[str]) -> DataFrame:
    """``n`` records of every interval of ``attempts`` as a whole, copies once; the ids are moved once for all of them."""
    by_slot = slotted(attempts.withColumn("last_event", F.lit(None).cast(schemas.LAST_EVENT)))
    arrived = F.col("ingested_at") if "ingested_at" in records.columns else F.lit(None).cast("timestamp")
    once = in_slots(records, by_slot).groupBy(SLOT, *order).agg(F.min(arrived).alias("_arrived"))
    held = once.join(by_slot.select(SLOT, *INTERVAL, "interval_end", "arrived_by"), on=SLOT).where(
        (F.col("ts") >= F.col("interval_start")) & (F.col("ts") < F.col("interval_end"))
        & (F.col("arrived_by").isNull() | (F.col("_arrived") <= F.col("arrived_by")))
    )
    return held.groupBy(*INTERVAL).agg(F.count(F.lit(1)).alias("n"))


def apply_processor(batches: DataFrame, processor: Processor, job_name: str, order: list[str],
                    payload: list[str], row_schema: T.StructType) -> DataFrame:
    """Rows the processor emits for each batch, tagged with its reported name
    and version. ``row_schema`` starts with processor_name and
    processor_version, followed by the columns the processor's rows carry.

    The rows are written once and read back, so using the result again doesn't
    call the processor again. Batches are independent here and spread over all
    tasks, a hot interval's too. A batch that fails is retried with its task and in
    the end fails the job: the result is whole or there is none."""
    spark = batches.sparkSession
    ship_package(spark)
    fn = _runner(processor, job_name, payload, emit_rows=True, row_schema=row_schema)
    placed = _columns(batches, order, payload, BATCH).repartition(*BATCH).sortWithinPartitions(*BATCH, *order)
    path = f"{new_run_dir(spark, 'processor-rows')}/rows"
    placed.mapInPandas(fn, row_schema).write.parquet(path)
    return spark.read.schema(row_schema).parquet(path)


def with_attempt(batches: DataFrame, attempt: int | str = 1) -> DataFrame:
    value = F.lit(attempt).cast("long") if isinstance(attempt, int) else F.col(attempt).cast("long")
    return batches.withColumn("attempt", value)
