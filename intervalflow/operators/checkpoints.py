"""Acknowledgements, checkpoints, outcomes and completion from stored receipts.

A receipt answers one delivered batch. Its acknowledgement moves the
interval's checkpoint only when the acknowledged record lies in that very batch
and the receipt did not ask for a handshake. Batch ``b`` of an attempt holds
positions ``s + 1 .. s + n_records`` of the interval's records in record order,
where ``s`` is the number of records the attempt sent in earlier batches.

Events and messages share one typed record frame: ``data_type``, ``ts``, three
order columns ``_k1 .. _k3`` (event id; or alias, direction, sequence) and a
text ``record_id``. Its record order is ``(ts, _k1, _k2, _k3)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import batching, intervals
from intervalflow.sources.tables import message_id

KEY = schemas.KEY
INTERVAL = [*KEY, "interval_start"]
ATTEMPT = [*INTERVAL, "attempt"]
ORDER = ["ts", "_k1", "_k2", "_k3"]
RECEIPT_KEY = [*ATTEMPT, "batch_no"]


def typed_records(events: DataFrame | None, messages: DataFrame | None, *extra: str) -> DataFrame:
    """Events and messages as one frame with a common id and order."""
    parts = []
    if events is not None:
        parts.append(
            events.select(
                F.lit(schemas.EVENTS).alias("data_type"),
                "ts",
                F.col("event_id").alias("_k1"),
                F.lit(None).cast("string").alias("_k2"),
                F.lit(None).cast("long").alias("_k3"),
                F.col("event_id").alias("record_id"),
                *extra,
            )
        )
    if messages is not None:
        parts.append(
            messages.select(
                F.lit(schemas.MESSAGES).alias("data_type"),
                "ts",
                F.col("session_alias").alias("_k1"),
                F.col("direction").alias("_k2"),
                F.col("sequence").alias("_k3"),
                message_id().alias("record_id"),
                *extra,
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def unique_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with exact repeats removed (a receipt is identified by its batch)."""
    return receipts.dropDuplicates(RECEIPT_KEY)


def with_batch_offsets(receipts: DataFrame) -> DataFrame:
    """Add ``_s``: records the attempt sent before each batch, and ``n_sent = _s + n_records``.

    The window runs over receipts, one row per batch, never over records.
    """
    earlier = Window.partitionBy(*ATTEMPT).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    return receipts.withColumn("_s", F.coalesce(F.sum("n_records").over(earlier), F.lit(0)).cast("long")).withColumn(
        "n_sent", F.col("_s") + F.col("n_records")
    )


def _ack_keys() -> list[Column]:
    """The acknowledged record's order columns, as on the typed record frame."""
    is_event = F.col("data_type") == F.lit(schemas.EVENTS)
    return [
        F.when(is_event, F.col("ack_event_id")).otherwise(F.col("ack_session_alias")).alias("_a1"),
        F.when(is_event, F.lit(None).cast("string")).otherwise(F.col("ack_direction")).alias("_a2"),
        F.when(is_event, F.lit(None).cast("long")).otherwise(F.col("ack_sequence")).alias("_a3"),
    ]


def match_acks(receipts: DataFrame, current: DataFrame, records: DataFrame) -> DataFrame:
    """Receipts whose acknowledged record lies in the batch they answer.

    ``receipts`` are unique receipts; ``current`` the ledger's current state
    (bounds of each interval; receipts without an interval are ignored);
    ``records`` the typed record frame. Returns one row per matched receipt:
    key, interval_start, attempt, batch_no, record_id, ts, n_sent.

    The records of a data type are ranked once, however many keys and intervals
    they belong to. The interval starts take part in that ranking without being
    counted, so that a record's position in an interval is a difference of ranks.
    """
    bounds = current.select(*INTERVAL, "interval_end")
    offsets = with_batch_offsets(receipts).join(bounds, on=INTERVAL, how="inner")
    acks = offsets.where(~F.col("handshake_required")).select(
        *ATTEMPT, "interval_end", "batch_no", "_s", "n_sent", *_ack_keys()
    ).where(F.col("_a1").isNotNull())
    # Taken from the receipts alone: plans without a join below the ranking are shared between its two readers.
    starts = receipts.select("data_type", F.col("interval_start").alias("ts")).distinct().withColumn("_is_record", F.lit(False))
    line = records.select("data_type", *ORDER, F.lit(True).alias("_is_record"))
    ranked = batching.with_positions(
        line.unionByName(starts, allowMissingColumns=True), ["data_type"], ["ts", "_is_record", *ORDER[1:]], counted="_is_record"
    )
    before = ranked.where(~F.col("_is_record")).select(
        "data_type", F.col("ts").alias("interval_start"), F.col("position").alias("_before")
    )
    placed = ranked.where("_is_record").select(F.col("data_type").alias("_type"), *ORDER, "position")
    same_record = [F.col("data_type") == F.col("_type"), F.col("_a1") == F.col("_k1")]
    same_record += [F.col(f"_a{i}").eqNullSafe(F.col(f"_k{i}")) for i in (2, 3)]
    position = F.col("position") - F.col("_before")
    record_id = F.when(F.col("data_type") == F.lit(schemas.EVENTS), F.col("_k1")).otherwise(message_id("_k1", "_k2", "_k3"))
    return (
        acks.join(before, on=["data_type", "interval_start"], how="inner")
        .join(placed, on=same_record, how="inner")
        .where((F.col("ts") >= F.col("interval_start")) & (F.col("ts") < F.col("interval_end")))
        .where((position > F.col("_s")) & (position <= F.col("n_sent")))
        .select(*ATTEMPT, "batch_no", record_id.alias("record_id"), "ts", "n_sent", "_k1", "_k2", "_k3")
    )


def event_checkpoints(matched: DataFrame) -> DataFrame:
    """Per events interval and attempt: the matched acknowledgement of the highest batch."""
    events = matched.where(F.col("data_type") == F.lit(schemas.EVENTS))
    last = events.groupBy(*ATTEMPT).agg(
        F.max_by(F.struct("ts", "record_id", "n_sent"), "batch_no").alias("_c")
    )
    return last.select(
        *ATTEMPT,
        F.col("_c.ts").alias("last_ts"),
        F.col("_c.record_id").alias("last_event_id"),
        F.col("_c.n_sent").alias("n_sent"),
    )


def session_checkpoints(matched: DataFrame) -> DataFrame:
    """Per messages interval, attempt and alias: the alias's last acknowledged message.

    Direction is a value, not part of the grouping; the time is cut to whole
    seconds; ``n_sent`` is that of the attempt's highest matched batch.
    """
    msgs = matched.where(F.col("data_type") == F.lit(schemas.MESSAGES))
    per_alias = msgs.groupBy(*ATTEMPT, F.col("_k1").alias("session_alias")).agg(
        F.max_by(F.struct("record_id", "ts", "_k2", "_k3"), "batch_no").alias("_c"),
        F.max(F.struct("batch_no", "n_sent")).alias("_last"),
    )
    return per_alias.select(
        *ATTEMPT,
        "session_alias",
        F.col("_c.record_id").alias("message_id"),
        tf.truncate_to_second(F.col("_c.ts")).alias("ts"),
        F.col("_c._k2").alias("direction"),
        F.col("_c._k3").alias("sequence"),
        F.max("_last").over(Window.partitionBy(*ATTEMPT)).getField("n_sent").alias("n_sent"),
    )


def merge_session_checkpoints(current: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Upsert new per-alias checkpoints into each open messages interval's list.

    ``checkpoints`` has one row per (interval, session_alias) with the new
    entry and ``n_sent``. An alias with a new entry is replaced; others keep
    their stored entry (the last one if the stored list repeats an alias). The
    list is sorted by alias.

    The new entries are gathered once per interval (one aggregate over the
    checkpoints, whose size is bounded by the sessions of an interval) and
    merged into the stored list with array functions on that one row.
    """
    open_msgs = current.where(~F.col("processed") & (F.col("data_type") == F.lit(schemas.MESSAGES))).select(
        *INTERVAL, "last_messages"
    )
    fresh = checkpoints.groupBy(*INTERVAL).agg(
        F.collect_list(F.struct("session_alias", "message_id", "ts", "direction", "sequence")).alias("_new"),
        F.max("n_sent").alias("n_sent"),
    )
    joined = fresh.join(open_msgs, on=INTERVAL, how="inner")
    old = F.coalesce(F.col("last_messages"), F.array().cast(T.ArrayType(schemas.SESSION_CHECKPOINT)))
    # Of a stored list that repeats an alias, the last element counts.
    last_of_alias = F.filter(
        old,
        lambda x, i: ~F.exists(
            F.slice(old, i + 2, F.greatest(F.size(old), F.lit(1))),
            lambda y: y["session_alias"] == x["session_alias"],
        ),
    )
    new_aliases = F.transform("_new", lambda x: x["session_alias"])
    kept = F.filter(last_of_alias, lambda x: ~F.array_contains(new_aliases, x["session_alias"]))
    merged = F.array_sort(F.concat(kept, F.col("_new")))
    return joined.select(*INTERVAL, merged.alias("last_messages"), "n_sent")


def resume_events(records: DataFrame, current: DataFrame) -> DataFrame:
    """For each open events interval, its events after the stored checkpoint.

    Without a checkpoint, all of the interval's events. Records are matched to
    intervals with the bucketed range join.
    """
    open_events = current.where(~F.col("processed") & (F.col("data_type") == F.lit(schemas.EVENTS))).select(
        *INTERVAL, "interval_end", "last_event"
    )
    placed = intervals.records_for_intervals(records, open_events, on=["data_type"])
    cp = F.col("last_event")
    after = (
        cp.isNull()
        | (F.col("ts") > cp.getField("ts"))
        | ((F.col("ts") == cp.getField("ts")) & (F.col("_k1") > cp.getField("event_id")))
    )
    return placed.where(after)


def delivery_outcomes(receipts: DataFrame) -> DataFrame:
    """Classify each attempt: complete, failed, retry or superseded.

    The deciding receipt is the lowest batch with an error or a handshake
    request. An error means ``failed``; a handshake with the same name and
    version means ``retry``; any other reply (null included) ``superseded``.
    """
    deciding = F.col("error").isNotNull() | F.col("handshake_required")
    per_attempt = receipts.groupBy(*ATTEMPT).agg(
        F.count_distinct("batch_no").alias("n_batches"),
        F.min_by(
            F.struct("batch_no", "error", "handshake_required", "reply_name", "reply_version"),
            F.when(deciding, F.col("batch_no")),
        ).alias("_d"),
    )
    same = (F.col("_d.reply_name") == F.col("processor_name")) & (
        F.col("_d.reply_version") == F.col("processor_version")
    )
    outcome = (
        F.when(F.col("_d").isNull(), F.lit("complete"))
        .when(F.col("_d.error").isNotNull(), F.lit("failed"))
        .when(F.coalesce(same, F.lit(False)), F.lit("retry"))
        .otherwise(F.lit("superseded"))
    )
    classified = per_attempt.withColumn("outcome", outcome)
    superseded = F.col("outcome") == F.lit("superseded")
    return classified.select(
        *ATTEMPT,
        F.col("n_batches").cast("long").alias("n_batches"),
        "outcome",
        F.col("_d.batch_no").alias("decided_batch"),
        F.when(superseded, F.col("_d.reply_name")).alias("new_name"),
        F.when(superseded, F.col("_d.reply_version")).alias("new_version"),
    )


def latest_attempts(receipts: DataFrame) -> DataFrame:
    """Per interval, its highest attempt and whether that attempt was clean."""
    top = receipts.groupBy(*INTERVAL).agg(F.max("attempt").alias("attempt"))
    flags = receipts.groupBy(*ATTEMPT).agg(
        F.bool_or(F.col("handshake_required") | F.col("error").isNotNull()).alias("_dirty")
    )
    return top.join(flags, on=ATTEMPT, how="inner").select(*ATTEMPT, (~F.col("_dirty")).alias("clean"))


def record_counts(records: DataFrame, interval_rows: DataFrame) -> DataFrame:
    """Per ledger interval: records of its data type inside its bounds.

    A partial aggregate after the bucketed range join; a hot interval is
    combined map-side, so no task receives its records.
    """
    placed = intervals.records_for_intervals(records, interval_rows.select(*INTERVAL, "interval_end"), on=["data_type"])
    return placed.groupBy(*INTERVAL).agg(F.count(F.lit(1)).alias("_n"))


def complete_intervals(current: DataFrame, receipts: DataFrame, records: DataFrame, now) -> DataFrame:
    """New revisions for open intervals whose latest attempt finished cleanly.

    Processed true, ``n_records`` = the interval's records, event checkpoint
    cleared, session list kept. Intervals without receipts yield nothing.
    """
    clean = latest_attempts(receipts).where(F.col("clean")).select(*INTERVAL)
    done = current.where(~F.col("processed")).join(clean, on=INTERVAL, how="inner")
    counts = record_counts(records, done)
    out = done.join(counts, on=INTERVAL, how="left").withColumns(
        {
            "processed": F.lit(True),
            "updated_at": tf.ts_lit(now),
            "revision": F.col("revision") + 1,
            "n_records": F.coalesce(F.col("_n"), F.lit(0)).cast("long"),
            "last_event": F.when(F.col("data_type") == F.lit(schemas.EVENTS), F.lit(None).cast(schemas.LAST_EVENT))
            .otherwise(F.col("last_event")),
        }
    )
    return out.select(*schemas.LEDGER_COLUMNS)
