"""Receipt jobs: acknowledgement matching, checkpoints, outcomes, completion
and delivery-health reports over stored batch receipts and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.jobs import sql
from intervalflow.jobs.progress import _layered_store
from intervalflow.operators import checkpoints as cp
from intervalflow.operators import ledger
from intervalflow.sources import tables

KEY = schemas.KEY
INTERVAL = [*KEY, "interval_start"]
ATTEMPT = [*INTERVAL, "attempt"]

COMPLETE_NOW = "2025-03-05T00:00:00Z"


def _records(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts", *extra)
    messages = tables.placeable_messages(tables.read_messages(spark, folder), *schemas.MESSAGE_ID, "ts", *extra)
    return cp.typed_records(events, messages, *extra)


def _inputs(spark: SparkSession, folder: str):
    receipts = cp.unique_receipts(tables.read_receipts(spark, folder))
    current = ledger.current_state(tables.read_ledger_table(spark, folder))
    return receipts, current


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    receipts, current = _inputs(spark, folder)
    return cp.match_acks(receipts, current, _records(spark, folder))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return cp.typed_records(None, tables.placeable_messages(tables.read_messages(spark, folder), *schemas.MESSAGE_ID, "ts"))


def _of_type(frame: DataFrame, data_type: str) -> DataFrame:
    return frame.where(F.col("data_type") == F.lit(data_type))


def matched_acks(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts whose acknowledged record lies in the batch they answer."""
    return _matched(spark, folder).select(*ATTEMPT, "batch_no", "record_id", "ts", "n_sent")


_KEYS = "processor_name, processor_version, data_type"
_ON_INTERVAL = " AND ".join(f"a.{c} = b.{c}" for c in INTERVAL)

_MATCH_CTE = f"""
cur AS ({sql.CURRENT_LEDGER}),
r AS ({sql.RECEIPTS}),
ro AS (
  SELECT r.*, c.interval_end,
         coalesce(sum(r.n_records) OVER (PARTITION BY r.processor_name, r.processor_version, r.data_type,
                                                   r.interval_start, r.attempt
                                      ORDER BY r.batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
  FROM r JOIN cur c ON r.processor_name = c.processor_name AND r.processor_version = c.processor_version
                   AND r.data_type = c.data_type AND r.interval_start = c.interval_start
),
ivl AS (SELECT DISTINCT {_KEYS}, interval_start, interval_end FROM ro),
ev AS (SELECT DISTINCT event_id, ts FROM test_events WHERE ts IS NOT NULL),
ms AS (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages WHERE ts IS NOT NULL),
evpos AS (
  SELECT i.processor_name, i.processor_version, i.data_type, i.interval_start, e.event_id, e.ts,
         row_number() OVER (PARTITION BY i.processor_name, i.processor_version, i.data_type, i.interval_start
                            ORDER BY e.ts, e.event_id) AS pos
  FROM ivl i JOIN ev e ON i.data_type = 'EVENTS' AND e.ts >= i.interval_start AND e.ts < i.interval_end
),
mspos AS (
  SELECT i.processor_name, i.processor_version, i.data_type, i.interval_start,
         m.session_alias, m.direction, m.sequence, m.ts,
         row_number() OVER (PARTITION BY i.processor_name, i.processor_version, i.data_type, i.interval_start
                            ORDER BY m.ts, m.session_alias, m.direction NULLS FIRST, m.sequence) AS pos
  FROM ivl i JOIN ms m ON i.data_type <> 'EVENTS' AND m.ts >= i.interval_start AND m.ts < i.interval_end
),
matched AS (
  SELECT a.processor_name, a.processor_version, a.data_type, a.interval_start, a.attempt, a.batch_no,
         b.event_id AS record_id, b.ts, a.s + a.n_records AS n_sent,
         NULL::VARCHAR AS k_alias, NULL::VARCHAR AS k_direction, NULL::BIGINT AS k_sequence
  FROM ro a JOIN evpos b ON {_ON_INTERVAL} AND a.ack_event_id = b.event_id
  WHERE a.data_type = 'EVENTS' AND NOT a.handshake_required AND b.pos > a.s AND b.pos <= a.s + a.n_records
  UNION ALL
  SELECT a.processor_name, a.processor_version, a.data_type, a.interval_start, a.attempt, a.batch_no,
         {sql.MESSAGE_ID.replace("session_alias", "b.session_alias").replace("direction", "b.direction")
          .replace("sequence", "b.sequence")} AS record_id,
         b.ts, a.s + a.n_records AS n_sent, b.session_alias, b.direction, b.sequence
  FROM ro a JOIN mspos b ON {_ON_INTERVAL} AND a.ack_session_alias = b.session_alias
       AND a.ack_direction IS NOT DISTINCT FROM b.direction AND a.ack_sequence = b.sequence
  WHERE a.data_type <> 'EVENTS' AND NOT a.handshake_required AND b.pos > a.s AND b.pos <= a.s + a.n_records
)
"""

MATCHED_ACKS_SQL = f"""
WITH {_MATCH_CTE}
SELECT {_KEYS}, interval_start, attempt, batch_no, record_id, ts, n_sent FROM matched
"""


def event_checkpoint_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per events interval and attempt: the last matched acknowledgement."""
    receipts, current = _inputs(spark, folder)
    events = cp.typed_records(tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts"), None)
    return cp.event_checkpoints(cp.match_acks(_of_type(receipts, schemas.EVENTS), current, events))


EVENT_CHECKPOINT_ROWS_SQL = f"""
WITH {_MATCH_CTE}
SELECT {_KEYS}, interval_start, attempt, arg_max(ts, batch_no) AS last_ts,
       arg_max(record_id, batch_no) AS last_event_id, arg_max(n_sent, batch_no) AS n_sent
FROM matched WHERE data_type = 'EVENTS'
GROUP BY {_KEYS}, interval_start, attempt
"""


def session_checkpoint_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per messages interval, attempt and alias: the last acknowledged message."""
    receipts, current = _inputs(spark, folder)
    return cp.session_checkpoints(cp.match_acks(_of_type(receipts, schemas.MESSAGES), current, _messages(spark, folder)))


_SESSION_CTE = f"""
{_MATCH_CTE},
mm AS (SELECT * FROM matched WHERE data_type = 'MESSAGES'),
att AS (SELECT {_KEYS}, interval_start, attempt, arg_max(n_sent, batch_no) AS n_sent FROM mm GROUP BY ALL),
sc AS (
  SELECT m.processor_name, m.processor_version, m.data_type, m.interval_start, m.attempt,
         m.k_alias AS session_alias, arg_max(m.record_id, m.batch_no) AS message_id,
         date_trunc('second', arg_max(m.ts, m.batch_no)) AS ts,
         arg_max(m.k_direction, m.batch_no) AS direction, arg_max(m.k_sequence, m.batch_no) AS sequence,
         any_value(t.n_sent) AS n_sent
  FROM mm m JOIN att t ON m.processor_name = t.processor_name AND m.processor_version = t.processor_version
       AND m.data_type = t.data_type AND m.interval_start = t.interval_start AND m.attempt = t.attempt
  GROUP BY m.processor_name, m.processor_version, m.data_type, m.interval_start, m.attempt, m.k_alias
)
"""

SESSION_CHECKPOINT_ROWS_SQL = f"WITH {_SESSION_CTE} SELECT * FROM sc"


def merged_session_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Open messages intervals with their session lists updated from the latest attempt.

    The merged lists are appended to a ledger layered over the given one as new
    revisions; the result lists the merged lists and counts.
    """
    receipts, current = _inputs(spark, folder)
    receipts = _of_type(receipts, schemas.MESSAGES)
    matched = cp.match_acks(receipts, current, _messages(spark, folder))
    sessions = cp.session_checkpoints(matched)
    top = receipts.groupBy(*INTERVAL).agg(F.max("attempt").alias("attempt"))
    latest = sessions.join(top, on=ATTEMPT, how="left_semi")
    merged = cp.merge_session_checkpoints(current, latest)
    store = _layered_store(spark, folder, "sessions")
    revisions = current.join(merged.withColumnsRenamed({"last_messages": "_lm", "n_sent": "_ns"}), on=INTERVAL)
    store.append(
        revisions.withColumns(
            {"last_messages": F.col("_lm"), "n_sent": F.col("_ns"), "revision": F.col("revision") + 1}
        )
    )
    return store.appended().select(*INTERVAL, "last_messages", "n_sent")


MERGED_SESSION_CHECKPOINTS_SQL = f"""
WITH {_SESSION_CTE},
top AS (SELECT {_KEYS}, interval_start, max(attempt) AS attempt FROM r GROUP BY ALL),
scl AS (SELECT sc.* FROM sc JOIN top USING ({_KEYS}, interval_start, attempt)),
opn AS (SELECT * FROM cur WHERE NOT processed AND data_type = 'MESSAGES'),
touched AS (SELECT DISTINCT {_KEYS}, interval_start FROM scl JOIN opn USING ({_KEYS}, interval_start)),
exploded AS (
  SELECT {_KEYS}, interval_start, unnest(last_messages) AS e, generate_subscripts(last_messages, 1) AS pos
  FROM opn JOIN touched USING ({_KEYS}, interval_start)
),
old AS (SELECT {_KEYS}, interval_start, e.session_alias AS alias, arg_max(e, pos) AS entry FROM exploded GROUP BY ALL),
new AS (
  SELECT {_KEYS}, interval_start, session_alias AS alias,
         struct_pack(session_alias := session_alias, message_id := message_id, ts := ts,
                     direction := direction, sequence := sequence) AS entry, n_sent
  FROM scl JOIN touched USING ({_KEYS}, interval_start)
),
merged AS (
  SELECT {_KEYS}, interval_start, alias, coalesce(new.entry, old.entry) AS entry
  FROM new FULL JOIN old USING ({_KEYS}, interval_start, alias)
)
SELECT {_KEYS}, interval_start, list(entry ORDER BY alias) AS last_messages,
       (SELECT max(n.n_sent) FROM new n WHERE n.processor_name = merged.processor_name
          AND n.processor_version = merged.processor_version AND n.data_type = merged.data_type
          AND n.interval_start = merged.interval_start) AS n_sent
FROM merged GROUP BY {_KEYS}, interval_start
"""


def resumable_events(spark: SparkSession, folder: str) -> DataFrame:
    """For each open events interval, its events after the stored checkpoint."""
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts")
    current = ledger.current_state(tables.read_ledger_table(spark, folder))
    resumed = cp.resume_events(cp.typed_records(events, None), current)
    return resumed.select(*INTERVAL, F.col("_k1").alias("event_id"), "ts")


RESUMABLE_EVENTS_SQL = f"""
WITH cur AS ({sql.CURRENT_LEDGER}),
ev AS (SELECT DISTINCT event_id, ts FROM test_events WHERE ts IS NOT NULL)
SELECT c.processor_name, c.processor_version, c.data_type, c.interval_start, e.event_id, e.ts
FROM cur c JOIN ev e ON e.ts >= c.interval_start AND e.ts < c.interval_end
WHERE c.data_type = 'EVENTS' AND NOT c.processed
  AND (c.last_event IS NULL OR e.ts > c.last_event.ts
       OR (e.ts = c.last_event.ts AND e.event_id > c.last_event.event_id))
"""


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempted interval classified as complete, retry, superseded or failed."""
    return cp.delivery_outcomes(cp.unique_receipts(tables.read_receipts(spark, folder)))


OUTCOMES_SQL = f"""
WITH r AS ({sql.RECEIPTS}),
d AS (
  SELECT {_KEYS}, interval_start, attempt, count(DISTINCT batch_no) AS n_batches,
         min(batch_no) FILTER (WHERE error IS NOT NULL OR handshake_required) AS decided_batch
  FROM r GROUP BY ALL
),
x AS (
  SELECT d.*, r.error, r.reply_name, r.reply_version
  FROM d LEFT JOIN r ON d.processor_name = r.processor_name AND d.processor_version = r.processor_version
   AND d.data_type = r.data_type AND d.interval_start = r.interval_start AND d.attempt = r.attempt
   AND d.decided_batch = r.batch_no
),
o AS (
  SELECT *, CASE WHEN decided_batch IS NULL THEN 'complete'
                 WHEN error IS NOT NULL THEN 'failed'
                 WHEN reply_name = processor_name AND reply_version = processor_version THEN 'retry'
                 ELSE 'superseded' END AS outcome
  FROM x
)
SELECT {_KEYS}, interval_start, attempt, n_batches, outcome, decided_batch,
       CASE WHEN outcome = 'superseded' THEN reply_name END AS new_name,
       CASE WHEN outcome = 'superseded' THEN reply_version END AS new_version
FROM o
"""


def completed_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """New processed revisions for open intervals whose latest attempt was clean, appended."""
    receipts, current = _inputs(spark, folder)
    rows = cp.complete_intervals(current, receipts, _records(spark, folder), COMPLETE_NOW)
    store = _layered_store(spark, folder, "complete")
    store.append(rows)
    return store.appended()


COMPLETED_INTERVALS_SQL = f"""
WITH cur AS ({sql.CURRENT_LEDGER}),
r AS ({sql.RECEIPTS}),
top AS (SELECT {_KEYS}, interval_start, max(attempt) AS attempt FROM r GROUP BY ALL),
dirty AS (SELECT {_KEYS}, interval_start, attempt, bool_or(handshake_required OR error IS NOT NULL) AS d
          FROM r GROUP BY ALL),
clean AS (SELECT top.* FROM top JOIN dirty USING ({_KEYS}, interval_start, attempt) WHERE NOT dirty.d),
done AS (SELECT c.* FROM cur c JOIN clean USING ({_KEYS}, interval_start) WHERE NOT c.processed),
ev AS (SELECT DISTINCT event_id, ts FROM test_events WHERE ts IS NOT NULL),
ms AS (SELECT DISTINCT session_alias, direction, sequence, ts FROM session_messages WHERE ts IS NOT NULL),
cnt AS (
  SELECT d.processor_name, d.processor_version, d.data_type, d.interval_start,
         (SELECT count(*) FROM ev WHERE d.data_type = 'EVENTS' AND ev.ts >= d.interval_start
                                    AND ev.ts < d.interval_end)
       + (SELECT count(*) FROM ms WHERE d.data_type = 'MESSAGES' AND ms.ts >= d.interval_start
                                    AND ms.ts < d.interval_end) AS n
  FROM done d
)
SELECT {_KEYS}, interval_start, interval_end, {sql.ts("2025-03-05 00:00:00")} AS updated_at, true AS processed,
       CASE WHEN data_type = 'EVENTS' THEN NULL ELSE last_event END AS last_event, last_messages, n_sent,
       n AS n_records, revision + 1 AS revision
FROM done JOIN cnt USING ({_KEYS}, interval_start)
"""


def ack_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: batches, acknowledged, matched, handshake and error receipts."""
    receipts, current = _inputs(spark, folder)
    matched = cp.match_acks(receipts, current, _records(spark, folder))
    n_matched = matched.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_matched"))
    acked = F.col("ack_event_id").isNotNull() | (
        F.col("ack_session_alias").isNotNull() & F.col("ack_sequence").isNotNull()
    )
    per_key = receipts.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(acked).alias("n_acked"),
        F.count_if(F.col("handshake_required")).alias("n_handshake"),
        F.count_if(F.col("error").isNotNull()).alias("n_error"),
    )
    return per_key.join(n_matched, on=KEY, how="left").select(
        *KEY,
        "n_batches",
        "n_acked",
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        "n_handshake",
        "n_error",
    )


ACK_COVERAGE_SQL = f"""
WITH {_MATCH_CTE},
nm AS (SELECT {_KEYS}, count(*) AS n FROM matched GROUP BY ALL)
SELECT r.processor_name, r.processor_version, r.data_type, count(*) AS n_batches,
       count(*) FILTER (WHERE ack_event_id IS NOT NULL
                        OR (ack_session_alias IS NOT NULL AND ack_sequence IS NOT NULL)) AS n_acked,
       coalesce(any_value(nm.n), 0) AS n_matched,
       count(*) FILTER (WHERE handshake_required) AS n_handshake,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_error
FROM r LEFT JOIN nm ON r.processor_name = nm.processor_name AND r.processor_version = nm.processor_version
     AND r.data_type = nm.data_type
GROUP BY r.processor_name, r.processor_version, r.data_type
"""


def orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts whose interval has no ledger row at all for that key."""
    receipts = cp.unique_receipts(tables.read_receipts(spark, folder))
    known = tables.read_ledger_table(spark, folder).select(*INTERVAL).distinct()
    lost = receipts.join(known, on=INTERVAL, how="left_anti")
    return lost.groupBy(*INTERVAL).agg(
        F.count(F.lit(1)).alias("n_receipts"), F.min("received_at").alias("first_received")
    )


ORPHANS_SQL = f"""
WITH r AS ({sql.RECEIPTS})
SELECT {_KEYS}, interval_start, count(*) AS n_receipts, min(received_at) AS first_received
FROM r ANTI JOIN interval_ledger l USING ({_KEYS}, interval_start)
GROUP BY ALL
"""


def redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per interval: attempts and records sent beyond the latest attempt."""
    receipts = cp.unique_receipts(tables.read_receipts(spark, folder))
    per_attempt = receipts.groupBy(*ATTEMPT).agg(
        F.sum("n_records").alias("_sent"), F.count(F.lit(1)).alias("_batches")
    )
    per_interval = per_attempt.groupBy(*INTERVAL).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("_sent").alias("n_sent_total"),
        F.max_by("_sent", "attempt").alias("n_sent_last"),
        F.sum("_batches").alias("n_batches"),
    )
    return per_interval.select(
        *INTERVAL,
        F.col("attempts").cast("long"),
        F.col("n_sent_total").cast("long"),
        F.col("n_sent_last").cast("long"),
        (F.col("n_sent_total") - F.col("n_sent_last")).cast("long").alias("n_resent"),
        F.col("n_batches").cast("long"),
    )


REDELIVERY_SQL = f"""
WITH r AS ({sql.RECEIPTS}),
top AS (SELECT {_KEYS}, interval_start, max(attempt) AS top_attempt FROM r GROUP BY ALL)
SELECT {_KEYS}, interval_start, count(DISTINCT attempt) AS attempts,
       CAST(sum(n_records) AS BIGINT) AS n_sent_total,
       CAST(sum(n_records) FILTER (WHERE attempt = top_attempt) AS BIGINT) AS n_sent_last,
       CAST(sum(n_records) - sum(n_records) FILTER (WHERE attempt = top_attempt) AS BIGINT) AS n_resent,
       count(*) AS n_batches
FROM r JOIN top USING ({_KEYS}, interval_start)
GROUP BY {_KEYS}, interval_start
"""


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily per-key delivery health from the receipts."""
    receipts = cp.unique_receipts(tables.read_receipts(spark, folder))
    changed = F.col("handshake_required") & ~F.coalesce(
        (F.col("reply_name") == F.col("processor_name")) & (F.col("reply_version") == F.col("processor_version")),
        F.lit(False),
    )
    return receipts.groupBy(*KEY, tf.utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("n_records").cast("long").alias("n_records"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"),
        F.count_if(F.col("handshake_required")).alias("n_handshakes"),
        F.count_if(changed).alias("n_identity_changes"),
    )


ERROR_SUMMARY_SQL = f"""
WITH r AS ({sql.RECEIPTS})
SELECT {_KEYS}, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n_batches,
       CAST(sum(n_records) AS BIGINT) AS n_records,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_errors,
       count(*) FILTER (WHERE handshake_required) AS n_handshakes,
       count(*) FILTER (WHERE handshake_required AND NOT coalesce(reply_name = processor_name
                        AND reply_version = processor_version, false)) AS n_identity_changes
FROM r GROUP BY ALL
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per finished interval, records that arrived after it was completed."""
    current = ledger.current_state(tables.read_ledger_table(spark, folder))
    finished = current.where(F.col("processed")).select(*INTERVAL, "interval_end", "updated_at")
    from intervalflow.operators import intervals

    placed = intervals.records_for_intervals(_records(spark, folder, "ingested_at"), finished, on=["data_type"])
    late = F.col("ingested_at") > F.col("updated_at")
    per = placed.groupBy(*INTERVAL).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, tf.seconds_between("ingested_at", "interval_end"))).alias("max_delay_seconds"),
    )
    return per.where(F.col("n_late") > 0)


LATE_ARRIVALS_SQL = f"""
WITH cur AS ({sql.CURRENT_LEDGER}),
fin AS (SELECT * FROM cur WHERE processed),
rec AS (
  SELECT 'EVENTS' AS data_type, ts, ingested_at
  FROM (SELECT DISTINCT event_id, ts, ingested_at FROM test_events WHERE ts IS NOT NULL)
  UNION ALL
  SELECT 'MESSAGES', ts, ingested_at
  FROM (SELECT DISTINCT session_alias, direction, sequence, ts, ingested_at FROM session_messages
        WHERE ts IS NOT NULL)
)
SELECT f.processor_name, f.processor_version, f.data_type, f.interval_start, count(*) AS n_records,
       count(*) FILTER (WHERE r.ingested_at > f.updated_at) AS n_late,
       max(epoch(r.ingested_at - f.interval_end)) FILTER (WHERE r.ingested_at > f.updated_at) AS max_delay_seconds
FROM fin f JOIN rec r ON r.data_type = f.data_type AND r.ts >= f.interval_start AND r.ts < f.interval_end
GROUP BY f.processor_name, f.processor_version, f.data_type, f.interval_start
HAVING count(*) FILTER (WHERE r.ingested_at > f.updated_at) > 0
"""
