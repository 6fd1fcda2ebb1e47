"""Coverage jobs: whether test events point at messages the feeder can deliver,
and how far each processor version has progressed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.jobs import sql
from intervalflow.operators import intervals, ledger
from intervalflow.sources import tables

SIX_HOURS = dt.timedelta(hours=6)
SPAN_START = "2025-02-03T00:30:00Z"
SPAN_END = "2025-02-17T00:00:00Z"


def attached_message_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per 6-hour interval of two weeks: events, message ids they attach, and how
    many of those ids name a message that exists.

    The attached ids are exploded (empty lists produce nothing) and matched to
    the distinct message ids with a left join; both sides are keyed by the id
    text, which spreads evenly over the shuffle.
    """
    events = tables.placeable_events(tables.read_events(spark, folder), "event_id", "ts", "attached_message_ids")
    placed = intervals.assign_intervals(events, SPAN_START, SPAN_END, SIX_HOURS)
    grid = intervals.tile_range(spark, SPAN_START, SPAN_END, SIX_HOURS)
    per_events = placed.groupBy("interval_start").agg(F.count(F.lit(1)).alias("n_events"))
    attached = placed.select("interval_start", F.explode("attached_message_ids").alias("message_id"))
    known = tables.read_messages(spark, folder).select(tables.message_id().alias("message_id")).where(
        F.col("message_id").isNotNull()
    ).distinct().withColumn("_known", F.lit(1))
    matched = attached.join(known, on="message_id", how="left")
    per_ids = matched.groupBy("interval_start").agg(
        F.count(F.lit(1)).alias("n_attached"), F.count("_known").alias("n_resolved")
    )
    return (
        grid.join(per_events, on="interval_start", how="left")
        .join(per_ids, on="interval_start", how="left")
        .select(
            "interval_start",
            "interval_end",
            F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
            F.coalesce("n_attached", F.lit(0)).cast("long").alias("n_attached"),
            F.coalesce("n_resolved", F.lit(0)).cast("long").alias("n_resolved"),
        )
    )


ATTACHED_MESSAGE_RESOLUTION_SQL = f"""
WITH ev AS (SELECT DISTINCT event_id, ts, attached_message_ids FROM test_events WHERE ts IS NOT NULL),
grid AS ({sql.grid("2025-02-03 00:30:00", "2025-02-17 00:00:00", 6, 56)}),
placed AS (
  SELECT g.interval_start, e.event_id, e.attached_message_ids
  FROM grid g JOIN ev e ON e.ts >= g.interval_start AND e.ts < g.interval_end
),
known AS (SELECT DISTINCT {sql.MESSAGE_ID} AS mid FROM session_messages WHERE {sql.MESSAGE_ID} IS NOT NULL),
att AS (SELECT interval_start, unnest(attached_message_ids) AS mid FROM placed),
a AS (
  SELECT att.interval_start, count(*) AS n_attached, count(known.mid) AS n_resolved
  FROM att LEFT JOIN known ON att.mid = known.mid GROUP BY att.interval_start
),
e AS (SELECT interval_start, count(*) AS n_events FROM placed GROUP BY interval_start)
SELECT g.interval_start, g.interval_end, coalesce(e.n_events, 0) AS n_events,
       coalesce(a.n_attached, 0) AS n_attached, coalesce(a.n_resolved, 0) AS n_resolved
FROM grid g LEFT JOIN e USING (interval_start) LEFT JOIN a USING (interval_start)
"""


def version_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per processor name, data type and version: intervals, processed intervals,
    the end of the last processed one, and the share of the best version's
    processed count, to see how far a new version has caught up."""
    current = ledger.current_state(tables.read_ledger_table(spark, folder))
    per_version = current.groupBy(*schemas.KEY).agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(F.col("processed")).alias("n_processed"),
        F.max(F.when(F.col("processed"), F.col("interval_end"))).alias("processed_until"),
    )
    family = Window.partitionBy("processor_name", "data_type")
    best = F.max("n_processed").over(family)
    return per_version.withColumn(
        "share_of_best", F.when(best > 0, F.col("n_processed") / best).otherwise(F.lit(0.0))
    )


VERSION_PROGRESS_SQL = f"""
WITH v AS (
  SELECT processor_name, processor_version, data_type, count(*) AS n_intervals,
         count(*) FILTER (WHERE processed) AS n_processed,
         max(interval_end) FILTER (WHERE processed) AS processed_until
  FROM ({sql.CURRENT_LEDGER})
  GROUP BY processor_name, processor_version, data_type
)
SELECT *, CASE WHEN max(n_processed) OVER (PARTITION BY processor_name, data_type) > 0
               THEN n_processed / max(n_processed) OVER (PARTITION BY processor_name, data_type)
               ELSE 0.0 END AS share_of_best
FROM v
"""
