"""Loading raw record files into clean, day-partitioned tables.

Files are read with the declared schema, never an inferred one. Rows that can
never be placed in an interval go to a quarantine table with a reason. Good
rows are de-duplicated by record id and appended to the clean table
partitioned by the UTC day of ``ts``; rows whose id the table already holds
are skipped, so loading the same files again adds nothing. The existing-row
test joins on (day, id), which lets Spark prune the clean table to the days
present in the new load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervalflow import schemas
from intervalflow.functions import time as tf

DIRECTIONS = ("FIRST", "SECOND")


def _with_day(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("day", T.DateType())])


def _quarantine_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("reason", T.StringType())])


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str | None) -> DataFrame:
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _load(spark: SparkSession, raw: DataFrame, schema: T.StructType, id_cols: list[str],
          bad_reason: Column, table_path: str, quarantine_path: str) -> DataFrame:
    clean_schema = _with_day(schema)
    existing = _ensure_table(spark, table_path, clean_schema, "day")
    held = _ensure_table(spark, quarantine_path, _quarantine_schema(schema), None)

    tagged = raw.withColumn("reason", bad_reason)
    bad = tagged.where(F.col("reason").isNotNull()).dropDuplicates([*id_cols, "reason"])
    same = [bad[c].eqNullSafe(held[c]) for c in id_cols] + [bad["reason"] == held["reason"]]
    new_bad = bad.join(held, on=same, how="left_anti")
    new_bad.write.mode("append").parquet(quarantine_path)

    good = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates(id_cols)
    good = good.withColumn("day", tf.utc_date("ts"))
    # Only the clean table's partitions for the days in this load can hold a
    # row of it. The day list is bounded by the calendar, not by the rows, and
    # naming it prunes the existing table to those partitions.
    days = [r["day"] for r in good.select("day").distinct().collect()]
    held_days = existing.where(F.col("day").isin(days)) if days else existing.limit(0)
    new_good = good.join(held_days.select("day", *id_cols), on=["day", *id_cols], how="left_anti")
    new_good.select(*[f.name for f in clean_schema.fields]).write.mode("append").partitionBy("day").parquet(table_path)
    return spark.read.schema(clean_schema).parquet(table_path)


def ingest_test_events(spark: SparkSession, source_paths: list[str], table_path: str,
                       quarantine_path: str) -> DataFrame:
    """Load event files; quarantine rows without ``ts``; return the clean table."""
    raw = spark.read.schema(schemas.TEST_EVENTS).parquet(*source_paths)
    reason = F.when(F.col("ts").isNull(), F.lit("null ts"))
    return _load(spark, raw, schemas.TEST_EVENTS, schemas.EVENT_ID, reason, table_path, quarantine_path)


def ingest_session_messages(spark: SparkSession, source_paths: list[str], table_path: str,
                            quarantine_path: str) -> DataFrame:
    """Load message files; quarantine rows without ``ts`` or a valid direction."""
    raw = spark.read.schema(schemas.SESSION_MESSAGES).parquet(*source_paths)
    reason = F.when(F.col("ts").isNull(), F.lit("null ts")).when(
        ~F.coalesce(F.col("direction").isin(*DIRECTIONS), F.lit(False)), F.lit("invalid direction")
    )
    return _load(spark, raw, schemas.SESSION_MESSAGES, schemas.MESSAGE_ID, reason, table_path, quarantine_path)
