"""Which finished intervals have other records now than when they were last sent.

The ids of an interval's records are summed up in a digest that doesn't depend on their order, so
partial digests of many tasks add up. Digests are kept in a table of their own beside the ledger, one
row per sent interval and ledger revision; as in the ledger, the highest revision counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import intervals

INTERVAL = [*schemas.KEY, "interval_start"]
DIGESTS = ", ".join(f"{name} {'timestamp' if name == 'interval_start' else 'string'}" for name in INTERVAL) + ", revision long, digest string"


class DigestStore:
    """Digests of sent intervals in the folder ``path``; only ever appended to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], DIGESTS).write.mode("append").parquet(path)

    def current(self) -> DataFrame:
        rows = self.spark.read.schema(DIGESTS).parquet(self.path)
        return rows.groupBy(*INTERVAL).agg(F.max_by("digest", "revision").alias("digest"))

    def append(self, rows: DataFrame) -> None:
        rows.select(*INTERVAL, "revision", "digest").write.mode("append").parquet(self.path)


def interval_digests(records: DataFrame, state: DataFrame, ids: list[str], data_type: str) -> DataFrame:
    """``state`` with the ``digest`` of each interval's distinct record ids. Reads ids and times only."""
    typed = records.select(*ids, "ts").withColumn("data_type", F.lit(data_type))
    placed = intervals.records_for_intervals(typed, state.select(*INTERVAL, "interval_end"), on=["data_type"])
    mark = F.xxhash64(*ids)
    sums = placed.select(*INTERVAL, *ids).distinct().groupBy(*INTERVAL).agg(
        F.concat_ws("-", F.count(F.lit(1)), F.sum(mark.cast("decimal(20,0)")), F.bit_xor(F.xxhash64(F.lit(1), *ids))).alias("digest")
    )
    return state.join(sums, on=INTERVAL, how="left").withColumn("digest", F.coalesce("digest", F.lit("0")))


def recheck(digested: DataFrame, sent: DataFrame, now) -> DataFrame:
    """New ledger rows for finished intervals: open if their digest differs from the one in ``sent``, else only checked ``now``."""
    before = sent.withColumnRenamed("digest", "_sent")
    finished = digested.where("processed").join(before, on=INTERVAL, how="left")
    return finished.withColumns({
        "processed": F.col("digest").eqNullSafe(F.col("_sent")), "updated_at": tf.ts_lit(now), "revision": F.col("revision") + 1,
    }).select(*schemas.LEDGER_COLUMNS)
