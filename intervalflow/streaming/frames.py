"""Streaming ingestion of the provider's reply frames.

Each micro-batch of frames is unwrapped into records (keep-alive frames are
dropped); records without a time go to a quarantine table, events and
messages to tables of their own. Every table is written under the
micro-batch id with an overwrite of that id's folder, so a micro-batch that is
replayed after a restart from the stream checkpoint replaces its own output
instead of adding to it. The record view aggregates all written frames by
(kind, record id): the first frame carrying a record, its time and type, and
how many frames carried it. Because frame ids are unique and ordered, the
result does not depend on where micro-batch boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from intervalflow.sources.frames import frame_records

RECORD_FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("type", T.StringType()),
    ]
)
TABLES = ("events", "messages", "quarantine")


class FrameIngest:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        for name in TABLES:
            schema = RECORD_FRAMES if name != "quarantine" else T.StructType(
                [*RECORD_FRAMES.fields, T.StructField("reason", T.StringType())]
            )
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(self._folder(name, -1))

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch-{batch_id + 1:012d}"

    def foreach_batch(self, frames: DataFrame, batch_id: int) -> None:
        records = frame_records(frames)
        records.where(F.col("ts").isNull()).withColumn("reason", F.lit("null record time")).write.mode(
            "overwrite"
        ).parquet(self._folder("quarantine", batch_id))
        timed = records.where(F.col("ts").isNotNull())
        for kind, name in (("EVENT", "events"), ("MESSAGE", "messages")):
            timed.where(F.col("kind") == F.lit(kind)).write.mode("overwrite").parquet(self._folder(name, batch_id))

    def start_stream(self, frames: DataFrame, checkpoint_location: str, **trigger) -> StreamingQuery:
        writer = frames.writeStream.foreachBatch(self.foreach_batch).option("checkpointLocation", checkpoint_location)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def table(self, name: str) -> DataFrame:
        schema = RECORD_FRAMES if name != "quarantine" else T.StructType(
            [*RECORD_FRAMES.fields, T.StructField("reason", T.StringType())]
        )
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/batch-*")

    def records(self) -> DataFrame:
        """One row per (kind, record_id): first frame, its time and type, frame count."""
        frames = self.table("events").unionByName(self.table("messages")).dropDuplicates(["frame_id"])
        first = F.min_by(F.struct("frame_id", "ts", "type"), "frame_id")
        per = frames.groupBy("kind", "record_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("n_frames"))
        return per.select(
            "kind", "record_id", F.col("_f.ts").alias("ts"), F.col("_f.type").alias("type"),
            F.col("_f.frame_id").alias("first_frame_id"), "n_frames",
        )
