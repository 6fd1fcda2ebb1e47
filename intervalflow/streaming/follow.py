"""Open-ended processing of a record stream: the follow job.

Records arrive as a Structured Streaming source. Each micro-batch is handled in
``foreachBatch``:

1. its rows are staged by the day of their time and the micro-batch id. A replayed
   micro-batch replaces its own rows, so it adds no duplicates;
2. the clock advances;
3. every full interval that has settled, ``lag`` after its end, is registered, delivered
   once with exactly the records that had arrived by then, and completed in the ledger.
   One pass settles all of them, however far the clock has moved: each interval carries
   its own cut-off time, which is also the time of its ledger revision;
4. rows that can't be delivered any more are written to the late table, since follow mode
   never reopens an interval.

Settling is the backfill pass in open-ended mode, so receipts are written once
and the ledger gets one revision per completed interval. A stream restarted
from its checkpoint replays at most the unfinished micro-batch; intervals
already completed are not due again, and an interval that was being delivered
resumes after its stored checkpoint. A pass reads only the staged days from the first
open interval on, so it doesn't slow down as the job goes on.

The clock follows the arrival times of the records. An interval settles once a later row
has arrived, as rows that arrive at the same time can still be in the next micro-batch.
With ``heartbeats`` the clock follows heartbeat rows instead, which carry nothing but an
arrival time: intervals settle at the first heartbeat that is due, with or without new
records. ``with_heartbeat`` adds such rows to a live stream. A processor with a method
``is_up(at)`` can say that it was down at a heartbeat; intervals then wait for the next
one. A ``clock`` function sets the time of every micro-batch instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from intervalflow import schemas
from intervalflow.functions import time as tf
from intervalflow.operators import delivery, intervals, ledger
from intervalflow.plans import backfill as bf
from intervalflow.plans.ledger_store import LedgerStore
from intervalflow.session import ship_package, stored_paths

KEY = schemas.KEY
ONE_MICROSECOND = dt.timedelta(microseconds=1)
DAY_MICROS = 86_400_000_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """The stream with a row a second that holds only the time, as its time of arrival."""
    beats = stream.sparkSession.readStream.format("rate").load()
    time = {"ingested_at": F.col("timestamp")}
    return stream.unionByName(beats.select(*[time.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in stream.schema]))


class Follower:
    """State and settling logic of one open-ended job over one data type."""

    def __init__(self, spark: SparkSession, root: str, processor: delivery.Processor, *, job_name: str,
                 data_type: str, start, length: dt.timedelta = dt.timedelta(hours=1),
                 lag: dt.timedelta = dt.timedelta(hours=1), batch_size: int = 300,
                 clock: Callable[[], dt.datetime] | None = None, heartbeats: bool = False,
                 journaled: bool = False, stored_ledgers: tuple[str, ...] = ()):
        bf.check_job(data_type, start, None, length, batch_size)
        self.spark = spark
        self.root = root.rstrip("/")
        self.processor = processor
        self.job_name = job_name
        self.data_type = data_type
        self.start = start
        self.length = length
        self.lag = lag
        self.batch_size = batch_size
        self.now = clock
        self.heartbeats = heartbeats
        self.journaled = journaled
        self.ids = schemas.EVENT_ID if data_type == schemas.EVENTS else schemas.MESSAGE_ID
        info = processor.connect(job_name)
        self.key = (info.name, info.version, data_type)
        self.store = LedgerStore(spark, f"{self.root}/ledger", stored_ledgers)
        self.log = bf.ReceiptLog(spark, f"{self.root}/receipts")
        self.source_schema = schemas.TEST_EVENTS if data_type == schemas.EVENTS else schemas.SESSION_MESSAGES
        self.late_schema = T.StructType([*self.source_schema.fields, T.StructField("interval_start", T.TimestampType())])
        # Empty first folders keep every table readable before the first micro-batch.
        for name, schema in (("late", self.late_schema), ("clock", "clock timestamp")):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(self._folder(name, -1))
        self._next_end: dt.datetime | None = None
        self._open_from: dt.datetime | None = None
        self._clock_us: int | None = None

    # -- tables -----------------------------------------------------------
    def _folder(self, name: str, batch_id: int) -> str:
        # Micro-batch ids start at 0; the folder numbered 0 holds the empty first table.
        return f"{self.root}/{name}/batch-{batch_id + 1:012d}"

    def _read(self, name: str, schema) -> DataFrame:
        folders = [f"{self.root}/{name}/batch-*"]
        if name == "late" and stored_paths(self.spark, f"{self.root}/read-late/batch-*"):
            folders.append(f"{self.root}/read-late/batch-*")
        return self.spark.read.schema(schema).parquet(*folders)

    def staged(self, start=None, end=None) -> DataFrame:
        """Staged records with a time in the days from ``start`` to ``end``, with the id of their micro-batch.

        Copies of a record are still there. Only the folders of these days are opened."""
        lo, hi = (None if at is None else tf.to_micros(at) // DAY_MICROS for at in (start, end))
        days = {path: int(path.rsplit("=", 1)[1]) for path in stored_paths(self.spark, f"{self.root}/staged/day=*")}
        chosen = [path for path, day in days.items() if (lo is None or day >= lo) and (hi is None or day <= hi)]
        schema = T.StructType([*self.source_schema.fields, T.StructField("batch", T.LongType())])
        if not chosen:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/staged").parquet(*chosen)
        return rows.select(*schema.names)

    def late(self) -> DataFrame:
        """Records that arrived after their interval settled, one row per id."""
        return self._read("late", self.late_schema).dropDuplicates(self.ids)

    def clock(self) -> dt.datetime | None:
        """The arrival clock: the largest ``ingested_at`` staged so far.

        Kept in memory while the job runs; after a restart it is read once
        from the stored per-micro-batch clock rows.
        """
        if self._clock_us is None:
            rows = self._read("clock", "clock timestamp").agg(F.unix_micros(F.max("clock")).alias("c")).collect()
            self._clock_us = rows[0]["c"] if rows else None
        if self._clock_us is None:
            return None
        return EPOCH + dt.timedelta(microseconds=self._clock_us)

    # -- micro-batches ----------------------------------------------------
    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Read several times here: kept in memory for the duration of this call only.
        batch.persist()
        try:
            rows = batch.where(F.col("ts").isNotNull()).select(*self.source_schema.names)
            day = F.floor(tf.micros("ts") / DAY_MICROS)
            rows.withColumns({"day": day, "batch": F.lit(batch_id)}).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{self.root}/staged")
            beat = F.col("ts").isNull() & F.col(self.ids[0]).isNull()
            arrived = F.when(beat, F.col("ingested_at")) if self.heartbeats else F.col("ingested_at")
            before = self.clock() or EPOCH
            seen = batch.agg(F.unix_micros(F.max(arrived)).alias("clock"), F.unix_micros(F.min("ts")).alias("first"),
                             F.unix_micros(F.max("ts")).alias("last"),
                             F.count_if(F.col("ingested_at") <= tf.ts_lit(before)).alias("overtaken")).first()
            stamp = self.spark.createDataFrame([(seen["clock"],)], "c long").select(F.timestamp_micros("c").alias("clock"))
            stamp.write.mode("overwrite").parquet(self._folder("clock", batch_id))
            span = None if seen["first"] is None else (seen["first"], seen["last"])
            # Rows later than the clock are also later than all intervals that it has finished.
            if span and (self.now or seen["overtaken"]) and not stored_paths(self.spark, f"{self._folder('read-late', batch_id)}/_SUCCESS"):
                self._write_read_late(rows, batch_id, span)
            self._advance(batch.where(beat), seen["clock"])
            if span and self.now is None:
                self._write_late(rows, batch_id, span)
        finally:
            batch.unpersist()

    def _advance(self, beats: DataFrame, latest: int | None) -> None:
        """Move the clock and settle what is due."""
        if self.now is not None:
            self.settle_until(self.now())
            return
        self.clock()
        if latest is not None:
            self._clock_us = latest if self._clock_us is None else max(self._clock_us, latest)
        clock = self.clock()
        if self.heartbeats and latest is not None:
            self.settle_until(clock, self._up_ticks(beats.select(F.col("ingested_at").alias("tick")).distinct()))
        elif not self.heartbeats and clock is not None:
            self.settle_until(clock - ONE_MICROSECOND)

    def _up_ticks(self, ticks: DataFrame) -> DataFrame:
        """The ticks at which the processor was up."""
        processor = self.processor
        if not hasattr(processor, "is_up"):
            return ticks

        def ask(frames):
            for frame in frames:
                yield frame[[processor.is_up(EPOCH + dt.timedelta(microseconds=int(at))) for at in frame["at"]]]

        ship_package(self.spark)
        return ticks.select(F.unix_micros("tick").alias("at")).mapInPandas(ask, "at long").select(F.timestamp_micros("at").alias("tick"))

    def _in_finished(self, rows: DataFrame, span: tuple[int, int]) -> DataFrame:
        """The rows that lie in finished intervals, with the time ``finished_at``."""
        first, last = (F.timestamp_micros(F.lit(at)) for at in span)
        finished = ledger.read_ledger(self.store.read(), key=self.key).where(
            F.col("processed") & (F.col("interval_start") <= last) & (F.col("interval_end") > first))
        return intervals.records_for_intervals(rows, finished.select("interval_start", "interval_end", F.col("updated_at").alias("finished_at")))

    def _write_read_late(self, rows: DataFrame, batch_id: int, span: tuple[int, int]) -> None:
        """Store the rows that are read after their interval finished, but for copies of rows read before.

        A micro-batch that is replayed after a restart keeps its first list, as the
        intervals finished since then may hold its rows."""
        late = self._in_finished(rows, span)
        earlier = self.staged(*(EPOCH + dt.timedelta(microseconds=at) for at in span)).where(F.col("batch") < batch_id)
        known = earlier.select(*[F.col(c).alias(f"_{c}") for c in self.ids]).distinct()
        late = late.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.ids], "left_anti")
        late.select(*self.late_schema.names).write.mode("overwrite").parquet(self._folder("read-late", batch_id))

    def _write_late(self, rows: DataFrame, batch_id: int, span: tuple[int, int]) -> None:
        """Store the rows that arrived after their interval finished."""
        late = self._in_finished(rows, span).where(F.col("ingested_at") > F.col("finished_at"))
        late.select(*self.late_schema.names).write.mode("overwrite").parquet(self._folder("late", batch_id))

    def _read_progress(self) -> None:
        """Find the end of the next interval, and where the earliest one that isn't finished starts."""
        state = ledger.read_ledger(self.store.read(), key=self.key)
        last = state.agg(F.unix_micros(F.max_by("interval_end", "interval_start")).alias("end"),
                         F.unix_micros(F.min(F.when(~F.col("processed"), F.col("interval_start")))).alias("open")).first()
        last_end = tf.as_utc(self.start) if last["end"] is None else EPOCH + dt.timedelta(microseconds=last["end"])
        self._next_end = None if last["open"] is not None else last_end + self.length
        self._open_from = last_end if last["open"] is None else EPOCH + dt.timedelta(microseconds=last["open"])

    def settle_until(self, clock, ticks: DataFrame | None = None) -> bf.PassResult | None:
        """Settle every full interval whose settling time is at or before ``clock``.

        With ``ticks``, each at the first of them that isn't before its settling time.
        Intervals that a processor left open are tried again at every call, also
        when no further interval has settled since.
        """
        horizon = tf.as_utc(clock) - self.lag
        if self._open_from is None:
            self._read_progress()
        if self._next_end is not None and horizon < self._next_end:
            return None
        settled = tf.add_micros("interval_end", tf.duration_micros(self.lag))
        cutoffs = None
        if ticks is not None:
            cutoffs = lambda due: ledger.with_completion_times(due, ticks, self.lag)
        elif self.now is None:
            cutoffs = lambda due: due.withColumn("cutoff", settled)
        keys = self.spark.createDataFrame([self.key], KEY)
        arrived = self.staged(self._open_from, horizon).where(F.col("ingested_at") <= tf.ts_lit(clock)).drop("batch")
        result = bf.run_pass(
            arrived, self.data_type, keys, self.store, self.log, self.processor, job_name=self.job_name,
            start=self.start, end=None, length=self.length, batch_size=self.batch_size, now=clock, lag=self.lag,
            recheck_after=None, cutoffs=cutoffs, journaled=self.journaled,
        )
        self._read_progress()
        return result

    def start_stream(self, stream: DataFrame, checkpoint_location: str, **trigger) -> StreamingQuery:
        """Run the job on ``stream`` with the given trigger (e.g. ``availableNow=True``
        or ``processingTime='10 seconds'``)."""
        writer = stream.writeStream.foreachBatch(self.foreach_batch).option("checkpointLocation", checkpoint_location)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    # -- results ----------------------------------------------------------
    def interval_report(self, until) -> DataFrame:
        """Per finished interval up to ``until``: records delivered and missed, and the job's time when it finished."""
        state = ledger.read_ledger(self.store.read(), key=self.key).where(
            F.col("processed") & (F.col("interval_end") <= tf.ts_lit(tf.as_utc(until) - self.lag))
        )
        missed = self.late().groupBy("interval_start").agg(F.count(F.lit(1)).alias("n_missed"))
        return state.join(missed, on="interval_start", how="left").select(
            "interval_start",
            "interval_end",
            F.col("n_records").alias("n_delivered"),
            F.coalesce("n_missed", F.lit(0)).cast("long").alias("n_missed"),
            F.col("updated_at").alias("completed_at"),
        )

    def late_report(self, until) -> DataFrame:
        """Late records of intervals settled by ``until``, with their delay past the interval end."""
        settle_us = tf.duration_micros(self.length) + tf.duration_micros(self.lag)
        late = self.late().where(tf.add_micros("interval_start", settle_us) <= tf.ts_lit(until))
        interval_end = tf.add_micros("interval_start", tf.duration_micros(self.length))
        return late.select(
            "interval_start", *self.ids, "ts", "ingested_at",
            ((tf.micros("ingested_at") - tf.micros(interval_end)).cast("double") / 1e6).alias("delay_seconds"),
        )
