"""Receipts saved while a delivery is still running.

A delivery's receipts become a table only when all of its tasks have ended. Until then each
task appends its receipts to a file of its own, one line after every answered batch. A
task that is tried again, after a lost executor, goes on behind the batches in its file.
When the whole job dies, the next one reads the files of all tasks as a table.

The folder must be in a store that can append to files, such as a shared file system or HDFS.
"""

from __future__ import annotations

import datetime as dt
import json

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intervalflow import schemas

TIMES = [f.name for f in schemas.DELIVERY_RECEIPTS if isinstance(f.dataType, T.TimestampType)]
#: Batch number of the line that follows an interval's last receipt.
INTERVAL_DONE = -1
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def append_line(files: fs.FileSystem, path: str, row: dict) -> None:
    """Append a row as JSON. The line break comes first, so that it also ends a line that was cut off."""
    with files.open_append_stream(path) as out:
        out.write(b"\n" + json.dumps(row).encode())


class TaskJournal:
    """The receipts of one task, appended line by line."""

    def __init__(self, folder: str, task: int):
        self.files, path = fs.FileSystem.from_uri(folder)
        self.files.create_dir(path)
        self.path = f"{path}/task-{task:06d}.json"

    def append(self, receipt: dict) -> None:
        times = {name: (receipt[name] - EPOCH) // dt.timedelta(microseconds=1) for name in TIMES if receipt[name] is not None}
        append_line(self.files, self.path, receipt | times)

    def receipts(self) -> list[dict]:
        """What earlier tries of this task saved. A line that was cut off while it was written is left out."""
        if self.files.get_file_info(self.path).type == fs.FileType.NotFound:
            return []
        with self.files.open_input_stream(self.path) as lines:
            whole = [json.loads(line) for line in lines.read().split(b"\n") if line.endswith(b"}")]
        return [row | {name: EPOCH + dt.timedelta(microseconds=row[name]) for name in TIMES if row[name] is not None} for row in whole]


def read_journal(spark: SparkSession, folder: str) -> DataFrame:
    """All receipts saved in a delivery's journal, one row per batch, with the lines that end an interval."""
    stored = T.StructType([T.StructField(f.name, T.LongType() if f.name in TIMES else f.dataType) for f in schemas.DELIVERY_RECEIPTS])
    rows = spark.read.schema(stored).json(folder).where("batch_no IS NOT NULL AND received_at IS NOT NULL")
    return rows.withColumns({name: F.timestamp_micros(name) for name in TIMES}).dropDuplicates(
        [*schemas.KEY, "interval_start", "attempt", "batch_no"]
    )
