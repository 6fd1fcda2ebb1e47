"""A ledger table on shared storage: read-only base tables plus own appends.

The ledger is append-only. A store reads the union of zero or more base
locations (for example an existing ledger it must not modify) and its own
append folder, and appends new revisions to that folder only. Each append is
one Spark write job, so a reader sees either none or all of its files once
the job commits.

Compaction writes the current state to a new folder and then publishes it with a
small pointer file, which also names the appended files that it took in. Readers
follow the newest whole pointer and add all files that it doesn't name, so they never see
a half-written table, and rows appended during a compaction stay. A pointer is
only ever created, never replaced: of two compactions at the same time, one fails.

Writers: one writer per processor key. The jobs in this library write the
ledger from the driver only, after the records of a pass have been delivered
and their receipts stored.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from intervalflow import schemas
from intervalflow.operators import ledger as ledger_ops
from intervalflow.session import stored_paths, write_new_file


class CompactionConflict(RuntimeError):
    """Another compaction was published first; the ledger is as that one left it."""


class LedgerStore:
    def __init__(self, spark: SparkSession, path: str, base_paths: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_paths = tuple(base_paths)
        # Creating the folder with an empty, schema-carrying write makes the
        # table readable before the first append.
        spark.createDataFrame([], schemas.INTERVAL_LEDGER).write.mode("append").parquet(self.path)

    def _pointers(self) -> list[str]:
        return stored_paths(self.spark, f"{self.path}-versions/pointer-*")

    def _files(self) -> list[str]:
        return stored_paths(self.spark, f"{self.path}/*.parquet")

    def _rows(self, pointers: list[str], files: list[str]) -> DataFrame:
        """The newest of the published versions and the appended files that it doesn't hold."""
        read = self.spark.read.schema(schemas.INTERVAL_LEDGER)
        for pointer in reversed(pointers):
            text = self.spark.read.text(pointer, wholetext=True).first()
            # A pointer whose writer died, or is still at it, is empty.
            if text and text["value"].endswith("}"):
                version = json.loads(text["value"])
                held = set(version["files"])
                return read.parquet(version["table"], *[f for f in files if f.rsplit("/", 1)[1] not in held])
        return read.parquet(*self.base_paths, *files)

    def read(self) -> DataFrame:
        """All revisions since the last compaction and the state that it left; without one, base tables first."""
        pointers = self._pointers()
        if pointers:
            return self._rows(pointers, self._files())
        return self.spark.read.schema(schemas.INTERVAL_LEDGER).parquet(*self.base_paths, self.path)

    def current(self) -> DataFrame:
        return ledger_ops.current_state(self.read())

    def append(self, rows: DataFrame) -> None:
        """Append ledger rows; earlier revisions are never rewritten."""
        rows.select(*schemas.LEDGER_COLUMNS).write.mode("append").parquet(self.path)

    def appended(self) -> DataFrame:
        """Only the rows this store appended."""
        return self.spark.read.schema(schemas.INTERVAL_LEDGER).parquet(self.path)

    def compact(self) -> None:
        """Publish the current state, one row per interval, as the next version of the table."""
        pointers, files = self._pointers(), self._files()
        table = f"{self.path}-versions/table-{uuid.uuid4().hex}"
        state = ledger_ops.current_state(self._rows(pointers, files))
        state.select(*schemas.LEDGER_COLUMNS).write.mode("errorifexists").parquet(table)
        number = int(pointers[-1].rsplit("-", 1)[1]) + 1 if pointers else 1
        version = {"table": table, "files": [f.rsplit("/", 1)[1] for f in files]}
        if not write_new_file(self.spark, f"{self.path}-versions/pointer-{number:09d}", json.dumps(version)):
            raise CompactionConflict(f"version {number} of {self.path} was published by another compaction")
