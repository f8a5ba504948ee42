"""A keyed parquet table that small loads update in place, bucket by bucket.

Rows lie in buckets by the hash of their key.  A load reads and writes only the
buckets that can hold its keys, each as a new folder
``<table>/load=<n>/rows/bucket=<b>``.  Beside them the load keeps a record that
names, for every bucket, the load whose folder is current; the record of the
last load is thus the table.  A load appears with one rename, so a stopped one
leaves the table as it was.

Where a table format such as Delta Lake or Apache Iceberg is at hand, its
``MERGE INTO`` does the same; this table needs nothing but parquet.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.session import remove_folder
from knit.sources import sinks


class BucketedTable:
    """The table at ``path``: rows of ``schema`` (a DDL string), one per ``key``.

    ``buckets`` must stay the same for the life of a table.  One writer at a
    time; a second one that loads at the same moment fails at its rename.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self._made: set[str] = set()

    def loads(self) -> list[int]:
        """Numbers of the finished loads, ascending."""
        fs, folder = sinks._fs(self.spark, self.path)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(int(name[5:]) for name in names if name.startswith("load=") and name[5:].isdigit())

    def record(self, load: int) -> dict:
        """``{"buckets": {bucket: load}, "report": ...}`` as the load left it."""
        return json.loads(self.spark.read.text(f"{self.path}/load={load}/record").first().value)

    def _current(self) -> dict[int, int]:
        loads = self.loads()
        return {int(b): load for b, load in self.record(loads[-1])["buckets"].items()} if loads else {}

    def _folder(self, bucket: int, load: int) -> str:
        return f"{self.path}/load={load}/rows/bucket={bucket}"

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some ``buckets`` only."""
        folders = [self._folder(b, load) for b, load in self._current().items() if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def load(self, number: int, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], report: Callable[[], dict]) -> dict:
        """Bring ``rows`` into the table as load ``number``; returns its report.

        ``merge(stored, rows)`` gets the stored rows of the touched buckets and
        the new ones, both with their ``bucket`` and spread by it, and returns
        the rows to keep with that column.  ``report()`` is called once they
        are written.  A load that is already in the table changes nothing.
        """
        loads = self.loads()
        if number in loads:
            return self.record(number)["report"]
        if loads and number < loads[-1]:
            raise ValueError(f"load {number} comes after load {loads[-1]}")
        before = self._current()
        rows = rows.withColumn("bucket", self.bucket())
        touched = sorted(r.bucket for r in rows.select("bucket").distinct().collect())
        stored = self.read(touched).withColumn("bucket", self.bucket())
        final = f"{self.path}/load={number}"
        staging = sinks.staging_path(f"{self.path}/_{number}")
        merge(stored, rows).write.partitionBy("bucket").parquet(f"{staging}/rows")
        # A bucket without any row left has no folder.
        fs, written = sinks._fs(self.spark, f"{staging}/rows")
        names = [status.getPath().getName() for status in fs.listStatus(written)]
        now = {int(name[7:]): number for name in names if name.startswith("bucket=")}
        current = {b: load for b, load in before.items() if b not in touched} | now
        record = {"buckets": current, "report": report()}
        self.spark.createDataFrame([(json.dumps(record),)], "record string").coalesce(1).write.text(f"{staging}/record")
        sinks.publish(self.spark, staging, final)
        self._made |= {self._folder(b, number) for b in now}
        return record["report"]

    def clear_superseded(self) -> int:
        """Remove bucket folders that later loads replaced; returns how many.

        Only folders that this object wrote are removed.  Queries that still
        read an earlier state must have ended.
        """
        old = self._made - {self._folder(b, load) for b, load in self._current().items()}
        for folder in old:
            remove_folder(self.spark, folder)
        self._made -= old
        return len(old)
