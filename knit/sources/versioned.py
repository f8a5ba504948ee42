"""An upsert log of parquet versions, for tables updated in place without a
transactional table format.

Each update publishes only the rows that changed, as a new folder
``<table>/v=<n>``; the table's current content is the newest row per key over
all versions.  A version is written to a staging folder made by the run and
published with one rename, so a stopped run publishes nothing and a rerun
writes the same version.  Streaming writers use the micro-batch id as the
version: Structured Streaming replays a failed batch with the same id and the
same rows, and the replay overwrites its own folder.

With a transactional format (Delta Lake, Apache Iceberg) on the classpath the
same updates are a ``MERGE INTO``; this log keeps the library usable with
plain parquet.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.sources import sinks

VERSION_COLUMN = "v"


def versions(spark: SparkSession, table: str) -> list[int]:
    """Published version numbers of ``table``, ascending."""
    fs, path = sinks._fs(spark, table)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{VERSION_COLUMN}="):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def publish_version(spark: SparkSession, table: str, rows: DataFrame, meta: dict | None = None, version: int | None = None) -> int:
    """Publish ``rows`` (and a small ``meta`` record) as the next version, or as
    ``version``; fails if that version already exists.  Returns the version."""
    table = table.rstrip("/")
    if version is None:
        existing = versions(spark, table)
        version = existing[-1] + 1 if existing else 0
    final = f"{table}/{VERSION_COLUMN}={version}"
    staging = sinks.staging_path(f"{table}/_staging-{version}")
    rows.write.mode("errorifexists").parquet(f"{staging}/rows")
    spark.createDataFrame([(json.dumps(meta or {}),)], "meta string").coalesce(1).write.text(f"{staging}/meta")
    sinks.publish(spark, staging, final)
    return version


def write_epoch(rows: DataFrame, table: str, epoch: int) -> str:
    """Write one micro-batch's changed rows as version ``epoch`` and return the
    folder written.  Each attempt writes its own folder ``rows-<id>``; a replay
    of the batch after a failure writes the same rows again, and readers take
    one complete attempt, so a partial attempt is never read or deleted."""
    path = f"{table.rstrip('/')}/{VERSION_COLUMN}={epoch}/rows-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return path


def read_meta(spark: SparkSession, table: str, version: int) -> dict:
    text = spark.read.text(f"{table.rstrip('/')}/{VERSION_COLUMN}={version}/meta").collect()
    return json.loads(text[0].value) if text else {}


def _complete_rows(spark: SparkSession, table: str, found: list[int]) -> list[str]:
    """One fully written rows folder (Spark's ``_SUCCESS`` marker) per version."""
    fs, _ = sinks._fs(spark, table)
    jvm = spark.sparkContext._jvm
    out = []
    for v in found:
        folder = jvm.org.apache.hadoop.fs.Path(f"{table}/{VERSION_COLUMN}={v}")
        attempts = sorted(
            st.getPath().toString()
            for st in fs.listStatus(folder)
            if st.isDirectory() and st.getPath().getName().startswith("rows")
        )
        done = [a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{a}/_SUCCESS"))]
        if done:
            out.append(done[0])
    return out


def read_latest(spark: SparkSession, table: str, key: list[str], schema: str) -> DataFrame:
    """Current content: the newest row per ``key`` over all versions.

    ``schema`` (a DDL string of the row columns) gives the result its columns
    also while the table has no version yet.
    """
    return read_latest_before(spark, table, key, schema, None)


def read_latest_before(
    spark: SparkSession, table: str, key: list[str], schema: str, before: int | None, only=None
) -> DataFrame:
    """The newest row per ``key`` over the versions numbered below ``before``
    (all versions when None): the table as it was before that version.

    ``only`` (a function of the raw version rows) keeps just the rows of the
    keys of interest before the newest-row aggregation, so a caller that needs
    a few keys does not aggregate the whole log."""
    table = table.rstrip("/")
    found = [v for v in versions(spark, table) if before is None or v < before]
    paths = _complete_rows(spark, table, found)
    if not paths:
        return spark.createDataFrame([], schema)
    version = F.regexp_extract(F.col("_metadata.file_path"), rf"/{VERSION_COLUMN}=(\d+)/rows", 1).cast("long")
    all_rows = spark.read.schema(schema).parquet(*paths).withColumn(VERSION_COLUMN, version)
    if only is not None:
        all_rows = only(all_rows)
    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    values = [c for c in columns if c not in key]
    latest = all_rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(VERSION_COLUMN)).alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in values])
