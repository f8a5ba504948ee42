"""Compares the edge-list dumps with the follow table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from knit.plans.edge_lines import EDGE_LINES_INGEST_SQL, edge_lines
from knit.session import scratch_path
from knit.sources.edge_text import parse_edges
from knit.sources.tables import read_follow_arcs

log = logging.getLogger(__name__)


def lacking_arcs(dump: DataFrame, table: DataFrame, shared: Observation | None = None) -> DataFrame:
    """``src, dst, missing_from`` for arcs that only one side has.

    ``shared``, if given, tells how many ``arcs`` both have once the result has
    been computed; Spark counts them on the way, without another job.
    """
    sides = dump.select("src", "dst", F.lit(True).alias("dumped")).unionByName(table.select("src", "dst", F.lit(False).alias("dumped")))
    arcs = sides.groupBy("src", "dst").agg(F.bool_or("dumped").alias("dumped"), F.bool_or(~F.col("dumped")).alias("stored"))
    if shared is not None:
        arcs = arcs.observe(shared, F.count_if(F.col("dumped") & F.col("stored")).alias("arcs"))
    missing = F.when(F.col("dumped"), "follows").otherwise("edge_lines")
    return arcs.where("dumped <> stored").select("src", "dst", missing.alias("missing_from"))


def reconcile(dump: DataFrame, table: DataFrame, path: str) -> int:
    """Write the arcs that either side lacks to a new folder; returns how many both have."""
    shared = Observation("shared arcs")
    lacking_arcs(dump, table, shared).write.parquet(path)
    return shared.get["arcs"]


def edge_dump_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which follows do the edge-list dumps or the follow table lack?  Logs how many both have."""
    path = scratch_path(spark, "reconciliation")
    both = reconcile(parse_edges(edge_lines(spark, data_dir), on_malformed="drop"), read_follow_arcs(spark, data_dir), path)
    log.info("%d arcs are in the dumps and in the follow table", both)
    return spark.read.parquet(path)


EDGE_DUMP_RECONCILIATION_SQL = f"""
WITH d AS (SELECT DISTINCT src, dst FROM ({EDGE_LINES_INGEST_SQL})),
f AS (SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL)
SELECT *, 'follows' AS missing_from FROM (FROM d EXCEPT FROM f)
UNION ALL SELECT *, 'edge_lines' FROM (FROM f EXCEPT FROM d)
"""
