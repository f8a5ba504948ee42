"""Cases that are easy to lose: long chains, equal degrees, odd tokens, tables stored as folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from knit.functions.columns import parse_edge_line
from knit.plans import follow_tables, graph_reports
from knit.streaming import jobs as J


def test_assortativity_of_equal_degrees_is_null(spark, scratch_dir):
    triangle = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "follower_id long, followee_id long")
    triangle.write.parquet(f"{scratch_dir}/follows.parquet")
    assert [tuple(r) for r in graph_reports.degree_assortativity(spark, scratch_dir).collect()] == [(3, None)]


def test_id_with_line_end_is_malformed(spark):
    row = spark.createDataFrame([("1 2\n",)], "line string").select(parse_edge_line(F.col("line")).alias("e")).first()
    assert row.e.dst is None


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.001")
    changes = spark.read.parquet(f"{source}/follow_changes.parquet")
    changes.repartition(3).write.parquet(f"{scratch_dir}/follow_changes.parquet")
    streamed = J.streaming_current_follows(spark, scratch_dir)
    assert streamed.count() == follow_tables.current_follows_merge(spark, source).count() > 0
