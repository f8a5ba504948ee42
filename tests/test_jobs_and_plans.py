"""Job outputs, idempotent merges and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from knit.plans import clustering_job, follow_graph, follow_tables
from knit.plans.follow_graph import local_clustering_of
from knit.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same


def test_table_job_sets_aside_null_ids_and_writes_results(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    follows = read_table(spark, data_dir, "follows")
    out = os.path.join(scratch_dir, "job")
    result = clustering_job.run_clustering_job_on_table(spark, follows, out)
    nulls = follows.where(F.col("follower_id").isNull() | F.col("followee_id").isNull()).count()
    assert result.set_aside_rows == nulls > 0
    assert_matches_sql(result.local, data_dir, follow_graph.LOCAL_CLUSTERING_SQL, ["vertex"])
    g = result.global_row.collect()[0]
    expected = follow_graph.global_clustering(spark, data_dir).collect()[0]
    assert (g.vertices, g.triangles) == (expected.vertices, expected.triangles)
    # A rerun publishes a new version; the latest version holds one copy of each row.
    again = clustering_job.run_clustering_job_on_table(spark, follows, out)
    assert clustering_job.latest_results(spark, out) == again.output_dir != result.output_dir
    assert again.local.count() == result.local.count()


def test_text_job_result_table_matches_lines(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    lines = read_table(spark, data_dir, "edge_lines").select("line")
    out = os.path.join(scratch_dir, "text-job")
    result = clustering_job.run_clustering_job(spark, lines, out, on_malformed="drop")
    from knit.plans.edge_lines import EDGE_LINES_LOCAL_CLUSTERING_SQL

    assert_matches_sql(result.local, data_dir, EDGE_LINES_LOCAL_CLUSTERING_SQL, ["vertex"])
    assert spark.read.text(os.path.join(out, "local")).count() == result.local.count()


def test_malformed_lines_fail_the_text_job_by_default(spark, data_root, scratch_dir):
    lines = read_table(spark, os.path.join(data_root, "odd"), "edge_lines").select("line")
    with pytest.raises(Exception):
        clustering_job.run_clustering_job(spark, lines, os.path.join(scratch_dir, "strict"))
    assert not os.path.exists(os.path.join(scratch_dir, "strict"))


def test_merging_the_same_events_twice_changes_nothing(spark, data_root):
    changes = read_table(spark, os.path.join(data_root, "odd"), "follow_changes")
    half = changes.where(F.col("change_id") % 2 == 0)
    state = follow_tables.merge_changes(None, half)
    state = follow_tables.merge_changes(state, changes)
    state = follow_tables.merge_changes(state, changes)
    expected = follow_tables.current_follows(changes).toPandas()
    assert_same(follow_tables.current_follows_from(state), expected, ["follower_id", "followee_id"])


def test_follows_dedup_writer_reports_dropped_rows(spark, data_root, scratch_dir):
    follows = read_table(spark, os.path.join(data_root, "odd"), "follows")
    out = os.path.join(scratch_dir, "dedup")
    dropped = follow_tables.write_follows_dedup(follows, out)
    assert dropped == follows.where(F.col("follower_id").isNull() | F.col("followee_id").isNull()).count()
    assert spark.read.parquet(os.path.join(out, "clean")).count() == follow_tables.dedup_follows(follows).count()
    with pytest.raises(FileExistsError):
        follow_tables.write_follows_dedup(follows, out)


def test_ingest_writer_publishes_arcs_and_quarantine_together(spark, data_root, scratch_dir):
    from knit.plans import edge_lines

    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "ingest")
    edge_lines.write_ingest(read_table(spark, data_dir, "edge_lines"), out)
    assert_matches_sql(spark.read.parquet(os.path.join(out, "arcs")), data_dir, edge_lines.EDGE_LINES_INGEST_SQL, ["file_name", "line_no"])
    assert_matches_sql(spark.read.parquet(os.path.join(out, "quarantine")), data_dir, edge_lines.MALFORMED_EDGE_LINES_SQL, ["file_name", "line_no"])


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_clustering_plan_has_no_python_and_shuffles_the_candidates(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plan = executed_plan(follow_graph.local_clustering(spark, data_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "posexplode" in line)
    join = next(line for line in reversed(lines[:at]) if "Join" in line)
    assert "ShuffledHashJoin" in join
    assert "FileScan parquet" in plan and "ReadSchema: struct<follower_id:bigint,followee_id:bigint>" in plan


def test_clustering_plan_reuses_shared_shuffles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    plan = executed_plan(local_clustering_of(read_table(spark, data_dir, "follows").select(
        F.col("follower_id").alias("src"), F.col("followee_id").alias("dst")).where("src IS NOT NULL AND dst IS NOT NULL")))
    scans = plan.count("FileScan parquet")
    assert scans <= 2
