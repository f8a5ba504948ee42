"""Streaming jobs fed in several files, stopped and restarted, with a file
delivered twice: the final tables equal the batch results."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from knit.plans import edge_lines, follow_tables
from knit.streaming import jobs as J
from tests.helpers import assert_matches_sql


def split_table(data_dir: str, name: str, order: str, parts: int, out: str) -> list[str]:
    """Write the table as ``parts`` files in ``order`` and return their paths."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out, f"{name}-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


@pytest.fixture()
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_change_feed_with_restart_and_redelivery(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    paths = split_table(odd_dir, "follow_changes", "arrival_time", 4, staged)
    schema = spark.read.parquet(paths[0]).schema
    root = os.path.join(scratch_dir, "feed")

    def run():
        changes = J.table_stream(spark, landing, "follow_changes", files_per_batch=1, schema=schema)
        J.run_follow_feed(spark, changes, root, counts=True, triangles=True)

    for p in paths[:2]:
        shutil.copy(p, landing)
    run()
    # Restart with more files, one of them a second delivery of the first.
    for p in paths[2:]:
        shutil.copy(p, landing)
    shutil.copy(paths[0], os.path.join(landing, "follow_changes-900.parquet"))
    run()

    pairs = J.pairs_as_of(spark, f"{root}/pairs")
    current = pairs.where("is_follow").selectExpr("follower_id", "followee_id", "event_time AS since")
    assert_matches_sql(current, odd_dir, follow_tables.CURRENT_FOLLOWS_MERGE_SQL, ["follower_id", "followee_id"])
    from knit.sources import versioned

    counts = versioned.read_latest(spark, f"{root}/counts", ["account_id"], J.COUNT_SCHEMA).where(
        "followers > 0 OR following > 0"
    )
    assert_matches_sql(counts, odd_dir, J.STREAMING_FOLLOW_COUNTS_SQL, ["account_id"])
    tri = versioned.read_latest(spark, f"{root}/triangles", ["vertex"], J.TRIANGLE_SCHEMA).where("triangles > 0")
    assert_matches_sql(tri, odd_dir, J.STREAMING_TRIANGLE_COUNTS_SQL, ["vertex"])


def test_hourly_activity_in_several_batches(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = split_table(odd_dir, "follow_changes", "arrival_time", 3, landing)
    schema = spark.read.parquet(paths[0]).schema
    table = os.path.join(scratch_dir, "hours")
    from knit.sources import versioned

    def upsert(batch, epoch):
        versioned.write_epoch(batch, table, epoch)

    changes = J.table_stream(spark, landing, "follow_changes", files_per_batch=1, schema=schema)
    J.run_to_end(
        J.hourly_activity_stream(changes, lateness="3650 days")
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(scratch_dir, "ck"))
    )
    result = versioned.read_latest(spark, table, ["window_start"], J.HOURLY_SCHEMA)
    assert_matches_sql(result, odd_dir, J.STREAMING_HOURLY_FOLLOW_ACTIVITY_SQL, ["window_start"])


def test_edge_line_ingest_with_restart(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    paths = split_table(odd_dir, "edge_lines", "line_no", 3, staged)
    schema = spark.read.parquet(paths[0]).schema
    out = os.path.join(scratch_dir, "out")

    def run():
        lines = J.table_stream(spark, landing, "edge_lines", files_per_batch=1, schema=schema)
        for w in J.ingest_edge_line_stream(lines, f"{out}/arcs", f"{out}/quarantine", f"{out}/_ck"):
            J.run_to_end(w)

    shutil.copy(paths[0], landing)
    run()
    for p in paths[1:]:
        shutil.copy(p, landing)
    shutil.copy(paths[0], os.path.join(landing, "edge_lines-900.parquet"))
    run()
    arcs = spark.read.parquet(f"{out}/arcs")
    assert_matches_sql(arcs, odd_dir, edge_lines.EDGE_LINES_INGEST_SQL, ["file_name", "line_no"])
    bad = spark.read.parquet(f"{out}/quarantine")
    assert_matches_sql(bad, odd_dir, edge_lines.MALFORMED_EDGE_LINES_SQL, ["file_name", "line_no"])
