"""Every job with a SQL statement of its result equals that SQL run by DuckDB
over the same tables: the small scale and the table copy with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from knit.plans import accounts, edge_lines, follow_graph, follow_tables, graph_reports, incremental
from tests.helpers import assert_matches_sql

CASES = [
    (follow_graph, "neighbor_lists", ["vertex"]),
    (follow_graph, "vertex_degrees", ["vertex"]),
    (follow_graph, "ordered_neighbor_lists", ["vertex"]),
    (follow_graph, "triangle_candidates", ["a", "b"]),
    (follow_graph, "triangle_list", ["a", "b", "c"]),
    (follow_graph, "vertex_triangle_counts", ["vertex"]),
    (follow_graph, "total_triangles", None),
    (follow_graph, "local_clustering", ["vertex"]),
    (follow_graph, "local_clustering_without_self_loops", ["vertex"]),
    (follow_graph, "global_clustering", None),
    (follow_graph, "directed_local_clustering", ["vertex"]),
    (follow_graph, "symmetrize_edges", ["src", "dst"]),
    (follow_graph, "neighbor_degrees", ["vertex", "neighbor"]),
    (follow_graph, "orient_edges", ["src", "dst"]),
    (follow_graph, "vertex_count", None),
    (edge_lines, "comment_filter", ["file_name", "line_no"]),
    (edge_lines, "edge_lines_ingest", ["file_name", "line_no"]),
    (edge_lines, "malformed_edge_lines", ["file_name", "line_no"]),
    (edge_lines, "edge_lines_local_clustering", ["vertex"]),
    (edge_lines, "global_summary_line", None),
    (edge_lines, "per_file_clustering", ["file_name"]),
    (follow_tables, "follows_dedup", ["follower_id", "followee_id"]),
    (follow_tables, "follows_referential_check", ["problem"]),
    (follow_tables, "current_follows_merge", ["follower_id", "followee_id"]),
    (follow_tables, "latest_bot_labels", ["account_id"]),
    (follow_tables, "edge_list_export", ["line"]),
    (graph_reports, "transitivity", None),
    (graph_reports, "average_local_clustering", None),
    (graph_reports, "degree_distribution", ["degree"]),
    (graph_reports, "clustering_by_degree", ["bucket"]),
    (graph_reports, "clustering_by_country", ["country"]),
    (graph_reports, "clustering_by_continent", ["continent"]),
    (graph_reports, "account_reciprocity", ["account_id"]),
    (graph_reports, "global_reciprocity", None),
    (graph_reports, "mutual_follow_clustering", ["vertex"]),
    (graph_reports, "active_graph_clustering", ["vertex"]),
    (graph_reports, "message_graph_clustering", ["vertex"]),
    (graph_reports, "clustering_by_origin", ["origin"]),
    (graph_reports, "clustering_as_of", ["vertex"]),
    (graph_reports, "clustering_change", ["vertex"]),
    (graph_reports, "edge_triangle_support", ["u", "v"]),
    (graph_reports, "edge_clustering", ["u", "v"]),
    (graph_reports, "account_brokerage", ["vertex"]),
    (graph_reports, "four_clique_count", None),
    (graph_reports, "top_triangle_accounts", ["rank"]),
    (graph_reports, "top_clustered_accounts", ["rank"]),
    (graph_reports, "rich_club_coefficient", ["k"]),
    (graph_reports, "degree_assortativity", None),
    (graph_reports, "group_cohesion", ["group_id"]),
    (graph_reports, "directed_triangle_types", None),
    (graph_reports, "new_triangles_per_month", ["month"]),
    (graph_reports, "triadic_closure_rate", ["month"]),
    (graph_reports, "monthly_transitivity_trend", ["month"]),
    (incremental, "incremental_triangle_refresh", ["vertex"]),
    (accounts, "account_graph_features", ["account_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_job_equals_sql(spark, data_root, scale, module, name, key):
    data_dir = os.path.join(data_root, scale)
    sql = getattr(module, name.upper() + "_SQL")
    assert_matches_sql(getattr(module, name)(spark, data_dir), data_dir, sql, key)


@pytest.mark.parametrize(
    "module,name,key",
    [
        (graph_reports, "clustering_as_of", ["vertex"]),
        (graph_reports, "monthly_transitivity_trend", ["month"]),
        (graph_reports, "new_triangles_per_month", ["month"]),
        (incremental, "incremental_triangle_refresh", ["vertex"]),
        (accounts, "account_graph_features", ["account_id"]),
    ],
    ids=lambda x: x if isinstance(x, str) else "",
)
def test_times_are_utc_in_any_session_time_zone(spark, data_root, module, name, key):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(module, name)(spark, data_dir)
        sql = getattr(module, name.upper() + "_SQL")
        from tests.helpers import duck

        expected = duck(data_dir).execute(sql).df()
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    from tests.helpers import assert_same

    assert_same(spark.createDataFrame(rows, df.schema), expected, key)
