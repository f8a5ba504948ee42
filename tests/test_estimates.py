"""Estimates against exact values computed on the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from knit.operators import estimates as E
from knit.operators import graph as G
from knit.plans import estimates as P
from knit.plans import follow_graph, graph_reports
from knit.sources.tables import read_follow_arcs
from tests.helpers import duck


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_small_graphs_are_counted_exactly(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    est = P.approx_triangle_count(spark, data_dir).collect()[0].triangles_estimate
    assert est == follow_graph.total_triangles(spark, data_dir).collect()[0].triangles
    t = P.approx_transitivity(spark, data_dir).collect()[0].transitivity_estimate
    assert t == pytest.approx(graph_reports.transitivity(spark, data_dir).collect()[0].transitivity, abs=1e-12)


def test_samples_of_wedges_are_close(spark, sf01):
    edges = G.undirected_edges(read_follow_arcs(spark, sf01))
    exact = follow_graph.total_triangles(spark, sf01).collect()[0].triangles
    for seed in range(5):
        est = E.triangle_estimate(edges, 200_000, seed).collect()[0].triangles_estimate
        assert est != exact and abs(est - exact) <= 0.05 * exact


def test_pairs_are_taken_once_or_evenly(spark):
    lists = spark.createDataFrame([(1, [*range(40)]), (2, [7, 9]), (3, [5]), (4, [])], "vertex long, s array<long>")
    rows = E.sampled_pairs(lists, "s", F.lit(1.0), 1).collect()
    assert sorted(map(tuple, rows)) == [(1, i, j) for i in range(40) for j in range(i + 1, 40)] + [(2, 7, 9)]
    some = E.sampled_pairs(lists.where("vertex = 1"), "s", F.lit(7.8), 1).collect()
    assert len({*some}) == len(some) == 100 and all(r.x < r.y for r in some)


def test_triangle_free_graph_estimates_zero(spark):
    star = spark.createDataFrame([(0, i) for i in range(1, 50)], "u long, v long")
    assert E.triangle_estimate(star).collect()[0].triangles_estimate == 0.0
    assert E.triangle_estimate(star.limit(0)).collect()[0].triangles_estimate == 0.0


def test_follower_counts(spark, sf01):
    got = {r.account_id: r.followers_estimate for r in P.approx_follower_counts(spark, sf01).collect()}
    exact = dict(
        duck(sf01)
        .execute(
            "SELECT followee_id, count(DISTINCT follower_id) FROM follows "
            "WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    assert all(got[k] == v for k, v in exact.items() if v <= 100)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_local_clustering_of_hubs(spark, sf01):
    est = {r.vertex: (r.degree, r.lcc_estimate) for r in P.approx_local_clustering(spark, sf01).collect()}
    exact = {
        r.vertex: (r.degree, r.lcc)
        for r in follow_graph.local_clustering_of(read_follow_arcs(spark, sf01), drop_self_loops=True)
        .where("degree >= 100")
        .collect()
    }
    assert set(est) == set(exact) and len(exact) > 0
    assert all(est[v][0] == exact[v][0] for v in exact)
    good = sum(abs(est[v][1] - exact[v][1]) <= 0.05 for v in exact)
    assert good >= 0.95 * len(exact)


def test_sampled_clustering_with_a_small_sample(spark, sf01):
    edges = G.undirected_edges(read_follow_arcs(spark, sf01))
    rows = E.sampled_local_clustering(edges, min_degree=100, sample_size=60).collect()
    assert rows and all(0.0 <= r.lcc_estimate <= 1.0 for r in rows)


def test_degree_quantiles(spark, sf01):
    degrees = sorted(r.degree for r in G.simple_degrees(G.undirected_edges(read_follow_arcs(spark, sf01))).collect())
    n = len(degrees)
    for r in P.approx_degree_quantiles(spark, sf01).collect():
        lo = sum(d < r.degree for d in degrees)
        hi = sum(d <= r.degree for d in degrees)
        target = r.q * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_only_keys_with_many_rows_are_estimated(spark):
    rows = spark.range(60_000).selectExpr("id % 20 as k", "id as v").unionByName(spark.range(30_000).selectExpr("20L as k", "id % 90 as v"))
    got = {r.k: r.estimate for r in E.distinct_count_estimate(rows, "k", "v").collect()}
    assert got == {**dict.fromkeys(range(20), 3000), 20: 90}
    sketched = {r.k: r.estimate for r in E.distinct_count_estimate(rows, "k", "v", sketched_rows=2000).collect()}
    assert sketched != got and all(abs(sketched[k] - n) <= 0.05 * n for k, n in got.items())
