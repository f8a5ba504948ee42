"""Small graphs with known answers, and brute-force checks on random graphs."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from knit.operators import clustering as C
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.plans.follow_graph import global_clustering_of, local_clustering_of

ARCS = "src long, dst long"


def arcs_df(spark, pairs):
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], ARCS)


def undirected(pairs):
    return list(pairs) + [(b, a) for a, b in pairs]


# name: (arcs, symmetrize, {vertex: (degree, triangles, lcc)}, T)
GRAPHS = {
    "paw": ([(1, 2), (2, 3), (1, 3), (3, 4)], True,
            {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, 1 / 3), 4: (1, 0, 0.0)}, 1),
    "k4": (list(itertools.combinations(range(1, 5), 2)), True, {v: (3, 3, 1.0) for v in range(1, 5)}, 4),
    "diamond": ([(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)], True,
                {1: (2, 1, 1.0), 4: (2, 1, 1.0), 2: (3, 2, 2 / 3), 3: (3, 2, 2 / 3)}, 2),
    "loop": ([(1, 2), (2, 3), (1, 3), (1, 1)], True, {1: (3, 1, 1 / 3), 2: (2, 1, 1.0), 3: (2, 1, 1.0)}, 1),
    "zero": ([(0, 1), (1, 2), (2, 3), (0, 4), (0, 5)], True,
             {0: (3, 0, 0.0), 1: (2, 0, 0.0), 2: (2, 0, 0.0), 3: (1, 0, 0.0), 4: (1, 0, 0.0), 5: (1, 0, 0.0)}, 0),
    "big": ([(1, 2), (1, 3000000002), (2, 3000000002)], True, {v: (2, 1, 1.0) for v in (1, 2, 3000000002)}, 1),
    "cycle": ([(1, 2), (2, 3), (3, 1)], False, {v: (1, 0, 0.0) for v in (1, 2, 3)}, 0),
    "asym": ([(2, 1), (3, 1), (3, 2), (2, 4)], False, {1: (2, 1, 1.0), 2: (1, 1, 0.0), 4: (1, 0, 0.0)}, 1),
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_local_clustering_of_small_graphs(spark, name):
    pairs, symmetrize, expected, total = GRAPHS[name]
    got = {
        r.vertex: (r.degree, r.triangles, r.lcc)
        for r in local_clustering_of(arcs_df(spark, pairs), symmetrize=symmetrize).collect()
    }
    assert set(got) == set(expected)
    for v, (d, t, lcc) in expected.items():
        assert got[v][0] == d and got[v][1] == t
        assert got[v][2] == pytest.approx(lcc, abs=1e-12)


@pytest.mark.parametrize("name", ["paw", "k4", "diamond", "loop", "zero", "big"])
def test_global_clustering_of_small_graphs(spark, name):
    pairs, _, expected, total = GRAPHS[name]
    row = global_clustering_of(arcs_df(spark, pairs)).collect()[0]
    n = len(expected)
    assert (row.vertices, row.triangles) == (n, total)
    assert row.gcc == pytest.approx(total / (n * (n - 1)))
    assert row.gcc_pairs == pytest.approx(2 * total / (n * (n - 1)))


def test_paw_intermediate_tables(spark):
    fonl = G.ordered_neighbor_lists(arcs_df(spark, GRAPHS["paw"][0]))
    lists = {r.vertex: list(r.higher) for r in fonl.collect()}
    assert lists == {1: [2, 3], 2: [3], 3: [], 4: [3]}
    cands = [(r.a, r.b, list(r.candidates)) for r in T.triangle_candidates(fonl).collect()]
    assert cands == [(1, 2, [3])]
    assert [tuple(r) for r in T.close_triangles(fonl).collect()] == [(1, 2, 3)]


def test_empty_graph(spark):
    empty = spark.createDataFrame([], ARCS)
    assert local_clustering_of(empty).count() == 0
    row = global_clustering_of(empty).collect()[0]
    assert (row.vertices, row.triangles, row.gcc, row.gcc_pairs) == (0, 0, 0.0, 0.0)
    assert T.total_triangles(G.ordered_neighbor_lists(empty)).collect()[0].triangles == 0


def test_self_loops_can_be_dropped(spark):
    got = {r.vertex: r.lcc for r in local_clustering_of(arcs_df(spark, GRAPHS["loop"][0]), drop_self_loops=True).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 1.0}


def test_wheel_hub_and_rim(spark):
    k = 12
    rim = [(i, i % k + 1) for i in range(1, k + 1)]
    spokes = [(0, i) for i in range(1, k + 1)]
    got = {r.vertex: r for r in local_clustering_of(arcs_df(spark, rim + spokes)).collect()}
    assert sum(r.triangles for r in got.values()) == 3 * k
    assert got[0].lcc == pytest.approx(2 / (k - 1))
    assert all(got[i].lcc == pytest.approx(2 / 3) for i in range(1, k + 1))


def brute_force(pairs):
    """Per-vertex (degree, triangles) by enumerating vertex triples."""
    nbrs = {}
    for a, b in pairs:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    tri = {v: 0 for v in nbrs}
    vs = sorted(nbrs)
    for a, b, c in itertools.combinations(vs, 3):
        if a != b and b != c and a != c and b in nbrs[a] and c in nbrs[a] and c in nbrs[b]:
            for v in (a, b, c):
                tri[v] += 1
    return {v: (len(nbrs[v]), tri[v]) for v in nbrs}


@pytest.mark.parametrize("seed", range(6))
def test_random_graphs_against_brute_force(spark, seed):
    rng = random.Random(seed)
    n = rng.randint(5, 25)
    # Hub-heavy: vertex 0 touches most others; a few repeats and self-loops.
    pairs = [(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(10, 80))]
    pairs += [(0, v) for v in range(1, n) if rng.random() < 0.7]
    pairs += pairs[:5] + [(3, 3)]
    expected = brute_force(pairs)
    got = {r.vertex: r for r in local_clustering_of(arcs_df(spark, pairs)).collect()}
    assert set(got) == set(expected)
    for v, (deg, t) in expected.items():
        assert got[v].triangles == t
        assert got[v].degree == deg
        if deg >= 2:
            assert Fraction(got[v].lcc).limit_denominator(10**6) == Fraction(2 * t, deg * (deg - 1))
    total = T.total_triangles(G.ordered_neighbor_lists(arcs_df(spark, pairs))).collect()[0].triangles
    assert 3 * total == sum(t for _, t in expected.values())


def test_result_does_not_depend_on_direction_order_or_repeats(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(15), rng.randrange(15)) for _ in range(60)]
    shuffled = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in pairs] * 2
    rng.shuffle(shuffled)
    one = sorted(tuple(r) for r in local_clustering_of(arcs_df(spark, pairs)).collect())
    two = sorted(tuple(r) for r in local_clustering_of(arcs_df(spark, shuffled)).collect())
    assert one == two


def test_sum_of_higher_lists_counts_each_edge_once(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(30), rng.randrange(30)) for _ in range(120)]
    fonl = G.ordered_neighbor_lists(arcs_df(spark, pairs))
    total = sum(len(r.higher) for r in fonl.collect())
    assert total == len({(min(a, b), max(a, b)) for a, b in pairs if a != b})


def test_vertex_degrees_and_neighbor_lists(spark):
    pairs = [(1, 2), (1, 2), (1, 3), (3, 1), (4, 4)]
    degs = {r.vertex: (r.out_degree, r.in_degree) for r in G.vertex_degrees(arcs_df(spark, pairs)).collect()}
    assert degs == {1: (2, 1), 2: (0, 1), 3: (1, 1), 4: (1, 1)}
    lists = {r.vertex: list(r.neighbors) for r in G.neighbor_lists(arcs_df(spark, pairs)).collect()}
    assert lists == {1: [2, 3], 3: [1], 4: [4]}


def test_transitivity_is_textbook_value(spark):
    fonl = G.ordered_neighbor_lists(arcs_df(spark, GRAPHS["paw"][0]), drop_self_loops=True)
    row = C.transitivity(T.total_triangles(fonl), C.wedge_count(fonl)).collect()[0]
    assert (row.triangles, row.wedges) == (1, 5)
    assert row.transitivity == pytest.approx(3 / 5)


try:
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
except ImportError:
    given = None

if given is not None:

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=60))
    def test_property_against_brute_force(spark, pairs):
        expected = brute_force(pairs)
        got = {r.vertex: (r.degree, r.triangles) for r in local_clustering_of(arcs_df(spark, pairs)).collect()}
        assert got == expected


def test_hub_with_a_third_of_the_edges(spark):
    from pyspark.sql import functions as F

    n = 30_000
    # A made-up graph: hub 0 tied to every third vertex, plus a ring and chords.
    hub = spark.range(1, n, 3).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    ring = spark.range(1, n).select(F.col("id").alias("src"), ((F.col("id") % (n - 1)) + 1).alias("dst"))
    chords = spark.range(1, n).select(F.col("id").alias("src"), (((F.col("id") * 7919) % (n - 1)) + 1).alias("dst"))
    res = local_clustering_of(hub.unionByName(ring).unionByName(chords))
    hub_row = res.where("vertex = 0").collect()[0]
    others = [(i, (i % (n - 1)) + 1) for i in range(1, n)] + [(i, ((i * 7919) % (n - 1)) + 1) for i in range(1, n)]
    ties = {(min(a, b), max(a, b)) for a, b in others if a != b}
    assert hub_row.degree == len(range(1, n, 3))
    assert hub_row.triangles == sum(1 for a, b in ties if a % 3 == 1 and b % 3 == 1)


def test_network_constraint_is_low_for_the_link_between_two_circles(spark):
    # Two triangles joined through vertex 0, and a self-follow and a repeat that don't count.
    ties = [(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6), (0, 1), (0, 4), (0, 0), (2, 1)]
    found = {r.vertex: (r.degree, r.constraint_score) for r in C.network_constraint(spark.createDataFrame(ties, "src long, dst long")).collect()}
    near = {v: {a + b - v for a, b in ties if v in (a, b) and a != b} for v in range(7)}
    share = lambda v: 1 / len(near[v])
    expected = {i: sum((share(i) + sum(share(i) * share(q) for q in near[i] & near[j])) ** 2 for j in near[i]) for i in near}
    assert {v: len(n) for v, n in near.items()} == {v: d for v, (d, _) in found.items()}
    assert all(abs(found[v][1] - c) < 1e-12 for v, c in expected.items())
    assert min(found, key=lambda v: found[v][1]) == 0 and abs(found[0][1] - 0.5) < 1e-12
