"""Centroid clusters against plain integer arithmetic, on vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np

from knit.llm.centroids import Simplex, centroid_clusters, possible

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int"


def plain_clusters(rows, size, clusters, rounds, seed):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))

    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in kept]
        for n in range(len(centers)):
            own = [v for (_, v), c in zip(kept, of) if c == n]
            centers[n] = [sum(column) // len(own) for column in zip(*own)] if own else centers[n]
    return sorted(((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), key=str), centers


def test_clusters_equal_plain_arithmetic(spark):
    rng = random.Random(5)
    rows = [(i, [float(np.float32(rng.gauss(3 * (i % 4), 1))) for _ in range(6)], i, 0) for i in range(300)]
    rows += [(300 + i, rows[7][1], None, None) for i in range(60)]  # one vector many times
    rows += [(None, rows[3][1], 1, 1), (7, rows[9][1], 1, 1), (400, None, 1, 1), (401, [], 1, 1), (402, [1.0] * 5, 1, 1)]
    rows += [(403, [1.0] * 5 + [None], 1, 1), (404, [1.0] * 5 + [float("nan")], 1, 1), (405, [float("-inf")] * 6, 1, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    members, centroids = centroid_clusters(table, size=6, clusters=5, rounds=4)
    expected, centers = plain_clusters(rows, 6, 5, 4, 3)
    assert sorted(map(tuple, members.collect()), key=str) == expected
    assert centroids.tolist() == centers


def test_few_equal_and_no_vectors(spark):
    alike = spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(3)], SCHEMA)
    members, centroids = centroid_clusters(alike, size=2)
    assert [(r.cluster, r.distance) for r in members.collect()] == [(0, 0)] * 3 and len(centroids) == 3
    members, centroids = centroid_clusters(alike.limit(0), size=2)
    assert members.columns == ["vec_id", "cluster", "distance"] and members.count() == 0 and len(centroids) == 0


def test_components_beyond_the_limit_are_read_as_the_limit(spark):
    members, _ = centroid_clusters(spark.createDataFrame([(1, [3e38, -3e38], 0, 0), (2, [0.0, 0.0], 0, 0)], SCHEMA), size=2, clusters=1, rounds=0)
    assert max(r.distance for r in members.collect()) == 2 * (1 << 27) ** 2


def test_bounds_never_exclude_the_nearest_and_exclude_some():
    rng = np.random.default_rng(1)
    centers = rng.integers(-3000, 3000, (8, 10))
    vectors = centers[rng.integers(0, 8, 500)] + rng.integers(-300, 300, (500, 10))
    simplex = Simplex(centers)
    able = possible(simplex.apexes(vectors), simplex.apexes(centers + 7))
    true = ((vectors[:, None] - (centers + 7)) ** 2).sum(2).argmin(1)
    assert able[np.arange(500), true].all() and able.mean() < 0.5
