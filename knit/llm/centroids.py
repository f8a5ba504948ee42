"""Centroid clustering of integer vectors, with candidates filtered by n-simplex projection.

A few vectors serve as pivots.  Every vector's distances to them are cached as
the apex of a simplex on the pivots (Connor et al., Information Systems 2017):
coordinates within the pivots' span, and a height above it.  Between two
apexes the distance with heights subtracted is a lower bound of the true one,
with heights added an upper bound.  Centroids whose lower bound is above
another's upper bound can't be nearest; only the others are compared exactly,
in integers, so results never depend on rounding.

Vectors are written once with their apexes and read once a round.  A round's
only results are sums per cluster, combined in every task before they move.

Kept are vectors of exactly ``size`` components that are neither null nor NaN
nor infinite; repeated rows count each.  Components of 2**17 and more (or -2**17
and less) are read as that limit, so every distance fits a bigint; sums that
would not are given as the largest bigint.  With fewer kept vectors than
clusters, each is a centroid at first; with none, the result is empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.llm.storage import stored
from knit.sources.tables import read_table

SCALE = 1024
_LIMIT = 1 << 27
_LARGEST = (1 << 63) - 1


class Simplex:
    """Apexes over those of ``pivots`` that span a well-shaped simplex."""

    def __init__(self, pivots: np.ndarray):
        pivots = pivots.astype(np.int64)
        chosen, basis = [0], np.zeros((0, pivots.shape[1]))
        for i in range(1, len(pivots)):
            side = (pivots[i] - pivots[0]).astype(float)
            above = side - basis.T @ (basis @ side)
            height = np.linalg.norm(above)
            if height > 0.1 * np.linalg.norm(side):
                chosen.append(i)
                basis = np.vstack([basis, above / height])
        self.pivots = pivots[chosen]
        corners = (self.pivots[1:] - self.pivots[0]).astype(float) @ basis.T
        self.norms = (corners**2).sum(1)
        self.solve = np.linalg.inv(2 * corners) if len(corners) else np.zeros((0, 0))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its place in the pivots' span, then its height above it."""
        squared = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], axis=1).astype(float)
        inside = (squared[:, :1] + self.norms - squared[:, 1:]) @ self.solve.T
        height = np.sqrt(np.maximum(squared[:, 0] - (inside**2).sum(1), 0))
        return np.column_stack([inside, height])


def possible(apexes: np.ndarray, of_centroids: np.ndarray) -> np.ndarray:
    """``vector x centroid``: whether the bounds leave room for the centroid to be the nearest."""
    inside, height = apexes[:, :-1], apexes[:, -1:]
    sizes, own = (of_centroids**2).sum(1), (apexes**2).sum(1)[:, None]
    across = (inside**2).sum(1)[:, None] + (of_centroids[:, :-1] ** 2).sum(1) - 2 * inside @ of_centroids[:, :-1].T
    lower, upper = across + (height - of_centroids[:, -1]) ** 2, across + (height + of_centroids[:, -1]) ** 2
    slack = 1e-6 * (own + sizes) + 1
    return lower - slack <= (upper + slack).min(1, keepdims=True)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number in a tie."""
    able = possible(apexes, simplex.apexes(centroids))
    cluster = np.zeros(len(vectors), np.int32)
    least = np.full(len(vectors), _LARGEST)
    for number, centroid in enumerate(centroids):
        at = np.flatnonzero(able[:, number])
        apart = vectors[at] - centroid
        squared = np.einsum("ij,ij->i", apart, apart)
        closer = squared < least[at]
        cluster[at[closer]], least[at[closer]] = number, squared[closer]
    return cluster, least


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _whole(component: Column) -> Column:
    scaled = F.floor(F.greatest(F.least(component.cast("double"), F.lit(float(_LIMIT // SCALE))), F.lit(-float(_LIMIT // SCALE))) * SCALE)
    return scaled.cast("int")


def whole_vectors(table: DataFrame, size: int) -> DataFrame:
    """``vec_id, vector``: kept vectors as integers ``floor(1024 x)``."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    kept = table.select("vec_id", "embedding").where((F.size("embedding") == size) & F.forall("embedding", finite))
    return kept.select("vec_id", F.transform("embedding", _whole).alias("vector"))


def centroid_clusters(table: DataFrame, size: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every kept vector, and the final centroids.

    The first centroids are the vectors whose ids hash lowest with ``seed``
    (null ids last).  Each round moves a centroid to the rounded-down mean of
    its vectors; one without vectors stays.
    """
    vectors = whole_vectors(table, size)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, size), np.int64)
    centroids = np.array([row.vector for row in first], np.int64)
    simplex = Simplex(centroids)

    def describe(batches):
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("vector"), np.int64))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * apexes.shape[1]
            yield pa.record_batch({**{c: batch.column(c) for c in ("vec_id", "vector")}, "apex": pa.ListArray.from_arrays(offsets, apexes.ravel())})

    cached = stored(vectors.mapInArrow(describe, f"vec_id {id_type}, vector array<int>, apex array<double>"), "vector-apexes")

    def assigned(batch, centroids):
        own = _matrix(batch.column("vector"), np.int64)
        return own, *nearest(own, _matrix(batch.column("apex"), float), centroids, simplex)

    for _ in range(rounds):

        def sums(batches, centroids=centroids):
            total = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                if len(batch):
                    own, cluster, _ = assigned(batch, centroids)
                    for number in np.unique(cluster):
                        of = own[cluster == number]
                        total[number] += np.append(of.sum(0), len(of))
            cell = np.arange(total.size)
            yield pa.record_batch({"cluster": cell // (size + 1), "place": cell % (size + 1), "part": total.ravel()})

        parts = cached.select("vector", "apex").mapInArrow(sums, "cluster long, place long, part long")
        found = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
        total = {(row.cluster, row.place): int(row.total) for row in found}
        centroids = np.array(
            [[total[c, d] // total[c, size] for d in range(size)] if total[c, size] else old for c, old in enumerate(centroids)], np.int64
        )

    def final(batches):
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch, centroids)
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": cluster, "distance": distance})

    return stored(cached.mapInArrow(final, f"vec_id {id_type}, cluster int, distance long"), "vector-clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-component ``embeddings``, each with its inertia and a digest of its centroid."""
    members, centroids = centroid_clusters(read_table(spark, data_dir, "embeddings"))
    digests = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    per_cluster = members.groupBy(F.col("cluster").alias("of")).agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread"))
    # One row per cluster.
    spreads = {row.of: int(row.spread) for row in per_cluster.collect()}
    inertia = min(sum(spreads.values()), _LARGEST)
    facts = spark.createDataFrame(
        [(c, min(spreads.get(c, 0), _LARGEST), inertia, digest) for c, digest in digests],
        "of int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return members.join(facts, F.col("cluster") == F.col("of")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
