"""Estimates over the follow graph, for monitoring at very large scale.

The graph is the simple undirected follow graph (two distinct accounts are
joined when either follows the other; self-follows and repeats are ignored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import safe_ratio
from knit.operators import clustering as C
from knit.operators import estimates as E
from knit.operators import graph as G
from knit.sources.tables import read_follow_arcs


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.undirected_edges(read_follow_arcs(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str, wedges: int = E.WEDGES, seed: int = 7) -> DataFrame:
    """Estimated number of triangles, from a sample of ``wedges`` wedges: ``triangles_estimate``."""
    return E.triangle_estimate(_edges(spark, data_dir), wedges, seed)


def approx_transitivity(spark: SparkSession, data_dir: str, wedges: int = E.WEDGES, seed: int = 7) -> DataFrame:
    """Estimated transitivity: ``transitivity_estimate = 3 T_est / wedges``,
    with the exact wedge count (a degree aggregate) and the sampled triangle
    estimate, clipped to ``[0, 1]``."""
    edges = _edges(spark, data_dir)
    both = C.side_by_side(E.triangle_estimate(edges, wedges, seed), C.wedge_count(G.simple_degrees(edges)))
    est = safe_ratio(3.0 * F.col("triangles_estimate"), F.col("wedges"))
    return both.select(F.least(F.lit(1.0), F.greatest(F.lit(0.0), est)).alias("transitivity_estimate"))


def approx_local_clustering(spark: SparkSession, data_dir: str, min_degree: int = 100) -> DataFrame:
    """Estimated local clustering of accounts with at least ``min_degree``
    neighbors: ``vertex, degree, lcc_estimate``."""
    return E.sampled_local_clustering(_edges(spark, data_dir), min_degree=min_degree)


def approx_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct followers per followed account (exact up to 100):
    ``account_id, followers_estimate``."""
    arcs = read_follow_arcs(spark, data_dir)
    est = E.distinct_count_estimate(arcs, "dst", "src", exact_below=100)
    return est.select(F.col("dst").alias("account_id"), F.col("estimate").alias("followers_estimate"))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of the degrees: ``q, degree``."""
    return E.degree_quantiles(G.simple_degrees(_edges(spark, data_dir)))
