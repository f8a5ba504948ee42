"""Estimates for very large graphs: triangle totals, local clustering of
high-degree vertices, distinct follower counts and degree quantiles.

All sampling is done with hashes of vertex ids and a seed, so a run is
repeatable, every executor makes the same choice for the same vertex, and
nothing is shuffled to take a sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knit.operators import graph as G

#: Wedges looked at for a triangle estimate.  If a share ``c`` of the wedges closes, the
#: estimate's relative standard error is about ``sqrt((1 - c) / (c * WEDGES))``: 1 % at ``c = 0.01``.
WEDGES = 1_000_000
#: Pairs of neighbors looked at for each account: a standard error of at most 0.011.
PAIRS = 2_000
#: Rows from which a key gets a sketch.  A sketch takes some 13 KB however few rows it has seen,
#: so with one for every key, memory would grow with the number of keys.
SKETCHED_ROWS = 10_000


def _unit_hash(*cols, seed: int) -> F.Column:
    """A hash of ``cols`` mapped to ``[0, 1)``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _pair_count(items: str) -> F.Column:
    return F.size(items).cast("double") * (F.size(items) - 1) / 2


def sampled_pairs(lists: DataFrame, items: str, step: F.Column, seed: int) -> DataFrame:
    """``vertex, x, y``: about every ``step``-th pair of entries of each list, from a random start.

    The pairs of a list are numbered, so only those taken are ever made.  Each
    pair has the same chance; with a ``step`` of 1 all are taken once.
    """
    start = _unit_hash("vertex", seed=seed) * step
    picks = F.ceil((_pair_count(items) - start) / step)

    def pair(t):
        # Pair k joins entry j with an entry i < j, where k = j (j - 1) / 2 + i.
        k = F.floor(start + t * step)
        j = F.floor((1 + F.sqrt(1 + 8 * k.cast("double"))) / 2)
        i = k - F.floor(j * (j - 1) / 2)
        return F.struct(F.get(items, i.cast("int")).alias("x"), F.get(items, j.cast("int")).alias("y"))

    taken = F.transform(F.sequence(F.lit(0).cast("long"), picks - 1), pair)
    return lists.where(picks > 0).select("vertex", F.inline(taken))


def _tied(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """The pairs that are joined by an edge."""
    placed = pairs.select("vertex", F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"))
    return placed.join(edges.select("u", "v"), ["u", "v"])


def triangle_estimate(edges: DataFrame, wedges: int = WEDGES, seed: int = 7) -> DataFrame:
    """``triangles_estimate``: the number of triangles of the simple graph ``edges`` (``u < v``).

    A triangle is one pair of higher-ranked neighbors of its lowest corner.  About
    ``wedges`` of these pairs are taken evenly from all of them, and the joined ones
    counted.  Unbiased, and 0 for a graph without triangles.
    """
    arcs = edges.select(F.col("u").alias("src"), F.col("v").alias("dst"))
    lists = G.ordered_neighbor_lists(arcs, drop_self_loops=True).where(F.size("higher") > 1)
    total = lists.agg(F.sum(_pair_count("higher"))).first()[0] or 0.0
    step = max(1.0, total / wedges)
    closed = _tied(sampled_pairs(lists, "higher", F.lit(step), seed), edges)
    return closed.agg((F.count(F.lit(1)) * F.lit(step)).alias("triangles_estimate"))


def sampled_local_clustering(
    edges: DataFrame, min_degree: int = 100, sample_size: int = 250, pairs: int = PAIRS, seed: int = 11
) -> DataFrame:
    """Local clustering of vertices with at least ``min_degree`` neighbors:
    ``vertex, degree, lcc_estimate``.

    About ``sample_size`` neighbors of each vertex are drawn by hash, then about
    ``pairs`` pairs of them; the estimate is the share of these pairs that are
    joined.  So no vertex gathers or emits more than that, however popular it is.
    """
    ends = G.edge_endpoints(edges)
    big = G.simple_degrees(edges).where(F.col("degree") >= min_degree)
    rate = F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("degree"))
    picked = (
        ends.join(big.withColumnRenamed("vertex", "src"), "src")
        .where(_unit_hash(F.col("src"), F.col("dst"), seed=seed) < rate)
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.sort_array(F.collect_list("dst")).alias("s"))
    )
    step = F.greatest(F.lit(1.0), _pair_count("s") / pairs)
    drawn = sampled_pairs(picked, "s", step, seed)
    looked_at = drawn.groupBy("vertex").agg(F.count(F.lit(1)).alias("n"))
    links = _tied(drawn, edges).groupBy("vertex").agg(F.count(F.lit(1)).alias("links"))
    share = F.coalesce(F.col("links") / F.col("n"), F.lit(0.0))
    return big.join(looked_at, "vertex", "left").join(links, "vertex", "left").select("vertex", "degree", share.alias("lcc_estimate"))


def distinct_count_estimate(
    rows: DataFrame, key: str, value: str, exact_below: int = 100, rsd: float = 0.01, sketched_rows: int = SKETCHED_ROWS
) -> DataFrame:
    """Distinct ``value`` count per ``key``: ``key, estimate``.

    Keys with more than ``sketched_rows`` rows get a HyperLogLog++ sketch
    (``approx_count_distinct``), combined map-side; there are at most
    ``rows / sketched_rows`` of them.  All other keys are counted exactly, and
    so are those whose estimate is within a margin of ``exact_below``.
    """
    frequent = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > sketched_rows).select(key)
    sketched = rows.join(frequent, key, "left_semi").groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("long").alias("estimate"))
    sketched = sketched.where(F.col("estimate") > int(exact_below * 1.5))
    others = rows.join(sketched.select(key), key, "left_anti").select(key, value).distinct()
    return others.groupBy(key).agg(F.count(F.lit(1)).alias("estimate")).unionByName(sketched)


def degree_quantiles(degrees: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """``q, degree`` per quantile, from Spark's mergeable quantile summaries;
    the rank error is at most ``1 / accuracy`` of the number of vertices."""
    qs = [float(q) for q in quantiles]
    values = degrees.agg(F.percentile_approx("degree", qs, accuracy).alias("d"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("d").cast("array<bigint>").alias("degree")))
    )
