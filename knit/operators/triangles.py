"""Exact triangle enumeration and counting on ordered neighbor lists.

A triangle ``(a, b, c)`` with ranks ``a < b < c`` is found exactly once: ``b``
and ``c`` are in ``H(a)`` with ``c`` after ``b``, and ``c`` is in ``H(b)``.
The candidates ship each list suffix once per ``(a, b)`` instead of one row
per wedge, and the closing step is one equi-join on ``b`` followed by a
built-in ``array_intersect``.

Scale notes.  The closing join builds a hash table from the ordered lists
(one row per vertex, each list bounded by ``sqrt(2m)``) and streams the
candidate rows, whose total size is the wedge count ``O(m^1.5)``; the
candidates are never broadcast.  The high-degree vertices rank last, so
they rarely open a candidate row and the rows keyed by a hub are few.
Adaptive execution splits any remaining skewed partition of that join.
Per-vertex counts are summed with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knit.operators.graph import simple_degrees


def triangle_candidates(fonl: DataFrame, sort_candidates: bool = True) -> DataFrame:
    """Open wedges to test for closing: ``a, b, candidates``.

    For each vertex ``a`` with at least two entries in ``H(a)`` and each entry
    ``b`` but the last, ``candidates`` holds the entries after ``b``.  They are
    sorted by id when ``sort_candidates`` (for display); the closing step does
    not need that order.
    """
    n = F.size("higher")
    exploded = fonl.where(n > 1).select(
        F.col("vertex").alias("a"), "higher", F.posexplode("higher").alias("pos", "b")
    )
    rest = F.slice("higher", F.col("pos") + 2, F.size("higher") - F.col("pos") - 1)
    if sort_candidates:
        rest = F.sort_array(rest)
    return exploded.where(F.col("pos") < F.size("higher") - 1).select("a", "b", rest.alias("candidates"))


def _closed(fonl: DataFrame) -> DataFrame:
    """Candidate rows joined to ``H(b)``: ``a, b, closing`` where ``closing`` is
    the non-empty list of third corners ``c``."""
    cand = triangle_candidates(fonl, sort_candidates=False)
    hb = fonl.where(F.size("higher") > 0).select(F.col("vertex").alias("b"), F.col("higher").alias("hb"))
    joined = cand.join(hb.hint("shuffle_hash"), "b")
    closing = F.array_intersect("candidates", "hb")
    return joined.select("a", "b", closing.alias("closing")).where(F.size("closing") > 0)


def close_triangles(fonl: DataFrame) -> DataFrame:
    """Every triangle once: ``a, b, c`` ordered by ascending rank."""
    return _closed(fonl).select("a", "b", F.explode("closing").alias("c"))


def triangle_list(fonl: DataFrame) -> DataFrame:
    """Alias of :func:`close_triangles`."""
    return close_triangles(fonl)


def vertex_triangle_counts(fonl: DataFrame) -> DataFrame:
    """Triangles at each vertex: ``vertex, triangles``; no row where the count is 0.

    Each closed candidate row credits ``a`` and ``b`` with the number of its
    third corners and each corner with one, so a row emits ``2 + k`` credits
    rather than ``3k``.
    """
    k = F.size("closing").cast("long")
    credits = F.concat(
        F.array(
            F.struct(F.col("a").alias("vertex"), k.alias("n")),
            F.struct(F.col("b").alias("vertex"), k.alias("n")),
        ),
        F.transform("closing", lambda c: F.struct(c.alias("vertex"), F.lit(1).cast("long").alias("n"))),
    )
    return (
        _closed(fonl)
        .select(F.inline(credits))
        .groupBy("vertex")
        .agg(F.sum("n").alias("triangles"))
    )


def total_triangles(fonl: DataFrame) -> DataFrame:
    """One row ``triangles``: the number of triangles, 0 for a triangle-free graph."""
    return _closed(fonl).agg(F.coalesce(F.sum(F.size("closing").cast("long")), F.lit(0).cast("long")).alias("triangles"))


def total_from_counts(counts: DataFrame) -> DataFrame:
    """One row ``triangles = sum(triangles) div 3`` over per-vertex counts."""
    return counts.agg(F.expr("coalesce(sum(triangles), 0) div 3").cast("long").alias("triangles"))


def edge_triangle_support(edges: DataFrame, fonl: DataFrame) -> DataFrame:
    """For every undirected edge ``u < v``, the number of triangles it lies in:
    ``u, v, support``; edges in no triangle have support 0."""
    tri = close_triangles(fonl)
    sides = F.array(
        F.struct(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")),
        F.struct(F.least("a", "c").alias("u"), F.greatest("a", "c").alias("v")),
        F.struct(F.least("b", "c").alias("u"), F.greatest("b", "c").alias("v")),
    )
    support = tri.select(F.inline(sides)).groupBy("u", "v").agg(F.count(F.lit(1)).alias("support"))
    return (
        edges.select("u", "v")
        .join(support, ["u", "v"], "left")
        .select("u", "v", F.coalesce("support", F.lit(0).cast("long")).alias("support"))
    )


def triangles_through(edges: DataFrame, touched: DataFrame) -> DataFrame:
    """Triangles of the simple graph ``edges`` (``u < v``) that contain at least
    one edge of ``touched`` (``u < v``, a subset of ``edges``): ``a, b, c`` in
    ascending id order, each triangle once.

    For every touched edge only the neighbors of its lower-degree end are
    scanned, and each candidate third corner is checked with an equi-join
    against the edge table.  The work is proportional to the touched edges'
    neighborhoods, not to the graph, which is what makes incremental
    maintenance cheaper than a recount.
    """
    deg = simple_degrees(edges)
    du = deg.select(F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    ranked = touched.select("u", "v").join(du, "u").join(dv, "v")
    u_low = F.struct(F.col("du"), F.col("u")) < F.struct(F.col("dv"), F.col("v"))
    oriented = ranked.select(
        F.when(u_low, F.col("u")).otherwise(F.col("v")).alias("x"),
        F.when(u_low, F.col("v")).otherwise(F.col("u")).alias("y"),
    )
    adj = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("u").alias("x"), F.col("v").alias("w")),
                F.struct(F.col("v").alias("x"), F.col("u").alias("w")),
            )
        )
    )
    cand = oriented.join(adj, "x").where(F.col("w") != F.col("y"))
    closing = edges.select(F.col("u").alias("p"), F.col("v").alias("q"))
    found = cand.join(
        closing, (F.least("y", "w") == F.col("p")) & (F.greatest("y", "w") == F.col("q")), "left_semi"
    )
    t = found.select(F.array_sort(F.array("x", "y", "w")).alias("t")).distinct()
    return t.select(F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c"))


def corner_credits(triangles: DataFrame, sign: int = 1) -> DataFrame:
    """``vertex, n``: one credit (times ``sign``) per triangle corner."""
    return triangles.select(
        F.explode(F.array("a", "b", "c")).alias("vertex"), F.lit(sign).cast("long").alias("n")
    )
