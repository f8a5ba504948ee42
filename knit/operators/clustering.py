"""Clustering coefficients from ordered neighbor lists and triangle counts.

Whole-graph figures are one-row DataFrames.  They are combined by
:func:`side_by_side`, a union and a one-group aggregate, so no join is
planned for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knit.functions.columns import safe_ratio
from knit.operators.graph import orient_edges
from knit.operators.triangles import close_triangles


def lcc_column(degree: str = "degree", triangles: str = "triangles"):
    """``2 t / (d (d - 1))`` in double, 0 when ``d < 2``."""
    d = F.col(degree).cast("double")
    return F.when(F.col(degree) < 2, F.lit(0.0)).otherwise(2.0 * F.col(triangles).cast("double") / (d * (d - 1.0)))


def local_clustering(vertices: DataFrame, counts: DataFrame) -> DataFrame:
    """Local clustering of every vertex of ``vertices`` (``vertex, degree``; the
    ordered neighbor lists or the degree table they were built from):
    ``vertex, degree, triangles, lcc``.

    ``triangles`` is 0 where the vertex has no triangle (left join); ``lcc`` is
    ``2 t / (d (d - 1))`` and 0 when ``d < 2``.
    """
    return (
        vertices.select("vertex", "degree")
        .join(counts, "vertex", "left")
        .select(
            "vertex",
            "degree",
            F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"),
        )
        .withColumn("lcc", lcc_column())
    )


def vertex_count(vertices: DataFrame) -> DataFrame:
    """One row ``vertices``: the number of rows (vertices) of a vertex table."""
    return vertices.agg(F.count(F.lit(1)).alias("vertices"))


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put the columns of several one-row DataFrames into one row."""
    columns = [c for df in one_row for c in df.columns]
    types = _column_types(one_row)
    parts = [
        df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in columns])
        for df in one_row
    ]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.agg(*[F.max(c).alias(c) for c in columns])


def _column_types(frames) -> dict:
    out = {}
    for df in frames:
        for c, t in df.dtypes:
            out[c] = t
    return out


def global_clustering(vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """Whole-graph figures: ``vertices, triangles, gcc, gcc_pairs``.

    ``gcc = T / (n (n - 1))`` is the job's global coefficient as its summary
    line reports it and ``gcc_pairs = T / C(n, 2)`` the "triangles over vertex
    pairs" reading of the same figure; both are 0 when ``n < 2``.  Neither is transitivity and
    both can exceed 1 on small dense graphs; see :func:`transitivity`.
    """
    n = F.col("vertices").cast("double")
    pairs = n * (n - 1.0)
    small = F.col("vertices") < 2
    return side_by_side(vertices, triangles).select(
        "vertices",
        "triangles",
        F.when(small, F.lit(0.0)).otherwise(F.col("triangles").cast("double") / pairs).alias("gcc"),
        F.when(small, F.lit(0.0)).otherwise(F.col("triangles").cast("double") / (pairs / 2.0)).alias("gcc_pairs"),
    )


def wedge_count(degrees: DataFrame) -> DataFrame:
    """One row ``wedges = sum k (k - 1) / 2`` over simple-graph degrees."""
    k = F.col("degree").cast("long")
    return degrees.agg(F.coalesce(F.sum(F.shiftright(k * (k - 1), 1)), F.lit(0)).cast("long").alias("wedges"))


def transitivity(triangles: DataFrame, wedges: DataFrame) -> DataFrame:
    """Textbook global clustering: ``triangles, wedges, transitivity = 3T / wedges``
    (0 without wedges)."""
    return side_by_side(triangles, wedges).select(
        "triangles", "wedges", safe_ratio(3 * F.col("triangles"), F.col("wedges")).alias("transitivity")
    )


def average_local_clustering(local: DataFrame) -> DataFrame:
    """Mean local clustering over all vertices and over those with degree >= 2:
    ``vertices, mean_lcc, eligible, mean_lcc_eligible``."""
    eligible = F.col("degree") >= 2
    return local.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.avg("lcc"), F.lit(0.0)).alias("mean_lcc"),
        F.count(F.when(eligible, 1)).alias("eligible"),
        F.avg(F.when(eligible, F.col("lcc"))).alias("mean_lcc_eligible"),
    )


def network_constraint(arcs: DataFrame) -> DataFrame:
    """Burt's network constraint: ``vertex, degree, constraint_score``; low scores mark brokers.

    Vertex ``i`` spends ``1 / k(i)`` of its ties on each neighbor ``j``, and through
    every common neighbor ``q`` a further ``1 / (k(i) k(q))``; the score sums the
    squares over all ``j``.  The sum over ``q`` is the same for both ends of an
    edge, so it is added up once for each edge from the triangles, whose corners
    carry their degrees: no lookup follows the triangle list.
    """
    ties = orient_edges(arcs, drop_self_loops=True).select(F.col("src_rank").alias("low"), F.col("dst_rank").alias("high"))
    lists = ties.groupBy(F.col("low").alias("vertex")).agg(F.sort_array(F.collect_list("high")).alias("higher"))
    side = lambda low, high, third: F.struct(F.col(low).alias("low"), F.col(high).alias("high"), (1.0 / F.col(f"{third}.degree")).alias("w"))
    through = (
        close_triangles(lists)
        .select(F.inline(F.array(side("a", "b", "c"), side("a", "c", "b"), side("b", "c", "a"))))
        .groupBy("low", "high")
        .agg(F.sum("w").alias("w"))
    )
    spent = F.pow(1.0 + F.coalesce("w", F.lit(0.0)), F.lit(2.0)).alias("spent")
    ends = F.array(F.struct(F.col("low").alias("end"), spent), F.struct(F.col("high").alias("end"), spent))
    scores = ties.join(through, ["low", "high"], "left").select(F.inline(ends)).groupBy("end").agg(F.sum("spent").alias("spent"))
    degree = F.col("end.degree").cast("long")
    return scores.select("end.vertex", degree.alias("degree"), (F.col("spent") / degree / degree).alias("constraint_score"))
