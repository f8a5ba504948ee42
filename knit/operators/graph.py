"""Graph preparation: arcs, neighbor lists, degrees and ordered neighbor lists.

A graph is a DataFrame of arcs ``src long, dst long``.  Every function here is
a lazy ``DataFrame -> DataFrame`` transformation built from built-in
expressions; nothing is collected to the driver.

Scale notes.  Degrees are counts, so a hub's rows are combined map-side and
never gathered into one task.  The only lists that are collected per vertex
are the *higher-ranked* neighbors ``H(v)`` of the ordered neighbor lists;
ranking by ``(degree, id)`` bounds every such list by ``sqrt(2m)`` for ``m``
edges, however skewed the degrees are.  The degree lookups are equi-joins that
adaptive query execution turns into broadcasts while the vertex table is
small and splits when a hub key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knit.functions.columns import rank_key

ARC_COLUMNS = ("src", "dst")


def arcs_from(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Arcs ``src, dst`` (bigint) from two columns of a table; rows with a
    null endpoint are left out.

    The operators also accept other orderable vertex types, such as
    ``struct<graph, id>`` to process many graphs in one run.
    """
    return df.select(F.col(src).cast("long").alias("src"), F.col(dst).cast("long").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def symmetrize_edges(arcs: DataFrame) -> DataFrame:
    """Each arc together with its reverse, in one pass over the input.

    Duplicates are kept; callers that need a simple graph take ``distinct``.
    """
    both = F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return arcs.select(F.inline(both))


def distinct_arcs(arcs: DataFrame, symmetrize: bool = False, drop_self_loops: bool = False) -> DataFrame:
    """Distinct arcs, optionally with reverses added and self-loops removed."""
    a = arcs.select("src", "dst")
    if drop_self_loops:
        a = a.where(F.col("src") != F.col("dst"))
    if symmetrize:
        a = symmetrize_edges(a)
    return a.distinct()


def _known(df: DataFrame, *columns: str) -> DataFrame:
    """State that ``columns`` are never null.

    Joins infer such filters by themselves and push them below the shuffle of
    their input; stating them on an intermediate that several consumers share
    keeps its plan identical everywhere, so Spark computes it once and reuses
    the shuffle output instead of recomputing it per consumer.
    """
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def undirected_edges(arcs: DataFrame) -> DataFrame:
    """The simple undirected graph: one row ``u < v`` per pair joined by an arc
    in either direction; self-loops and repeats are ignored."""
    edges = (
        arcs.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("u"),
            F.greatest("src", "dst").alias("v"),
        )
        .distinct()
    )
    return _known(edges, "u", "v")


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Both orientations ``src, dst`` of undirected edges ``u, v``."""
    return symmetrize_edges(edges.select(F.col("u").alias("src"), F.col("v").alias("dst")))


def neighbor_lists(arcs: DataFrame) -> DataFrame:
    """Distinct out-neighbors of each source, ascending: ``vertex, neighbors``.

    Parallel arcs collapse and a self-loop puts the vertex in its own list.
    Collects whole lists, so it is a reporting operator; the triangle
    pipeline itself only ever collects the bounded higher-ranked lists.
    """
    return (
        arcs.select("src", "dst")
        .distinct()
        .groupBy(F.col("src").alias("vertex"))
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    )


def vertex_degrees(arcs: DataFrame) -> DataFrame:
    """Out- and in-degree of every vertex on distinct arcs: ``vertex, out_degree, in_degree``.

    Computed as one aggregation over the arcs tagged by side, so a hub is
    combined map-side and there is no join.
    """
    a = arcs.select("src", "dst").distinct()
    sides = F.array(
        F.struct(F.col("src").alias("vertex"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("vertex"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    return (
        a.select(F.inline(sides))
        .groupBy("vertex")
        .agg(F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"))
    )


def symmetric_degrees(arcs: DataFrame) -> DataFrame:
    """``vertex, degree`` of distinct arcs that already hold both directions;
    a self-loop counts 1."""
    return arcs.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))


def simple_degrees(edges: DataFrame, loops: DataFrame | None = None) -> DataFrame:
    """``vertex, degree`` of the undirected simple graph given as edges ``u < v``.

    ``loops`` (a ``vertex`` column of distinct self-loop vertices) adds one to
    the degree of each such vertex, as the clustering job counts them.
    """
    ends = edges.select(
        F.inline(F.array(F.struct(F.col("u").alias("vertex")), F.struct(F.col("v").alias("vertex"))))
    )
    if loops is not None:
        ends = ends.unionByName(loops.select("vertex"))
    return _known(ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree")), "vertex")


def self_loop_vertices(arcs: DataFrame) -> DataFrame:
    """Distinct vertices with a self-loop: ``vertex``."""
    return _known(arcs.where(F.col("src") == F.col("dst")).select(F.col("src").alias("vertex")).distinct(), "vertex")


def neighbor_degrees(arcs: DataFrame, degrees: DataFrame | None = None) -> DataFrame:
    """Tell each vertex the id and out-degree of each in-neighbor:
    ``vertex, neighbor, neighbor_degree`` on distinct arcs ``neighbor -> vertex``."""
    a = arcs.select("src", "dst").distinct()
    if degrees is None:
        degrees = vertex_degrees(a)
    deg = degrees.select(F.col("vertex").alias("src"), F.col("out_degree").alias("neighbor_degree"))
    return a.join(deg, "src").select(
        F.col("dst").alias("vertex"), F.col("src").alias("neighbor"), "neighbor_degree"
    )


def _ranked_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Undirected edges ``u, v`` with both endpoints' ranks: ``u, v, ru, rv``."""
    du = degrees.select(F.col("vertex").alias("u"), F.col("degree").alias("du"))
    dv = degrees.select(F.col("vertex").alias("v"), F.col("degree").alias("dv"))
    return (
        edges.join(du, "u")
        .join(dv, "v")
        .select(
            "u",
            "v",
            rank_key(F.col("du"), F.col("u")).alias("ru"),
            rank_key(F.col("dv"), F.col("v")).alias("rv"),
        )
    )


def orient_edges(arcs: DataFrame, symmetrize: bool = True, drop_self_loops: bool = False) -> DataFrame:
    """Orient every edge from its lower- to its higher-ranked end.

    Rank is ``(degree, id)``, so each undirected edge survives exactly once
    and each vertex keeps only neighbors of higher degree, or equal degree and
    higher id.  Output: ``src, dst, src_rank, dst_rank`` with
    ``dst_rank > src_rank``; ranks are ``struct<degree, vertex>``.

    With ``symmetrize=False`` the arcs are taken as given: an arc ``u -> v``
    survives when ``(out(u), u) > (in(v), v)``, and it is reported as
    ``src = v`` (the vertex whose list holds it) and ``dst = u``.
    """
    if not symmetrize:
        return _directed_oriented(arcs)
    edges = undirected_edges(arcs)
    deg = simple_degrees(edges, None if drop_self_loops else self_loop_vertices(arcs))
    return _oriented(edges, deg)


def _oriented(edges: DataFrame, deg: DataFrame) -> DataFrame:
    e = _ranked_edges(edges, deg)
    u_low = F.col("ru") < F.col("rv")
    return e.select(
        F.when(u_low, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_low, F.col("v")).otherwise(F.col("u")).alias("dst"),
        F.when(u_low, F.col("ru")).otherwise(F.col("rv")).alias("src_rank"),
        F.when(u_low, F.col("rv")).otherwise(F.col("ru")).alias("dst_rank"),
    )


def _directed_oriented(arcs: DataFrame) -> DataFrame:
    a = arcs.select("src", "dst").distinct()
    deg = vertex_degrees(a)
    out_u = deg.select(F.col("vertex").alias("src"), F.col("out_degree").alias("out_u"))
    in_v = deg.select(F.col("vertex").alias("dst"), F.col("in_degree").alias("in_v"))
    e = a.join(out_u, "src").join(in_v, "dst")
    ru = rank_key(F.col("out_u"), F.col("src"))
    rv = rank_key(F.col("in_v"), F.col("dst"))
    return e.where(ru > rv).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), rv.alias("src_rank"), ru.alias("dst_rank")
    )


def _pack_lists(vertices: DataFrame, oriented: DataFrame) -> DataFrame:
    """One row per vertex of ``vertices (vertex, degree)`` with its higher
    neighbors, sorted by rank.  Vertices without higher neighbors keep their
    row with an empty list.  One shuffle over ``vertices`` plus the oriented
    edges; each collected list holds only higher-ranked neighbors."""
    entry_type = oriented.schema["dst_rank"].dataType
    rows = vertices.select(
        "vertex", F.col("degree").cast("long").alias("degree"), F.lit(None).cast(entry_type).alias("entry")
    ).unionByName(
        oriented.select(
            F.col("src").alias("vertex"), F.lit(None).cast("long").alias("degree"), F.col("dst_rank").alias("entry")
        )
    )
    packed = rows.groupBy("vertex").agg(
        F.max("degree").alias("degree"), F.sort_array(F.collect_list("entry")).alias("ranked")
    )
    fonl = packed.where(F.col("degree").isNotNull()).select(
        "vertex", "degree", F.col("ranked.vertex").alias("higher")
    )
    return _known(fonl, "vertex")


def fonl_parts(arcs: DataFrame, symmetrize: bool = True, drop_self_loops: bool = False):
    """``(fonl, vertices)``: the ordered neighbor lists and the ``vertex,
    degree`` table they were built from (one row per list).

    Jobs that need both use the pair, so Spark reads the shared degree
    aggregation once instead of re-aggregating the lists.
    """
    if symmetrize:
        edges = undirected_edges(arcs)
        deg = simple_degrees(edges, None if drop_self_loops else self_loop_vertices(arcs))
        return _pack_lists(deg, _oriented(edges, deg)), deg
    a = arcs.select("src", "dst").distinct()
    deg = _known(
        vertex_degrees(a).where(F.col("in_degree") > 0).select("vertex", F.col("in_degree").alias("degree")),
        "vertex",
    )
    return _pack_lists(deg, _directed_oriented(a)), deg


def ordered_neighbor_lists(arcs: DataFrame, symmetrize: bool = True, drop_self_loops: bool = False) -> DataFrame:
    """Filtered ordered neighbor lists (FONL): ``vertex, degree, higher``.

    ``degree`` is the number of distinct neighbors (a self-loop counts 1 unless
    ``drop_self_loops``); ``higher`` holds the neighbors ranked above the
    vertex by ``(degree, id)``, sorted by that rank.  Every vertex keeps its
    row, also with an empty list.

    With ``symmetrize=False`` the arcs are used as given: rows exist for
    vertices with an incoming arc, ``degree`` is the in-degree and ``higher``
    lists in-neighbors ``u`` with ``(out(u), u) > (in(v), v)``, sorted by
    ``(out(u), u)``.
    """
    return fonl_parts(arcs, symmetrize, drop_self_loops)[0]


def rank_of(degree: Column, vertex: Column) -> Column:
    """Public alias of the rank key, for callers that order vertices themselves."""
    return rank_key(degree, vertex)
