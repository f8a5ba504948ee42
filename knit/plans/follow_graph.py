"""Jobs over the follow graph: neighbor lists, degrees, triangles and clustering.

Each job takes ``(spark, data_dir)``, reads the ``follows`` table under
``data_dir`` and returns a lazy DataFrame.  Follows rows with a null id are
left out.  Unless a job says otherwise the graph is *symmetrized*: two
accounts are joined when either follows the other, and a self-follow counts
once in the degree but never forms a triangle.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(as DuckDB runs it); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.operators import clustering as C
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.sources.tables import read_follow_arcs


def follow_fonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered neighbor lists of the symmetrized follow graph."""
    return G.ordered_neighbor_lists(read_follow_arcs(spark, data_dir))


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followees of each follower, ascending: ``vertex, neighbors``."""
    return G.neighbor_lists(read_follow_arcs(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-degree of every account on distinct follow arcs."""
    return G.vertex_degrees(read_follow_arcs(spark, data_dir))


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow arc and its reverse, repeats kept: ``src, dst``."""
    return G.symmetrize_edges(read_follow_arcs(spark, data_dir))


def neighbor_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account with the id and degree of each account joined to it
    (symmetrized graph): ``vertex, neighbor, neighbor_degree``."""
    arcs = G.distinct_arcs(read_follow_arcs(spark, data_dir), symmetrize=True)
    deg = G.symmetric_degrees(arcs).select("vertex", F.col("degree").alias("out_degree"))
    return G.neighbor_degrees(arcs, deg)


def orient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each undirected follow tie once, from the lower- to the higher-ranked end:
    ``src, dst, src_degree, dst_degree``."""
    o = G.orient_edges(read_follow_arcs(spark, data_dir))
    return o.select(
        "src", "dst", F.col("src_rank.degree").alias("src_degree"), F.col("dst_rank.degree").alias("dst_degree")
    )


def ordered_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered ordered neighbor list of each account: ``vertex, degree, higher``."""
    return follow_fonl(spark, data_dir)


def triangle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open wedges to close: ``a, b, candidates`` (candidates sorted by id)."""
    return T.triangle_candidates(follow_fonl(spark, data_dir), sort_candidates=True)


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every triangle of the undirected follow graph once: ``a, b, c`` by ascending rank."""
    return T.close_triangles(follow_fonl(spark, data_dir))


def vertex_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles per account: ``vertex, triangles``; accounts in none have no row."""
    return T.vertex_triangle_counts(follow_fonl(spark, data_dir))


def total_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of triangles of the undirected follow graph."""
    return T.total_triangles(follow_fonl(spark, data_dir))


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of accounts in the follow graph."""
    return C.vertex_count(G.fonl_parts(read_follow_arcs(spark, data_dir))[1])


def local_clustering_of(arcs: DataFrame, symmetrize: bool = True, drop_self_loops: bool = False) -> DataFrame:
    """``vertex, degree, triangles, lcc`` of any arc table."""
    fonl, vertices = G.fonl_parts(arcs, symmetrize=symmetrize, drop_self_loops=drop_self_loops)
    return C.local_clustering(vertices, T.vertex_triangle_counts(fonl))


def global_clustering_of(arcs: DataFrame) -> DataFrame:
    """``vertices, triangles, gcc, gcc_pairs`` of any arc table (symmetrized)."""
    fonl, vertices = G.fonl_parts(arcs)
    return C.global_clustering(C.vertex_count(vertices), T.total_triangles(fonl))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient of every account: ``vertex, degree, triangles, lcc``."""
    return local_clustering_of(read_follow_arcs(spark, data_dir))


def local_clustering_without_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook local clustering: as :func:`local_clustering`, but a
    self-follow does not count in the degree (the job's ``drop_self_loops``
    option).  Accounts whose only follows are self-follows have no row."""
    return local_clustering_of(read_follow_arcs(spark, data_dir), drop_self_loops=True)


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-graph figures: ``vertices, triangles, gcc, gcc_pairs``."""
    return global_clustering_of(read_follow_arcs(spark, data_dir))


def directed_local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job on one-way follow arcs, without adding reverses.

    Rows exist for accounts with an incoming arc; the degree is the in-degree
    and the ordering compares a neighbor's out-degree with the account's
    in-degree.  This is not a standard directed coefficient; it is what the
    job computes when its input lists only one direction of each tie.
    """
    return local_clustering_of(read_follow_arcs(spark, data_dir), symmetrize=False)


# Follow arcs with both ids known, as SQL rows (s, d).
FOLLOW_ARCS_SQL = (
    "SELECT follower_id AS s, followee_id AS d FROM follows "
    "WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL"
)


def graph_ctes(source: str) -> str:
    """SQL common table expressions over arcs ``(s, d)`` given by ``source``:
    symmetrized distinct ``arcs``, project degrees ``deg`` (a self-loop counts
    1), simple ``edges`` (u < v) and degrees ``k``, higher neighbors ``h``,
    triangles ``tri`` (found once, ordered by rank) and per-vertex ``counts``."""
    return f"""
src AS ({source}),
arcs AS (SELECT s, d FROM src UNION SELECT d, s FROM src),
deg AS (SELECT s AS v, count(*) AS d FROM arcs GROUP BY s),
edges AS (SELECT s AS u, d AS v FROM arcs WHERE s < d),
k AS (SELECT s AS v, count(*) AS k FROM arcs WHERE s <> d GROUP BY s),
h AS (
  SELECT a.d AS v, a.s AS w FROM arcs a
  JOIN deg dv ON dv.v = a.d JOIN deg dw ON dw.v = a.s
  WHERE a.s <> a.d AND (dw.d > dv.d OR (dw.d = dv.d AND a.s > a.d))
),
tri AS (
  SELECT x.v AS a, x.w AS b, y.w AS c FROM h x
  JOIN h y ON x.v = y.v
  JOIN deg db ON db.v = x.w JOIN deg dc ON dc.v = y.w
  JOIN h z ON z.v = x.w AND z.w = y.w
  WHERE db.d < dc.d OR (db.d = dc.d AND x.w < y.w)
),
credit AS (
  SELECT a AS v FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri
),
counts AS (SELECT v, count(*) AS t FROM credit GROUP BY v)
"""


def local_clustering_sql(source: str) -> str:
    """SQL of the per-vertex result ``vertex, degree, triangles, lcc`` over arcs ``source``."""
    return f"""
WITH {graph_ctes(source)}
SELECT deg.v AS vertex, deg.d AS degree, CAST(coalesce(counts.t, 0) AS BIGINT) AS triangles,
       CASE WHEN deg.d < 2 THEN 0.0
            ELSE 2.0 * coalesce(counts.t, 0) / (CAST(deg.d AS DOUBLE) * (deg.d - 1)) END AS lcc
FROM deg LEFT JOIN counts ON counts.v = deg.v
"""


_SYM_ARCS = graph_ctes(FOLLOW_ARCS_SQL)

NEIGHBOR_LISTS_SQL = """
SELECT follower_id AS vertex,
       list_sort(list(DISTINCT followee_id)) AS neighbors
FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
GROUP BY follower_id
"""

VERTEX_DEGREES_SQL = """
WITH a AS (
  SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
), ids AS (SELECT s AS v FROM a UNION SELECT d FROM a)
SELECT ids.v AS vertex,
       (SELECT count(*) FROM a WHERE a.s = ids.v) AS out_degree,
       (SELECT count(*) FROM a WHERE a.d = ids.v) AS in_degree
FROM ids
"""

ORDERED_NEIGHBOR_LISTS_SQL = f"""
WITH {_SYM_ARCS}
SELECT deg.v AS vertex, deg.d AS degree,
       coalesce((SELECT list(h.w ORDER BY dw.d, h.w) FROM h JOIN deg dw ON dw.v = h.w WHERE h.v = deg.v),
                []::BIGINT[]) AS higher
FROM deg
"""

TRIANGLE_LIST_SQL = f"""
WITH {_SYM_ARCS}
SELECT a, b, c FROM tri
"""

VERTEX_TRIANGLE_COUNTS_SQL = f"""
WITH {_SYM_ARCS}
SELECT v AS vertex, CAST(t AS BIGINT) AS triangles FROM counts
"""

TOTAL_TRIANGLES_SQL = f"""
WITH {_SYM_ARCS}
SELECT CAST(count(*) AS BIGINT) AS triangles FROM tri
"""

LOCAL_CLUSTERING_SQL = local_clustering_sql(FOLLOW_ARCS_SQL)

GLOBAL_CLUSTERING_SQL = f"""
WITH {_SYM_ARCS},
n AS (SELECT count(*) AS n FROM deg),
t AS (SELECT count(*) AS t FROM tri)
SELECT CAST(n AS BIGINT) AS vertices, CAST(t AS BIGINT) AS triangles,
       CASE WHEN n < 2 THEN 0.0 ELSE t / (CAST(n AS DOUBLE) * (n - 1)) END AS gcc,
       CASE WHEN n < 2 THEN 0.0 ELSE t / (CAST(n AS DOUBLE) * (n - 1) / 2) END AS gcc_pairs
FROM n, t
"""

DIRECTED_LOCAL_CLUSTERING_SQL = """
WITH a AS (
  SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
),
od AS (SELECT s AS v, count(*) AS o FROM a GROUP BY s),
id_ AS (SELECT d AS v, count(*) AS i FROM a GROUP BY d),
h AS (
  SELECT a.d AS v, a.s AS u, od.o AS ou FROM a
  JOIN od ON od.v = a.s JOIN id_ ON id_.v = a.d
  WHERE od.o > id_.i OR (od.o = id_.i AND a.s > a.d)
),
tri AS (
  SELECT x.v AS a, x.u AS b, y.u AS c FROM h x
  JOIN h y ON x.v = y.v AND (x.ou < y.ou OR (x.ou = y.ou AND x.u < y.u))
  JOIN h z ON z.v = x.u AND z.u = y.u
),
credit AS (SELECT a AS v FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri),
counts AS (SELECT v, count(*) AS t FROM credit GROUP BY v)
SELECT id_.v AS vertex, id_.i AS degree, CAST(coalesce(counts.t, 0) AS BIGINT) AS triangles,
       CASE WHEN id_.i < 2 THEN 0.0
            ELSE 2.0 * coalesce(counts.t, 0) / (CAST(id_.i AS DOUBLE) * (id_.i - 1)) END AS lcc
FROM id_ LEFT JOIN counts ON counts.v = id_.v
"""

TRIANGLE_CANDIDATES_SQL = f"""
WITH {_SYM_ARCS},
ranked AS (
  SELECT h.v, h.w, row_number() OVER (PARTITION BY h.v ORDER BY dw.d, h.w) AS pos,
         count(*) OVER (PARTITION BY h.v) AS n
  FROM h JOIN deg dw ON dw.v = h.w
)
SELECT x.v AS a, x.w AS b, list_sort(list(y.w)) AS candidates
FROM ranked x JOIN ranked y ON x.v = y.v AND y.pos > x.pos
WHERE x.n >= 2
GROUP BY x.v, x.w
"""

SYMMETRIZE_EDGES_SQL = f"""
WITH src AS ({FOLLOW_ARCS_SQL})
SELECT s AS src, d AS dst FROM src UNION ALL SELECT d, s FROM src
"""

NEIGHBOR_DEGREES_SQL = f"""
WITH {_SYM_ARCS}
SELECT arcs.d AS vertex, arcs.s AS neighbor, deg.d AS neighbor_degree
FROM arcs JOIN deg ON deg.v = arcs.s
"""

ORIENT_EDGES_SQL = f"""
WITH {_SYM_ARCS}
SELECT h.v AS src, h.w AS dst, dv.d AS src_degree, dw.d AS dst_degree
FROM h JOIN deg dv ON dv.v = h.v JOIN deg dw ON dw.v = h.w
"""

VERTEX_COUNT_SQL = f"""
WITH {_SYM_ARCS}
SELECT count(*) AS vertices FROM deg
"""

LOCAL_CLUSTERING_WITHOUT_SELF_LOOPS_SQL = local_clustering_sql(FOLLOW_ARCS_SQL + " AND follower_id <> followee_id")
