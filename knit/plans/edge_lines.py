"""Jobs over raw edge-list lines (the ``edge_lines`` table: ``file_name,
line_no, line``).

Rows that repeat a ``(file_name, line_no)`` are copies of an uploaded file and
count once where a job keeps one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.operators import clustering as C
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.session import scratch_path
from knit.sources import edge_text
from knit.sources import sinks
from knit.plans.follow_graph import graph_ctes, local_clustering_sql
from knit.sources.tables import read_table


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines").select("file_name", "line_no", "line")


def comment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-list lines without comment lines: ``file_name, line_no, line``."""
    return edge_text.comment_filter(edge_lines(spark, data_dir))


def edge_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed arcs of the well-formed lines, as written to a new table beside the
    quarantine of malformed ones: ``file_name, line_no, src, dst``."""
    path = scratch_path(spark, "edge-lines")
    write_ingest(edge_lines(spark, data_dir), path)
    return spark.read.parquet(f"{path}/arcs")


def malformed_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of malformed non-comment lines: ``file_name, line_no, line``."""
    return edge_text.malformed_edge_lines(edge_lines(spark, data_dir))


def write_ingest(lines: DataFrame, out: str) -> None:
    """Write the arc table to ``<out>/arcs`` and the quarantine to
    ``<out>/quarantine`` as parquet, published together: a stopped run
    publishes nothing, so a rerun adds no row twice."""
    sinks.write_folder(
        lines.sparkSession,
        out,
        {
            "arcs": lambda p: edge_text.edge_lines_ingest(lines).write.parquet(p),
            "quarantine": lambda p: edge_text.malformed_edge_lines(lines).write.parquet(p),
        },
    )


def _parsed_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_text.parse_edges(edge_lines(spark, data_dir).select("line"), on_malformed="drop")


def edge_lines_local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vertex result of the text job over all lines: ``vertex, degree, triangles, lcc``."""
    fonl = G.ordered_neighbor_lists(_parsed_arcs(spark, data_dir))
    return C.local_clustering(fonl, T.vertex_triangle_counts(fonl))


def local_coefficient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's per-vertex text lines ``(vertex,lcc)``, written and read back: ``line``."""
    return write_local_coefficients(spark, data_dir)


def global_summary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's one summary line, written and read back: ``line``."""
    return write_global_summary(spark, data_dir)


def per_file_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge-list file as its own graph, all in one run:
    ``file_name, vertices, triangles, gcc, gcc_pairs``.

    Vertices are ``struct<file_name, id>``, so the triangle pipeline runs once
    over all files and no file's result depends on another's.
    """
    parsed = edge_text.edge_lines_ingest(edge_lines(spark, data_dir))
    arcs = parsed.select(
        F.struct("file_name", F.col("src").alias("id")).alias("src"),
        F.struct("file_name", F.col("dst").alias("id")).alias("dst"),
    )
    fonl, vertex_table = G.fonl_parts(arcs)
    vertices = vertex_table.groupBy(F.col("vertex.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("vertices")
    )
    closed = T._closed(fonl)
    triangles = closed.groupBy(F.col("a.file_name").alias("file_name")).agg(
        F.sum(F.size("closing")).cast("long").alias("triangles")
    )
    n = F.col("vertices").cast("double")
    t = F.coalesce(F.col("triangles"), F.lit(0).cast("long"))
    small = F.col("vertices") < 2
    return vertices.join(triangles, "file_name", "left").select(
        "file_name",
        "vertices",
        t.alias("triangles"),
        F.when(small, 0.0).otherwise(t / (n * (n - 1.0))).alias("gcc"),
        F.when(small, 0.0).otherwise(2.0 * t / (n * (n - 1.0))).alias("gcc_pairs"),
    )


EDGE_LINES_INGEST_SQL = r"""
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM edge_lines),
t AS (
  SELECT file_name, line_no, line,
         regexp_split_to_array(line, '[ \t\x0B\f\r]+') AS tok
  FROM d WHERE NOT starts_with(line, '#')
),
p AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(coalesce(tok[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(coalesce(tok[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(tok[2] AS BIGINT) END AS dst
  FROM t
)
SELECT file_name, line_no, src, dst FROM p WHERE src IS NOT NULL AND dst IS NOT NULL
"""

MALFORMED_EDGE_LINES_SQL = EDGE_LINES_INGEST_SQL.replace(
    "SELECT file_name, line_no, src, dst FROM p WHERE src IS NOT NULL AND dst IS NOT NULL",
    "SELECT file_name, line_no, line FROM p WHERE src IS NULL OR dst IS NULL",
)


def write_local_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-vertex lines of the text job over ``edge_lines`` as text
    part files in a new folder under the checkpoint folder, and read them back:
    ``line``."""
    path = f"{scratch_path(spark, 'local-coefficients')}/local"
    sinks.write_local_coefficients(edge_lines_local_clustering(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_global_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary line of the text job over ``edge_lines`` in a new
    folder under the checkpoint folder, and read it back: ``line``."""
    path = f"{scratch_path(spark, 'global-summary')}/global"
    fonl = G.ordered_neighbor_lists(_parsed_arcs(spark, data_dir))
    sinks.write_global_summary(C.global_clustering(C.vertex_count(fonl), T.total_triangles(fonl)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))

_PARSED_ARCS_SQL = (
    "SELECT src AS s, dst AS d FROM (" + EDGE_LINES_INGEST_SQL + ")"
)

EDGE_LINES_LOCAL_CLUSTERING_SQL = local_clustering_sql(_PARSED_ARCS_SQL)

CLUSTERING_JOB_SQL = EDGE_LINES_LOCAL_CLUSTERING_SQL

GLOBAL_SUMMARY_LINE_SQL = f"""
WITH {graph_ctes(_PARSED_ARCS_SQL)},
n AS (SELECT count(*) AS n FROM deg),
t AS (SELECT count(*) AS t FROM tri)
SELECT 'RESULT: Global correlation coefficient:' ||
       printf('%.5f', CASE WHEN n < 2 THEN 0.0 ELSE t / (CAST(n AS DOUBLE) * (n - 1)) END) AS line
FROM n, t
"""

PER_FILE_CLUSTERING_SQL = f"""
WITH {graph_ctes("SELECT file_name || '|' || CAST(src AS VARCHAR) AS s, file_name || '|' || CAST(dst AS VARCHAR) AS d FROM (" + EDGE_LINES_INGEST_SQL + ")")},
n AS (SELECT split_part(v, '|', 1) AS file_name, count(*) AS n FROM deg GROUP BY 1),
t AS (SELECT split_part(a, '|', 1) AS file_name, count(*) AS t FROM tri GROUP BY 1)
SELECT n.file_name, n.n AS vertices, CAST(coalesce(t.t, 0) AS BIGINT) AS triangles,
       CASE WHEN n < 2 THEN 0.0 ELSE coalesce(t.t, 0) / (CAST(n AS DOUBLE) * (n - 1)) END AS gcc,
       CASE WHEN n < 2 THEN 0.0 ELSE 2.0 * coalesce(t.t, 0) / (CAST(n AS DOUBLE) * (n - 1)) END AS gcc_pairs
FROM n LEFT JOIN t USING (file_name)
"""

COMMENT_FILTER_SQL = """
SELECT file_name, line_no, line FROM edge_lines WHERE NOT starts_with(line, '#')
"""

WRITE_GLOBAL_SUMMARY_SQL = GLOBAL_SUMMARY_LINE_SQL
