"""The whole clustering job: edges in, local and global coefficients out.

Two entry forms:

- :func:`run_clustering_job` takes edge-list *text lines*, writes the
  per-vertex ``(vertex,lcc)`` lines to ``<out>/local``, the summary line to
  ``<out>/global`` and the typed per-vertex result (``vertex, degree,
  triangles, lcc``) as parquet to ``<out>/table`` for downstream jobs.  It
  refuses an existing output folder.  All files are staged in a sibling
  folder made by this run and published with one rename, so a stopped run
  leaves no output folder and a rerun writes the same files.
- :func:`run_clustering_job_on_table` takes an arc table (such as follows),
  sets aside rows with a null id, and publishes the per-vertex result, the
  global row and the set-aside rows as a new version of a results folder.

The ordered neighbor lists and the per-vertex triangle counts feed several
outputs, so they are persisted for the run (memory, then disk; lost blocks are
recomputed from lineage) and released at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.operators import clustering as C
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.session import scratch_path
from knit.sources import sinks
from knit.sources.edge_text import parse_edges
from knit.sources.tables import read_table


@dataclass
class JobResult:
    """What a run produced: the per-vertex and global results (lazy, to be
    read again from their inputs), where they were written, and counts."""

    local: DataFrame
    global_row: DataFrame
    output_dir: str
    set_aside_rows: int = 0


def _results(arcs: DataFrame, symmetrize: bool, drop_self_loops: bool):
    fonl, _ = G.fonl_parts(arcs, symmetrize=symmetrize, drop_self_loops=drop_self_loops)
    fonl = fonl.persist(StorageLevel.MEMORY_AND_DISK)
    counts = T.vertex_triangle_counts(fonl).persist(StorageLevel.MEMORY_AND_DISK)
    local = C.local_clustering(fonl, counts)
    global_row = C.global_clustering(C.vertex_count(fonl), T.total_from_counts(counts))
    return fonl, counts, local, global_row


def run_clustering_job(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    on_malformed: str = "error",
    symmetrize: bool = True,
    drop_self_loops: bool = False,
) -> JobResult:
    """Edge-list lines (a ``line`` column) to ``<output_dir>/local`` and ``<output_dir>/global``.

    ``on_malformed`` is ``"error"`` (a malformed line fails the job) or
    ``"drop"``.  ``symmetrize`` adds each arc's reverse; without it the arcs
    are used as given (see :func:`knit.operators.graph.ordered_neighbor_lists`).
    """
    output_dir = output_dir.rstrip("/")
    if sinks.path_exists(spark, output_dir):
        raise FileExistsError(f"output folder exists: {output_dir}")
    arcs = parse_edges(lines, on_malformed=on_malformed)
    fonl, counts, local, global_row = _results(arcs, symmetrize, drop_self_loops)
    staging = sinks.staging_path(output_dir)
    try:
        local.write.parquet(f"{staging}/table")
        written = spark.read.parquet(f"{staging}/table")
        sinks.write_local_coefficients(written, f"{staging}/local")
        sinks.write_global_summary(global_row, f"{staging}/global")
        sinks.publish(spark, staging, output_dir)
    finally:
        counts.unpersist()
        fonl.unpersist()
    return JobResult(local=spark.read.parquet(f"{output_dir}/table"), global_row=global_row, output_dir=output_dir)


def run_clustering_job_on_table(
    spark: SparkSession,
    table: DataFrame,
    output_dir: str,
    src: str = "follower_id",
    dst: str = "followee_id",
    drop_self_loops: bool = False,
) -> JobResult:
    """An arc table to parquet results: ``local`` (vertex, degree, triangles,
    lcc), ``global`` (one row) and ``set_aside`` (input rows with a null id).

    Each run publishes a new version ``<output_dir>/v=<n>`` in one rename, so
    readers (:func:`latest_results`) see either the previous run's results or
    this run's, never a mix, and a rerun after a stop leaves one copy of the
    current results.
    """
    from knit.sources import versioned

    output_dir = output_dir.rstrip("/")
    null_id = F.col(src).isNull() | F.col(dst).isNull()
    set_aside = table.where(null_id)
    arcs = G.arcs_from(table, src, dst)
    fonl, counts, local, global_row = _results(arcs, True, drop_self_loops)
    found = versioned.versions(spark, output_dir)
    final = f"{output_dir}/{versioned.VERSION_COLUMN}={found[-1] + 1 if found else 0}"
    try:
        sinks.write_folder(
            spark,
            final,
            {
                "set_aside": lambda p: set_aside.write.parquet(p),
                "local": lambda p: local.write.parquet(p),
                "global": lambda p: global_row.write.parquet(p),
            },
        )
    finally:
        counts.unpersist()
        fonl.unpersist()
    return JobResult(
        local=spark.read.parquet(f"{final}/local"),
        global_row=spark.read.parquet(f"{final}/global"),
        output_dir=final,
        set_aside_rows=spark.read.parquet(f"{final}/set_aside").count(),
    )


def latest_results(spark: SparkSession, output_dir: str) -> str:
    """Folder of the newest published results of :func:`run_clustering_job_on_table`."""
    from knit.sources import versioned

    found = versioned.versions(spark, output_dir.rstrip("/"))
    if not found:
        raise FileNotFoundError(f"no results in {output_dir}")
    return f"{output_dir.rstrip('/')}/{versioned.VERSION_COLUMN}={found[-1]}"


def clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text job over the ``edge_lines`` table, malformed lines dropped.

    Writes into a new folder under the session's checkpoint folder and
    returns the per-vertex result ``vertex, degree, triangles, lcc`` as
    written.
    """
    lines = read_table(spark, data_dir, "edge_lines").select("line")
    result = run_clustering_job(spark, lines, scratch_path(spark, "clustering-job"), on_malformed="drop")
    return result.local


def clustering_job_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table job over ``follows``: writes the results under a new folder
    of the session's checkpoint folder and returns the per-account result read
    back from the written table."""
    follows = read_table(spark, data_dir, "follows")
    result = run_clustering_job_on_table(spark, follows, scratch_path(spark, "clustering-table-job"))
    return spark.read.parquet(f"{result.output_dir}/local")
