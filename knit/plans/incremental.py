"""Per-account triangle counts kept up to date from newly ingested follows.

The stored counts live in an upsert log (:mod:`knit.sources.versioned`): each
refresh publishes only the accounts whose count changed, together with the
new ingestion watermark, in one atomic step.  A refresh reads the rows
ingested at or after the stored watermark, finds the ties they add, and
counts only the triangles through those ties, scanning the neighborhoods of
the touched ties rather than recounting the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import utc_timestamp
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.plans.follow_graph import VERTEX_TRIANGLE_COUNTS_SQL
from knit.session import scratch_path
from knit.sources import versioned
from knit.sources.tables import follow_arcs, read_table

COUNTS_SCHEMA = "vertex bigint, triangles bigint"
# Ingestion time up to which the stored counts were computed in the example job.
INITIAL_WATERMARK = "2026-01-01 00:00:00"


def added_triangle_credits(old_arcs: DataFrame, new_arcs: DataFrame) -> DataFrame:
    """Per vertex, the triangles that ``new_arcs`` add to the simple graph of
    ``old_arcs``: ``vertex, added``."""
    old_edges = G.undirected_edges(old_arcs)
    all_edges = G.undirected_edges(old_arcs.unionByName(new_arcs))
    added = all_edges.join(old_edges, ["u", "v"], "left_anti")
    tri = T.triangles_through(all_edges, added)
    return T.corner_credits(tri).groupBy("vertex").agg(F.sum("n").alias("added"))


def refreshed_counts(stored: DataFrame, old_arcs: DataFrame, new_arcs: DataFrame) -> DataFrame:
    """The changed rows ``vertex, triangles``: stored counts plus the added triangles."""
    delta = added_triangle_credits(old_arcs, new_arcs)
    return delta.join(stored, "vertex", "left").select(
        "vertex", (F.coalesce("triangles", F.lit(0).cast("long")) + F.col("added")).cast("long").alias("triangles")
    )


def _ts(value: str):
    return utc_timestamp(value)


def _utc_text(ts):
    """A timestamp as UTC ``yyyy-MM-dd HH:mm:ss.ffffff`` text."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def initialize_counts(spark: SparkSession, follows: DataFrame, store: str, watermark: str) -> int:
    """Publish the first version: full counts over rows ingested before ``watermark``."""
    old = follows.where(F.col("ingested_at") < _ts(watermark))
    fonl = G.ordered_neighbor_lists(follow_arcs(old), drop_self_loops=True)
    return versioned.publish_version(spark, store, T.vertex_triangle_counts(fonl), {"watermark": watermark})


def refresh_counts(spark: SparkSession, follows: DataFrame, store: str) -> int | None:
    """Apply the rows ingested since the stored watermark; returns the new
    version, or None when there is nothing new.

    The new watermark is the latest ingestion time read plus one microsecond;
    it is published in the same version as the changed counts, so it only
    advances when they are written.
    """
    found = versioned.versions(spark, store)
    if not found:
        raise ValueError(f"no stored counts in {store}; initialize them first")
    watermark = versioned.read_meta(spark, store, found[-1])["watermark"]
    cut = _ts(watermark)
    fresh = follows.where(F.col("ingested_at") >= cut)
    latest = F.max("ingested_at")
    marks = fresh.agg(
        _utc_text(latest).alias("upto"),
        _utc_text(F.timestamp_micros(F.unix_micros(latest) + 1)).alias("next"),
    ).collect()[0]
    if marks.upto is None:
        return None
    fresh = fresh.where(F.col("ingested_at") <= _ts(marks.upto))
    old = follows.where(F.col("ingested_at") < cut)
    stored = versioned.read_latest(spark, store, ["vertex"], COUNTS_SCHEMA)
    changed = refreshed_counts(stored, follow_arcs(old), follow_arcs(fresh))
    return versioned.publish_version(spark, store, changed, {"watermark": marks.next})


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current per-account triangle counts of the store: ``vertex, triangles`` (> 0)."""
    return versioned.read_latest(spark, store, ["vertex"], COUNTS_SCHEMA).where(F.col("triangles") > 0)


def incremental_triangle_refresh(spark: SparkSession, data_dir: str, watermark: str = INITIAL_WATERMARK) -> DataFrame:
    """Counts stored for rows ingested before ``watermark``, refreshed with the
    later rows, in a new store under the checkpoint folder: ``vertex, triangles``."""
    follows = read_table(spark, data_dir, "follows")
    store = scratch_path(spark, "triangle-counts")
    initialize_counts(spark, follows, store, watermark)
    refresh_counts(spark, follows, store)
    return stored_counts(spark, store)


# The refreshed store must equal a full recount over all rows.
INCREMENTAL_TRIANGLE_REFRESH_SQL = VERTEX_TRIANGLE_COUNTS_SQL
