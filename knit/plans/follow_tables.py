"""Cleaning and validation jobs over the raw follow, change-feed and label tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knit.operators import graph as G
from knit.session import scratch_path
from knit.sources import sinks, versioned
from knit.sources.edge_text import comment_filter, edge_list_scan
from knit.sources.tables import read_table

log = logging.getLogger(__name__)

# The two follow actions of the change feed, after trimming and case folding.
FOLLOW_ACTIONS = ("follow", "unfollow")


def dedup_follows(follows: DataFrame) -> DataFrame:
    """One row per distinct ``(follower_id, followee_id)`` with both ids known:
    ``follower_id, followee_id, first_followed_at, last_followed_at, rows, is_self``."""
    return (
        follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
        .groupBy("follower_id", "followee_id")
        .agg(
            F.min("followed_at").alias("first_followed_at"),
            F.max("followed_at").alias("last_followed_at"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("is_self", F.col("follower_id") == F.col("followee_id"))
    )


def follows_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean follow edges with their first and last follow times, as written to a new
    table beside the dropped rows, whose number is logged."""
    path = scratch_path(spark, "clean-follows")
    log.info("%d follows rows lack an id and were dropped", write_follows_dedup(read_table(spark, data_dir, "follows"), path))
    return spark.read.parquet(f"{path}/clean")


def write_follows_dedup(follows: DataFrame, out: str) -> int:
    """Write the clean edge table to ``<out>/clean`` and the dropped null-id
    rows to ``<out>/dropped`` (parquet, published together); returns the
    number of dropped rows."""
    spark = follows.sparkSession
    dropped = follows.where(F.col("follower_id").isNull() | F.col("followee_id").isNull())
    sinks.write_folder(
        spark,
        out,
        {"clean": lambda p: dedup_follows(follows).write.parquet(p), "dropped": lambda p: dropped.write.parquet(p)},
    )
    return spark.read.parquet(f"{out.rstrip('/')}/dropped").count()


def follow_problems(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each follows row with its first problem, or null: ``problem`` added.

    Membership in ``accounts`` is tested with two left joins on a one-column
    projection of the account ids; adaptive execution broadcasts it while it
    is small and splits the celebrity keys when it is not.
    """
    ids = accounts.select(F.col("account_id")).distinct()
    known_src = ids.select(F.col("account_id").alias("follower_id"), F.lit(True).alias("src_known"))
    known_dst = ids.select(F.col("account_id").alias("followee_id"), F.lit(True).alias("dst_known"))
    j = follows.join(known_src, "follower_id", "left").join(known_dst, "followee_id", "left")
    problem = (
        F.when(F.col("follower_id").isNull(), "null_follower")
        .when(F.col("followee_id").isNull(), "null_followee")
        .when(F.col("src_known").isNull(), "unknown_follower")
        .when(F.col("dst_known").isNull(), "unknown_followee")
        .when(F.col("follower_id") == F.col("followee_id"), "self_follow")
    )
    return j.select(*follows.columns, problem.alias("problem"))


def referential_summary(problems: DataFrame) -> DataFrame:
    """``problem, rows, pairs`` per problem that occurs; a null id counts as a value."""
    return (
        problems.where(F.col("problem").isNotNull())
        .groupBy("problem")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct("follower_id", "followee_id")).alias("pairs"),
        )
    )


def follows_referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow rows whose endpoints are missing or unknown accounts, by problem; the rows go to a quarantine table."""
    path = scratch_path(spark, "follow-quarantine")
    write_follow_quarantine(read_table(spark, data_dir, "follows"), read_table(spark, data_dir, "accounts"), path)
    return referential_summary(spark.read.parquet(path))


def write_follow_quarantine(follows: DataFrame, accounts: DataFrame, path: str) -> None:
    """Write the offending follows rows with their problem as parquet to a new folder."""
    bad = follow_problems(follows, accounts).where(F.col("problem").isNotNull())
    sinks.write_folder(follows.sparkSession, path, {"": lambda p: bad.write.parquet(p)})


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Change-feed events with ``action`` trimmed and case-folded; other actions dropped.

    Redelivered copies are not removed here: the latest-event choice below is
    a maximum, which copies cannot change.
    """
    action = F.lower(F.trim(F.col("action"), F.lit(" \t\n\r\f\v")))
    return changes.withColumn("action", action).where(action.isin(*FOLLOW_ACTIONS))


def latest_pair_events(changes: DataFrame) -> DataFrame:
    """The deciding event per pair: ``follower_id, followee_id, event_time,
    change_id, is_follow`` of the latest event by ``event_time``, then by
    larger ``change_id``.  Works on raw events and on earlier results alike,
    so it is also the merge step of the current-follows table."""
    ev = F.struct(
        F.col("event_time").alias("event_time"),
        F.col("change_id").alias("change_id"),
        F.col("is_follow").alias("is_follow"),
    )
    return (
        changes.groupBy("follower_id", "followee_id")
        .agg(F.max(ev).alias("e"))
        .select("follower_id", "followee_id", "e.event_time", "e.change_id", "e.is_follow")
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Normalized events as ``follower_id, followee_id, event_time, change_id, is_follow``."""
    return normalized_changes(changes).select(
        "follower_id", "followee_id", "event_time", "change_id", (F.col("action") == "follow").alias("is_follow")
    )


def current_follows_from(state: DataFrame) -> DataFrame:
    """Current pairs of a pair-state table: ``follower_id, followee_id, since``."""
    return state.where(F.col("is_follow")).select(
        "follower_id", "followee_id", F.col("event_time").alias("since")
    )


def current_follows(changes: DataFrame) -> DataFrame:
    """Which pairs follow now, and since when, from the whole feed."""
    return current_follows_from(latest_pair_events(change_events(changes)))


def merge_changes(state: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert a batch of feed events into a pair-state table.

    The state keeps each pair's deciding event, unfollows included, so a late
    event older than the applied one cannot override it and applying the same
    events again changes nothing.
    """
    batch = change_events(changes)
    combined = batch if state is None else state.select(*batch.columns).unionByName(batch)
    return latest_pair_events(combined)


PAIR_STATE = "follower_id long, followee_id long, event_time timestamp, change_id long, is_follow boolean"


def stored_pairs(spark: SparkSession, table: str) -> DataFrame:
    """The deciding event of every pair of a stored follow table."""
    return versioned.read_latest(spark, table, ["follower_id", "followee_id"], PAIR_STATE)


def update_stored_follows(changes: DataFrame, table: str) -> int:
    """Merge feed events into the stored follow table at ``table``; returns how many pairs they changed.

    Only pairs whose deciding event is new are written, so applying the same
    events again changes nothing.
    """
    spark = changes.sparkSession
    before = stored_pairs(spark, table)
    known = before.select(*(F.col(c).alias(f"old_{c}") for c in ("follower_id", "followee_id", "change_id")))
    same = [F.col(c) == F.col(f"old_{c}") for c in ("follower_id", "followee_id", "change_id")]
    staged = scratch_path(spark, "changed-pairs")
    merge_changes(before, changes).join(known, same, "left_anti").write.parquet(staged)
    changed = spark.read.schema(PAIR_STATE).parquet(staged)
    n = changed.count()
    if n:
        versioned.publish_version(spark, table, changed)
    return n


def current_follows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current follow table after merging the change feed into a stored one: ``follower_id, followee_id, since``."""
    table = scratch_path(spark, "current-follows")
    log.info("%d pairs changed", update_stored_follows(read_table(spark, data_dir, "follow_changes"), table))
    return current_follows_from(stored_pairs(spark, table))


def latest_labels(labels: DataFrame) -> DataFrame:
    """The label that holds per reviewed account, with review and flip counts:
    ``account_id, is_bot, reviewer, labeled_at, reviews, flips``.

    Reviews are ordered by ``labeled_at``, then ``is_bot``, then ``reviewer``
    descending, so the last one is the latest review with ties going to the
    larger label and then to the first reviewer name.
    """
    order = Window.partitionBy("account_id").orderBy(
        F.col("labeled_at"), F.col("is_bot"), F.col("reviewer").desc()
    )
    flipped = labels.select(
        "account_id",
        "is_bot",
        "reviewer",
        "labeled_at",
        (F.lag("is_bot").over(order) != F.col("is_bot")).cast("int").alias("flip"),
        F.lead("labeled_at").over(order).isNull().alias("is_last"),
    )
    return (
        flipped.groupBy("account_id")
        .agg(
            F.max(F.when(F.col("is_last"), F.struct("is_bot", "reviewer", "labeled_at"))).alias("l"),
            F.count(F.lit(1)).alias("reviews"),
            F.coalesce(F.sum("flip"), F.lit(0)).cast("long").alias("flips"),
        )
        .select("account_id", "l.is_bot", "l.reviewer", "l.labeled_at", "reviews", "flips")
    )


def latest_bot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label that holds for each reviewed account: its latest review."""
    return latest_labels(read_table(spark, data_dir, "account_labels"))


def export_edge_lines(arcs: DataFrame) -> DataFrame:
    """Both directions of every tie between distinct ids, once each, as
    ``line = src <tab> dst``."""
    pairs = G.distinct_arcs(arcs, symmetrize=True, drop_self_loops=True)
    return pairs.select(F.concat_ws("\t", F.col("src").cast("string"), F.col("dst").cast("string")).alias("line"))


def edge_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean undirected follow graph as edge-list text files, read back without their headers: ``line``."""
    path = scratch_path(spark, "edge-list")
    write_edge_list(G.arcs_from(read_table(spark, data_dir, "follows"), "follower_id", "followee_id"), path)
    return comment_filter(edge_list_scan(spark, path)).select("line")


# Header line of exported edge-list files.
EDGE_LIST_HEADER = "# undirected follow graph: src<TAB>dst, both directions of every tie"


def write_edge_list(arcs: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the export as text part files, each starting with a ``#`` header;
    fails if ``path`` exists."""
    sinks.write_with_headers(export_edge_lines(arcs), path, EDGE_LIST_HEADER, partitions)


FOLLOWS_DEDUP_SQL = """
SELECT follower_id, followee_id, min(followed_at) AS first_followed_at, max(followed_at) AS last_followed_at,
       count(*) AS rows, follower_id = followee_id AS is_self
FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL
GROUP BY follower_id, followee_id
"""

FOLLOWS_REFERENTIAL_CHECK_SQL = """
WITH p AS (
  SELECT f.follower_id, f.followee_id,
    CASE WHEN f.follower_id IS NULL THEN 'null_follower'
         WHEN f.followee_id IS NULL THEN 'null_followee'
         WHEN f.follower_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_follower'
         WHEN f.followee_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_followee'
         WHEN f.follower_id = f.followee_id THEN 'self_follow' END AS problem
  FROM follows f
)
SELECT problem, count(*) AS rows,
       count(DISTINCT (coalesce(CAST(follower_id AS VARCHAR), 'null') || '|' || coalesce(CAST(followee_id AS VARCHAR), 'null'))) AS pairs
FROM p WHERE problem IS NOT NULL GROUP BY problem
"""

CURRENT_FOLLOWS_MERGE_SQL = """
WITH e AS (
  SELECT DISTINCT change_id, follower_id, followee_id, lower(trim(action)) AS action, event_time
  FROM follow_changes WHERE lower(trim(action)) IN ('follow', 'unfollow')
), r AS (
  SELECT *, row_number() OVER (PARTITION BY follower_id, followee_id ORDER BY event_time DESC, change_id DESC) AS rn
  FROM e
)
SELECT follower_id, followee_id, event_time AS since FROM r WHERE rn = 1 AND action = 'follow'
"""

LATEST_BOT_LABELS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY labeled_at DESC, is_bot DESC, reviewer ASC) AS rn,
         lag(is_bot) OVER (PARTITION BY account_id ORDER BY labeled_at, is_bot, reviewer DESC) AS prev
  FROM account_labels
)
SELECT account_id,
       max(CASE WHEN rn = 1 THEN is_bot END) AS is_bot,
       max(CASE WHEN rn = 1 THEN reviewer END) AS reviewer,
       max(CASE WHEN rn = 1 THEN labeled_at END) AS labeled_at,
       count(*) AS reviews,
       CAST(coalesce(sum(CASE WHEN prev IS NOT NULL AND prev <> is_bot THEN 1 ELSE 0 END), 0) AS BIGINT) AS flips
FROM o GROUP BY account_id
"""

EDGE_LIST_EXPORT_SQL = """
WITH a AS (
  SELECT follower_id AS s, followee_id AS d FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
)
SELECT DISTINCT CAST(s AS VARCHAR) || chr(9) || CAST(d AS VARCHAR) AS line
FROM (SELECT s, d FROM a UNION SELECT d, s FROM a)
"""
