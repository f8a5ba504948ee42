"""Structured Streaming jobs over the follow tables and the change feed.

Every job reads its table as a file stream (a folder with a file-name
filter, so new files landing there are picked up), keeps its progress and
state in a checkpoint folder, and can be stopped and started again: on
restart Spark resumes from the last committed micro-batch and replays an
unfinished one with the same rows.

Sinks are exactly-once.  Appending jobs use the parquet file sink, whose
commit log makes a replayed batch invisible until committed.  Upserting jobs
run a streaming aggregation in update mode and write each micro-batch's
changed rows as one version of an upsert log (:mod:`knit.sources.versioned`),
keyed by the batch id, so a replayed batch overwrites its own version.

State.  Deduplication and aggregation state lives in Spark's state store,
partitioned by key across the cluster and checkpointed with the query; at
scale the RocksDB state store provider keeps it on local disk instead of the
JVM heap.  The hourly activity job bounds its state with an event-time
watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import is_comment, parse_edge_line
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.plans.follow_graph import graph_ctes
from knit.plans.follow_tables import CURRENT_FOLLOWS_MERGE_SQL, change_events, normalized_changes
from knit.sources import versioned
from knit.sources.tables import read_table

PAIR_SCHEMA = "follower_id bigint, followee_id bigint, event_time timestamp, change_id bigint, is_follow boolean"
COUNT_SCHEMA = "account_id bigint, followers bigint, following bigint"
TRIANGLE_SCHEMA = "vertex bigint, triangles bigint"
HOURLY_SCHEMA = "window_start timestamp, follows bigint, unfollows bigint"
FOLLOW_ROW_SCHEMA = (
    "follower_id bigint, followee_id bigint, followed_at timestamp, ingested_at timestamp, origin string, rows bigint"
)
FOLLOW_ROW_KEY = ["follower_id", "followee_id", "followed_at", "ingested_at", "origin"]


def table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None, schema=None
) -> DataFrame:
    """The parquet table ``name`` of ``data_dir`` as a stream of its files:
    ``<name>.parquet`` and, as they land, ``<name>-<part>.parquet``; each may be
    a file or a folder of part files."""
    schema = schema or read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name},{name}-*}}.parquet")


def run_to_end(writer) -> None:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- edge-list lines -------------------------------------------------------


def ingest_edge_line_stream(lines: DataFrame, arcs_path: str, quarantine_path: str, checkpoint: str):
    """Start two appending queries: well-formed lines to ``arcs_path``
    (``file_name, line_no, src, dst``) and malformed non-comment lines to
    ``quarantine_path`` (``file_name, line_no, line``).  Lines seen before,
    in any batch or before a restart, are dropped by stateful deduplication
    on ``(file_name, line_no)``."""
    p = parse_edge_line(F.col("line"))
    fresh = lines.dropDuplicates(["file_name", "line_no"]).where(~is_comment(F.col("line")))
    parsed = fresh.select("file_name", "line_no", "line", p.alias("p"))
    ok = F.col("p.src").isNotNull() & F.col("p.dst").isNotNull()
    arcs = parsed.where(ok).select("file_name", "line_no", F.col("p.src").alias("src"), F.col("p.dst").alias("dst"))
    bad = parsed.where(~ok).select("file_name", "line_no", "line")
    w1 = arcs.writeStream.format("parquet").option("path", arcs_path).option("checkpointLocation", f"{checkpoint}/arcs")
    w2 = bad.writeStream.format("parquet").option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/quarantine")
    return w1, w2


def streaming_edge_lines_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream ``edge_lines`` into an arc table and a quarantine; returns the arc table."""
    from knit.session import scratch_path

    out = out or scratch_path(spark, "edge-lines-stream")
    w1, w2 = ingest_edge_line_stream(table_stream(spark, data_dir, "edge_lines"), f"{out}/arcs", f"{out}/quarantine", f"{out}/_checkpoints")
    run_to_end(w1)
    run_to_end(w2)
    return spark.read.parquet(f"{out}/arcs")


# --- follows ---------------------------------------------------------------


def ingest_follow_stream(follows: DataFrame, table: str, quarantine_path: str, checkpoint: str):
    """Land follows rows into a table with one row per distinct full row and
    its number of occurrences (nulls compare equal), and append rows with a
    null id to ``quarantine_path``.  Returns the two stream writers."""
    counted = follows.groupBy(*FOLLOW_ROW_KEY).agg(F.count(F.lit(1)).alias("rows"))

    def upsert(batch: DataFrame, epoch: int) -> None:
        versioned.write_epoch(batch, table, epoch)

    w1 = counted.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/rows")
    nulls = follows.where(F.col("follower_id").isNull() | F.col("followee_id").isNull())
    w2 = nulls.writeStream.format("parquet").option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/nulls")
    return w1, w2


def streaming_follows_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream ``follows`` into a deduplicated edge table; returns the table."""
    from knit.session import scratch_path

    out = out or scratch_path(spark, "follows-stream")
    w1, w2 = ingest_follow_stream(table_stream(spark, data_dir, "follows"), f"{out}/rows", f"{out}/null_ids", f"{out}/_checkpoints")
    run_to_end(w1)
    run_to_end(w2)
    return versioned.read_latest(spark, f"{out}/rows", FOLLOW_ROW_KEY, FOLLOW_ROW_SCHEMA)


# --- the change feed ---------------------------------------------------------


def pair_state_stream(changes: DataFrame) -> DataFrame:
    """Each pair's deciding event so far (latest by event time, then change
    id), updated per micro-batch.  The maximum ignores redelivered copies and
    late events older than the applied one."""
    ev = F.struct(
        F.col("event_time").alias("event_time"),
        F.col("change_id").alias("change_id"),
        F.col("is_follow").alias("is_follow"),
    )
    return (
        change_events(changes)
        .groupBy("follower_id", "followee_id")
        .agg(F.max(ev).alias("e"))
        .select("follower_id", "followee_id", "e.event_time", "e.change_id", "e.is_follow")
    )


def pairs_as_of(spark: SparkSession, table: str, before: int | None = None, accounts: DataFrame | None = None) -> DataFrame:
    """Pair states of the upsert log, over versions before ``before`` (all when
    None); with ``accounts`` (an ``account_id`` column), only the pairs that
    involve one of them."""
    only = None
    if accounts is not None:
        ids = accounts.select("account_id").distinct()

        def only(rows: DataFrame) -> DataFrame:
            by_follower = rows.join(ids.withColumnRenamed("account_id", "follower_id"), "follower_id", "left_semi")
            by_followee = rows.join(ids.withColumnRenamed("account_id", "followee_id"), "followee_id", "left_semi")
            return by_follower.unionByName(by_followee)

    return versioned.read_latest_before(spark, table, ["follower_id", "followee_id"], PAIR_SCHEMA, before, only)


def current_edges(pairs: DataFrame) -> DataFrame:
    """Undirected ties ``u < v`` of the pairs that follow now."""
    arcs = pairs.where(F.col("is_follow")).select(F.col("follower_id").alias("src"), F.col("followee_id").alias("dst"))
    return G.undirected_edges(arcs)


def follow_count_rows(pairs: DataFrame, accounts: DataFrame) -> DataFrame:
    """``account_id, followers, following`` over current pairs, for ``accounts`` (an ``account_id`` column)."""
    cur = pairs.where(F.col("is_follow"))
    sides = F.array(
        F.struct(F.col("followee_id").alias("account_id"), F.lit(1).alias("fr"), F.lit(0).alias("fg")),
        F.struct(F.col("follower_id").alias("account_id"), F.lit(0).alias("fr"), F.lit(1).alias("fg")),
    )
    counts = cur.select(F.inline(sides)).join(accounts, "account_id", "left_semi").groupBy("account_id").agg(
        F.sum("fr").cast("long").alias("followers"), F.sum("fg").cast("long").alias("following")
    )
    return accounts.join(counts, "account_id", "left").select(
        "account_id",
        F.coalesce("followers", F.lit(0).cast("long")).alias("followers"),
        F.coalesce("following", F.lit(0).cast("long")).alias("following"),
    )


def follow_feed_sink(spark: SparkSession, root: str, counts: bool = False, triangles: bool = False):
    """A micro-batch writer that upserts pair states into ``<root>/pairs`` and,
    when asked, keeps ``<root>/counts`` (followers and following per account)
    and ``<root>/triangles`` (triangles per account of the current graph) up
    to date for the accounts the batch touched."""

    pairs_table = f"{root}/pairs"

    def apply(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        written = versioned.write_epoch(batch, pairs_table, epoch)
        # The batch's rows as written, so later steps do not rerun the stateful aggregation.
        batch = session.read.schema(PAIR_SCHEMA).parquet(written)
        # Both updates only need the pairs around the accounts this batch touched:
        # their degrees, their ties and the ties that could close a triangle with them.
        touched = batch.select(F.explode(F.array("follower_id", "followee_id")).alias("account_id")).distinct()
        if counts:
            after = pairs_as_of(session, pairs_table, accounts=touched)
            versioned.write_epoch(follow_count_rows(after, touched), f"{root}/counts", epoch)
        if triangles:
            before = pairs_as_of(session, pairs_table, before=epoch, accounts=touched)
            after = pairs_as_of(session, pairs_table, accounts=touched)
            e_before, e_after = current_edges(before), current_edges(after)
            ties = batch.where(F.col("follower_id") != F.col("followee_id")).select(
                F.least("follower_id", "followee_id").alias("u"), F.greatest("follower_id", "followee_id").alias("v")
            ).distinct()
            added = ties.join(e_after, ["u", "v"], "left_semi").join(e_before, ["u", "v"], "left_anti")
            removed = ties.join(e_before, ["u", "v"], "left_semi").join(e_after, ["u", "v"], "left_anti")
            delta = (
                T.corner_credits(T.triangles_through(e_after, added), 1)
                .unionByName(T.corner_credits(T.triangles_through(e_before, removed), -1))
                .groupBy("vertex")
                .agg(F.sum("n").alias("d"))
                .where(F.col("d") != 0)
            )
            moved = delta.select("vertex")
            stored = versioned.read_latest_before(
                session, f"{root}/triangles", ["vertex"], TRIANGLE_SCHEMA, epoch,
                only=lambda rows: rows.join(moved, "vertex", "left_semi"),
            )
            rows = delta.join(stored, "vertex", "left").select(
                "vertex", (F.coalesce("triangles", F.lit(0).cast("long")) + F.col("d")).cast("long").alias("triangles")
            )
            versioned.write_epoch(rows, f"{root}/triangles", epoch)

    return apply


def run_follow_feed(spark: SparkSession, changes: DataFrame, root: str, counts: bool = False, triangles: bool = False) -> None:
    """Run the change feed to the end into the tables under ``root``."""
    writer = (
        pair_state_stream(changes)
        .writeStream.outputMode("update")
        .foreachBatch(follow_feed_sink(spark, root, counts, triangles))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    run_to_end(writer)


def _feed_root(spark: SparkSession, name: str) -> str:
    from knit.session import scratch_path

    return scratch_path(spark, name)


def streaming_current_follows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current follow table maintained from the change feed as a stream:
    ``follower_id, followee_id, since``."""
    root = root or _feed_root(spark, "current-follows-stream")
    run_follow_feed(spark, table_stream(spark, data_dir, "follow_changes"), root)
    pairs = pairs_as_of(spark, f"{root}/pairs")
    return pairs.where(F.col("is_follow")).select("follower_id", "followee_id", F.col("event_time").alias("since"))


def streaming_follow_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live follower and following counts per account: ``account_id, followers, following``."""
    root = root or _feed_root(spark, "follow-counts-stream")
    run_follow_feed(spark, table_stream(spark, data_dir, "follow_changes"), root, counts=True)
    rows = versioned.read_latest(spark, f"{root}/counts", ["account_id"], COUNT_SCHEMA)
    return rows.where((F.col("followers") > 0) | (F.col("following") > 0))


def streaming_triangle_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Triangles per account of the current follow graph, maintained from the
    change feed: ``vertex, triangles``."""
    root = root or _feed_root(spark, "triangle-counts-stream")
    run_follow_feed(spark, table_stream(spark, data_dir, "follow_changes"), root, triangles=True)
    rows = versioned.read_latest(spark, f"{root}/triangles", ["vertex"], TRIANGLE_SCHEMA)
    return rows.where(F.col("triangles") > 0)


def hourly_activity_stream(changes: DataFrame, lateness: str | None = None) -> DataFrame:
    """Follow and unfollow events per UTC hour of event time, updated as events
    arrive, however late; with ``lateness`` set, events further behind the
    newest one are left out and the kept state is bounded.
    Redelivered events (same change id) count once."""
    ev = normalized_changes(changes)
    if lateness:
        ev = ev.withWatermark("event_time", lateness)
    ev = ev.dropDuplicates(["change_id", "event_time"])
    return ev.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.when(F.col("action") == "follow", 1)).alias("follows"),
        F.count(F.when(F.col("action") == "unfollow", 1)).alias("unfollows"),
    ).select(F.col("w.start").alias("window_start"), "follows", "unfollows")


def streaming_hourly_follow_activity(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Follow and unfollow events per hour from the feed: ``window_start, follows, unfollows``."""
    root = root or _feed_root(spark, "hourly-activity-stream")
    table = f"{root}/hours"

    def upsert(batch: DataFrame, epoch: int) -> None:
        versioned.write_epoch(batch, table, epoch)

    writer = (
        hourly_activity_stream(table_stream(spark, data_dir, "follow_changes"))
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    run_to_end(writer)
    return versioned.read_latest(spark, table, ["window_start"], HOURLY_SCHEMA)


# --- The final results in plain SQL over the tables (DuckDB dialect). ---

STREAMING_FOLLOWS_INGEST_SQL = """
SELECT follower_id, followee_id, followed_at, ingested_at, origin, count(*) AS rows
FROM follows GROUP BY ALL
"""

STREAMING_FOLLOW_COUNTS_SQL = f"""
WITH c AS ({CURRENT_FOLLOWS_MERGE_SQL})
SELECT account_id, CAST(sum(fr) AS BIGINT) AS followers, CAST(sum(fg) AS BIGINT) AS following
FROM (SELECT followee_id AS account_id, 1 AS fr, 0 AS fg FROM c UNION ALL SELECT follower_id, 0, 1 FROM c)
GROUP BY account_id
"""

STREAMING_HOURLY_FOLLOW_ACTIVITY_SQL = """
WITH e AS (
  SELECT DISTINCT change_id, lower(trim(action)) AS action, event_time FROM follow_changes
  WHERE lower(trim(action)) IN ('follow', 'unfollow')
)
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows
FROM e GROUP BY 1
"""

STREAMING_TRIANGLE_COUNTS_SQL = f"""
WITH {graph_ctes("SELECT follower_id AS s, followee_id AS d FROM (" + CURRENT_FOLLOWS_MERGE_SQL + ")")}
SELECT v AS vertex, CAST(t AS BIGINT) AS triangles FROM counts
"""
