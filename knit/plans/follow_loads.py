"""Keeps a stored follow table current from monthly batches of the change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import timestamp_month, utc_timestamp
from knit.plans.follow_tables import normalized_changes
from knit.session import scratch_path
from knit.sources.bucketed import BucketedTable
from knit.sources.tables import read_table

# Everything that arrived before this day is the first batch.
FIRST_BATCH_END = date(2026, 1, 1)

# The latest event of each pair, unfollows included: without them an older
# follow that arrives late would bring a pair back.
STORED_COLUMNS = "follower_id long, followee_id long, event_time timestamp, change_id long, is_follow boolean"
PAIR = ["follower_id", "followee_id"]
REPORT_COLUMNS = "batch_end date, events long, inserted long, updated long, deleted long, current long"


def follow_state(spark: SparkSession, path: str, buckets: int = 64) -> BucketedTable:
    """The stored table at ``path``: the latest event of each pair."""
    return BucketedTable(spark, path, STORED_COLUMNS, PAIR, buckets)


def current_follows(table: BucketedTable) -> DataFrame:
    """``follower_id, followee_id, since`` of the pairs that follow now."""
    return table.read().where("is_follow").select(*PAIR, F.col("event_time").alias("since"))


def _merged(counts: Observation):
    """Latest event per pair of stored and new ones; ``counts`` tells what changed, counted during the write."""

    def merge(stored: DataFrame, changes: DataFrame) -> DataFrame:
        event = F.struct("event_time", "change_id", "is_follow")
        nothing = F.lit(None)
        old = stored.select("bucket", *PAIR, event.alias("event"), event.alias("before"), nothing.cast("long").alias("new"))
        new = changes.select("bucket", *PAIR, event.alias("event"), nothing.alias("before"), F.col("change_id").alias("new"))
        pairs = (
            old.unionByName(new)
            .repartition("bucket")
            .groupBy("bucket", *PAIR)
            .agg(F.max("event").alias("event"), F.max("before").alias("before"), F.count_distinct("new").alias("events"))
        )
        was, follows = F.coalesce("before.is_follow", F.lit(False)), F.col("event.is_follow")
        moved = F.col("event.event_time") != F.col("before.event_time")
        pairs = pairs.observe(
            counts,
            F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
            F.count_if(follows & ~was).alias("inserted"),
            F.count_if(follows & was & moved).alias("updated"),
            F.count_if(was & ~follows).alias("deleted"),
        )
        return pairs.select("bucket", *PAIR, "event.*")

    return merge


def load_follow_changes(changes: DataFrame, table: BucketedTable, first_end: date = FIRST_BATCH_END) -> DataFrame:
    """Load all batches that ``table`` lacks, oldest first, and report every batch.

    Batches are the UTC months of ``arrival_time``, those before ``first_end``
    taken together.  Started again after a stop, it goes on with the first
    batch that is not in the table; a batch that is there changes nothing.
    Superseded versions are cleared after each batch.
    """
    events = normalized_changes(changes).withColumn("is_follow", F.col("action") == "follow")
    end = F.greatest(F.add_months(timestamp_month(F.col("arrival_time")), 1), F.lit(first_end))
    # At most one row for each month since the first batch.
    ends = sorted(r.end for r in events.select(end.alias("end")).distinct().collect())
    reports, current, start = [], 0, None
    for batch_end in ends:
        batch = events.where(F.col("arrival_time") < utc_timestamp(f"{batch_end} 00:00:00"))
        if start:
            batch = batch.where(F.col("arrival_time") >= utc_timestamp(f"{start} 00:00:00"))
        counts = Observation()

        def report(counts=counts, current=current) -> dict:
            found = dict(counts.get)
            return found | {"current": current + found["inserted"] - found["deleted"]}

        loaded = table.load(int(f"{batch_end:%Y%m%d}"), batch, _merged(counts), report)
        table.clear_superseded()
        current, start = loaded["current"], batch_end
        reports.append((batch_end, *(loaded[name] for name in ("events", "inserted", "updated", "deleted", "current"))))
    return table.spark.createDataFrame(reports, REPORT_COLUMNS)


def follow_table_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly batch of the change feed changed in the stored follow table."""
    table = follow_state(spark, scratch_path(spark, "follow-table"))
    return load_follow_changes(read_table(spark, data_dir, "follow_changes"), table)


FOLLOW_TABLE_LOADS_SQL = """
WITH events AS (
    SELECT DISTINCT follower_id, followee_id, change_id, event_time, lower(trim(action, E' \\t\\n\\r\\f\\v')) = 'follow' AS follows,
           greatest(date_trunc('month', arrival_time) + INTERVAL 1 MONTH, TIMESTAMP '2026-01-01')::DATE AS batch_end
    FROM follow_changes
    WHERE lower(trim(action, E' \\t\\n\\r\\f\\v')) IN ('follow', 'unfollow')
), batches AS (
    SELECT batch_end, count(*) AS events, row_number() OVER (ORDER BY batch_end) AS n FROM events GROUP BY batch_end
), states AS (
    SELECT b.n, follower_id, followee_id, max(event_time) AS since
    FROM batches b JOIN events e ON e.batch_end <= b.batch_end
    GROUP BY ALL HAVING arg_max(follows, (event_time, change_id))
)
SELECT b.batch_end, b.events,
       (SELECT count(*) FROM states s ANTI JOIN (SELECT n + 1 AS n, * EXCLUDE n FROM states) p USING (n, follower_id, followee_id) WHERE s.n = b.n) AS inserted,
       (SELECT count(*) FROM states s JOIN states p USING (follower_id, followee_id) WHERE s.n = b.n AND p.n = b.n - 1 AND s.since <> p.since) AS updated,
       (SELECT count(*) FROM states p ANTI JOIN (SELECT n - 1 AS n, * EXCLUDE n FROM states) s USING (n, follower_id, followee_id) WHERE p.n = b.n - 1) AS deleted,
       (SELECT count(*) FROM states s WHERE s.n = b.n) AS current
FROM batches b
"""
