"""History of the follow graph, told from its change feed.

Per pair, events count in order of ``event_time``, then ``change_id``; redelivered
copies and late arrival change nothing.  A follow while following, and an
unfollow while not, change nothing either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knit.functions.columns import utc_date
from knit.plans.follow_tables import change_events
from knit.sources.tables import read_table


def periods(events: DataFrame) -> DataFrame:
    """``follower_id, followee_id, since, until`` of every time that one account followed another.

    ``until`` is null while the follow stands.  Follows that are undone at the
    same moment are left out.
    """
    of_pair = Window.partitionBy("follower_id", "followee_id").orderBy("event_time", "change_id")
    before = F.coalesce(F.lag("is_follow").over(of_pair), F.lit(False))
    turns = events.withColumn("before", before).where("is_follow <> before")
    turns = turns.withColumn("until", F.lead("event_time").over(of_pair)).where("is_follow and (until is null or until > event_time)")
    return turns.select("follower_id", "followee_id", F.col("event_time").alias("since"), "until")


def follow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period during which one account followed another."""
    return periods(change_events(read_table(spark, data_dir, "follow_changes")))


def growth(events: DataFrame) -> DataFrame:
    """``account_id, day, gained, lost, followers`` for each UTC day on which an account's followers changed.

    A pair counts as it stands at midnight, so changes undone within the day do
    not.  The running total has one row per account and day to add up.
    """
    last = F.max(F.struct("event_time", "change_id", "is_follow")).alias("last")
    days = events.groupBy("follower_id", "followee_id", utc_date(F.col("event_time")).alias("day")).agg(last)
    of_pair = Window.partitionBy("follower_id", "followee_id").orderBy("day")
    before = F.coalesce(F.lag("last.is_follow").over(of_pair), F.lit(False))
    moved = days.select(F.col("followee_id").alias("account_id"), "day", F.col("last.is_follow").alias("now"), before.alias("before")).where("now <> before")
    per_day = moved.groupBy("account_id", "day").agg(F.count_if("now").alias("gained"), F.count_if("before").alias("lost"))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("*", F.sum(F.col("gained") - F.col("lost")).over(so_far).alias("followers"))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers gained, lost and held by every account on each day its audience changed."""
    return growth(change_events(read_table(spark, data_dir, "follow_changes")))


def survival(events: DataFrame) -> DataFrame:
    """``days, at_risk, ended, survival``: the share of follows that still stand after each number of days.

    Follows that stand at the last event are cut off there, not ended (Kaplan
    and Meier's estimate).  Lengths are whole days, so what is added up in order
    is one row for each day count.
    """
    end = events.agg(F.max("event_time").alias("end"))
    length = F.floor((F.unix_micros(F.coalesce("until", "end")) - F.unix_micros("since")) / 86_400_000_000).cast("int")
    lengths = periods(events).crossJoin(F.broadcast(end)).groupBy(length.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count("until").alias("ended")
    )
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = lengths.withColumn("at_risk", F.sum("n").over(longer)).where("ended > 0")
    standing = F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to)
    return at_risk.select("days", "at_risk", "ended", standing.alias("survival"))


def follow_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long follows last, with those that have not ended yet counted fairly."""
    return survival(change_events(read_table(spark, data_dir, "follow_changes")))


_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT change_id, follower_id, followee_id, event_time,
         lower(trim(action, E' \\t\\n\\r\\f\\x0B')) = 'follow' AS f
  FROM follow_changes WHERE lower(trim(action, E' \\t\\n\\r\\f\\x0B')) IN ('follow', 'unfollow')
),
"""

FOLLOW_PERIODS_SQL = _EVENTS_SQL + """
b AS (
  SELECT *, coalesce(lag(f) OVER (PARTITION BY follower_id, followee_id ORDER BY event_time, change_id), false) AS before FROM e
),
p AS (
  SELECT follower_id, followee_id, f, event_time AS since,
         lead(event_time) OVER (PARTITION BY follower_id, followee_id ORDER BY event_time, change_id) AS until
  FROM b WHERE f <> before
)
SELECT follower_id, followee_id, since, until FROM p WHERE f AND (until IS NULL OR until > since)
"""

FOLLOWER_GROWTH_SQL = _EVENTS_SQL + """
d AS (
  SELECT follower_id, followee_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
         max(struct_pack(t := event_time, c := change_id, f := f)).f AS now
  FROM e GROUP BY ALL
),
m AS (SELECT *, coalesce(lag(now) OVER (PARTITION BY follower_id, followee_id ORDER BY day), false) AS before FROM d),
g AS (
  SELECT followee_id AS account_id, day, count(*) FILTER (WHERE now) AS gained, count(*) FILTER (WHERE before) AS lost
  FROM m WHERE now <> before GROUP BY ALL
)
SELECT *, CAST(sum(gained - lost) OVER (PARTITION BY account_id ORDER BY day) AS BIGINT) AS followers FROM g
"""
