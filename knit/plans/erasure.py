"""Erases closed accounts from all stored tables, raw text dumps included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from knit.session import scratch_path, stored
from knit.sources import sinks
from knit.sources.tables import read_table

# The columns of each table that name an account; a row goes if one of them is erased.
ACCOUNT_COLUMNS = {
    "accounts": ["account_id"],
    "follows": ["follower_id", "followee_id"],
    "follow_changes": ["follower_id", "followee_id"],
    "messages": ["sender_id"],
    "group_members": ["account_id"],
    "account_labels": ["account_id"],
}
REPORT_COLUMNS = "table_name string, rows_before long, removed long, changed long, rows_after long"


def closed_accounts(accounts: DataFrame) -> DataFrame:
    """``erased``: the ids of deactivated accounts."""
    status = F.lower(F.trim("status", F.lit(" \t\n\r\f\v")))
    return accounts.where((status == "deactivated") & F.col("account_id").isNotNull()).select(F.col("account_id").alias("erased")).distinct()


def lines_without(lines: DataFrame, erased: DataFrame) -> DataFrame:
    """The text lines in which no whole run of digits is an erased id."""
    numbers = F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0))))
    named = lines.select("line", numbers.alias("number")).withColumn("erased", F.col("number").try_cast("long"))
    return lines.join(named.join(erased, "erased", "left_semi").select("line").distinct(), "line", "left_anti").select(*lines.columns)


def messages_without_recipients(messages: DataFrame, erased: DataFrame) -> DataFrame:
    """All messages, with erased ids taken out of ``recipient_ids``; ``changed`` tells where."""
    named = messages.select("message_id", F.explode("recipient_ids").alias("erased")).join(erased, "erased", "left_semi")
    gone = named.groupBy("message_id").agg(F.collect_set("erased").alias("gone"))
    stay = F.filter("recipient_ids", lambda r: r.isNull() | ~F.array_contains("gone", r))
    kept = F.when(F.col("gone").isNull(), F.col("recipient_ids")).otherwise(stay)
    joined = messages.join(gone, "message_id", "left").withColumn("kept", kept)
    changed = F.coalesce(F.size("kept") < F.size("recipient_ids"), F.lit(False))
    columns = [F.col("kept").alias(c) if c == "recipient_ids" else F.col(c) for c in messages.columns]
    return joined.select(*columns, changed.alias("changed"))


def without_accounts(name: str, table: DataFrame, erased: DataFrame) -> DataFrame:
    """What stays of the table ``name``, with a column ``changed`` for rows that stay in part."""
    if name == "edge_lines":
        return lines_without(table, erased).withColumn("changed", F.lit(False))
    for column in ACCOUNT_COLUMNS[name]:
        table = table.join(erased, F.col(column) == F.col("erased"), "left_anti")
    return messages_without_recipients(table, erased) if name == "messages" else table.withColumn("changed", F.lit(False))


def _write(name: str, table: DataFrame, erased: DataFrame, path: str) -> tuple[int, int]:
    """Write what stays; returns how many rows that is and how many of them changed."""
    counts = Observation()
    stay = without_accounts(name, table, erased).observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if("changed").alias("changed"))
    stay.drop("changed").write.parquet(path)
    return counts.get["rows"], counts.get["changed"]


def erase_accounts(tables: dict[str, DataFrame], erased: DataFrame, out: str) -> DataFrame:
    """Write a copy of every table without the accounts ``erased`` to ``<out>/<name>.parquet``, and report on each.

    The copies are searched for erased ids before they appear at ``out``, all
    at once; if one is left, the job fails.  A stopped run leaves nothing at
    ``out``.
    """
    spark = erased.sparkSession
    # Once written, the ids have a known size: while they are few, Spark sends them to the tables and moves no table.
    erased = stored(erased, "erased-ids")
    staging, report = sinks.staging_path(out), []
    for name, table in tables.items():
        path = f"{staging}/{name}.parquet"
        before = table.count()
        after, changed = _write(name, table, erased, path)
        copy = spark.read.parquet(path)
        found = without_accounts(name, copy, erased).agg(F.count(F.lit(1)).alias("rows"), F.count_if("changed").alias("changed")).first()
        if (found["rows"], found["changed"]) != (after, 0):
            raise RuntimeError(f"erased accounts are left in {name}")
        report.append((name, before, before - after, changed, after))
    sinks.publish(spark, staging, out)
    return spark.createDataFrame(report, REPORT_COLUMNS)


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all deactivated accounts from every table; tells what went from each."""
    tables = {name: read_table(spark, data_dir, name) for name in (*ACCOUNT_COLUMNS, "edge_lines")}
    return erase_accounts(tables, closed_accounts(tables["accounts"]), scratch_path(spark, "erased"))


ACCOUNT_ERASURE_SQL = """
WITH erased AS (SELECT account_id AS id FROM accounts WHERE lower(trim(status, E' \\t\\n\\r\\f\\v')) = 'deactivated'),
hits AS (
    SELECT 'accounts' AS table_name, account_id IN (FROM erased) AS gone, false AS shorter FROM accounts
    UNION ALL SELECT 'follows', coalesce(follower_id IN (FROM erased), false) OR coalesce(followee_id IN (FROM erased), false), false FROM follows
    UNION ALL SELECT 'follow_changes', follower_id IN (FROM erased) OR followee_id IN (FROM erased), false FROM follow_changes
    UNION ALL SELECT 'messages', sender_id IN (FROM erased), coalesce(list_has_any(recipient_ids, (SELECT list(id) FROM erased)), false) FROM messages
    UNION ALL SELECT 'group_members', account_id IN (FROM erased), false FROM group_members
    UNION ALL SELECT 'account_labels', account_id IN (FROM erased), false FROM account_labels
    UNION ALL
    SELECT 'edge_lines', coalesce(list_has_any([try_cast(x AS BIGINT) FOR x IN regexp_extract_all(line, '[0-9]+')], (SELECT list(id) FROM erased)), false), false
    FROM edge_lines
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (gone) AS removed,
       count(*) FILTER (shorter AND NOT gone) AS changed, count(*) FILTER (NOT gone) AS rows_after
FROM hits GROUP BY table_name
"""
