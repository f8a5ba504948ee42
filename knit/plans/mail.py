"""Mail conversations, put together again from reply links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.operators.graph import arcs_from, undirected_edges
from knit.operators.structure import connected_components
from knit.sources.tables import read_table


def conversations(messages: DataFrame) -> DataFrame:
    """``thread, messages, participants, started_at, last_at`` of each conversation.

    A message belongs with the one that its ``thread_id`` names, and with all
    that name the same one, whether or not that message is there itself.  A
    conversation's ``thread`` is its smallest ``message_id``.
    """
    links = arcs_from(messages, "message_id", "thread_id")
    ids = messages.select(F.explode(F.array("message_id", "thread_id")).alias("vertex")).where("vertex is not null").distinct()
    of_message = connected_components(undirected_edges(links), ids).withColumnRenamed("vertex", "message_id")
    people = F.concat(F.array("sender_id"), F.coalesce("recipient_ids", F.array().cast("array<bigint>")))
    return (
        messages.join(of_message, "message_id")
        .select("component", "message_id", "sent_at", F.posexplode(people).alias("place", "person"))
        .groupBy("component")
        .agg(
            F.min("message_id").alias("thread"),
            F.count_if(F.col("place") == 0).alias("messages"),
            F.count_distinct("person").alias("participants"),
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("last_at"),
        )
        .drop("component")
    )


def mail_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages and people each mail conversation has, and how long it ran."""
    return conversations(read_table(spark, data_dir, "messages"))
