"""Reading the network tables.

Tables are parquet datasets named ``<data_dir>/<name>.parquet``.  Readers only
declare the scan; the jobs select the columns they need, so Spark prunes the
rest and pushes filters into the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import utc_timestamp
from knit.operators.graph import arcs_from


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def follow_arcs(follows: DataFrame) -> DataFrame:
    """Follow arcs ``src = follower_id, dst = followee_id``; rows with a null id are left out."""
    return arcs_from(follows, "follower_id", "followee_id")


def read_follow_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow arcs of the ``follows`` table under ``data_dir``."""
    return follow_arcs(read_table(spark, data_dir, "follows"))


def follows_before(follows: DataFrame, cutoff) -> DataFrame:
    """Follows rows with a known follow time strictly before ``cutoff`` (a UTC
    ``yyyy-MM-dd HH:mm:ss`` text or a timestamp column)."""
    cut = cutoff if not isinstance(cutoff, str) else utc_timestamp(cutoff)
    return follows.where(F.col("followed_at").isNotNull() & (F.col("followed_at") < cut))
