"""Intermediate tables and small fitted models of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from knit.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Later steps start from the files: nothing before them is computed again,
    also after the loss of an executor, and Spark knows the table's true size
    when it chooses a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
