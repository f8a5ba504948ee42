"""Text and table outputs of the clustering job.

The text outputs have fixed formats that downstream readers parse: per-vertex lines
``(vertex,lcc)`` with the coefficient printed as a 32-bit float, and one
summary line with the global coefficient to five decimals.  All writing is
done by executors through Spark's committers; nothing is gathered on the
driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import coefficient_text

# Prefix of the global summary line; its wording is part of the output format.
GLOBAL_SUMMARY_PREFIX = "RESULT: Global correlation coefficient:"


def local_coefficient_lines(local: DataFrame) -> DataFrame:
    """``line = '(' vertex ',' lcc ')'`` for each row of a local result; the
    coefficient is rounded to a 32-bit float and printed in shortest form."""
    return local.select(
        F.concat(F.lit("("), F.col("vertex").cast("string"), F.lit(","), coefficient_text(F.col("lcc")), F.lit(")")).alias(
            "line"
        )
    )


def global_summary_line(global_row: DataFrame) -> DataFrame:
    """The one summary line: the prefix and ``gcc`` with five decimals."""
    return global_row.select(
        F.concat(F.lit(GLOBAL_SUMMARY_PREFIX), F.format_string("%.5f", F.col("gcc"))).alias("line")
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def publish(spark: SparkSession, staging: str, final: str) -> None:
    """Move a finished staging folder to its final name in one rename.

    Fails when ``final`` exists, so a published output is never replaced or
    mixed with another run's files.
    """
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        raise FileExistsError(f"output folder exists: {final}")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {final}")


def write_folder(spark: SparkSession, final: str, writers: dict) -> None:
    """Write several outputs as sub-folders of ``final`` in one step.

    ``writers`` maps a sub-folder name to a function that writes to a path.
    Everything is written into a staging folder made by this call and then
    moved to ``final`` with one rename; a stopped run leaves ``final``
    untouched, so a rerun writes the same files and no row twice.  Fails if
    ``final`` exists.
    """
    final = final.rstrip("/")
    if path_exists(spark, final):
        raise FileExistsError(f"output folder exists: {final}")
    staging = staging_path(final)
    for name, write in writers.items():
        write(f"{staging}/{name}" if name else staging)
    publish(spark, staging, final)


def staging_path(final: str) -> str:
    """A unique sibling folder of ``final`` where one run stages its files."""
    return f"{final.rstrip('/')}._staging-{uuid.uuid4().hex[:12]}"


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as text part files; fails if ``path`` exists."""
    lines.select("line").write.mode("errorifexists").text(path)


def write_local_coefficients(local: DataFrame, path: str) -> None:
    """Per-vertex ``(vertex,lcc)`` lines as text part files; fails if ``path`` exists."""
    write_lines(local_coefficient_lines(local), path)


def write_global_summary(global_row: DataFrame, path: str) -> None:
    """The summary line as one text file; fails if ``path`` exists."""
    write_lines(global_summary_line(global_row).coalesce(1), path)


def write_with_headers(lines: DataFrame, path: str, header: str, partitions: int | None = None) -> None:
    """Write a ``line`` column as text part files that each begin with one
    ``header`` line (a ``#`` comment); fails if ``path`` exists."""
    if not header.startswith("#"):
        raise ValueError("the header must be a comment line starting with '#'")
    data = lines.select("line")
    if partitions:
        data = data.repartition(partitions)

    def prepend(batches):
        import pandas as pd

        yield pd.DataFrame({"line": [header]})
        for batch in batches:
            yield batch

    spark = lines.sparkSession
    write_folder(spark, path, {"": lambda p: data.mapInPandas(prepend, "line string").write.text(p)})
