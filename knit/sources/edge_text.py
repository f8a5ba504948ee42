"""Edge-list text: reading, comment filtering, parsing and quarantine.

An edge-list file holds one arc per line, two integer ids separated by white
space; lines starting with ``#`` are comments.  Lines are a DataFrame with a
``line`` string column and, when known, ``file_name`` and ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knit.functions.columns import is_comment, parse_edge_line

ON_MALFORMED = ("error", "drop")


def edge_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read edge-list text files: one row per line, ``file_name, line``.

    ``path`` may be a file, a folder or a glob.  Line numbers are not kept:
    text files are split across tasks, so a 1-based line number would need a
    whole-file pass; tables that carry ``line_no`` are read as tables.
    """
    # A carriage return separates fields; only a line feed ends a line.
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def comment_filter(lines: DataFrame) -> DataFrame:
    """Drop comment lines (first character ``#``)."""
    return lines.where(~is_comment(F.col("line")))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: rows repeated by duplicate uploads count once."""
    return lines.dropDuplicates(["file_name", "line_no"])


def parse_edges(lines: DataFrame, on_malformed: str = "error", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse non-comment lines into arcs ``src, dst`` (plus the ``keep`` columns).

    Malformed lines (empty first token, one token, or a token that is not a
    signed 64-bit decimal integer) fail the job when ``on_malformed="error"``
    and are left out when ``"drop"``.  Extra tokens are ignored.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    parsed = comment_filter(lines).select(*keep, "line", parse_edge_line(F.col("line")).alias("p"))
    ok = F.col("p.src").isNotNull() & F.col("p.dst").isNotNull()
    if on_malformed == "drop":
        parsed = parsed.where(ok)
        return parsed.select(*keep, F.col("p.src").alias("src"), F.col("p.dst").alias("dst"))
    checked = F.when(ok, F.col("p")).otherwise(
        F.raise_error(F.concat(F.lit("malformed edge-list line: "), F.col("line")))
    )
    return parsed.select(*keep, checked.alias("p")).select(*keep, F.col("p.src").alias("src"), F.col("p.dst").alias("dst"))


def malformed_edge_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: non-comment lines that do not parse, unchanged,
    ``file_name, line_no, line``; one row per ``(file_name, line_no)``."""
    p = parse_edge_line(F.col("line"))
    return (
        comment_filter(distinct_lines(lines))
        .where(p.src.isNull() | p.dst.isNull())
        .select("file_name", "line_no", "line")
    )


def edge_lines_ingest(lines: DataFrame) -> DataFrame:
    """Typed arcs of well-formed lines, one row per ``(file_name, line_no)``:
    ``file_name, line_no, src, dst``.  Self-loops and repeated pairs are kept."""
    return parse_edges(distinct_lines(lines), on_malformed="drop", keep=("file_name", "line_no"))
