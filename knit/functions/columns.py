"""Column expressions: edge-line parsing, vertex rank and number formatting.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of an edge-list line: runs of space, tab, vertical tab,
# form feed or carriage return.
EDGE_LINE_SEPARATORS = r"[ \t\x0B\f\r]+"

# A vertex id token: an optional sign and ASCII digits (the 64-bit range is
# checked by the cast).
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"


def is_comment(line: Column) -> Column:
    """True for comment lines: the first character is ``#``."""
    return line.startswith("#")


def _id_token(token: Column) -> Column:
    """The token as a signed 64-bit id, or null when it is not a valid id."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("long"))


def parse_edge_line(line: Column) -> Column:
    """Parse one non-comment edge-list line.

    Returns ``struct<src: long, dst: long>``.  The line is split on runs of
    white space; the first two tokens are the endpoints and further tokens
    are ignored.  A field is null when the line is malformed: a blank line or
    one starting with white space (empty first token), a single token, or a
    token that is not a decimal integer within the signed 64-bit range.
    """
    tokens = F.split(line, EDGE_LINE_SEPARATORS)
    return F.struct(
        _id_token(F.get(tokens, 0)).alias("src"),
        _id_token(F.get(tokens, 1)).alias("dst"),
    )


def rank_key(degree: Column, vertex: Column) -> Column:
    """Rank of a vertex: ``(degree, id)`` compared lexicographically.

    Struct comparison is exact on 64-bit ids, and the field order makes
    ``sort_array`` of these structs follow rank order.
    """
    return F.struct(degree.alias("degree"), vertex.alias("vertex"))


def safe_ratio(numerator: Column, denominator: Column, otherwise=0.0) -> Column:
    """``numerator / denominator`` in double, or ``otherwise`` when the denominator is 0."""
    den = denominator.cast("double")
    return F.when(den == 0, F.lit(otherwise).cast("double")).otherwise(numerator.cast("double") / den)


def coefficient_text(value: Column) -> Column:
    """A coefficient as 32-bit float text: the shortest decimal that reads back
    to the float, e.g. ``0.33333334``, ``0.0``, ``5.0E-4``."""
    return value.cast("float").cast("string")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def timestamp_month(ts: Column) -> Column:
    """First day (a date) of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_timestamp(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss[.ffffff]`` time read as UTC, whatever the session time zone."""
    return F.to_timestamp(F.lit(text.strip().replace(" ", "T") + "Z"))
