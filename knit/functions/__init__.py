"""Column expressions shared by several operators."""

from knit.functions.columns import (
    EDGE_LINE_SEPARATORS,
    INTEGER_TOKEN,
    coefficient_text,
    is_comment,
    parse_edge_line,
    rank_key,
    safe_ratio,
    timestamp_month,
    utc_date,
    utc_timestamp,
)

__all__ = [
    "EDGE_LINE_SEPARATORS",
    "INTEGER_TOKEN",
    "coefficient_text",
    "is_comment",
    "parse_edge_line",
    "rank_key",
    "safe_ratio",
    "timestamp_month",
    "utc_date",
    "utc_timestamp",
]
