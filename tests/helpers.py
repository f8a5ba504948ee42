"""Helpers for comparing Spark results with small expected tables and DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "accounts", "follows", "edge_lines", "follow_changes", "messages",
    "group_members", "account_labels", "countries",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``data_dir`` as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key, tol: float = 1e-9):
    """Rows of a Spark DataFrame equal ``expected`` (any order; floats to ``tol``)."""
    columns = list(expected.columns)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    # Collected rows keep 64-bit ids exact; pandas would turn nullable ids into floats.
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    key_idx = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def keyed(rs):
        return sorted(rs, key=lambda r: tuple((x is None, str(pd.Timestamp(x)) if hasattr(x, "year") else str(x)) for x in (r[i] for i in key_idx)))

    g = keyed(got)
    e = keyed(rows(expected, columns))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for x, y in zip(g, e):
        assert _close(x, y, tol), f"got {x}, expected {y}"


def assert_matches_sql(spark_df, data_dir: str, sql: str, key, tol: float = 1e-9):
    """The Spark result equals the SQL run by DuckDB over the tables of ``data_dir``."""
    expected = duck(data_dir).execute(sql).df()
    assert_same(spark_df, expected, key, tol)
