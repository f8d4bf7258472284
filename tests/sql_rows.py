"""Comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

PROJECT_TABLES = [
    "rating_history",
    "interaction_records",
    "user_factors",
    "item_factors",
    "window_output_lines",
    "alert_log_lines",
]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(spark_df, duck_rel, columns=None):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    want = rows_of(duck_rel.fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference: {a} != {b}"
