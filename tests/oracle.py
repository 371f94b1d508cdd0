"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duck_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{name}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, sql: str, root: str, ordered: bool = False) -> list[tuple]:
    """Assert the Spark and DuckDB results hold the same rows (as multisets unless ``ordered``)."""
    got = [tuple(_norm(v) for v in row) for row in spark_rows(df)]
    want = [tuple(_norm(v) for v in row) for row in duck_rows(sql, root)]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        for g, w in zip(got, want):
            assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
        return got
    key = lambda r: tuple((x is None, str(x)) for x in r)
    if Counter(got) != Counter(want):
        got_s, want_s = sorted(got, key=key), sorted(want, key=key)
        for g, w in zip(got_s, want_s):
            assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
    return got
