"""Comparison of a Spark result with the same result stated in SQL and run on DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("monomers", "polymers", "solvents", "experiments", "candidates")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _same_but_for_rounding(a, b) -> bool:
    """Values halfway between two 6-decimal numbers may be rounded to either."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.001e-6)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str) -> None:
    """Same column names and the same multiset of rows (floats to 6 decimals)."""
    got = spark_df.toPandas()
    want = duckdb_result(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b or all(map(_same_but_for_rounding, a, b)), (a, b)
