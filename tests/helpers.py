"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["message_log", "group_directory", "import_lines", "message_feed"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if hasattr(v, "isoformat"):
        return (1, v.isoformat()[:10] if not hasattr(v, "hour") else v.isoformat())
    return (1, v)


def rows_of(df_or_rows) -> list[tuple]:
    if isinstance(df_or_rows, pd.DataFrame):
        raw = [tuple(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x for x in r) for r in df_or_rows.itertuples(index=False)]
    else:
        raw = [tuple(r) for r in df_or_rows]
    return [tuple(_norm(v) for v in r) for r in raw]


def assert_rows_equal(spark_df, sql: str, folder: str, ordered: bool = False, float_tol: float = 0.0):
    got = rows_of(spark_df.collect())
    want = rows_of(duck(folder).execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if float_tol:
        for g, w in zip(got, want):
            for a, b in zip(g, w):
                if isinstance(a[1], float) or isinstance(b[1], float):
                    assert a[0] == b[0] and abs(a[1] - b[1]) <= float_tol, (g, w)
                else:
                    assert a == b, (g, w)
    else:
        diff = [(g, w) for g, w in zip(got, want) if g != w]
        assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
