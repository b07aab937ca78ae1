"""Compare a Spark result with an SQL statement of it run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["posts", "feed_lines", "metric_lines", "predictions", "cluster_points"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v) is datetime.date:
        return pd.Timestamp(v)  # pandas has no plain dates
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in sdf.select(*columns).collect()]


def assert_same(sdf, con, sql: str, columns: list[str] | None = None) -> None:
    expected = con.execute(sql).df()
    columns = columns or list(sdf.columns)
    got = sorted(spark_rows(sdf, columns), key=lambda r: tuple((x is None, str(x)) for x in r))
    want = rows(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
