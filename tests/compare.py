"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["manifest", "manifest_lines", "property_listings", "model_runs", "model_scores"]


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((0, 0, "") if v is None else (1, 0, v) if isinstance(v, (int, float)) and not isinstance(v, bool)
                 else (1, 1, str(v)) for v in row)


def _close(x, y, rel, abs_tol):
    if isinstance(x, bool) or isinstance(y, bool):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_same(spark_df, expected: Result, keys=None, rel=1e-9, abs_tol=1e-9):
    cols = spark_df.columns
    assert sorted(cols) == sorted(expected.columns), (cols, expected.columns)
    order = [expected.columns.index(c) for c in cols]
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    b = [tuple(_norm(r[i]) for i in order) for r in expected.rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))
    a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    b.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel, abs_tol), (c, ra, rb)
