"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "tube_products", "lab_buyers", "tube_order_lines", "policyholders", "premium_payments",
    "cardio_subjects", "matches", "match_players", "property_listings", "talks",
    "flat_adverts",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _rounded(row):
    return tuple(round(v, 4) if isinstance(v, float) else v for v in row)


def assert_same_rows(df, con, sql, check_columns=True):
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(df)
    if check_columns:
        assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    got_sorted = sorted(got, key=lambda r: _key(_rounded(r)))
    exp_sorted = sorted(expected, key=lambda r: _key(_rounded(r)))
    for g, e in zip(got_sorted, exp_sorted):
        assert _close(g, e), f"row differs:\n spark  {g}\n duckdb {e}"
