"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    cols, rows = duck_rows(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = sorted(spark_rows(df), key=repr)
    want = sorted([tuple(norm(x) for x in r) for r in rows], key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def assert_same_keys(df, data_dir: str, sql: str, n_keys: int = 1):
    """Same row count and same key values; used where repeated ids leave ties open."""
    cols, rows = duck_rows(data_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = sorted((tuple(norm(x) for x in r[:n_keys]) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r[:n_keys]) for r in rows), key=repr)
    assert got == want
