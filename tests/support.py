"""Comparison helpers: run SQL of the same result on DuckDB over the same Parquet tables and compare as multisets."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if hasattr(v, "isoformat"):
        return v.isoformat().replace("T", " ")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same(df, base_dir: str, sql: str) -> None:
    got, want = rows(df), duck_rows(base_dir, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
