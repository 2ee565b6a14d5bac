"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

from tests.conftest import TABLES


def duck_rows(sql: str, folder: str, tables=TABLES, extra: dict | None = None):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, df in (extra or {}).items():
        con.register(name, df)
    cur = con.execute(sql)
    return [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, duck, label: str = "") -> None:
    """Order-insensitive bag equality, floats compared with a small tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck), key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from DuckDB"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{label}: {x} != {y}"
