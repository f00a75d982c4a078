"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb


def _nested(v):
    """Structs (Spark rows or DuckDB dicts) and lists as plain tuples, for nested values."""
    if isinstance(v, dict):
        return tuple(_nested(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_nested(x) for x in v)
    return v


def _norm(v):
    if isinstance(v, (dict, list, tuple)):
        return _nested(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Multiset equality with float tolerance; rows are matched after sorting."""
    key = lambda r: repr(tuple(round(x, 2) if isinstance(x, float) and math.isfinite(x) else x for x in r))
    a, e = sorted(actual, key=key), sorted(expected, key=key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"


def duckdb_rows(sql: str, data_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]
