"""Comparing a Spark result with a oracle SQL result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("state_log", "machines", "machine_lines", "products", "target_speeds", "extract_lines")


def duck(data_dir: str):
    """A DuckDB connection with a view per table stored under ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif isinstance(v, (int, bool)):
            out.append((2, f"{int(v):+030d}"))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(df, con, sql: str) -> None:
    cols, expected = rows_of_sql(con, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row {g} != {e}"
