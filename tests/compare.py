"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the landed tables of ``data_dir`` as views, session in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("lap_timing", "race_results", "race_calendar"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _split(row):
    """Exact part (everything but floats, floats as markers) and float part."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a: float, b: float, rel: float) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-7) -> None:
    """Equal multisets of rows; floats compared with a relative tolerance."""
    a = [tuple(_norm(v, 17) for v in r) for r in spark_rows]
    b = [tuple(_norm(v, 17) for v in r) for r in duck_rows]
    if len(a) != len(b):
        raise AssertionError(f"row counts differ: spark {len(a)} vs sql {len(b)}\n"
                             f"spark sample: {a[:3]}\nsql sample: {b[:3]}")
    groups_a: dict = {}
    groups_b: dict = {}
    for rows, groups in ((a, groups_a), (b, groups_b)):
        for r in rows:
            k, f = _split(r)
            groups.setdefault(k, []).append(f)
    if set(groups_a) != set(groups_b) or any(len(groups_a[k]) != len(groups_b[k]) for k in groups_a):
        ca = Counter({k: len(v) for k, v in groups_a.items()})
        cb = Counter({k: len(v) for k, v in groups_b.items()})
        raise AssertionError(f"rows differ\nonly in spark: {list((ca - cb).elements())[:5]}\n"
                             f"only in sql: {list((cb - ca).elements())[:5]}")
    for k in groups_a:
        fa = sorted(groups_a[k], key=lambda f: [(x is None, x or 0.0) for x in f])
        fb = sorted(groups_b[k], key=lambda f: [(x is None, x or 0.0) for x in f])
        for x, y in zip(fa, fb):
            for u, v in zip(x, y):
                if (u is None) != (v is None) or (u is not None and not _close(u, v, rel)):
                    raise AssertionError(f"values differ in {k}: spark {x} vs sql {y}")
