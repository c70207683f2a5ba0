"""Helpers comparing a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["drawings", "drawing_lines", "drawing_shapes", "drawing_stats", "link_lines", "rank_snapshots",
          "drawing_batches"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row: tuple):
    return repr(tuple(None if isinstance(v, float) else v for v in row))


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets, floats compared with a relative tolerance of 1e-9."""
    if len(a) != len(b):
        return False
    a2 = sorted(a, key=lambda r: (_key(r), repr(r)))
    b2 = sorted(b, key=lambda r: (_key(r), repr(r)))
    return all(_close(x, y) for x, y in zip(a2, b2))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {len(list((ca - cb).elements()))}: {only_a}\nduckdb-only {len(list((cb - ca).elements()))}: {only_b}"
