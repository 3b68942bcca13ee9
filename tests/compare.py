"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "sales_feed", "region_lookup", "landing_files", "load_log", "stored_facts",
    "stored_industry", "stored_region", "stored_adjustment", "cursor_history",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_s = list((spark_rows - duck_rows).elements())[:limit]
    only_d = list((duck_rows - spark_rows).elements())[:limit]
    return (
        f"spark={sum(spark_rows.values())} duckdb={sum(duck_rows.values())}\n"
        f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    )


def _coarse(row: tuple) -> tuple:
    return tuple(
        (0, f"{x:.4g}") if isinstance(x, float) else (1, "") if x is None else (2, repr(x)) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(spark_rows: Counter, duck_rows: Counter) -> bool:
    """Equal multisets, floats compared with a relative tolerance (sums may
    be added in a different order)."""
    if spark_rows == duck_rows:
        return True
    a = sorted(spark_rows.elements(), key=_coarse)
    b = sorted(duck_rows.elements(), key=_coarse)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
