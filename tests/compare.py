"""Comparison of a Spark result with rows from DuckDB, as multisets with rounded floats."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("exam_boards", "html_fetches", "api_fetches", "score_feed_2022", "score_feed_2023")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(sql_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark: {list(only_a.items())[:limit]}; only in sql: {list(only_b.items())[:limit]}"
    )
