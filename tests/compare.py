"""Canonical forms for comparing Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

INPUTS = ["db_changes", "app_log", "dim_store", "dim_rules", "fact_rules", "topic_messages",
          "search_vocab", "order_line_versions"]


def canon(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted(((str(k), canon(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [tuple(canon(x) for x in r) for r in con.sql(sql).fetchall()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
