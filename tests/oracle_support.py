"""Run a query on Spark and its reference SQL on DuckDB, and compare."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from shelfwatch.sources.schemas import INPUT_SCHEMAS


def duckdb_result(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_result(df):
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(spark_cols, spark_rows, duck_cols, duck_rows, ordered: bool = False) -> list[str]:
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} vs {len(duck_rows)}")
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if ordered:
        if a != b:
            first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
            problems.append(f"order or values differ at row {first}")
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:3]
        only_b = list((cb - ca).elements())[:3]
        problems.append(f"rows differ; spark only {only_a}; duckdb only {only_b}")
    return problems
