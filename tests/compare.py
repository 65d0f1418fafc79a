"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("encounters_raw", "encounters_text_feed", "code_map", "kpi_benchmarks")


def duckdb_rows(sql: str, data_dir: str, views: dict[str, str] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for view, folder in (views or {}).items():
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    return value


def normalised(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, sql: str, data_dir: str, views: dict[str, str] | None = None):
    """Return (column mismatch, rows only in Spark, rows only in DuckDB); ``views``: Parquet folders by view name."""
    names, expected = duckdb_rows(sql, data_dir, views)
    got = spark_df.collect()
    cols = spark_df.columns
    col_problem = None if list(names) == list(cols) else (cols, names)
    a = normalised(tuple(r) for r in got)
    b = normalised(expected)
    return col_problem, a - b, b - a
