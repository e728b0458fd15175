"""Helpers to compare a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("gps_pings", "districts", "ping_lines", "ping_csv_lines")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str, columns=None):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    if columns is not None:
        idx = [cols.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return cols, rows


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5):
    """(missing from Spark, extra in Spark) as small lists, with counts of each."""
    _, drows = duckdb_rows(folder, sql, spark_df.columns)
    a = norm_rows(spark_rows(spark_df))
    b = norm_rows(drows)
    extra = a - b
    missing = b - a
    return sum(missing.values()), sum(extra.values()), list(missing.items())[:limit], list(extra.items())[:limit]
