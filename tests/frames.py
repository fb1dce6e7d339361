"""Helpers for tests: a shared local session and order-insensitive frame comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ["cities", "plans", "services", "subscribers", "usage_staged", "usage_late", "job_control", "job_logs"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the sample tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of(records, columns):
    return [tuple(norm(r[c]) for c in columns) for r in records]


def duckdb_result(folder: str, sql: str):
    """Column names and rows of a DuckDB statement over the raw tables of ``folder``."""
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, row)) for row in cur.fetchall()]


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    _, records = duckdb_result(folder, sql)
    return rows_of(records, columns)


def spark_rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def multiset_diff(a, b, limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
