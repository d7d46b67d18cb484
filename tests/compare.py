"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

FEEDS = ("raw_transactions", "account_snapshots", "transaction_types", "places")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def diff(spark_df, source_dir: str, sql: str, limit: int = 5):
    """Return a short description of differences, or None when equal."""
    columns, expected = duckdb_rows(source_dir, sql)
    if [c.lower() for c in columns] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark={spark_df.columns} duckdb={columns}"
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(expected)
    if got == want:
        return None
    missing = list((want - got).elements())[:limit]
    extra = list((got - want).elements())[:limit]
    return f"rows differ: {sum(got.values())} vs {sum(want.values())}; missing={missing}; extra={extra}"
