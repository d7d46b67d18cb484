"""Readers for the four delivered feeds.

Each feed is read with its declared schema, so Spark skips schema inference, columns
are matched by name, and only the columns a job selects are read from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.schemas import SOURCE_SCHEMAS

# A lookup bigger than this is joined with a shuffle instead of being broadcast.
BROADCAST_ROW_LIMIT = 100_000


def feed_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def feed_glob(source_dir: str, name: str) -> tuple[str, str]:
    """A glob matching exactly one feed file, and its folder as the base path.

    The streaming file source reads folders or globs, not single files.
    """
    return os.path.join(source_dir, f"{name}.parque[t]"), source_dir


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(feed_path(source_dir, name))


def raw_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "raw_transactions")


def account_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "account_snapshots")


def transaction_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "transaction_types")


def places(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, "places")


_checked_sizes: dict[int, int] = {}
_profiles: dict[tuple, tuple[int, int]] = {}


def lookup_profile(lookup: DataFrame, column: str) -> tuple[int, int]:
    """Rows and distinct values of ``column`` of a small lookup, in one job,
    remembered per plan."""
    key = (lookup.semanticHash(), column)
    if key not in _profiles:
        row = lookup.agg(F.count("*"), F.count_distinct(column)).first()
        _profiles[key] = (row[0], row[1])
        _checked_sizes.setdefault(lookup.semanticHash(), row[0])
    return _profiles[key]


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast only after checking its size.

    The count runs on the lookup alone (a small file scan), never on a derived
    table, and is remembered per plan so repeated batches check it once.  Above
    the limit the lookup is returned unmarked and the planner picks a shuffle join.
    """
    plan = lookup.semanticHash()
    if plan not in _checked_sizes:
        _checked_sizes[plan] = lookup.count()
    if _checked_sizes[plan] <= max_rows:
        return F.broadcast(lookup)
    return lookup
