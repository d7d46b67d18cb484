"""Applying weekly account snapshots to a stored type-2 history, resumably.

Every step writes a new, numbered version of the history (a job never overwrites the
folder it reads) and then logs it, with the number and a digest of the rows of each
snapshot date that it applied.  A rerun starts from the last logged version.  Dates
after the last applied one are merged in order.  If an earlier date is new or its rows
have changed since (a restatement, a late extract), the accounts in it are rebuilt from
all their snapshots, so the result never depends on when a row was delivered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators import scd2
from ledgerstar.sources.warehouse import folder_exists

LOG = "_applied"
LOG_SCHEMA = "version int, snapshot_date date, rows long, digest decimal(38,0)"


def version_path(history_dir: str, version: int) -> str:
    return os.path.join(history_dir, f"version={version}")


def applied_dates(spark: SparkSession, history_dir: str) -> tuple[int, dict]:
    """The last logged version (0: none), and what was last applied of each date."""
    log = os.path.join(history_dir, LOG)
    if not folder_exists(spark, log):
        return 0, {}
    rows = sorted(spark.read.schema(LOG_SCHEMA).parquet(log).collect())  # one per version and snapshot date
    return rows[-1]["version"], {r["snapshot_date"]: (r["rows"], r["digest"]) for r in rows}


def _rebuilt(current: DataFrame, snapshots: DataFrame, dates: list, last) -> DataFrame:
    """``current`` with the accounts of the given dates built anew from all snapshots up to ``last``."""
    accounts = snapshots.where(F.col("snapshot_date").isin(dates)).select("account_id").distinct()
    applied = snapshots.where(F.col("snapshot_date") <= F.lit(last)).join(accounts, "account_id", "left_semi")
    return current.join(accounts, "account_id", "left_anti").unionByName(scd2.history_from_snapshots(applied))


def apply_snapshots(spark: SparkSession, snapshots: DataFrame, history_dir: str, stop_after: int | None = None) -> DataFrame:
    """Apply everything not yet applied; returns the latest stored history.

    ``stop_after`` takes at most that many steps (a planned stop part-way).
    """
    version, applied = applied_dates(spark, history_dir)
    digest = F.sum(F.xxhash64(*snapshots.columns).cast("decimal(38,0)"))
    # one row per snapshot date: a handful of dates, not data
    found = {r[0]: (r[1], r[2]) for r in snapshots.groupBy("snapshot_date").agg(F.count("*"), digest).collect()}
    last = max(applied, default=None)
    changed = [day for day in found if last is not None and day <= last and applied.get(day) != found[day]]
    steps = [changed] if changed else []
    steps += [[day] for day in sorted(found) if last is None or day > last]
    current = spark.read.parquet(version_path(history_dir, version)) if version else scd2.empty_history(spark)
    for dates in steps[:stop_after]:
        version += 1
        target = version_path(history_dir, version)
        merged = _rebuilt(current, snapshots, dates, last) if dates is changed else scd2.apply_snapshot(current, snapshots, dates[0])
        merged.select(*scd2.HISTORY_COLUMNS).write.mode("overwrite").parquet(target)
        log = spark.createDataFrame([(version, day, *found[day]) for day in dates], LOG_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(os.path.join(history_dir, LOG))
        current = spark.read.parquet(target)
    return current.select(*scd2.HISTORY_COLUMNS)
