"""Type-2 account history: versions with validity dates and a current flag.

Two ways to build the same history from weekly snapshots:

* ``history_from_snapshots`` folds every snapshot in one pass: one exchange on
  ``account_id``, then windows over each account's few snapshot rows.
* ``apply_snapshot`` merges one snapshot into an existing history; a job applies
  the snapshots in date order and can stop and resume between them.

``apply_profile_snapshot`` applies a full ledger profile (rows of the account
dimension) as a dated snapshot to the account dimension.

Rule shared by all: a row whose class or band differs from the account's open
version closes it on the day before the snapshot date and opens a new version from
that date; otherwise the open version's counters are updated in place.  Accounts
absent from a snapshot keep their open version.  Reapplying a snapshot changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.keys import account_version_key
from ledgerstar.functions.text import clean_code
from ledgerstar.schemas import ACCOUNT_CLASSES, ACTIVITY_BANDS

OPEN_END = "9999-12-31"

HISTORY_COLUMNS = (
    "account_id",
    "account_class",
    "activity_band",
    "total_txn_count",
    "effective_from_date",
    "effective_to_date",
    "is_current_row",
)


def latest_extracts(snapshots: DataFrame) -> DataFrame:
    """Per account and snapshot date, only the row with the latest ``extracted_at``."""
    latest = Window.partitionBy("account_id", "snapshot_date").orderBy(F.desc("extracted_at"))
    return snapshots.withColumn("_pick", F.row_number().over(latest)).where("_pick = 1").drop("_pick")


def applicable_rows(snapshots: DataFrame) -> DataFrame:
    """Latest extracts with cleaned class and band, keeping only valid ones."""
    cleaned = latest_extracts(snapshots).select(
        "account_id",
        "snapshot_date",
        clean_code("account_class").alias("account_class"),
        clean_code("activity_band").alias("activity_band"),
        "total_txn_count",
    )
    return cleaned.where(
        F.col("account_class").isin(*ACCOUNT_CLASSES) & F.col("activity_band").isin(*ACTIVITY_BANDS)
    )


def history_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """The full history in one pass over all snapshots."""
    rows = applicable_rows(snapshots.repartition("account_id"))
    by_date = Window.partitionBy("account_id").orderBy("snapshot_date")
    previous = F.struct(F.lag("account_class").over(by_date), F.lag("activity_band").over(by_date))
    current = F.struct(F.col("account_class"), F.col("activity_band"))
    opens = F.lag("snapshot_date").over(by_date).isNull() | ~previous.eqNullSafe(current)
    numbered = rows.withColumn("_opens", opens.cast("int")).withColumn(
        "_version", F.sum("_opens").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    versions = numbered.groupBy("account_id", "_version").agg(
        F.min("snapshot_date").alias("effective_from_date"),
        F.min_by("account_class", "snapshot_date").alias("account_class"),
        F.min_by("activity_band", "snapshot_date").alias("activity_band"),
        F.max_by("total_txn_count", "snapshot_date").alias("total_txn_count"),
    )
    return close_versions(versions)


def close_versions(versions: DataFrame) -> DataFrame:
    """Set ``effective_to_date`` and ``is_current_row`` from each account's next version."""
    by_from = Window.partitionBy("account_id").orderBy("effective_from_date")
    next_from = F.lead("effective_from_date").over(by_from)
    return versions.select(
        "account_id",
        "account_class",
        "activity_band",
        F.col("total_txn_count").cast("int").alias("total_txn_count"),
        "effective_from_date",
        F.coalesce(F.date_sub(next_from, 1), F.lit(OPEN_END).cast("date")).alias("effective_to_date"),
        next_from.isNull().alias("is_current_row"),
    )


def apply_snapshot(history: DataFrame, snapshot: DataFrame, snapshot_date) -> DataFrame:
    """Merge the rows of one snapshot date into a history (columns ``HISTORY_COLUMNS``)."""
    day = F.lit(snapshot_date).cast("date")
    incoming = applicable_rows(snapshot.where(F.col("snapshot_date") == day)).select(
        "account_id",
        F.col("account_class").alias("_class"),
        F.col("activity_band").alias("_band"),
        F.col("total_txn_count").alias("_count"),
    )
    closed = history.where(~F.col("is_current_row"))
    open_rows = history.where(F.col("is_current_row"))
    merged = open_rows.join(incoming, "account_id", "full")
    present = F.col("effective_from_date").isNotNull()
    arriving = F.col("_class").isNotNull()
    changed = present & arriving & ~(
        (F.col("account_class") == F.col("_class")) & (F.col("activity_band") == F.col("_band"))
    )
    kept = merged.where(present).select(
        "account_id",
        "account_class",
        "activity_band",
        F.when(arriving & ~changed, F.col("_count")).otherwise(F.col("total_txn_count")).alias("total_txn_count"),
        "effective_from_date",
        F.when(changed, F.date_sub(day, 1)).otherwise(F.col("effective_to_date")).alias("effective_to_date"),
        (~changed).alias("is_current_row"),
    )
    opened = merged.where(arriving & (changed | ~present)).select(
        "account_id",
        F.col("_class").alias("account_class"),
        F.col("_band").alias("activity_band"),
        F.col("_count").alias("total_txn_count"),
        day.alias("effective_from_date"),
        F.lit(OPEN_END).cast("date").alias("effective_to_date"),
        F.lit(True).alias("is_current_row"),
    )
    return closed.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(opened)


def empty_history(spark) -> DataFrame:
    schema = (
        "account_id string, account_class string, activity_band string, total_txn_count int, "
        "effective_from_date date, effective_to_date date, is_current_row boolean"
    )
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------


_PROFILE_FIELDS = (
    "first_seen_step",
    "last_seen_step",
    "total_txn_count",
    "total_txn_amount",
    "sent_txn_count",
    "received_txn_count",
)


def apply_profile_snapshot(dim_account: DataFrame, profile: DataFrame, snapshot_date) -> DataFrame:
    """Apply account-dimension rows computed later (``profile``) as a dated snapshot.

    Changed class or band: the current row closes the day before and a new current
    row (key from id and date) opens on the date.  Unchanged: counters and steps are
    taken from the profile in place.  New accounts are added as the profile has them.
    Accounts absent from the profile are kept.
    """
    day = F.lit(snapshot_date).cast("date")
    columns = dim_account.columns
    closed = dim_account.where(~F.col("is_current_row"))
    current = dim_account.where(F.col("is_current_row")).alias("d")
    incoming = profile.alias("p")
    merged = current.join(incoming, F.col("d.account_id") == F.col("p.account_id"), "full")
    present = F.col("d.account_id").isNotNull()
    arriving = F.col("p.account_id").isNotNull()
    same = (F.col("d.account_class") == F.col("p.account_class")) & (
        F.col("d.activity_band") == F.col("p.activity_band")
    )
    changed = present & arriving & ~same

    def pick(name):
        if name in _PROFILE_FIELDS:
            return F.when(arriving & same, F.col(f"p.{name}")).otherwise(F.col(f"d.{name}")).alias(name)
        if name == "effective_to_date":
            return F.when(changed, F.date_sub(day, 1)).otherwise(F.col("d.effective_to_date")).alias(name)
        if name == "is_current_row":
            return (~changed).alias(name)
        return F.col(f"d.{name}").alias(name)

    kept = merged.where(present).select(*[pick(c) for c in columns])

    def fresh(name, reopened: bool):
        if reopened and name == "account_key":
            return account_version_key(F.col("p.account_id"), day).alias(name)
        if reopened and name == "effective_from_date":
            return day.alias(name)
        return F.col(f"p.{name}").alias(name)

    reopened = merged.where(changed).select(*[fresh(c, True) for c in columns])
    added = merged.where(arriving & ~present).select(*[fresh(c, False) for c in columns])
    return closed.unionByName(kept).unionByName(reopened).unionByName(added)


def history_as_of(history: DataFrame, as_of) -> DataFrame:
    """The version of each account valid on a date; accounts not yet open are absent."""
    day = F.lit(as_of).cast("date")
    return history.where((F.col("effective_from_date") <= day) & (day <= F.col("effective_to_date"))).select(
        "account_id", "account_class", "activity_band", "effective_from_date"
    )


def band_migrations(history: DataFrame) -> DataFrame:
    """Adjacent version pairs per account, counted per (from band, to band)."""
    by_from = Window.partitionBy("account_id").orderBy("effective_from_date")
    pairs = history.select(
        "account_id",
        F.lag("activity_band").over(by_from).alias("from_band"),
        F.col("activity_band").alias("to_band"),
        F.lag("effective_from_date").over(by_from).alias("_previous"),
    ).where(F.col("_previous").isNotNull())
    per_pair = pairs.groupBy("from_band", "to_band", "account_id").agg(F.count("*").alias("_n"))
    return per_pair.groupBy("from_band", "to_band").agg(
        F.sum("_n").cast("long").alias("changes"), F.count("*").alias("accounts")
    )


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Each account's latest delivered profile: latest snapshot, then latest extract."""
    newest = Window.partitionBy("account_id").orderBy(F.desc("snapshot_date"), F.desc("extracted_at"))
    picked = snapshots.withColumn("_pick", F.row_number().over(newest)).where("_pick = 1")
    return picked.select(
        "account_id",
        "snapshot_date",
        clean_code("account_class").alias("account_class"),
        clean_code("activity_band").alias("activity_band"),
        "total_txn_count",
        "total_txn_amount",
    )


def restatements(snapshots: DataFrame) -> DataFrame:
    """(account, snapshot date) pairs with more than one distinct delivered row."""
    distinct_rows = snapshots.distinct()
    grouped = distinct_rows.groupBy("account_id", "snapshot_date").agg(
        F.count("*").alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.max_by("total_txn_count", "extracted_at").alias("_last_count"),
        F.min_by("total_txn_count", "extracted_at").alias("_first_count"),
    )
    return grouped.where(F.col("versions") > 1).select(
        "account_id",
        "snapshot_date",
        "versions",
        "first_extracted_at",
        "last_extracted_at",
        (F.col("_last_count") - F.col("_first_count")).cast("int").alias("count_change"),
    )
