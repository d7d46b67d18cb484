"""Daily versions of accounts, and surrogate keys that no two versions share.

An account's activity band rises with its number of transactions; each day on which it
changes starts another version.  Transactions are first summed by account and hour, so an
account has at most one row for each hour of the calendar when its running totals are made,
and facts find their version by account and hour, which spreads the busiest merchant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import calendar_date_of_step
from ledgerstar.functions.keys import account_version_key
from ledgerstar.operators.dimensions import ACTIVITY_BAND_LIMITS, account_roles, band_of_count, class_of_account, conform_to, load_time_literal
from ledgerstar.schemas import DIM_ACCOUNT
from ledgerstar.session import stored
from ledgerstar.sources.feeds import bounded_broadcast

_TOTALS = ("sent_txn_count", "received_txn_count", "total_txn_amount")


def account_hours(valid: DataFrame, band_limits=ACTIVITY_BAND_LIMITS) -> DataFrame:
    """One row per account and hour with activity: the totals up to the end of its day, the
    band they give, and the day on which that band began (``effective_from_date``)."""
    hours = account_roles(valid).groupBy("account_id", "step").agg(
        F.sum("sent").alias("sent_txn_count"), F.sum("received").alias("received_txn_count"), F.sum("amount").alias("total_txn_amount")
    )
    day = F.call_function("div", F.col("step") - 1, F.lit(24))
    until_evening = Window.partitionBy("account_id").orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = hours.select("account_id", "step", *[F.sum(c).over(until_evening).alias(c) for c in _TOTALS])
    banded = running.withColumn("activity_band", band_of_count(F.col("sent_txn_count") + F.col("received_txn_count"), band_limits))
    account, band = Window.partitionBy("account_id"), Window.partitionBy("account_id", "activity_band")
    return banded.select(
        "*",
        F.min("step").over(account).alias("first_seen_step"),
        calendar_date_of_step(F.min("step").over(band)).alias("effective_from_date"),
    )


def _version_key():
    """The account's hash, with the days since its first version mixed in: versions of one
    account never share a key, and the first has that of an account without versions."""
    days = F.date_diff("effective_from_date", calendar_date_of_step("first_seen_step"))
    return account_version_key("account_id").bitwiseXOR(days.cast("long"))


def account_versions(hours: DataFrame, load_ts: str) -> DataFrame:
    """The account dimension with one row per version, its totals as of its last day."""
    versions = hours.groupBy("account_id", "activity_band", "effective_from_date", "first_seen_step").agg(
        F.max("step").alias("last_seen_step"), *[F.max(c).alias(c) for c in _TOTALS]
    )
    following = F.lead("effective_from_date").over(Window.partitionBy("account_id").orderBy("effective_from_date"))
    rows = versions.withColumn("_next", following).select(
        "*",
        _version_key().alias("account_key"),
        class_of_account(F.col("account_id")).alias("account_class"),
        (F.col("sent_txn_count") + F.col("received_txn_count")).alias("total_txn_count"),
        F.coalesce(F.date_sub("_next", 1), F.lit("9999-12-31").cast("date")).alias("effective_to_date"),
        F.col("_next").isNull().alias("is_current_row"),
        load_time_literal(load_ts).alias("dw_load_ts"),
    )
    return conform_to(rows, DIM_ACCOUNT)


def with_versions(valid: DataFrame, hours: DataFrame) -> DataFrame:
    """The valid ledger with the keys of both accounts' versions valid on its date, as
    ``orig_version`` and ``dest_version``; NULL for an account's first version, whose key is
    that of the account.  So only hours after an account's first version are joined."""
    later = hours.where(F.col("effective_from_date") > calendar_date_of_step("first_seen_step")).select(
        "account_id", "step", _version_key().alias("_version")
    )
    for role in ("orig", "dest"):
        own = later.toDF(f"{role}_account_id", "step", f"{role}_version")
        valid = valid.join(own, [f"{role}_account_id", "step"], "left")
    return valid


def with_version_keys(scored: DataFrame) -> DataFrame:
    """Put the version keys of ``with_versions`` in the place of the accounts' keys."""
    keys = {f"{role}_account_key": F.coalesce(f"{role}_version", f"{role}_account_key") for role in ("orig", "dest")}
    return scored.withColumns(keys).drop("orig_version", "dest_version")


# ------------------------------------------------------------------- unique keys


def shared_key_fixes(dim_account: DataFrame) -> DataFrame | None:
    """Other keys for the versions whose hash key another version has, or None.

    Of versions that share a key, that of the smallest account id (then date) keeps it.
    Returns ``account_id, account_key, fixed_key``; a handful of rows even among billions
    of accounts.
    """
    version = F.struct("account_id", "effective_from_date")
    shared = dim_account.groupBy("account_key").agg(F.count("*").alias("_n"), F.min(version).alias("_keeps")).where("_n > 1")
    clashing = stored(
        dim_account.join(shared, "account_key").where(version != F.col("_keeps")).select("account_id", "effective_from_date", "account_key"),
        "shared_account_keys",
    )
    if clashing.isEmpty():
        return None
    attempt = 0
    while True:
        attempt += 1
        fixed = F.xxhash64("account_id", "effective_from_date", F.lit(attempt)).alias("fixed_key")
        fixes = stored(clashing.select("account_id", "account_key", fixed), "account_key_fixes")
        taken = fixes.select(F.col("fixed_key").alias("account_key")).unionAll(dim_account.select("account_key").distinct())
        if taken.groupBy("account_key").count().where("count > 1").isEmpty():
            return fixes


def with_fixed_keys(df: DataFrame, fixes: DataFrame | None, roles: tuple[str, ...]) -> DataFrame:
    """Put the fixed keys in place; ``roles`` are the prefixes of the id and key columns."""
    for role in roles if fixes is not None else ():
        ids = [f"{role}account_id", f"{role}account_key"]
        own = bounded_broadcast(fixes).toDF(*ids, "_fixed")
        df = df.join(own, ids, "left").withColumn(ids[1], F.coalesce("_fixed", ids[1])).drop("_fixed")
    return df
