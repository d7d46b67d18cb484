"""Validation of raw ledger deliveries.

Every delivered row is kept and annotated: whether it is the first delivery of its
transaction id (by arrival time), its cleaned type code with the type's attributes,
and the list of rejection reasons that apply.  Rows with no reason form the valid
ledger, one row per transaction id, which every star table is built from.

Scale: the only shuffle is one exchange on ``transaction_id`` for the first-delivery
window.  Ids repeat only a handful of times, so the partitions are even however
skewed accounts or merchants are.  The type lookup is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import LAST_STEP
from ledgerstar.functions.text import clean_code
from ledgerstar.sources.feeds import bounded_broadcast, lookup_profile

# Rejection reasons, in the order they are listed on a rejected row.
REASONS = (
    "DUPLICATE",
    "UNKNOWN_TYPE",
    "BAD_AMOUNT",
    "BAD_STEP",
    "MISSING_BALANCE",
    "MISSING_ACCOUNT",
)

TYPE_ATTRIBUTES = (
    "type_key",
    "type_name",
    "fund_direction",
    "counterparty_class",
    "is_fraud_capable",
    "is_revenue_bearing",
)

RAW_COLUMNS = (
    "transaction_id",
    "step",
    "type_code",
    "amount",
    "orig_account_id",
    "orig_balance_before",
    "orig_balance_after",
    "dest_account_id",
    "dest_balance_before",
    "dest_balance_after",
    "location_id",
    "is_fraud",
    "is_flagged_fraud",
    "ingested_at",
)


def with_type(deliveries: DataFrame, transaction_types: DataFrame) -> DataFrame:
    """Clean ``type_code`` and attach the lookup's attributes (NULL when unknown)."""
    # one row per code (the lowest key if a code were listed twice), so the join
    # can never multiply deliveries; the de-duplication only runs when needed
    rows, codes = lookup_profile(transaction_types, "type_code")
    if rows != codes:
        per_code = Window.partitionBy("type_code").orderBy("type_key")
        transaction_types = transaction_types.withColumn("_rank", F.row_number().over(per_code)).where("_rank = 1")
    lookup = bounded_broadcast(transaction_types.select(F.col("type_code").alias("_lookup_code"), *TYPE_ATTRIBUTES))
    cleaned = deliveries.withColumn("type_code", clean_code("type_code"))
    return cleaned.join(lookup, cleaned["type_code"] == lookup["_lookup_code"], "left").drop("_lookup_code")


def first_delivery_flag(deliveries: DataFrame) -> DataFrame:
    """``is_first_delivery``: the earliest arrival of its id; exactly one of equal copies."""
    earliest = Window.partitionBy("transaction_id").orderBy("ingested_at")
    return deliveries.withColumn("is_first_delivery", F.row_number().over(earliest) == 1)


def reason_checks(max_step: int = LAST_STEP) -> list:
    """One (reason, failed-condition) pair per rule, in listing order."""
    return [
        ("DUPLICATE", ~F.col("is_first_delivery")),
        ("UNKNOWN_TYPE", F.col("type_key").isNull()),
        ("BAD_AMOUNT", F.col("amount").isNull() | (F.col("amount") < 0)),
        ("BAD_STEP", F.col("step").isNull() | ~F.col("step").between(1, max_step)),
        (
            "MISSING_BALANCE",
            F.col("orig_balance_before").isNull()
            | F.col("orig_balance_after").isNull()
            | F.col("dest_balance_before").isNull()
            | F.col("dest_balance_after").isNull(),
        ),
        ("MISSING_ACCOUNT", F.col("orig_account_id").isNull() | F.col("dest_account_id").isNull()),
    ]


def with_reasons(annotated: DataFrame, max_step: int = LAST_STEP) -> DataFrame:
    """Add ``reasons`` (comma-joined, NULL when none) and ``accepted``."""
    parts = [F.when(failed, F.lit(name)) for name, failed in reason_checks(max_step)]
    reasons = F.nullif(F.concat_ws(",", *parts), F.lit(""))
    return annotated.withColumns({"reasons": reasons, "accepted": reasons.isNull()})


def annotate_deliveries(raw: DataFrame, transaction_types: DataFrame, max_step: int = LAST_STEP) -> DataFrame:
    """Every delivered row with its cleaned type, type attributes, reasons and verdict."""
    # the type's attributes join after the shuffle of the window, which so moves narrow rows
    return with_reasons(with_type(first_delivery_flag(raw), transaction_types), max_step)


def gate_report(annotated: DataFrame) -> DataFrame:
    """One row per delivery: ``transaction_id, ingested_at, accepted, reasons``."""
    return annotated.select("transaction_id", "ingested_at", "accepted", "reasons")


def valid_ledger(annotated: DataFrame) -> DataFrame:
    """The accepted deliveries: one row per transaction id, with type attributes."""
    return annotated.where("accepted").drop("accepted", "reasons", "is_first_delivery")


def quarantine(annotated: DataFrame) -> DataFrame:
    """Rejected deliveries as delivered, with their reasons."""
    return annotated.where(~F.col("accepted")).select(*RAW_COLUMNS, "reasons")


def quarantine_summary(annotated: DataFrame) -> DataFrame:
    """Rejected deliveries per reason; a row with two reasons counts under both."""
    rejected = annotated.where(~F.col("accepted")).select(
        "transaction_id", "ingested_at", F.explode(F.split("reasons", ",")).alias("reason")
    )
    return rejected.groupBy("reason").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def dedupe_deliveries(raw: DataFrame) -> DataFrame:
    """One delivery per transaction id, the earliest to arrive, all columns as delivered."""
    earliest = Window.partitionBy("transaction_id").orderBy("ingested_at")
    return (
        raw.withColumn("_arrival", F.row_number().over(earliest))
        .where(F.col("_arrival") == 1)
        .drop("_arrival")
        .select(*RAW_COLUMNS)
    )
