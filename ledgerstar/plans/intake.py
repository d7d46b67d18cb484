"""Reports on the raw delivery feed before any validation.

Both reports make one pass over the deliveries.  The duplicate report shuffles on
``transaction_id`` only (ids repeat a handful of times, so partitions are even);
the lateness report needs no shuffle beyond five bucket totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import LAST_STEP, step_start
from ledgerstar.functions.numeric import pct_or_null
from ledgerstar.operators.gate import RAW_COLUMNS

# Lateness buckets: (name, lower bound in hours, inclusive); the first has no lower bound.
LATENESS_BUCKETS = (
    ("early", None),
    ("within_1h", 0),
    ("1h_to_1d", 1),
    ("1d_to_7d", 24),
    ("over_7d", 24 * 7),
)

_MICROS_PER_HOUR = 3_600_000_000


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Transactions delivered more than once, and whether their deliveries differ.

    Deliveries conflict when any column other than ``ingested_at`` differs (NULL
    equal to NULL).  Comparing the smallest and largest row of the id as structs
    decides that without a distinct count.  One exchange on ``transaction_id``
    serves both aggregation levels (per arrival, then per id).
    """
    content = F.struct(*[F.col(c) for c in RAW_COLUMNS if c != "ingested_at"])
    per_arrival = (
        raw.repartition("transaction_id")
        .groupBy("transaction_id", "ingested_at")
        .agg(F.count("*").alias("_copies"), F.min(content).alias("_low"), F.max(content).alias("_high"))
    )
    grouped = per_arrival.groupBy("transaction_id").agg(
        F.sum("_copies").alias("deliveries"),
        F.count("*").alias("distinct_arrivals"),
        F.min("_low").alias("_lowest"),
        F.max("_high").alias("_highest"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return grouped.where(F.col("deliveries") > 1).select(
        "transaction_id",
        F.col("deliveries").cast("long").alias("deliveries"),
        F.col("distinct_arrivals").cast("long").alias("distinct_arrivals"),
        "first_ingested_at",
        "last_ingested_at",
        (~F.col("_lowest").eqNullSafe(F.col("_highest"))).alias("conflicting"),
    )


def late_arrival_report(raw: DataFrame, max_step: int = LAST_STEP) -> DataFrame:
    """How late deliveries arrive after the start of their transaction's hour."""
    lateness = F.timestamp_diff("MICROSECOND", step_start("step"), F.col("ingested_at"))
    bucket = None
    for name, low in reversed(LATENESS_BUCKETS):
        condition = F.lit(True) if low is None else lateness >= F.lit(low * _MICROS_PER_HOUR)
        bucket = F.when(condition, F.lit(name)) if bucket is None else bucket.when(condition, F.lit(name))
    rows = raw.where(F.col("step").between(1, max_step)).select(bucket.alias("bucket"), lateness.alias("_late"))
    per_bucket = rows.groupBy("bucket").agg(F.count("*").alias("deliveries"), F.max("_late").alias("_max_late"))
    everything = Window.partitionBy()
    return per_bucket.withColumn("_all", F.sum("deliveries").over(everything)).select(
        "bucket",
        "deliveries",
        pct_or_null("deliveries", "_all", 2).alias("share_pct"),
        (F.col("_max_late").cast("double") / F.lit(float(_MICROS_PER_HOUR))).alias("max_lateness_hours"),
    )
