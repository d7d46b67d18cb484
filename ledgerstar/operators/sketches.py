"""Approximate aggregates for very large groups, and account heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Greenwald-Khanna summaries (``percentile_approx``).  Both are built-in aggregates
with mergeable partial states, so each task sends one small sketch per group
instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.numeric import pct_or_null
from ledgerstar.session import checkpoint_dir
from ledgerstar.operators.relational import top_k_with_ties

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error within 1 / QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts(scored: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return scored.groupBy("activity_date_key", F.col("type_key").alias("transaction_type_key")).agg(
        F.approx_count_distinct("orig_account_id", rsd).cast("double").alias("approx_orig_accounts"),
        F.approx_count_distinct("dest_account_id", rsd).cast("double").alias("approx_dest_accounts"),
    )


def approx_median_amount(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return scored.groupBy("activity_date_key", F.col("type_key").alias("transaction_type_key")).agg(
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("approx_median_amount")
    )


def approx_amount_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_type = valid.groupBy("type_code").agg(F.count("*").alias("rows"), quantiles.alias("_q"))
    return per_type.select(
        "type_code",
        "rows",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def account_appearances(valid: DataFrame) -> DataFrame:
    """Per account: rows as originator and as destination (partial-aggregated map-side)."""
    roles = valid.select(
        F.inline(
            F.array(
                F.struct(F.col("orig_account_id").alias("account_id"), F.lit(1).alias("o"), F.lit(0).alias("d")),
                F.struct(F.col("dest_account_id").alias("account_id"), F.lit(0).alias("o"), F.lit(1).alias("d")),
            )
        )
    )
    return roles.groupBy("account_id").agg(
        F.sum("o").cast("long").alias("as_originator"), F.sum("d").cast("long").alias("as_destination")
    ).withColumn("appearances", F.col("as_originator") + F.col("as_destination"))


def _checkpointed_appearances(valid: DataFrame) -> DataFrame:
    """Per-account appearances, stored once: the ledger's row count is the sum of
    originator appearances, so the total comes from this table, not a second pass."""
    checkpoint_dir(valid.sparkSession)
    return account_appearances(valid).checkpoint(eager=True)


def heavy_hitter_accounts(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts in at least ``share`` of valid transactions.

    Counting per account is exact and cheap here: the partial aggregation combines
    each task's rows per account before the shuffle, so a hot account costs one row
    per task.  The threshold is applied to the distributed counts; only reported
    accounts leave the executors.
    """
    counts = _checkpointed_appearances(valid)
    total = counts.select(F.sum("as_originator")).scalar()
    return counts.where(F.col("appearances") >= total * F.lit(share)).select(
        "account_id", F.col("appearances").cast("double").alias("est_appearances")
    )


def hot_account_skew_report(valid: DataFrame, k: int = 20) -> DataFrame:
    counts = _checkpointed_appearances(valid)
    total = counts.select(F.sum("as_originator")).scalar()
    ranked = top_k_with_ties(counts, F.desc("appearances"), k, "appearance_rank").withColumn("_all", total)
    return ranked.select(
        "account_id",
        "appearances",
        "as_originator",
        "as_destination",
        pct_or_null("appearances", "_all", 4).alias("share_pct"),
        "appearance_rank",
    )
