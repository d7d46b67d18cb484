"""Where stolen money went, and where accounts were probably compromised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.numeric import pct_or_null
from ledgerstar.plans.behaviour import is_merchant_payment
from ledgerstar.session import stored, work_dir


def reached_accounts(transfers: DataFrame) -> DataFrame:
    """``account_id, first_reached_step, transfers_away`` of all accounts that money from
    a fraudulent transfer can have reached.

    ``transfers`` has ``sender``, ``receiver``, ``step`` and ``is_fraud``.  Money moves on
    in the hour in which it arrives or later.  Each pass follows one more transfer, from
    the accounts that the pass before reached for the first time or at an earlier hour
    than known; when there are none, everything is found.  Later passes touch few accounts,
    whose small tables Spark broadcasts by their size.
    """
    spark = transfers.sparkSession
    folder = work_dir(spark, "reached")
    found = transfers.where("is_fraud")
    away = 1
    while True:
        reached = found.groupBy(F.col("receiver").alias("account_id")).agg(F.min("step").alias("reached"))
        if away > 1:
            known = spark.read.schema("account_id string, reached int, away int").parquet(folder).alias("known")
            as_early = (F.col("known.account_id") == F.col("new.account_id")) & (F.col("known.reached") <= F.col("new.reached"))
            reached = reached.alias("new").join(known, as_early, "left_anti")
        reached.write.mode("overwrite").parquet(f"{folder}/away={away}")
        latest = spark.read.schema("account_id string, reached int").parquet(f"{folder}/away={away}")
        if latest.isEmpty():
            break
        onward = (F.col("sender") == F.col("account_id")) & (F.col("step") >= F.col("reached"))
        found = transfers.join(latest, onward).select("receiver", "step")
        away += 1
    everything = spark.read.schema("account_id string, reached int, away int").parquet(folder)
    return everything.groupBy("account_id").agg(F.min("reached").alias("first_reached_step"), F.min("away").alias("transfers_away"))


def stolen_funds(valid: DataFrame) -> DataFrame:
    """The accounts that stolen money can have reached over any number of transfers, and
    what each of them withdrew from then on.

    Transfers and withdrawals are summed by account and hour first, so that a busy account
    has few rows in the joins.
    """
    rows = valid.where(F.col("type_code").isin("TRANSFER", "CASH_OUT"))
    hours = stored(
        rows.groupBy(
            "type_code",
            F.col("orig_account_id").alias("sender"),
            F.when(F.col("type_code") == "TRANSFER", F.col("dest_account_id")).alias("receiver"),
            "step",
        ).agg(F.bool_or("is_fraud").alias("is_fraud"), F.count("*").alias("_n"), F.sum("amount").alias("_amount")),
        "money_moves",
    )
    reached = reached_accounts(hours.where("type_code = 'TRANSFER'"))
    withdrawn = hours.where("type_code = 'CASH_OUT'").select("sender", "step", "_n", "_amount")
    since = (F.col("sender") == F.col("account_id")) & (F.col("step") >= F.col("first_reached_step"))
    return reached.join(withdrawn, since, "left").groupBy("account_id", "first_reached_step", "transfers_away").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("cash_out_count"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(28,2)").alias("cash_out_amount"),
    )


def compromise_points(valid: DataFrame) -> DataFrame:
    """Per merchant, how many customers were defrauded after they had paid there, next to
    the number expected if all merchants were alike.

    A customer counts once for a merchant, unless it paid there only in or after the hour
    of its first fraud.  The payments of a merchant are summed by customer before they
    meet the victims, so the busiest merchant is spread over its customers.
    """
    rows = stored(
        valid.select("orig_account_id", "dest_account_id", "step", "is_fraud", is_merchant_payment().alias("is_payment")).where("is_fraud OR is_payment"),
        "payments_and_frauds",
    )
    payers = rows.where("is_payment").groupBy("dest_account_id", "orig_account_id").agg(F.min("step").alias("first_paid"))
    victims = rows.where("is_fraud").groupBy("orig_account_id").agg(F.min("step").alias("first_fraud"))
    exposed = payers.join(victims, "orig_account_id", "left").where("first_fraud IS NULL OR first_paid < first_fraud")
    merchants = stored(
        exposed.groupBy(F.col("dest_account_id").alias("merchant_id")).agg(
            F.count("*").alias("exposed_payers"), F.count("first_fraud").alias("later_victims")
        ),
        "exposed_merchants",
    )
    totals = merchants.agg(F.sum("later_victims").alias("_victims"), F.sum("exposed_payers").alias("_payers"))
    return merchants.join(F.broadcast(totals)).select(
        "merchant_id",
        "exposed_payers",
        "later_victims",
        pct_or_null("later_victims", "exposed_payers", 2).alias("victim_rate_pct"),
        (F.col("exposed_payers").cast("double") * F.col("_victims") / F.col("_payers")).alias("expected_victims"),
    )
