"""How accounts behave over time: recent activity, withdrawals after transfers, rings of
fraud, and merchants' returning customers.

Every job first sums an account's transactions by hour (or week).  An account then has at
most as many rows as the calendar has hours, however busy it is, and what was found for an
hour is joined back to the transactions by account and hour, so that the chain merchant's
rows are spread over all its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import calendar_date_of_step
from ledgerstar.functions.numeric import pct_or_null
from ledgerstar.operators.components import components
from ledgerstar.session import stored

#: Hours that count as recent activity, and within which a withdrawal follows a transfer.
RECENT_HOURS = 24
_SUM = "decimal(28,2)"


def account_velocity(valid: DataFrame, recent_hours: int = RECENT_HOURS) -> DataFrame:
    """Per transaction, what both accounts did before its hour.

    ``sent_count_24h`` and ``sent_amount_24h``: the originator's transactions of the
    ``recent_hours`` before; ``hours_since_last_sent``: since its latest earlier one (NULL
    without one); ``is_new_receiver``: it never paid this destination in an earlier hour;
    ``received_count_24h``: what the destination received in the hours before.
    Transactions of the same hour don't count, since their order is unknown.
    """
    columns = ["transaction_id", "step", "orig_account_id", "dest_account_id", "amount"]
    return velocity_of_stored(stored(valid.select(*columns), "ledger_rows"), recent_hours)


def velocity_of_stored(rows: DataFrame, recent_hours: int = RECENT_HOURS) -> DataFrame:
    """``account_velocity`` of a ledger that is stored already, since it is read several times."""

    def by_hour(account: str, *sums) -> tuple[DataFrame, object, object]:
        hours = rows.groupBy(account, "step").agg(F.count("*").alias("_n"), *sums)
        own = Window.partitionBy(account).orderBy("step")
        return hours, own, own.rangeBetween(-recent_hours, -1)

    sent, own, recent = by_hour("orig_account_id", F.sum("amount").alias("_amount"))
    sent = sent.select(
        "orig_account_id",
        "step",
        F.coalesce(F.sum("_n").over(recent), F.lit(0)).alias("sent_count_24h"),
        F.coalesce(F.sum("_amount").over(recent), F.lit(0)).cast(_SUM).alias("sent_amount_24h"),
        (F.col("step") - F.lag("step").over(own)).alias("hours_since_last_sent"),
    )
    received, _, recent = by_hour("dest_account_id")
    received = received.select("dest_account_id", "step", F.coalesce(F.sum("_n").over(recent), F.lit(0)).alias("received_count_24h"))
    first = rows.groupBy("orig_account_id", "dest_account_id").agg(F.min("step").alias("step"), F.lit(True).alias("_first"))
    # what adds least comes first, so that the rows stay narrow for the later joins
    return (
        rows.drop("amount")
        .join(first, ["orig_account_id", "dest_account_id", "step"], "left")
        .join(received, ["dest_account_id", "step"])
        .join(sent, ["orig_account_id", "step"])
        .select(
            "transaction_id",
            "sent_count_24h",
            "sent_amount_24h",
            "hours_since_last_sent",
            F.coalesce("_first", F.lit(False)).alias("is_new_receiver"),
            "received_count_24h",
        )
    )


def transfer_cash_outs(valid: DataFrame, window: int = RECENT_HOURS) -> DataFrame:
    """Transfers whose receiver withdraws money in the same hour or up to ``window`` hours
    later, with the number, sum and delay of these withdrawals.

    Both sides are joined by account and stretch of ``window + 1`` hours; a transfer looks
    into at most two stretches.
    """
    rows = stored(
        valid.where(F.col("type_code").isin("TRANSFER", "CASH_OUT")).select(
            "transaction_id", "type_code", "step", "amount", "orig_account_id", "dest_account_id"
        ),
        "transfers_and_cash_outs",
    )
    stretch = F.call_function("div", F.col("step"), F.lit(window + 1))
    withdrawn = (
        rows.where("type_code = 'CASH_OUT'")
        .groupBy(F.col("orig_account_id").alias("receiver_account_id"), stretch.alias("stretch"), F.col("step").alias("out_step"))
        .agg(F.count("*").alias("_n"), F.sum("amount").alias("_amount"))
    )
    last = F.call_function("div", F.col("step") + window, F.lit(window + 1))
    transfers = rows.where("type_code = 'TRANSFER'").select(
        "transaction_id",
        F.col("dest_account_id").alias("receiver_account_id"),
        F.col("amount").alias("transfer_amount"),
        "step",
        F.explode(F.array_distinct(F.array(stretch, last))).alias("stretch"),
    )
    followed = transfers.join(withdrawn, ["receiver_account_id", "stretch"]).where(
        F.col("out_step").between(F.col("step"), F.col("step") + window)
    )
    return followed.groupBy("transaction_id", "receiver_account_id", "transfer_amount").agg(
        F.sum("_n").alias("cash_out_count"),
        F.sum("_amount").cast(_SUM).alias("cash_out_amount"),
        F.min(F.col("out_step") - F.col("step")).alias("hours_to_first_cash_out"),
    )


def fraud_rings(valid: DataFrame) -> DataFrame:
    """The accounts that fraudulent transactions connect, directly or through others, with
    the size of their ring and the number and sum of the frauds within it."""
    frauds = stored(valid.where("is_fraud").select(F.col("orig_account_id").alias("a"), F.col("dest_account_id").alias("b"), "amount"), "frauds")
    ends = frauds.select("a").unionAll(frauds.select("b")).distinct()
    rings = components(frauds.select("a", "b"))
    accounts = ends.join(rings, ends["a"] == rings["node"], "left").select(
        F.col("a").alias("account_id"), F.coalesce("component", "a").alias("ring_id")
    )
    accounts = stored(accounts, "ring_accounts")
    sent = frauds.groupBy(F.col("a").alias("account_id")).agg(F.count("*").alias("_n"), F.sum("amount").alias("_amount"))
    totals = accounts.join(sent, "account_id", "left").groupBy("ring_id").agg(
        F.count("*").alias("ring_accounts"),
        F.sum("_n").alias("ring_transactions"),
        F.sum("_amount").cast(_SUM).alias("ring_amount"),
    )
    return accounts.join(totals, "ring_id").select("account_id", "ring_id", "ring_accounts", "ring_transactions", "ring_amount")


def is_merchant_payment() -> Column:
    """Whether a row is a revenue-bearing payment to a merchant, as the merchant revenue
    rollup counts them."""
    return F.col("is_revenue_bearing") & F.col("dest_account_id").startswith("M")


def merchant_payments(valid: DataFrame) -> DataFrame:
    return valid.where(is_merchant_payment())


def payer_retention(valid: DataFrame) -> DataFrame:
    """Per week of customers' first payment and week since: how many pay again, and how much.

    Weeks begin on Monday.  A cohort has a row for every week up to the last one with any
    payment, also where nobody returns.
    """
    week = F.to_date(F.date_trunc("week", calendar_date_of_step("step")))
    paid = merchant_payments(valid).groupBy("orig_account_id", week.alias("week")).agg(F.sum("amount").alias("_amount"))
    # a customer has one row for each week it pays in
    first = F.min("week").over(Window.partitionBy("orig_account_id"))
    later = F.call_function("div", F.date_diff("week", "cohort_week"), F.lit(7)).cast("int")
    active = (
        paid.withColumn("cohort_week", first)
        .groupBy("cohort_week", later.alias("weeks_later"), "week")
        .agg(F.count("*").alias("active_payers"), F.sum("_amount").alias("revenue"))
    )
    # from here on a row for each pair of weeks
    active = stored(active, "cohorts")
    last = active.agg(F.max("week").alias("last_week"))
    cohorts = active.where("weeks_later = 0").select("cohort_week", F.col("active_payers").alias("cohort_payers"))
    weeks = F.call_function("div", F.date_diff("last_week", "cohort_week"), F.lit(7)).cast("int")
    grid = cohorts.join(F.broadcast(last)).select("*", F.explode(F.sequence(F.lit(0), weeks)).alias("weeks_later"))
    found = grid.join(F.broadcast(active.drop("week")), ["cohort_week", "weeks_later"], "left").select(
        "cohort_week",
        "weeks_later",
        "cohort_payers",
        F.coalesce("active_payers", F.lit(0)).alias("active_payers"),
        F.coalesce("revenue", F.lit(0)).cast(_SUM).alias("revenue"),
    )
    return found.withColumn("retention_pct", pct_or_null("active_payers", "cohort_payers", 2))
