"""Ledger measures, risk signals, the transaction fact and the two daily rollups.

The fact is a narrow projection of the valid ledger: measures are column arithmetic,
account keys are hashes of the account id (the same function the account dimension
uses), and the only join is a broadcast of the bounded places lookup.  So building
the fact adds no shuffle to the gate's one.

Distinct counts come from an aggregation by (group, counted key), an even shuffle whose
map-side partial step collapses the hottest merchant, followed by an aggregation per
group.  The exact median needs no shuffle of the amounts.
Joins to the account dimension happen after aggregation, on one row per account,
so skewed accounts never meet a join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import date_key_of_step, day_key_of_date_key
from ledgerstar.functions.keys import account_version_key
from ledgerstar.functions.numeric import div_half_up, pct_half_up
from ledgerstar.operators.dimensions import conform_to, load_time_literal
from ledgerstar.schemas import FACT_DAILY_ACTIVITY, FACT_MERCHANT_REVENUE, FACT_TRANSACTION
from ledgerstar.sources.feeds import bounded_broadcast

# Amount at or above which a transaction fires the high-value signal.
DEFAULT_HIGH_VALUE_THRESHOLD = Decimal("200000.00")

# Hours of the day, from midnight, that count as off hours.
OFF_HOURS = 6

MEASURE_COLUMNS = (
    "orig_balance_delta",
    "dest_balance_delta",
    "orig_ledger_variance",
    "dest_ledger_variance",
    "balance_drain_ratio",
    "is_account_emptied",
)

SIGNAL_COLUMNS = (
    "has_receiver_ledger_gap",
    "has_account_emptied",
    "is_off_hours",
    "is_high_value",
)

#: Columns of the fact from which the daily activity is made.
DAILY_COLUMNS = (
    "date_key",
    "transaction_type_key",
    "transaction_amount",
    "orig_account_key",
    "dest_account_key",
    "is_fraud",
    "is_flagged_fraud",
)

_MONEY = "decimal(18,2)"
# Largest drain ratio a decimal(15,6) holds.
_RATIO_LIMIT = 10**9


def measure_columns(amount=None, fund_direction=None) -> dict:
    """Column expressions for balance deltas, ledger variances, drain ratio and the
    emptied flag, written over the delivered columns only (one projection).

    ``s`` is +1 when funds flow in to the originator (fund direction IN), else -1;
    originator variance = delta - s * amount, destination variance = delta + s * amount.
    """
    amount = F.col("amount") if amount is None else amount
    inflow = (F.col("fund_direction") if fund_direction is None else fund_direction) == "IN"
    before = F.col("orig_balance_before")
    orig_delta = (F.col("orig_balance_after") - before).cast(_MONEY)
    dest_delta = (F.col("dest_balance_after") - F.col("dest_balance_before")).cast(_MONEY)
    fits = F.abs(amount) < F.abs(before) * F.lit(_RATIO_LIMIT)
    ratio = div_half_up("amount * 100", "orig_balance_before * 100", 6)
    return {
        "orig_balance_delta": orig_delta,
        "dest_balance_delta": dest_delta,
        "orig_ledger_variance": F.when(inflow, orig_delta - amount).otherwise(orig_delta + amount).cast(_MONEY),
        "dest_ledger_variance": F.when(inflow, dest_delta + amount).otherwise(dest_delta - amount).cast(_MONEY),
        "balance_drain_ratio": F.when((before != 0) & fits, ratio.try_cast("decimal(15,6)")),
        "is_account_emptied": (before > 0) & (F.col("orig_balance_after") == 0),
    }


def ledger_measures(valid: DataFrame) -> DataFrame:
    """The valid ledger with balance deltas, ledger variances, drain ratio and emptied flag."""
    return valid.withColumns(measure_columns())


def signal_columns(high_value_threshold=DEFAULT_HIGH_VALUE_THRESHOLD) -> dict:
    """The four signal flags and the risk-signal key, over measured rows."""
    threshold = F.lit(Decimal(high_value_threshold)).cast(_MONEY)
    flags = {
        "has_receiver_ledger_gap": (F.col("counterparty_class") == "CUSTOMER") & (F.col("dest_ledger_variance") != 0),
        "has_account_emptied": F.col("is_account_emptied"),
        "is_off_hours": F.pmod(F.col("step") - 1, F.lit(24)) < OFF_HOURS,
        "is_high_value": F.col("amount") >= threshold,
    }
    key = sum(
        (flags[c].cast("int") * F.lit(1 << bit) for bit, c in enumerate(SIGNAL_COLUMNS)),
        F.lit(0),
    )
    return {**flags, "risk_signal_key": key.cast("int")}


def assign_risk_signals(measured: DataFrame, high_value_threshold=DEFAULT_HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The four signals per transaction and the risk-signal key they pack into."""
    return measured.withColumns(signal_columns(high_value_threshold))


def scored_ledger(valid: DataFrame, places: DataFrame, high_value_threshold=DEFAULT_HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The valid ledger with measures, signals and every dimension key resolved.

    Keeps the natural ids and type attributes next to the keys so that rollups and
    reports need no join back to the dimensions.  Three projections in all.
    """
    known = bounded_broadcast(places.select(F.col("location_id").alias("_place")))
    located = valid.join(known, valid["location_id"] == known["_place"], "left")
    date_key = date_key_of_step("step")
    measured = located.withColumns(
        {
            **measure_columns(),
            "location_key": F.coalesce(F.col("_place"), F.lit(-1)),
            "date_key": date_key,
            "activity_date_key": day_key_of_date_key(date_key),
            "orig_account_key": account_version_key("orig_account_id"),
            "dest_account_key": account_version_key("dest_account_id"),
        }
    ).drop("_place")
    return measured.withColumns(signal_columns(high_value_threshold))


def build_fact_transaction(scored: DataFrame, load_ts: str) -> DataFrame:
    """The declared transaction fact: one row per valid transaction."""
    rows = scored.select(
        F.col("transaction_id").alias("transaction_key"),
        "date_key",
        F.col("type_key").alias("transaction_type_key"),
        "orig_account_key",
        "dest_account_key",
        "risk_signal_key",
        "location_key",
        F.col("amount").alias("transaction_amount"),
        "orig_balance_before",
        "orig_balance_after",
        "dest_balance_before",
        "dest_balance_after",
        *MEASURE_COLUMNS[:5],
        "is_fraud",
        "is_flagged_fraud",
        "is_account_emptied",
        load_time_literal(load_ts).alias("dw_load_ts"),
    )
    return conform_to(rows, FACT_TRANSACTION)


def daily_totals(fact: DataFrame) -> DataFrame:
    """The counts and sums of ``build_daily_activity`` alone, one row per day and type."""
    fraud, types = F.col("is_fraud"), FACT_DAILY_ACTIVITY.schema
    totals = {
        "transaction_count": F.count("*"),
        "total_amount": F.sum("transaction_amount"),
        "fraud_count": F.count_if(fraud),
        "fraud_amount": F.coalesce(F.sum(F.when(fraud, F.col("transaction_amount"))), F.lit(0)),
        "flagged_count": F.count_if("is_flagged_fraud"),
    }
    return fact.groupBy(day_key_of_date_key("date_key").alias("activity_date_key"), "transaction_type_key").agg(
        *[total.cast(types[name].dataType).alias(name) for name, total in totals.items()]
    )


def build_daily_activity(fact: DataFrame, load_ts: str) -> DataFrame:
    """Roll the transaction fact up to one row per calendar day and type.

    ``fact`` is read several times, a few columns each, so it should be a stored table.
    Only the distinct accounts of a day and type are shuffled; sums, and the counts that
    lead to the exact median, are small after each task's own aggregation.
    """
    group = ["activity_date_key", "transaction_type_key"]
    rows = fact.withColumn("activity_date_key", day_key_of_date_key("date_key"))
    fraud = F.col("is_fraud")
    totals = rows.groupBy(*group).agg(
        F.count("*").alias("transaction_count"),
        F.sum("transaction_amount").alias("total_amount"),
        F.max("transaction_amount").alias("max_amount"),
        F.count_if(fraud).alias("fraud_count"),
        F.coalesce(F.sum(F.when(fraud, F.col("transaction_amount"))), F.lit(0)).alias("fraud_amount"),
        F.count_if("is_flagged_fraud").alias("flagged_count"),
    )
    roles = [F.struct(F.lit(role).alias("role"), F.col(f"{role}_account_key").alias("account")) for role in ("orig", "dest")]
    accounts = (
        rows.select(*group, F.inline(F.array(*roles)))
        .where("account IS NOT NULL")
        .groupBy(*group, "role", "account")
        .agg(F.lit(1))
        .groupBy(*group)
        .agg(*[F.count_if(F.col("role") == role).alias(f"distinct_{role}_accounts") for role in ("orig", "dest")])
    )
    # all sides are one row per day and type
    rolled = totals.join(accounts, group, "left").join(_middle_amounts(rows, group), group, "left")
    measures = rolled.select(
        *group,
        "transaction_count",
        "total_amount",
        div_half_up("total_amount", "transaction_count", 2, numerator_scale=2).alias("avg_amount"),
        div_half_up("_low + _high", "2", 2, numerator_scale=2).alias("median_amount"),
        "max_amount",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("distinct_orig_accounts", "distinct_dest_accounts")],
        "fraud_count",
        "fraud_amount",
        "flagged_count",
        pct_half_up("fraud_count", "transaction_count", 6).alias("fraud_rate_pct"),
        load_time_literal(load_ts).alias("dw_load_ts"),
    )
    return conform_to(measures, FACT_DAILY_ACTIVITY)


def _middle_amounts(rows: DataFrame, group: list[str]) -> DataFrame:
    """The two middle amounts of each group (``_low``, ``_high``; equal if its size is odd).

    Amounts are first counted in steps of a thousandth of their size, of which a group has
    some ten thousand at most.  Then only the amounts in the steps that hold a middle
    place are put in order.
    """
    amount = F.col("transaction_amount")
    step = F.floor(F.signum(amount) * F.log1p(F.abs(amount).cast("double")) * 1000)
    rows = rows.select(*group, "transaction_amount", step.alias("_step"))

    def places(counted: DataFrame, within: list[str], order: str, before) -> DataFrame:
        """Rows of ``counted`` that hold a middle place, with the places before them."""
        until = F.sum("_n").over(Window.partitionBy(*within).orderBy(order)) + before
        low, high = F.call_function("div", F.col("_total") + 1, F.lit(2)), F.call_function("div", F.col("_total"), F.lit(2)) + 1
        placed = counted.withColumn("_before", until - F.col("_n"))
        held = {name: (F.col("_before") < place) & (F.col("_before") + F.col("_n") >= place) for name, place in (("_is_low", low), ("_is_high", high))}
        return placed.withColumns(held).where("_is_low OR _is_high")

    steps = rows.groupBy(*group, "_step").agg(F.count("*").alias("_n")).withColumn("_total", F.sum("_n").over(Window.partitionBy(*group)))
    middle = places(steps, group, "_step", F.lit(0)).select(*group, "_step", "_total", F.col("_before").alias("_earlier"))
    # two steps for each day and type at most
    near = rows.join(F.broadcast(middle), [*group, "_step"]).groupBy(*group, "_step", "_total", "_earlier", "transaction_amount")
    found = places(near.agg(F.count("*").alias("_n")), [*group, "_step"], "transaction_amount", F.col("_earlier"))
    return found.groupBy(*group).agg(*[F.min(F.when(F.col(f"_is{end}"), amount)).alias(end) for end in ("_low", "_high")])


def merchant_payment_rollup(payments: DataFrame, merchant_col: str) -> DataFrame:
    """Day x merchant measures over payment rows (``activity_date_key``, ``amount``, ``payer``).

    Two aggregation levels in one chain: per (day, merchant, payer), then per
    (day, merchant), where counting the first level's rows gives distinct payers.
    The second level's partial aggregation collapses the hot chain merchant map-side.
    """
    group = ["activity_date_key", merchant_col]
    per_payer = payments.groupBy(*group, "payer").agg(
        F.count("*").alias("_n"), F.sum("amount").alias("_sum"), F.max("amount").alias("_max")
    )
    rolled = per_payer.groupBy(*group).agg(
        F.sum("_n").alias("payment_count"),
        F.sum("_sum").alias("gross_revenue"),
        F.max("_max").alias("max_ticket_value"),
        F.count_if(F.col("payer").isNotNull()).alias("distinct_payers"),
    )
    return rolled.select(
        *group,
        "payment_count",
        "gross_revenue",
        div_half_up("gross_revenue", "payment_count", 2, numerator_scale=2).alias("avg_ticket_value"),
        "max_ticket_value",
        "distinct_payers",
    )


def build_merchant_revenue(
    fact: DataFrame, dim_transaction_type: DataFrame, dim_account: DataFrame, load_ts: str
) -> DataFrame:
    """Revenue-bearing payments to merchant accounts, per calendar day and merchant.

    The type filter is a broadcast semi-join (the type dimension is bounded by the
    lookup).  The merchant filter runs after aggregation, on one row per day and
    destination, so the hot chain merchant is one row per day when it meets the join.
    """
    revenue_types = bounded_broadcast(
        dim_transaction_type.where("is_revenue_bearing").select("transaction_type_key")
    )
    payments = fact.join(revenue_types, "transaction_type_key", "left_semi").select(
        day_key_of_date_key("date_key").alias("activity_date_key"),
        F.col("dest_account_key").alias("merchant_account_key"),
        F.col("transaction_amount").alias("amount"),
        F.col("orig_account_key").alias("payer"),
    )
    rolled = merchant_payment_rollup(payments, "merchant_account_key")
    merchants = dim_account.where(F.col("account_class") == "MERCHANT").select(
        F.col("account_key").alias("merchant_account_key")
    )
    rows = rolled.join(merchants, "merchant_account_key", "left_semi").withColumn(
        "dw_load_ts", load_time_literal(load_ts)
    )
    return conform_to(rows, FACT_MERCHANT_REVENUE)


def merchant_revenue_from_scored(scored: DataFrame, load_ts: str) -> DataFrame:
    """``build_merchant_revenue`` over the scored ledger: revenue-bearing payments whose
    destination id starts with M (the account dimension's MERCHANT rule)."""
    payments = scored.where(F.col("is_revenue_bearing") & F.col("dest_account_id").startswith("M")).select(
        "activity_date_key",
        F.col("dest_account_key").alias("merchant_account_key"),
        "amount",
        F.col("orig_account_key").alias("payer"),
    )
    rows = merchant_payment_rollup(payments, "merchant_account_key").withColumn("dw_load_ts", load_time_literal(load_ts))
    return conform_to(rows, FACT_MERCHANT_REVENUE)


def ledger_gap_report(fact: DataFrame) -> DataFrame:
    """Per day and type: rows with unbalanced ledgers and the size of the gaps."""
    return (
        fact.groupBy(day_key_of_date_key("date_key").alias("activity_date_key"), "transaction_type_key")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(F.col("orig_ledger_variance") != 0).alias("orig_gap_rows"),
            F.count_if(F.col("dest_ledger_variance") != 0).alias("dest_gap_rows"),
            F.sum(F.abs("dest_ledger_variance")).cast("decimal(28,2)").alias("abs_dest_variance"),
            F.count_if("is_account_emptied").alias("emptied_rows"),
        )
    )
