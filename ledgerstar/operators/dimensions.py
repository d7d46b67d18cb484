"""Builders of the five star dimensions from the valid ledger.

Sizes: the calendar has at most one row per valid step, the type dimension at most
one row per lookup row, the risk dimension exactly 16 rows and the location
dimension one row per place plus one.  Only the account dimension grows with the
data; it is never broadcast and is built with one aggregation whose partial
(map-side) step collapses hot accounts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.calendar import (
    LAST_STEP,
    calendar_date_of_step,
    date_key_of_timestamp,
    step_start,
)
from ledgerstar.functions.keys import account_version_key
from ledgerstar.schemas import (
    DIM_ACCOUNT,
    DIM_DATE,
    DIM_LOCATION,
    DIM_RISK_SIGNAL,
    DIM_TRANSACTION_TYPE,
    TableSpec,
)

# Risk signals in key-bit order: (reason code, dimension flag column, score weight).
RISK_SIGNALS = (
    ("LEDGER_GAP", "has_receiver_ledger_gap", 40),
    ("EMPTIED", "has_account_emptied", 30),
    ("OFF_HOURS", "is_off_hours", 10),
    ("HIGH_VALUE", "is_high_value", 20),
)

# Risk tiers by score: a tier applies from its lower bound up to the next one.
RISK_TIERS = (("NONE", 0), ("LOW", 1), ("MEDIUM", 30), ("HIGH", 60))

# Activity bands by total transaction count, each from its lower bound upward.
ACTIVITY_BAND_LIMITS = (("SINGLE", 1), ("LOW", 2), ("MEDIUM", 10), ("HIGH", 40))

# Working hours on weekdays (inclusive) and the four six-hour parts of a day.
BUSINESS_HOURS = (9, 16)
DAY_PARTS = ("NIGHT", "MORNING", "AFTERNOON", "EVENING")


def conform_to(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a table's declared columns in declared order, cast to declared types."""
    return df.selectExpr(*[f"CAST(`{c.name}` AS {c.dtype.simpleString()}) AS `{c.name}`" for c in spec.columns])


def load_time_literal(load_ts: str) -> Column:
    return F.lit(load_ts).cast("timestamp_ntz")


def band_of_count(count: Column, limits=ACTIVITY_BAND_LIMITS) -> Column:
    expr = None
    for name, low in reversed(limits):
        expr = F.when(count >= low, F.lit(name)) if expr is None else expr.when(count >= low, F.lit(name))
    return expr


def class_of_account(account_id: Column) -> Column:
    return F.when(account_id.startswith("M"), F.lit("MERCHANT")).otherwise(F.lit("CUSTOMER"))


# ---------------------------------------------------------------------------


def build_dim_date(valid: DataFrame, load_ts: str) -> DataFrame:
    """One row per step from 1 to the largest valid step, with calendar attributes."""
    steps = valid.agg(F.max("step").alias("last_step")).select(
        F.explode(F.sequence(F.lit(1), F.col("last_step"))).alias("step_number")
    )
    return calendar_rows(steps, load_ts)


def full_calendar(spark: SparkSession, load_ts: str, last_step: int = LAST_STEP) -> DataFrame:
    """Every step of the calendar; joins from the fact match exactly as with ``build_dim_date``."""
    steps = spark.range(1, last_step + 1).select(F.col("id").cast("int").alias("step_number"))
    return calendar_rows(steps, load_ts)


def calendar_rows(steps: DataFrame, load_ts: str) -> DataFrame:
    ts = step_start("step_number")
    hour = F.hour(ts)
    iso_day = F.weekday(ts) + F.lit(1)
    weekend = iso_day >= 6
    rows = steps.select(
        date_key_of_timestamp(ts).alias("date_key"),
        "step_number",
        ts.alias("calendar_datetime"),
        F.to_date(ts).alias("calendar_date"),
        hour.alias("hour_of_day"),
        F.dayofmonth(ts).alias("day_of_month"),
        (F.call_function("div", F.col("step_number") - 1, F.lit(24)) + 1).cast("int").alias("simulation_day"),
        iso_day.alias("day_of_week"),
        F.date_format(ts, "EEEE").alias("day_name"),
        F.weekofyear(ts).alias("week_of_year"),
        F.month(ts).alias("month_number"),
        F.date_format(ts, "MMMM").alias("month_name"),
        F.quarter(ts).alias("quarter_number"),
        F.year(ts).alias("year_number"),
        weekend.alias("is_weekend"),
        (~weekend & hour.between(*BUSINESS_HOURS)).alias("is_business_hour"),
        F.element_at(F.array(*[F.lit(p) for p in DAY_PARTS]), (F.call_function("div", hour, F.lit(6)) + 1).cast("int")).alias(
            "day_part"
        ),
        F.lit(True).alias("is_simulated_calendar"),
        load_time_literal(load_ts).alias("dw_load_ts"),
    )
    return conform_to(rows, DIM_DATE)


def build_dim_transaction_type(valid: DataFrame, transaction_types: DataFrame, load_ts: str) -> DataFrame:
    """Lookup rows whose code occurs in the valid ledger."""
    used = valid.select("type_key").distinct()
    return type_rows(transaction_types.join(used, "type_key", "left_semi"), load_ts)


def type_rows(transaction_types: DataFrame, load_ts: str) -> DataFrame:
    """Lookup rows in the type dimension's shape; joins from the fact match exactly."""
    rows = transaction_types.select(
        F.col("type_key").alias("transaction_type_key"),
        "type_code",
        "type_name",
        "fund_direction",
        "counterparty_class",
        "is_fraud_capable",
        "is_revenue_bearing",
        load_time_literal(load_ts).alias("dw_load_ts"),
    )
    return conform_to(rows, DIM_TRANSACTION_TYPE)


def account_roles(valid: DataFrame) -> DataFrame:
    """One row per transaction and role (a self-transfer counts in both)."""
    return valid.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("orig_account_id").alias("account_id"),
                    F.lit(1).alias("sent"),
                    F.lit(0).alias("received"),
                    F.col("amount"),
                    F.col("step"),
                ),
                F.struct(
                    F.col("dest_account_id").alias("account_id"),
                    F.lit(0).alias("sent"),
                    F.lit(1).alias("received"),
                    F.col("amount"),
                    F.col("step"),
                ),
            )
        )
    )


def account_profiles(valid: DataFrame) -> DataFrame:
    """Per account id, activity over both roles: counts, amount, first and last step."""
    return account_roles(valid).groupBy("account_id").agg(
        F.min("step").alias("first_seen_step"),
        F.max("step").alias("last_seen_step"),
        F.sum("sent").alias("sent_txn_count"),
        F.sum("received").alias("received_txn_count"),
        F.sum("amount").alias("total_txn_amount"),
    )


def profile_to_account_rows(profiles: DataFrame, load_ts: str, band_limits=ACTIVITY_BAND_LIMITS) -> DataFrame:
    """Class, band, validity and key for account profiles (first versions)."""
    total = F.col("sent_txn_count") + F.col("received_txn_count")
    rows = profiles.select(
        account_version_key("account_id").alias("account_key"),
        "account_id",
        class_of_account(F.col("account_id")).alias("account_class"),
        "first_seen_step",
        "last_seen_step",
        total.alias("total_txn_count"),
        "total_txn_amount",
        "sent_txn_count",
        "received_txn_count",
        band_of_count(total, band_limits).alias("activity_band"),
        calendar_date_of_step("first_seen_step").alias("effective_from_date"),
        F.lit("9999-12-31").cast("date").alias("effective_to_date"),
        F.lit(True).alias("is_current_row"),
        load_time_literal(load_ts).alias("dw_load_ts"),
    )
    return conform_to(rows, DIM_ACCOUNT)


def build_dim_account(valid: DataFrame, load_ts: str, band_limits=ACTIVITY_BAND_LIMITS) -> DataFrame:
    """One current row per account id seen in the valid ledger in either role."""
    return profile_to_account_rows(account_profiles(valid), load_ts, band_limits)


def build_dim_risk_signal(
    spark: SparkSession, load_ts: str, signals=RISK_SIGNALS, tiers=RISK_TIERS
) -> DataFrame:
    """Every combination of the four signals, with count, reasons, score and tier."""
    key = F.col("id").cast("int")
    flags = [(F.call_function("bit_get", key, F.lit(bit)) == 1) for bit in range(len(signals))]
    score = sum((F.when(flag, F.lit(weight)).otherwise(F.lit(0)) for flag, (_, _, weight) in zip(flags, signals)), F.lit(0))
    tier = None
    for name, low in reversed(tiers):
        tier = F.when(score >= low, F.lit(name)) if tier is None else tier.when(score >= low, F.lit(name))
    reasons = F.nullif(F.concat_ws(",", *[F.when(flag, F.lit(code)) for flag, (code, _, _) in zip(flags, signals)]), F.lit(""))
    rows = spark.range(2 ** len(signals)).select(
        key.alias("risk_signal_key"),
        *[flag.alias(column) for flag, (_, column, _) in zip(flags, signals)],
        F.bit_count(key).alias("signal_count"),
        reasons.alias("reason_code_list"),
        score.alias("risk_score"),
        tier.alias("risk_tier"),
        load_time_literal(load_ts).alias("dw_load_ts"),
    )
    return conform_to(rows, DIM_RISK_SIGNAL)


def build_dim_location(places: DataFrame, load_ts: str) -> DataFrame:
    """One row per place plus the unknown member (key -1, names NULL)."""
    known = places.select(
        F.col("location_id").alias("location_key"),
        "country_code",
        "country_name",
        "region_name",
        "city_name",
        F.lit(False).alias("is_unknown_member"),
    )
    unknown = places.sparkSession.range(1).select(
        F.lit(-1).alias("location_key"),
        *[F.lit(None).cast("string").alias(c) for c in ("country_code", "country_name", "region_name", "city_name")],
        F.lit(True).alias("is_unknown_member"),
    )
    rows = known.unionByName(unknown).withColumn("dw_load_ts", load_time_literal(load_ts))
    return conform_to(rows, DIM_LOCATION)
