"""Declared schemas of the source feeds and of the eight star tables.

Every table is described once here: its columns and Spark types, which columns are
required, the defaults a loader fills for absent columns, the primary key, the value
ranges and the links between facts and dimensions.  Loaders, audits and builders all
read this single specification.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Source feeds
# ---------------------------------------------------------------------------

RAW_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type_code", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("orig_account_id", T.StringType()),
        T.StructField("orig_balance_before", T.DecimalType(18, 2)),
        T.StructField("orig_balance_after", T.DecimalType(18, 2)),
        T.StructField("dest_account_id", T.StringType()),
        T.StructField("dest_balance_before", T.DecimalType(18, 2)),
        T.StructField("dest_balance_after", T.DecimalType(18, 2)),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("is_flagged_fraud", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_SNAPSHOTS = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("account_class", T.StringType()),
        T.StructField("activity_band", T.StringType()),
        T.StructField("first_seen_step", T.IntegerType()),
        T.StructField("last_seen_step", T.IntegerType()),
        T.StructField("total_txn_count", T.IntegerType()),
        T.StructField("total_txn_amount", T.DecimalType(18, 2)),
        T.StructField("sent_txn_count", T.IntegerType()),
        T.StructField("received_txn_count", T.IntegerType()),
    ]
)

TRANSACTION_TYPES = T.StructType(
    [
        T.StructField("type_key", T.IntegerType()),
        T.StructField("type_code", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("fund_direction", T.StringType()),
        T.StructField("counterparty_class", T.StringType()),
        T.StructField("is_fraud_capable", T.BooleanType()),
        T.StructField("is_revenue_bearing", T.BooleanType()),
    ]
)

PLACES = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("city_name", T.StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "transaction_types": TRANSACTION_TYPES,
    "places": PLACES,
}

# ---------------------------------------------------------------------------
# Star tables
# ---------------------------------------------------------------------------

LOAD_TIME = "load_time"  # marker default: the single load timestamp of a run

MONEY = T.DecimalType(18, 2)
RATIO = T.DecimalType(15, 6)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = True
    default: object = None  # a literal, LOAD_TIME, or None for "no default"


@dataclass(frozen=True)
class Link:
    column: str
    table: str
    key: str


@dataclass(frozen=True)
class RangeCheck:
    column: str
    low: object = None
    high: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    ranges: tuple[RangeCheck, ...] = ()
    domains: dict = field(default_factory=dict)
    links: tuple[Link, ...] = ()
    cluster_by: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, nullable=not c.required) for c in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, dtype, required=True, default=None):
    return Column(name, dtype, required, default)


_INT = T.IntegerType()
_LONG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()

DIM_DATE = TableSpec(
    "dim_date",
    (
        _c("date_key", _INT),
        _c("step_number", _INT),
        _c("calendar_datetime", _TS),
        _c("calendar_date", _DATE),
        _c("hour_of_day", _INT),
        _c("day_of_month", _INT),
        _c("simulation_day", _INT),
        _c("day_of_week", _INT),
        _c("day_name", _STR),
        _c("week_of_year", _INT),
        _c("month_number", _INT),
        _c("month_name", _STR),
        _c("quarter_number", _INT),
        _c("year_number", _INT),
        _c("is_weekend", _BOOL),
        _c("is_business_hour", _BOOL),
        _c("day_part", _STR),
        _c("is_simulated_calendar", _BOOL, default=True),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("date_key",),
    ranges=(RangeCheck("hour_of_day", 0, 23), RangeCheck("month_number", 1, 12)),
)

DIM_TRANSACTION_TYPE = TableSpec(
    "dim_transaction_type",
    (
        _c("transaction_type_key", _INT),
        _c("type_code", _STR),
        _c("type_name", _STR),
        _c("fund_direction", _STR),
        _c("counterparty_class", _STR),
        _c("is_fraud_capable", _BOOL),
        _c("is_revenue_bearing", _BOOL),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("transaction_type_key",),
)

DIM_ACCOUNT = TableSpec(
    "dim_account",
    (
        _c("account_key", _LONG),
        _c("account_id", _STR),
        _c("account_class", _STR),
        _c("first_seen_step", _INT, required=False),
        _c("last_seen_step", _INT, required=False),
        _c("total_txn_count", _INT),
        _c("total_txn_amount", MONEY),
        _c("sent_txn_count", _INT),
        _c("received_txn_count", _INT),
        _c("activity_band", _STR),
        _c("effective_from_date", _DATE),
        _c("effective_to_date", _DATE, default="9999-12-31"),
        _c("is_current_row", _BOOL, default=True),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("account_key",),
    domains={"account_class": ("CUSTOMER", "MERCHANT")},
)

DIM_RISK_SIGNAL = TableSpec(
    "dim_risk_signal",
    (
        _c("risk_signal_key", _INT),
        _c("has_receiver_ledger_gap", _BOOL),
        _c("has_account_emptied", _BOOL),
        _c("is_off_hours", _BOOL),
        _c("is_high_value", _BOOL),
        _c("signal_count", _INT),
        _c("reason_code_list", _STR, required=False),
        _c("risk_score", _INT),
        _c("risk_tier", _STR),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("risk_signal_key",),
)

DIM_LOCATION = TableSpec(
    "dim_location",
    (
        _c("location_key", _INT),
        _c("country_code", _STR, required=False),
        _c("country_name", _STR, required=False),
        _c("region_name", _STR, required=False),
        _c("city_name", _STR, required=False),
        _c("is_unknown_member", _BOOL, default=False),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("location_key",),
)

FACT_TRANSACTION = TableSpec(
    "fact_transaction",
    (
        _c("transaction_key", _LONG),
        _c("date_key", _INT),
        _c("transaction_type_key", _INT),
        _c("orig_account_key", _LONG),
        _c("dest_account_key", _LONG),
        _c("risk_signal_key", _INT),
        _c("location_key", _INT, default=-1),
        _c("transaction_amount", MONEY),
        _c("orig_balance_before", MONEY),
        _c("orig_balance_after", MONEY),
        _c("dest_balance_before", MONEY),
        _c("dest_balance_after", MONEY),
        _c("orig_balance_delta", MONEY),
        _c("dest_balance_delta", MONEY),
        _c("orig_ledger_variance", MONEY),
        _c("dest_ledger_variance", MONEY),
        _c("balance_drain_ratio", RATIO, required=False),
        _c("is_fraud", _BOOL),
        _c("is_flagged_fraud", _BOOL),
        _c("is_account_emptied", _BOOL),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("transaction_key",),
    ranges=(RangeCheck("transaction_amount", 0, None),),
    links=(
        Link("date_key", "dim_date", "date_key"),
        Link("transaction_type_key", "dim_transaction_type", "transaction_type_key"),
        Link("orig_account_key", "dim_account", "account_key"),
        Link("dest_account_key", "dim_account", "account_key"),
        Link("risk_signal_key", "dim_risk_signal", "risk_signal_key"),
        Link("location_key", "dim_location", "location_key"),
    ),
    cluster_by="date_key",
)

FACT_DAILY_ACTIVITY = TableSpec(
    "fact_daily_financial_activity",
    (
        _c("activity_date_key", _INT),
        _c("transaction_type_key", _INT),
        _c("transaction_count", _LONG),
        _c("total_amount", MONEY),
        _c("avg_amount", MONEY),
        _c("median_amount", MONEY, required=False),
        _c("max_amount", MONEY),
        _c("distinct_orig_accounts", _LONG),
        _c("distinct_dest_accounts", _LONG),
        _c("fraud_count", _LONG),
        _c("fraud_amount", MONEY),
        _c("flagged_count", _LONG),
        _c("fraud_rate_pct", RATIO),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("activity_date_key", "transaction_type_key"),
    links=(
        Link("activity_date_key", "dim_date", "date_key"),
        Link("transaction_type_key", "dim_transaction_type", "transaction_type_key"),
    ),
)

FACT_MERCHANT_REVENUE = TableSpec(
    "fact_merchant_revenue",
    (
        _c("activity_date_key", _INT),
        _c("merchant_account_key", _LONG),
        _c("payment_count", _INT),
        _c("gross_revenue", MONEY),
        _c("avg_ticket_value", MONEY),
        _c("max_ticket_value", MONEY),
        _c("distinct_payers", _INT),
        _c("dw_load_ts", _TS, default=LOAD_TIME),
    ),
    key=("activity_date_key", "merchant_account_key"),
    links=(
        Link("activity_date_key", "dim_date", "date_key"),
        Link("merchant_account_key", "dim_account", "account_key"),
    ),
)

# Dimensions first: loaders write them before the facts that refer to them.
STAR_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        DIM_DATE,
        DIM_TRANSACTION_TYPE,
        DIM_ACCOUNT,
        DIM_RISK_SIGNAL,
        DIM_LOCATION,
        FACT_TRANSACTION,
        FACT_DAILY_ACTIVITY,
        FACT_MERCHANT_REVENUE,
    )
}

# The values an account class and an activity band may take.
ACCOUNT_CLASSES = ("CUSTOMER", "MERCHANT")
ACTIVITY_BANDS = ("SINGLE", "LOW", "MEDIUM", "HIGH")
