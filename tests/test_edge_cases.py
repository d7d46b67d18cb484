"""Hand-sized cases: ties, gaps, empty input, expired versions and rounding."""

from datetime import date
from decimal import Decimal

import pytest
from ledgerstar.operators.dimensions import build_dim_risk_signal
from ledgerstar.operators.facts import build_daily_activity

LOAD = "2024-03-01 00:00:00"


def _daily(spark, amounts):
    dates = spark.createDataFrame(
        [(2024010100 + i * 100, date(2024, 1, 1 + i)) for i in range(len(amounts))], "date_key int, calendar_date date"
    )
    types = spark.createDataFrame([(2, "Cash Out")], "transaction_type_key int, type_name string")
    daily = spark.createDataFrame(
        [(2024010100 + i * 100, 2, 1, Decimal(a)) for i, a in enumerate(amounts)],
        "activity_date_key int, transaction_type_key int, transaction_count bigint, total_amount decimal(18,2)",
    )
    return daily, dates, types


def _accounts(spark, rows):
    return spark.createDataFrame(
        rows, "account_key bigint, account_id string, activity_band string, is_current_row boolean"
    )


def _fact(spark, rows):
    return spark.createDataFrame(rows, "orig_account_key bigint, dest_account_key bigint, is_fraud boolean")


def test_daily_mean_and_median_round_half_up(spark):
    fact = spark.createDataFrame(
        [(1, 2024010105, 2, 7, 8, Decimal("0.01"), False, False), (2, 2024010106, 2, 7, 8, Decimal("0.02"), False, False)],
        "transaction_key bigint, date_key int, transaction_type_key int, orig_account_key bigint, "
        "dest_account_key bigint, transaction_amount decimal(18,2), is_fraud boolean, is_flagged_fraud boolean",
    )
    row = build_daily_activity(fact, LOAD).first()
    assert row["activity_date_key"] == 2024010100
    assert (row["avg_amount"], row["median_amount"]) == (Decimal("0.02"), Decimal("0.02"))
    assert (row["distinct_orig_accounts"], row["distinct_dest_accounts"], row["fraud_amount"]) == (1, 1, Decimal("0.00"))


def test_daily_rollup_shuffles_no_amounts(spark):
    schema = (
        "transaction_key bigint, date_key int, transaction_type_key int, orig_account_key bigint, dest_account_key bigint, "
        "transaction_amount decimal(18,2), is_fraud boolean, is_flagged_fraud boolean"
    )
    amounts = {1: [5, 1, 9], 2: [7, 7, 2, 10**12], 3: [4, 4], 4: [1000.01, 1000.02, 1000.03, 1000.04], 5: [0]}
    rows = [(i, 2024010100 + i, kind, 1, 2, Decimal(str(a)), False, False) for kind, own in amounts.items() for i, a in enumerate(own)]
    daily = build_daily_activity(spark.createDataFrame(rows, schema), LOAD)
    found = {r["transaction_type_key"]: r["median_amount"] for r in daily.collect()}
    assert found == {1: Decimal(5), 2: Decimal(7), 3: Decimal(4), 4: Decimal("1000.03"), 5: Decimal(0)}
    # distinct accounts aside, rows leave a task as counts by rounded amount
    assert "_step" in daily._jdf.queryExecution().optimizedPlan().toString()
