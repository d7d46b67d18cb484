"""Small hand-built inputs for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from ledgerstar.schemas import PLACES, RAW_TRANSACTIONS, TRANSACTION_TYPES

# The lookup the jobs expect: key, code, name, direction, counterparty, fraud-capable, revenue.
TYPES = [
    (1, "CASH_IN", "Cash In", "IN", "CUSTOMER", False, False),
    (2, "CASH_OUT", "Cash Out", "OUT", "CUSTOMER", True, False),
    (3, "DEBIT", "Debit", "OUT", "CUSTOMER", False, False),
    (4, "PAYMENT", "Payment", "OUT", "MERCHANT", False, True),
    (5, "TRANSFER", "Transfer", "OUT", "CUSTOMER", True, False),
    (6, "REFUND", "Merchant Refund", "IN", "MERCHANT", False, False),
]

PLACE_ROWS = [(101, "SR", "Sarenia", "North Reach", None), (103, "SR", "Sarenia", "North Reach", "Melniru")]


def delivery(transaction_id, **values):
    """One raw delivery; unspecified fields get balanced, valid values."""
    amount = Decimal(values.get("amount", "100.00")) if values.get("amount", "100.00") is not None else None
    row = {
        "transaction_id": transaction_id,
        "step": 10,
        "type_code": "TRANSFER",
        "amount": amount,
        "orig_account_id": "C1",
        "orig_balance_before": Decimal("500.00"),
        "orig_balance_after": Decimal("400.00"),
        "dest_account_id": "C2",
        "dest_balance_before": Decimal("0.00"),
        "dest_balance_after": Decimal("100.00"),
        "location_id": 101,
        "is_fraud": False,
        "is_flagged_fraud": False,
        "ingested_at": datetime(2024, 1, 1, 10, 5) + timedelta(seconds=transaction_id),
    }
    row.update({k: v for k, v in values.items() if k != "amount"})
    return row


def raw_frame(spark, rows):
    names = [f.name for f in RAW_TRANSACTIONS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RAW_TRANSACTIONS)


def types_frame(spark):
    return spark.createDataFrame(TYPES, TRANSACTION_TYPES)


def places_frame(spark):
    return spark.createDataFrame(PLACE_ROWS, PLACES)
