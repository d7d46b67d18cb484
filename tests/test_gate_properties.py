"""The gate against a brute-force reading of its rules, on random small feeds."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import delivery, raw_frame, types_frame
from ledgerstar.operators.gate import annotate_deliveries, gate_report

KNOWN = {"CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER", "REFUND"}
START = datetime(2024, 1, 1)


def expected(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r["ingested_at"]):
        first.setdefault(r["transaction_id"], r["ingested_at"])
    out = []
    for r in rows:
        code = r["type_code"].strip().upper() if r["type_code"] is not None else None
        reasons = [
            name
            for name, failed in (
                ("DUPLICATE", r["ingested_at"] != first[r["transaction_id"]]),
                ("UNKNOWN_TYPE", code not in KNOWN),
                ("BAD_AMOUNT", r["amount"] is None or r["amount"] < 0),
                ("BAD_STEP", r["step"] is None or not 1 <= r["step"] <= 720),
                ("MISSING_BALANCE", r["orig_balance_before"] is None or r["dest_balance_after"] is None),
                ("MISSING_ACCOUNT", r["orig_account_id"] is None or r["dest_account_id"] is None),
            )
            if failed
        ]
        out.append((r["transaction_id"], r["ingested_at"], not reasons, ",".join(reasons) or None))
    return sorted(out, key=repr)


# made-up deliveries: small id pool so ids repeat, with conflicting values and NULLs
rows_strategy = st.lists(
    st.fixed_dictionaries(
        {
            "transaction_id": st.integers(1, 4),
            "type_code": st.sampled_from(["CASH_IN", " payment", "transfer ", "REVERSAL", None, "Cash_Out"]),
            "amount": st.sampled_from([None, "-1.00", "0.00", "5.50"]),
            "step": st.sampled_from([None, 0, 1, 720, 721]),
            "orig_balance_before": st.sampled_from([None, Decimal("10.00")]),
            "dest_balance_after": st.sampled_from([None, Decimal("3.00")]),
            "orig_account_id": st.sampled_from([None, "C1"]),
            "dest_account_id": st.sampled_from([None, "M2", "C3"]),
        }
    ),
    min_size=1,
    max_size=8,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy)
def test_gate_matches_its_rules(spark, drawn):
    rows = []
    for i, values in enumerate(drawn):
        amount = values.pop("amount")
        # distinct arrival times, so no two deliveries of an id are tied
        rows.append(delivery(values.pop("transaction_id"), amount=amount, ingested_at=START + timedelta(minutes=i), **values))
    got = gate_report(annotate_deliveries(raw_frame(spark, rows), types_frame(spark))).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected(rows)
