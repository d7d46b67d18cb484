"""Resumable jobs over a feed that grows between runs end with what one run over all gives."""

import tempfile
from datetime import date, datetime

from builders import delivery, places_frame, raw_frame, types_frame
from compare import as_multiset
from ledgerstar.operators import scd2
from ledgerstar.plans.history import apply_snapshots
from ledgerstar.plans.incremental import IncrementalLedger, arrival_cutoffs
from ledgerstar.sources.warehouse import stage_deliveries


def feed(spark, rows):
    """Made-up deliveries of payments, one per (id, arrival)."""
    made = [delivery(i, ingested_at=at, type_code="PAYMENT", dest_account_id=f"M{i % 2}") for i, at in rows]
    return raw_frame(spark, made)


FIRST = [(1, datetime(2024, 1, 5, 9)), (2, datetime(2024, 1, 21, 9)), (2, datetime(2024, 1, 21, 9))]
SAME_DAY = [(3, datetime(2024, 1, 21, 15)), (1, datetime(2024, 1, 21, 16))]
LATER = [(4, datetime(2024, 2, 20)), (5, datetime(2024, 2, 25))]


def test_staging_loads_what_arrives_between_runs(spark):
    folder = tempfile.mkdtemp(prefix="staging-", dir="/tmp")
    assert stage_deliveries(spark, feed(spark, []), folder, [datetime(2024, 1, 2)]).count() == 0
    rows = []
    for more in (FIRST, SAME_DAY, LATER, []):
        rows += more
        raw = feed(spark, rows)
        staged = stage_deliveries(spark, raw, folder, arrival_cutoffs(raw))
        assert as_multiset(staged.collect()) == as_multiset(raw.collect())


def ledger(spark, folder):
    return IncrementalLedger(spark, types_frame(spark), places_frame(spark), folder, "2024-03-01 00:00:00")


def test_batches_take_in_what_arrives_between_runs(spark):
    folder, rows = tempfile.mkdtemp(prefix="incremental-", dir="/tmp"), []
    nothing = ledger(spark, folder)
    nothing.run(feed(spark, []), [datetime(2024, 1, 20)])
    assert nothing.fact().count() == nothing.daily().count() == nothing.revenue().count() == 0
    for more in (FIRST, SAME_DAY, LATER):
        rows += more
        raw, grown = feed(spark, rows), ledger(spark, folder)
        grown.run(raw, arrival_cutoffs(raw))
    assert sorted(r["transaction_id"] for r in grown.fact().collect()) == [1, 2, 3, 4, 5]
    whole = ledger(spark, tempfile.mkdtemp(prefix="incremental-", dir="/tmp"))
    whole.run(raw, [datetime(2024, 3, 1)])
    for name in ("fact", "daily", "revenue"):
        assert as_multiset(getattr(grown, name)().collect()) == as_multiset(getattr(whole, name)().collect())
    assert {r["merchant_account_id"]: r["payment_count"] for r in grown.revenue().collect()} == {"M0": 2, "M1": 3}


def test_invalid_deliveries_alone_leave_empty_tables(spark):
    only = ledger(spark, tempfile.mkdtemp(prefix="incremental-", dir="/tmp"))
    only.run(raw_frame(spark, [delivery(1, amount=None)]), [datetime(2024, 3, 1)])
    assert only.fact().count() == only.daily().count() == only.revenue().count() == 0


def test_history_takes_in_restatements_and_late_snapshots(spark):
    def snapshots(rows):
        return spark.createDataFrame(
            rows, "account_id string, snapshot_date date, extracted_at timestamp_ntz, account_class string, activity_band string, total_txn_count int"
        )

    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    rows = [("A", date(2024, 1, d), datetime(2024, 1, d, 5), "CUSTOMER", "LOW", 3) for d in (8, 22)]
    assert apply_snapshots(spark, snapshots(rows), folder).count() == 1
    steps = [
        [("A", date(2024, 1, 22), datetime(2024, 1, 23), "CUSTOMER", "MEDIUM", 12)],  # restates an applied date
        [("B", date(2024, 1, 15), datetime(2024, 1, 15), "MERCHANT", "HIGH", 90)],  # an older date comes late
        [("A", date(2024, 1, 15), datetime(2024, 1, 15), "CUSTOMER", "HIGH", 40), ("A", date(2024, 1, 29), datetime(2024, 1, 29), "CUSTOMER", "LOW", 5)],
        [],
    ]
    for more in steps:
        rows += more
        stored = apply_snapshots(spark, snapshots(rows), folder)
        assert as_multiset(stored.collect()) == as_multiset(scd2.history_from_snapshots(snapshots(rows)).collect())
