"""Arrival batches merged into the fact and rollups equal a full build; reruns change nothing."""

import tempfile

from builders import delivery, places_frame, raw_frame, types_frame
from compare import as_multiset
from ledgerstar.plans import incremental
from ledgerstar.plans.incremental import IncrementalLedger, arrival_cutoffs
from ledgerstar.sources import feeds
from ledgerstar.sources.warehouse import arrival_batches, stage_deliveries


def test_staging_resumes_without_loss_or_double_loading(spark, small):
    raw = feeds.raw_transactions(spark, small)
    staging = tempfile.mkdtemp(prefix="staging-", dir="/tmp")
    cutoffs = arrival_cutoffs(raw)
    stage_deliveries(spark, raw, staging, cutoffs[:2])  # stopped after two batches
    staged = stage_deliveries(spark, raw, staging, cutoffs)  # rerun over all cutoffs
    assert as_multiset(staged.collect()) == as_multiset(raw.collect())


def test_each_arrival_batch_reads_its_own_rows_only(spark, small):
    raw = feeds.raw_transactions(spark, small)
    cutoffs = arrival_cutoffs(raw)
    batches = arrival_batches(raw, cutoffs, None)
    files = [set(rows.inputFiles()) for _, rows in batches]
    assert len(files) > 2 and sum(map(len, files)) == len(set().union(*files))
    assert sum(rows.count() for _, rows in batches) == raw.count()
    assert [latest for latest, _ in arrival_batches(raw, cutoffs, batches[1][0])] == [latest for latest, _ in batches[2:]]


def test_a_batch_reads_the_folders_of_its_days_only(spark):
    state = tempfile.mkdtemp(prefix="incremental-", dir="/tmp")
    ledger = IncrementalLedger(spark, types_frame(spark), places_frame(spark), state, "2024-03-01 00:00:00", rollups=("revenue",))
    rows = [delivery(i, step=1 + 24 * i, type_code="PAYMENT", dest_account_id="M1") for i in range(5)]
    ledger.apply_batch(0, raw_frame(spark, rows), rows[-1]["ingested_at"])
    touched = ledger.revenue().where("activity_date_key = 2024010300")
    plan = ledger._of_days(ledger.revenue(), touched)._jdf.queryExecution().executedPlan().toString()
    assert "2024010300" in plan.split("PartitionFilters: ")[1].split("]")[0]
