"""Type-2 account history: one pass equals snapshot-by-snapshot, reapplying is a no-op."""

from pyspark.sql import functions as F

from ledgerstar.operators import scd2
from ledgerstar.operators.dimensions import build_dim_account
from ledgerstar.sources import feeds


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*scd2.HISTORY_COLUMNS).collect())


def test_one_pass_equals_applying_snapshots_in_order(spark, small):
    snapshots = feeds.account_snapshots(spark, small)
    history = scd2.empty_history(spark)
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    for day in dates:
        history = scd2.apply_snapshot(history, snapshots, day)
    assert _sorted(history) == _sorted(scd2.history_from_snapshots(snapshots))


def test_reapplying_the_last_snapshot_changes_nothing(spark, small):
    snapshots = feeds.account_snapshots(spark, small)
    history = scd2.history_from_snapshots(snapshots)
    last = snapshots.agg(F.max("snapshot_date")).first()[0]
    assert _sorted(scd2.apply_snapshot(history, snapshots, last)) == _sorted(history)


def test_stored_history_resumes_after_a_stop(spark, small):
    import tempfile

    from ledgerstar.plans.history import apply_snapshots

    snapshots = feeds.account_snapshots(spark, small)
    folder = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    apply_snapshots(spark, snapshots, folder, stop_after=2)  # stopped after two snapshots
    resumed = apply_snapshots(spark, snapshots, folder)
    assert _sorted(resumed) == _sorted(scd2.history_from_snapshots(snapshots))
    again = apply_snapshots(spark, snapshots, folder)  # nothing left to apply
    assert _sorted(again) == _sorted(resumed)
