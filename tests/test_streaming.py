"""The delivery stream ends with the batch gate's rows, across stops, restarts and replays."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerstar import jobs
from ledgerstar.sources import feeds
from ledgerstar.streaming.delivery_stream import (
    StreamGate,
    daily_activity_parts,
    delivery_stream,
    ingest_sink,
    parts_sink,
    run_stream,
    sum_parts,
)

PARTS = 6


@pytest.fixture(scope="module")
def arrivals(spark, odd):
    """The odd feed cut into files in arrival order (one folder per file)."""
    root = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    raw = feeds.raw_transactions(spark, odd)
    ordered = raw.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("ingested_at")))
    staged = os.path.join(root, "staged")
    ordered.write.partitionBy("_part").parquet(staged)
    files = []
    for part in range(1, PARTS + 1):
        folder = os.path.join(staged, f"_part={part}")
        files += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    return root, files


def _land(files, landing):
    """Copy files into the landing folder with strictly increasing modification
    times: the file source reads files in that order, which is arrival order."""
    os.makedirs(landing, exist_ok=True)
    base = 1_700_000_000
    for i, path in enumerate(files):
        target = os.path.join(landing, f"{i:04d}-{os.path.basename(path)}")
        if not os.path.exists(target):
            shutil.copy(path, target)
            os.utime(target, (base + 60 * i, base + 60 * i))


def test_replaying_a_micro_batch_changes_nothing(spark, odd, arrivals):
    root, files = arrivals
    state = os.path.join(root, "replay")
    gate = StreamGate(feeds.transaction_types(spark, odd), feeds.places(spark, odd), state, [ingest_sink(state)])
    first = spark.read.parquet(files[0])
    second = spark.read.parquet(files[1])
    gate(first, 0)
    gate(second, 1)
    before = sorted(spark.read.parquet(os.path.join(state, "valid")).collect())
    gate(second, 1)  # the same micro-batch again, as after a failure
    assert sorted(spark.read.parquet(os.path.join(state, "valid")).collect()) == before


def test_streams_without_valid_rows_give_no_rows(spark, odd, tmp_path):
    for name in ("transaction_types", "places"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), tmp_path)
    rejected = feeds.raw_transactions(spark, odd).withColumn("amount", F.lit(-1).cast("decimal(18,2)"))
    rejected.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    for job in (
        jobs.ingest_raw_stream,
        jobs.stream_daily_activity,
        jobs.stream_merchant_revenue,
        jobs.stream_fraud_alerts,
        jobs.stream_hourly_signal_counts,
    ):
        assert job(spark, str(tmp_path)).collect() == []
