"""Copies of the warehouse: analyses over stored tables, and overlapping deliveries."""

import threading
from decimal import Decimal

import pytest
from ledgerstar.session import work_dir
from ledgerstar.sources import warehouse

LOAD = "2024-03-01 00:00:00"


def test_exports_keep_the_stored_order(spark):
    rows = spark.range(5).selectExpr("id AS transaction_key", "CAST(9 - id AS int) AS date_key").coalesce(1)
    folder = work_dir(spark, "test_export")
    warehouse.export_tables(spark, {"fact_transaction": rows}, folder)
    assert [r[0] for r in spark.read.parquet(f"{folder}/fact_transaction").collect()] == [0, 1, 2, 3, 4]


def test_tables_are_written_at_the_same_time(spark, tmp_path, monkeypatch):
    both, write = threading.Barrier(2, timeout=60), warehouse.write_table

    def write_once_both_are_here(*args):
        both.wait()
        write(*args)

    monkeypatch.setattr(warehouse, "write_table", write_once_both_are_here)
    manifest = warehouse.export_tables(spark, {"few": spark.range(2), "many": spark.range(30)}, str(tmp_path))
    assert [(r["table_name"], r["rows"]) for r in manifest.collect()] == [("few", 2), ("many", 30)]
