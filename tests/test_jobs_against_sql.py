"""Every job with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from compare import diff
from ledgerstar import jobs
from ledgerstar.plans.sql import jobs_with_statements, statement

# Jobs that replay many arrival batches; checked on the smallest sample only.
SLOW = {"incremental_fact_append", "upsert_merchant_revenue", "stage_raw_deliveries"}

FAST = [name for name in jobs_with_statements() if name not in SLOW]


@pytest.mark.parametrize("name", FAST)
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    assert diff(getattr(jobs, name)(spark, odd), odd, statement(name)) is None


@pytest.mark.parametrize("name", sorted(SLOW))
def test_batch_replaying_job_matches_statement(spark, small, name):
    assert diff(getattr(jobs, name)(spark, small), small, statement(name)) is None


def test_every_statement_names_a_job():
    for name in jobs_with_statements():
        assert hasattr(jobs, name), name
        assert os.path.exists(os.path.join(os.path.dirname(jobs.__file__), "plans", "sql", f"{name}.sql"))
