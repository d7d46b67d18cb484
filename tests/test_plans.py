"""Physical plans: no Python in the row path, no cartesian products, pruned scans,
one exchange for the gate, partial rank limits for top-k."""

import re

import pytest

from ledgerstar import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CARTESIAN = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_scorecard_stays_in_the_jvm_and_scans_the_feed_once(spark, small):
    text = plan(jobs.fraud_scorecard(spark, small))
    assert not any(node in text for node in PYTHON_NODES + CARTESIAN)
    assert len(re.findall(r"raw_transactions\.parquet", text)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", text)) == 1


def test_lateness_report_reads_two_columns_with_the_step_filter_pushed(spark, small):
    text = plan(jobs.late_arrival_report(spark, small))
    assert "ReadSchema: struct<step:int,ingested_at:timestamp_ntz>" in text
    assert re.search(r"PushedFilters: \[IsNotNull\(step\), GreaterThanOrEqual\(step,1\), LessThanOrEqual\(step,720\)", text)


def test_top_days_limits_ranks_before_the_single_partition(spark, small):
    df = jobs.top_activity_days(spark, small)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_no_job_in_the_analytics_uses_a_cartesian_product(spark, small):
    for name in ("scorecard_threshold_curve", "hot_account_skew_report", "approx_heavy_hitter_accounts",
                 "band_type_exposure", "merchant_revenue_share", "activity_band_exposure_history"):
        text = plan(getattr(jobs, name)(spark, small))
        assert not any(node in text for node in PYTHON_NODES + CARTESIAN), name


@pytest.mark.parametrize(
    "name",
    ["build_daily_activity", "build_merchant_revenue", "activity_band_exposure", "band_type_exposure",
     "top_merchants_by_revenue", "weekly_revenue_rollup", "fraud_scorecard_by_day", "top_activity_days"],
)
def test_headline_jobs_shuffle_the_feed_at_most_once(spark, small, name):
    # rollups read a checkpoint of their pre-aggregated rows, so the gate's exchange
    # ran once while it was written and does not appear in the final plan
    text = plan(getattr(jobs, name)(spark, small))
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", text)) <= 1, name
