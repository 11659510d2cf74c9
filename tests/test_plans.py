"""Plan checks: keyed jobs never funnel data through one partition or a row-at-a-time UDF."""

import os

import pytest

from harvestcast.plans import jobs
from harvestcast.sources import tables

KEYED_JOBS = [
    "build_daily_series", "validate_deliveries", "quarantine_bad_lines", "clean_history",
    "merge_into_history", "daily_grid", "daily_differences", "last_30_observations",
    "prepare_train_test", "linear_predict", "linear_test_metrics", "revision_report",
    "late_lines_report", "feed_coverage", "svr_predict", "forest_predict", "arima_forecast_observed",
]


@pytest.fixture(autouse=True)
def plans_before_storing(monkeypatch):
    """A stored table's own plan is a scan; the plan to check is the one that fills it."""
    monkeypatch.setattr(tables, "store_table", lambda df, *_: df)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_no_single_partition_or_row_udf(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.build_daily_series(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<file_id:bigint,delivered_at:timestamp>" in plan or "delivered_at" in plan
    assert "file_name" not in plan and "header" not in plan
