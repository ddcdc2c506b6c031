"""Physical plans: pruned and filtered scans, top-k without a global sort, no Python UDFs."""

import pytest

from hailcast import jobs
from hailcast.operators import demand
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "hourly_demand", "demand_by_hour", "demand_patterns", "revenue_by_city", "revenue_trend",
    "surge_analysis", "surge_peak_hours", "driver_performance", "driver_city_performance",
    "demand_hotspots_all_time", "feature_frame", "feature_frame_gap_filled", "csv_scan",
    "constraint_violations", "dim_drivers", "fare_pricing", "rush_hours", "surge_cancellation_corr",
])
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name + "_job")(spark, sf_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_look_back_reaches_the_scan(spark):
    df = demand.demand_by_hour(jobs.read_rides(spark, sf_dir("sf0.001")), as_of="2026-04-11 00:00:00")
    plan = plan_of(df)
    assert "GreaterThanOrEqual(request_ts" in plan


def test_top_k_without_global_sort(spark):
    for name in ("demand_hotspots_all_time", "surge_analysis", "driver_performance"):
        plan = plan_of(getattr(jobs, name + "_job")(spark, sf_dir("sf0.001")))
        assert "TakeOrderedAndProject" in plan


def test_all_features_share_one_window(spark):
    df = jobs.feature_frame_job(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1


def test_scan_reads_only_needed_columns(spark):
    df = jobs.revenue_by_city_job(spark, sf_dir("sf0.001"))
    plan = plan_of(df)
    assert "pickup_lat" not in plan and "rider_id" not in plan
