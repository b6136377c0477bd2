"""Plan checks: no Python in any job, filters and column pruning reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from paceline import jobs

# Jobs that only compute (the others write outputs and are exercised elsewhere).
PURE_JOBS = [
    "daily_runs", "daily_rides", "daily_runs_by_athlete", "daily_rides_by_athlete", "daily_runs_for_athlete",
    "daily_rides_for_athlete", "run_pace_points", "ride_speed_points", "ride_power_points",
    "run_pace_points_by_athlete", "ride_speed_points_by_athlete", "ride_power_points_by_athlete",
    "chart_legend_ranges", "progress_trend_by_athlete", "activity_duplicates_report", "approx_daily_active_athletes",
    "approx_run_pace_quantiles_by_athlete", "activities_in_window", "extract_completeness", "listed_summaries",
    "detail_lookup", "extract_rejects", "extract_request_budget", "extract_window_drops", "snapshot_schema_drift",
    "snapshot_file_status", "activities_history_merge",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_in_plans(spark, tiny_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tiny_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, marker
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_series_scans_read_few_columns_with_pushed_filters(spark, tiny_dir):
    plan = plan_of(jobs.daily_rides_by_athlete(spark, tiny_dir))
    assert "In(type, [Ride,VirtualRide])" in plan or "EqualTo(type" in plan
    assert "GreaterThanOrEqual(start_date" in plan and "LessThan(start_date" in plan
    scans = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema:")]
    assert scans and all(line.count(":") <= 10 for line in scans), scans
