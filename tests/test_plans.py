"""Physical-plan checks: built-in expressions only, pruned scans, equi-joins."""

from __future__ import annotations

from ridepulse.plans import prepared, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python(spark, small_dir):
    for fn in (reports.congestion_by_record_time, reports.matched_surge, prepared.booking_requests, prepared.normalize_weather):
        plan = _plan(fn(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.congestion_by_record_time(spark, small_dir))
    assert "ReadSchema: struct<value:binary,timestamp:timestamp>" in plan
    plan = _plan(prepared.normalize_weather(spark, small_dir))
    assert "sea_level_pressure_in" not in plan


def test_matching_is_an_equi_join(spark, small_dir):
    plan = _plan(reports.match_requests_to_drivers(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "r_bin" in plan
