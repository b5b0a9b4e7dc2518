"""Physical plans: filters reach the scan, no Python UDFs, no unbounded products."""

from __future__ import annotations

import pytest

from riskspark import jobs

READ_JOBS = ["risk_register", "risk_summary", "risk_heatmap", "top_high_risks", "open_findings", "control_catalog",
             "compliance_by_framework", "framework_scorecard", "control_risk_counts", "risk_mapping_counts",
             "uncovered_high_risks", "filter_audit", "audit_activity", "audit_stats", "audit_actions",
             "recent_events", "audit_trail", "audit_trail_display", "access_matrix", "login_outcomes",
             "user_sessions", "duplicate_keys", "orphan_references", "domain_violations", "dashboard"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_JOBS)
def test_no_python_and_no_cartesian(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_window_filter_reaches_scan(spark, small):
    plan = _plan(jobs.filter_audit(spark, small))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.audit_activity(spark, small))
    assert plan.count("ReadSchema:") == 1
    assert "ReadSchema: struct<log_id:bigint,user_id:bigint,action:string,created_at:timestamp_ntz>" in plan
    assert "details" not in plan


@pytest.mark.parametrize("name", ["audit_trail_display", "audit_with_actor"])
def test_copies_are_removed_without_holding_whole_events(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "Aggregate" not in plan and "Window" in plan


def test_sessions_hold_events_in_one_sort_only(spark, small):
    plan = _plan(jobs.user_sessions(spark, small))
    assert "Join" not in plan and "Aggregate" not in plan
    assert plan.count("Exchange") == plan.count("Sort [") == 2  # events, then chains
