"""Physical plans: time bounds reach the scan, columns are pruned, and no
query falls back to Python UDFs or to Cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from testtables import data_dir
from logwarden.plans import jobs

AS_OF = "2024-03-30T12:00:00+00:00"

BATCH_JOBS = [
    "failed_logins", "new_location_logins", "unusual_data_volume", "off_hours_access",
    "permission_changes", "failed_attempt_counts", "failed_login_severity", "geolocated_logins",
    "location_history", "new_region_logins", "daily_volume", "volume_baseline",
    "current_day_volume", "volume_by_operation", "sensitive_volume_alerts",
    "sensitive_access_local_time", "recent_permission_changes", "tag_privileged_changes",
    "privilege_escalations", "routine_changes", "permission_changes_enriched",
    "unknown_target_changes", "short_lived_grants", "first_time_admin_changes",
    "password_spray_sources",
    "success_after_failures",
    "unmapped_login_sources", "hourly_auth_activity", "rolling_failed_counts",
    "failed_login_bursts", "unusual_off_hours_logins",
    "approx_distinct_users_per_ip", "top_failed_users", "country_hops",
    "dormant_account_logins", "failed_logins_by_country", "top_exported_resources",
    "daily_volume_zscores", "daily_volume_quantiles", "new_sensitive_resources",
    "sensitivity_tag_conflicts", "unusual_resource_breadth",
    "null_violations", "check_violations", "key_violations", "failed_logins_allowlisted",
    "unusual_volume_allowlisted", "expired_allowlist_activity",
    "off_hours_access_allowlisted",
    "off_hours_outside_maintenance", "escalations_outside_maintenance",
    "escalation_then_sensitive_access", "failures_then_export", "user_activity_profile",
    "department_volume_rollup", "user_risk_summary", "volume_anomaly_model",
    "login_failure_forecast",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def run(spark, name):
    job = getattr(jobs, name)
    kwargs = {"as_of": AS_OF} if "as_of" in job.__code__.co_varnames else {}
    return job(spark, data_dir("sf0.001"), **kwargs)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, name):
    text = plan(run(spark, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def scan_lines(text: str, key: str) -> list[str]:
    return [line for line in text.splitlines() if line.strip().startswith(key)]


@pytest.mark.parametrize("name", ["failed_logins", "off_hours_access", "unusual_data_volume",
                                  "permission_changes", "new_location_logins"])
def test_time_bound_reaches_the_scan(spark, name):
    pushed = scan_lines(plan(run(spark, name)), "PushedFilters")
    assert any("GreaterThanOrEqual(ts," in line for line in pushed), pushed


def test_columns_are_pruned(spark):
    schemas = scan_lines(plan(run(spark, "off_hours_access")), "ReadSchema")
    assert schemas and all("bytes_transferred" not in s for s in schemas)
    schemas = scan_lines(plan(run(spark, "failed_logins")), "ReadSchema")
    assert schemas and all("event_type" in s for s in schemas)


def test_distinct_users_need_no_fixed_buffer_per_address(spark):
    text = plan(run(spark, "approx_distinct_users_per_ip"))
    assert "ObjectHashAggregate" in text and "approx_count_distinct" not in text
