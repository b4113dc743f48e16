"""Each query against its plain-SQL statement, on the test tables.

Runs at two scales and on the table copy with nulls, repeated rows and
repeated keys, at an instant late in the data so every lookback is full.
"""

from __future__ import annotations

import pytest

from testtables import data_dir
from rowcompare import assert_same_rows, duck
from logwarden.operators.reference_sql import render
from logwarden.plans import jobs

AS_OF = "2024-03-30T12:00:00+00:00"

# query name -> (job keyword arguments, SQL parameters)
CASES = {
    "failed_logins": ({}, dict(window_hours=24, threshold=5)),
    "failed_attempt_counts": ({}, dict(window_hours=24)),
    "failed_login_severity": ({}, dict(window_hours=24)),
    "location_history": ({}, dict(lookback_days=90)),
    "new_region_logins": ({}, dict(lookback_days=90)),
    "daily_volume": ({}, dict(baseline_days=30)),
    "volume_baseline": ({}, dict(baseline_days=30)),
    "current_day_volume": ({}, {}),
    "off_hours_access": ({}, dict(start_hour=8, end_hour=18, timezone="UTC")),
    "sensitive_access_local_time": ({}, dict(timezone="UTC")),
    "privilege_escalations": ({}, dict(lookback_days=14, admin_keyword="ADMIN")),
    "recent_permission_changes": ({}, dict(lookback_days=14)),
    "tag_privileged_changes": ({}, dict(lookback_days=14, admin_keyword="ADMIN")),
    "unknown_target_changes": ({}, dict(lookback_days=14)),
    "first_time_admin_changes": ({"lookback_days": 60, "history_days": 62},
                                 dict(lookback_days=60, history_days=62)),
    "short_lived_grants": ({"lookback_days": 120, "max_hours": 72},
                           dict(lookback_days=120, max_hours=72)),
    "password_spray_sources": ({"min_users": 3}, dict(window_hours=24, min_users=3)),
    "success_after_failures": ({}, dict(window_hours=24, threshold=5)),
    "unmapped_login_sources": ({}, {}),
    "hourly_auth_activity": ({}, {}),
    "rolling_failed_counts": ({}, dict(window_hours=24)),
    "failed_login_bursts": ({}, dict(gap_minutes=30, min_failures=5)),
    "unusual_off_hours_logins": ({"timezone": "America/New_York", "max_share_pct": 20},
                                 dict(lookback_days=90, start_hour=8, end_hour=18,
                                      timezone="America/New_York", max_share_pct=20)),
    "top_failed_users": ({}, dict(window_hours=24, k=20)),
    "failed_logins_by_country": ({}, dict(window_hours=24)),
    "dormant_account_logins": ({"quiet_days": 7}, dict(quiet_days=7)),
    "country_hops": ({"lookback_days": 30, "max_hours": 6}, dict(lookback_days=30, max_hours=6)),
    "top_exported_resources": ({}, dict(k=50)),
    "daily_volume_zscores": ({}, {}),
    "new_sensitive_resources": ({}, dict(lookback_days=90)),
    "sensitivity_tag_conflicts": ({}, {}),
    "unusual_resource_breadth": ({"baseline_days": 10, "multiplier": "1.5", "min_resources": 2},
                                 dict(baseline_days=10, multiplier="1.5", min_resources=2)),
    "null_violations": ({}, {}),
    "check_violations": ({}, {}),
    "key_violations": ({}, {}),
    "failed_logins_allowlisted": ({}, dict(window_hours=24, threshold=5)),
    "expired_allowlist_activity": ({}, {}),
    "off_hours_access_allowlisted": ({}, dict(start_hour=8, end_hour=18, timezone="UTC")),
    "off_hours_outside_maintenance": ({}, dict(start_hour=8, end_hour=18, timezone="UTC")),
    "escalations_outside_maintenance": ({}, dict(lookback_days=14, admin_keyword="ADMIN")),
    "escalation_then_sensitive_access": ({}, dict(lookback_days=14, admin_keyword="ADMIN",
                                                  follow_hours=24)),
    "failures_then_export": ({"window_hours": 72, "threshold": 3},
                             dict(window_hours=72, threshold=3, follow_hours=24)),
    "user_activity_profile": ({}, dict(days=30)),
    "department_volume_rollup": ({}, dict(days=30)),
    "load_auth_logs": ({}, {}),
    "load_data_access_logs": ({}, {}),
    "load_permission_audit": ({}, {}),
    "load_users": ({}, {}),
    "load_ip_geolocation": ({}, {}),
    "resolve_account_ids": ({}, {}),
    "load_all_tables": ({}, {}),
    "dedupe_logs": ({}, {}),
    "write_clustered_logs": ({}, {}),
    "upsert_user_directory": ({}, {}),
    "append_auth_logs": ({}, {}),
    "grant_reach": ({}, dict(lookback_days=90, max_hops=10)),
    "shared_address_account_groups": ({}, dict(lookback_days=30, max_users_per_ip=50)),
    "failed_logins_backfill": ({"first_day": "2024-03-01", "last_day": "2024-03-31"},
                               dict(first_day="2024-03-01", last_day="2024-03-31",
                                    window_hours=24, threshold=5)),
    "unusual_volume_backfill": ({"first_day": "2024-03-20", "last_day": "2024-03-31",
                                 "baseline_days": 5, "multiplier": 3},
                                dict(first_day="2024-03-20", last_day="2024-03-31",
                                     baseline_days=5, multiplier=3)),
    "merge_failed_login_findings": ({"first_as_of": "2024-03-20T00:00:00+00:00",
                                     "last_as_of": "2024-03-30T12:00:00+00:00"},
                                    dict(first_as_of="2024-03-20 00:00:00+00",
                                         last_as_of="2024-03-30 12:00:00+00",
                                         window_hours=24, threshold=5)),
}

ALLOWLISTED_USERS = (
    "NOT EXISTS (SELECT 1 FROM allowlist a WHERE a.kind = 'user'"
    " AND a.value = data_access_logs.user_id AND a.added_ts <= TIMESTAMPTZ '{as_of}'"
    " AND (a.expires_ts IS NULL OR a.expires_ts > TIMESTAMPTZ '{as_of}'))"
)

VOLUME_CASES = {
    "unusual_data_volume": ("user_id", "TRUE"),
    "volume_by_operation": ("user_id, operation_type", "TRUE"),
    "sensitive_volume_alerts": ("user_id", "is_sensitive"),
    "unusual_volume_allowlisted": ("user_id", ALLOWLISTED_USERS.replace("{as_of}", AS_OF)),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(VOLUME_CASES))
@pytest.mark.parametrize("baseline_days,multiplier", [(30, 10), (2, "1.5")])
def test_volume_matches_sql(spark, scale, name, baseline_days, multiplier):
    folder = data_dir(scale)
    keys, row_filter = VOLUME_CASES[name]
    df = getattr(jobs, name)(spark, folder, as_of=AS_OF, baseline_days=baseline_days,
                             multiplier=multiplier)
    sql = render("volume_comparison", as_of=AS_OF, keys=keys, row_filter=row_filter,
                 baseline_days=baseline_days, multiplier=multiplier)
    assert_same_rows(df, duck(folder), sql)
