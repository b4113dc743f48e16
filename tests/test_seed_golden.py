"""Golden results of the five detections on the demo scenario, in output order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import seed
from logwarden.operators import access as A
from logwarden.operators import logins as L
from logwarden.operators import permissions as P
from seed import MIB, T, ago


@pytest.fixture(scope="module")
def t(spark):
    return seed.tables(spark)


def naive(x: dt.datetime) -> dt.datetime:
    return x.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_failed_logins(t):
    rows = L.failed_logins(t["auth_logs"], T).collect()
    assert [tuple(r) for r in rows] == [
        ("bob", "198.51.100.8", 6, naive(ago(hours=5)), naive(ago(minutes=90)), "Medium")]


def test_new_location_logins(t):
    rows = L.new_location_logins(t["auth_logs"], t["ip_geolocation"], T).collect()
    got = [(r.user_id, naive_age(r.login_ts), r.country, r.city, r.is_new_country,
            r.is_new_city, r.historical_count) for r in rows]
    assert got == [
        ("alice", 10, "DE", "Berlin", True, True, 0),
        ("alice", 65, "DE", "Berlin", True, True, 0),
        ("alice", 70, "DE", "Berlin", True, True, 0),
        ("alice", 75, "US", "Austin", False, True, 0),
        ("alice", 90, "US", "Austin", False, True, 0),
        ("carol", 120, "US", "Chicago", True, True, 0),
        ("bob", 360, "US", "New York", True, True, 0),
        ("alice", 1500, "US", "San Francisco", False, False, 1),
        ("alice", 1560, "US", "San Francisco", False, False, 1),
    ]


def naive_age(ts: dt.datetime) -> int:
    return int((naive(T) - ts).total_seconds() // 60)


def test_unusual_data_volume(t):
    rows = A.unusual_data_volume(t["data_access_logs"], T).collect()
    got = [(r.user_id, r.baseline_avg_daily_bytes, r.current_day_bytes, r.ratio, r.alert_flag)
           for r in rows]
    assert got == [
        ("dave", Decimal(1 * MIB), Decimal(0), None, None),
        ("bob", Decimal(3 * MIB), Decimal(58 * MIB), Decimal("19.33"), True),
        ("alice", Decimal(int(1.5 * MIB)), Decimal(25 * MIB), Decimal("16.67"), True),
        ("carol", Decimal(0), Decimal(MIB), None, True),
        ("eve", Decimal(0), Decimal(MIB // 2), None, True),
        ("svc_ci", Decimal(0), Decimal(8 * MIB), None, True),
    ]


def test_off_hours_access(t):
    rows = A.off_hours_access(t["data_access_logs"], T).collect()
    got = [(r.user_id, r.ts.day, r.local_hour, r.is_off_hours) for r in rows]
    assert got == [
        ("bob", 30, 11, False), ("bob", 30, 10, False), ("bob", 30, 9, False),
        ("bob", 30, 8, False), ("bob", 30, 7, True), ("bob", 30, 6, True),
        ("bob", 30, 4, True), ("bob", 30, 2, True), ("carol", 30, 1, True),
        ("bob", 30, 0, True), ("bob", 29, 22, True), ("bob", 29, 20, True),
        ("bob", 29, 18, True), ("dave", 28, 12, False),
    ]


def test_permission_changes(t):
    rows = P.permission_changes(t["user_permissions_audit"], t["users"], T).collect()
    cls = {P.LOW_STEPS: "LOW", P.HIGH_STEPS: "HIGH", P.ROUTINE_STEPS: "ROUTINE"}
    got = [(r.target_user, naive_age(r.ts), cls[r.recommended_investigation_steps])
           for r in rows]
    assert got == [
        ("bob", 30, "LOW"), ("svc_ci", 120, "LOW"), ("bob", 360, "LOW"),
        ("eve", 1440, "ROUTINE"), ("carol", 4320, "HIGH"), ("bob", 11520, "ROUTINE"),
        ("alice", 14400, "ROUTINE"),
    ]
