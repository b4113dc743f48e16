"""Boundary and NULL cases of the detections on small rows built here.

Accounts, addresses and changes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from logwarden.functions.text import contains_pattern
from logwarden.functions.timebounds import check_zone
from logwarden.operators import access as A
from logwarden.operators import logins as L
from logwarden.operators import permissions as P
from logwarden.operators import quality as Q
from logwarden.sources.schemas import SCHEMAS

T = dt.datetime(2024, 3, 30, 12, 0, tzinfo=dt.timezone.utc)
US = dt.timedelta(microseconds=1)


def at(**kw) -> dt.datetime:
    return T - dt.timedelta(**kw)


def auth(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["auth_logs"])


def access(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["data_access_logs"])


def audit(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["user_permissions_audit"])


def users(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["users"])


def geo(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ip_geolocation"])


def failures(user, ip, n, start_minutes=10):
    return [(at(minutes=start_minutes + i), user, ip, "LOGIN_FAILED") for i in range(n)]


# ---------------------------------------------------------------- failed logins


@pytest.mark.parametrize("n,severity", [(4, None), (5, "Medium"), (9, "Medium"), (10, "High"),
                                        (19, "High"), (20, "Critical")])
def test_severity_bands(spark, n, severity):
    rows = L.failed_logins(auth(spark, failures("u", "10.0.0.1", n)), T).collect()
    assert [r.recommended_severity for r in rows] == ([severity] if severity else [])


def test_informational_below_five(spark):
    rows = L.failed_logins(auth(spark, failures("u", "10.0.0.1", 4)), T, threshold=1).collect()
    assert [r.recommended_severity for r in rows] == ["Informational"]


def test_failures_split_over_addresses_do_not_add_up(spark):
    rows = failures("u", "10.0.0.1", 3) + failures("u", "10.0.0.2", 3)
    assert L.failed_logins(auth(spark, rows), T).count() == 0


def test_window_edges_and_rows_after_as_of(spark):
    rows = [(at(hours=24), "u", "a", "LOGIN_FAILED"), (at(hours=24) - US, "u", "a", "LOGIN_FAILED"),
            (T + dt.timedelta(hours=1), "u", "a", "LOGIN_FAILED")]
    got = L.failed_attempt_counts(auth(spark, rows), T).collect()
    assert [r.failed_count for r in got] == [2]


def test_success_does_not_reset_and_text_is_exact(spark):
    rows = failures("u", "a", 20, start_minutes=60) + [
        (at(minutes=30), "u", "a", "LOGIN_SUCCESS"),
        (at(minutes=5), "u", "a", "login_failed"),
        (at(minutes=5), "u", "a", "LOGIN_FAILED "),
        (None, "u", "a", "LOGIN_FAILED"),
    ]
    got = L.failed_logins(auth(spark, rows), T).collect()
    assert [(r.failed_count, r.recommended_severity) for r in got] == [(20, "Critical")]


def test_null_keys_form_their_own_group(spark):
    rows = failures(None, "a", 5) + failures("u", None, 5)
    got = sorted((r.user_id or "-", r.source_ip or "-")
                 for r in L.failed_logins(auth(spark, rows), T).collect())
    assert got == [("-", "a"), ("u", "-")]


# ---------------------------------------------------------------- new locations


PLACES = [("1.1.1.1", "US", "Texas", "Austin"), ("2.2.2.2", "US", "Texas", None),
          ("3.3.3.3", "US", "Texas", "Paris"), ("4.4.4.4", "US", "Maine", "Paris"),
          ("5.5.5.5", "US", "Maine", "Paris"), ("6.6.6.6", None, None, "Nowhere")]


def novelty(spark, rows):
    out = L.new_location_logins(auth(spark, rows), geo(spark, PLACES), T).collect()
    return [(r.source_ip, r.is_new_country, r.is_new_city, r.historical_count) for r in out]


def test_login_inside_its_own_history(spark):
    assert novelty(spark, [(at(days=3), "u", "1.1.1.1", "LOGIN_SUCCESS")]) == [
        ("1.1.1.1", False, False, 1)]


def test_login_exactly_one_day_old_is_new(spark):
    assert novelty(spark, [(at(days=1), "u", "1.1.1.1", "LOGIN_SUCCESS")]) == [
        ("1.1.1.1", True, True, 0)]


def test_unmapped_address_vanishes(spark):
    assert novelty(spark, [(at(hours=1), "u", " 1.1.1.1", "LOGIN_SUCCESS")]) == []


def test_null_city_and_country_are_always_new(spark):
    rows = [(at(days=3), "u", "2.2.2.2", "LOGIN_SUCCESS"), (at(hours=1), "u", "2.2.2.2", "LOGIN_SUCCESS"),
            (at(days=3), "v", "6.6.6.6", "LOGIN_SUCCESS")]
    got = sorted(novelty(spark, rows))
    assert got == [("2.2.2.2", False, True, 0), ("2.2.2.2", False, True, 0),
                   ("6.6.6.6", True, True, 0)]


def test_same_city_name_in_two_regions_takes_the_largest_count(spark):
    rows = [(at(days=5), "u", "3.3.3.3", "LOGIN_SUCCESS"), (at(days=5), "u", "4.4.4.4", "LOGIN_SUCCESS"),
            (at(days=6), "u", "5.5.5.5", "LOGIN_SUCCESS"), (at(hours=2), "u", "3.3.3.3", "LOGIN_SUCCESS")]
    got = [g for g in novelty(spark, rows) if g[0] == "3.3.3.3"]
    assert sorted(got) == [("3.3.3.3", False, False, 2), ("3.3.3.3", False, False, 2)]


def test_sensitivity_tag_conflicts(spark):
    def row(resource, flag, hours):
        return (at(hours=hours), "u", resource, "READ", 1, flag)

    rows = [row("tie", True, 1), row("tie", False, 2),
            row("mostly_plain", False, 1), row("mostly_plain", False, 2),
            row("mostly_plain", True, 3), row("mostly_plain", None, 4),
            row("plain_and_untagged", False, 1), row("plain_and_untagged", None, 2),
            row("clean", True, 1), row("clean", True, 2),
            row("untagged_only", None, 1), row(None, True, 1), row(None, False, 1)]
    out = {r.resource: r for r in A.sensitivity_tag_conflicts(access(spark, rows)).collect()}
    assert sorted(out) == ["mostly_plain", "plain_and_untagged", "tie"]
    assert out["tie"].usual_sensitive and out["tie"].disagreeing_accesses == 1
    m = out["mostly_plain"]
    assert (m.accesses, m.sensitive_accesses, m.plain_accesses, m.untagged_accesses) == (4, 1, 2, 1)
    assert not m.usual_sensitive and m.disagreeing_accesses == 2
    assert m.last_sensitive_ts == at(hours=3).replace(tzinfo=None)
    assert m.last_plain_ts == at(hours=1).replace(tzinfo=None)
    p = out["plain_and_untagged"]
    assert not p.usual_sensitive and p.disagreeing_accesses == 1 and p.last_sensitive_ts is None


def test_resource_breadth_counts_distinct_resources_per_day(spark):
    def row(user, resource, when):
        return (when, user, resource, "READ", 1, False)

    today = [T - dt.timedelta(hours=h) for h in range(1, 4)]
    rows = []
    # "wide": 1 and 2 distinct resources on two baseline days (mean 1.5),
    # then 5 today, two repeated; 5 > 1.5 * 3 and 3 of them are new.
    rows += [row("wide", "r1", at(days=3)), row("wide", "r1", at(days=3, hours=1)),
             row("wide", "r1", at(days=2)), row("wide", "r2", at(days=2))]
    rows += [row("wide", r, today[i % 3]) for i, r in enumerate(["r1", "r2", "r3", "r4", "r5"])]
    rows += [row("wide", "r5", today[0]), row("wide", "r3", today[2])]
    # "edge": mean 2 (two days of 2), 6 today is exactly 3 times: not unusual.
    rows += [row("edge", f"e{i}", at(days=d)) for d in (2, 3) for i in range(2)]
    rows += [row("edge", f"e{i}", today[0]) for i in range(6)]
    # "new": no baseline, 3 today, not below the floor of 3.
    rows += [row("new", f"n{i}", today[1]) for i in range(3)]
    # "few": no baseline and only 2 today, below the floor.
    rows += [row("few", f"f{i}", today[1]) for i in range(2)]
    # "idle": baseline only, no row today; NULL users never count.
    rows += [row("idle", "x", at(days=2)), row(None, "y", today[0])]
    out = {r.user_id: r for r in A.unusual_resource_breadth(
        access(spark, rows), T, baseline_days=30, multiplier=3, min_resources=3).collect()}
    assert sorted(out) == ["edge", "few", "new", "wide"]
    w = out["wide"]
    assert (w.today_resources, w.baseline_days, w.unseen_resources) == (5, 2, 3)
    assert w.baseline_avg_daily_resources == Decimal("1.50") and w.is_unusual
    e = out["edge"]
    assert (e.today_resources, e.baseline_avg_daily_resources, e.is_unusual) == (
        6, Decimal("2.00"), False)
    assert out["new"].is_unusual and out["new"].baseline_avg_daily_resources is None
    assert out["new"].baseline_days == 0 and out["new"].unseen_resources == 3
    assert not out["few"].is_unusual


def test_unusual_off_hours_logins(spark):
    def ok(user, when, ip="10.1.1.1"):
        return (when, user, ip, "LOGIN_SUCCESS")

    night = T.replace(hour=2) - dt.timedelta(days=1)
    rows = [ok("fresh", night)]
    # "steady": 20 history logins, one at night (5%): exactly the limit, not unusual.
    rows += [ok("steady", T.replace(hour=10) - dt.timedelta(days=10 + i)) for i in range(19)]
    rows += [ok("steady", T.replace(hour=3) - dt.timedelta(days=40)), ok("steady", night)]
    # "rare": 21 history logins, one at night (under 5%): unusual.
    rows += [ok("rare", T.replace(hour=10) - dt.timedelta(days=10 + i)) for i in range(20)]
    rows += [ok("rare", T.replace(hour=3) - dt.timedelta(days=40)), ok("rare", night)]
    # Business-hour logins, failures and NULL users are never listed.
    rows += [ok("fresh", T.replace(hour=9)), ok(None, night),
             (night, "fresh", "10.1.1.1", "LOGIN_FAILED")]
    out = {(r.user_id, r.local_hour): r for r in L.unusual_off_hours_logins(
        auth(spark, rows), T, 90, 8, 18, "UTC", 5).collect()}
    assert sorted(out) == [("fresh", 2), ("rare", 2), ("steady", 2)]
    assert out[("fresh", 2)].is_unusual and out[("fresh", 2)].history_logins == 0
    assert not out[("steady", 2)].is_unusual
    assert (out[("steady", 2)].history_logins, out[("steady", 2)].history_off_hours_logins) == (
        20, 1)
    assert out[("rare", 2)].is_unusual
    # In New York the 02:00 UTC login is at 22:00 local; 09:00 UTC is 05:00 local.
    ny = {(r.user_id, r.local_hour) for r in L.unusual_off_hours_logins(
        auth(spark, rows), T, 90, 8, 18, "America/New_York", 5).collect()}
    assert ("fresh", 22) in ny and ("fresh", 5) in ny


def test_first_time_admin_changes(spark):
    def change(admin, target, days_ago):
        return (at(days=days_ago), admin, target, "GRANT ROLE", "ANALYST", None)

    rows = [change("adm_old", "u1", 30), change("adm_old", "u2", 1),
            change("adm_new", "u3", 2), change("adm_new", "u4", 1), change("adm_new", "u4", 1),
            change("adm_ghost", "u5", 3),
            change("adm_dormant", "u6", 400), change("adm_dormant", "u7", 1),
            change(None, "u8", 1)]
    directory = users(spark, [("adm_new", "N", "IT", "admin", 9),
                              ("adm_new", "N", "IT", "admin", 9),
                              ("adm_dormant", "D", "IT", "admin", 9)])
    out = P.first_time_admin_changes(audit(spark, rows), directory, T, 14, 180).collect()
    assert sorted((r.admin_user, r.target_user) for r in out) == [
        ("adm_dormant", "u7"), ("adm_ghost", "u5"), ("adm_new", "u3"), ("adm_new", "u4"),
        ("adm_new", "u4")]
    by_admin = {r.admin_user: r for r in out}
    assert by_admin["adm_new"].admin_recent_changes == 3 and by_admin["adm_new"].admin_in_directory
    assert not by_admin["adm_ghost"].admin_in_directory
    assert by_admin["adm_dormant"].admin_recent_changes == 1


# ---------------------------------------------------------------- volume


def volume(spark, baseline, today, multiplier=10, baseline_days=30):
    rows = [(at(days=2) + dt.timedelta(hours=i), "u", "r", "READ", b, False)
            for i, b in enumerate(baseline)]
    rows += [(T - dt.timedelta(hours=1), "u", "r", "READ", b, False) for b in today]
    out = A.unusual_data_volume(access(spark, rows), T, baseline_days, multiplier).collect()
    return [(r.baseline_avg_daily_bytes, r.current_day_bytes, r.ratio, r.alert_flag) for r in out]


@pytest.mark.parametrize("mean,today,mult,ratio,flag", [
    (100, 1000, 10, "10.00", False), (100, 1001, 10, "10.01", True),
    (100, 115, "1.15", "1.15", False), (200, 201, 10, "1.01", False),
    (10_000_000, 10_049_996, 10, "1.00", False), (10_000_000, 10_050_000, 10, "1.01", False),
])
def test_ratio_rounding_and_strict_flag(spark, mean, today, mult, ratio, flag):
    got = volume(spark, [mean], [today], mult)
    assert got == [(Decimal(mean), Decimal(today), Decimal(ratio), flag)]


def test_huge_byte_counts_do_not_wrap(spark):
    big = 2**63 - 1
    got = volume(spark, [], [big, big])
    assert got == [(Decimal(0), Decimal(2 * big), None, True)]


def test_mean_over_active_days_only(spark):
    rows = [(at(days=3), "u", "r", "READ", 100, False), (at(days=10), "u", "r", "READ", 300, False),
            (T, "u", "r", "READ", 1, False)]
    got = A.unusual_data_volume(access(spark, rows), T).collect()
    assert got[0].baseline_avg_daily_bytes == Decimal(200)


def test_repeating_mean_is_rounded_half_away(spark):
    rows = [(at(days=d), "u", "r", "READ", b, False) for d, b in [(2, 1), (3, 1), (4, 0)]]
    rows.append((T, "u", "r", "READ", 5, False))
    got = A.unusual_data_volume(access(spark, rows), T).collect()[0]
    assert got.baseline_avg_daily_bytes == Decimal("0.666667")
    assert got.ratio == Decimal("7.50")


def test_negative_bytes_round_by_magnitude(spark):
    rows = [(at(days=2), "u", "r", "READ", -3, False), (at(days=3), "u", "r", "READ", -4, False),
            (T, "u", "r", "READ", 7, False)]
    got = A.unusual_data_volume(access(spark, rows), T).collect()[0]
    assert got.baseline_avg_daily_bytes == Decimal("-3.5")
    assert got.ratio == Decimal("-2.00")
    assert got.alert_flag is True


@pytest.mark.parametrize("today,flag", [([0], False), ([1], True)])
def test_no_baseline(spark, today, flag):
    assert volume(spark, [], today) == [(Decimal(0), Decimal(today[0]), None, flag)]


def test_idle_user_has_null_flag_and_sorts_first(spark):
    rows = [(at(days=2), "idle", "r", "READ", 5, False), (T, "busy", "r", "READ", 5, False)]
    got = A.unusual_data_volume(access(spark, rows), T).collect()
    assert [(r.user_id, r.alert_flag) for r in got] == [("idle", None), ("busy", True)]


# ---------------------------------------------------------------- off hours


def test_business_hour_edges(spark):
    day = dt.datetime(2024, 3, 29, tzinfo=dt.timezone.utc)
    times = [day + dt.timedelta(hours=7, minutes=59, seconds=59), day + dt.timedelta(hours=8),
             day + dt.timedelta(hours=17, minutes=59, seconds=59), day + dt.timedelta(hours=18)]
    rows = [(x, "u", "r", "READ", 1, True) for x in times]
    got = A.off_hours_access(access(spark, rows), T).orderBy("ts").collect()
    assert [r.is_off_hours for r in got] == [True, False, False, True]


@pytest.mark.parametrize("zone,hour", [("America/New_York", 3), ("Asia/Kolkata", 13)])
def test_local_hour_with_daylight_saving(spark, zone, hour):
    x = dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc)
    rows = [(x, "u", "r", "READ", 1, True)]
    got = A.off_hours_access(access(spark, rows), dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc),
                             timezone=zone).collect()
    assert got[0].local_hour == hour


def test_night_shift_flags_everything(spark):
    rows = [(at(hours=h), "u", "r", "READ", 1, True) for h in range(24)]
    got = A.off_hours_access(access(spark, rows), T, start_hour=22, end_hour=6).collect()
    assert all(r.is_off_hours for r in got) and len(got) == 24


def test_null_sensitivity_is_left_out(spark):
    rows = [(at(hours=1), "u", "r", "READ", 1, None), (at(hours=1), "u", "r", "READ", 1, False)]
    assert A.off_hours_access(access(spark, rows), T).count() == 0


def test_offsets_are_rejected():
    with pytest.raises(ValueError):
        check_zone("UTC+5")
    assert check_zone("Europe/Berlin") == "Europe/Berlin"


# ---------------------------------------------------------------- permissions


DIRECTORY = [("lvl4", None, None, None, 4), ("lvl5", None, None, None, 5),
             ("nolvl", None, None, None, None)]


def classes(spark, rows, keyword="ADMIN"):
    out = P.permission_changes(audit(spark, rows), users(spark, DIRECTORY), T,
                               admin_keyword=keyword).collect()
    names = {P.LOW_STEPS: "LOW", P.HIGH_STEPS: "HIGH", P.ROUTINE_STEPS: "ROUTINE"}
    return sorted((r.target_user, names[r.recommended_investigation_steps]) for r in out)


def test_level_decides_low_or_high(spark):
    rows = [(at(hours=i + 1), "adm", u, "GRANT ROLE", "DB_ADMIN", None)
            for i, u in enumerate(["lvl4", "lvl5", "nolvl", "stranger"])]
    assert classes(spark, rows) == [("lvl4", "LOW"), ("lvl5", "HIGH"), ("nolvl", "LOW"),
                                    ("stranger", "LOW")]


def test_wildcards_in_keyword(spark):
    rows = [(at(hours=1), "adm", "lvl4", "REVOKE ROLE", "DB_ADMIN", None)]
    assert classes(spark, rows, keyword="ad_in") == [("lvl4", "LOW")]
    assert contains_pattern("a\\dmin") == "%admin%"
    assert contains_pattern("100\\%") == "%100\\%%"


def test_escalation_with_null_object_is_also_routine(spark):
    rows = [(at(hours=1), "adm", "lvl4", "GRANT ROLE", None, "temporary admin rights")]
    assert classes(spark, rows) == [("lvl4", "LOW"), ("lvl4", "ROUTINE")]


def test_near_repeat_of_an_escalation_is_dropped(spark):
    rows = [(at(hours=1), "adm", "lvl4", "GRANT ROLE", "ROLE_1", "admin rights"),
            (at(hours=1), "adm", "lvl4", "GRANT ROLE", "ROLE_1", "ticket 7")]
    assert classes(spark, rows) == [("lvl4", "LOW")]


def test_plain_change_with_nulls_is_routine(spark):
    rows = [(at(hours=1), "adm", "lvl4", "GRANT ROLE", None, None)]
    assert classes(spark, rows) == [("lvl4", "ROUTINE")]


def test_duplicate_directory_rows_multiply_escalations(spark):
    directory = users(spark, [("dup", None, None, None, 1), ("dup", None, None, None, 9)])
    rows = [(at(hours=1), "adm", "dup", "GRANT ADMIN OPTION", "R", None)]
    out = P.privilege_escalations(audit(spark, rows), directory, T).collect()
    assert sorted(r.privilege_level for r in out) == [1, 9]


# ---------------------------------------------------------------- validation


def test_violations_are_reported(spark):
    a = auth(spark, [(None, "u", "a", "LOGIN_FAILED"), (T, "u", "a", "LOGOUT"), (T, "u", "a", None)])
    u = users(spark, [("x", None, None, None, -1), ("y", None, None, None, None)])
    g = geo(spark, [("1.1.1.1", "US", None, None), ("1.1.1.1", "DE", None, None)])
    checks = sorted(tuple(r) for r in Q.check_violations(u, a).collect())
    assert checks == [("auth_logs", "event_type_allowed", "LOGOUT", 1),
                      ("users", "privilege_level_nonnegative", "-1", 1)]
    keys = [tuple(r) for r in Q.key_violations(u, g).collect()]
    assert keys == [("ip_geolocation", "1.1.1.1", 2)]
    nulls = {(r.table_name, r.column_name): r.null_rows
             for r in Q.null_counts(a, "auth_logs").collect()}
    assert nulls[("auth_logs", "ts")] == 1 and nulls[("auth_logs", "event_type")] == 1


# ---------------------------------------------------------------- empty inputs


def test_empty_inputs_give_empty_results_with_full_schema(spark):
    a, d, p = auth(spark, []), access(spark, []), audit(spark, [])
    u, g = users(spark, []), geo(spark, [])
    results = [L.failed_logins(a, T), L.new_location_logins(a, g, T),
               A.unusual_data_volume(d, T), A.off_hours_access(d, T),
               P.permission_changes(p, u, T)]
    widths = [6, 8, 5, 6, 6]
    for df, width in zip(results, widths):
        assert df.count() == 0 and len(df.columns) == width


def test_database_settings_placeholders_are_refused():
    from logwarden.sources.database import check_settings

    # Made-up connection settings for the test.
    with pytest.raises(ValueError):
        check_settings({"url": "jdbc:postgresql://<HOST>:5432/<DATABASE>", "table": "auth_logs"})
    with pytest.raises(ValueError):
        check_settings({"url": "jdbc:postgresql://db:5432/logs", "table": "auth_logs",
                        "password": "<PASSWORD>"})
    with pytest.raises(ValueError):
        check_settings({"table": "auth_logs"})
    ok = {"url": "jdbc:postgresql://db:5432/logs", "table": "auth_logs", "user": "reader"}
    assert check_settings(ok) == ok
