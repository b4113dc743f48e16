"""Properties every result must keep, on the smallest test tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from testtables import data_dir
from logwarden.operators import access as A
from logwarden.operators import correlations as C
from logwarden.operators import logins as L
from logwarden.operators import permissions as P
from logwarden.plans import jobs
from logwarden.sources.tables import read_tables

AS_OF = "2024-03-30T12:00:00+00:00"


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, data_dir("sf0.001"))


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_higher_threshold_gives_subset(tables):
    low = bag(L.failed_logins(tables["auth_logs"], AS_OF, 72, 3))
    high = bag(L.failed_logins(tables["auth_logs"], AS_OF, 72, 6))
    assert not (high - low) and sum(low.values()) >= sum(high.values())


def test_input_order_and_partitioning_change_nothing(tables):
    auth = tables["auth_logs"]
    shuffled = auth.repartition(7).orderBy(F.rand(3))
    assert bag(L.failed_logins(auth, AS_OF, 72, 3)) == bag(L.failed_logins(shuffled, AS_OF, 72, 3))
    d = tables["data_access_logs"]
    assert bag(A.unusual_data_volume(d, AS_OF)) == bag(A.unusual_data_volume(d.repartition(5),
                                                                             AS_OF))


def test_severity_restricted_to_threshold_is_failed_logins(tables):
    sev = L.failed_login_severity(tables["auth_logs"], AS_OF, 72).where("failed_count >= 5")
    fl = L.failed_logins(tables["auth_logs"], AS_OF, 72).drop("first_failed_ts", "last_failed_ts")
    assert bag(sev) == bag(fl)


def test_new_country_implies_new_city_and_city_flag_matches_count(tables):
    rows = L.new_location_logins(tables["auth_logs"], tables["ip_geolocation"], AS_OF).collect()
    assert rows
    for r in rows:
        assert (not r.is_new_country) or r.is_new_city
        assert r.is_new_city == (r.historical_count == 0)


def test_allowlisted_is_subset(tables):
    full = bag(L.failed_logins(tables["auth_logs"], AS_OF, 720, 3))
    kept = bag(C.failed_logins_allowlisted(tables["auth_logs"], tables["allowlist"], AS_OF, 720, 3))
    assert not (kept - full) and sum(kept.values()) < sum(full.values())


def test_off_hours_allowlisted_is_subset(tables):
    access, allow = tables["data_access_logs"], tables["allowlist"]
    full = bag(A.off_hours_access(access, AS_OF))
    kept = bag(C.off_hours_access_allowlisted(access, allow, AS_OF))
    assert not (kept - full) and sum(kept.values()) < sum(full.values())


def test_escalations_are_the_non_routine_rows(tables):
    audit, users = tables["user_permissions_audit"], tables["users"]
    pc = P.permission_changes(audit, users, AS_OF).where(
        F.col("recommended_investigation_steps") != P.ROUTINE_STEPS)
    esc = P.privilege_escalations(audit, users, AS_OF).drop("privilege_level")
    assert bag(pc) == bag(esc)


def test_outside_maintenance_is_subset(tables):
    full = bag(A.off_hours_access(tables["data_access_logs"], AS_OF))
    rest = bag(C.off_hours_outside_maintenance(tables["data_access_logs"],
                                               tables["maintenance_windows"], AS_OF))
    assert not (rest - full)


def test_longer_lookback_gives_superset(tables):
    a = bag(P.recent_permission_changes(tables["user_permissions_audit"], AS_OF, 7))
    b = bag(P.recent_permission_changes(tables["user_permissions_audit"], AS_OF, 30))
    assert not (a - b)


def test_load_counts_cover_every_input_row(spark):
    counts = {r.table_name: r for r in jobs.load_all_tables(spark, data_dir("odd")).collect()}
    raw = read_tables(spark, data_dir("odd"))
    for name, r in counts.items():
        assert r.loaded_rows + r.rejected_rows == raw[name].count()
        assert r.rejected_rows > 0 or name == "user_permissions_audit"


def test_loaded_dimension_keys_are_unique(spark):
    users = jobs.load_users(spark, data_dir("odd"))
    assert users.count() == users.select("user_id").distinct().count()


def test_directory_merge_is_idempotent(spark, scratch_dir):
    first = bag(jobs.upsert_user_directory(spark, data_dir("odd"), output=scratch_dir))
    second = bag(jobs.upsert_user_directory(spark, data_dir("odd"), output=scratch_dir))
    assert first == second


def test_append_rerun_adds_nothing(spark, scratch_dir):
    once = bag(jobs.append_auth_logs(spark, data_dir("sf0.001"), output=scratch_dir))
    twice = bag(jobs.append_auth_logs(spark, data_dir("sf0.001"), output=scratch_dir))
    assert once == twice
    from logwarden.sources.loaders import read_loaded
    from logwarden.sources.store import TableStore
    loaded = read_loaded(TableStore(spark, scratch_dir), "auth_logs")
    assert bag(loaded) == bag(jobs.load_auth_logs(spark, data_dir("sf0.001")))


def test_suite_rerun_replaces_findings(spark, scratch_dir):
    a = bag(jobs.detection_suite(spark, data_dir("sf0.001"), as_of=AS_OF, output=scratch_dir))
    b = bag(jobs.detection_suite(spark, data_dir("sf0.001"), as_of=AS_OF, output=scratch_dir))
    assert a == b
    single = jobs.failed_logins(spark, data_dir("sf0.001"), as_of=AS_OF).count()
    assert dict(k[:2] for k in a)["failed_logins"] == single


def test_unified_alerts_agree_with_the_risk_summary_and_append_once(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = bag(jobs.unified_alerts(spark, folder, as_of=AS_OF, output=scratch_dir))
    again = bag(jobs.unified_alerts(spark, folder, as_of=AS_OF, output=scratch_dir))
    assert first and first == again
    per_detection = Counter()
    for row, n in first.items():
        per_detection[row[0]] += n
    summary = jobs.user_risk_summary(spark, folder, as_of=AS_OF).collect()
    columns = {"failed_logins": "failed_login_alerts", "new_location_logins": "new_location_alerts",
               "unusual_data_volume": "volume_alerts", "off_hours_access": "off_hours_alerts",
               "permission_changes": "escalation_alerts"}
    for detection, column in columns.items():
        assert per_detection[detection] == sum(r[column] for r in summary), detection


def test_unified_alerts_keep_other_parameters_apart(spark, scratch_dir):
    run = lambda **params: bag(jobs.unified_alerts(spark, data_dir("sf0.001"), as_of=AS_OF, output=scratch_dir, **params))
    usual, every = run(), run(threshold=1)
    failures = lambda rows: sum(n for row, n in rows.items() if row[0] == "failed_logins")
    assert failures(every) > failures(usual)
    assert run(threshold=5) == usual  # the default, written out


def test_scheduled_runs_resume_without_redoing_hours(spark, scratch_dir):
    folder = data_dir("sf0.001")
    first = bag(jobs.scheduled_detection_runs(
        spark, folder, first_as_of="2024-03-30T09:00:00+00:00",
        last_as_of="2024-03-30T10:00:00+00:00", output=scratch_dir))
    assert {r[0].hour for r in first} == {9, 10} and len(first) == 10
    extended = bag(jobs.scheduled_detection_runs(
        spark, folder, first_as_of="2024-03-30T09:00:00+00:00",
        last_as_of="2024-03-30T11:00:00+00:00", output=scratch_dir))
    assert not (first - extended) and {r[0].hour for r in extended} == {9, 10, 11}
    eleven = {r[1]: r[2] for r in extended if r[0].hour == 11}
    suite = {r[0]: r[1] for r in jobs.detection_suite(
        spark, folder, as_of="2024-03-30T11:00:00+00:00").collect()}
    assert eleven["failed_logins"] <= suite["failed_logins"]


def test_approximate_distinct_users_within_tolerance(tables):
    auth = tables["auth_logs"]
    approx = {r.source_ip: r.approx_users for r in L.approx_distinct_users_per_ip(auth).collect()}
    exact = {r.source_ip: r.n for r in auth.where(F.col("event_type") == "LOGIN_FAILED")
             .groupBy("source_ip").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for k in exact if abs(approx[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)
    assert all((approx[k] == 0) == (exact[k] == 0) for k in exact)


def test_quantiles_are_observed_totals_with_rank_error_bound(tables):
    d = tables["data_access_logs"]
    q = {r.user_id: r for r in A.daily_volume_quantiles(d, AS_OF).collect()}
    daily = A.daily_volume(d, AS_OF).collect()
    per_user = {}
    for r in daily:
        per_user.setdefault(r.user_id, []).append(r.total_bytes)
    for user, values in per_user.items():
        values.sort()
        n = len(values)
        row = q[user]
        assert row.active_days == n
        for value, p in ((row.p50_bytes, 0.5), (row.p99_bytes, 0.99)):
            assert value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            tol = max(1, 0.01 * n)
            assert min(abs(rk - p * n) for rk in ranks) <= tol + 1
