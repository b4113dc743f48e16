"""Runnable jobs: each reads the tables of a folder and returns one DataFrame.

A job takes ``(spark, folder)`` plus keyword parameters; ``folder`` holds
the tables as ``<name>.parquet``. Parameters left out, ``None`` or empty
mean their defaults, and ``as_of`` falls back to the session setting
``spark.logwarden.asOf`` (see :mod:`logwarden.sources.session`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.timebounds import to_day, ts_lit
from logwarden.operators import access as A
from logwarden.operators import attacks as AT
from logwarden.operators import correlations as C
from logwarden.operators import graphs as G
from logwarden.operators import investigation as I
from logwarden.operators import logins as L
from logwarden.operators import models as M
from logwarden.operators import networks as N
from logwarden.operators import notifications as NT
from logwarden.operators import permissions as P
from logwarden.operators import quality as Q
from logwarden.operators import rights as R
from logwarden.plans import backfill as B
from logwarden.plans import suite as S
from logwarden.plans import tuning as T
from logwarden.sources import accounts as AC
from logwarden.sources import loaders as LD
from logwarden.sources.schemas import LOG_TABLES
from logwarden.sources.session import new_run_folder, prepare_session, resolve_as_of
from logwarden.sources.store import TableStore
from logwarden.sources.tables import read_table, table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, name, table_path(folder, name))


def _start(spark: SparkSession, as_of):
    prepare_session(spark)
    return resolve_as_of(spark, as_of)


# ---------------------------------------------------------------- detections


def failed_logins(spark: SparkSession, folder: str, as_of=None, window_hours=None,
                  threshold=None) -> DataFrame:
    """Repeated failed logins per user and address, with a severity."""
    t = _start(spark, as_of)
    return L.failed_logins(_read(spark, folder, "auth_logs"), t, window_hours, threshold)


def new_location_logins(spark: SparkSession, folder: str, as_of=None,
                        lookback_days=None) -> DataFrame:
    """Recent successful logins marked new country / new city."""
    t = _start(spark, as_of)
    return L.new_location_logins(_read(spark, folder, "auth_logs"),
                                 _read(spark, folder, "ip_geolocation"), t, lookback_days)


def unusual_data_volume(spark: SparkSession, folder: str, as_of=None, baseline_days=None,
                        multiplier=None) -> DataFrame:
    """Today's bytes per user against the user's daily mean."""
    t = _start(spark, as_of)
    return A.unusual_data_volume(_read(spark, folder, "data_access_logs"), t,
                                 baseline_days, multiplier)


def off_hours_access(spark: SparkSession, folder: str, as_of=None, start_hour=None,
                     end_hour=None, timezone=None) -> DataFrame:
    """Recent sensitive accesses with local hour and off-hours flag."""
    t = _start(spark, as_of)
    return A.off_hours_access(_read(spark, folder, "data_access_logs"), t,
                              start_hour, end_hour, timezone)


def permission_changes(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                       admin_keyword=None) -> DataFrame:
    """Recent permission changes classed LOW, HIGH or ROUTINE."""
    t = _start(spark, as_of)
    return P.permission_changes(_read(spark, folder, "user_permissions_audit"),
                                _read(spark, folder, "users"), t, lookback_days, admin_keyword)


# ---------------------------------------------------------------- stages


def failed_attempt_counts(spark: SparkSession, folder: str, as_of=None,
                          window_hours=None) -> DataFrame:
    """Failures per user and address in the window, no threshold."""
    t = _start(spark, as_of)
    return L.failed_attempt_counts(_read(spark, folder, "auth_logs"), t, window_hours)


def failed_login_severity(spark: SparkSession, folder: str, as_of=None,
                          window_hours=None) -> DataFrame:
    """Every pair with a failure in the window with its severity band."""
    t = _start(spark, as_of)
    return L.failed_login_severity(_read(spark, folder, "auth_logs"), t, window_hours)


def geolocated_logins(spark: SparkSession, folder: str) -> DataFrame:
    """All successful logins with the places of their address."""
    prepare_session(spark)
    return L.geolocated_logins(_read(spark, folder, "auth_logs"),
                               _read(spark, folder, "ip_geolocation"))


def location_history(spark: SparkSession, folder: str, as_of=None,
                     lookback_days=None) -> DataFrame:
    """Distinct addresses per user and place in the history period."""
    t = _start(spark, as_of)
    return L.location_history(_read(spark, folder, "auth_logs"),
                              _read(spark, folder, "ip_geolocation"), t, lookback_days)


def new_region_logins(spark: SparkSession, folder: str, as_of=None,
                      lookback_days=None) -> DataFrame:
    """Recent successful logins marked new region."""
    t = _start(spark, as_of)
    return L.new_region_logins(_read(spark, folder, "auth_logs"),
                               _read(spark, folder, "ip_geolocation"), t, lookback_days)


def daily_volume(spark: SparkSession, folder: str, as_of=None, baseline_days=None) -> DataFrame:
    """Bytes per user and UTC day over the baseline period."""
    t = _start(spark, as_of)
    return A.daily_volume(_read(spark, folder, "data_access_logs"), t, baseline_days)


def volume_baseline(spark: SparkSession, folder: str, as_of=None,
                    baseline_days=None) -> DataFrame:
    """Active days, total and mean daily bytes per user."""
    t = _start(spark, as_of)
    return A.volume_baseline(_read(spark, folder, "data_access_logs"), t, baseline_days)


def current_day_volume(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Bytes per user in the UTC day of ``as_of``."""
    t = _start(spark, as_of)
    return A.current_day_volume(_read(spark, folder, "data_access_logs"), t)


def volume_by_operation(spark: SparkSession, folder: str, as_of=None, baseline_days=None,
                        multiplier=None) -> DataFrame:
    """The volume comparison per user and operation type."""
    t = _start(spark, as_of)
    return A.volume_by_operation(_read(spark, folder, "data_access_logs"), t,
                                 baseline_days, multiplier)


def sensitive_volume_alerts(spark: SparkSession, folder: str, as_of=None, baseline_days=None,
                            multiplier=None) -> DataFrame:
    """The volume comparison on sensitive accesses."""
    t = _start(spark, as_of)
    return A.sensitive_volume_alerts(_read(spark, folder, "data_access_logs"), t,
                                     baseline_days, multiplier)


def sensitive_access_local_time(spark: SparkSession, folder: str, as_of=None,
                                timezone=None) -> DataFrame:
    """Recent sensitive accesses with local date and hour."""
    t = _start(spark, as_of)
    return A.sensitive_access_local_time(_read(spark, folder, "data_access_logs"), t, timezone)


def recent_permission_changes(spark: SparkSession, folder: str, as_of=None,
                              lookback_days=None) -> DataFrame:
    """Audit rows inside the lookback."""
    t = _start(spark, as_of)
    return P.recent_permission_changes(_read(spark, folder, "user_permissions_audit"), t,
                                       lookback_days)


def tag_privileged_changes(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                           admin_keyword=None) -> DataFrame:
    """Recent changes with target level and keyword flag."""
    t = _start(spark, as_of)
    changes = P.recent_permission_changes(_read(spark, folder, "user_permissions_audit"), t,
                                          lookback_days)
    return P.tag_privileged_changes(changes, _read(spark, folder, "users"), admin_keyword)


def privilege_escalations(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                          admin_keyword=None) -> DataFrame:
    """Only the LOW and HIGH rows of the permission-change detection."""
    t = _start(spark, as_of)
    return P.privilege_escalations(_read(spark, folder, "user_permissions_audit"),
                                   _read(spark, folder, "users"), t, lookback_days, admin_keyword)


def routine_changes(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                    admin_keyword=None) -> DataFrame:
    """Only the ROUTINE rows of the permission-change detection."""
    t = _start(spark, as_of)
    return P.routine_changes(_read(spark, folder, "user_permissions_audit"), t,
                             lookback_days, admin_keyword)


def first_time_admin_changes(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                             history_days=None) -> DataFrame:
    """Recent permission changes by admins new to the audit log."""
    t = _start(spark, as_of)
    return P.first_time_admin_changes(_read(spark, folder, "user_permissions_audit"),
                                      _read(spark, folder, "users"), t, lookback_days,
                                      history_days)


def short_lived_grants(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                       max_hours=None) -> DataFrame:
    """Recent grants revoked again within hours, with who did each."""
    t = _start(spark, as_of)
    return P.short_lived_grants(_read(spark, folder, "user_permissions_audit"), t,
                                lookback_days, max_hours)


def permission_changes_enriched(spark: SparkSession, folder: str, as_of=None,
                                lookback_days=None, admin_keyword=None) -> DataFrame:
    """Permission-change rows with admin and target directory attributes."""
    t = _start(spark, as_of)
    return P.permission_changes_enriched(_read(spark, folder, "user_permissions_audit"),
                                         _read(spark, folder, "users"), t, lookback_days,
                                         admin_keyword)


def unknown_target_changes(spark: SparkSession, folder: str, as_of=None,
                           lookback_days=None) -> DataFrame:
    """Recent changes whose target is not in the directory."""
    t = _start(spark, as_of)
    return P.unknown_target_changes(_read(spark, folder, "user_permissions_audit"),
                                    _read(spark, folder, "users"), t, lookback_days)


# ---------------------------------------------------------------- login analytics


def password_spray_sources(spark: SparkSession, folder: str, as_of=None, window_hours=None,
                           min_users=None) -> DataFrame:
    """Addresses whose failures hit many accounts."""
    t = _start(spark, as_of)
    return L.password_spray_sources(_read(spark, folder, "auth_logs"), t, window_hours, min_users)


def success_after_failures(spark: SparkSession, folder: str, as_of=None, window_hours=None,
                           threshold=None) -> DataFrame:
    """Flagged pairs with a later success from the same address."""
    t = _start(spark, as_of)
    return L.success_after_failures(_read(spark, folder, "auth_logs"), t, window_hours, threshold)


def unmapped_login_sources(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Recent success addresses without geolocation."""
    t = _start(spark, as_of)
    return L.unmapped_login_sources(_read(spark, folder, "auth_logs"),
                                    _read(spark, folder, "ip_geolocation"), t)


def hourly_auth_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Login attempts per UTC hour and event type."""
    prepare_session(spark)
    return L.hourly_auth_activity(_read(spark, folder, "auth_logs"))


def rolling_failed_counts(spark: SparkSession, folder: str, window_hours=None) -> DataFrame:
    """Each failure with its rolling count over the preceding window."""
    prepare_session(spark)
    return L.rolling_failed_counts(_read(spark, folder, "auth_logs"), window_hours)


def failed_login_bursts(spark: SparkSession, folder: str, gap_minutes=None,
                        min_failures=None) -> DataFrame:
    """Bursts of failed logins per user and address over the whole log."""
    prepare_session(spark)
    return L.failed_login_bursts(_read(spark, folder, "auth_logs"), gap_minutes, min_failures)


def unusual_off_hours_logins(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                             start_hour=None, end_hour=None, timezone=None,
                             max_share_pct=None) -> DataFrame:
    """Recent off-hours logins by accounts that rarely log in off hours."""
    t = _start(spark, as_of)
    return L.unusual_off_hours_logins(_read(spark, folder, "auth_logs"), t, lookback_days,
                                      start_hour, end_hour, timezone, max_share_pct)


def approx_distinct_users_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct failing accounts per address."""
    prepare_session(spark)
    return L.approx_distinct_users_per_ip(_read(spark, folder, "auth_logs"))


def top_failed_users(spark: SparkSession, folder: str, as_of=None, window_hours=None,
                     k=None) -> DataFrame:
    """Accounts with the most failures in the window."""
    t = _start(spark, as_of)
    return L.top_failed_users(_read(spark, folder, "auth_logs"), t, window_hours, k)


def country_hops(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                 max_hours=None) -> DataFrame:
    """Consecutive logins from different countries too close in time."""
    t = _start(spark, as_of)
    return L.country_hops(_read(spark, folder, "auth_logs"),
                          _read(spark, folder, "ip_geolocation"), t, lookback_days, max_hours)


def dormant_account_logins(spark: SparkSession, folder: str, as_of=None,
                           quiet_days=None) -> DataFrame:
    """Recent logins of accounts quiet for a long period."""
    t = _start(spark, as_of)
    return L.dormant_account_logins(_read(spark, folder, "auth_logs"), t, quiet_days)


def failed_logins_by_country(spark: SparkSession, folder: str, as_of=None,
                             window_hours=None) -> DataFrame:
    """Failures and targeted accounts per source country."""
    t = _start(spark, as_of)
    return L.failed_logins_by_country(_read(spark, folder, "auth_logs"),
                                      _read(spark, folder, "ip_geolocation"), t, window_hours)


def login_address_countries(spark: SparkSession, folder: str, min_bits_v4=None, min_bits_v6=None) -> DataFrame:
    """A country for every login address, from the narrowest network of known ones."""
    prepare_session(spark)
    return N.login_address_countries(_read(spark, folder, "auth_logs"), _read(spark, folder, "ip_geolocation"),
                                     min_bits_v4, min_bits_v6)


# ---------------------------------------------------------------- access analytics


def top_exported_resources(spark: SparkSession, folder: str, as_of=None, k=None) -> DataFrame:
    """Resources with most bytes read or exported in 7 days."""
    t = _start(spark, as_of)
    return A.top_exported_resources(_read(spark, folder, "data_access_logs"), t, k)


def daily_volume_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """User-day totals scored against the user's mean and deviation."""
    prepare_session(spark)
    return A.daily_volume_zscores(_read(spark, folder, "data_access_logs"))


def daily_volume_quantiles(spark: SparkSession, folder: str, as_of=None,
                           baseline_days=None) -> DataFrame:
    """Median and 99th percentile of daily totals per user."""
    t = _start(spark, as_of)
    return A.daily_volume_quantiles(_read(spark, folder, "data_access_logs"), t, baseline_days)


def unusual_resource_breadth(spark: SparkSession, folder: str, as_of=None, baseline_days=None,
                             multiplier=None, min_resources=None) -> DataFrame:
    """Accounts touching far more distinct resources today than usual."""
    t = _start(spark, as_of)
    return A.unusual_resource_breadth(_read(spark, folder, "data_access_logs"), t,
                                      baseline_days, multiplier, min_resources)


def sensitivity_tag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Resources whose accesses disagree on the sensitivity tag."""
    prepare_session(spark)
    return A.sensitivity_tag_conflicts(_read(spark, folder, "data_access_logs"))


def new_sensitive_resources(spark: SparkSession, folder: str, as_of=None,
                            lookback_days=None) -> DataFrame:
    """Recent sensitive accesses marked first access to the resource."""
    t = _start(spark, as_of)
    return A.new_sensitive_resources(_read(spark, folder, "data_access_logs"), t, lookback_days)


# ---------------------------------------------------------------- validation


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every required column of the five tables."""
    prepare_session(spark)
    names = ["auth_logs", "data_access_logs", "user_permissions_audit", "users", "ip_geolocation"]
    return Q.null_violations({n: _read(spark, folder, n) for n in names})


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Values breaking the privilege-level and event-type rules."""
    prepare_session(spark)
    return Q.check_violations(_read(spark, folder, "users"), _read(spark, folder, "auth_logs"))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys of users and ip_geolocation."""
    prepare_session(spark)
    return Q.key_violations(_read(spark, folder, "users"), _read(spark, folder, "ip_geolocation"))


# ---------------------------------------------------------------- controls and sequences


def failed_logins_allowlisted(spark: SparkSession, folder: str, as_of=None, window_hours=None,
                              threshold=None) -> DataFrame:
    """Failed-login findings without allowlisted users or addresses."""
    t = _start(spark, as_of)
    return C.failed_logins_allowlisted(_read(spark, folder, "auth_logs"),
                                       _read(spark, folder, "allowlist"), t, window_hours,
                                       threshold)


def unusual_volume_allowlisted(spark: SparkSession, folder: str, as_of=None,
                               baseline_days=None, multiplier=None) -> DataFrame:
    """Unusual-volume rows without allowlisted users."""
    t = _start(spark, as_of)
    return C.unusual_volume_allowlisted(_read(spark, folder, "data_access_logs"),
                                        _read(spark, folder, "allowlist"), t, baseline_days,
                                        multiplier)


def off_hours_access_allowlisted(spark: SparkSession, folder: str, as_of=None, start_hour=None,
                                 end_hour=None, timezone=None) -> DataFrame:
    """Off-hours access rows without allowlisted users or resources."""
    t = _start(spark, as_of)
    return C.off_hours_access_allowlisted(_read(spark, folder, "data_access_logs"),
                                          _read(spark, folder, "allowlist"), t,
                                          start_hour, end_hour, timezone)


def expired_allowlist_activity(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Activity outside its allowlist entry's active period."""
    t = _start(spark, as_of)
    return C.expired_allowlist_activity(_read(spark, folder, "allowlist"),
                                        _read(spark, folder, "auth_logs"),
                                        _read(spark, folder, "data_access_logs"), t)


def off_hours_outside_maintenance(spark: SparkSession, folder: str, as_of=None,
                                  start_hour=None, end_hour=None, timezone=None) -> DataFrame:
    """Off-hours sensitive accesses not covered by a maintenance window."""
    t = _start(spark, as_of)
    return C.off_hours_outside_maintenance(_read(spark, folder, "data_access_logs"),
                                           _read(spark, folder, "maintenance_windows"), t,
                                           start_hour, end_hour, timezone)


def escalations_outside_maintenance(spark: SparkSession, folder: str, as_of=None,
                                    lookback_days=None, admin_keyword=None) -> DataFrame:
    """Escalations whose admin had no covering maintenance window."""
    t = _start(spark, as_of)
    return C.escalations_outside_maintenance(_read(spark, folder, "user_permissions_audit"),
                                             _read(spark, folder, "users"),
                                             _read(spark, folder, "maintenance_windows"), t,
                                             lookback_days, admin_keyword)


def escalation_then_sensitive_access(spark: SparkSession, folder: str, as_of=None,
                                     lookback_days=None, admin_keyword=None,
                                     follow_hours=None) -> DataFrame:
    """Escalations followed by the target's sensitive accesses."""
    t = _start(spark, as_of)
    return C.escalation_then_sensitive_access(_read(spark, folder, "user_permissions_audit"),
                                              _read(spark, folder, "users"),
                                              _read(spark, folder, "data_access_logs"), t,
                                              lookback_days, admin_keyword, follow_hours)


def failures_then_export(spark: SparkSession, folder: str, as_of=None, window_hours=None,
                         threshold=None, follow_hours=None) -> DataFrame:
    """Flagged failure pairs followed by exports of the user."""
    t = _start(spark, as_of)
    return C.failures_then_export(_read(spark, folder, "auth_logs"),
                                  _read(spark, folder, "data_access_logs"), t, window_hours,
                                  threshold, follow_hours)


def user_activity_profile(spark: SparkSession, folder: str, as_of=None, days=None) -> DataFrame:
    """One investigation row per account over a period."""
    t = _start(spark, as_of)
    return C.user_activity_profile(_read(spark, folder, "auth_logs"),
                                   _read(spark, folder, "data_access_logs"),
                                   _read(spark, folder, "user_permissions_audit"),
                                   _read(spark, folder, "users"), t, days)


def department_volume_rollup(spark: SparkSession, folder: str, as_of=None,
                             days=None) -> DataFrame:
    """Bytes and accesses by department and operation with subtotals."""
    t = _start(spark, as_of)
    return C.department_volume_rollup(_read(spark, folder, "data_access_logs"),
                                      _read(spark, folder, "users"), t, days)


# ---------------------------------------------------------------- loading and layout


def _store(spark: SparkSession, job: str, output: str | None) -> TableStore:
    return TableStore(spark, output or new_run_folder(spark, job))


def _raw_paths(folder: str) -> dict[str, str]:
    return {n: table_path(folder, n) for n in LD.LOAD_ORDER}


def load_auth_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate and load authentication logs into a date-partitioned table."""
    prepare_session(spark)
    return LD.load_table(spark, "auth_logs", table_path(folder, "auth_logs"),
                         _store(spark, "load_auth_logs", output))


def load_data_access_logs(spark: SparkSession, folder: str,
                          output: str | None = None) -> DataFrame:
    """Validate and load data-access logs into a date-partitioned table."""
    prepare_session(spark)
    return LD.load_table(spark, "data_access_logs", table_path(folder, "data_access_logs"),
                         _store(spark, "load_data_access_logs", output))


def load_permission_audit(spark: SparkSession, folder: str,
                          output: str | None = None) -> DataFrame:
    """Validate and load the permission audit log into a date-partitioned table."""
    prepare_session(spark)
    return LD.load_table(spark, "user_permissions_audit",
                         table_path(folder, "user_permissions_audit"),
                         _store(spark, "load_permission_audit", output))


def load_users(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the user directory, rejecting key and privilege-rule breaks."""
    prepare_session(spark)
    return LD.load_table(spark, "users", table_path(folder, "users"),
                         _store(spark, "load_users", output))


def load_ip_geolocation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the address-to-place mapping, rejecting missing or repeated addresses."""
    prepare_session(spark)
    return LD.load_table(spark, "ip_geolocation", table_path(folder, "ip_geolocation"),
                         _store(spark, "load_ip_geolocation", output))


def load_all_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Reload the five tables in one publication; loaded and rejected counts."""
    prepare_session(spark)
    return LD.load_all(spark, _raw_paths(folder), _store(spark, "load_all_tables", output))


def dedupe_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Deduplicated copies of the logs and repeats per table and day."""
    prepare_session(spark)
    return LD.dedupe_logs(spark, _raw_paths(folder), _store(spark, "dedupe_logs", output))


def append_auth_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append each daily delivery of authentication logs exactly once."""
    prepare_session(spark)
    store = _store(spark, "append_auth_logs", output)
    raw = LD.read_raw(spark, "auth_logs", table_path(folder, "auth_logs"))
    return LD.append_deliveries(spark, raw, store)


def write_clustered_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the three logs, rewrite them for lookups, report rows per day."""
    prepare_session(spark)
    store = _store(spark, "write_clustered_logs", output)
    for name in LOG_TABLES:
        valid, _ = LD.split_log(LD.read_raw(spark, name, table_path(folder, name)), name)
        LD.write_clustered(store, name, valid)
    return LD.layout_report(spark, store)


def upsert_user_directory(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the raw user rows into the keyed user dimension."""
    prepare_session(spark)
    store = _store(spark, "upsert_user_directory", output)
    batch = LD.read_raw(spark, "users", table_path(folder, "users"))
    return LD.merge_user_directory(spark, batch, store)


def resolve_account_ids(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write logs with odd account ids replaced by their directory accounts; the spellings found."""
    prepare_session(spark)
    logs = {name: _read(spark, folder, name) for name in LOG_TABLES}
    return AC.resolve_account_ids(logs, _read(spark, folder, "users"), _store(spark, "resolve_account_ids", output))


# ---------------------------------------------------------------- suites and replays


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ["auth_logs", "data_access_logs", "user_permissions_audit", "users",
             "ip_geolocation"]
    return {n: _read(spark, folder, n) for n in names}


def _params(**kwargs) -> S.DetectionParams:
    return S.DetectionParams(**kwargs)


def suite_store(spark: SparkSession, root: str, as_of: dt.datetime) -> TableStore:
    """Where the suite keeps the findings of one instant."""
    return TableStore(spark, f"{root}/as_of={as_of:%Y%m%dT%H%M%S}")


def detection_suite(spark: SparkSession, folder: str, as_of=None, output: str | None = None,
                    **params) -> DataFrame:
    """Run the five detections at one instant, store findings, count rows.

    Findings go under ``<output>/as_of=<instant>``; a rerun at the same
    instant publishes a new version that replaces the old findings.
    """
    t = _start(spark, as_of)
    root = output or new_run_folder(spark, "detection_suite")
    store = suite_store(spark, root, t)
    S.write_findings(S.run_all(_tables(spark, folder), t, _params(**params), sort=False), store)
    return S.findings_report(store)


def unified_alerts(spark: SparkSession, folder: str, as_of=None, output: str | None = None,
                   **params) -> DataFrame:
    """Flagged rows of all detections in one alert table, appended once per instant and parameters."""
    t = _start(spark, as_of)
    store = _store(spark, "unified_alerts", output)
    chosen = _params(**params)
    alerts = S.flagged_rows(_tables(spark, folder), t, chosen)
    run = {"as_of": ts_lit(t), "parameters": F.lit(chosen.label())}
    store.append("alerts", alerts.withColumns(run), f"{t.isoformat()} {chosen.label()}")
    stored = store.read("alerts")
    return stored.where((stored["as_of"] == run["as_of"]) & (stored["parameters"] == run["parameters"])).drop(*run)


def user_risk_summary(spark: SparkSession, folder: str, as_of=None, **params) -> DataFrame:
    """Flagged detection rows rolled up per user."""
    t = _start(spark, as_of)
    return S.user_risk_summary(S.flagged_rows(_tables(spark, folder), t, _params(**params)))


def alert_notifications(spark: SparkSession, folder: str, as_of=None, quiet_hours=None, **params) -> DataFrame:
    """The alerts of all detections, reported once per account and quiet period."""
    t = _start(spark, as_of)
    return NT.alert_notifications(S.flagged_rows(_tables(spark, folder), t, _params(**params)), quiet_hours)


def _log_span(log: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """The first and last instant of a log; the evaluation instant twice if it has none."""
    first, last = log.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    if first is None:
        now = resolve_as_of(log.sparkSession, None)
        return now, now
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return epoch + dt.timedelta(microseconds=first), epoch + dt.timedelta(microseconds=last)


def _default_days(log: DataFrame, first_day, last_day):
    """The given days; where one is left out, the log's first or last."""
    if first_day is not None and last_day is not None:
        return to_day(first_day), to_day(last_day)
    first, last = _log_span(log)
    return (to_day(first_day) if first_day is not None else first.date(),
            to_day(last_day) if last_day is not None else last.date())


def failed_logins_backfill(spark: SparkSession, folder: str, first_day=None, last_day=None,
                           window_hours=None, threshold=None,
                           output: str | None = None) -> DataFrame:
    """Daily failed-login runs replayed over a range of days."""
    prepare_session(spark)
    log = _read(spark, folder, "auth_logs")
    d0, d1 = _default_days(log, first_day, last_day)
    df = B.failed_logins_backfill(log, d0, d1, window_hours,
                                  threshold)
    store = _store(spark, "failed_logins_backfill", output)
    return B.write_daily_findings(store, "failed_logins", df, d0, d1)


def unusual_volume_backfill(spark: SparkSession, folder: str, first_day=None, last_day=None,
                            baseline_days=None, multiplier=None,
                            output: str | None = None) -> DataFrame:
    """Daily unusual-volume runs replayed over a range of days."""
    prepare_session(spark)
    log = _read(spark, folder, "data_access_logs")
    d0, d1 = _default_days(log, first_day, last_day)
    df = B.unusual_volume_backfill(log, d0, d1,
                                   baseline_days, multiplier)
    store = _store(spark, "unusual_volume_backfill", output)
    return B.write_daily_findings(store, "unusual_data_volume", df, d0, d1)


def merge_failed_login_findings(spark: SparkSession, folder: str, first_as_of=None,
                                last_as_of=None, window_hours=None, threshold=None,
                                output: str | None = None) -> DataFrame:
    """Hourly failed-login runs merged into one findings row per pair.

    By default the runs cover the whole log, up to the first hour that sees its last row.
    """
    prepare_session(spark)
    log = _read(spark, folder, "auth_logs")
    h0, h1 = first_as_of, last_as_of
    if h0 is None or h1 is None:
        first, last = _log_span(log)
        h0, h1 = h0 or first, h1 or last + dt.timedelta(hours=1)
    store = _store(spark, "merge_failed_login_findings", output)
    return B.merge_failed_login_findings(log, store, h0, h1,
                                         window_hours, threshold)


def scheduled_detection_runs(spark: SparkSession, folder: str, first_as_of=None,
                             last_as_of=None, output: str | None = None,
                             **params) -> DataFrame:
    """The suite at every whole hour of a period.

    By default the runs cover all three logs, up to the first hour that sees their last row.
    """
    prepare_session(spark)
    tables = _tables(spark, folder)
    h0, h1 = first_as_of, last_as_of
    if h0 is None or h1 is None:
        logs = [df.select("ts") for df in tables.values() if "ts" in df.columns]
        first, last = _log_span(reduce(DataFrame.unionByName, logs))
        h0, h1 = h0 or first, h1 or last + dt.timedelta(hours=1)
    store = _store(spark, "scheduled_detection_runs", output)
    return S.scheduled_runs(tables, store, h0, h1, _params(**params))


def threshold_tuning_report(spark: SparkSession, folder: str, thresholds=T.THRESHOLDS, multipliers=T.MULTIPLIERS) -> DataFrame:
    """Alerts that each candidate setting would have raised over the whole logs."""
    prepare_session(spark)
    auth, access = _read(spark, folder, "auth_logs"), _read(spark, folder, "data_access_logs")
    return T.threshold_tuning_report(auth, access, _default_days(auth, None, None), _default_days(access, None, None),
                                     thresholds, multipliers)


def user_tuned_alerts(spark: SparkSession, folder: str, as_of=None, settings: DataFrame | None = None) -> DataFrame:
    """Alerts with limits of their own for each account, by default those its directory entry suggests."""
    t = _start(spark, as_of)
    if settings is None:
        settings = T.directory_settings(_read(spark, folder, "users"))
    return T.user_tuned_alerts(_tables(spark, folder), settings, t)


# ---------------------------------------------------------------- investigation


def incident_scope(spark: SparkSession, folder: str, as_of=None, window_hours=None, threshold=None,
                   max_users_per_ip=None) -> DataFrame:
    """Accounts an intruder may have reached after a guessed password."""
    t = _start(spark, as_of)
    return I.incident_scope(_read(spark, folder, "auth_logs"), _read(spark, folder, "data_access_logs"),
                            _read(spark, folder, "user_permissions_audit"), t, window_hours, threshold, max_users_per_ip)


def permission_change_evidence(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                               window_hours=None) -> DataFrame:
    """Recent permission changes with ticket, maintenance cover and the admin's last login."""
    t = _start(spark, as_of)
    return I.permission_change_evidence(_read(spark, folder, "user_permissions_audit"), _read(spark, folder, "maintenance_windows"),
                                        _read(spark, folder, "auth_logs"), t, lookback_days, window_hours)


def user_sessions(spark: SparkSession, folder: str, gap_minutes=None) -> DataFrame:
    """Every account's sessions over all three logs."""
    prepare_session(spark)
    return I.user_sessions(_read(spark, folder, "auth_logs"), _read(spark, folder, "data_access_logs"),
                           _read(spark, folder, "user_permissions_audit"), gap_minutes)


def access_rights_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who held which right from when to when."""
    prepare_session(spark)
    return R.access_rights_history(_read(spark, folder, "user_permissions_audit"))


def access_rights_usage(spark: SparkSession, folder: str) -> DataFrame:
    """What accounts did while they held each right."""
    prepare_session(spark)
    return R.access_rights_usage(_read(spark, folder, "user_permissions_audit"), _read(spark, folder, "auth_logs"),
                                 _read(spark, folder, "data_access_logs"))


def coordinated_login_attacks(spark: SparkSession, folder: str, as_of=None, lookback_days=None, min_targets=None,
                              min_overlap=None) -> DataFrame:
    """Addresses that fail on largely the same accounts."""
    t = _start(spark, as_of)
    return AT.coordinated_login_attacks(_read(spark, folder, "auth_logs"), t, lookback_days, min_targets, min_overlap)


# ---------------------------------------------------------------- graphs and models


def shared_address_account_groups(spark: SparkSession, folder: str, as_of=None,
                                  lookback_days=None, max_users_per_ip=None) -> DataFrame:
    """Accounts linked through shared login addresses."""
    t = _start(spark, as_of)
    return G.shared_address_account_groups(_read(spark, folder, "auth_logs"), t, lookback_days,
                                           max_users_per_ip)


def grant_reach(spark: SparkSession, folder: str, as_of=None, lookback_days=None,
                max_hops=None) -> DataFrame:
    """Accounts each admin reaches through chains of grants."""
    t = _start(spark, as_of)
    return G.grant_reach(_read(spark, folder, "user_permissions_audit"), t, lookback_days,
                         max_hops)


def user_behavior_clusters(spark: SparkSession, folder: str, k=None) -> DataFrame:
    """Clusters of accounts with similar login and access habits."""
    prepare_session(spark)
    return M.user_behavior_clusters(_read(spark, folder, "auth_logs"),
                                    _read(spark, folder, "data_access_logs"), k)


def volume_anomaly_model(spark: SparkSession, folder: str, threshold=None) -> DataFrame:
    """Every user-day scored against the user's normal volume and mix."""
    prepare_session(spark)
    return M.volume_anomaly_model(_read(spark, folder, "data_access_logs"), threshold)


def login_failure_forecast(spark: SparkSession, folder: str, history_days=None) -> DataFrame:
    """Daily failure forecasts per account with unexpected days flagged."""
    prepare_session(spark)
    return M.login_failure_forecast(_read(spark, folder, "auth_logs"), history_days)
