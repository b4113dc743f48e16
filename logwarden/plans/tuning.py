"""Choosing limits: what each candidate would have raised, and detections with limits per account."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.exact import BYTES, as_bytes, exceeds_multiple
from logwarden.functions.timebounds import since, shift, to_instant, ts_lit
from logwarden.operators import access as A
from logwarden.operators import logins as L
from logwarden.plans import backfill as B
from logwarden.sources.session import cut_lineage

THRESHOLDS = (3, 5, 10, 20, 50)
MULTIPLIERS = (2, 5, 10, 20, 50)
SETTING = "decimal(12,2)"


# ---------------------------------------------------------------- one replay for all settings


def threshold_tuning_report(auth: DataFrame, access: DataFrame, auth_days: tuple[dt.date, dt.date],
                            access_days: tuple[dt.date, dt.date], thresholds=THRESHOLDS, multipliers=MULTIPLIERS) -> DataFrame:
    """Alerts of the failed-login and the volume detection for every candidate setting.

    Each log is replayed once. A finding is then copied to the settings it passes, so further
    settings cost no further replay. A volume alert counts only where the user has a
    baseline, since no multiplier changes the others. Settings without alerts have zeros.
    """
    value = lambda setting: F.lit(Decimal(str(setting))).cast(SETTING)

    def passed(rows: DataFrame, detection: str, tests: dict) -> DataFrame:
        settings = F.array(*[F.when(test, value(s)) for s, test in tests.items()])
        return rows.select(F.lit(detection).alias("detection"), F.explode(F.array_compact(settings)).alias("setting"), "user_id", "run_date")

    failures = B.failed_logins_backfill(auth, *auth_days, threshold=min(thresholds))
    has_base = F.col("c").isNotNull() & (F.col("t") != F.lit(0).cast(BYTES))
    volumes = B.daily_volume_parts(access, *access_days).where(has_base)
    alerts = passed(failures, "failed_logins", {n: F.col("failed_count") >= n for n in thresholds}).unionByName(
        passed(volumes, "unusual_data_volume", {m: exceeds_multiple(F.col("c"), F.col("t"), F.col("n"), m) for m in multipliers}))
    key = ["detection", "setting"]
    counted = cut_lineage(alerts.groupBy(*key, "user_id", "run_date").agg(F.count(F.lit(1)).alias("_n")))
    days = counted.groupBy(*key, "run_date").agg(F.sum("_n").alias("_n")).groupBy(*key).agg(
        F.sum("_n").alias("alerts"), F.count(F.lit(1)).alias("alert_days"), F.max("_n").alias("max_daily_alerts"))
    users = counted.select(*key, "user_id").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("distinct_users"))
    asked = [("failed_logins", Decimal(str(n))) for n in thresholds] + [("unusual_data_volume", Decimal(str(m))) for m in multipliers]
    settings = auth.sparkSession.createDataFrame(asked, f"detection string, setting {SETTING}")
    return settings.join(days, key, "left").join(users, key, "left").select(
        *key, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("alerts", "alert_days", "distinct_users", "max_daily_alerts")])


# ---------------------------------------------------------------- limits per account


def directory_settings(users: DataFrame) -> DataFrame:
    """Settings that directory entries suggest; NULL leaves a detection's default.

    Service accounts (``svc_``) fail and move data in bulk, so they get high limits; accounts with a
    privilege level of 5 or more get strict ones; the support department works in Tokyo.
    """
    service = F.col("user_id").startswith("svc_")
    strict = ~service & (F.col("_level") >= 5)
    known = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max("privilege_level").alias("_level"), F.max(F.col("department") == "Support").alias("_support"))
    return known.select(
        "user_id", F.when(strict, 72).alias("window_hours"), F.when(service, 50).when(strict, 3).alias("threshold"),
        F.when(strict, 120).alias("lookback_days"), F.when(service, 50).when(strict, 5).cast(SETTING).alias("multiplier"),
        F.when(F.col("_support"), "Asia/Tokyo").alias("timezone"))


def user_tuned_alerts(tables: dict[str, DataFrame], settings: DataFrame, as_of=None) -> DataFrame:
    """Flagged rows of four detections that judge each account by its own settings.

    ``settings`` has one row per ``user_id`` with ``window_hours, threshold, lookback_days, multiplier,
    timezone``; a NULL value, or no row, means the default. The widest window of all accounts bounds
    the scan; each account's own window is applied after its settings are joined, and the
    detections' stages then run unchanged.
    """
    t = to_instant(as_of)
    settings = cut_lineage(settings)
    widest = settings.agg(F.max("window_hours"), F.max("lookback_days")).first()
    hours, days = max(24, widest[0] or 0), max(90, widest[1] or 0)
    auth, access = tables["auth_logs"], tables["data_access_logs"]

    def with_own(rows: DataFrame, column: str, default) -> DataFrame:
        return rows.join(settings.select("user_id", F.col(column).alias("_own")), "user_id", "left").withColumn(
            "_own", F.coalesce("_own", F.lit(default)))

    def own_window(rows: DataFrame, column: str, default: int, unit_hours: int) -> DataFrame:
        start = ts_lit(t) - F.make_dt_interval(F.lit(0), (F.col("_own") * unit_hours).cast("int"))
        return with_own(rows, column, default).where(F.col("ts") >= start).drop("_own")

    recent_failures = own_window(L.failures_since(auth, shift(t, hours=-hours)), "window_hours", 24, 1)
    failed = with_own(L.failed_attempt_counts(recent_failures, t, hours), "threshold", 5).where(F.col("failed_count") >= F.col("_own"))
    known_logins = own_window(L.successes(auth).where(since("ts", shift(t, days=-days))), "lookback_days", 90, 24)
    places = L.location_novelty(L.recent_geolocated_logins(auth, tables["ip_geolocation"], t),
                                L.location_history(known_logins, tables["ip_geolocation"], t, days))
    volumes = with_own(A.volume_parts(access, t), "multiplier", Decimal("10.00"))
    c, base, times = F.col("c"), F.col("t") != F.lit(0).cast(BYTES), (F.col("_own") * 100).cast(BYTES)
    above = F.when(F.coalesce(base, F.lit(False)), c * as_bytes(F.col("n")) * F.lit(100).cast(BYTES) > F.col("t") * times).otherwise(
        c > F.lit(0).cast(BYTES))
    sensitive = with_own(A.sensitive_access_local(access, t), "timezone", "UTC").withColumn(
        "local_hour", F.hour(F.convert_timezone(F.lit("UTC"), F.col("_own"), F.col("ts").cast("timestamp_ntz"))))

    found = {"failed_logins": failed.select("user_id", F.col("last_failed_ts").alias("event_ts")),
             "new_location_logins": places.where("is_new_city").select("user_id", F.col("login_ts").alias("event_ts")),
             "unusual_data_volume": volumes.where(above).select("user_id", ts_lit(t).alias("event_ts")),
             "off_hours_access": A.flag_off_hours(sensitive).where("is_off_hours").select("user_id", F.col("ts").alias("event_ts"))}
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("detection"), "user_id", "event_ts") for name, df in found.items()])
