"""Data-access detections over ``data_access_logs``.

Volume comparisons share one plan: a single scan bounded by the baseline
start and the end of ``as_of``'s UTC day, a partial aggregate per (group,
day) and a second per group. Both aggregation levels combine map-side, so
a hot service account costs a few partial rows per task, and the
baseline and today's totals come out of the same pass with no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.exact import (
    BYTES,
    as_bytes,
    exceeds_multiple,
    round_half_away_div,
)
from logwarden.functions.params import param, positive_int
from logwarden.functions.timebounds import (
    check_zone,
    local_wall_clock,
    require_utc_session,
    shift,
    since,
    to_instant,
    ts_lit,
    utc_date,
    utc_midnight,
    within,
)

VOLUME_COLUMNS = ["baseline_avg_daily_bytes", "current_day_bytes", "ratio", "alert_flag"]


def _volume_bounds(as_of, baseline_days) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    t = to_instant(as_of)
    days = positive_int(baseline_days, 30, "baseline_days")
    midnight = utc_midnight(t)
    return shift(t, days=-days), midnight, shift(midnight, days=1)


def daily_volume(access: DataFrame, as_of=None, baseline_days=30,
                 keys=("user_id",)) -> DataFrame:
    """Exact bytes per group and UTC day over ``[as_of - baseline_days, midnight)``.

    The oldest day may be partial. Sums are ``decimal(38,0)``, so values of
    2^63 - 1 bytes never wrap; negative values count as they are.
    """
    require_utc_session(access)
    lo, midnight, _ = _volume_bounds(as_of, baseline_days)
    return (
        access.where(within("ts", lo, midnight))
        .groupBy(*keys, utc_date("ts").alias("day"))
        .agg(F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("total_bytes"))
    )


def volume_baseline(access: DataFrame, as_of=None, baseline_days=30,
                    keys=("user_id",)) -> DataFrame:
    """Active days, total bytes and mean bytes per active day per group."""
    daily = daily_volume(access, as_of, baseline_days, keys)
    return (
        daily.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("active_days"),
             F.sum("total_bytes").cast(BYTES).alias("total_bytes"))
        .withColumn("avg_daily_bytes",
                    round_half_away_div(F.col("total_bytes"), F.col("active_days"), 6))
    )


def current_day_volume(access: DataFrame, as_of=None, keys=("user_id",)) -> DataFrame:
    """Exact bytes per group within the whole UTC day containing ``as_of``."""
    midnight = utc_midnight(to_instant(as_of))
    return (
        access.where(within("ts", midnight, shift(midnight, days=1)))
        .groupBy(*keys)
        .agg(F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("current_day_bytes"))
    )


def volume_parts(access: DataFrame, as_of=None, baseline_days=30,
                 keys=("user_id",)) -> DataFrame:
    """Per group: baseline total ``t``, active days ``n`` and today's total ``c``.

    ``t`` and ``n`` are NULL without baseline rows, ``c`` without today rows.
    """
    require_utc_session(access)
    lo, midnight, end = _volume_bounds(as_of, baseline_days)
    today = midnight.date()
    ts = F.col("ts")
    in_scope = (ts >= ts_lit(min(lo, midnight))) & (ts < ts_lit(end))
    in_baseline = (ts >= ts_lit(lo)) & (ts < ts_lit(midnight))
    in_today = ts >= ts_lit(midnight)
    daily = (
        access.where(in_scope & (in_baseline | in_today))
        .groupBy(*keys, utc_date("ts").alias("day"))
        .agg(F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("bytes"))
    )
    is_today = F.col("day") == F.lit(today)
    return (
        daily.groupBy(*keys)
        .agg(
            F.sum(F.when(~is_today, F.col("bytes"))).cast(BYTES).alias("t"),
            F.count(F.when(~is_today, F.lit(1))).alias("n"),
            F.sum(F.when(is_today, F.col("bytes"))).cast(BYTES).alias("c"),
        )
        .withColumn("n", F.when(F.col("n") > 0, F.col("n")))
    )


def score_volume(parts: DataFrame, multiplier=10, keys=("user_id",)) -> DataFrame:
    """Mean, today's total, ratio and three-valued alert from volume parts.

    * today and a non-zero baseline: ratio ``c / (t / n)`` to 2 places,
      flag ``c > (t / n) * multiplier`` compared exactly;
    * today and no or zero baseline: ratio NULL, flag ``c > 0``;
    * no rows today: ratio and flag NULL.
    """
    m = param(multiplier, 10)
    t, n, c = F.col("t"), F.col("n"), F.col("c")
    has_today = c.isNotNull()
    has_base = t.isNotNull() & (t != F.lit(0).cast(BYTES))
    zero = F.lit(0).cast(BYTES)
    return parts.select(
        *keys,
        F.coalesce(round_half_away_div(t, n, 6), zero.cast("decimal(38,6)"))
        .alias("baseline_avg_daily_bytes"),
        F.coalesce(c, zero).alias("current_day_bytes"),
        F.when(has_today & has_base, round_half_away_div(c * n.cast(BYTES), t, 2))
        .cast("decimal(38,2)").alias("ratio"),
        F.when(has_today & has_base, exceeds_multiple(c, t, n, m))
        .when(has_today, c > zero).alias("alert_flag"),
    )


def sort_volume(df: DataFrame) -> DataFrame:
    """Alerts first (NULL, true, false), then ratio descending, then user."""
    return df.orderBy(F.desc_nulls_first("alert_flag"), F.desc_nulls_last("ratio"),
                      F.asc("user_id"))


def unusual_data_volume(access: DataFrame, as_of=None, baseline_days=30, multiplier=10,
                        sort: bool = True) -> DataFrame:
    """Each user's bytes today against their mean daily bytes over a baseline."""
    out = score_volume(volume_parts(access, as_of, baseline_days), multiplier)
    return sort_volume(out) if sort else out


def volume_by_operation(access: DataFrame, as_of=None, baseline_days=30,
                        multiplier=10) -> DataFrame:
    """The volume comparison per (user, exact operation type)."""
    keys = ("user_id", "operation_type")
    return score_volume(volume_parts(access, as_of, baseline_days, keys), multiplier, keys)


def sensitive_volume_alerts(access: DataFrame, as_of=None, baseline_days=30,
                            multiplier=10) -> DataFrame:
    """The volume comparison over sensitive accesses only."""
    return unusual_data_volume(access.where(F.col("is_sensitive")), as_of,
                               baseline_days, multiplier, sort=False)


# ---------------------------------------------------------------- off hours


def sensitive_access_local(access: DataFrame, as_of=None, timezone="UTC",
                           days: int | None = 7) -> DataFrame:
    """Sensitive accesses with ``ts >= as_of - days`` and their local hour.

    NULL and false sensitivity are out; no upper bound on ``ts``. With
    ``days=None`` there is no age limit either.
    """
    require_utc_session(access)
    zone = check_zone(param(timezone, "UTC"))
    rows = access.where(F.col("is_sensitive"))
    if days is not None:
        rows = rows.where(since("ts", shift(to_instant(as_of), days=-days)))
    local = local_wall_clock("ts", zone)
    return (
        rows
        .withColumn("local_ts", local)
        .withColumn("local_hour", F.hour("local_ts").cast("int"))
    )


def flag_off_hours(df: DataFrame, start_hour=8, end_hour=18) -> DataFrame:
    """True outside ``[start_hour, end_hour)``; every row when start >= end."""
    lo = int(param(start_hour, 8))
    hi = int(param(end_hour, 18))
    h = F.col("local_hour")
    return df.withColumn("is_off_hours", (h < F.lit(lo)) | (h >= F.lit(hi)))


def off_hours_access(access: DataFrame, as_of=None, start_hour=8, end_hour=18,
                     timezone="UTC", sort: bool = True) -> DataFrame:
    """Sensitive accesses of the last 7 days with local hour and off-hours flag."""
    out = (
        flag_off_hours(sensitive_access_local(access, as_of, timezone), start_hour, end_hour)
        .select("user_id", "ts", "resource", F.col("operation_type").alias("operation"),
                "local_hour", "is_off_hours")
    )
    return out.orderBy(F.desc("ts")) if sort else out


def sensitive_access_local_time(access: DataFrame, as_of=None, timezone="UTC") -> DataFrame:
    """Sensitive accesses of the last 7 days with local date and hour."""
    return sensitive_access_local(access, as_of, timezone).select(
        "user_id", "ts", "resource", "operation_type", "bytes_transferred",
        F.to_date("local_ts").alias("local_date"), "local_hour",
    )


# ---------------------------------------------------------------- analytics


def top_exported_resources(access: DataFrame, as_of=None, k=50) -> DataFrame:
    """The ``k`` resources with most bytes read or exported in 7 days.

    Ties by resource ascending, NULL last. The limit is the feature.
    """
    from pyspark.sql import Window

    k = positive_int(k, 50, "k")
    start = shift(to_instant(as_of), days=-7)
    order = [F.desc("total_bytes"), F.asc_nulls_last("resource")]
    top = (
        access.where(since("ts", start) & F.col("operation_type").isin("EXPORT", "READ"))
        .groupBy("resource")
        .agg(F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("total_bytes"),
             F.count_distinct("user_id").alias("distinct_users"),
             F.count(F.lit(1)).alias("access_count"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "resource", "total_bytes", "distinct_users", "access_count")


def daily_totals(access: DataFrame, keys=("user_id",)) -> DataFrame:
    """Exact bytes per group and UTC day over the whole log (NULL ts out)."""
    require_utc_session(access)
    return (
        access.where(F.col("ts").isNotNull())
        .groupBy(*keys, utc_date("ts").alias("day"))
        .agg(F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("total_bytes"))
    )


def daily_volume_zscores(access: DataFrame) -> DataFrame:
    """Each user-day's total in standard deviations from the user's mean.

    Per-user mean and population deviation come from a second small
    aggregate joined back on the user, so no user's days are gathered
    into one window partition.
    """
    daily = daily_totals(access)
    x = F.col("total_bytes").cast("double")
    stats = (daily.groupBy("user_id")
             .agg(F.avg(x).alias("mean_bytes"), F.stddev_pop(x).alias("stddev_bytes"),
                  F.count(F.lit(1)).alias("days")))
    joined = daily.join(stats.withColumnRenamed("user_id", "_user"), F.col("user_id").eqNullSafe(F.col("_user")))
    return joined.select(
        "user_id", "day", "total_bytes", "mean_bytes", "stddev_bytes",
        F.when((F.col("days") > 1) & (F.col("stddev_bytes") != 0),
               (x - F.col("mean_bytes")) / F.col("stddev_bytes")).alias("zscore"),
    )


def daily_volume_quantiles(access: DataFrame, as_of=None, baseline_days=30,
                           accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile of each user's daily totals over the baseline.

    ``percentile_approx`` keeps a bounded summary per group (rank error
    about ``1 / accuracy``) and always returns one of the observed totals.
    """
    daily = daily_volume(access, as_of, baseline_days)
    return (
        daily.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("active_days"),
             F.percentile_approx("total_bytes", 0.5, accuracy).cast(BYTES).alias("p50_bytes"),
             F.percentile_approx("total_bytes", 0.99, accuracy).cast(BYTES).alias("p99_bytes"))
    )


def new_sensitive_resources(access: DataFrame, as_of=None, lookback_days=90) -> DataFrame:
    """Recent sensitive accesses marked as a user's first access to the resource.

    History rows are reduced to a count per (user, resource) before the
    join, so the join input is bounded by distinct pairs.
    """
    t = to_instant(as_of)
    days = positive_int(lookback_days, 90, "lookback_days")
    recent = access.where(F.col("is_sensitive") & since("ts", shift(t, days=-7)))
    history = (
        access.where(within("ts", shift(t, days=-days), shift(t, days=-1)))
        .groupBy("user_id", "resource").agg(F.count(F.lit(1)).alias("history_count"))
    )
    r = recent.alias("r")
    h = history.alias("h")
    joined = r.join(h, (F.col("r.user_id") == F.col("h.user_id"))
                    & (F.col("r.resource") == F.col("h.resource")), "left")
    return joined.select(
        F.col("r.user_id").alias("user_id"), F.col("r.ts").alias("ts"),
        F.col("r.resource").alias("resource"), F.col("r.operation_type").alias("operation_type"),
        F.col("h.history_count").isNull().alias("is_new_resource"),
        F.coalesce(F.col("h.history_count"), F.lit(0)).cast("bigint").alias("history_count"),
    )


def sensitivity_tag_conflicts(access: DataFrame) -> DataFrame:
    """Resources whose accesses carry conflicting sensitivity tags.

    Detections of sensitive access trust each row's ``is_sensitive``; an
    access of a sensitive resource tagged plain (or untagged) escapes them.
    Per resource over the whole log: accesses tagged sensitive, plain and
    untagged (NULL), the latest instant of each non-NULL tag, the usual tag
    (the majority of non-NULL tags, ties counting as sensitive, the safe
    side) and how many accesses differ from it (untagged ones included).
    Only resources with at least two of the three tag states are kept.
    Every figure is a count or maximum, combined map-side, so a hot
    resource costs one partial row per task.
    """
    flag = F.col("is_sensitive")
    per = (
        access.where(F.col("resource").isNotNull())
        .groupBy("resource")
        .agg(F.count(F.lit(1)).alias("accesses"),
             F.count(F.when(flag, 1)).alias("sensitive_accesses"),
             F.count(F.when(~flag, 1)).alias("plain_accesses"),
             F.count(F.when(flag.isNull(), 1)).alias("untagged_accesses"),
             F.max(F.when(flag, F.col("ts"))).alias("last_sensitive_ts"),
             F.max(F.when(~flag, F.col("ts"))).alias("last_plain_ts"))
    )
    usual = F.col("sensitive_accesses") >= F.col("plain_accesses")
    states = sum((F.col(c) > 0).cast("int")
                 for c in ("sensitive_accesses", "plain_accesses", "untagged_accesses"))
    agreeing = F.when(usual, F.col("sensitive_accesses")).otherwise(F.col("plain_accesses"))
    return per.where(states >= 2).select(
        "resource", "accesses", "sensitive_accesses", "plain_accesses", "untagged_accesses",
        usual.alias("usual_sensitive"),
        (F.col("accesses") - agreeing).alias("disagreeing_accesses"),
        "last_sensitive_ts", "last_plain_ts")


def unusual_resource_breadth(access: DataFrame, as_of=None, baseline_days=30, multiplier=5,
                             min_resources=10) -> DataFrame:
    """Accounts touching far more distinct resources today than on usual days.

    Crawling a share or enumerating records shows as breadth, not bytes.
    For each account with accesses in the UTC day of ``as_of``: the distinct
    resources touched that day ``c``; over the baseline
    ``[as_of - baseline_days, midnight)``, the active days ``n`` and the sum
    ``t`` of each day's distinct resources, with the mean ``t / n`` rounded
    half away from zero to 2 places; and how many of today's resources the
    account never touched in the baseline. ``is_unusual`` holds when
    ``c >= min_resources`` and either there is no baseline or
    ``c > (t / n) * multiplier``, compared exactly. Repeated accesses count
    once per resource and day, so the work is bounded by distinct
    (account, resource, day) triples, reduced map-side.
    """
    require_utc_session(access)
    lo, midnight, end = _volume_bounds(as_of, baseline_days)
    m = param(multiplier, 5)
    least = positive_int(min_resources, 10, "min_resources")
    today = midnight.date()
    ts = F.col("ts")
    in_baseline = (ts >= ts_lit(lo)) & (ts < ts_lit(midnight))
    in_today = (ts >= ts_lit(midnight)) & (ts < ts_lit(end))
    touched = (
        access.where((ts >= ts_lit(min(lo, midnight))) & (ts < ts_lit(end))
                     & (in_baseline | in_today)
                     & F.col("user_id").isNotNull() & F.col("resource").isNotNull())
        .select("user_id", "resource", utc_date("ts").alias("day"))
        .distinct()
    )
    is_today = F.col("day") == F.lit(today)
    per_resource = touched.groupBy("user_id", "resource").agg(
        F.count(F.when(~is_today, 1)).alias("base_days"),
        F.max(is_today.cast("int")).alias("today"))
    breadth = per_resource.groupBy("user_id").agg(
        F.sum("base_days").alias("t"),
        F.count(F.when(F.col("today") == 1, 1)).alias("c"),
        F.count(F.when((F.col("today") == 1) & (F.col("base_days") == 0), 1)).alias("unseen"))
    active = (touched.where(~is_today).select("user_id", "day").distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    joined = breadth.where(F.col("c") > 0).join(active, "user_id", "left")
    n, t, c = F.col("n"), F.col("t"), F.col("c")
    return joined.select(
        "user_id", c.alias("today_resources"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("baseline_days"),
        round_half_away_div(t, n, 2).alias("baseline_avg_daily_resources"),
        F.col("unseen").alias("unseen_resources"),
        ((c >= F.lit(least)) & (n.isNull() | exceeds_multiple(c, t, n, m))).alias("is_unusual"))
