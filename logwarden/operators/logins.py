"""Login detections over ``auth_logs`` (and ``ip_geolocation``).

Text is compared exactly: event types, user ids and addresses are never
trimmed or case-folded, so ``'LOGIN_SUCCESS '`` is not a success and a
padded address has no geolocation. Every aggregation runs as a partial
(map-side) aggregate first, which absorbs hot accounts such as a service
account holding a large share of all failures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.params import param, positive_int
from logwarden.functions.skew import tasks_for
from logwarden.functions.timebounds import (
    check_zone,
    local_wall_clock,
    require_utc_session,
    shift,
    since,
    to_instant,
    ts_lit,
    within,
)
from logwarden.sources.schemas import LOGIN_FAILED, LOGIN_SUCCESS

# Severity labels by failure count, highest band first: (minimum count, label).
SEVERITY_BANDS = [(20, "Critical"), (10, "High"), (5, "Medium")]
SEVERITY_DEFAULT = "Informational"

_MICROS_PER_HOUR = 3_600_000_000


def severity_band(count: Column) -> Column:
    """Severity label of a failure count; the first matching band wins."""
    expr = None
    for minimum, label in SEVERITY_BANDS:
        expr = (F.when(count >= minimum, F.lit(label)) if expr is None
                else expr.when(count >= minimum, F.lit(label)))
    return expr.otherwise(F.lit(SEVERITY_DEFAULT))


def failures_since(auth: DataFrame, start) -> DataFrame:
    """Rows whose event type is exactly ``LOGIN_FAILED`` with ``ts >= start``."""
    return auth.where((F.col("event_type") == LOGIN_FAILED) & since("ts", start))


def successes(auth: DataFrame) -> DataFrame:
    """Rows whose event type is exactly ``LOGIN_SUCCESS``."""
    return auth.where(F.col("event_type") == LOGIN_SUCCESS)


def failed_attempt_counts(auth: DataFrame, as_of=None, window_hours=24) -> DataFrame:
    """Failures per (user_id, source_ip) since ``as_of - window_hours``.

    No upper bound: rows after ``as_of`` count too. Successes neither count
    nor reset. NULL keys form their own group.
    """
    hours = positive_int(window_hours, 24, "window_hours")
    start = shift(to_instant(as_of), hours=-hours)
    return (
        failures_since(auth, start)
        .groupBy("user_id", "source_ip")
        .agg(
            F.count(F.lit(1)).alias("failed_count"),
            F.min("ts").alias("first_failed_ts"),
            F.max("ts").alias("last_failed_ts"),
        )
    )


def severity_bands(counts: DataFrame, column: str = "recommended_severity") -> DataFrame:
    """Adds the severity label of ``failed_count``."""
    return counts.withColumn(column, severity_band(F.col("failed_count")))


def failed_logins(auth: DataFrame, as_of=None, window_hours=24, threshold=5,
                  sort: bool = True) -> DataFrame:
    """Repeated failed logins per user and source address, with a severity.

    Keeps pairs with at least ``threshold`` failures since
    ``as_of - window_hours``; newest and largest first.
    """
    n = positive_int(threshold, 5, "threshold")
    out = (
        severity_bands(failed_attempt_counts(auth, as_of, window_hours))
        .where(F.col("failed_count") >= n)
        .select("user_id", "source_ip", "failed_count", "first_failed_ts",
                "last_failed_ts", "recommended_severity")
    )
    if sort:
        out = out.orderBy(F.desc("failed_count"), F.desc("last_failed_ts"))
    return out


def failed_login_severity(auth: DataFrame, as_of=None, window_hours=24) -> DataFrame:
    """Every pair with a failure in the window, its count and severity band."""
    return (
        failed_attempt_counts(auth, as_of, window_hours)
        .select("user_id", "source_ip", "failed_count",
                severity_band(F.col("failed_count")).alias("severity"))
    )


def password_spray_sources(auth: DataFrame, as_of=None, window_hours=24,
                           min_users=10) -> DataFrame:
    """Source addresses whose failures in the window hit many distinct accounts."""
    hours = positive_int(window_hours, 24, "window_hours")
    k = positive_int(min_users, 10, "min_users")
    return (
        failures_since(auth, shift(to_instant(as_of), hours=-hours))
        .groupBy("source_ip")
        .agg(
            F.count_distinct("user_id").alias("distinct_users"),
            F.count(F.lit(1)).alias("failed_count"),
            F.min("ts").alias("first_failed_ts"),
            F.max("ts").alias("last_failed_ts"),
        )
        .where(F.col("distinct_users") >= k)
    )


def success_after_failures(auth: DataFrame, as_of=None, window_hours=24,
                           threshold=5) -> DataFrame:
    """Flagged pairs that later logged in successfully from the same address.

    A success only counts when it is later than the pair's first failure,
    which is itself inside the window, so successes are scanned from the
    window start on. They are reduced to one row per pair and hour before they
    meet the flagged pairs, so a busy pair sends few rows to one task; only
    the hour of the first failure is compared instant by instant.
    """
    hours = positive_int(window_hours, 24, "window_hours")
    start = shift(to_instant(as_of), hours=-hours)
    pair = ["user_id", "source_ip"]
    hour = F.date_trunc("hour", "ts").alias("hour")
    flagged = failed_logins(auth, as_of, hours, threshold, sort=False).select(
        *pair, "failed_count", "first_failed_ts",
        F.date_trunc("hour", "first_failed_ts").alias("first_hour"))
    ok = successes(auth).where(since("ts", start))
    hourly = ok.groupBy(*pair, hour).agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n"))
    instants = ok.groupBy(*pair, hour, "ts").agg(F.count(F.lit(1)).alias("n"))
    later = flagged.join(hourly, pair).where(F.col("hour") > F.col("first_hour"))
    same = (flagged.join(instants.withColumnRenamed("hour", "first_hour"), [*pair, "first_hour"])
            .where(F.col("ts") > F.col("first_failed_ts")))
    found = [*pair, "failed_count", "first_failed_ts"]
    return (
        later.select(*found, "ts", "n").unionByName(same.select(*found, "ts", "n"))
        .groupBy(*found)
        .agg(F.min("ts").alias("first_success_ts"), F.sum("n").alias("successes_after"))
    )


def top_failed_users(auth: DataFrame, as_of=None, window_hours=24, k=20) -> DataFrame:
    """The ``k`` accounts with the most failures in the window (triage view).

    Ties go to the smaller user id. The limit is the feature here; Spark
    plans it as a per-partition top-k followed by one small merge.
    """
    hours = positive_int(window_hours, 24, "window_hours")
    k = positive_int(k, 20, "k")
    order = [F.desc("failed_count"), F.asc("user_id")]
    top = (
        failures_since(auth, shift(to_instant(as_of), hours=-hours))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("failed_count"),
             F.count_distinct("source_ip").alias("distinct_ips"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id", "failed_count", "distinct_ips",
    )


def hourly_auth_activity(auth: DataFrame) -> DataFrame:
    """Login attempts per UTC hour and stored event type, for health monitoring.

    Users and addresses are counted apart, each from its own distinct values per hour: two
    narrow groupings are smaller than one by user and address, which hardly removes a row.
    """
    require_utc_session(auth)
    keys = ["hour_start", "event_type"]
    logins = auth.where(F.col("ts").isNotNull()).withColumn("hour_start", F.date_trunc("hour", "ts"))
    none = F.lit(0).cast("bigint")

    def distinct(column: str) -> DataFrame:
        return logins.groupBy(*keys, F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n")).groupBy(*keys)

    users = distinct("user_id").agg(F.sum("_n").alias("attempts"), F.count("_value").alias("distinct_users")).withColumn("distinct_ips", none)
    addresses = distinct("source_ip").agg(F.count("_value").alias("distinct_ips")).withColumns({"attempts": none, "distinct_users": none})
    return users.unionByName(addresses).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("attempts", "distinct_users", "distinct_ips")])


def approx_distinct_users_per_ip(auth: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct failing accounts per address over the whole log.

    HyperLogLog sketches merge map-side, so a gateway address seen by
    millions of accounts costs one fixed-size sketch per partition. An address
    with few accounts has a sketch of a few bytes. ``rsd`` is the relative
    standard deviation allowed.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.106 / rsd))))  # as a power of two
    account = F.concat(F.lit("u"), "user_id")  # a sketch would skip an empty name
    return (
        auth.where(F.col("event_type") == LOGIN_FAILED)
        .groupBy("source_ip")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(account, registers)).alias("approx_users"),
             F.count(F.lit(1)).alias("failed_count"))
    )


def rolling_failed_counts(auth: DataFrame, window_hours=24) -> DataFrame:
    """Each failure with the failures of its user and address in ``(ts - w, ts]``.

    A failure adds one at its own instant and takes it away one window
    later, so the count is a running sum. Time is cut into buckets one window
    long; a failure still counts at the start of the next bucket and expires inside
    it. Each bucket is summed on its own, which spreads a hot pair over many
    tasks, and the work grows with the rows, not with their square.
    """
    hours = positive_int(window_hours, 24, "window_hours")
    if hours == 0:
        raise ValueError("window_hours must be positive")
    width = hours * _MICROS_PER_HOUR
    t, bucket = F.unix_micros("ts"), F.floor(F.unix_micros("ts") / F.lit(width))
    step = lambda b, at, change, own: F.struct(
        b.alias("b"), at.cast("bigint").alias("at"), F.lit(change).alias("change"), F.lit(own).alias("own"))
    steps = (
        auth.where((F.col("event_type") == LOGIN_FAILED) & F.col("ts").isNotNull())
        .select("user_id", "source_ip", "ts", F.explode(F.array(
            step(bucket, t, 1, True),
            step(bucket + 1, (bucket + 1) * width - 1, 1, False),
            step(bucket + 1, t + width, -1, False))).alias("_s"))
        .select("user_id", "source_ip", "ts", "_s.*")
    )
    frame = (Window.partitionBy("user_id", "source_ip", "b").orderBy("at")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        steps.withColumn("rolling_count", F.sum("change").over(frame))
        .where(F.col("own"))
        .select("user_id", "source_ip", "ts", "rolling_count")
    )


# ---------------------------------------------------------------- locations


def geolocated_logins(auth: DataFrame, geo: DataFrame) -> DataFrame:
    """Successful logins with country, region and city of their address.

    Inner equi-join on the exact address text: unmapped logins drop out, an
    address listed twice yields two rows. The planner chooses the join
    strategy from runtime sizes; adaptive skew handling splits hot
    gateway addresses.
    """
    logins = successes(auth).select("user_id", "ts", "source_ip")
    places = geo.select("ip", "country", "region", "city")
    return (
        logins.join(places, logins["source_ip"] == places["ip"], "inner")
        .select("user_id", "ts", "source_ip", "country", "region", "city")
    )


def _history_pairs(auth: DataFrame, geo: DataFrame, as_of, lookback_days) -> DataFrame:
    """Distinct (user, address, place) of successes in the history period.

    History is ``[as_of - lookback_days, as_of - 1 day)``. Repeated logins are
    reduced to one (user, address) pair before the join, so the join input
    is bounded by distinct pairs, not by login volume.
    """
    days = positive_int(lookback_days, 90, "lookback_days")
    t = to_instant(as_of)
    pairs = (
        successes(auth)
        .where(within("ts", shift(t, days=-days), shift(t, days=-1)))
        .select("user_id", "source_ip")
        .distinct()
    )
    places = geo.select("ip", "country", "region", "city")
    return (
        pairs.join(places, pairs["source_ip"] == places["ip"], "inner")
        .select("user_id", "source_ip", "country", "region", "city")
    )


def location_history(auth: DataFrame, geo: DataFrame, as_of=None, lookback_days=90,
                     keys=("country", "region", "city")) -> DataFrame:
    """Distinct source addresses per user and place in the history period.

    NULL place values group together.
    """
    return (
        _history_pairs(auth, geo, as_of, lookback_days)
        .groupBy("user_id", *keys)
        .agg(F.count_distinct("source_ip").alias("distinct_ips"))
    )


def recent_geolocated_logins(auth: DataFrame, geo: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Geolocated successes with ``ts >= as_of - days`` (no upper bound)."""
    start = shift(to_instant(as_of), days=-days)
    return geolocated_logins(auth.where(since("ts", start)), geo)


def location_novelty(recent: DataFrame, history: DataFrame) -> DataFrame:
    """Flags each recent login as a new country or city against history.

    ``history`` is :func:`location_history` output. The city count is the
    largest over regions sharing the city name. Plain equality means a
    NULL country or city never matches, so it is always new.
    """
    by_city = (history.groupBy("user_id", "country", "city")
               .agg(F.max("distinct_ips").alias("h_count")))
    by_country = (history.where(F.col("country").isNotNull())
                  .select("user_id", "country").distinct()
                  .withColumn("h_country", F.lit(True)))
    r = recent.alias("r")
    c = by_city.alias("c")
    k = by_country.alias("k")
    joined = (
        r.join(c, (F.col("r.user_id") == F.col("c.user_id"))
               & (F.col("r.country") == F.col("c.country"))
               & (F.col("r.city") == F.col("c.city")), "left")
        .join(k, (F.col("r.user_id") == F.col("k.user_id"))
              & (F.col("r.country") == F.col("k.country")), "left")
    )
    return joined.select(
        F.col("r.user_id").alias("user_id"),
        F.col("r.ts").alias("login_ts"),
        F.col("r.source_ip").alias("source_ip"),
        F.col("r.country").alias("country"),
        F.col("r.city").alias("city"),
        F.col("k.h_country").isNull().alias("is_new_country"),
        F.col("c.h_count").isNull().alias("is_new_city"),
        F.coalesce(F.col("c.h_count"), F.lit(0)).cast("bigint").alias("historical_count"),
    )


def new_location_logins(auth: DataFrame, geo: DataFrame, as_of=None, lookback_days=90,
                        sort: bool = True) -> DataFrame:
    """Each successful login of the last 7 days, marked new country / new city."""
    t = to_instant(as_of)
    history = location_history(auth, geo, t, lookback_days)
    out = location_novelty(recent_geolocated_logins(auth, geo, t), history)
    return out.orderBy(F.desc("login_ts")) if sort else out


def new_region_logins(auth: DataFrame, geo: DataFrame, as_of=None,
                      lookback_days=90) -> DataFrame:
    """Each successful login of the last 7 days, marked new region for its user."""
    t = to_instant(as_of)
    history = location_history(auth, geo, t, lookback_days, keys=("country", "region"))
    r = recent_geolocated_logins(auth, geo, t).alias("r")
    h = history.alias("h")
    joined = r.join(h, (F.col("r.user_id") == F.col("h.user_id"))
                    & (F.col("r.country") == F.col("h.country"))
                    & (F.col("r.region") == F.col("h.region")), "left")
    return joined.select(
        F.col("r.user_id").alias("user_id"),
        F.col("r.ts").alias("login_ts"),
        F.col("r.source_ip").alias("source_ip"),
        F.col("r.country").alias("country"),
        F.col("r.region").alias("region"),
        F.col("h.distinct_ips").isNull().alias("is_new_region"),
        F.coalesce(F.col("h.distinct_ips"), F.lit(0)).cast("bigint").alias("historical_count"),
    )


def unmapped_login_sources(auth: DataFrame, geo: DataFrame, as_of=None) -> DataFrame:
    """Addresses of recent successes with no geolocation entry."""
    start = shift(to_instant(as_of), days=-7)
    recent = successes(auth).where(since("ts", start) & F.col("source_ip").isNotNull())
    unmapped = recent.join(geo.select("ip"), recent["source_ip"] == F.col("ip"), "left_anti")
    return (
        unmapped.groupBy("source_ip")
        .agg(F.count(F.lit(1)).alias("logins"),
             F.count_distinct("user_id").alias("distinct_users"),
             F.max("ts").alias("last_login_ts"))
    )


def failed_logins_by_country(auth: DataFrame, geo: DataFrame, as_of=None,
                             window_hours=24) -> DataFrame:
    """Failures and distinct targeted accounts per source country.

    Failures are first reduced to counts per (user, address); the join to
    geolocation then multiplies counts, not rows. Unmapped addresses and
    entries without a country count under country NULL.
    """
    hours = positive_int(window_hours, 24, "window_hours")
    pairs = (
        failures_since(auth, shift(to_instant(as_of), hours=-hours))
        .groupBy("user_id", "source_ip").agg(F.count(F.lit(1)).alias("n"))
    )
    places = geo.select("ip", "country")
    joined = pairs.join(places, pairs["source_ip"] == places["ip"], "left")
    return (
        joined.groupBy("country")
        .agg(F.sum("n").cast("bigint").alias("failed_count"),
             F.count_distinct("user_id").alias("distinct_users"),
             F.count_distinct("source_ip").alias("distinct_ips"))
    )


def dormant_account_logins(auth: DataFrame, as_of=None, quiet_days=30) -> DataFrame:
    """Accounts with a success in the last day after a long quiet period.

    One scan of successes and one aggregation per user: the earliest recent
    login, whether any success fell in the quiet period, and the last
    success before it.
    """
    t = to_instant(as_of)
    quiet = positive_int(quiet_days, 30, "quiet_days")
    recent_start = shift(t, days=-1)
    quiet_start = shift(recent_start, days=-quiet)
    ts = F.col("ts")
    is_recent = ts >= ts_lit(recent_start)
    per_user = (
        successes(auth).where(F.col("user_id").isNotNull() & ts.isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_recent, F.struct(ts.alias("ts"), F.col("source_ip").isNull().alias("no_ip"),
                                             F.col("source_ip").alias("ip"))))
            .alias("first_recent"),
            F.max(F.when((ts >= ts_lit(quiet_start)) & (ts < ts_lit(recent_start)), F.lit(1)))
            .alias("quiet_hit"),
            F.max(F.when(ts < ts_lit(quiet_start), ts)).alias("last_success_before"),
        )
    )
    return (
        per_user.where(F.col("first_recent").isNotNull() & F.col("quiet_hit").isNull())
        .select("user_id",
                F.col("first_recent.ts").alias("first_recent_ts"),
                F.col("first_recent.ip").alias("source_ip"),
                "last_success_before")
    )


def country_hops(auth: DataFrame, geo: DataFrame, as_of=None, lookback_days=7,
                 max_hours=2) -> DataFrame:
    """Consecutive logins of one user from different countries too close in time.

    Logins are ordered per user by (ts, country, address); a hop is a login
    and its immediate predecessor. Only predecessors less than
    ``max_hours`` earlier can be reported, so time is cut into buckets of
    that width: the predecessor lies in the same bucket or is the last
    login of the previous bucket. A hot account is thus sorted in many
    small pieces rather than in one task.
    """
    t = to_instant(as_of)
    days = positive_int(lookback_days, 7, "lookback_days")
    hours = float(param(max_hours, 2))
    if hours <= 0:
        raise ValueError("max_hours must be positive")
    width = int(hours * _MICROS_PER_HOUR)
    country_of_ip = (geo.where(F.col("country").isNotNull())
                     .groupBy("ip").agg(F.min("country").alias("country")))
    logins = (
        successes(auth)
        .where(since("ts", shift(t, days=-days)) & F.col("user_id").isNotNull())
        .select("user_id", "ts", "source_ip").distinct()
    )
    located = (
        logins.join(country_of_ip, logins["source_ip"] == country_of_ip["ip"], "inner")
        .select("user_id", "ts", "source_ip", "country",
                F.floor(F.unix_micros("ts") / F.lit(width)).alias("bucket"))
    )
    order = Window.partitionBy("user_id", "bucket").orderBy("ts", "country", "source_ip")
    login = F.struct("ts", "source_ip", "country")
    with_prev = located.withColumn("prev", F.lag(login).over(order))
    last_of_bucket = (
        located.groupBy("user_id", "bucket")
        .agg(F.max(F.struct("ts", "country", "source_ip")).alias("last"))
        .select("user_id", (F.col("bucket") + 1).alias("bucket"),
                F.struct(F.col("last.ts").alias("ts"), F.col("last.source_ip").alias("source_ip"),
                         F.col("last.country").alias("country")).alias("carried"))
    )
    hops = (
        with_prev.join(last_of_bucket, ["user_id", "bucket"], "left")
        .select("user_id", "ts", "source_ip", "country",
                F.coalesce("prev", "carried").alias("p"))
        .where(F.col("p").isNotNull())
    )
    gap = F.unix_micros("ts") - F.unix_micros(F.col("p.ts"))
    return (
        hops.where((F.col("p.country") != F.col("country")) & (gap < F.lit(width)))
        .select("user_id",
                F.col("p.ts").alias("prev_ts"),
                F.col("p.source_ip").alias("prev_ip"),
                F.col("p.country").alias("prev_country"),
                "ts", "source_ip", "country")
    )


def failed_login_bursts(auth: DataFrame, gap_minutes=30, min_failures=5) -> DataFrame:
    """Bursts of failures per (user, address) separated by quiet gaps.

    A burst is a maximal run of failures each less than ``gap_minutes``
    after the previous one (rows at the same instant share a burst);
    bursts with at least ``min_failures`` rows are kept. NULL users or
    addresses form their own pairs. Rows are merged per hour first, so a
    hot pair is sorted in many small pieces; only the pieces at hour edges
    are merged again per pair.
    """
    from logwarden.functions.intervals import merge_close_intervals

    gap = positive_int(gap_minutes, 30, "gap_minutes") * 60_000_000
    n = positive_int(min_failures, 5, "min_failures")
    pieces = (auth.where((F.col("event_type") == LOGIN_FAILED) & F.col("ts").isNotNull())
              .select("user_id", "source_ip", F.col("ts").alias("start"), F.col("ts").alias("end"),
                      F.lit(1).cast("bigint").alias("n")))
    bursts = merge_close_intervals(pieces, ["user_id", "source_ip"], gap, _MICROS_PER_HOUR, tasks_for(auth.count()))
    return bursts.where(F.col("n") >= n).select(
        "user_id", "source_ip", F.col("start").alias("burst_start"),
        F.col("end").alias("burst_end"), F.col("n").alias("failed_count"))


def unusual_off_hours_logins(auth: DataFrame, as_of=None, lookback_days=90, start_hour=8,
                             end_hour=18, timezone="UTC", max_share_pct=5) -> DataFrame:
    """Recent off-hours logins by accounts that rarely log in off hours.

    Each success of the last 7 days (no upper bound) whose local hour in
    ``timezone`` lies outside ``[start_hour, end_hour)`` comes with the
    account's successes in the history ``[as_of - lookback_days,
    as_of - 7 days)`` and how many of those were off hours too.
    ``is_unusual`` holds when the account has no history or its off-hours
    share is below ``max_share_pct`` percent (compared exactly, in
    integers). The history is one partial aggregate per account, so a
    service account's many logins cost one row per task.
    """
    t = to_instant(as_of)
    days = positive_int(lookback_days, 90, "lookback_days")
    zone = check_zone(param(timezone, "UTC"))
    lo = int(param(start_hour, 8))
    hi = int(param(end_hour, 18))
    pct = positive_int(max_share_pct, 5, "max_share_pct")
    hour = F.hour(local_wall_clock("ts", zone)).cast("int")
    off = (hour < F.lit(lo)) | (hour >= F.lit(hi))
    ok = successes(auth).where(F.col("user_id").isNotNull())
    recent = (ok.where(since("ts", shift(t, days=-7)))
              .select("user_id", "ts", "source_ip", hour.alias("local_hour"), off.alias("_off"))
              .where(F.col("_off")).drop("_off"))
    history = (ok.where(within("ts", shift(t, days=-days), shift(t, days=-7)))
               .groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("history_logins"),
                    F.count(F.when(off, 1)).alias("history_off_hours_logins")))
    joined = recent.join(history, "user_id", "left")
    total = F.coalesce(F.col("history_logins"), F.lit(0))
    offs = F.coalesce(F.col("history_off_hours_logins"), F.lit(0))
    return joined.select(
        "user_id", "ts", "source_ip", "local_hour",
        total.cast("bigint").alias("history_logins"),
        offs.cast("bigint").alias("history_off_hours_logins"),
        ((total == 0) | (offs * F.lit(100) < F.lit(pct) * total)).alias("is_unusual"))
