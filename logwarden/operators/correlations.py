"""Detections that combine logs, the allowlist and maintenance windows.

The allowlist is a small control table: it is broadcast only after its
size is checked. Maintenance windows and logs meet in ordinary equi-joins
with a time condition; the planner picks the strategy from runtime sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.exact import BYTES, as_bytes
from logwarden.functions.intervals import interval_join
from logwarden.functions.params import positive_int
from logwarden.functions.timebounds import shift, since, to_instant, ts_lit, within
from logwarden.operators import access as A
from logwarden.operators import logins as L
from logwarden.operators import permissions as P

_MICROS_PER_HOUR = 3_600_000_000


# ---------------------------------------------------------------- allowlist


def active_allowlist(allowlist: DataFrame, as_of, kind: str) -> DataFrame:
    """Distinct values of entries of ``kind`` active at ``as_of``."""
    t = ts_lit(to_instant(as_of))
    active = (
        allowlist.where((F.col("kind") == kind) & (F.col("added_ts") <= t)
                        & (F.col("expires_ts").isNull() | (F.col("expires_ts") > t)))
        .select(F.col("value").alias("_allowed")).distinct()
    )
    return active


def failed_logins_allowlisted(auth: DataFrame, allowlist: DataFrame, as_of=None,
                              window_hours=24, threshold=5) -> DataFrame:
    """Failed-login findings minus pairs whose user or address is allowlisted."""
    t = to_instant(as_of)
    found = L.failed_logins(auth, t, window_hours, threshold, sort=False)
    users = active_allowlist(allowlist, t, "user")
    ips = active_allowlist(allowlist, t, "ip")
    kept = (found.join(users, found["user_id"] == users["_allowed"], "left_anti")
            .join(ips, found["source_ip"] == ips["_allowed"], "left_anti"))
    return kept.orderBy(F.desc("failed_count"), F.desc("last_failed_ts"))


def unusual_volume_allowlisted(access: DataFrame, allowlist: DataFrame, as_of=None,
                               baseline_days=30, multiplier=10) -> DataFrame:
    """Unusual-volume rows minus allowlisted users."""
    t = to_instant(as_of)
    scored = A.unusual_data_volume(access, t, baseline_days, multiplier, sort=False)
    users = active_allowlist(allowlist, t, "user")
    return A.sort_volume(scored.join(users, scored["user_id"] == users["_allowed"], "left_anti"))


def off_hours_access_allowlisted(access: DataFrame, allowlist: DataFrame, as_of=None,
                                 start_hour=8, end_hour=18, timezone="UTC") -> DataFrame:
    """Off-hours access rows minus those whose user or resource is allowlisted.

    Resource entries cover exact resource paths, such as a backup share a
    scheduled job reads at night.
    """
    t = to_instant(as_of)
    rows = A.off_hours_access(access, t, start_hour, end_hour, timezone, sort=False)
    users = active_allowlist(allowlist, t, "user")
    resources = active_allowlist(allowlist, t, "resource")
    kept = (rows.join(users, rows["user_id"] == users["_allowed"], "left_anti")
            .join(resources, rows["resource"] == resources["_allowed"], "left_anti"))
    return kept.orderBy(F.desc("ts"))


def expired_allowlist_activity(allowlist: DataFrame, auth: DataFrame, access: DataFrame,
                               as_of=None) -> DataFrame:
    """Activity an entry would have hidden, outside the entry's active period.

    The join is planned from the allowlist's size at run time: a small one is
    broadcast into each log scan, and a skewed shuffle join is split.
    """
    t = ts_lit(to_instant(as_of))
    entries = allowlist.select("entry_id", "kind", F.col("value").alias("_value"), "added_ts", "expires_ts")

    def outside(log: DataFrame, log_name: str, kind: str, column: str) -> DataFrame:
        e = entries.where(F.col("kind") == kind)
        rows = log.where(F.col("ts") < t).select("ts", F.col(column).alias("_match"))
        joined = rows.join(e, rows["_match"] == e["_value"], "inner").where(
            (F.col("ts") < F.col("added_ts"))
            | (F.col("expires_ts").isNotNull() & (F.col("ts") >= F.col("expires_ts"))))
        return (joined.groupBy("entry_id")
                .agg(F.count(F.lit(1)).alias("rows_outside"), F.max("ts").alias("last_ts"))
                .select("entry_id", F.lit(log_name).alias("log_name"), "rows_outside", "last_ts"))

    parts = [
        outside(auth, "auth_logs", "user", "user_id"),
        outside(auth, "auth_logs", "ip", "source_ip"),
        outside(access, "data_access_logs", "user", "user_id"),
        outside(access, "data_access_logs", "resource", "resource"),
    ]
    merged = reduce(DataFrame.unionByName, parts)
    return (merged.groupBy("entry_id", "log_name")
            .agg(F.sum("rows_outside").cast("bigint").alias("rows_outside"),
                 F.max("last_ts").alias("last_ts")))


# ---------------------------------------------------------------- maintenance


def not_covered(rows: DataFrame, windows: DataFrame, user_col: str, ts_col: str = "ts") -> DataFrame:
    """Rows that no maintenance window of the same user covers.

    A window covers ``start_ts <= ts < end_ts``; a NULL end is open-ended and
    a window ending before it starts covers nothing.
    """
    w = windows.select(F.col("user_id").alias("_w_user"), F.col("start_ts").alias("_w_start"),
                       F.col("end_ts").alias("_w_end"))
    cond = ((rows[user_col] == w["_w_user"]) & (w["_w_start"] <= rows[ts_col])
            & (w["_w_end"].isNull() | (rows[ts_col] < w["_w_end"])))
    return rows.join(w, cond, "left_anti")


def off_hours_outside_maintenance(access: DataFrame, windows: DataFrame, as_of=None,
                                  start_hour=8, end_hour=18, timezone="UTC") -> DataFrame:
    """Off-hours sensitive accesses that no maintenance window covers."""
    flagged = A.off_hours_access(access, as_of, start_hour, end_hour, timezone,
                                 sort=False).where(F.col("is_off_hours"))
    return not_covered(flagged, windows, "user_id").orderBy(F.desc("ts"))


def escalations_outside_maintenance(audit: DataFrame, users: DataFrame, windows: DataFrame,
                                    as_of=None, lookback_days=14,
                                    admin_keyword="ADMIN") -> DataFrame:
    """LOW and HIGH escalations whose admin had no covering maintenance window."""
    changes = P.recent_permission_changes(audit, as_of, lookback_days)
    esc = P.classified_changes(changes, users, admin_keyword).where(F.col("class") != "ROUTINE")
    rows = esc.select("target_user", "action", "object", "admin_user", "ts", "class")
    return not_covered(rows, windows, "admin_user")


# ---------------------------------------------------------------- sequences


def escalation_then_sensitive_access(audit: DataFrame, users: DataFrame, access: DataFrame,
                                     as_of=None, lookback_days=14, admin_keyword="ADMIN",
                                     follow_hours=24) -> DataFrame:
    """Each recent escalation with the target's sensitive accesses that followed.

    Identical escalation rows are joined once and replicated afterwards,
    and the time-bucketed interval join spreads a hot target over tasks.
    """
    t = to_instant(as_of)
    days = positive_int(lookback_days, 14, "lookback_days")
    hours = positive_int(follow_hours, 24, "follow_hours")
    keys = ["target_user", "admin_user", "ts", "action", "object"]
    changes = P.recent_permission_changes(audit, t, days)
    esc = (P.classified_changes(changes, users, admin_keyword)
           .where(F.col("class") != "ROUTINE")
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")))
    sens = (access.where(F.col("is_sensitive") & since("ts", shift(t, days=-days)))
            .select(F.col("user_id").alias("_a_user"), F.col("ts").alias("_a_ts"),
                    F.col("bytes_transferred").alias("_a_bytes")))
    pairs = interval_join(sens, esc, [("_a_user", "target_user")], "_a_ts", "ts",
                          hours * _MICROS_PER_HOUR)
    per_esc = (pairs.groupBy(*keys, "_copies")
               .agg(F.count(F.lit(1)).alias("access_count"),
                    F.min("_a_ts").alias("first_access_ts"),
                    F.sum(as_bytes(F.col("_a_bytes"))).cast(BYTES).alias("total_bytes")))
    return (per_esc.withColumn("_rep", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*keys, "access_count", "first_access_ts", "total_bytes"))


def failures_then_export(auth: DataFrame, access: DataFrame, as_of=None, window_hours=24,
                         threshold=5, follow_hours=24) -> DataFrame:
    """Flagged failure pairs with the user's exports within a day after the last failure."""
    t = to_instant(as_of)
    hours = positive_int(window_hours, 24, "window_hours")
    follow = positive_int(follow_hours, 24, "follow_hours")
    flags = L.failed_logins(auth, t, hours, threshold, sort=False).select(
        "user_id", "source_ip", "failed_count", "last_failed_ts")
    exports = (access.where((F.col("operation_type") == "EXPORT")
                            & since("ts", shift(t, hours=-hours)))
               .select(F.col("user_id").alias("_e_user"), F.col("ts").alias("export_ts"),
                       "resource", "bytes_transferred"))
    pairs = interval_join(exports, flags, [("_e_user", "user_id")], "export_ts",
                          "last_failed_ts", follow * _MICROS_PER_HOUR, end_inclusive=True)
    return pairs.select("user_id", "source_ip", "failed_count", "last_failed_ts", "export_ts",
                        "resource", "bytes_transferred")


# ---------------------------------------------------------------- profiles


def user_activity_profile(auth: DataFrame, access: DataFrame, audit: DataFrame,
                          users: DataFrame, as_of=None, days=30) -> DataFrame:
    """One row per account seen in any log over ``[as_of - days, as_of)``.

    Each log is aggregated per user on its own, the partial rows are
    stacked and summed per user: no wide outer joins of logs.
    """
    t = to_instant(as_of)
    n = positive_int(days, 30, "days")
    lo, hi = shift(t, days=-n), t
    zero = F.lit(0).cast("bigint")
    zbytes = F.lit(0).cast(BYTES)

    def shaped(df, **cols):
        base = {"logins_ok": zero, "logins_failed": zero, "distinct_ips": zero,
                "accesses": zero, "total_bytes": zbytes, "changes_made": zero,
                "changes_received": zero}
        base.update(cols)
        return df.select("user_id", *[c.alias(k) for k, c in base.items()])

    a = (auth.where(within("ts", lo, hi) & F.col("user_id").isNotNull())
         .groupBy("user_id")
         .agg(F.count(F.when(F.col("event_type") == "LOGIN_SUCCESS", 1)).alias("ok"),
              F.count(F.when(F.col("event_type") == "LOGIN_FAILED", 1)).alias("failed"),
              F.count_distinct("source_ip").alias("ips")))
    d = (access.where(within("ts", lo, hi) & F.col("user_id").isNotNull())
         .groupBy("user_id")
         .agg(F.count(F.lit(1)).alias("n"),
              F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("b")))
    recent = audit.where(within("ts", lo, hi))
    made = (recent.where(F.col("admin_user").isNotNull())
            .groupBy(F.col("admin_user").alias("user_id")).agg(F.count(F.lit(1)).alias("m")))
    received = (recent.where(F.col("target_user").isNotNull())
                .groupBy(F.col("target_user").alias("user_id")).agg(F.count(F.lit(1)).alias("r")))
    stacked = reduce(DataFrame.unionByName, [
        shaped(a, logins_ok=F.col("ok"), logins_failed=F.col("failed"), distinct_ips=F.col("ips")),
        shaped(d, accesses=F.col("n"), total_bytes=F.coalesce(F.col("b"), zbytes)),
        shaped(made, changes_made=F.col("m")),
        shaped(received, changes_received=F.col("r")),
    ])
    totals = stacked.groupBy("user_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ["logins_ok", "logins_failed", "distinct_ips", "accesses"]],
        F.sum("total_bytes").cast(BYTES).alias("total_bytes"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["changes_made", "changes_received"]],
    )
    directory = P.unique_users(users).select(F.col("user_id").alias("_u"), "department",
                                             "privilege_level")
    joined = totals.join(directory, totals["user_id"] == directory["_u"], "left")
    return joined.select("user_id", "department", "privilege_level", "logins_ok",
                         "logins_failed", "distinct_ips", "accesses", "total_bytes",
                         "changes_made", "changes_received")


def department_volume_rollup(access: DataFrame, users: DataFrame, as_of=None,
                             days=30) -> DataFrame:
    """Bytes and accesses by department and operation, with subtotals and total.

    Accesses are first reduced per (user, operation); the directory join
    and the rollup then work on those partial rows.
    """
    t = to_instant(as_of)
    n = positive_int(days, 30, "days")
    per_user = (
        access.where(within("ts", shift(t, days=-n), t))
        .groupBy("user_id", "operation_type")
        .agg(F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("b"),
             F.count(F.lit(1)).alias("n"))
    )
    directory = P.unique_users(users).select(F.col("user_id").alias("_u"), "department")
    rows = per_user.join(directory, per_user["user_id"] == directory["_u"], "left")
    rolled = (
        rows.rollup("department", "operation_type")
        .agg(F.sum("b").cast(BYTES).alias("total_bytes"),
             F.sum("n").cast("bigint").alias("access_count"),
             F.count_distinct("user_id").alias("distinct_users"),
             F.grouping_id().alias("_gid"))
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "department", "operation_type",
                         "total_bytes", "access_count", "distinct_users")
