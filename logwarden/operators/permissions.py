"""Permission-change detection over ``user_permissions_audit`` and ``users``.

Recent changes fall in three classes. An escalation mentions the admin
keyword in its action, object or details; it is LOW when the target's
privilege level is below 5, NULL or unknown, and HIGH otherwise. Every
change is also ROUTINE unless an escalation equals it on ts, admin,
target, action and object, where NULL equals nothing. So an escalation
with a NULL object appears twice, and a plain change that differs from an
escalation only in its details is dropped.

The five-field match is an anti join against the escalations' distinct
five-field keys, reduced map-side first, so repeated copies of one change
never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.intervals import interval_join
from logwarden.functions.params import param, positive_int
from logwarden.functions.text import any_contains, normalized_action
from logwarden.functions.timebounds import shift, since, to_instant, within

# Follow-up sentence for each class of change.
LOW_STEPS = ("Confirm business justification, validate approval chain, "
             "and review admin user session logs.")
HIGH_STEPS = ("Review change ticket and ensure the admin action aligns with "
              "scheduled maintenance.")
ROUTINE_STEPS = ("Documented change: verify against provisioning records and "
                 "correlate with authentication logs.")

# Targets at or above this level make an escalation HIGH.
HIGH_PRIVILEGE_LEVEL = 5

MATCH_FIELDS = ["ts", "admin_user", "target_user", "action", "object"]
AUDIT_COLUMNS = ["ts", "admin_user", "target_user", "action", "object", "details"]
OUTPUT_COLUMNS = ["target_user", "action", "object", "admin_user", "ts",
                  "recommended_investigation_steps"]


def recent_permission_changes(audit: DataFrame, as_of=None, lookback_days=14) -> DataFrame:
    """Audit rows with ``ts >= as_of - lookback_days``, unchanged."""
    days = positive_int(lookback_days, 14, "lookback_days")
    return audit.where(since("ts", shift(to_instant(as_of), days=-days))).select(*AUDIT_COLUMNS)


def keyword_flag(admin_keyword="ADMIN") -> Column:
    """Keyword anywhere in action, object or details, in any letter case."""
    return any_contains(["action", "object", "details"], param(admin_keyword, "ADMIN"))


def _levels(users: DataFrame) -> DataFrame:
    return users.select(F.col("user_id").alias("_uid"),
                        F.col("privilege_level").alias("target_privilege_level"))


def tag_privileged_changes(changes: DataFrame, users: DataFrame,
                           admin_keyword="ADMIN") -> DataFrame:
    """Each change with its target's privilege level and the keyword flag.

    One row per matching users row (one with a NULL level when none).
    """
    tagged = changes.withColumn("has_keyword", keyword_flag(admin_keyword))
    levels = _levels(users)
    return (
        tagged.join(levels, tagged["target_user"] == levels["_uid"], "left")
        .select(*AUDIT_COLUMNS, "target_privilege_level", "has_keyword")
    )


def escalation_class(level: Column) -> Column:
    """'LOW' below the high level or when unknown, else 'HIGH'."""
    return F.when(F.coalesce(level, F.lit(0)) < HIGH_PRIVILEGE_LEVEL, F.lit("LOW")) \
        .otherwise(F.lit("HIGH"))


def steps_for(cls: Column) -> Column:
    """Follow-up sentence of a class name."""
    return (F.when(cls == "LOW", F.lit(LOW_STEPS))
            .when(cls == "HIGH", F.lit(HIGH_STEPS))
            .otherwise(F.lit(ROUTINE_STEPS)))


def tag_keyword(changes: DataFrame, admin_keyword="ADMIN") -> DataFrame:
    """Adds ``has_keyword``: some text field contains the admin keyword."""
    return changes.withColumn("has_keyword", keyword_flag(admin_keyword))


def escalation_rows(tagged: DataFrame, users: DataFrame) -> DataFrame:
    """Escalations joined to the target's level, with their class."""
    esc = tagged.where(F.col("has_keyword"))
    levels = _levels(users)
    return (
        esc.join(levels, esc["target_user"] == levels["_uid"], "left")
        .withColumn("class", escalation_class(F.col("target_privilege_level")))
    )


def routine_rows(tagged: DataFrame) -> DataFrame:
    """Changes no escalation matches on the five fields (all non-NULL).

    The escalations' distinct five-field keys are reduced map-side before
    their shuffle, so many repeated copies of one change cost one key; the
    anti join then keeps every change without an equal key. NULL never
    equals anything, so a change with a NULL field is always routine.
    """
    keys = (tagged.where(F.col("has_keyword"))
            .select(*[F.col(c).alias(f"_m_{c}") for c in MATCH_FIELDS]).distinct())
    cond = [F.col(c) == F.col(f"_m_{c}") for c in MATCH_FIELDS]
    return tagged.join(keys, cond, "left_anti").withColumn("class", F.lit("ROUTINE"))


def privilege_escalations(audit: DataFrame, users: DataFrame, as_of=None, lookback_days=14,
                          admin_keyword="ADMIN") -> DataFrame:
    """Only the LOW and HIGH rows, with the target's level."""
    changes = tag_keyword(recent_permission_changes(audit, as_of, lookback_days), admin_keyword)
    return (
        escalation_rows(changes, users)
        .select("target_user", "action", "object", "admin_user", "ts",
                F.col("target_privilege_level").alias("privilege_level"),
                steps_for(F.col("class")).alias("recommended_investigation_steps"))
    )


def routine_changes(audit: DataFrame, as_of=None, lookback_days=14,
                    admin_keyword="ADMIN") -> DataFrame:
    """The ROUTINE part of the permission-change detection."""
    tagged = tag_keyword(recent_permission_changes(audit, as_of, lookback_days), admin_keyword)
    return routine_rows(tagged).select(
        "target_user", "action", "object", "admin_user", "ts",
        F.lit(ROUTINE_STEPS).alias("recommended_investigation_steps"))


def classified_changes(changes: DataFrame, users: DataFrame, admin_keyword="ADMIN") -> DataFrame:
    """Escalation and routine rows with a ``class`` column and audit fields."""
    tagged = tag_keyword(changes, admin_keyword)
    cols = [*AUDIT_COLUMNS, "class"]
    return escalation_rows(tagged, users).select(*cols).unionByName(
        routine_rows(tagged).select(*cols))


def permission_changes(audit: DataFrame, users: DataFrame, as_of=None, lookback_days=14,
                       admin_keyword="ADMIN", sort: bool = True) -> DataFrame:
    """Recent permission changes as LOW / HIGH escalations and ROUTINE rows."""
    changes = recent_permission_changes(audit, as_of, lookback_days)
    out = classified_changes(changes, users, admin_keyword).select(
        "target_user", "action", "object", "admin_user", "ts",
        steps_for(F.col("class")).alias("recommended_investigation_steps"))
    return out.orderBy(F.desc("ts"), F.asc("target_user")) if sort else out


def unique_users(users: DataFrame) -> DataFrame:
    """Users whose id occurs exactly once; repeated ids are left out."""
    return (
        users.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_copies"),
             F.first("department").alias("department"),
             F.first("role_name").alias("role_name"),
             F.first("privilege_level").alias("privilege_level"))
        .where(F.col("_copies") == 1)
        .drop("_copies")
    )


def permission_changes_enriched(audit: DataFrame, users: DataFrame, as_of=None,
                                lookback_days=14, admin_keyword="ADMIN") -> DataFrame:
    """Permission-change rows with the admin's and target's directory attributes."""
    base = permission_changes(audit, users, as_of, lookback_days, admin_keyword, sort=False)
    u = unique_users(users)
    admin = u.select(F.col("user_id").alias("_a"), F.col("department").alias("admin_department"),
                     F.col("privilege_level").alias("admin_privilege_level"))
    target = u.select(F.col("user_id").alias("_t"), F.col("department").alias("target_department"),
                      F.col("role_name").alias("target_role_name"),
                      F.col("privilege_level").alias("target_privilege_level"))
    return (
        base.join(admin, base["admin_user"] == admin["_a"], "left")
        .join(target, base["target_user"] == target["_t"], "left")
        .drop("_a", "_t")
    )


def unknown_target_changes(audit: DataFrame, users: DataFrame, as_of=None,
                           lookback_days=14) -> DataFrame:
    """Recent changes whose target id is absent from the directory."""
    changes = recent_permission_changes(audit, as_of, lookback_days)
    ids = users.select(F.col("user_id").alias("_uid"))
    return changes.join(ids, changes["target_user"] == ids["_uid"], "left_anti")


def first_time_admin_changes(audit: DataFrame, users: DataFrame, as_of=None, lookback_days=14,
                             history_days=180) -> DataFrame:
    """Recent permission changes by admins with no change in the history before.

    A change is recent with ``ts >= as_of - lookback_days``; its admin is
    new when no change of that admin lies in ``[as_of - history_days,
    as_of - lookback_days)``. A new admin account, or a dormant one
    suddenly changing permissions, is a common sign of a hijacked or
    rogue account. Each row carries whether the admin is in the user
    directory and how many recent changes the admin made. History and
    directory are reduced to distinct ids map-side before the anti and
    outer joins, and the per-admin count is a partial aggregate joined
    back, so a busy admin never gathers in one window partition.
    """
    t = to_instant(as_of)
    days = positive_int(lookback_days, 14, "lookback_days")
    hist_days = positive_int(history_days, 180, "history_days")
    cols = ["ts", "admin_user", "target_user", "action", "object"]
    admins = audit.where(F.col("admin_user").isNotNull())
    recent = admins.where(since("ts", shift(t, days=-days))).select(*cols)
    known = (admins.where(within("ts", shift(t, days=-hist_days), shift(t, days=-days)))
             .select(F.col("admin_user").alias("_known")).distinct())
    fresh = recent.join(known, recent["admin_user"] == known["_known"], "left_anti")
    per_admin = fresh.groupBy(F.col("admin_user").alias("_a")).agg(
        F.count(F.lit(1)).alias("admin_recent_changes"))
    directory = users.select(F.col("user_id").alias("_u")).distinct()
    return (
        fresh.join(per_admin, fresh["admin_user"] == per_admin["_a"], "inner")
        .join(directory, fresh["admin_user"] == directory["_u"], "left")
        .select(*cols, F.col("_u").isNotNull().alias("admin_in_directory"),
                "admin_recent_changes")
    )


# Actions that give and take back the same kind of access, after
# normalisation (upper case, single spaces, trimmed): kind, giving action,
# taking action.
ACCESS_PAIRS = [
    ("role", "GRANT ROLE", "REVOKE ROLE"),
    ("admin option", "GRANT ADMIN OPTION", "REVOKE ADMIN OPTION"),
    ("group", "ADD TO GROUP", "REMOVE FROM GROUP"),
]


def _access_changes(audit: DataFrame, giving: bool) -> DataFrame:
    act = normalized_action(F.col("action"))
    kind = None
    for name, give, take in ACCESS_PAIRS:
        hit = act == F.lit(give if giving else take)
        kind = F.when(hit, F.lit(name)) if kind is None else kind.when(hit, F.lit(name))
    return (audit.where(F.col("ts").isNotNull() & F.col("target_user").isNotNull()
                        & F.col("object").isNotNull())
            .select("ts", "admin_user", "target_user", "object", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


def short_lived_grants(audit: DataFrame, as_of=None, lookback_days=30,
                       max_hours=24) -> DataFrame:
    """Grants taken back soon after: access given and revoked within hours.

    A grant (a role, an admin option or a group membership, given to a
    target on an object) since ``as_of - lookback_days`` is paired with the
    earliest later revoke of the same kind, target and object less than
    ``max_hours`` after it (ties: least revoking admin). Repeated grant
    rows are one grant. Access held only briefly can hide its use, and a
    grant its own admin takes back is the classic cover-up, so
    ``same_admin`` marks it. The pairing is an interval join on the
    target, object and a time bucket as wide as ``max_hours``, so a hot
    target is spread over many tasks; the earliest revoke per grant is a
    partial aggregate.
    """
    t = to_instant(as_of)
    days = positive_int(lookback_days, 30, "lookback_days")
    hours = positive_int(max_hours, 24, "max_hours")
    if hours == 0:
        raise ValueError("max_hours must be positive")
    grants = (_access_changes(audit, giving=True).where(since("ts", shift(t, days=-days)))
              .select(F.col("ts").alias("grant_ts"), F.col("admin_user").alias("grant_admin"),
                      F.col("target_user").alias("g_target"), F.col("object").alias("g_object"),
                      F.col("kind").alias("g_kind"))
              .distinct())
    revokes = _access_changes(audit, giving=False).select(
        F.col("ts").alias("revoke_ts"), F.col("admin_user").alias("revoke_admin"),
        F.col("target_user").alias("r_target"), F.col("object").alias("r_object"),
        F.col("kind").alias("r_kind"))
    pairs = interval_join(revokes, grants,
                          [("r_target", "g_target"), ("r_object", "g_object"),
                           ("r_kind", "g_kind")],
                          "revoke_ts", "grant_ts", hours * 3_600_000_000)
    first = (pairs.where(F.col("revoke_ts") > F.col("grant_ts"))
             .groupBy("g_target", "g_object", "g_kind", "grant_ts", "grant_admin")
             .agg(F.min(F.struct("revoke_ts", "revoke_admin")).alias("_r")))
    held = F.floor((F.unix_micros("_r.revoke_ts") - F.unix_micros("grant_ts")) / F.lit(1_000_000))
    return first.select(
        F.col("g_target").alias("target_user"), F.col("g_object").alias("object"),
        F.col("g_kind").alias("kind"), "grant_ts", "grant_admin",
        F.col("_r.revoke_ts").alias("revoke_ts"), F.col("_r.revoke_admin").alias("revoke_admin"),
        held.cast("bigint").alias("held_seconds"),
        F.coalesce(F.col("grant_admin") == F.col("_r.revoke_admin"), F.lit(False))
        .alias("same_admin"))
