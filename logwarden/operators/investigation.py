"""What an analyst looks up after an alert: the spread of an intrusion, sessions and evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.asof import as_of as latest
from logwarden.functions.asof import running_totals
from logwarden.functions.exact import BYTES, as_bytes
from logwarden.functions.params import positive_int
from logwarden.functions.timebounds import shift, since, to_instant
from logwarden.operators.logins import success_after_failures, successes
from logwarden.operators.permissions import recent_permission_changes
from logwarden.sources.schemas import LOGIN_FAILED, LOGIN_SUCCESS
from logwarden.sources.session import cut_lineage


# ---------------------------------------------------------------- spread of an intrusion


def suspect_since(logins: DataFrame, accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """The earliest instant by which each account can be in an intruder's hands.

    ``logins`` has ``user_id, source_ip, ts``; ``accounts`` (``user_id, since``) and ``addresses``
    (``source_ip, since``) are where the search begins. A login passes suspicion on at its
    instant, in both directions, if one of its ends is suspect by then. Each round follows
    only accounts or addresses that became suspect earlier than known before, and is written to
    the shared folder, so the search ends when no time improves.
    """
    known = {"user_id": cut_lineage(accounts), "source_ip": cut_lineage(addresses)}
    fresh = dict(known)

    def spread(source: str, target: str) -> DataFrame:
        reached = (logins.join(fresh[source], source).where(F.col("ts") >= F.col("since"))
                   .groupBy(target).agg(F.min("ts").alias("since")))
        old = known[target].withColumnRenamed("since", "_old")
        return cut_lineage(reached.join(old, target, "left").where("_old IS NULL OR since < _old").select(target, "since"))

    while True:
        fresh = {"source_ip": spread("user_id", "source_ip"), "user_id": spread("source_ip", "user_id")}
        if all(df.isEmpty() for df in fresh.values()):
            return known["user_id"]
        known = {key: cut_lineage(df.unionByName(fresh[key]).groupBy(key).agg(F.min("since").alias("since")))
                 for key, df in known.items()}


def incident_scope(auth: DataFrame, access: DataFrame, audit: DataFrame, as_of=None, window_hours=24, threshold=5,
                   max_users_per_ip=50) -> DataFrame:
    """Every account an intruder may have reached after a guessed password, and what it did since.

    The search starts from pairs with repeated failures and a later success. Addresses from
    which more than ``max_users_per_ip`` accounts logged in are gateways and pass nothing on.
    """
    hours, most = positive_int(window_hours, 24, "window_hours"), positive_int(max_users_per_ip, 50, "max_users_per_ip")
    start = shift(to_instant(as_of), hours=-hours)
    logins = cut_lineage(successes(auth).where(since("ts", start)).select("user_id", "source_ip", "ts").dropna().distinct())
    narrow = cut_lineage(logins.groupBy("source_ip").agg(F.count_distinct("user_id").alias("_n")).where(F.col("_n") <= most)
                         .select("source_ip"))
    seeds = cut_lineage(success_after_failures(auth, as_of, hours, threshold).dropna(subset=["user_id", "source_ip"])
                        .select("user_id", "source_ip", F.col("first_success_ts").alias("since")))
    first = lambda key: seeds.groupBy(key).agg(F.min("since").alias("since"))
    suspects = suspect_since(cut_lineage(logins.join(narrow, "source_ip")), first("user_id"),
                             first("source_ip").join(narrow, "source_ip"))

    def done(log: DataFrame, user: str, **counted) -> DataFrame:
        later = log.where(since("ts", start)).join(suspects.withColumnRenamed("user_id", user), user).where(F.col("ts") >= F.col("since"))
        return later.groupBy(F.col(user).alias("user_id")).agg(*[c.alias(n) for n, c in counted.items()])

    accessed = done(access, "user_id", accesses=F.count(F.lit(1)), sensitive_accesses=F.count_if("is_sensitive"),
                    total_bytes=F.sum(as_bytes(F.col("bytes_transferred"))))
    changed = done(audit, "admin_user", changes_made=F.count(F.lit(1)))
    zero = lambda name, kind="bigint": F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    seeded = seeds.select("user_id").distinct().withColumn("_seed", F.lit(True))
    return (suspects.join(seeded, "user_id", "left").join(accessed, "user_id", "left").join(changed, "user_id", "left")
            .select("user_id", F.col("since").alias("suspect_since"), F.coalesce("_seed", F.lit(False)).alias("is_seed"),
                    zero("accesses"), zero("sensitive_accesses"), zero("total_bytes", BYTES), zero("changes_made")))


# ---------------------------------------------------------------- evidence for permission changes


def permission_change_evidence(audit: DataFrame, windows: DataFrame, auth: DataFrame, as_of=None, lookback_days=14,
                               window_hours=24) -> DataFrame:
    """Each recent permission change with its ticket, maintenance cover and the admin's last login.

    Logins, running failure counts and maintenance cover are states of the admin over time,
    looked up at the instant of the change. The auth log is reduced to the admins concerned first.
    """
    hours = positive_int(window_hours, 24, "window_hours")
    ticket = F.nullif(F.regexp_extract("details", "CHG-[0-9]+", 0), F.lit(""))
    changes = recent_permission_changes(audit, as_of, lookback_days).select(
        "ts", "admin_user", "target_user", "action", "object", ticket.alias("ticket"))
    changes = cut_lineage(changes)
    tickets = windows.select("ticket").dropna().distinct().withColumn("_known", F.lit(True))

    starts = windows.where("start_ts IS NOT NULL").groupBy("user_id", F.col("start_ts").alias("ts")).agg(
        F.max(F.coalesce("end_ts", F.to_timestamp(F.lit("9999-12-31 00:00:00")))).alias("_end"))
    so_far = Window.partitionBy("user_id").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    cover = starts.withColumn("covered_until", F.max("_end").over(so_far))

    admins = changes.select(F.col("admin_user").alias("user_id")).distinct()
    attempts = cut_lineage(
        auth.where(F.col("event_type").isin(LOGIN_SUCCESS, LOGIN_FAILED) & F.col("ts").isNotNull()).join(admins, "user_id", "left_semi")
        .groupBy("user_id", "ts", "event_type").agg(F.min("source_ip").alias("ip"), F.count(F.lit(1)).alias("n")))
    logins = attempts.where(F.col("event_type") == LOGIN_SUCCESS).select(
        "user_id", "ts", F.col("ts").alias("admin_login_ts"), F.col("ip").alias("admin_login_ip"))
    failures = cut_lineage(running_totals(attempts.where(F.col("event_type") == LOGIN_FAILED), ["user_id"], "ts", {"failed": F.col("n")}))

    admin = {"admin_user": "user_id"}
    found = latest(changes, cover, admin, "ts", ["covered_until"])
    found = latest(found, logins, admin, "ts", ["admin_login_ts", "admin_login_ip"])
    found = latest(found, failures, admin, "ts", ["failed"]).withColumns(
        {"_changed": F.col("ts"), "ts": F.col("ts") - F.make_dt_interval(F.lit(0), F.lit(hours))})
    found = latest(found, failures.withColumnRenamed("failed", "_earlier"), admin, "ts", ["_earlier"], strict=True)
    return found.join(tickets, "ticket", "left").select(
        F.col("_changed").alias("ts"), "admin_user", "target_user", "action", "object", "ticket",
        F.coalesce("_known", F.lit(False)).alias("ticket_known"),
        F.coalesce(F.col("covered_until") > F.col("_changed"), F.lit(False)).alias("in_maintenance"), "admin_login_ts", "admin_login_ip",
        (F.coalesce("failed", F.lit(0)) - F.coalesce("_earlier", F.lit(0))).cast("bigint").alias("admin_failures"))


# ---------------------------------------------------------------- sessions


def user_sessions(auth: DataFrame, access: DataFrame, audit: DataFrame, gap_minutes=30) -> DataFrame:
    """Every account's sessions over all three logs: runs of events less than ``gap_minutes`` apart.

    Time is cut into slots as long as the gap. Events of one slot always share a session, so
    the logs are reduced to one row per account, slot and address before anything is put in
    order. These rows are dealt by account once; their number per account is bounded by the calendar
    and its addresses, and finding and summing the sessions then needs no further shuffle.
    """
    gap = positive_int(gap_minutes, 30, "gap_minutes") * 60_000_000
    if not gap:
        raise ValueError("gap_minutes must be positive")
    none = F.lit(0).cast("bigint")
    counts = ["logins_ok", "logins_failed", "accesses", "sensitive_accesses", "changes_made"]

    def events(log: DataFrame, user: str, ip=F.lit(None).cast("string"), size=F.lit(0), **counted) -> DataFrame:
        known = log.where(F.col("ts").isNotNull() & F.col(user).isNotNull())
        return known.select(F.col(user).alias("user_id"), "ts", ip.alias("source_ip"), size.cast(BYTES).alias("total_bytes"),
                            *[F.coalesce(counted.get(c, none), F.lit(False) if c in counted else none).cast("bigint").alias(c) for c in counts])

    everything = (
        events(auth, "user_id", F.col("source_ip"), logins_ok=F.col("event_type") == LOGIN_SUCCESS,
               logins_failed=F.col("event_type") == LOGIN_FAILED)
        .unionByName(events(access, "user_id", size=F.coalesce("bytes_transferred", none), accesses=F.lit(True),
                            sensitive_accesses=F.col("is_sensitive")))
        .unionByName(events(audit, "admin_user", changes_made=F.lit(True))))
    cells = everything.groupBy("user_id", F.floor(F.unix_micros("ts") / F.lit(gap)).alias("slot"), "source_ip").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("events"),
        *[F.sum(c).alias(c) for c in [*counts, "total_bytes"]])
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    so_far, before = (by_slot.rangeBetween(Window.unboundedPreceding, n) for n in (0, -1))
    slot_start = F.min("start").over(by_slot.rangeBetween(0, 0))
    apart = F.unix_micros(slot_start) - F.unix_micros(F.max("end").over(before))
    sessions = cells.withColumn("_opens", F.when(F.coalesce(apart >= gap, F.lit(True)), slot_start)).withColumn(
        "session_start", F.max("_opens").over(so_far))
    return sessions.groupBy("user_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("events").alias("events"), F.sum("logins_ok").alias("logins_ok"),
        F.sum("logins_failed").alias("logins_failed"), F.count_distinct("source_ip").alias("distinct_ips"),
        F.sum("accesses").alias("accesses"), F.sum("sensitive_accesses").alias("sensitive_accesses"),
        F.sum("total_bytes").cast(BYTES).alias("total_bytes"), F.sum("changes_made").alias("changes_made"))
