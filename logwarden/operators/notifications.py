"""Notifications for an alerting system: a repeating alert reports an account once per quiet period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.asof import as_of as latest
from logwarden.functions.params import positive_int
from logwarden.sources.session import cut_lineage

_KEYS = ["detection", "_user"]


def _raising_instants(instants: DataFrame, quiet_micros: int) -> DataFrame:
    """The instants that raise a notification: the first of each key, and after each the first outside its quiet period.

    Whether an instant raises one depends on all before it, but the instant that would follow it does not.
    So every instant is given its follower, and the chain from the first one is walked in
    doubling steps: each round adds as many notifications as are known and joins the steps to
    themselves. Rounds grow with the logarithm of the notifications per key, and no key is sorted in one task.
    """
    starts = instants.select(*_KEYS, F.col("event_ts").alias("_from"),
                             F.timestamp_micros(F.unix_micros("event_ts") + F.lit(quiet_micros)).alias("event_ts"))
    followers = instants.select(*_KEYS, "event_ts", F.col("event_ts").alias("_next"))
    steps = cut_lineage(latest(starts, followers, {k: k for k in _KEYS}, "event_ts", ["_next"], forward=True)
                        .where("_next IS NOT NULL").select(*_KEYS, "_from", "_next"))
    raised = cut_lineage(instants.groupBy(*_KEYS).agg(F.min("event_ts").alias("_from")))
    while True:
        further = cut_lineage(raised.join(steps, [*_KEYS, "_from"]).select(*_KEYS, F.col("_next").alias("_from")))
        if further.isEmpty():
            return raised.withColumnRenamed("_from", "event_ts")
        raised = raised.unionByName(further)
        onward = steps.select(*_KEYS, F.col("_from").alias("_next"), F.col("_next").alias("_after"))
        steps = cut_lineage(steps.join(onward, [*_KEYS, "_next"]).select(*_KEYS, "_from", F.col("_after").alias("_next")))


def alert_notifications(alerts: DataFrame, quiet_hours=24) -> DataFrame:
    """One row per notification, with the alerts it stands for.

    Per detection and account (NULL is an account of its own) the first alert raises a notification.
    Later ones are absorbed until ``quiet_hours`` after the alert that raised it; absorbed alerts
    don't prolong that period. Alerts at one instant share a notification.
    """
    quiet = max(positive_int(quiet_hours, 24, "quiet_hours") * 3_600_000_000, 1)
    user = F.when(F.col("user_id").isNull(), "").otherwise(F.concat(F.lit("="), "user_id"))
    instants = cut_lineage(alerts.groupBy("detection", "user_id", "event_ts").agg(F.count(F.lit(1)).alias("_n"))
                           .withColumn("_user", user))
    raised = _raising_instants(instants, quiet).select(*_KEYS, "event_ts", F.col("event_ts").alias("notified_ts"))
    return (latest(instants, raised, {k: k for k in _KEYS}, "event_ts", ["notified_ts"])
            .groupBy("detection", "user_id", "notified_ts")
            .agg(F.sum("_n").alias("alerts"), F.max("event_ts").alias("last_alert_ts")))
