"""Graph analyses as iterative joins: shared addresses and grant chains.

Both run one join-and-aggregate per round and stop when a round changes
nothing. Each round's result is checkpointed to the shared checkpoint
folder, so the plan (and recovery after a lost executor) never reaches
back further than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.params import positive_int
from logwarden.functions.text import normalized_action
from logwarden.functions.timebounds import shift, since, to_instant
from logwarden.operators.components import connected_components
from logwarden.operators.logins import successes
from logwarden.sources.session import cut_lineage


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and drop its lineage."""
    return cut_lineage(df)


def address_edges(auth: DataFrame, as_of=None, lookback_days=30) -> DataFrame:
    """Distinct (user, address) pairs of recent successful logins."""
    days = positive_int(lookback_days, 30, "lookback_days")
    return (
        successes(auth)
        .where(since("ts", shift(to_instant(as_of), days=-days))
               & F.col("user_id").isNotNull() & F.col("source_ip").isNotNull())
        .select("user_id", "source_ip").distinct()
    )


def shared_address_account_groups(auth: DataFrame, as_of=None, lookback_days=30,
                                  max_users_per_ip=50) -> DataFrame:
    """Accounts linked through shared login addresses, as connected components.

    Addresses used by more than ``max_users_per_ip`` accounts (gateways)
    link nobody. Every other address links its accounts to the least of them, so an
    address adds one link per account. An account's group is named after
    the least user id of its component.
    """
    limit = positive_int(max_users_per_ip, 50, "max_users_per_ip")
    edges = _cut(address_edges(auth, as_of, lookback_days))
    heads = (edges.groupBy("source_ip")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("_head"))
             .where(F.col("_n") <= limit).select("source_ip", "_head"))
    groups = connected_components(edges.join(heads, "source_ip"), "user_id", "_head")
    labels = (edges.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left")
              .select("user_id", F.coalesce("component", "user_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def grant_edges(audit: DataFrame, as_of=None, lookback_days=90) -> DataFrame:
    """Distinct admin -> target pairs of recent grants (no self links)."""
    days = positive_int(lookback_days, 90, "lookback_days")
    return (
        audit.where(since("ts", shift(to_instant(as_of), days=-days))
                    & normalized_action(F.col("action")).startswith("GRANT")
                    & F.col("admin_user").isNotNull() & F.col("target_user").isNotNull()
                    & (F.col("admin_user") != F.col("target_user")))
        .select(F.col("admin_user").alias("src"), F.col("target_user").alias("dst"))
        .distinct()
    )


def grant_reach(audit: DataFrame, as_of=None, lookback_days=90, max_hops=10) -> DataFrame:
    """Every account each admin reaches through at most ``max_hops`` grants.

    Breadth-first: round ``h`` extends the pairs first reached in round
    ``h - 1`` by one grant and keeps the pairs not reached before, so
    ``hops`` is the shortest chain length.
    """
    hops = positive_int(max_hops, 10, "max_hops")
    edges = _cut(grant_edges(audit, as_of, lookback_days))
    frontier = _cut(edges.select(F.col("src").alias("admin_user"),
                                 F.col("dst").alias("reached_user"))
                    .withColumn("hops", F.lit(1)))
    reached = frontier
    for h in range(2, hops + 1):
        step = (frontier.join(edges, frontier["reached_user"] == edges["src"])
                .select("admin_user", F.col("dst").alias("reached_user"))
                .where(F.col("admin_user") != F.col("reached_user"))
                .distinct())
        new = _cut(step.join(reached, ["admin_user", "reached_user"], "left_anti")
                   .withColumn("hops", F.lit(h)))
        if new.limit(1).count() == 0:
            break
        reached = reached.unionByName(new)
        frontier = new
    return reached.select("admin_user", "reached_user", F.col("hops").cast("int"))
