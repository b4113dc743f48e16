"""Attacks spread over many source addresses that fail on largely the same accounts.

The addresses' sets of accounts are compared exactly, but only where they can be alike:

* addresses with equal sets are linked to one of them, which stands for all in the search;
* two sets that overlap enough share one of their rarest accounts, so only sets that
  meet in those (``_rarest``) are compared, and an account tried from everywhere brings nobody together;
* of the sets that meet in an account, all are first compared with one. What that links needs
  no further comparison, so a large group costs about one comparison per address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.exact import as_fraction
from logwarden.functions.ordered import earlier_parts, in_parts
from logwarden.functions.params import param, positive_int
from logwarden.functions.skew import join_groups
from logwarden.functions.timebounds import shift, to_instant
from logwarden.operators.components import connected_components
from logwarden.operators.logins import failures_since
from logwarden.sources.session import cut_lineage

BLOCK = 1000


def _linked(pairs: DataFrame, hits: DataFrame, overlap: tuple[int, int]) -> DataFrame:
    """The ``pairs`` (``a, a_size, b, b_size``) whose common accounts are enough of all their accounts."""
    num, den = overlap
    a_less = F.col("a_size") <= F.col("b_size")
    sides = pairs.select(F.when(a_less, F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.when(a_less, F.col("b")).otherwise(F.col("a")).alias("b"),
                         (F.col("a_size") + F.col("b_size")).alias("_both")).distinct()
    tried = lambda side: hits.select(F.col("source_ip").alias(side), "user_id")
    return (sides.join(tried("a"), "a").join(tried("b"), ["b", "user_id"])
            .groupBy("a", "b", "_both").agg(F.count(F.lit(1)).alias("_shared"))
            .where(F.col("_shared") * (den + num) >= F.col("_both") * num).select("a", "b"))


def _rarest(hits: DataFrame, overlap: tuple[int, int]) -> DataFrame:
    """Each set's rarest accounts, enough that sets which overlap enough share one: ``user_id, source_ip, size, place``.

    A set of ``n`` accounts shares at least ``ceil(n * overlap)`` with any set it is linked to, so
    one of the first ``n - ceil(n * overlap) + 1`` in a common order is shared.
    """
    num, den = overlap
    frequency = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    placed = in_parts(join_groups(hits, frequency, ["user_id"], "_n"), ["source_ip"], ["_n", "user_id"])
    parts = placed.groupBy("source_ip", "_part").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows")).select(
        "source_ip", "_part", (F.col("_start") - F.coalesce(F.sum("_rows").over(earlier_parts(["source_ip"])), F.lit(0))).alias("_start"))
    return (placed.join(parts, ["source_ip", "_part"]).withColumn("place", F.col("_at") - F.col("_start") + 1)
            .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * num / den) + 1)
            .select("user_id", "source_ip", "size", "place"))


def _unlinked_pairs(rarest: DataFrame, overlap: tuple[int, int]) -> DataFrame:
    """Pairs of sets that meet in a rare account, are in different groups so far and may overlap enough.

    Sets that meet in one account are dealt into blocks, so a task compares a block with the others, not all with all.
    """
    num, den = overlap
    mixed = rarest.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.min("group").alias("_g"), F.max("group").alias("_h"))
    open_ = cut_lineage(join_groups(rarest, mixed.where("_g != _h").drop("_g", "_h"), ["user_id"], "_n")
                        .withColumn("_blocks", F.ceil(F.col("_n") / BLOCK).cast("int")))
    side = lambda s, block: open_.select("user_id", F.col("source_ip").alias(s), F.col("size").alias(f"{s}_size"),
                                         F.col("place").alias(f"{s}_place"), F.col("group").alias(f"{s}_group"), block.alias("_block"))
    left = side("a", F.pmod(F.hash("source_ip"), F.col("_blocks")))
    right = side("b", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    most = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place")) + 1
    return (left.join(right, ["user_id", "_block"])
            .where((F.col("a") < F.col("b")) & (F.col("a_group") != F.col("b_group"))
                   & (most * (den + num) >= (F.col("a_size") + F.col("b_size")) * num))
            .select("a", "a_size", "b", "b_size"))


def address_groups(hits: DataFrame, min_overlap=0.5) -> DataFrame:
    """Connected addresses (``node, component``) of ``hits``, distinct pairs of ``source_ip`` and ``user_id``.

    Two addresses are linked if the accounts both tried are at least ``min_overlap`` (above 0) of those either tried.
    """
    overlap = as_fraction(min_overlap)
    if overlap[0] <= 0:
        raise ValueError("min_overlap must be above 0")
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "user_id")).alias(f"_d{seed}") for seed in (1, 2)]
    sets = cut_lineage(hits.groupBy("source_ip").agg(F.count(F.lit(1)).alias("size"), *digest))
    equal = sets.groupBy("size", "_d1", "_d2").agg(F.min("source_ip").alias("b"), F.count(F.lit(1)).alias("_n"))
    twins = join_groups(sets, equal.where("_n > 1"), ["size", "_d1", "_d2"], "_n").where("source_ip != b").select(
        F.col("source_ip").alias("a"), F.col("size").alias("a_size"), "b", F.col("size").alias("b_size"))
    twins = cut_lineage(twins)
    standing = sets.select("source_ip", "size").join(twins.select(F.col("a").alias("source_ip")), "source_ip", "left_anti")
    rarest = cut_lineage(_rarest(join_groups(hits, standing, ["source_ip"], "size"), overlap))
    firsts = rarest.groupBy("user_id").agg(F.min(F.struct("source_ip", "size")).alias("_first"), F.count(F.lit(1)).alias("_n"))
    met = join_groups(rarest, firsts.where("_n > 1"), ["user_id"], "_n").select(
        F.col("source_ip").alias("a"), F.col("size").alias("a_size"), F.col("_first.source_ip").alias("b"),
        F.col("_first.size").alias("b_size")).where("a != b")
    links = cut_lineage(_linked(twins.unionByName(met), hits, overlap))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "source_ip")
    grouped = rarest.join(groups, "source_ip", "left").withColumn("group", F.coalesce("component", "source_ip"))
    more = _linked(_unlinked_pairs(grouped, overlap), hits, overlap)
    return connected_components(links.unionByName(more), "a", "b")


def coordinated_login_attacks(auth: DataFrame, as_of=None, lookback_days=30, min_targets=3, min_overlap=0.5) -> DataFrame:
    """Addresses that fail on largely the same accounts, with their group.

    Failures since ``as_of - lookback_days`` count. An address with fewer than ``min_targets`` accounts
    links nobody. Rows without account or address are left out, and so are addresses without a group.
    """
    days, least = positive_int(lookback_days, 30, "lookback_days"), positive_int(min_targets, 3, "min_targets")
    failures = failures_since(auth, shift(to_instant(as_of), days=-days)).dropna(subset=["user_id", "source_ip"])
    pairs = cut_lineage(failures.groupBy("source_ip", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    addresses = cut_lineage(pairs.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("targets"), F.sum("_n").alias("failures"), F.min("_first").alias("first_failed_ts"),
        F.max("_last").alias("last_failed_ts")).where(F.col("targets") >= least))
    hits = cut_lineage(join_groups(pairs.select("source_ip", "user_id"), addresses.select("source_ip", "targets"), ["source_ip"], "targets")
                       .select("source_ip", "user_id"))
    groups = cut_lineage(address_groups(hits, param(min_overlap, 0.5)).select(F.col("node").alias("source_ip"), F.col("component").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    targets = (hits.join(groups, "source_ip").select("group_id", "user_id").distinct()
               .groupBy("group_id").agg(F.count(F.lit(1)).alias("group_targets")))
    return (groups.join(sizes.join(targets, "group_id"), "group_id").join(addresses, "source_ip")
            .select("source_ip", "group_id", "group_size", "group_targets", "targets", "failures", "first_failed_ts", "last_failed_ts"))
