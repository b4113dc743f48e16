"""Connected components of a link table, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.sources.session import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The least node of each linked node's component: ``node, component``.

    Every node points at a node of its component, at first at its least
    neighbour or itself. In each round a node takes the least pointer among
    its neighbours, hands that pointer on to the node it pointed at before,
    and then follows its own pointer one step. Handing on is what keeps long
    chains short: whole trees of pointers merge at their roots, so the
    number of rounds grows with the logarithm of a component's length, in
    whatever order its nodes are numbered. Every round is checkpointed to the
    shared folder, so recovery never reaches back further than one round.
    Links with a NULL end link nothing.
    """
    ends = links.select(F.col(left).alias("node"), F.col(right).alias("peer")).dropna()
    edges = cut_lineage(ends.unionByName(ends.select(F.col("peer").alias("node"), F.col("node").alias("peer")))
             .distinct())
    labels = cut_lineage(edges.groupBy("node").agg(F.min("peer").alias("_p"))
                         .select("node", F.least("node", "_p").alias("component")))
    while True:
        peers = labels.select(F.col("node").alias("peer"), F.col("component").alias("_offer"))
        offers = edges.join(peers, "peer").groupBy("node").agg(F.min("_offer").alias("_offer"))
        seen = labels.join(offers, "node")
        proposals = seen.select("node", F.least("component", "_offer").alias("_next")).unionByName(
            seen.select(F.col("component").alias("node"),
                        F.least("component", "_offer").alias("_next")))
        hooked = proposals.groupBy("node").agg(F.min("_next").alias("_next"))
        roots = hooked.select(F.col("node").alias("_next"), F.col("_next").alias("_jump"))
        updated = cut_lineage(hooked.join(roots, "_next").join(labels, "node")
                              .select("node", F.col("_jump").alias("component"),
                                      (F.col("_jump") < F.col("component")).alias("_moved")))
        labels = updated.select("node", "component")
        if updated.where("_moved").isEmpty():
            return labels
