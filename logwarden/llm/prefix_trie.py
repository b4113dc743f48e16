"""The trie of conversation prefixes: which conversations begin alike, and what sharing saves.

Every prefix has a 128-bit digest that grows turn by turn. A count-min sketch over
all digests never counts too low, so a prefix it counts once belongs to one conversation;
such prefixes, usually most of a table, become nodes where they are. Only prefixes that
may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk down the trie. A node belongs to the smallest
conversation through it, and from some depth on a conversation owns all its nodes. Below
a node, each other conversation through it therefore saves the turns from that
node to where its own nodes begin.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.ordered import earlier_parts, in_parts, joined_sha256
from logwarden.functions.skew import join_groups
from logwarden.sources.session import cut_lineage

ROWS = 4  # independent rows of the sketch
PREFIX, PARENT = ["x", "y"], ["px", "py"]


def _places(x: np.ndarray, y: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The cell of each digest in every row of the sketch."""
    x, y = x.view(np.uint64), y.view(np.uint64) | np.uint64(1)
    return ((x + np.uint64(r) * y) >> np.uint64(20) & np.uint64(width - 1) for r in range(ROWS))


def _merged(a: bytes, b: bytes) -> bytes:
    """Two compressed partial sketches as one; counts stop at two."""
    both = np.frombuffer(zlib.decompress(a), np.uint8) + np.frombuffer(zlib.decompress(b), np.uint8)
    return zlib.compress(np.minimum(both, 2), 1)


def count_sketch(prefixes: DataFrame, most_cells: int = 1 << 24) -> np.ndarray:
    """How often digests ``x, y`` occur, as a count-min sketch whose counts stop at two.

    A row has at least twice as many cells as there are digests, up to
    ``most_cells``, which bounds what is merged and broadcast. A fuller sketch only sends more
    prefixes to the exact grouping.
    """
    width = min(1 << max(10, (2 * prefixes.count()).bit_length()), most_cells)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((ROWS, width), np.uint8)
        for batch in batches:
            for row, places in zip(cells, _places(*(batch[c].to_numpy() for c in PREFIX), width)):
                at, counts = np.unique(places, return_counts=True)
                row[at] = np.minimum(row[at] + counts, 2)
        yield pa.RecordBatch.from_pydict({"cells": [zlib.compress(cells, 1)]})

    partial = prefixes.select(*PREFIX).mapInArrow(fill, "cells binary").rdd.map(lambda r: bytes(r["cells"]))
    empty = zlib.compress(bytes(ROWS * width), 1)
    merged = partial.treeReduce(_merged) if partial.getNumPartitions() else empty
    return np.frombuffer(zlib.decompress(merged), np.uint8).reshape(ROWS, width)


def _maybe_shared(prefixes: DataFrame, sketch: np.ndarray):
    """A function telling whether the sketch counts a digest more than once."""
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)

    @F.arrow_udf("boolean")
    def test(x: pa.Array, y: pa.Array) -> pa.Array:
        cells = shared.value
        found = [row[places] for row, places in zip(cells, _places(x.to_numpy(), y.to_numpy(), cells.shape[1]))]
        return pa.array(np.minimum.reduce(found) > 1)

    return test


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation.

    Columns: ``conv_id, _part, depth``, the conversation's ``length``, the UTF-8 bytes of
    the texts ``before`` the last turn and ``through`` it, the digest ``x, y`` and the
    parent's ``px, py``. A digest combines hashes of each turn with its position,
    so parts of a long conversation are digested apart and then combined.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("bigint").alias("size"))
    placed, part = in_parts(rows, ["conv_id"], ["turn", "a", "b"]), ["conv_id", "_part"]
    so_far = Window.partitionBy(*part).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    earlier = earlier_parts(["conv_id"])
    sizes = placed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_s"), F.min("_at").alias("_first")).select(
        *part, "_first", F.sum("_n").over(whole).alias("length"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s"))
    steps = cut_lineage(
        placed.join(sizes, part)
        .select("*", (F.col("_n") + F.col("_at") - F.col("_first") + 1).alias("depth"),
                (F.col("_s") + F.sum("size").over(so_far)).alias("through"))
        .select(*part, "depth", "length", "through", (F.col("through") - F.col("size")).alias("before"),
                F.xxhash64("depth", "a", "b").alias("hx"), F.xxhash64("depth", "b", "a").alias("hy")))
    passed = steps.groupBy(*part).agg(F.bit_xor("hx").alias("_x"), F.bit_xor("hy").alias("_y")).select(
        *part, *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_x", "_y")))
    so_far = Window.partitionBy(*part).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.join(passed, part)
            .withColumn("x", F.col("_x").bitwiseXOR(F.bit_xor("hx").over(so_far)))
            .withColumn("y", F.col("_y").bitwiseXOR(F.bit_xor("hy").over(so_far)))
            .select(*part, "depth", "length", "before", "through", *PREFIX,
                    F.col("x").bitwiseXOR(F.col("hx")).alias("px"), F.col("y").bitwiseXOR(F.col("hy")).alias("py")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of turns, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; turns stand in order of ``turn`` (NULL
    first), turns that share a number in a fixed order by content. NULL roles and texts
    count as empty, rows without ``conv_id`` belong to no conversation. ``conversations``
    may list the ids (each once) of all conversations, so that some can have no turns.
    Without conversations there are no nodes.

    Columns: ``conv_id``, the smallest conversation through the node; ``depth``;
    ``parent_conv_id``; ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree); ``saved_bytes``, the bytes of text that sharing saves in the subtree; and
    ``ends_sha256``, the digest of the ids of conversations that end here, ascending and
    joined by commas.
    """
    prefixes = cut_lineage(turn_prefixes(turns))
    maybe_shared = _maybe_shared(prefixes, count_sketch(prefixes))
    screened = cut_lineage(prefixes.withColumn("_shared", maybe_shared(*PREFIX)).withColumn(
        "_below_shared", (F.col("depth") == 1) | maybe_shared(*PARENT)))
    shared, single = screened.where("_shared"), screened.where(~F.col("_shared"))

    lengths = screened.where("depth = length").select("conv_id", "length", F.col("through").alias("_all"))
    if conversations is not None:
        lengths = conversations.select("conv_id").dropna().join(lengths, "conv_id", "left").fillna(0, ["length", "_all"])
    lengths = cut_lineage(lengths)
    none = F.lit(0).cast("bigint")
    root = lengths.select("conv_id", none.alias("depth"), "length", none.alias("before"), none.alias("x"), none.alias("y"),
                          F.lit(None).cast("bigint").alias("px"), F.lit(None).cast("bigint").alias("py"))
    columns = root.columns

    # Where each conversation's own nodes begin, and whether its last node is a leaf of its own.
    owned = (shared.select(columns).unionByName(root).groupBy(*PREFIX)
             .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("before").alias("before"),
                  F.max("length").alias("length"))
             .select("conv_id", "depth", "before", "length").unionByName(single.select("conv_id", "depth", "before", "length"))
             .groupBy("conv_id").agg(F.min(F.struct("depth", "before"))["before"].alias("_foreign"),
                                     F.max((F.col("depth") == F.col("length")).cast("int")).alias("_leaf")))
    marks = cut_lineage(lengths.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("_foreign", "_all").alias("_foreign"), F.coalesce("_leaf", F.lit(0)).alias("_leaf")))
    parts = screened.select("conv_id", "_part").distinct().join(marks, "conv_id")
    members = shared.join(parts, ["conv_id", "_part"]).select(*columns, "_foreign", "_leaf").unionByName(
        root.join(marks, "conv_id").select(*columns, "_foreign", "_leaf"))
    nodes = members.groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("px").alias("px"), F.min("py").alias("py"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("_leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("_foreign") - F.col("before"), F.lit(0))).alias("saved_bytes"))
    nodes = cut_lineage(nodes)

    tails = single.where("_below_shared")
    children = (nodes.select(*PARENT).unionByName(tails.select(*PARENT)).dropna().groupBy(*PARENT)
                .agg(F.count(F.lit(1)).alias("n_children")).withColumnsRenamed({"px": "x", "py": "y"}))
    ends = shared.where("depth = length").select(*PREFIX, "conv_id").unionByName(
        root.where("length = 0").select(*PREFIX, "conv_id")).withColumn("_id", F.col("conv_id").cast("string"))
    nothing = F.sha2(F.lit(""), 256)
    nodes = cut_lineage(
        nodes.join(children, PREFIX, "left").join(joined_sha256(ends, PREFIX, ["conv_id"], "_id", ","), PREFIX, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("ends_sha256", F.coalesce("sha256", nothing)))

    is_end = F.col("depth") == F.col("length")
    alone = single.select(
        *PARENT, "_below_shared", "conv_id", "depth", F.lit(1).alias("n_convs"), (~is_end).cast("int").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_bytes"),
        F.when(is_end, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"))
    parents = nodes.where("n_children > 0").select(
        F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_size"))
    facts = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    hanging = nodes.select(*PARENT, *facts).unionByName(alone.where("_below_shared").select(*PARENT, *facts))
    # A node that the sketch only took for shared may hang on one of its conversation's own nodes.
    parent = F.coalesce("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id")
    found = join_groups(hanging, parents, PARENT, "_size", "left").select(*facts, parent).unionByName(
        alone.where(~F.col("_below_shared")).select(*facts, F.col("conv_id").alias("parent_conv_id")))
    return found.select("conv_id", "depth", "parent_conv_id", *(F.col(c).cast("bigint").alias(c) for c in facts[2:6]),
                        "ends_sha256")
