"""Near-duplicate groups by similarity sketches, banding and exact verification.

A document's set holds its distinct word shingles as 64-bit hashes. The sketch
has a fixed number of coordinates, filled in rounds: in round ``i`` every
shingle is thrown into one coordinate by that round's hash and the coordinate
keeps the least value it has seen in the earliest round that reached it. Most
sets fill every coordinate in a few rounds; the remaining coordinates are
filled one by one, each from the whole set, so none stays empty and estimates
concentrate as with independent MinHash functions. ``rows`` neighbouring
coordinates make a band; documents that agree in a band are candidates, and a
candidate pair becomes a link only after its full sets have been compared.

With the default 30 bands of 5 rows a pair at similarity 0.8 misses all bands
with probability 7e-6.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import Memo, text_slices
from logwarden.operators.components import connected_components
from logwarden.sources.session import cut_lineage

BANDS, ROWS = 30, 5
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[bytes], size: int, hashes: Memo) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    ASCII letters are lower-cased and words split at ASCII white space. A
    text of fewer than ``size`` words has its whole word sequence as its only
    shingle, a text without words none.
    """
    sets = []
    for text in texts:
        words = text.lower().split()
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        n = max(len(h) - size + 1, min(len(h), 1))
        width = min(size, len(h))
        mixed = np.full(n, width, np.uint64)
        for k in range(width):
            mixed = _mix(mixed * np.uint64(0x9E3779B97F4A7C15) + h[k:k + n])
        sets.append(np.unique(mixed))
    return sets


def sketches(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values per non-empty set."""
    t = coordinates
    out = np.full(len(sets) * t, EMPTY)
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    for i in range(2 * t):
        h = _mix(items + np.uint64((i + 1) * 0xD6E8FEB86659FD93 % 2**64))
        place = (h >> np.uint64(32)) % np.uint64(t) if i < t else np.full(len(h), i - t, np.uint64)
        value = (np.uint64(i) << np.uint64(48)) | (_mix(h) >> np.uint64(16))
        np.minimum.at(out, owner * t + place.astype(np.int64), value)
        unfilled = (out.reshape(-1, t) == EMPTY).any(axis=1)
        if not unfilled.any():
            break
        going = unfilled[owner]
        items, owner = items[going], owner[going]
    return out.reshape(-1, t)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal coordinates in the same band."""
    parts = sketch.reshape(len(sketch), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _signature(size: int, bands: int, rows: int):
    @F.arrow_udf("struct<n: bigint, digest: binary, bands: array<bigint>>")
    def signature(texts: pa.Array) -> pa.Array:
        hashes = Memo(xxhash.xxh3_64_intdigest)
        counts, digests, keys = [], [], []
        for _, part in text_slices(texts):
            sets = shingle_sets(part, size, hashes)
            counts += [len(s) for s in sets]
            digests += [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            if filled := [s for s in sets if len(s)]:
                keys.append(band_keys(sketches(filled, bands * rows), bands).ravel())
        offsets = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) > 0) * bands])
        flat = pa.array(np.concatenate([np.empty(0, np.int64), *keys]))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), flat)],
            ["n", "digest", "bands"])
    return signature


def _shingles(size: int):
    @F.arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        hashes = Memo(xxhash.xxh3_64_intdigest)
        sets = [s for _, part in text_slices(texts) for s in shingle_sets(part, size, hashes)]
        offsets = np.cumsum([0, *map(len, sets)])
        flat = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat))
    return shingles


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("set").alias(f"_{x}"))
    both = F.size(F.array_intersect("_a", "_b"))
    either = F.size("_a") + F.size("_b") - both
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .where(100 * both >= percent * either).select("a", "b"))


def _close_sizes(n: str, m: str, percent: int):
    """Sets whose sizes differ more than this can't reach the similarity."""
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _spanning(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members, with their component, of keys whose documents aren't all connected yet."""
    placed = members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a < _b")
    return cut_lineage(placed.join(mixed.select("key"), "key"))


def _block_links(percent: int):
    """Links between different components inside one pair of blocks, one for each two components."""
    def compare(rows: pa.Table) -> pa.Table:
        ids, components = (rows[c].to_numpy() for c in ("doc_id", "component"))
        sets = rows["set"].combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(values := sets.flatten().to_numpy(), kind="stable")
        values, owner = values[order], owner[order]
        column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
        often = np.bincount(column) > 1  # a shingle of one document is in no intersection
        owner, column = owner[often[column]], (np.cumsum(often) - 1)[column[often[column]]]
        both = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int(often.sum()), 4096):
            a, b = np.searchsorted(column, [first, first + 4096])
            part = np.zeros((len(ids), 4096), np.float32)
            part[owner[a:b], column[a:b] - first] = 1
            both += part @ part.T
        close = 100 * both >= percent * (sizes[:, None] + sizes - both)
        a, b = np.nonzero(close & (components[:, None] < components))
        _, one = np.unique(np.stack([components[a], components[b]]), axis=1, return_index=True)
        return pa.table({"a": ids[a[one]], "b": ids[b[one]]})
    return compare


def _settle(members: DataFrame, sets: DataFrame, percent: int, block: int = 200) -> DataFrame:
    """Components over all linked documents that share a band key; ``members`` has ``key, doc_id, n``.

    First every key compares its members with one anchor, the smallest id,
    which connects most near copies in linear work. Keys that still span
    several components need all their documents compared. Those documents
    fall into families, chained by common keys, and a family is cut
    into blocks of about ``block`` documents. Each two blocks of a family meet
    in one task, which counts all intersections at once and returns only
    links that join two components. So no pair is left out, yet neither pairs
    nor copies of the sets for each pair are ever written.
    """
    anchors = members.groupBy("key").agg(F.min(F.struct("doc_id", "n")).alias("_o")).select(
        "key", F.col("_o.doc_id").alias("a"), F.col("_o.n").alias("_n"))
    pairs = (members.join(anchors, "key").where((F.col("a") != F.col("doc_id")) & _close_sizes("n", "_n", percent))
             .select("a", F.col("doc_id").alias("b")).distinct())
    links = cut_lineage(_linked(pairs, sets, percent))
    labels = connected_components(links, "a", "b")
    open_members = _spanning(members, labels)
    if open_members.isEmpty():
        return labels
    heads = open_members.groupBy("key").agg(F.min("doc_id").alias("_head"))
    families = connected_components(open_members.join(heads, "key").select("doc_id", "_head").distinct(), "doc_id", "_head")
    counts = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"), F.col("_other")
    placed = (families.join(counts, "component").withColumnRenamed("component", "family").withColumnRenamed("node", "doc_id")
              .join(open_members.select("doc_id", "component").distinct(), "doc_id")
              .withColumn("block", own).join(sets, "doc_id"))
    meetings = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "family", F.least("block", other).alias("_i"), F.greatest("block", other).alias("_j"), "doc_id", "component", "set")
    more = meetings.groupBy("family", "_i", "_j").applyInArrow(_block_links(percent), "a bigint, b bigint")
    return connected_components(links.unionByName(cut_lineage(more)), "a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS,
                    rows: int = ROWS) -> DataFrame:
    """Each document's near-duplicate group: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their shingle sets share at least
    ``percent`` per cent of their union; groups are the connected components
    and ``component_id`` is the smallest ``doc_id`` in one. Documents with
    equal sets count once in all comparisons. NULL, empty and blank texts have
    no shingles and stay alone, as do rows with a NULL ``doc_id`` (their
    component is NULL and they are kept). Rows that repeat an id count as one
    document. An empty table gives no rows.
    """
    sign = _signature(shingle_words, bands, rows)
    signed = cut_lineage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), sign("text").alias("_s"))
                         .select("doc_id", "_s.*"))
    known = signed.where("n > 0 AND doc_id IS NOT NULL")
    classes = cut_lineage(known.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    firsts = known.join(classes.withColumnRenamed("first_id", "doc_id"), ["digest", "doc_id"], "left_semi")
    buckets = firsts.select("doc_id", "n", F.explode("bands").alias("key")).distinct()
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("_m")).where("_m > 1").select("key")
    members = cut_lineage(buckets.join(shared, "key"))
    wanted = members.select("doc_id").distinct()
    sets = cut_lineage(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(wanted, "doc_id", "left_semi")
        .select("doc_id", _shingles(shingle_words)("text").alias("set")))
    labels = _settle(members, sets, percent)
    components = classes.join(labels, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("_c"))
    component = F.when(F.col("n") > 0, F.col("_c")).otherwise(F.col("doc_id"))
    return signed.drop("bands").join(components, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; columns are unchanged."""
    dropped = cut_lineage(near_duplicates(docs, shingle_words, percent).where(~F.col("kept")).select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
