"""Exact deduplication by a tree merge of sorted digest runs.

Each partition reduces its documents to a run: one row per distinct digest,
sorted, with the smallest document id and the number of copies. The runs then
meet in rounds. Runs are numbered in base ``fan``; in round ``r`` the runs that
agree in all digits but the r-th exchange rows so that afterwards the r-th
digit of a row's run equals the r-th digit of its digest. Each receiver merges
the up to ``fan`` sorted runs it is sent and keeps the smallest id of equal
digests. After the last round every digest lies in exactly one run. A text
copied into a third of all documents travels as one row per run, never as one
row per copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.sources.session import cut_lineage

RUN_SCHEMA = "digest binary, keep_id bigint, group_size bigint, run int"


def normalized_text(text: Column) -> Column:
    """The text with every stretch of ASCII white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each normalised text."""
    return docs.select("doc_id", F.unhex(F.sha2(normalized_text(F.col("text")), 256)).alias("digest"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of a partition sorted by digest and id, streaming."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        digest = batch.column("digest")
        changed = pc.not_equal(digest[1:], digest[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], changed]))
        sizes = np.add.reduceat(batch.column("group_size").to_numpy(), starts)
        merged = batch.take(pa.array(starts))
        merged = merged.set_column(2, batch.schema.field("group_size"), pa.array(sizes))  # keeps the schema of later batches
        held = merged.slice(merged.num_rows - 1)
        yield merged.slice(0, merged.num_rows - 1)
    if held is not None:
        yield held


def _sorted_run(rows: DataFrame) -> DataFrame:
    ordered = rows.sortWithinPartitions("digest", F.col("keep_id").asc_nulls_last())
    return ordered.mapInArrow(_collapse, RUN_SCHEMA)


def smallest_ids(digests: DataFrame, runs: int | None = None, fan: int = 16) -> DataFrame:
    """One row per digest: ``digest, keep_id, group_size``.

    ``runs`` is the least number of runs to merge into (by default the
    session's shuffle partitions) and ``fan`` the most runs that one receiver
    merges in a round. Equal means equal in all 256 bits, checked at every
    level.
    """
    wanted = runs or int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log(max(wanted, 2), fan)))
    base = max(2, math.ceil(wanted ** (1 / rounds)))
    total = base ** rounds
    rows = _sorted_run(digests.select(
        "digest", F.col("doc_id").cast("bigint").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        (F.spark_partition_id() % total).alias("run")))
    owner = F.pmod(F.xxhash64("digest"), F.lit(total)).cast("int")
    for r in range(rounds):
        unit = base ** r
        digit = lambda n: F.floor(n / unit).cast("int") % base
        rows = rows.withColumn("run", F.col("run") + (digit(owner) - digit(F.col("run"))) * unit)
        rows = _sorted_run(rows.repartitionById(total, F.col("run")))
    return rows.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after :func:`normalized_text`; empty and
    NULL texts form one group. The row with the smallest ``doc_id`` is kept;
    a NULL id counts as the largest and is kept only in a group without ids.
    Rows that repeat an id share its decision. An empty table gives no rows.
    """
    digests = cut_lineage(text_digests(docs))
    groups = smallest_ids(digests)
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts; columns are unchanged.

    The text stays where it is and only ids are joined. An id that several
    rows share, NULL included, says nothing about one text, so those rows
    are decided by id and digest: each of their texts stays once, unless
    another document keeps it.
    """
    found = cut_lineage(exact_duplicates(docs))
    left = docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    unclear = found.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    if unclear.isEmpty():
        return left
    matches = lambda table: table["doc_id"].eqNullSafe(unclear["doc_id"])
    once = left.join(unclear, matches(left), "left_anti")
    rows = docs.join(unclear, matches(docs), "left_semi").select(
        F.struct(*docs.columns).alias("row"), "doc_id", F.sha2(normalized_text(F.col("text")), 256).alias("text_sha256"))
    staying = found.where("kept").select("doc_id", "text_sha256")
    same = rows["doc_id"].eqNullSafe(staying["doc_id"]) & (rows["text_sha256"] == staying["text_sha256"])
    return once.unionByName(
        rows.join(staying, same, "left_semi").dropDuplicates(["doc_id", "text_sha256"]).select("row.*"))
