"""Order-based work on groups of any size.

A window over one key sorts the whole key in one task. Here rows are dealt by
ranges of key and order instead, so a large key spans several partitions. Each
``(key, _part)`` is then no larger than a partition, and what earlier parts of a key
pass on is a small table with one row per part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.sources.session import cut_lineage


def in_parts(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``rows`` dealt by ranges of ``keys`` and ``order`` and written once, with ``_part`` and ``_at``.

    ``_at`` numbers all rows in order, without gaps inside a partition, and ``_part`` is
    the partition. Rows equal in all these columns share a part.
    """
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return cut_lineage(placed.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")))


def earlier_parts(keys: list[str]):
    """The window over a table of parts that holds the earlier parts of the same key."""
    return Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def joined_sha256(rows: DataFrame, keys: list[str], order: list[Column | str], value: str, separator: str) -> DataFrame:
    """Per key the SHA-256 of its texts joined in order, as lower-case hex in ``sha256``.

    The values pass through a running digest, so a key with any number of rows
    takes constant memory. NULL keys are left out.
    """
    schema = rows.select(*keys).schema
    named = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for key, text in zip(zip(*(batch[k].to_pylist() for k in keys)), batch[value].to_pylist()):
                if key != current:
                    if running:
                        done.append((*current, running.hexdigest()))
                    current, running = key, hashlib.sha256()
                else:
                    running.update(separator.encode())
                running.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*keys, "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*current, running.hexdigest())], [*keys, "sha256"])

    return (rows.dropna(subset=keys).repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, value)
            .mapInArrow(digest, f"{named}, sha256 string"))
