"""Dealing rows to tasks: joins where a few groups hold most rows, and tasks of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tasks_for(rows: int, most_rows: int = 500_000) -> int:
    """How many shuffle partitions give each task about ``most_rows`` rows.

    Left alone, Spark joins partitions up to a size in compressed bytes. Log rows compress so well
    that a task then sorts millions of them, and needs more memory the larger the log is.
    """
    return max(1, math.ceil(rows / most_rows))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner",
                share: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per group and its ``size``.

    Groups that hold more than one in ``share`` of all grouped rows are fewer than
    ``share``, however large the input, so they are broadcast and their rows stay
    where they are. All other groups meet their rows in a shuffle join in which no
    key is large. ``how`` is ``inner`` or ``left``. Both inputs are read twice;
    pass written or cheap ones. NULL keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = groups.where(F.col(size) * share > total)
    hot = rows.join(F.broadcast(large), keys)
    rest = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(groups, keys, how)
    return hot.unionByName(rest)


def join_values(rows: DataFrame, values: DataFrame, key: str, copies: int = 32) -> DataFrame:
    """All ``rows``, with the columns of ``values`` (one row per ``key``) where their key is listed.

    For a table of values much smaller than the rows but without a size bound. Each value is
    copied ``copies`` times and the rows are dealt among the copies by their content, so a
    frequent or NULL key never sends all its rows to one task.
    """
    deal = F.pmod(F.xxhash64(*rows.columns), F.lit(copies)).cast("int")
    copied = values.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return rows.withColumn("_deal", deal).join(copied, [key, "_deal"], "left").drop("_deal")
