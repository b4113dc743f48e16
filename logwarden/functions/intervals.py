"""Joining timestamped events to short time intervals of the same key.

An equi-join on the key alone would send every event of a hot key to one
task. Cutting time into buckets as wide as the longest interval adds the
bucket to the join key: each interval is copied into the (at most two)
buckets it overlaps, and each event is matched only inside its own
bucket, so a hot key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, width: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width))


def interval_join(events: DataFrame, intervals: DataFrame, keys: list[tuple[str, str]],
                  event_ts: str, start: str, width_micros: int,
                  end_inclusive: bool = False) -> DataFrame:
    """Pairs of events and intervals with equal keys and ``start <= ts < start + width``.

    ``keys`` pairs an event column with an interval column. With
    ``end_inclusive`` the interval also holds ``start + width``. Column
    names must not clash between the two sides.
    """
    if width_micros <= 0:
        raise ValueError("interval width must be positive")
    lo = F.col(start)
    ev = events.withColumn("_ev_bucket", _bucket(F.col(event_ts), width_micros))
    first = _bucket(lo, width_micros)
    iv = intervals.withColumn("_iv_bucket", F.explode(F.array(first, first + 1)))
    cond = [ev[a] == iv[b] for a, b in keys] + [ev["_ev_bucket"] == iv["_iv_bucket"]]
    t = F.unix_micros(ev[event_ts])
    s = F.unix_micros(iv[start])
    upper = (t <= s + F.lit(width_micros)) if end_inclusive else (t < s + F.lit(width_micros))
    joined = ev.join(iv, cond, "inner").where((t >= s) & upper)
    return joined.drop("_ev_bucket", "_iv_bucket")


def merge_close_intervals(pieces: DataFrame, keys: list[str], gap_micros: int,
                          bucket_micros: int | None = None, tasks: int | None = None) -> DataFrame:
    """Merge ``[start, end]`` pieces per key whenever the next starts < gap after.

    ``pieces`` has the key columns, ``start``, ``end`` (timestamps) and
    ``n`` (a count). Merging is associative, so with ``bucket_micros`` it
    runs in two passes. The first merges inside time buckets (by start),
    spreading a hot key over many tasks. A merged piece can then join
    pieces of other buckets only if it is the last of its bucket or starts
    less than a gap after the furthest end reached by earlier buckets;
    every other piece is already final. Only those open pieces, about two
    per bucket, go through the second, per-key pass. Both passes deal their rows to
    ``tasks`` partitions, or to as many as Spark chooses.
    """

    def merge(df: DataFrame, part: list[str]) -> DataFrame:
        if tasks:
            df = df.repartition(tasks, *part)
        order = Window.partitionBy(*part).orderBy("start", "end")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        prev_end = F.max("end").over(before)
        gap = F.unix_micros("start") - F.unix_micros(prev_end)
        opens = F.when(prev_end.isNull() | (gap >= F.lit(gap_micros)), 1).otherwise(0)
        grouped = df.withColumn("_new", opens).withColumn(
            "_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return (grouped.groupBy(*part, "_group")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                     F.sum("n").cast("bigint").alias("n"))
                .drop("_group"))

    if not bucket_micros:
        return merge(pieces, keys)
    bucketed = pieces.withColumn("_bucket", F.floor(F.unix_micros("start") / F.lit(bucket_micros)))
    local = merge(bucketed, [*keys, "_bucket"])
    # Per key and bucket: the furthest end reached by all earlier buckets.
    reach = (local.groupBy(*keys, "_bucket").agg(F.max("end").alias("_bucket_end"))
             .withColumn("_reach", F.max("_bucket_end").over(
                 Window.partitionBy(*keys).orderBy("_bucket")
                 .rowsBetween(Window.unboundedPreceding, -1))))
    # Null keys are a key of their own, so the join is null-safe.
    on = [*keys, "_bucket"]
    reach = reach.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(on)],
                         "_bucket_end", "_reach")
    cond = [F.col(k).eqNullSafe(F.col(f"_r{i}")) for i, k in enumerate(on)]
    marked = local.alias("l").join(reach, cond, "inner").select(
        *[F.col(f"l.{c}") for c in local.columns], "_bucket_end", "_reach")
    is_last = F.col("end") == F.col("_bucket_end")
    near = F.col("_reach").isNotNull() & (
        F.unix_micros("start") - F.unix_micros("_reach") < F.lit(gap_micros))
    open_piece = is_last | near
    cols = [*keys, "start", "end", "n"]
    final = marked.where(~open_piece).select(*cols)
    rest = merge(marked.where(open_piece).select(*cols), keys)
    return final.unionByName(rest)
