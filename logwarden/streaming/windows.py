"""Event-time windowed counts over the log streams.

Sliding windows overlap, so a failure lies in many of them. The stream therefore
counts failures in panes, the short stretches that windows are made of. Panes are
kept in Spark's stateful aggregation until the watermark (newest event time minus
the allowed lateness) passes them. Only then are they final and stored, and with
them the windows that they complete, once per batch id, so no stored row is ever
rewritten. Windows still open when the input ends are put together from the
latest stored panes and the stream's state whenever the result is read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.exact import BYTES, as_bytes
from logwarden.functions.params import positive_int
from logwarden.operators.logins import severity_band
from logwarden.sources.schemas import LOGIN_FAILED
from logwarden.sources.session import cut_lineage, prepare_session
from logwarden.sources.store import TableStore
from logwarden.sources.tables import empty_like
from logwarden.streaming.common import checkpoint_dir, log_stream, run_available

WINDOW_COLUMNS = ["user_id", "source_ip", "window_start", "window_end", "failed_count",
                  "first_failed_ts", "last_failed_ts", "severity"]


_BEGINNING = -62_000_000_000_000_000  # microseconds; earlier than any log


def failed_login_panes(stream: DataFrame, pane_minutes: int, lateness_days=3) -> DataFrame:
    """Failures per (user, address, pane) with a watermark."""
    late = positive_int(lateness_days, 3, "lateness_days")
    return (
        stream.where((F.col("event_type") == LOGIN_FAILED) & F.col("ts").isNotNull())
        .withWatermark("ts", f"{late} days")
        .groupBy("user_id", "source_ip", F.window("ts", f"{pane_minutes} minutes"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select("user_id", "source_ip", F.col("window.start").alias("pane_start"), F.col("window.end").alias("pane_end"),
                "n", "first_ts", "last_ts")
    )


def open_panes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The panes of :func:`failed_login_panes` that its stream still holds open."""
    return (
        spark.read.format("statestore").load(checkpoint)
        .select("key.user_id", "key.source_ip", F.col("key.window.start").alias("pane_start"),
                F.col("key.window.end").alias("pane_end"), F.col("value.count").alias("n"),
                F.col("value.min").alias("first_ts"), F.col("value.max").alias("last_ts"))
    )


def windows_of_panes(panes: DataFrame, hours: int, slide: int, threshold: int) -> DataFrame:
    """The sliding windows with at least ``threshold`` failures.

    A pane is copied into its windows only if the panes less than a window away
    hold enough failures for some window to reach the threshold.
    """
    reach = hours * 3600 - 1
    near = Window.partitionBy("user_id", "source_ip").orderBy(F.unix_seconds("pane_start")).rangeBetween(-reach, reach)
    return (
        panes.withColumn("_near", F.sum("n").over(near)).where(F.col("_near") >= threshold)
        .groupBy("user_id", "source_ip", F.window("pane_start", f"{hours} hours", f"{slide} minutes"))
        .agg(F.sum("n").alias("failed_count"), F.min("first_ts").alias("first_failed_ts"),
             F.max("last_ts").alias("last_failed_ts"))
        .where(F.col("failed_count") >= threshold)
        .select("user_id", "source_ip", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "failed_count", "first_failed_ts",
                "last_failed_ts", severity_band(F.col("failed_count")).alias("severity"))
    )


def failed_login_windows_stream(spark: SparkSession, source_dir: str, output: str,
                                window_hours=24, slide_minutes=60, threshold=5,
                                lateness_days=3,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Sliding-window failure counts over arriving auth logs; windows at threshold.

    The result holds the final windows and those still open, with their
    counts so far. A trigger reads all files that have arrived: files read one by one
    in another order than they were written would move the watermark past rows still to come.
    """
    prepare_session(spark)
    n = positive_int(threshold, 5, "threshold")
    hours = positive_int(window_hours, 24, "window_hours")
    slide = positive_int(slide_minutes, 60, "slide_minutes")
    store = TableStore(spark, output)
    panes = failed_login_panes(log_stream(spark, "auth_logs", source_dir, max_files_per_trigger),
                               math.gcd(hours * 60, slide), lateness_days)
    instant = lambda micros: F.timestamp_micros(F.lit(micros))

    def final_until() -> int:
        """The end of the latest final pane; windows that end by then are stored."""
        return max([int(r["info"]) for r in store.tags("windows").select("info").collect()], default=_BEGINNING)

    def windows_after(end: int, more: DataFrame) -> DataFrame:
        """The windows that end after ``end``, from the stored panes and ``more``."""
        recent = store.read("panes", panes.schema).where(F.col("pane_start") > instant(end - hours * 3_600_000_000))
        return windows_of_panes(recent.unionByName(more), hours, slide, n).where(F.col("window_end") > instant(end))

    def add(batch: DataFrame, batch_id: int) -> None:
        tag = str(batch_id)
        if store.has_tag("windows", tag):
            return
        path, before = store.write_version("panes", batch), final_until()
        added = spark.read.schema(panes.schema).parquet(path)
        newest = added.agg(F.max(F.unix_micros("pane_end"))).first()[0]
        until = before if newest is None else max(before, newest)
        final = windows_after(before, added).where(F.col("window_end") <= instant(until))
        store.commit([("panes", "append", tag, path, None),
                      ("windows", "append", tag, store.write_version("windows", final), str(until))])

    checkpoint = checkpoint_dir(output, "windows")
    run_available(panes.writeStream.outputMode("append").foreachBatch(add), checkpoint)
    if not store.paths("windows"):  # nothing has arrived, so there is no state
        return windows_of_panes(spark.createDataFrame([], panes.schema), hours, slide, n)
    return store.read("windows").select(*WINDOW_COLUMNS).unionByName(windows_after(final_until(), open_panes(spark, checkpoint)))


def _daily_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("ts").isNotNull())
        .groupBy("user_id", F.to_date("ts").alias("day"))
        .agg(F.sum(as_bytes(F.col("bytes_transferred"))).cast(BYTES).alias("total_bytes"),
             F.count(F.lit(1)).alias("access_count"),
             F.count(F.when(F.col("is_sensitive"), F.lit(1))).alias("sensitive_count"))
    )


def daily_volume_stream(spark: SparkSession, source_dir: str, output: str,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Running bytes, accesses and sensitive accesses per user and UTC day.

    Each batch is summed per user and day and added to the stored totals, so
    a row counts however late it arrives. Totals are stored by day, and a batch reads and
    replaces only the days it has rows for.
    """
    prepare_session(spark)
    store = TableStore(spark, output)
    stream = log_stream(spark, "data_access_logs", source_dir, max_files_per_trigger)
    keys, sums = ["user_id", "day"], ["total_bytes", "access_count", "sensitive_count"]
    schema = _daily_totals(empty_like(spark, "data_access_logs")).schema

    def add(batch: DataFrame, batch_id: int) -> None:
        if store.has_tag("daily_batches", str(batch_id)):
            return
        totals = cut_lineage(_daily_totals(batch))
        days = [r["day"] for r in totals.select("day").distinct().collect()]
        stored = store.read_partitioned("daily_totals", "day", schema, [d.isoformat() for d in days])
        merged = stored.select(*totals.columns).unionByName(totals).groupBy(*keys).agg(
            *[F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in sums])
        entries = [("daily_batches", "append", str(batch_id), "", None)]
        if days:
            path = store.write_version("daily_totals", merged, partition_by=["day"])
            entries += [("daily_totals", "part", d.isoformat(), path, None) for d in days]
        store.commit(entries)

    run_available(stream.writeStream.foreachBatch(add), checkpoint_dir(output, "daily_totals"))
    return store.read_partitioned("daily_totals", "day", schema).select(*schema.fieldNames())
