"""Bursts of failed logins over the login stream, with state across batches.

Each batch reduces its failures to pieces of bursts and adds them to a table,
under the batch id, so a replayed batch changes nothing. The batch reads nothing
that is stored, so its cost follows its own rows. When the input ends, all pieces
are merged once with the bursts seen before, joining what a late row connects.
Every row counts however late it arrives. The result is read from the merged
table: all bursts with enough failures. A later run goes on from the same bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.intervals import merge_close_intervals
from logwarden.functions.params import positive_int
from logwarden.sources.schemas import LOGIN_FAILED
from logwarden.sources.session import prepare_session
from logwarden.sources.store import TableStore
from logwarden.streaming.common import checkpoint_dir, log_stream, run_available

_KEYS = ["user_id", "source_ip"]
_STATE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
    T.StructField("n", T.LongType()),
])
_DAY = 24 * 3_600_000_000
_MERGED = "merged"


def process_batch(store: TableStore, batch: DataFrame, tag: str, gap_minutes: int) -> None:
    """Add the pieces of bursts in one batch of auth rows to the stored ones."""
    if store.has_tag("bursts", tag):
        return
    rows = (batch.where((F.col("event_type") == LOGIN_FAILED) & F.col("ts").isNotNull())
            .select(*_KEYS, F.col("ts").alias("start"), F.col("ts").alias("end"),
                    F.lit(1).cast("bigint").alias("n"), F.to_date("ts").alias("_day")))
    pieces = merge_close_intervals(rows, [*_KEYS, "_day"], gap_minutes * 60_000_000).drop("_day")
    store.append("bursts", pieces, tag)


def merge_stored(store: TableStore, gap_minutes: int) -> None:
    """Replace the stored pieces by the bursts that they make up."""
    if store.tags("bursts").where(F.col("tag") != _MERGED).count():
        merged = merge_close_intervals(store.read("bursts", _STATE), _KEYS, gap_minutes * 60_000_000, _DAY)
        store.replace_many({"bursts": store.write_version("bursts", merged)}, tag=_MERGED)


def failed_login_sessions_stream(spark: SparkSession, source_dir: str, output: str,
                                 gap_minutes=30, min_failures=5,
                                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """Failure bursts over all auth logs that have arrived."""
    prepare_session(spark)
    gap = positive_int(gap_minutes, 30, "gap_minutes")
    store = TableStore(spark, output)
    stream = log_stream(spark, "auth_logs", source_dir, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(store, batch, str(batch_id), gap)

    run_available(stream.writeStream.foreachBatch(on_batch), checkpoint_dir(output, "bursts"))
    merge_stored(store, gap)
    found = store.read("bursts", _STATE).where(F.col("n") >= positive_int(min_failures, 5, "min_failures"))
    return found.select(*_KEYS, F.col("start").alias("burst_start"), F.col("end").alias("burst_end"),
                        F.col("n").alias("failed_count"))
