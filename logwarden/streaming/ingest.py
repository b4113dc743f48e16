"""Continuous loading and stateless flagging of arriving log files.

Both use Spark's file sink, whose commit log makes each micro-batch's
files visible exactly once, so stops and restarts neither lose nor double
rows. Reading the output folder goes through that log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.access import flag_off_hours, sensitive_access_local
from logwarden.sources.loaders import split_log
from logwarden.sources.session import prepare_session
from logwarden.streaming.common import checkpoint_dir, log_stream, run_available


def ingest_auth_logs(spark: SparkSession, source_dir: str, output: str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    """Load arriving auth-log files into a date-partitioned table and a quarantine.

    Validity is that of the batch loader; late rows land in their own day.
    Returns the loaded table.
    """
    prepare_session(spark)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    stream = log_stream(spark, "auth_logs", source_dir, max_files_per_trigger)
    valid, quarantine = split_log(stream, "auth_logs")
    table = os.path.join(output, "auth_logs")
    rejected = os.path.join(output, "auth_logs_quarantine")
    run_available(valid.writeStream.format("parquet").partitionBy("event_date")
                  .option("path", table), checkpoint_dir(output, "auth_logs"))
    run_available(quarantine.writeStream.format("parquet").option("path", rejected),
                  checkpoint_dir(output, "auth_logs_quarantine"))
    return spark.read.parquet(table).select("ts", "user_id", "source_ip", "event_type",
                                            "event_date")


def off_hours_access_stream(spark: SparkSession, source_dir: str, output: str,
                            start_hour=8, end_hour=18, timezone="UTC",
                            max_files_per_trigger: int | None = 1) -> DataFrame:
    """Flag each arriving sensitive access by local hour; append-only output.

    No age limit: every sensitive row with a time is flagged as it arrives.
    """
    prepare_session(spark)
    stream = log_stream(spark, "data_access_logs", source_dir, max_files_per_trigger)
    flagged = (
        flag_off_hours(sensitive_access_local(stream.where(F.col("ts").isNotNull()),
                                              None, timezone, days=None),
                       start_hour, end_hour)
        .select("user_id", "ts", "resource", F.col("operation_type").alias("operation"),
                "local_hour", "is_off_hours")
    )
    table = os.path.join(output, "off_hours_access")
    run_available(flagged.writeStream.format("parquet").option("path", table),
                  checkpoint_dir(output, "off_hours_access"))
    return spark.read.parquet(table)
