"""Daily failed-login findings that are corrected when late log rows arrive.

Besides the findings, the failures of every pair and day are stored, also those below
the threshold. Late rows then only add to the stored counts of the days they can
affect; the log is not read again, and all other days keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.params import positive_int
from logwarden.functions.timebounds import day_range, to_day
from logwarden.operators.logins import severity_band
from logwarden.plans.backfill import failed_logins_backfill
from logwarden.sources.session import cut_lineage
from logwarden.sources.store import TableStore

KEYS = ["run_date", "user_id", "source_ip"]
COUNTS = "run_date date, user_id string, source_ip string, failed_count bigint, first_failed_ts timestamp, last_failed_ts timestamp"
FINDINGS = f"{COUNTS}, recommended_severity string"
COLUMNS = [column.split()[0] for column in FINDINGS.split(", ")]
CHANGES = ("run_date date, user_id string, source_ip string, old_failed_count bigint, new_failed_count bigint,"
           " old_severity string, new_severity string")


class DailyFindings:
    """The stored findings of one window and threshold, with the counts behind them."""

    def __init__(self, store: TableStore, window_hours=24, threshold=5):
        self.store = store
        self.hours = positive_int(window_hours, 24, "window_hours")
        self.threshold = positive_int(threshold, 5, "threshold")
        self.counts = f"failed_login_counts_{self.hours}h"
        self.findings = f"failed_logins_{self.hours}h_{self.threshold}"
        self.changes = f"{self.findings}_changes"

    def _daily_counts(self, log: DataFrame, first_day, last_day) -> DataFrame:
        daily = failed_logins_backfill(log, first_day, last_day, self.hours, 1).drop("recommended_severity")
        return daily.withColumn("previous_count", F.lit(None).cast("bigint"))

    def _flagged(self, count: Column | str) -> Column:
        return F.col(count) >= self.threshold

    def _write_days(self, counts: DataFrame, days: list[str]) -> tuple[DataFrame, list[tuple]]:
        """Write counts and findings of ``days``; the written counts and what to commit."""
        path = self.store.write_version(self.counts, counts, ["run_date"], KEYS[1:])
        written = self.store.spark.read.schema(counts.schema).parquet(path)
        found = written.where(self._flagged("failed_count")).withColumn("recommended_severity", severity_band(F.col("failed_count")))
        findings = self.store.write_version(self.findings, found.select(*COLUMNS), ["run_date"], KEYS[1:])
        return written, [(name, "part", day, at, None) for name, at in ((self.counts, path), (self.findings, findings)) for day in days]

    def run(self, log: DataFrame, first_day, last_day) -> DataFrame:
        """Store the findings of every day from ``first_day`` to ``last_day``, as the log has them now."""
        days = [d.isoformat() for d in day_range(to_day(first_day), to_day(last_day))]
        self.store.commit(self._write_days(self._daily_counts(log, first_day, last_day), days)[1])
        return self.read()

    def read(self) -> DataFrame:
        """The findings as they stand."""
        return self.store.read_partitioned(self.findings, "run_date", FINDINGS).select(*COLUMNS)

    def correct(self, late: DataFrame, delivery: str) -> DataFrame:
        """Add the ``late`` rows to the stored days; the findings that this added or changed.

        New counts, findings and the report of the changes become visible in one commit under the
        name of the ``delivery``. A delivery given again writes nothing and returns its report.
        Days never run are left to their own run.
        """
        if not self.store.has_tag(self.changes, delivery):
            stored = {r["tag"] for r in self.store.partitions(self.counts).select("tag").collect()}
            if not stored:
                raise ValueError("no findings are stored that could be corrected")
            added = self._daily_counts(late, min(stored), max(stored))
            added = cut_lineage(added.where(F.col("run_date").cast("string").isin(*stored)))
            days = [str(r["run_date"]) for r in added.select("run_date").distinct().collect()]
            before = self.store.read_partitioned(self.counts, "run_date", COUNTS, days)
            merged = (before.withColumn("previous_count", F.col("failed_count")).unionByName(added).groupBy(*KEYS)
                      .agg(F.sum("failed_count").alias("failed_count"), F.min("first_failed_ts").alias("first_failed_ts"),
                           F.max("last_failed_ts").alias("last_failed_ts"), F.max("previous_count").alias("previous_count")))
            written, entries = self._write_days(merged, days)
            known = lambda value: F.when(self._flagged("previous_count"), value)
            changed = written.where(self._flagged("failed_count") & ~F.col("failed_count").eqNullSafe(F.col("previous_count"))).select(
                *KEYS, known(F.col("previous_count")).alias("old_failed_count"), F.col("failed_count").alias("new_failed_count"),
                known(severity_band(F.col("previous_count"))).alias("old_severity"), severity_band(F.col("failed_count")).alias("new_severity"))
            report = self.store.write_version(self.changes, changed)
            self.store.commit([*entries, (self.changes, "append", delivery, report, None)])
        path = self.store.tags(self.changes).where(F.col("tag") == delivery).first()["path"]
        return self.store.spark.read.schema(CHANGES).parquet(path)
