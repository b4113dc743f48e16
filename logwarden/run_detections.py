"""Runs the five detections from the shell and stores their findings.

    spark-submit logwarden/run_detections.py TABLES OUTPUT [--as-of INSTANT] [--threshold 5] ...

TABLES is the folder of ``<table>.parquet``, OUTPUT receives one findings table
per detection. Options left out or empty take the detections' defaults. The exit
status is 0 only when all five findings tables are stored.
"""

from __future__ import annotations

import argparse
import dataclasses
import re
import sys
from pathlib import Path

if __name__ == "__main__":  # spark-submit puts this file's folder on the path, not the library's
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.plans import jobs
from logwarden.plans.suite import DetectionParams, findings_report
from logwarden.sources.session import new_run_folder, resolve_as_of

PLACEHOLDER = re.compile(r"<[^<>]*>")


def arguments(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="run_detections", description="Run all five detections.")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--as-of")
    for field in dataclasses.fields(DetectionParams):
        parser.add_argument("--" + field.name.replace("_", "-"))
    return parser.parse_args(argv)


def main(argv: list[str]) -> int:
    """Exit status of one run; failures are explained on standard error."""
    if left := [a for a in argv if PLACEHOLDER.search(a)]:
        print(f"replace the placeholder in {left[0]!r}", file=sys.stderr)
        return 1
    given = {name: value or None for name, value in vars(arguments(argv)).items()}
    spark = SparkSession.builder.appName("run_detections").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    try:
        report = jobs.detection_suite(spark, given.pop("tables"), output=given.pop("output"), **given).collect()
    except Exception as error:
        print(f"detections failed: {error}", file=sys.stderr)
        return 2
    for row in report:
        print(row["detection"], row["row_count"])
    return 0


def command_report(spark: SparkSession, folder: str, output: str | None = None, **options) -> DataFrame:
    """Run the command on a folder and count what it stored, one row per detection with its exit status.

    A command that fails raises, since it has stored nothing that could be counted.
    """
    as_of = options.pop("as_of", None) or resolve_as_of(spark, None)
    output = output or new_run_folder(spark, "run_detections")
    argv = [folder, output, "--as-of", str(as_of)]
    for name, value in options.items():
        argv += ["--" + name.replace("_", "-"), "" if value is None else str(value)]
    if status := main(argv):
        raise RuntimeError(f"the command ended with status {status}")
    return findings_report(jobs.suite_store(spark, output, resolve_as_of(spark, as_of))).withColumn("exit_status", F.lit(0))


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
