"""Steps on whole logs give each task a bounded number of rows and shuffle them no more than needed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from logwarden.functions.skew import tasks_for
from logwarden.sources.schemas import SCHEMAS


def made_up(spark, name):
    """Forty rows, each of them twice, over four days; made up for these tests."""
    n = F.col("id") % 40
    values = {"timestamp": F.timestamp_seconds(F.lit(1_709_280_000) + n * 8_000), "bigint": n, "boolean": n % 2 == 0}
    return spark.range(80).select(*[
        F.when(F.lit(f.name == "event_type"), "LOGIN_FAILED").when(F.lit(f.name == "action"), "GRANT ROLE").otherwise(F.substring(F.concat(F.lit("a"), n), 1, 1)).alias(f.name)
        if f.dataType.simpleString() == "string" else values[f.dataType.simpleString()].alias(f.name) for f in SCHEMAS[name].fields])


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", line) for line in plan.splitlines() if "Exchange " in line]


def test_tasks_grow_with_the_rows():
    assert [tasks_for(n) for n in (0, 1, 500_000, 500_001, 50_000_000)] == [1, 1, 1, 2, 100]
