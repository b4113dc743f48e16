"""Findings corrected for late rows equal findings over the whole log. The logins are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from logwarden.plans.corrections import DailyFindings
from logwarden.sources.schemas import SCHEMAS
from logwarden.sources.store import TableStore

FIRST, LAST = dt.date(2024, 3, 1), dt.date(2024, 3, 8)


def bag(df):
    return Counter(map(tuple, df.collect()))


def made_up_logins(spark, seed: int, days: range, rows: int):
    rng = random.Random(seed)
    at = lambda: dt.datetime(2024, 3, rng.choice(days), rng.randrange(24), rng.choice([0, 30]))
    return spark.createDataFrame([(at(), rng.choice([None, "a", "b"]), rng.choice([None, "x", "y"]), rng.choice(["LOGIN_FAILED", "LOGIN_SUCCESS"]))
                                  for _ in range(rows)], SCHEMAS["auth_logs"])


def test_a_delivery_without_failures_changes_nothing(spark, scratch_dir):
    findings = DailyFindings(TableStore(spark, scratch_dir))
    empty = spark.createDataFrame([], SCHEMAS["auth_logs"])
    with pytest.raises(ValueError):
        findings.correct(empty, "too early")
    stored = bag(findings.run(made_up_logins(spark, 1, range(1, 9), 400), FIRST, LAST))
    assert findings.correct(empty, "empty").count() == 0 and bag(findings.read()) == stored
