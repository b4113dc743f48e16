"""Findings of many hourly runs at once equal one run of the suite per hour."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from logwarden.plans import jobs
from testtables import data_dir

UTC = dt.timezone.utc


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_default_period_is_the_whole_log(spark):
    hours = {r.as_of for r in jobs.scheduled_detection_runs(spark, data_dir("sf0.001")).collect()}
    assert len(hours) > 2900 and max(hours) - min(hours) == dt.timedelta(hours=len(hours) - 1)
