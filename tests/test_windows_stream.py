"""Sliding windows of failed logins are stored once final; open ones are read from the state."""

from __future__ import annotations

import datetime as dt
import os

from logwarden.sources.schemas import SCHEMAS
from logwarden.streaming.windows import failed_login_windows_stream


def arrive(spark, folder, name, days):
    """Three made-up failures on each of the given days of January."""
    columns = SCHEMAS["auth_logs"].fieldNames()
    rows = [{"user_id": "ana", "source_ip": "10.0.0.1", "event_type": "LOGIN_FAILED",
             "ts": dt.datetime(2024, 1, day, 12, minute)} for day in days for minute in (1, 2, 3)]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS["auth_logs"]).coalesce(1).write.parquet(
        os.path.join(folder, "in", name))


def run(spark, folder):
    found = failed_login_windows_stream(spark, os.path.join(folder, "in", "*"), os.path.join(folder, "out"),
                                        window_hours=1, slide_minutes=60, threshold=3).collect()
    return sorted((r.window_start.day, r.failed_count) for r in found)


def stored(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "out", "windows", "*"))
    return sorted(r.window_start.day for r in rows.select("window_start").collect())


def test_windows_are_stored_once_final_and_shown_while_open(spark, scratch_dir):
    arrive(spark, scratch_dir, "a", [1])
    assert run(spark, scratch_dir) == [(1, 3)]
    assert stored(spark, scratch_dir) == []
    arrive(spark, scratch_dir, "b", [1, 10])  # late rows still join their open window
    assert run(spark, scratch_dir) == [(1, 6), (10, 3)]
    assert stored(spark, scratch_dir) == [1]
    assert run(spark, scratch_dir) == [(1, 6), (10, 3)]


def test_state_holds_panes_not_every_window(spark, scratch_dir):
    arrive(spark, scratch_dir, "a", [1])
    failed_login_windows_stream(spark, os.path.join(scratch_dir, "in", "*"), os.path.join(scratch_dir, "out"))
    state = spark.read.format("statestore").load(os.path.join(scratch_dir, "out", "_checkpoints", "windows"))
    assert state.count() == 1  # three failures of one hour, though 24 windows hold them


def test_windows_across_batches_equal_a_plain_count(spark, scratch_dir):
    """Windows of 6 hours every 90 minutes over made-up failures that arrive in three parts."""
    epoch, step, width = dt.datetime(1970, 1, 1), dt.timedelta(minutes=90), dt.timedelta(hours=6)
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(minutes=97 * i + i * i % 61) for i in range(240)]
    expected = {}
    for t in times:
        first = epoch + (t - epoch) // step * step
        for k in range(4):
            expected.setdefault(first - k * step, []).append(t)
    columns = SCHEMAS["auth_logs"].fieldNames()
    for part in range(3):
        rows = [{"user_id": "ana", "source_ip": None, "event_type": "LOGIN_FAILED", "ts": t} for t in times[part * 80:part * 80 + 80]]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS["auth_logs"]).coalesce(1).write.parquet(
            os.path.join(scratch_dir, "in", str(part)))
        found = failed_login_windows_stream(spark, os.path.join(scratch_dir, "in", "*"), os.path.join(scratch_dir, "out"),
                                            window_hours=6, slide_minutes=90, threshold=4, lateness_days=1).collect()
    assert sorted((r.window_start, r.window_end, r.failed_count, r.first_failed_ts, r.last_failed_ts) for r in found) == sorted(
        (s, s + width, len(ts), min(ts), max(ts)) for s, ts in expected.items() if len(ts) >= 4)
