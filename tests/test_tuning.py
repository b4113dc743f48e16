"""The tuning report, per-account limits and the shell command. All rows are made up for the tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from testtables import data_dir

from logwarden import run_detections
from logwarden.plans import jobs

SETTINGS = "user_id string, window_hours int, threshold int, lookback_days int, multiplier decimal(12,2), timezone string"
AS_OF = "2024-03-30T12:00:00Z"


def test_report_counts_the_rows_of_the_replays(spark):
    folder = data_dir("sf0.001")
    report = {(r.detection, int(r.setting)): r for r in jobs.threshold_tuning_report(spark, folder, [1, 5, 900], [2, 10]).collect()}
    assert len(report) == 5 and report["failed_logins", 900][2:] == (0, 0, 0, 0)
    for threshold in (1, 5):
        rows = jobs.failed_logins_backfill(spark, folder, threshold=threshold).collect()
        days = Counter(r.run_date for r in rows)
        assert report["failed_logins", threshold][2:] == (len(rows), len(days), len({r.user_id for r in rows}), max(days.values()))
    for multiplier in (2, 10):
        rows = jobs.unusual_volume_backfill(spark, folder, multiplier=multiplier).where("alert_flag AND ratio IS NOT NULL").collect()
        days = Counter(r.run_date for r in rows)
        assert report["unusual_data_volume", multiplier][2:] == (len(rows), len(days), len({r.user_id for r in rows}), max(days.values()))


@pytest.mark.parametrize("limits, shared", [
    ((None,) * 5, {}), ((240, 3, 20, "2.5", "Asia/Tokyo"), dict(window_hours=240, threshold=3, lookback_days=20, multiplier="2.5", timezone="Asia/Tokyo"))])
def test_equal_settings_for_all_give_the_plain_detections(spark, limits, shared):
    folder = data_dir("odd")
    logs = [jobs._read(spark, folder, n).select("user_id") for n in ("auth_logs", "data_access_logs")]
    users = [r.user_id for r in logs[0].union(logs[1]).dropna().distinct().collect()]
    row = [v if i != 3 or v is None else Decimal(v) for i, v in enumerate(limits)]
    found = jobs.user_tuned_alerts(spark, folder, AS_OF, spark.createDataFrame([(u, *row) for u in users], SETTINGS))
    plain = jobs.unified_alerts(spark, folder, AS_OF, **shared).where("detection != 'permission_changes' AND user_id IS NOT NULL")
    assert Counter(map(tuple, found.where("user_id IS NOT NULL").collect())) == Counter(
        map(tuple, plain.select("detection", "user_id", "event_ts").collect()))


def test_command_stores_what_the_suite_finds(spark):
    folder = data_dir("sf0.001")
    report = run_detections.command_report(spark, folder, as_of=AS_OF, threshold=3, timezone="")
    suite = {r.detection: r.row_count for r in jobs.detection_suite(spark, folder, AS_OF, threshold=3).collect()}
    assert {r.detection: r.row_count for r in report.collect()} == suite
    assert {r.exit_status for r in report.collect()} == {0}


@pytest.mark.parametrize("arguments", [
    ["<FOLDER>", "out"], ["missing_folder", "{out}"], ["{data}", "{out}", "--threshold", "many"], ["{data}", "{out}", "--timezone", "Mars/Base"]])
def test_failed_commands_report_no_completion(spark, scratch_dir, capsys, arguments):
    status = run_detections.main([a.format(out=scratch_dir, data=data_dir("sf0.001")) for a in arguments])
    printed = capsys.readouterr()
    assert status == (1 if arguments[0] == "<FOLDER>" else 2)
    assert printed.out == "" and printed.err
