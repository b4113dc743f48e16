"""Notifications against a walk through each account's alerts in order. The alerts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from logwarden.operators.notifications import alert_notifications

START = dt.datetime(2024, 3, 1)


def walked(alerts, quiet):
    by_account, out = defaultdict(list), []
    for detection, user, at in alerts:
        by_account[detection, user].append(at)
    for key, times in by_account.items():
        raised = None
        for at in sorted(times):
            if raised is None or (at != raised[2] and at - raised[2] >= quiet):
                raised = [*key, at, 0, at]
                out.append(raised)
            raised[3:] = raised[3] + 1, at
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("quiet_hours", [0, 1, 24, 5000])
def test_notifications_equal_a_walk_in_order(spark, quiet_hours):
    rng = random.Random(quiet_hours)
    alerts = [(rng.choice("ab"), rng.choice([None, "", "=", "u1", "u2"]), START + dt.timedelta(minutes=30 * rng.randrange(1500)))
              for _ in range(1200)]
    alerts += [("a", "once", START), ("a", "u1", START), ("a", "u1", START)]
    table = spark.createDataFrame(alerts, "detection string, user_id string, event_ts timestamp")
    found = sorted(map(tuple, alert_notifications(table, quiet_hours).collect()), key=str)
    assert found == walked(alerts, dt.timedelta(hours=quiet_hours))


def test_no_alerts_give_no_notifications(spark):
    assert alert_notifications(spark.createDataFrame([], "detection string, user_id string, event_ts timestamp")).count() == 0
