"""Learned baselines against brute force and planted patterns, on rows built here.

Accounts, addresses and resources are made up for the tests. The failure
forecast is exact, so it is compared with a plain Python replay; the
volume model and the clusters are checked on planted behaviour: a day far
from an account's normal volume must score highest and be flagged, and two
clearly different groups of accounts must fall into separate clusters.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from logwarden.operators import models as M
from logwarden.sources.schemas import SCHEMAS

D0 = dt.datetime(2024, 3, 1, 9, 0, tzinfo=dt.timezone.utc)


def day(i, hours=0):
    return D0 + dt.timedelta(days=i, hours=hours)


def brute_forecast(rows, h, sigmas, min_failures):
    counts: dict = {}
    for ts, user, _ip, event in rows:
        if event == "LOGIN_FAILED" and ts is not None and user is not None:
            key = (user, ts.date())
            counts[key] = counts.get(key, 0) + 1
    out = {}
    for user in {u for u, _ in counts}:
        days = sorted(d for u, d in counts if u == user)
        first, last = days[0], days[-1] + dt.timedelta(days=1)
        series = []
        d = first
        while d <= last:
            series.append((d, counts.get((user, d), 0)))
            d += dt.timedelta(days=1)
        for i, (d, n) in enumerate(series):
            prev = [c for _, c in series[max(0, i - h):i]]
            if prev:
                mean = sum(prev) / len(prev)
                spread = math.sqrt(sum((c - mean) ** 2 for c in prev) / len(prev))
                flag = n >= min_failures and n > mean + max(1.0, sigmas * spread)
            else:
                mean, flag = None, False
            out[(user, d)] = (n, mean, flag)
    return out


def test_failure_forecast_matches_replay(spark):
    rng = random.Random(3)
    rows = []
    for i in range(30):
        for _ in range(rng.choice([0, 1, 2, 3])):
            rows.append((day(i, rng.random() * 10), "steady", "10.2.0.1", "LOGIN_FAILED"))
    rows += [(day(25, 1), "steady", "10.2.0.9", "LOGIN_FAILED")] * 12  # a planted spike
    rows += [(day(3), "once", "10.2.0.2", "LOGIN_FAILED"),
             (day(9), "once", "10.2.0.2", "LOGIN_FAILED")]
    rows += [(day(5), "steady", "10.2.0.1", "LOGIN_SUCCESS"),
             (None, "once", "x", "LOGIN_FAILED"), (day(4), None, "x", "LOGIN_FAILED"),
             (day(4), "case", "x", "login_failed")]
    auth = spark.createDataFrame(rows, SCHEMAS["auth_logs"]).repartition(3)
    got = {(r.user_id, r.day): (r.failed_count, r.forecast, r.is_unexpected)
           for r in M.login_failure_forecast(auth, 7, 3.0, 5).collect()}
    want = brute_forecast(rows, 7, 3.0, 5)
    assert set(got) == set(want)
    for key, (n, mean, flag) in want.items():
        g = got[key]
        assert g[0] == n and g[2] == flag, key
        assert (g[1] is None and mean is None) or abs(g[1] - mean) < 1e-9, key
    assert got[("steady", day(25).date())][2]


def test_volume_model_flags_the_planted_day(spark):
    rng = random.Random(8)
    rows = []
    for user in ("ana", "ben"):
        for i in range(40):
            for _ in range(rng.randint(8, 12)):
                path = f"/share/{user}/f{rng.randint(1, 30)}"
                rows.append((day(i, rng.random() * 8), user, path,
                             rng.choice(["READ", "READ", "WRITE", "LIST"]),
                             rng.randint(900, 1100), False))
    # One day of ana's moves a hundred times the bytes, all as exports.
    rows += [(day(33, 2), "ana", "/share/ana/dump", "EXPORT", 100_000, True)] * 10
    access = spark.createDataFrame(rows, SCHEMAS["data_access_logs"]).repartition(4)
    scored = M.volume_anomaly_model(access, 4.0).collect()
    top = max(scored, key=lambda r: r.anomaly_score)
    assert (top.user_id, top.day) == ("ana", day(33).date()) and top.is_anomaly
    others = [r for r in scored if (r.user_id, r.day) != ("ana", day(33).date())]
    assert len(others) == 79 and not any(r.is_anomaly for r in others)


def test_clusters_separate_planted_groups(spark):
    rng = random.Random(13)
    auth, access = [], []
    for k in range(12):
        # Office staff: daytime logins from one address, light reading.
        u = f"office{k:02d}"
        auth += [(day(i, rng.random() * 6), u, "10.3.0.1", "LOGIN_SUCCESS") for i in range(20)]
        access += [(day(i, 1), u, f"/docs/{i % 5}", "READ", 2_000, False) for i in range(20)]
    for k in range(12):
        # Night batch accounts: many failures, many addresses, heavy exports.
        u = f"batch{k:02d}"
        auth += [(day(i, 15 + rng.random() * 2), u, f"10.4.{i}.{k}",
                  "LOGIN_FAILED" if i % 2 else "LOGIN_SUCCESS") for i in range(40)]
        access += [(day(i, 15), u, f"/warehouse/t{i}", "EXPORT", 5_000_000, True)
                   for i in range(40)]
    a = spark.createDataFrame(auth, SCHEMAS["auth_logs"])
    d = spark.createDataFrame(access, SCHEMAS["data_access_logs"])
    rows = M.user_behavior_clusters(a, d, k=2, seed=7).collect()
    assert len(rows) == 24
    office = {r.cluster for r in rows if r.user_id.startswith("office")}
    batch = {r.cluster for r in rows if r.user_id.startswith("batch")}
    assert len(office) == 1 and len(batch) == 1 and office != batch
    assert all(r.distance >= 0 for r in rows)


def test_empty_input_and_negative_history(spark):
    auth = spark.createDataFrame([], SCHEMAS["auth_logs"])
    assert M.login_failure_forecast(auth, 7).count() == 0
    with pytest.raises(ValueError):
        M.login_failure_forecast(auth, -1)
