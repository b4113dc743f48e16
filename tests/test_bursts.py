"""Failure bursts against a brute-force pass over rows built here.

Accounts and addresses are made up for the tests. The rows cross hour
edges, sit exactly one gap apart, repeat the same instant, carry NULL
keys and give one pair many sparse and dense runs, so both the per-hour
merge and the merge of pieces at hour edges are exercised.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from logwarden.functions.intervals import merge_close_intervals
from logwarden.operators import logins as L
from logwarden.sources.schemas import SCHEMAS
from logwarden.sources.store import TableStore
from logwarden.streaming.sessions import merge_stored, process_batch

T0 = dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)


def brute_bursts(rows, gap_minutes, min_failures):
    by_pair: dict = {}
    for ts, user, ip, event in rows:
        if event == "LOGIN_FAILED" and ts is not None:
            by_pair.setdefault((user, ip), []).append(ts)
    out = Counter()
    gap = dt.timedelta(minutes=gap_minutes)
    for (user, ip), times in by_pair.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev >= gap:
                if n >= min_failures:
                    out[(user, ip, start, prev, n)] += 1
                start, n = t, 0
            n += 1
            prev = t
        if n >= min_failures:
            out[(user, ip, start, prev, n)] += 1
    return out


def made_up_rows(seed=11):
    rng = random.Random(seed)
    rows = []
    # A hot pair: runs of dense failures separated by gaps around 30 minutes,
    # over two days, crossing many hour edges.
    t = T0
    for _ in range(400):
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 59, 61, 120]),
                          seconds=rng.choice([0, 0, 17]))
        rows.append((t, "svc_hot", "10.0.0.1", "LOGIN_FAILED"))
        if rng.random() < 0.1:
            rows.append((t, "svc_hot", "10.0.0.1", "LOGIN_FAILED"))  # same instant twice
    # Exactly one gap apart, across an hour edge: separate bursts.
    edge = T0 + dt.timedelta(hours=5)
    rows += [(edge - dt.timedelta(minutes=30) + dt.timedelta(minutes=i), "u_edge", "10.0.0.2",
              "LOGIN_FAILED") for i in range(0, 1)]
    rows += [(edge + dt.timedelta(minutes=i), "u_edge", "10.0.0.2", "LOGIN_FAILED")
             for i in range(6)]
    # One microsecond under a gap across an hour edge: one burst.
    rows += [(edge + dt.timedelta(minutes=50) + dt.timedelta(minutes=i), "u_near", "10.0.0.3",
              "LOGIN_FAILED") for i in range(3)]
    rows += [(edge + dt.timedelta(minutes=82, microseconds=-1) + dt.timedelta(minutes=i),
              "u_near", "10.0.0.3", "LOGIN_FAILED") for i in range(3)]
    # NULL keys form pairs of their own; NULL times and other events never count.
    rows += [(T0 + dt.timedelta(minutes=i), None, "10.0.0.4", "LOGIN_FAILED") for i in range(6)]
    rows += [(T0 + dt.timedelta(minutes=i), "u_null_ip", None, "LOGIN_FAILED") for i in range(6)]
    rows += [(None, "u_null_ip", None, "LOGIN_FAILED")] * 3
    rows += [(T0 + dt.timedelta(minutes=i), "u_mixed", "10.0.0.5",
              "LOGIN_FAILED" if i % 2 else "LOGIN_SUCCESS") for i in range(12)]
    rows += [(T0 + dt.timedelta(minutes=i), "u_case", "10.0.0.6", "login_failed")
             for i in range(8)]
    return rows


def naive(v):
    return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def as_naive(counter):
    return Counter({tuple(naive(v) for v in k): n for k, n in counter.items()})


@pytest.mark.parametrize("gap,min_failures", [(30, 5), (30, 1), (60, 3), (0, 1)])
def test_bursts_match_brute_force(spark, gap, min_failures):
    rows = made_up_rows()
    auth = spark.createDataFrame(rows, SCHEMAS["auth_logs"]).repartition(5)
    got = bag(L.failed_login_bursts(auth, gap, min_failures))
    assert got == as_naive(brute_bursts(rows, gap, min_failures))


def test_long_pieces_reaching_over_buckets_are_merged(spark):
    # A piece from an earlier bucket reaching past later pieces must absorb them.
    h, m = dt.timedelta(hours=1), dt.timedelta(minutes=1)
    pieces = spark.createDataFrame(
        [("a", "x", T0, T0 + 5 * h, 2),
         ("a", "x", T0 + 2 * h, T0 + 2 * h, 1),
         ("a", "x", T0 + 2 * h + 40 * m, T0 + 2 * h + 40 * m, 1),
         ("a", "x", T0 + 7 * h, T0 + 7 * h, 1)],
        "user_id string, source_ip string, start timestamp, end timestamp, n bigint")
    got = bag(merge_close_intervals(pieces, ["user_id", "source_ip"], 30 * 60_000_000,
                                    3_600_000_000))
    want = Counter({("a", "x", T0, T0 + 5 * h, 4): 1, ("a", "x", T0 + 7 * h, T0 + 7 * h, 1): 1})
    assert got == as_naive(want)


def test_a_batch_stores_only_its_own_pieces(spark, scratch_dir):
    """Two made-up batches with one failure each, ten minutes apart around midnight."""
    store = TableStore(spark, scratch_dir)
    for tag, ts in (("0", "2024-01-01 23:55:00"), ("1", "2024-01-02 00:05:00")):
        batch = spark.sql(f"SELECT 'ana' user_id, '10.0.0.1' source_ip, 'LOGIN_FAILED' event_type, timestamp'{ts}' ts")
        process_batch(store, batch, tag, 30)
        process_batch(store, batch, tag, 30)  # replayed
    assert [spark.read.parquet(path).count() for path in store.paths("bursts")] == [1, 1]
    merge_stored(store, 30)
    assert [r.n for r in store.read("bursts").collect()] == [2]
