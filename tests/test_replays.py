"""Hourly merges and rolling counts against plain Python on made-up logins."""

import datetime as dt
import random
from collections import Counter

from logwarden.operators.access import daily_volume_zscores
from logwarden.operators.logins import dormant_account_logins, rolling_failed_counts
from logwarden.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def auth(spark, rows):
    by_name = [dict(zip(("ts", "user_id", "source_ip", "event_type"), r)) for r in rows]
    schema = SCHEMAS["auth_logs"]
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in by_name], schema)


def failures(seed=3, n=300, hours=60):
    rng = random.Random(seed)
    return [(T0 + rng.choice([HOUR, HOUR / 2, HOUR / 3]) * rng.randrange(hours), rng.choice("ab"), "1.1.1.1", "LOGIN_FAILED")
            for _ in range(n)]


def test_rolling_counts_match_brute_force(spark):
    rows = failures()
    window = dt.timedelta(hours=6)
    want = Counter((r[1], r[0].replace(tzinfo=None), sum(r[1] == s[1] and r[0] - window < s[0] <= r[0] for s in rows)) for r in rows)
    got = Counter((r.user_id, r.ts.replace(tzinfo=None), r.rolling_count) for r in rolling_failed_counts(auth(spark, rows), 6).collect())
    assert got == want


def test_dormant_login_prefers_a_known_address(spark):
    now = T0 + 100 * 24 * HOUR
    rows = [(now - HOUR, "a", None, "LOGIN_SUCCESS"), (now - HOUR, "a", "2.2.2.2", "LOGIN_SUCCESS")]
    assert [r.source_ip for r in dormant_account_logins(auth(spark, rows), now).collect()] == ["2.2.2.2"]


def test_zscores_keep_days_without_user(spark):
    rows = [{"ts": T0, "bytes_transferred": 5}]
    schema = SCHEMAS["data_access_logs"]
    log = spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)
    assert daily_volume_zscores(log).count() == 1
