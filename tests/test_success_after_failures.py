"""Successes after repeated failures, against a plain count over made-up logins."""

from __future__ import annotations

import datetime as dt
import random

from logwarden.operators.logins import success_after_failures
from logwarden.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 3, 2, 12, tzinfo=dt.timezone.utc)


def expected(rows, threshold):
    """Per pair of known user and address: failures, first failure, first later success, later successes."""
    start = AS_OF - dt.timedelta(hours=24)
    found = {}
    for pair in {(user, ip) for _, user, ip, _ in rows if user and ip}:
        own = [(ts, kind) for ts, user, ip, kind in rows if (user, ip) == pair and ts is not None]
        failed = [ts for ts, kind in own if kind == "LOGIN_FAILED" and ts >= start]
        if len(failed) >= threshold:
            later = [ts for ts, kind in own if kind == "LOGIN_SUCCESS" and ts > min(failed)]
            if later:
                found[pair] = (len(failed), min(failed), min(later), len(later))
    return found


def test_counts_around_the_hour_of_the_first_failure(spark):
    rng = random.Random(5)
    rows = [(AS_OF - dt.timedelta(minutes=15 * rng.randrange(130)), rng.choice(["ana", "bo", "cy", None]),
             rng.choice(["10.0.0.1", "10.0.0.2", None]), rng.choice(["LOGIN_FAILED", "LOGIN_SUCCESS"])) for _ in range(400)]
    # "di" fails once at 11:30: successes before, at and after it within the hour, and on later hours
    at = AS_OF.replace(hour=11, minute=30)
    rows += [(at, "di", "10.0.0.3", "LOGIN_FAILED")] + [
        (at + dt.timedelta(minutes=m), "di", "10.0.0.3", "LOGIN_SUCCESS") for m in (-10, 0, 10, 10, 30, 95)]
    rows += [(None, "ana", "10.0.0.1", "LOGIN_SUCCESS")]
    names = SCHEMAS["auth_logs"].fieldNames()
    order = [["ts", "user_id", "source_ip", "event_type"].index(n) for n in names]
    auth = spark.createDataFrame([tuple(r[i] for i in order) for r in rows], SCHEMAS["auth_logs"])
    utc = lambda ts: ts.replace(tzinfo=dt.timezone.utc)
    for threshold in (1, 12):
        result = {(r.user_id, r.source_ip): (r.failed_count, utc(r.first_failed_ts), utc(r.first_success_ts), r.successes_after)
                  for r in success_after_failures(auth, AS_OF, 24, threshold).collect()}
        assert result and result == expected(rows, threshold)
