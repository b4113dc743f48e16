"""Follow-up analyses against plain replays of small random logs.

All accounts, addresses and tickets are made up for the tests. Instants repeat often, so ties
between events are covered, and some days lie far apart.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from logwarden.operators.investigation import incident_scope, permission_change_evidence, user_sessions
from logwarden.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 3, 30, 12, tzinfo=dt.timezone.utc)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)
USERS, IPS = ["ann", "bob", "Bob", "cy", "dee", "eli", None], ["1", "2", "3", "4", "5", "gate", None]


def moment(rng, days):
    """A minute of one of the last days, rarely one long ago."""
    return AS_OF - rng.choice([0] * 9 + [40]) * DAY - rng.randrange(days * 24 * 60) * MINUTE


def plain(ts):
    return ts and ts.replace(tzinfo=None)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sessions_deal_the_logs_by_account_once(spark):
    tables = [spark.createDataFrame([], SCHEMAS[n]) for n in ("auth_logs", "data_access_logs", "user_permissions_audit")]
    plan = user_sessions(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
