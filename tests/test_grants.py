"""Short-lived grants against a brute-force pairing of rows built here.

Admins, accounts and roles are made up for the tests. The rows cover
revokes exactly at the limit and at the grant's own instant, repeated
grants, ties between revoking admins (one NULL), kinds that do not pair,
odd spacing and case in actions, NULL objects, old grants, and one hot
target whose grants and revokes cross many time-bucket edges.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from logwarden.operators.permissions import short_lived_grants
from logwarden.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 3, 30, 12, 0, tzinfo=dt.timezone.utc)
H = dt.timedelta(hours=1)
KINDS = {"GRANT ROLE": ("role", True), "REVOKE ROLE": ("role", False),
         "GRANT ADMIN OPTION": ("admin option", True),
         "REVOKE ADMIN OPTION": ("admin option", False),
         "ADD TO GROUP": ("group", True), "REMOVE FROM GROUP": ("group", False)}


def brute(rows, lookback_days, max_hours):
    def parsed(giving):
        out = []
        for ts, admin, target, action, obj, _ in rows:
            a = " ".join(p for p in (action or "").upper().split(" ") if p)
            if ts is None or target is None or obj is None or a not in KINDS:
                continue
            kind, gives = KINDS[a]
            if gives == giving:
                out.append((ts, admin, target, obj, kind))
        return out

    start = AS_OF - dt.timedelta(days=lookback_days)
    grants = {g for g in parsed(True) if g[0] >= start}
    revokes = parsed(False)
    out = Counter()
    for g_ts, g_admin, target, obj, kind in grants:
        later = [(r_ts, r_admin) for r_ts, r_admin, r_t, r_o, r_k in revokes
                 if (r_t, r_o, r_k) == (target, obj, kind)
                 and g_ts < r_ts < g_ts + dt.timedelta(hours=max_hours)]
        if not later:
            continue
        r_ts, r_admin = min(later, key=lambda x: (x[0], x[1] is not None, x[1] or ""))
        held = int((r_ts - g_ts) // dt.timedelta(seconds=1))
        out[(target, obj, kind, g_ts.replace(tzinfo=None), g_admin, r_ts.replace(tzinfo=None),
             r_admin, held, g_admin is not None and g_admin == r_admin)] += 1
    return out


def made_up_audit(seed=5):
    rng = random.Random(seed)
    t0 = AS_OF - dt.timedelta(days=3)
    rows = []

    def ch(ts, admin, target, action, obj):
        rows.append((ts, admin, target, action, obj, None))

    # Exactly at the limit (not paired) and at the same instant (not paired).
    ch(t0, "adm_a", "u1", "GRANT ROLE", "DB_ADMIN")
    ch(t0 + 24 * H, "adm_b", "u1", "REVOKE ROLE", "DB_ADMIN")
    ch(t0 + 30 * H, "adm_a", "u2", "GRANT ROLE", "DB_ADMIN")
    ch(t0 + 30 * H, "adm_a", "u2", "REVOKE ROLE", "DB_ADMIN")
    # Repeated grant, two revokes: the earliest wins; a tie with a NULL admin.
    for _ in range(3):
        ch(t0 + 2 * H, "adm_c", "u3", "ADD TO GROUP", "backup_operators")
    ch(t0 + 5 * H, "adm_z", "u3", "REMOVE FROM GROUP", "backup_operators")
    ch(t0 + 5 * H, None, "u3", "REMOVE FROM GROUP", "backup_operators")
    ch(t0 + 6 * H, "adm_c", "u3", "REMOVE FROM GROUP", "backup_operators")
    # Kinds that do not pair, odd spacing and case, NULL objects and targets.
    ch(t0 + 1 * H, "adm_d", "u4", "GRANT ROLE", "ANALYST")
    ch(t0 + 2 * H, "adm_d", "u4", "REMOVE FROM GROUP", "ANALYST")
    ch(t0 + 3 * H, "adm_d", "u4", " Revoke  Role ", "ANALYST")
    ch(t0 + 1 * H, "adm_e", "u5", "GRANT ADMIN OPTION", None)
    ch(t0 + 2 * H, "adm_e", "u5", "REVOKE ADMIN OPTION", None)
    ch(t0 + 1 * H, "adm_e", None, "GRANT ROLE", "X")
    ch(t0 + 2 * H, "adm_e", None, "REVOKE ROLE", "X")
    ch(None, "adm_e", "u6", "GRANT ROLE", "X")
    # A grant older than the lookback is left out.
    ch(AS_OF - dt.timedelta(days=40), "adm_f", "u7", "GRANT ROLE", "X")
    ch(AS_OF - dt.timedelta(days=40) + H, "adm_f", "u7", "REVOKE ROLE", "X")
    # A hot target: many grants and revokes at random minutes over two days.
    for _ in range(300):
        ts = t0 + dt.timedelta(minutes=rng.randrange(0, 48 * 60), seconds=rng.choice([0, 30]))
        action = rng.choice(["GRANT ROLE", "REVOKE ROLE", "GRANT  ROLE", "revoke role"])
        ch(ts, rng.choice(["adm_h", "adm_i", None]), "svc_hot", action, "DEPLOY_ADMIN")
    return rows


@pytest.mark.parametrize("lookback_days,max_hours", [(30, 24), (30, 1), (2, 5)])
def test_pairs_match_brute_force(spark, lookback_days, max_hours):
    rows = made_up_audit()
    audit = spark.createDataFrame(rows, SCHEMAS["user_permissions_audit"]).repartition(3)
    got = Counter(tuple(r) for r in short_lived_grants(audit, AS_OF, lookback_days,
                                                       max_hours).collect())
    assert got == brute(rows, lookback_days, max_hours)
    assert got


def test_zero_hours_is_refused(spark):
    audit = spark.createDataFrame([], SCHEMAS["user_permissions_audit"])
    with pytest.raises(ValueError):
        short_lived_grants(audit, AS_OF, 30, 0)
