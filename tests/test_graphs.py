"""Connected account groups against a union-find pass over rows built here.

Accounts and addresses are made up for the tests. A long chain of
accounts linked pairwise through addresses, a star around one shared
address, a gateway address over the user limit, NULL keys and failures
check the components, the least-id label and the gateway rule.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from logwarden.operators.graphs import shared_address_account_groups
from logwarden.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 3, 30, 12, 0, tzinfo=dt.timezone.utc)
SEEN = AS_OF - dt.timedelta(days=1)


def union_find_groups(edges, max_users_per_ip):
    users_of: dict = {}
    for user, ip in edges:
        users_of.setdefault(ip, set()).add(user)
    parent: dict = {}

    def find(u):
        while parent.setdefault(u, u) != u:
            u = parent[u]
        return u

    for ip, users in users_of.items():
        users = sorted(users)
        for u in users:
            find(u)
        if len(users) > max_users_per_ip:
            continue
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    return Counter({(u, min(m), len(m)): 1 for m in members.values() for u in m})


def made_up_logins():
    rows, edges = [], []

    def ok(user, ip, ts=SEEN, event="LOGIN_SUCCESS"):
        rows.append((ts, user, ip, event))

    # A chain of 60 accounts: u_k and u_(k+1) share address c_k, listed in
    # reverse so the least id starts at the far end of the chain.
    for k in range(60):
        ok(f"u{k:03d}", f"c{k}")
        ok(f"u{k + 1:03d}", f"c{k}")
        edges += [(f"u{k:03d}", f"c{k}"), (f"u{k + 1:03d}", f"c{k}")]
    # A star around one address, plus a repeated row.
    for k in range(5):
        ok(f"s{k}", "star")
        edges.append((f"s{k}", "star"))
    ok("s0", "star")
    # A gateway over either limit links nobody, but its users still appear.
    for k in range(4):
        ok(f"g{k}", "gateway")
        edges.append((f"g{k}", "gateway"))
    # Ignored: NULL keys, failures, other events, old rows.
    ok(None, "star")
    ok("s9", None)
    ok("f0", "star", event="LOGIN_FAILED")
    ok("x0", "star", event="login_success")
    ok("old", "star", ts=AS_OF - dt.timedelta(days=40))
    return rows, edges


@pytest.mark.parametrize("max_users", [3, 5])
def test_groups_match_union_find(spark, max_users):
    rows, edges = made_up_logins()
    auth = spark.createDataFrame(rows, SCHEMAS["auth_logs"]).repartition(4)
    got = Counter(tuple(r) for r in shared_address_account_groups(
        auth, AS_OF, lookback_days=30, max_users_per_ip=max_users).collect())
    assert got == union_find_groups(edges, max_users)
