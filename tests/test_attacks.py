"""Groups of attacking addresses against a comparison of all pairs. Accounts and addresses are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from logwarden.operators.attacks import coordinated_login_attacks
from logwarden.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 3, 30, 12, tzinfo=dt.timezone.utc)


def made_up_failures(seed: int):
    """Botnets that each try most of their own list, lone addresses, and one account that everybody tries."""
    rng = random.Random(seed)
    rows = []
    for net in range(6):
        accounts = [f"u{net}-{i}" for i in range(rng.choice([3, 4, 9, 20]))]
        for k in range(rng.choice([2, 5, 25])):
            tried = rng.sample(accounts, rng.randint(2, len(accounts))) + ["svc"] * rng.randint(0, 1)
            rows += [(f"10.{net}.0.{k}", user) for user in tried]
    rows += [(f"lone{k}", f"u{rng.randrange(6)}-{rng.randrange(9)}") for k in range(40) for _ in range(4)]
    rows += [("broad", f"u{net}-{i}") for net in range(6) for i in range(20)]
    return [(AS_OF - dt.timedelta(minutes=rng.randrange(9000)), user, ip, "LOGIN_FAILED") for ip, user in rows]


def compared_pairwise(rows, least, overlap):
    tried = defaultdict(set)
    for _, user, ip, _ in rows:
        tried[ip].add(user)
    large = {ip for ip in tried if len(tried[ip]) >= least}
    group = {ip: {ip} for ip in large}
    for a, b in combinations(sorted(large), 2):
        if len(tried[a] & tried[b]) >= Fraction(overlap) * len(tried[a] | tried[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for ip in group[b]:
                group[ip] = group[a]
    times = {ip: [r[0] for r in rows if r[2] == ip] for ip in large}
    return sorted((ip, min(g), len(g), len(set().union(*(tried[i] for i in g))), len(tried[ip]), len(times[ip]), min(times[ip]), max(times[ip]))
                  for ip, g in group.items() if len(g) > 1)


@pytest.mark.parametrize("seed, least, overlap", [(1, 3, "0.5"), (2, 1, "0.8"), (3, 3, "0.34"), (4, 2, "1")])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed, least, overlap):
    rows = made_up_failures(seed)
    odd = [(AS_OF, None, "10.0.0.0", "LOGIN_FAILED"), (AS_OF, "u0-0", None, "LOGIN_FAILED"), (AS_OF, "u0-0", "x", "LOGIN_SUCCESS"),
           (AS_OF - dt.timedelta(days=40), "new", "10.0.0.0", "LOGIN_FAILED")]
    found = coordinated_login_attacks(spark.createDataFrame(rows + odd, SCHEMAS["auth_logs"]), AS_OF, 30, least, overlap)
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    assert sorted((*r[:6], utc(r[6]), utc(r[7])) for r in found.collect()) == compared_pairwise(rows, least, overlap)


def test_no_failures_give_no_groups(spark):
    assert coordinated_login_attacks(spark.createDataFrame([], SCHEMAS["auth_logs"]), AS_OF).count() == 0
