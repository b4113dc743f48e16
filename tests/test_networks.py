"""Countries of addresses against a comparison with every known address. All rows are made up for the test."""

import ipaddress
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from logwarden.operators import networks
from logwarden.operators.networks import login_address_countries
from logwarden.sources.schemas import SCHEMAS


def bits(text):
    try:
        address = ipaddress.ip_address(text.strip(" \t"))
    except ValueError:
        return None
    return f"{int(address):0{address.max_prefixlen}b}"


def shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a)) if len(a) == len(b) else -1


def test_equals_comparison_with_every_known_address(spark):
    rng = random.Random(4)
    v4 = lambda: f"10.{rng.choice([1, 2])}.{rng.randrange(4)}.{rng.randrange(256)}"
    v6 = lambda: f"2001:db8:{rng.choice('01')}::{rng.randrange(1 << 16):x}"
    odd = [" 10.1.0.1\t", "2001:DB8:0:0:0:0:0:1", "::ffff:10.1.0.1", "not an address", "", "10.1.0", "11.1.1.1", "10.1.0.1"]
    known = [(rng.choice([v4, v6])(), rng.choice(["DE", "FR", "US", None]), "r", "c") for _ in range(120)]
    known += [("10.1.0.1", "JP", "r", "c"), ("2001:db8::1", "BR", "r", "c"), (None, "DE", "r", "c"), ("bad", "DE", "r", "c")]
    addresses = [rng.choice([v4, v6])() for _ in range(150)] + odd * 2 + [None]
    expected = set()
    for text, n in Counter(a for a in addresses if a is not None).items():
        own = bits(text)
        near = [(shared(own, bits(ip)), country) for ip, country, *_ in known if own and ip and country and bits(ip)]
        most = max((n for n, _ in near), default=-1)
        if own is None or most < (16 if len(own) == 32 else 32):
            expected.add((text, None, None, 0, n))
            continue
        countries = Counter(c for s, c in near if s == most)
        expected.add((text, min(countries, key=lambda c: (-countries[c], c)), most, countries.total(), n))
    auth = spark.createDataFrame([(None, "u", a, "LOGIN_SUCCESS") for a in addresses] + [(None, "u", "10.9.9.9", "LOGIN_FAILED")], SCHEMAS["auth_logs"])
    found = login_address_countries(auth, spark.createDataFrame(known, SCHEMAS["ip_geolocation"])).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_addresses_are_spread_before_they_become_networks(spark, monkeypatch):
    monkeypatch.setattr(networks, "tasks_for", lambda rows: 37)
    address = F.concat(F.lit("10.0.0."), F.col("id"))  # made up for this test
    auth = spark.range(9).select(address.alias("source_ip"), F.lit("LOGIN_SUCCESS").alias("event_type"))
    geo = spark.range(9).select(address.alias("ip"), F.lit("NL").alias("country"))
    plan = networks.login_address_countries(auth, geo)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(_bits#\d+, 37\)", plan)) == 2
