"""Places for addresses that have no entry of their own, taken from the network around them."""

from __future__ import annotations

import ipaddress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.params import positive_int
from logwarden.functions.skew import tasks_for
from logwarden.operators.logins import successes


def _bits(texts: pa.Array) -> pa.Array:
    """Each address as a string of 32 or 128 binary digits; NULL where it can't be read."""
    def read(text: str | None) -> str | None:
        try:
            address = ipaddress.ip_address((text or "").strip(" \t"))
        except ValueError:
            return None
        return None if getattr(address, "scope_id", None) else format(int(address), f"0{address.max_prefixlen}b")

    return pa.array([read(t) for t in texts.to_pylist()], pa.string())


def login_address_countries(auth: DataFrame, geo: DataFrame, min_bits_v4=16, min_bits_v6=32) -> DataFrame:
    """A country for every address with a successful login, from the narrowest network of known addresses.

    Networks are the leading bits of addresses. Known addresses are counted per network and
    country, down to the least number of bits allowed; an address then takes the longest of its own
    networks that holds a known one. An equal address shares all bits, so an entry of its
    own always wins. Both sides are reduced to distinct addresses before they are spread over
    their networks, and only those are parsed, in batches, by Python's own address reader.
    Since few bytes of addresses become many networks, they are dealt to enough tasks first.
    """
    least_v4, least_v6 = positive_int(min_bits_v4, 16, "min_bits_v4"), positive_int(min_bits_v6, 32, "min_bits_v6")
    read = F.arrow_udf(_bits, "string")
    tasks = tasks_for(auth.count() + 32 * geo.count())

    def networks(addresses: DataFrame) -> DataFrame:
        size = F.length("_bits")
        lengths = F.sequence(F.when(size == 32, F.least(F.lit(least_v4), size)).otherwise(F.least(F.lit(least_v6), size)), size)
        return addresses.where("_bits IS NOT NULL").repartition(tasks, "_bits").withColumn("_size", size).withColumn("shared_bits", F.explode(lengths)).withColumn(
            "_net", F.expr("left(_bits, shared_bits)")).drop("_bits")

    logins = successes(auth).where(F.col("source_ip").isNotNull()).groupBy("source_ip").agg(F.count(F.lit(1)).alias("logins"))
    logins = logins.withColumn("_bits", read("source_ip"))
    known = geo.where(F.col("ip").isNotNull() & F.col("country").isNotNull()).groupBy("ip", "country").agg(F.count(F.lit(1)).alias("_n"))
    key = ["_size", "_net"]
    counts = networks(known.select("country", "_n", read("ip").alias("_bits"))).groupBy(*key, "country").agg(F.sum("_n").alias("_n"))
    # The most frequent country; of equally frequent ones the least.
    named = counts.repartition(tasks, *key).groupBy(*key).agg(F.sum("_n").alias("known_addresses"), F.min(F.struct(-F.col("_n"), "country"))["country"].alias("country"))
    best = (networks(logins.select("source_ip", "_bits")).repartition(tasks, *key).join(named, key).groupBy("source_ip")
            .agg(F.max(F.struct("shared_bits", "known_addresses", "country")).alias("_b")))
    return logins.join(best, "source_ip", "left").select(
        "source_ip", "_b.country", F.col("_b.shared_bits").cast("int").alias("shared_bits"),
        F.coalesce("_b.known_addresses", F.lit(0)).cast("bigint").alias("known_addresses"), "logins")
