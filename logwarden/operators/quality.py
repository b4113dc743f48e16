"""Validation of the declared rules that Parquet does not enforce.

NOT NULL columns, the two value rules (non-negative privilege level and
the two allowed login event types) and the dimension keys. Each check is
one scan with a partial aggregate, so it costs about as much as a count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.sources.schemas import EVENT_TYPES, KEYS, REQUIRED


def null_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Rows whose value is NULL, per required column of ``table``, zeros kept."""
    columns = columns or REQUIRED[table]
    sums = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return sums.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"),
    ).select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every required column of the five tables."""
    parts = [null_counts(tables[name], name) for name in REQUIRED]
    return reduce(DataFrame.unionByName, parts)


def privilege_rule(level: Column) -> Column:
    """Privilege levels are 0 or more; NULL passes."""
    return F.coalesce(level >= 0, F.lit(True))


def event_type_rule(event_type: Column) -> Column:
    """Login event types are exactly one of the two allowed; NULL passes."""
    return F.coalesce(event_type.isin(*EVENT_TYPES), F.lit(True))


def check_violations(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Values breaking a value rule, with the rows holding each value."""
    bad_levels = (
        users.where(~privilege_rule(F.col("privilege_level")))
        .groupBy(F.col("privilege_level").cast("string").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("users").alias("table_name"),
                F.lit("privilege_level_nonnegative").alias("rule_name"),
                "bad_value", "row_count")
    )
    bad_events = (
        auth.where(~event_type_rule(F.col("event_type")))
        .groupBy(F.col("event_type").alias("bad_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit("auth_logs").alias("table_name"),
                F.lit("event_type_allowed").alias("rule_name"),
                "bad_value", "row_count")
    )
    return bad_levels.unionByName(bad_events)


def key_copies(df: DataFrame, table: str) -> DataFrame:
    """Keys that are NULL or occur more than once, with their copies."""
    key = KEYS[table]
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("key_value").isNull() | (F.col("copies") >= 2))
        .select(F.lit(table).alias("table_name"), "key_value", "copies")
    )


def key_violations(users: DataFrame, geo: DataFrame) -> DataFrame:
    """Repeated or NULL keys of the two dimensions."""
    return key_copies(users, "users").unionByName(key_copies(geo, "ip_geolocation"))
