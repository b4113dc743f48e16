"""Loading the security tables: declared schema, validation, quarantine, layout.

Rows are kept exactly as read (no trimming, case folding or removal of
repeats). A row breaking a declared rule goes to the table's quarantine
with the first rule it broke, so every input row ends up in exactly one
of the two. Logs are written partitioned by the UTC date of ``ts`` and
sorted inside each file by their lookup columns and time; timestamps are
stored as 64-bit microseconds, so Parquet min/max statistics skip files
for time and key lookups. Tables are published through a
:class:`~logwarden.sources.store.TableStore`, so a rerun replaces a table
without ever exposing a half-written one.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.skew import tasks_for
from logwarden.operators.quality import event_type_rule, privilege_rule
from logwarden.sources.schemas import (
    KEYS,
    LOG_TABLES,
    LOOKUP_COLUMNS,
    REQUIRED,
    SCHEMAS,
)
from logwarden.sources.store import TableStore
from logwarden.sources.tables import read_table

QUARANTINE_SUFFIX = "_quarantine"
LOAD_ORDER = ["auth_logs", "data_access_logs", "user_permissions_audit", "users",
              "ip_geolocation"]

# Sort keys inside each written file of a log.
SORT_KEYS = {
    "auth_logs": ["user_id", "ts"],
    "data_access_logs": ["user_id", "ts"],
    "user_permissions_audit": ["target_user", "ts"],
}


def read_raw(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Raw rows with the declared schema; an absent ``is_sensitive`` is false.

    Only the file footers are consulted to see whether the column exists;
    an explicit NULL stays NULL (and is then a violation).
    """
    df = read_table(spark, name, path)
    if name == "data_access_logs":
        present = set(spark.read.parquet(path).columns)
        if "is_sensitive" not in present:
            df = df.withColumn("is_sensitive", F.lit(False))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])


def first_broken_rule(name: str) -> Column:
    """Name of the first declared rule a log row breaks; NULL when valid."""
    checks = [(F.col(c).isNull(), f"{c}_not_null") for c in REQUIRED[name]]
    if name == "auth_logs":
        checks.append((~event_type_rule(F.col("event_type")), "event_type_allowed"))
    return F.coalesce(*[F.when(cond, F.lit(rule)) for cond, rule in checks])


def split_log(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``event_date``, quarantined rows with ``rule``)."""
    tagged = df.withColumn("rule", first_broken_rule(name))
    valid = tagged.where(F.col("rule").isNull()).drop("rule").withColumn(
        "event_date", F.to_date("ts"))
    return valid, tagged.where(F.col("rule").isNotNull())


def split_dimension(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(rows kept, rows rejected with ``rule``) for a keyed dimension.

    A NULL key is rejected without joining; every copy of a repeated key is
    rejected, since none can be preferred. Keys are counted with a partial
    aggregate, so the join back only carries distinct keys.
    """
    key = KEYS[name]
    null_keys = df.where(F.col(key).isNull()).withColumn("rule", F.lit(f"{key}_not_null"))
    present = df.where(F.col(key).isNotNull())
    counts = present.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_copies"))
    joined = present.join(counts, present[key] == counts["_key"], "left")
    rule = F.when(F.col("_copies") > 1, F.lit(f"{key}_unique"))
    if name == "users":
        rule = rule.when(~privilege_rule(F.col("privilege_level")),
                         F.lit("privilege_level_nonnegative"))
    tagged = joined.withColumn("rule", rule).drop("_key", "_copies")
    kept = tagged.where(F.col("rule").isNull()).drop("rule")
    rejected = tagged.where(F.col("rule").isNotNull()).unionByName(null_keys)
    return kept, rejected


def split_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined rows of any of the five tables."""
    return split_log(df, name) if name in LOG_TABLES else split_dimension(df, name)


def write_loaded(store: TableStore, name: str, valid: DataFrame,
                 quarantine: DataFrame) -> tuple[str, str]:
    """Write (unpublished) versions of a table and its quarantine."""
    if name in LOG_TABLES:
        path = store.write_version(name, valid, partition_by=["event_date"],
                                   sort_by=SORT_KEYS[name])
    else:
        path = store.write_version(name, valid, sort_by=[KEYS[name]])
    q_path = store.write_version(name + QUARANTINE_SUFFIX, quarantine)
    return path, q_path


def load_table(spark: SparkSession, name: str, raw_path: str, store: TableStore) -> DataFrame:
    """Load one table from raw input into the store and return the loaded rows."""
    valid, quarantine = split_table(read_raw(spark, name, raw_path), name)
    path, q_path = write_loaded(store, name, valid, quarantine)
    store.replace_many({name: path, name + QUARANTINE_SUFFIX: q_path})
    return read_loaded(store, name)


def loaded_schema(name: str):
    schema = SCHEMAS[name]
    if name in LOG_TABLES:
        schema = T.StructType(list(schema.fields) + [T.StructField("event_date", T.DateType())])
    return schema


def read_loaded(store: TableStore, name: str) -> DataFrame:
    """The published rows of a loaded table, columns in declared order."""
    schema = loaded_schema(name)
    return store.read(name, schema).select(*[f.name for f in schema.fields])


def load_all(spark: SparkSession, raw_paths: dict[str, str], store: TableStore) -> DataFrame:
    """Reload the five tables and publish them (and quarantines) in one commit.

    Readers of the store see either all old or all new tables. Returns the
    loaded and rejected row counts per table.
    """
    published = {}
    for name in LOAD_ORDER:
        valid, quarantine = split_table(read_raw(spark, name, raw_paths[name]), name)
        published[name], published[name + QUARANTINE_SUFFIX] = write_loaded(
            store, name, valid, quarantine)
    store.replace_many(published)
    parts = []
    for name in LOAD_ORDER:
        for path, column in ((published[name], "loaded_rows"),
                             (published[name + QUARANTINE_SUFFIX], "rejected_rows")):
            parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"),
                (F.col("n") if column == "loaded_rows" else F.lit(0)).cast("bigint")
                .alias("loaded_rows"),
                (F.col("n") if column == "rejected_rows" else F.lit(0)).cast("bigint")
                .alias("rejected_rows")))
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name")
            .agg(F.sum("loaded_rows").cast("bigint").alias("loaded_rows"),
                 F.sum("rejected_rows").cast("bigint").alias("rejected_rows")))


# ---------------------------------------------------------------- deliveries


def delivery_id(ts: Column) -> Column:
    """Deliveries are UTC days of ``ts``; rows without ``ts`` form one more."""
    return F.coalesce(F.date_format(F.to_date(ts), "yyyy-MM-dd"), F.lit("no-ts"))


def append_deliveries(spark: SparkSession, raw: DataFrame, store: TableStore,
                      name: str = "auth_logs") -> DataFrame:
    """Append every delivery of ``raw`` not yet committed, exactly once.

    Pending deliveries are validated and written together into one fresh
    folder, partitioned by delivery; then one commit records each delivery
    with its folder and counts. A delivery already in the log is skipped,
    and a run stopped before its commit leaves nothing visible, so reruns
    and resumes never double rows. Returns one row per committed delivery.
    """
    done = store.tags(name).select(F.col("tag").alias("_done"))
    tagged = raw.withColumn("delivery_id", delivery_id(F.col("ts")))
    pending = tagged.join(done, tagged["delivery_id"] == done["_done"], "left_anti")
    valid, quarantine = split_log(pending, name)
    summary = (
        pending.withColumn("_bad", first_broken_rule(name).isNotNull())
        .groupBy("delivery_id")
        .agg(F.count(F.when(~F.col("_bad"), F.lit(1))).alias("rows_added"),
             F.count(F.when(F.col("_bad"), F.lit(1))).alias("rows_quarantined"))
        .collect()
    )
    if summary:
        path = store.write_version(name, valid, partition_by=["delivery_id", "event_date"],
                                   sort_by=SORT_KEYS[name])
        q_path = store.write_version(name + QUARANTINE_SUFFIX, quarantine,
                                     partition_by=["delivery_id"])
        entries = []
        for r in summary:
            d = r["delivery_id"]
            info = json.dumps({"rows_added": r["rows_added"],
                               "rows_quarantined": r["rows_quarantined"]})
            entries.append((name, d, f"{path}/delivery_id={d}" if r["rows_added"] else "", info))
            entries.append((name + QUARANTINE_SUFFIX, d,
                            f"{q_path}/delivery_id={d}" if r["rows_quarantined"] else "", info))
        store.commit_batch(entries)
    return delivery_report(store, name)


def delivery_report(store: TableStore, name: str = "auth_logs") -> DataFrame:
    """Committed deliveries with the rows they added and quarantined."""
    info = F.col("info")
    return store.tags(name).select(
        F.col("tag").alias("delivery_id"),
        F.get_json_object(info, "$.rows_added").cast("bigint").alias("rows_added"),
        F.get_json_object(info, "$.rows_quarantined").cast("bigint").alias("rows_quarantined"),
    )


# ---------------------------------------------------------------- layout and repeats


def write_clustered(store: TableStore, name: str, loaded: DataFrame) -> str:
    """Rewrite a loaded log laid out for lookups, and publish it.

    Files are partitioned by ``event_date`` and range-partitioned and sorted
    on the lookup columns and ``ts``, so each file covers a narrow key range,
    its min/max statistics prune lookups, and a busy user's day is written by
    several tasks. Bloom filters are added on the lookup columns.
    """
    keys = LOOKUP_COLUMNS[name]
    ordered = (loaded.repartitionByRange("event_date", *keys, "ts")
               .sortWithinPartitions("event_date", *keys, "ts"))
    writer = ordered.write.mode("errorifexists").partitionBy("event_date")
    for c in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    path = store._new_folder(name)
    writer.parquet(path)
    store.replace_many({name: path})
    return path


def layout_report(spark: SparkSession, store: TableStore, names=LOG_TABLES) -> DataFrame:
    """Rows and time span per table and day of the published layouts."""
    parts = [
        read_loaded(store, n).groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("ts").alias("min_ts"),
             F.max("ts").alias("max_ts"))
        .select(F.lit(n).alias("table_name"), "event_date", "row_count", "min_ts", "max_ts")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def dedupe(df: DataFrame) -> DataFrame:
    """Each distinct row once, with ``copies``; NULL equals NULL here."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def repeat_report(grouped: dict[str, DataFrame]) -> DataFrame:
    """Input, distinct and repeated rows per table and UTC day of ``ts``."""
    parts = [
        g.groupBy(F.to_date("ts").alias("day"))
        .agg(F.sum("copies").cast("bigint").alias("input_rows"),
             F.count(F.lit(1)).alias("distinct_rows"))
        .select(F.lit(n).alias("table_name"), "day", "input_rows", "distinct_rows",
                (F.col("input_rows") - F.col("distinct_rows")).alias("repeat_rows"))
        for n, g in grouped.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dedupe_logs(spark: SparkSession, raw_paths: dict[str, str], store: TableStore) -> DataFrame:
    """Publish one deduplicated copy per log and report repeats per day.

    The copy (partitioned by the UTC day of ``ts``) keeps in ``copies`` how often each
    row occurred, and the report reads that column, so every log is grouped
    once. Rows are dealt by ranges of day and sort columns, the layout of the copy, before
    they are grouped: equal rows share a range, so grouping needs no shuffle of its own. A
    row repeated millions of times passes through one task, which keeps only its count. One
    commit publishes all copies.
    """
    paths, grouped = {}, {}
    for name in LOG_TABLES:
        rows = read_table(spark, name, raw_paths[name]).withColumn("event_date", F.to_date("ts"))
        copy = dedupe(rows.repartitionByRange(tasks_for(rows.count()), "event_date", *SORT_KEYS[name]))
        path = store.write_version(name + "_distinct", copy, partition_by=["event_date"],
                                   sort_by=SORT_KEYS[name], dealt=True)
        paths[name + "_distinct"] = path
        grouped[name] = spark.read.schema(copy.schema).parquet(path)
    store.replace_many(paths)
    return repeat_report(grouped)


# ---------------------------------------------------------------- user directory


def merge_user_directory(spark: SparkSession, batch: DataFrame, store: TableStore) -> DataFrame:
    """Merge a batch of user rows into the keyed directory; return the result.

    NULL ids are rejected. Identical repeats count once; an id given with
    different attributes is quarantined and its stored row stays. The new
    version is the stored rows whose id is not accepted from the batch,
    plus the accepted batch rows, so applying a batch twice changes nothing.
    """
    schema = SCHEMAS["users"]
    current = store.read("users", schema)
    rows = batch.select(*[f.name for f in schema.fields])
    rejected_null = rows.where(F.col("user_id").isNull()).withColumn(
        "rule", F.lit("user_id_not_null"))
    distinct = rows.where(F.col("user_id").isNotNull()).distinct()
    versions = distinct.groupBy(F.col("user_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("_versions"))
    marked = distinct.join(versions, distinct["user_id"] == versions["_id"], "inner")
    accepted = marked.where(F.col("_versions") == 1).drop("_id", "_versions")
    conflicting = (marked.where(F.col("_versions") > 1).drop("_id", "_versions")
                   .withColumn("rule", F.lit("user_id_conflicting")))
    ids = accepted.select(F.col("user_id").alias("_new"))
    kept = current.join(ids, current["user_id"] == ids["_new"], "left_anti")
    merged = kept.unionByName(accepted)
    path = store.write_version("users", merged, sort_by=["user_id"])
    q_path = store.write_version("users" + QUARANTINE_SUFFIX,
                                 conflicting.unionByName(rejected_null))
    store.replace_many({"users": path, "users" + QUARANTINE_SUFFIX: q_path})
    return store.read("users", schema)
