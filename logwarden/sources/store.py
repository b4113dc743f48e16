"""Tables replaced or appended without deleting anything, via a commit log.

Plain Parquet folders have no atomic replace: overwriting deletes the old
files before the new ones exist, and a failed job leaves a half table.
Here every write goes to a fresh, never-reused folder, and a write only
becomes visible when a row naming it is appended to the store's commit
log (one small Parquet file per commit). Readers resolve a table through
the log, so they see whole versions only:

* ``replace``  - a new version of a table (optionally several tables in one
  commit, so readers see all old or all new tables);
* ``append``   - a batch identified by a tag; a tag already committed is
  skipped, so rerunning or resuming a batch never doubles its rows.

Old versions stay on storage; expiring them is left to the storage
lifecycle policy of the shared folder.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("info", T.StringType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(tz=dt.timezone.utc)


class TableStore:
    """A folder of versioned tables with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

    # ------------------------------------------------------------ log

    @property
    def log_path(self) -> str:
        return os.path.join(self.root, "_commits")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def _commit(self, rows: list[tuple]) -> None:
        """Append one log file naming every row's table, kind, tag, path and info."""
        commit_id = uuid.uuid4().hex
        at = _now()
        records = [(commit_id, at, *row) + (None,) * (5 - len(row)) for row in rows]
        (self.spark.createDataFrame(records, _LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))

    def _new_folder(self, name: str) -> str:
        stamp = _now().strftime("%Y%m%dT%H%M%S%f")
        return os.path.join(self.root, name, f"v-{stamp}-{uuid.uuid4().hex[:8]}")

    # ------------------------------------------------------------ writes

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                      sort_by: list[str] | None = None, dealt: bool = False) -> str:
        """Write ``df`` to a fresh folder of ``name``; not visible until committed.

        With ``dealt`` the rows already lie in ranges of the partition and sort columns.
        """
        path = self._new_folder(name)
        out = df
        if partition_by:
            keys = list(partition_by) + list(sort_by or [])
            out = (out if dealt else out.repartitionByRange(*keys)).sortWithinPartitions(*keys)
        elif sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> str:
        """Make ``df`` the new content of table ``name``."""
        path = self.write_version(name, df, partition_by, sort_by)
        self._commit([(name, "replace", None, path)])
        return path

    def replace_many(self, tables: dict[str, str], tag: str | None = None,
                     info: dict[str, str] | None = None) -> None:
        """Publish already written versions of several tables in one commit."""
        info = info or {}
        self._commit([(name, "replace", tag, path, info.get(name))
                      for name, path in tables.items()])

    def append(self, name: str, df: DataFrame, tag: str, partition_by: list[str] | None = None,
               sort_by: list[str] | None = None) -> bool:
        """Add a batch tagged ``tag``; False (and nothing written) if already committed."""
        if self.has_tag(name, tag):
            return False
        path = self.write_version(name, df, partition_by, sort_by)
        self._commit([(name, "append", tag, path)])
        return True

    def commit(self, entries: list[tuple[str, str, str | None, str, str | None]]) -> None:
        """Publish ``(table, kind, tag, path, info)`` entries in one commit.

        ``kind`` is ``replace`` or ``append``; mixing kinds lets a batch's
        output and its new state become visible together.
        """
        self._commit(list(entries))

    def commit_batch(self, entries: list[tuple[str, str, str, str | None]]) -> None:
        """Commit written batches ``(table, tag, path, info)`` together.

        An empty path records a batch that added no rows.
        """
        self._commit([(name, "append", tag, path, info) for name, tag, path, info in entries])

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: list[str],
                           info: dict[str, str] | None = None) -> str:
        """Replace the partitions ``values`` of ``name`` (and only those).

        ``df`` is written partitioned by ``column``; every listed value is
        committed, so a value with no rows now reads as empty.
        """
        path = self.write_version(name, df, partition_by=[column])
        info = info or {}
        self._commit([(name, "part", v, path, info.get(v)) for v in values])
        return path

    # ------------------------------------------------------------ reads

    def has_tag(self, name: str, tag: str) -> bool:
        log = self._log()
        return bool(log.where((F.col("table_name") == name) & (F.col("tag") == tag))
                    .limit(1).count())

    def tags(self, name: str) -> DataFrame:
        """Committed batch tags of ``name`` (first commit of each tag)."""
        return self._visible(name).select("tag", "path", "committed_at", "info")

    def _visible(self, name: str) -> DataFrame:
        """Log rows of the live content: the last replace and later appends."""
        log = self._log().where(F.col("table_name") == name)
        since = log.where(F.col("kind") == "replace").agg(F.max("committed_at")).first()[0]
        replaces = log.where((F.col("kind") == "replace") & (F.col("committed_at") == F.lit(since)))
        appends = (log.where(F.col("kind") == "append")
                   .groupBy("tag")
                   .agg(F.min(F.struct("committed_at", "path", "info")).alias("first"))
                   .select("tag", F.col("first.path").alias("path"),
                           F.col("first.committed_at").alias("committed_at"),
                           F.col("first.info").alias("info")))
        if since is not None:
            appends = appends.where(F.col("committed_at") > F.lit(since))
        return replaces.select("tag", "path", "committed_at", "info").unionByName(appends)

    def partitions(self, name: str) -> DataFrame:
        """Latest commit of each partition value of a partition-replaced table."""
        log = self._log().where((F.col("table_name") == name) & (F.col("kind") == "part"))
        return (log.groupBy("tag")
                .agg(F.max(F.struct("committed_at", "path", "info")).alias("last"))
                .select("tag", F.col("last.path").alias("path"),
                        F.col("last.committed_at").alias("committed_at"),
                        F.col("last.info").alias("info")))

    def read_partitioned(self, name: str, column: str, schema: T.StructType | str,
                         values: list[str] | None = None) -> DataFrame:
        """Current rows of a partition-replaced table (the log is small).

        With ``values`` only those partitions are read.
        """
        live: dict[str, list[str]] = {}
        current = self.partitions(name)
        for r in (current if values is None else current.where(F.col("tag").isin(values))).collect():
            live.setdefault(r["path"], []).append(r["tag"])
        parts = [self.spark.read.schema(schema).parquet(path)
                 .where(F.col(column).cast("string").isin(values))
                 for path, values in sorted(live.items())]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def paths(self, name: str) -> list[str]:
        """Folders holding the current content of ``name`` (the log is small)."""
        rows = self._visible(name).orderBy("committed_at").collect()
        seen: list[str] = []
        for r in rows:
            if r["path"] and r["path"] not in seen:
                seen.append(r["path"])
        return seen

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current content of ``name``; empty (with ``schema``) if never written."""
        paths = self.paths(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed version")
            return self.spark.createDataFrame([], schema)
        groups: dict[str | None, list[str]] = {}
        for path in paths:
            parent, last = path.rstrip("/").rsplit("/", 1)
            groups.setdefault(parent if "=" in last else None, []).append(path)
        parts = []
        for parent, members in groups.items():
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            if parent is not None:
                reader = reader.option("basePath", parent)
            parts.append(reader.parquet(*members))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part, allowMissingColumns=True)
        return out
