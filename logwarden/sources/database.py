"""Reading a log kept in a relational database, in parallel time slices.

Connection settings come from the session configuration, never from code:
``spark.logwarden.jdbc.url``, ``.user``, ``.password``, ``.driver`` and
``.table``. Values still holding a placeholder such as ``<HOST>`` stop the
read before any connection is made.

The read is split on ``ts``: Spark issues one range query per slice,
between the column's least and greatest value. Its first slice also takes
rows with NULL ``ts`` and the outer slices are open-ended, so every row
is read exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.sources.schemas import SCHEMAS

PREFIX = "spark.logwarden.jdbc."
_PLACEHOLDER = re.compile(r"^<[A-Za-z_ ]+>$")


def jdbc_settings(spark: SparkSession) -> dict[str, str]:
    """Connection settings from the session configuration."""
    keys = ["url", "user", "password", "driver", "table"]
    return {k: v for k in keys if (v := spark.conf.get(PREFIX + k, None))}


def check_settings(settings: dict[str, str]) -> dict[str, str]:
    """Fail on missing settings or ones still holding a placeholder."""
    missing = [k for k in ("url", "table") if not settings.get(k)]
    if missing:
        raise ValueError(f"missing database settings: {', '.join(PREFIX + k for k in missing)}")
    placeholders = [k for k, v in settings.items() if _PLACEHOLDER.match(v.strip())]
    if placeholders or "<" in settings["url"]:
        names = placeholders or ["url"]
        raise ValueError("database settings are placeholders: "
                         + ", ".join(PREFIX + k for k in names))
    return settings


def _options(settings: dict[str, str]) -> dict[str, str]:
    opts = {"url": settings["url"]}
    for k in ("user", "password", "driver"):
        if settings.get(k):
            opts[k] = settings[k]
    return opts


def read_database_log(spark: SparkSession, name: str = "auth_logs",
                      num_partitions: int = 64, settings: dict[str, str] | None = None,
                      fetch_size: int = 10_000) -> DataFrame:
    """Rows of a database log with the declared column types, read in slices."""
    s = check_settings(settings or jdbc_settings(spark))
    opts = _options(s)
    bounds = (spark.read.format("jdbc").options(**opts)
              .option("query", f"SELECT MIN(ts) AS lo, MAX(ts) AS hi FROM {s['table']}")
              .load().first())
    reader = (spark.read.format("jdbc").options(**opts).option("dbtable", s["table"])
              .option("fetchsize", str(fetch_size)))
    if bounds is not None and bounds["lo"] is not None and bounds["hi"] is not None \
            and bounds["lo"] < bounds["hi"]:
        reader = (reader.option("partitionColumn", "ts")
                  .option("lowerBound", bounds["lo"].strftime("%Y-%m-%d %H:%M:%S.%f"))
                  .option("upperBound", bounds["hi"].strftime("%Y-%m-%d %H:%M:%S.%f"))
                  .option("numPartitions", str(num_partitions)))
    schema = SCHEMAS[name]
    return reader.load().select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                  for f in schema.fields])
