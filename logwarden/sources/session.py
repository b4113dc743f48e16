"""Session settings the jobs rely on.

* The session time zone is UTC: days, midnights and hours are UTC.
* The evaluation instant of a job comes from its ``as_of`` argument, else
  from the session setting ``spark.logwarden.asOf``, else the environment
  variable ``LOGWARDEN_AS_OF``, else the clock.
* Written tables and lineage cuts go under the shared folder the cluster
  names in ``spark.checkpoint.dir``, or under the session's warehouse where
  that is unset; a job never picks a machine-local folder itself.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from logwarden.functions.timebounds import to_instant

AS_OF_KEY = "spark.logwarden.asOf"
# Fallback for launchers that configure a job before its session exists.
AS_OF_ENV = "LOGWARDEN_AS_OF"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and enable adaptive execution."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.adaptive.enabled") != "true":
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def resolve_as_of(spark: SparkSession, as_of=None) -> dt.datetime:
    """The evaluation instant: argument, session setting, environment, now."""
    if as_of is not None and as_of != "":
        return to_instant(as_of)
    configured = spark.conf.get(AS_OF_KEY, None) or os.environ.get(AS_OF_ENV)
    return to_instant(configured if configured else None)


def shared_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share: the checkpoint folder, else one in the warehouse."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return path or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and continue from the files."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = dt.datetime.now(tz=dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), "logwarden", job, f"{stamp}-{uuid.uuid4().hex[:8]}")
