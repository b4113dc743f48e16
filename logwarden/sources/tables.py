"""Reading the security tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logwarden.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Scan one table with its declared schema (never an inferred one).

    Columns missing from the files read as NULL; extra columns are ignored.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """All (or the named) tables of a folder, keyed by table name."""
    names = list(SCHEMAS) if names is None else list(names)
    return {n: read_table(spark, n, table_path(folder, n)) for n in names}


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])
