"""Odd spellings of account ids in the logs, traced to the accounts of the user directory."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.functions.skew import join_values
from logwarden.sources.store import TableStore

ACCOUNT_COLUMNS = {
    "auth_logs": ["user_id"],
    "data_access_logs": ["user_id"],
    "user_permissions_audit": ["admin_user", "target_user"],
}


def folded(account: Column | str) -> Column:
    """An account id without blanks, tabs and line breaks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(account, F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)


def account_spellings(logs: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Every id in the logs that is not in the directory, with the one account it can stand for.

    ``candidates`` counts the directory's ids that are equal once folded; only a single one
    is given as ``account``. ``row_count`` is how many rows hold the spelling.
    """
    used = reduce(DataFrame.unionByName, [
        logs[name].select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])).alias("_use"))
        .select("table_name", "_use.*") for name, columns in ACCOUNT_COLUMNS.items()])
    counted = (used.where("spelling IS NOT NULL").groupBy("table_name", "column_name", "spelling")
               .agg(F.count(F.lit(1)).alias("row_count")))
    accounts = users.select("user_id").dropna().distinct()
    matches = accounts.groupBy(folded("user_id").alias("_folded")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("_account"))
    return (counted.join(accounts, F.col("spelling") == F.col("user_id"), "left_anti")
            .withColumn("_folded", folded("spelling")).join(matches, "_folded", "left")
            .select("table_name", "column_name", "spelling", F.when(F.col("_n") == 1, F.col("_account")).alias("account"),
                    F.coalesce("_n", F.lit(0).cast("bigint")).alias("candidates"), "row_count"))


def resolve_account_ids(logs: dict[str, DataFrame], users: DataFrame, store: TableStore) -> DataFrame:
    """Write the logs with every traceable spelling replaced by its account; the spellings found.

    The report (``account_spellings``) and the three corrected logs become visible in one
    commit. Rows keep their number and all other values.
    """
    paths = {"account_spellings": store.write_version("account_spellings", account_spellings(logs, users))}
    known = store.spark.read.parquet(paths["account_spellings"]).where("account IS NOT NULL")
    for name, columns in ACCOUNT_COLUMNS.items():
        fixed = logs[name]
        for column in columns:
            accounts = known.where((F.col("table_name") == name) & (F.col("column_name") == column)).select(
                F.col("spelling").alias(column), F.col("account").alias("_account"))
            fixed = join_values(fixed, accounts, column).withColumn(column, F.coalesce("_account", column)).drop("_account")
        paths[name] = store.write_version(name, fixed.select(*logs[name].columns))
    store.replace_many(paths)
    return store.read("account_spellings")
