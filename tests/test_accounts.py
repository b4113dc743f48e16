"""Odd account ids and the corrected logs. Ids and rows are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logwarden.sources.accounts import ACCOUNT_COLUMNS, account_spellings, resolve_account_ids
from logwarden.sources.schemas import SCHEMAS
from logwarden.sources.store import TableStore


def test_spellings_are_traced_and_replaced(spark, scratch_dir):
    users = spark.createDataFrame([(u, None, None, None, 1) for u in ["ann", "ann", "Bob", "bob", "Äda", None]], SCHEMAS["users"])
    spelled = ["ann", " ANN\t", " ANN\t", "Ann\r\n", "BOB", "bob", "äda", "ÄDA ", "an n", "", None, None]
    logs = {"auth_logs": spark.createDataFrame([(None, s, f"ip{i % 3}", "LOGIN_FAILED") for i, s in enumerate(spelled)], SCHEMAS["auth_logs"]),
            "data_access_logs": spark.createDataFrame([], SCHEMAS["data_access_logs"]),
            "user_permissions_audit": spark.createDataFrame([(None, "ANN", " ann", "GRANT", None, None)], SCHEMAS["user_permissions_audit"])}
    store = TableStore(spark, scratch_dir)
    found = {tuple(r) for r in resolve_account_ids(logs, users, store).collect()}
    auth = [(" ANN\t", "ann", 1, 2), ("Ann\r\n", "ann", 1, 1), ("BOB", None, 2, 1), ("äda", None, 0, 1), ("ÄDA ", "Äda", 1, 1),
            ("an n", None, 0, 1), ("", None, 0, 1)]
    assert found == {("auth_logs", "user_id", *r) for r in auth} | {
        ("user_permissions_audit", "admin_user", "ANN", "ann", 1, 1), ("user_permissions_audit", "target_user", " ann", "ann", 1, 1)}
    fixed = {name: store.read(name) for name in ACCOUNT_COLUMNS}
    replaced = {s: a for s, a, _, _ in auth if a}
    rows = lambda df: Counter(map(tuple, df.collect()))
    assert rows(fixed["auth_logs"]) == Counter((t, replaced.get(u, u), ip, e) for t, u, ip, e in logs["auth_logs"].collect())
    assert all(fixed[name].columns == logs[name].columns for name in logs)
    assert account_spellings(fixed, users).where(F.col("account").isNotNull()).count() == 0
