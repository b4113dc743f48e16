"""Declared schemas of the security tables and their rules.

The logs and dimensions are declared up front. Parquet does not enforce
NOT NULL, keys or value rules, so the loaders check them and quarantine
rows that break them.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTH_LOGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
])

DATA_ACCESS_LOGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("resource", T.StringType()),
    T.StructField("operation_type", T.StringType()),
    T.StructField("bytes_transferred", T.LongType()),
    T.StructField("is_sensitive", T.BooleanType()),
])

USER_PERMISSIONS_AUDIT = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("admin_user", T.StringType()),
    T.StructField("target_user", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("object", T.StringType()),
    T.StructField("details", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("privilege_level", T.IntegerType()),
])

IP_GEOLOCATION = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
])

MAINTENANCE_WINDOWS = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ALLOWLIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("added_ts", T.TimestampType()),
    T.StructField("expires_ts", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "auth_logs": AUTH_LOGS,
    "data_access_logs": DATA_ACCESS_LOGS,
    "user_permissions_audit": USER_PERMISSIONS_AUDIT,
    "users": USERS,
    "ip_geolocation": IP_GEOLOCATION,
    "maintenance_windows": MAINTENANCE_WINDOWS,
    "allowlist": ALLOWLIST,
}

# Columns declared NOT NULL, per table, in declaration order.
REQUIRED: dict[str, list[str]] = {
    "auth_logs": ["ts", "user_id", "source_ip", "event_type"],
    "data_access_logs": [
        "ts", "user_id", "resource", "operation_type", "bytes_transferred", "is_sensitive",
    ],
    "user_permissions_audit": ["ts", "admin_user", "target_user", "action"],
    "users": ["user_id"],
    "ip_geolocation": ["ip"],
}

# Dimension keys (declared primary keys).
KEYS: dict[str, str] = {"users": "user_id", "ip_geolocation": "ip"}

# The two login event types a clean auth log may hold.
LOGIN_FAILED = "LOGIN_FAILED"
LOGIN_SUCCESS = "LOGIN_SUCCESS"
EVENT_TYPES = (LOGIN_FAILED, LOGIN_SUCCESS)

# Logs are partitioned by the UTC date of ts and sorted for lookups.
LOG_TABLES = ("auth_logs", "data_access_logs", "user_permissions_audit")
LOOKUP_COLUMNS: dict[str, list[str]] = {
    "auth_logs": ["user_id", "source_ip"],
    "data_access_logs": ["user_id", "resource"],
    "user_permissions_audit": ["target_user", "admin_user"],
}
