"""A small demo scenario with normal and suspicious activity, at a fixed instant.

All names, addresses and changes are made up for the tests. Event times
are ages before ``T``.
"""

from __future__ import annotations

import datetime as dt

from logwarden.sources.schemas import SCHEMAS

T = dt.datetime(2024, 1, 30, 12, 0, tzinfo=dt.timezone.utc)
MIB = 1_048_576


def ago(*, days=0, hours=0, minutes=0) -> dt.datetime:
    return T - dt.timedelta(days=days, hours=hours, minutes=minutes)


def _rows(spec):
    out = []
    for fields, ages in spec:
        for age in ages:
            out.append((ago(**age), *fields))
    return out


def h(n):
    return {"hours": n}


def m(n):
    return {"minutes": n}


def d(n):
    return {"days": n}


USERS = [("alice", "Alice", "eng", "dev", 3), ("bob", "Bob", "finance", "analyst", 2),
         ("carol", "Carol", "security", "lead", 6), ("dave", "Dave", "it", "admin", 7),
         ("eve", "Eve", "support", "agent", 3), ("svc_ci", "CI", "eng", "service", 1)]

GEO = [("203.0.113.5", "US", "California", "San Francisco"),
       ("198.51.100.8", "US", "New York", "New York"),
       ("192.0.2.44", "US", "Illinois", "Chicago"),
       ("192.0.2.55", "US", "Texas", "Austin"),
       ("198.51.100.200", "DE", "Berlin", "Berlin")]

AUTH = _rows([
    (("alice", "203.0.113.5", "LOGIN_SUCCESS"), [h(26), h(25)]),
    (("alice", "192.0.2.55", "LOGIN_SUCCESS"), [m(90), m(75)]),
    (("alice", "198.51.100.200", "LOGIN_SUCCESS"), [m(70), m(65), m(10)]),
    (("bob", "198.51.100.8", "LOGIN_SUCCESS"), [h(6)]),
    (("bob", "198.51.100.8", "LOGIN_FAILED"), [h(5), h(4), h(3), h(2), m(95), m(90)]),
    (("carol", "192.0.2.44", "LOGIN_SUCCESS"), [h(2)]),
])

ACCESS = _rows([
    (("alice", "repo/app", "READ", 1 * MIB, False), [d(35), d(1)]),
    (("alice", "repo/app", "READ", 2 * MIB, False), [d(5)]),
    (("alice", "repo/app", "READ", 10 * MIB, False), [h(8)]),
    (("alice", "repo/app", "READ", 5 * MIB, False), [h(4), h(2), h(1)]),
    (("bob", "finance/reports", "READ", 1 * MIB, True),
     [h(18), h(16), h(14), h(12), h(10), h(8), h(6), h(5), h(4), h(3), h(2)]),
    (("bob", "finance/reports", "READ", 50 * MIB, True), [h(1)]),
    (("carol", "security/tools", "ADMIN", 1 * MIB, True), [h(11)]),
    (("dave", "infrastructure/vpn", "ADMIN", 1 * MIB, True), [d(2)]),
    (("eve", "support/kb", "READ", MIB // 2, False), [h(3)]),
    (("svc_ci", "build/artifacts", "WRITE", 8 * MIB, False), [h(2)]),
])

AUDIT = _rows([
    (("dave", "alice", "GRANT ROLE", "ENGINEER", "Routine onboarding"), [d(10)]),
    (("dave", "bob", "GRANT ROLE", "ANALYST", "Finance assignment"), [d(8)]),
    (("dave", "carol", "GRANT ROLE", "SECURITY_ADMIN", "Access review approved"), [d(3)]),
    (("dave", "eve", "REVOKE ROLE", "HELPDESK", "Ticket closure"), [d(1)]),
    (("dave", "bob", "GRANT ROLE", "FINANCE_ADMIN", "Emergency escalation"), [h(6)]),
    (("dave", "svc_ci", "GRANT ROLE", "DEPLOY_ADMIN", "Pipeline update"), [h(2)]),
    (("dave", "bob", "ALTER ROLE", "FINANCE_ADMIN", "Promoted to admin rights"), [m(30)]),
])


def tables(spark):
    """The five seed tables as DataFrames with the declared schemas."""
    return {
        "users": spark.createDataFrame(USERS, SCHEMAS["users"]),
        "ip_geolocation": spark.createDataFrame(GEO, SCHEMAS["ip_geolocation"]),
        "auth_logs": spark.createDataFrame(AUTH, SCHEMAS["auth_logs"]),
        "data_access_logs": spark.createDataFrame(ACCESS, SCHEMAS["data_access_logs"]),
        "user_permissions_audit": spark.createDataFrame(AUDIT, SCHEMAS["user_permissions_audit"]),
    }
