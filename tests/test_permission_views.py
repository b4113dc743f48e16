"""Routine and enriched permission changes on rows worked out by hand. All names are made up for the test."""

import datetime as dt

from logwarden.operators.permissions import HIGH_STEPS, LOW_STEPS, ROUTINE_STEPS, permission_changes_enriched, routine_changes
from logwarden.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2024, 3, 30, 12, tzinfo=dt.timezone.utc)
T1, T2, OLD = (AS_OF - dt.timedelta(days=d) for d in (1, 2, 15))


def test_routine_and_enriched_changes(spark):
    audit = spark.createDataFrame([
        (T1, "root", "ann", "GRANT ROLE", "db_Admin", None),    # escalation of a privileged account
        (T1, "root", "ann", "GRANT ROLE", "db_Admin", "again"),  # the same change with other details
        (T2, "root", "bob", "GRANT ROLE", "reader", "for the admin team"),  # escalation by its details
        (T2, "root", "bob", "GRANT ROLE", "reader", None),       # hidden by the escalation before
        (T2, "lost", "eve", "ADD TO GROUP", "staff", None),      # routine, accounts unknown
        (OLD, "root", "ann", "ADD TO GROUP", "staff", None)], SCHEMAS["user_permissions_audit"])
    users = spark.createDataFrame([("ann", "Ann", "Ops", "dba", 7), ("bob", "Bob", None, "clerk", None), ("root", "R", "IT", "sys", 9)], SCHEMAS["users"])
    plain = lambda t: t.replace(tzinfo=None)
    eve = ("eve", "ADD TO GROUP", "staff", "lost", plain(T2), ROUTINE_STEPS)
    assert list(map(tuple, routine_changes(audit, AS_OF).collect())) == [eve]
    ann = ("ann", "GRANT ROLE", "db_Admin", "root", plain(T1), HIGH_STEPS, "IT", 9, "Ops", "dba", 7)
    bob = ("bob", "GRANT ROLE", "reader", "root", plain(T2), LOW_STEPS, "IT", 9, None, "clerk", None)
    found = sorted(map(tuple, permission_changes_enriched(audit, users, AS_OF).collect()), key=lambda r: r[0])
    assert found == [ann, ann, bob, eve + (None,) * 5]
