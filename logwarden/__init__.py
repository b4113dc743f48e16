"""Security-log detections and table jobs as Spark DataFrame functions.

The library reads three event logs (``auth_logs``, ``data_access_logs``,
``user_permissions_audit``) and two dimensions (``users``,
``ip_geolocation``), plus two small control tables (``allowlist`` and
``maintenance_windows``). Every detection is a function from DataFrames to
a DataFrame; nothing collects, caches or reads files inside a detection, so
Catalyst sees one plan per query and pushes time bounds down to the scan.

Modules:

* ``functions``  - time bounds, exact decimal arithmetic, text patterns.
* ``operators``  - the detections and their reusable stages.
* ``sources``    - schemas, readers, validation, loaders and table store.
* ``plans``      - multi-detection jobs: suite, backfills, schedules.
* ``streaming``  - Structured Streaming forms of the detections.
"""

from logwarden.operators.access import off_hours_access, unusual_data_volume
from logwarden.operators.logins import failed_logins, new_location_logins
from logwarden.operators.permissions import permission_changes

__all__ = [
    "failed_logins",
    "new_location_logins",
    "unusual_data_volume",
    "off_hours_access",
    "permission_changes",
]
