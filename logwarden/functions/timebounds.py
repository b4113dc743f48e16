"""Evaluation instant, lookback bounds and calendar helpers.

Every detection looks back from one instant ``as_of``. Bounds are computed
once on the Python side and enter the plan as literals, so Catalyst folds
them and the Parquet scan receives them as pushed filters (a bound taken
from a joined settings table would not reach the scan).

Days are UTC calendar days. The session time zone must be UTC, because
``to_date`` and ``date_trunc`` follow it; :func:`require_utc_session`
checks that before any day-based plan is built.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = dt.timezone.utc
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def to_instant(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise an instant to an aware UTC datetime.

    ``None`` means now. Naive datetimes and text without an offset are read
    as UTC; a date means its UTC midnight.
    """
    if value is None or value == "":
        return dt.datetime.now(tz=UTC)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=UTC)
        return value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"cannot read an instant from {value!r}")


def to_day(value: dt.date | dt.datetime | str) -> dt.date:
    """Normalise a calendar day given as a date, datetime or ISO text."""
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip()[:10])
    if isinstance(value, dt.datetime):
        return to_instant(value).date()
    return value


def ts_lit(instant: dt.datetime) -> Column:
    """A timestamp literal independent of the session zone (epoch micros)."""
    delta = to_instant(instant) - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_midnight(instant: dt.datetime) -> dt.datetime:
    """Midnight starting the UTC calendar day of ``instant``."""
    i = to_instant(instant)
    return dt.datetime(i.year, i.month, i.day, tzinfo=UTC)


def shift(instant: dt.datetime, *, days: float = 0, hours: float = 0) -> dt.datetime:
    """``instant`` moved by whole days or hours (UTC, so days are 24 hours)."""
    return to_instant(instant) + dt.timedelta(days=days, hours=hours)


def since(ts: Column | str, start: dt.datetime) -> Column:
    """``ts >= start`` with no upper bound; NULL ``ts`` never qualifies."""
    return F.col(ts) >= ts_lit(start) if isinstance(ts, str) else ts >= ts_lit(start)


def within(ts: Column | str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """Half-open range ``lo <= ts < hi``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def require_utc_session(spark_or_df: SparkSession | DataFrame) -> None:
    """Fail early unless the session time zone is UTC.

    Calendar days, midnights and hours in the detections are UTC; in any
    other session zone ``to_date`` and ``date_trunc`` would shift them.
    """
    spark = spark_or_df.sparkSession if isinstance(spark_or_df, DataFrame) else spark_or_df
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        raise ValueError(
            f"spark.sql.session.timeZone is {zone!r}; the detections need 'UTC'"
        )


def check_zone(name: str | None) -> str:
    """Validate an IANA zone name; offsets such as 'UTC+5' are rejected.

    Offsets are refused because their sign differs between systems (POSIX
    reads 'UTC+5' as five hours west of Greenwich, Java as east).
    """
    if name is None or name == "":
        return "UTC"
    if name in ("UTC", "Etc/UTC"):
        return name
    if name not in zoneinfo.available_timezones():
        raise ValueError(f"unknown IANA time zone {name!r}")
    return name


def local_wall_clock(ts: Column | str, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone`` (daylight saving applied)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), c.cast("timestamp_ntz"))


def day_range(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    """Inclusive list of days; empty when ``last_day`` precedes ``first_day``."""
    n = (last_day - first_day).days
    return [first_day + dt.timedelta(days=i) for i in range(n + 1)]
