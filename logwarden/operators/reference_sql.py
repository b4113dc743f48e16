"""Plain-SQL statements of what several queries return, for cross-checks.

Each ``<name>.sql`` file beside a query's module (in ``operators``,
``sources`` or ``plans``) states one query's result in
standard SQL over the tables as views named like the tables (the dialect
is DuckDB's: ``HUGEINT`` sums and ``//`` integer division, so rounding is
exact). :func:`render` fills in the parameters, including values derived
from ``as_of`` such as its UTC midnight.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from logwarden.functions.exact import as_fraction
from logwarden.functions.text import contains_pattern
from logwarden.functions.timebounds import shift, to_instant, utc_midnight
from logwarden.operators.permissions import HIGH_STEPS, LOW_STEPS, ROUTINE_STEPS

_PACKAGE = Path(__file__).parent.parent
_FOLDERS = [_PACKAGE / "operators", _PACKAGE / "sources", _PACKAGE / "plans"]


def _quote(text: str) -> str:
    return text.replace("'", "''")


def _stamp(instant) -> str:
    return to_instant(instant).strftime("%Y-%m-%d %H:%M:%S.%f+00")


def names() -> list[str]:
    """Names of the available statements."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def _find(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise FileNotFoundError(f"no statement named {name!r}")


def render(name: str, as_of=None, **params) -> str:
    """The statement ``name`` with its parameters filled in."""
    text = _find(name).read_text()
    values = dict(params)
    if as_of is not None:
        t = to_instant(as_of)
        values.setdefault("as_of", _stamp(t))
        values.setdefault("midnight", _stamp(utc_midnight(t)))
        values.setdefault("today", utc_midnight(t).date().isoformat())
        values.setdefault("tomorrow_midnight", _stamp(shift(utc_midnight(t), days=1)))
    if "multiplier" in values:
        num, den = as_fraction(Decimal(str(values["multiplier"])))
        values.setdefault("mult_num", num)
        values.setdefault("mult_den", den)
    if "admin_keyword" in values:
        values.setdefault("pattern", _quote(contains_pattern(values["admin_keyword"])))
    values.setdefault("low_steps", _quote(LOW_STEPS))
    values.setdefault("high_steps", _quote(HIGH_STEPS))
    values.setdefault("routine_steps", _quote(ROUTINE_STEPS))
    return text.format(**values)
