"""Exact decimal arithmetic for byte totals, means and ratios.

Byte counts can be ``9223372036854775807`` per row, so sums are taken as
``decimal(38,0)`` and never wrap. Spark's decimal division rounds to a
fixed number of digits first and to the requested scale second, so a
quotient such as 1.0049996 could be rounded twice; here every rounded
quotient is an exact integer floor division instead:

    round_half_away(a / b, s) = sign(a*b) * floor((2*|a|*10^s + |b|) / (2*|b|)) / 10^s

All operands stay whole-number decimals, the result is exact, and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES = "decimal(38,0)"


def as_bytes(c: Column) -> Column:
    """A byte count widened so sums cannot overflow 64 bits."""
    return c.cast(BYTES)


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for whole-number decimals with ``b > 0``."""
    rem = F.pmod(a, b)
    return ((a - rem) / b).cast(BYTES)


def round_half_away_div(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    NULL when ``den`` is zero or either side is NULL. The result type is
    ``decimal(38, scale)``.
    """
    unit = F.lit(10**scale).cast(BYTES)
    two = F.lit(2).cast(BYTES)
    a = F.abs(num.cast(BYTES))
    b = F.abs(den.cast(BYTES))
    magnitude = floor_div(two * a * unit + b, two * b)
    sign = F.when(F.signum(num) * F.signum(den) < 0, F.lit(-1)).otherwise(F.lit(1))
    scaled = (magnitude * sign.cast(BYTES)).cast(BYTES)
    step = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    value = (scaled * step).cast(f"decimal(38,{scale})")
    return F.when(den.cast(BYTES) != F.lit(0).cast(BYTES), value)


def as_fraction(value: float | int | str | Decimal) -> tuple[int, int]:
    """A decimal parameter as an exact ``(numerator, 10**scale)`` pair."""
    d = Decimal(str(value))
    sign, digits, exponent = d.as_tuple()
    scale = max(0, -int(exponent))
    return int(d.scaleb(scale)), 10**scale


def exceeds_multiple(today: Column, total: Column, days: Column, multiplier) -> Column:
    """``today > (total / days) * multiplier`` compared exactly, unrounded."""
    num, den = as_fraction(multiplier)
    lhs = as_bytes(today) * as_bytes(days) * F.lit(den).cast(BYTES)
    rhs = as_bytes(total) * F.lit(num).cast(BYTES)
    return lhs > rhs
