"""Parameter defaults: omitted, ``None`` and empty text all mean the default."""

from __future__ import annotations


def param(value, default):
    """``value`` unless it is ``None`` or empty text, then ``default``."""
    if value is None:
        return default
    if isinstance(value, str) and value.strip() == "":
        return default
    return value


def positive_int(value, default, name: str) -> int:
    """A whole-number parameter that must not be negative."""
    v = int(param(value, default))
    if v < 0:
        raise ValueError(f"{name} must not be negative, got {v}")
    return v
