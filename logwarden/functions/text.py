"""Text predicates with SQL ``LIKE`` semantics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(keyword: str) -> str:
    """An ``ILIKE`` pattern matching text that contains ``keyword``.

    ``%`` and ``_`` inside the keyword stay wildcards (any run, any one
    character). A backslash escapes the next character; before an
    ordinary character it simply stands for that character, so it is
    dropped here (Spark would reject such an escape).
    """
    if keyword is None or keyword == "":
        raise ValueError("the keyword must not be empty")
    out = []
    i = 0
    while i < len(keyword):
        ch = keyword[i]
        if ch == "\\":
            if i + 1 == len(keyword):
                raise ValueError("a LIKE pattern must not end with an escape character")
            nxt = keyword[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def any_contains(cols: list[str], keyword: str) -> Column:
    """True when any column contains ``keyword`` in any letter case.

    A NULL column counts as not containing it, so the result is never NULL.
    """
    pattern = contains_pattern(keyword)
    hits = [F.coalesce(F.col(c).ilike(pattern), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, hits)


def normalized_action(action) -> Column:
    """Upper case, runs of spaces made single, ends trimmed."""
    return F.trim(F.regexp_replace(F.upper(action), " +", " "))
