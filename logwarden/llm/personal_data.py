"""Personal data in texts, plain or disguised, with exact source offsets.

E-mail addresses, IP addresses, card numbers and phone numbers are found in the
text as it stands. A transducer then rewrites disguises (look-alike letters,
digits of other scripts, spelled digits, spelled "at" and "dot") to plain
characters while noting which source characters each output character stands for;
what the same rules find in the rewritten text is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕһԁАВЕКМНОРСТХІЈЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijshdABEKMHOPCTXIJSaopvABEZHIKMNOPTYX"))
# Digits from zero to nine as English, German, French and Spanish spell them.
SPELLED = {word: str(digit) for names in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for digit, word in enumerate(names.split())}
# Letters that match s and i when case is ignored, though their lower case is another letter.
OLD_LETTERS = str.maketrans("ſıİ", "sii")
AT, DOT = "at|arroba|ät", "dot|punkt|point|punto"
_DIGITS = "|".join(sorted(SPELLED, key=len, reverse=True))
REWRITES = re.compile(
    rf"(?P<at> {{0,2}}[\[({{<] ?(?:{AT}|@) ?[\])}}>] {{0,2}}"
    rf"| (?:{AT}) (?=[\w-]{{1,63}} ?[\[({{<]? ?(?:{DOT})\b))"
    rf"|(?P<dot> {{0,2}}[\[({{<] ?(?:{DOT}|\.) ?[\])}}>] {{0,2}}| (?:{DOT}) (?=\w))"
    rf"|(?P<plus>\bplus (?=(?:{_DIGITS})\b|[0-9]))"
    rf"|(?P<digit>\b(?:{_DIGITS})\b)"
    r"|(?P<glyph>[^\x00-ɏ])", re.IGNORECASE)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, ``@`` and dotted domain; found from each ``@``, so long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """All identifiers as ``(kind, start, end)``, by kind and then position."""
    for start, end in emails(text):
        yield "email", start, end
    for m in ADDRESS.finditer(text):
        if all(len(n) <= 3 and int(n) <= 255 for n in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", *m.span()


def rewrite(text: str) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The text without disguises, and where each stretch of it comes from.

    Stretches begin at the listed output positions; each is a source start and
    end and whether it was copied character by character. Neighbouring spelled
    digits are joined to one number.
    """
    parts, places, sources, size, copied, spelled = [], [], [], 0, 0, False

    def put(part: str, start: int, end: int, same: bool) -> None:
        nonlocal size
        if part:
            parts.append(part)
            places.append(size)
            sources.append((start, end, same))
            size += len(part)

    for m in REWRITES.finditer(text):
        kind, found = m.lastgroup, m[0]
        if kind == "glyph":
            new = LOOKALIKES.get(found) or str(unicodedata.digit(found, "")) or unicodedata.normalize("NFKC", found)
            if new == found or len(new) != 1:
                continue
        else:
            new = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or SPELLED[found.translate(OLD_LETTERS).lower()]
        if not (spelled and kind == "digit" and text[copied:m.start()] in (" ", "-")):
            put(text[copied:m.start()], copied, m.start(), True)
        put(new, m.start(), m.end(), False)
        copied, spelled = m.end(), kind == "digit"
    put(text[copied:], copied, len(text), True)
    return "".join(parts), places, sources


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Identifiers as ``(kind, start, end, disguised)``, ordered by kind and start.

    A disguised one is left out where it overlaps a plain one of its kind.
    """
    found = [(*span, False) for span in identifiers(text)]
    plain, places, sources = rewrite(text)
    if plain != text:

        def source(position: int, end: bool) -> int:
            k = bisect_right(places, position) - 1
            start, stop, same = sources[k]
            return start + position - places[k] + end if same else stop if end else start

        known = {kind: sorted((a, b) for k, a, b, _ in found if k == kind) for kind in KINDS}
        for kind, start, end in identifiers(plain):
            a, b = source(start, False), source(end - 1, True)
            k = bisect_right(known[kind], (b - 1, len(text) + 1))
            if not k or known[kind][k - 1][1] <= a:
                found.append((kind, a, b, True))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, text: str = "text") -> Column:
    """The spans of each whole text, in code points, end exclusive; NULL and empty texts have none."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
        names = ("kind", "start", "end", "disguised")
        return pa.array([[dict(zip(names, s)) for s in personal_spans(t.as_py() or "")] for t in texts], pa.list_(kind))

    return find(docs[text])
