"""Small helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_slices(texts: pa.Array, max_bytes: int = 1_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 bytes, about ``max_bytes`` at a time, with the first's index.

    NULL reads as empty. A slice always holds whole texts, so one text
    longer than the bound makes a slice of its own.
    """
    start, held, size = 0, [], 0
    for text in texts.cast(pa.binary()):
        value = text.as_py() or b""
        if held and size + len(value) > max_bytes:
            yield start, held
            start, held, size = start + len(held), [], 0
        held.append(value)
        size += len(value)
    if held:
        yield start, held


class Memo(dict):
    """A bounded memo: computes missing values and empties itself when full."""

    def __init__(self, compute, limit: int = 150_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
