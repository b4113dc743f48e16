"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are compared word by word. Runs of ``MINIMUM``
words that a document shares with an item are the seeds that pair the two up.
Each pair is then tiled: again and again the longest match between unmarked
words is found with a running Karp-Rabin hash and marked on both sides, until
no match of ``MINIMUM`` words is left. The share of the item's words under tiles
is its coverage, whatever order the passages stand in. Scripts written without blanks
are compared character by character, and an item of fewer than ``MINIMUM`` words
is covered where it stands as a whole.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import Memo, text_slices

MINIMUM = 5
SHORTEST = 3  # words of an item; one or two words prove no leak
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
# Characters of scripts without blanks between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WIDE = re.compile(rb"[\xe0-\xf4]")  # a character beyond two bytes
BASE = 0x9E3779B97F4A7C15
APART = -2  # word number that matches nothing, not even itself


def plain_word(word: bytes) -> str:
    """Lower-cased and without punctuation around it; may be empty."""
    return EDGES.sub("", word.decode("utf-8", "replace").lower())


def split_words(text: bytes) -> list[bytes]:
    """Words between blanks; characters of unspaced scripts are words of their own."""
    if WIDE.search(text):
        text = UNSPACED.sub(r" \g<0> ", text.decode("utf-8", "replace")).encode()
    return text.split()


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of every window of ``length`` words."""
    n = max(len(words) - length + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(BASE) + words[k:k + n].astype(np.uint64)
    return out


def _matches(test: list[int], text: list[int], length: int) -> list[tuple[int, int, int]]:
    """Maximal matches ``(words, test start, text start)`` of at least ``length`` unmarked words."""
    def windows(words: list[int]):
        top, value, run = pow(BASE, length, 2 ** 64), 0, 0
        for end, word in enumerate(words, 1):
            if word == APART:
                value = run = 0
                continue
            value, run = (value * BASE + word + 1) % 2 ** 64, run + 1
            if run > length:
                value = (value - top * (words[end - length - 1] + 1)) % 2 ** 64
            if run >= length:
                yield value, end - length

    table = defaultdict(list)
    for value, start in windows(test):
        table[value].append(start)
    found = []
    for value, j in windows(text):
        for i in table.get(value, ()):
            if i and j and test[i - 1] == text[j - 1] != APART:
                continue  # part of the match that began one word earlier
            n = 0
            while i + n < len(test) and j + n < len(text) and test[i + n] == text[j + n] != APART:
                n += 1
            if n >= length:
                found.append((n, i, j))
    return found


def tiled_words(test: list[int], text: list[int], minimum: int = MINIMUM) -> int:
    """How many words of ``test`` greedy string tiling covers with matches from ``text``."""
    test, text, covered = list(test), list(text), 0
    length = max(len(test) // 2, minimum)
    while True:
        found = sorted(_matches(test, text, length), key=lambda m: (-m[0], m[1], m[2]))
        again = False
        for n, i, j in found:
            if APART in test[i:i + n] or APART in text[j:j + n]:
                again = True  # a longer tile took a part; what is left is found anew
                continue
            test[i:i + n], text[j:j + n] = [APART] * n, [APART] * n
            covered += n
        if again:
            continue
        if length == minimum:
            return covered
        length = max(length // 2, minimum)


class TestItems:
    """A bounded block of benchmark items, prepared for matching."""

    def __init__(self, items: list[tuple[int, str]]):
        numbers: dict[str, int] = {}
        self.items = []
        self.short: dict[int, dict[bytes, list[int]]] = {}  # by length: the words' numbers and the items that consist of them
        for item_id, text in items:
            words = [w for w in map(plain_word, split_words((text or "").encode("utf-8", "replace"))) if w]
            known = [numbers.setdefault(w, len(numbers)) for w in words]
            if len(words) >= MINIMUM:
                self.items.append((item_id, known))
            elif len(words) >= SHORTEST:
                self.short.setdefault(len(words), {}).setdefault(np.array(known, np.int64).tobytes(), []).append(item_id)
        self.numbers = numbers
        pairs = [(h, n) for n, (_, words) in enumerate(self.items)
                 for h in set(window_hashes(np.array(words), MINIMUM).tolist())]
        pairs.sort()
        self.seeds = np.array([h for h, _ in pairs], np.uint64)
        self.owners = np.array([n for _, n in pairs], np.int64)

    def number(self, word: bytes) -> int:
        """The word's number, -1 for words of no item, APART for bare punctuation."""
        plain = plain_word(word)
        return self.numbers.get(plain, -1) if plain else APART

    def whole(self, numbered: np.ndarray) -> list[tuple[int, float]]:
        """The short items that stand in the text word for word."""
        found = set()
        for length, items in self.short.items():
            if len(numbered) >= length:
                windows = np.lib.stride_tricks.sliding_window_view(numbered, length)
                for window in windows[(windows >= 0).all(axis=1)]:
                    found.update(items.get(window.tobytes(), ()))
        return [(item_id, 1.0) for item_id in found]

    def coverage(self, text: bytes, memo: Memo) -> list[tuple[int, float]]:
        """``(item_id, coverage)`` of every item that shares a seed with the text."""
        words = split_words(text)
        numbered = np.fromiter(map(memo.__getitem__, words), np.int64, len(words))
        numbered = numbered[numbered != APART]
        unknown = np.concatenate([[0], np.cumsum(numbered < 0)])
        found = self.whole(numbered)
        if len(numbered) < MINIMUM or not len(self.seeds):
            return sorted(found)
        at = np.flatnonzero(unknown[MINIMUM:] == unknown[:-MINIMUM])
        if not len(at):
            return sorted(found)
        hashes = window_hashes(numbered, MINIMUM)[at]
        first, last = np.searchsorted(self.seeds, hashes), np.searchsorted(self.seeds, hashes, "right")
        places = defaultdict(list)
        for place, a, b in zip(at[last > first], first[last > first], last[last > first]):
            for owner in self.owners[a:b]:
                places[owner].append(place)
        for owner, starts in places.items():
            item_id, test = self.items[owner]
            shared, end = [], 0  # only the words under seeds can lie under tiles
            for start in starts:
                if start > end:
                    shared.append(APART)
                shared += numbered[max(start, end):start + MINIMUM].tolist()
                end = start + MINIMUM
            found.append((item_id, tiled_words(test, shared) / len(test)))
        return sorted(found)


def benchmark_blocks(benchmark: DataFrame, max_chars: int = 20_000_000) -> list[TestItems]:
    """The benchmark in blocks of about ``max_chars`` characters, each small enough to send to all executors."""
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").alias("_text")).dropna()
    total = items.agg(F.sum(F.length("_text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / max_chars))
    part = F.pmod(F.xxhash64("item_id", "_text"), F.lit(blocks))
    return [TestItems([tuple(r) for r in items.where(part == b).collect()]) for b in range(blocks)]


def leaked_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> Column:
    """For each text of ``docs`` the items it covers to at least ``threshold``: ``array<struct<item_id, coverage>>``.

    Every block of the benchmark is held against every whole text. NULL and
    empty texts, and an empty benchmark, give empty arrays. Items of one or two words are
    too common to prove a leak and are passed over, as are items without id or text; repeated items appear once each.
    """
    def finder(block: TestItems) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf("array<struct<item_id: bigint, coverage: double>>")
        def find(texts: pa.Array) -> pa.Array:
            items, out = shared.value, []
            memo = Memo(items.number)
            for _, part in text_slices(texts):
                for text in part:
                    out.append([{"item_id": i, "coverage": c} for i, c in items.coverage(text, memo) if c >= threshold])
            return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))
        return find(docs["text"])

    return F.concat(*[finder(block) for block in benchmark_blocks(benchmark)])


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document and leaked benchmark item: ``doc_id, item_id, coverage``."""
    return (docs.select("doc_id", F.explode(leaked_items(docs, benchmark, threshold)).alias("_leak"))
            .select("doc_id", "_leak.item_id", "_leak.coverage"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that cover no benchmark item; columns are unchanged."""
    return docs.where(F.size(leaked_items(docs, benchmark, threshold)) == 0)
