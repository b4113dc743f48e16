"""Token counts from a byte-pair tokenizer compiled to a finite-state transducer.

The transducer reads one character at a time. Its state remembers, for every
place where a longer piece could still begin, the piece that ended there and
how many tokens lay before it; each transition carries the change in the token
count. States and transitions are compiled when a text first needs them and
are then shared by all texts of a task.

No piece reaches from a character into a following space, so every stretch of
spaces puts the transducer back into its first state. A chunk that starts there
maps to the same count whatever came before it, and chunks compose by a
parallel prefix sum of their counts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import Memo, text_slices
from logwarden.llm.pieces import PieceModel, load_pieces, segments

State = tuple[tuple[str, str | None, int], ...]
START: State = (("", None, 0),)


class Transitions(dict):
    """A state's compiled transitions: ``char -> (next transitions, change in the count)``."""

    __slots__ = ("owner", "state")

    def __init__(self, owner: "CountingTransducer", state: State):
        super().__init__()
        self.owner, self.state = owner, state

    def __missing__(self, char: str):
        step = self[char] = self.owner.compile(self.state, char)
        return step


class CountingTransducer:
    """Counts the tokens that merging by score gives, without doing the merges."""

    def __init__(self, model: PieceModel, limit: int = 300_000):
        self.scores = {p: score for p, (_, score) in model.pieces.items()}
        self.beginnings = {p[:n] for p in self.scores for n in range(1, len(p))}
        self.fits = Memo(self._fit)
        self.limit = limit
        self._reset()

    def _reset(self) -> None:
        self.first = Transitions(self, START)
        self.states: dict[State, Transitions] = {START: self.first}

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging proper: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            options = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not options:
                return parts
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, pair: tuple[str | None, str]) -> bool:
        """Whether merging leaves the second piece whole right after the first."""
        before, piece = pair
        if before is None:
            return self.merge(piece) == [piece]
        return self.merge(before + piece) == [before, piece]

    def compile(self, state: State, char: str) -> tuple[Transitions, int]:
        """The transition for ``char``."""
        grown = [(begun + char, before, count) for begun, before, count in state]
        ending = next(((piece, count + 1) for piece, before, count in grown
                       if piece in self.scores and self.fits[before, piece]), None)
        if ending is None:  # not in the inventory: spelled as bytes, and nothing merges with it
            change, following = len(char.encode("utf-8", "surrogatepass")), START
        else:
            last, change = ending
            kept = tuple((b, before, count - change) for b, before, count in grown if b in self.beginnings)
            following = (*kept, ("", last, 0))
        if following not in self.states:
            self.states[following] = Transitions(self, following)
        return self.states[following], change

    def count(self, chunk: str) -> int:
        """Tokens of a chunk that starts in the first state."""
        if len(self.states) > self.limit:
            self._reset()
        step, total = self.first, 0
        for char in chunk:
            step, change = step[char]
            total += change
        return total


@lru_cache(maxsize=1)
def compiled(model: PieceModel) -> tuple[CountingTransducer, Memo]:
    """The transducer of a Python worker, shared by its tasks, and a memo of chunk counts."""
    transducer = CountingTransducer(model)
    return transducer, Memo(transducer.count)


def token_counts(texts: list[str], memo: Memo) -> np.ndarray:
    """Tokens per text: chunk counts composed by one prefix sum over all texts."""
    counts, ends = [np.zeros(1, np.int64)], [0]
    for text in texts:
        chunks = segments(text)
        counts.append(np.fromiter(map(memo.__getitem__, chunks), np.int64, len(chunks)))
        ends.append(ends[-1] + len(chunks))
    return np.diff(np.cumsum(np.concatenate(counts))[ends])


def token_count(docs: DataFrame, text: str = "text", model_path: str | None = None) -> Column:
    """The number of tokens of each whole text, without begin, end or other added tokens.

    NULL and empty texts have none. Names of special tokens inside a text are
    ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        _, memo = compiled(shared.value)
        out = [np.empty(0, np.int64)]
        for _, part in text_slices(texts):
            out.append(token_counts([t.decode("utf-8", "replace") for t in part], memo))
        return pa.array(np.concatenate(out))

    return count(docs[text])
