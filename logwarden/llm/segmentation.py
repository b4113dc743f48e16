"""SentencePiece encoding and decoding with the n best segmentations.

Every way to write a text as pieces is a path through its piece lattice, and
the best path has the largest sum of piece scores. A forward Viterbi pass finds
the best score of every beginning. A search from the end backwards then extends
partial paths in order of their own score plus the best score of what is still
missing; as that estimate is exact, paths are completed from best to worst and
nothing else is explored.

Pieces never reach across the start of a stretch of spaces, so the lattice of a
text is a chain of small lattices. The forward pass solves all different ones
of a batch at once; a backward pass gives each one's loss from its best to
its second best path, and the search runs only where that loss is among the
text's smallest, since only there a next best path can differ.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import Memo, text_slices
from logwarden.llm.pieces import SPACE, PieceModel, load_pieces, segments

RESULT = ("struct<ids: array<int>, score: double, alternatives: array<struct<score: double,"
          " changes: array<struct<start: int, length: int, ids: array<int>>>>>>")


SHIFT = 21  # bits of a code point
SLICE = 200_000  # bytes of text whose lattices a worker solves at once


class PieceTrie:
    """The pieces as a trie in arrays, walked for many positions at once."""

    def __init__(self, model: PieceModel):
        nodes = {"": 0}
        for piece in model.pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = sorted((nodes[t[:-1]] << SHIFT | ord(t[-1]), node) for t, node in nodes.items() if t)
        self.keys = np.array([k for k, _ in steps] + [2 ** 62], np.int64)
        self.targets = np.array([t for _, t in steps] + [0], np.int64)
        self.initial = np.zeros(1 << SHIFT, np.int32)  # the node of each first character
        for text, node in nodes.items():
            if len(text) == 1:
                self.initial[ord(text)] = node
        self.ids = np.full(len(nodes), -1, np.int32)
        self.scores = np.zeros(len(nodes))
        for piece, (number, score) in model.pieces.items():
            self.ids[nodes[piece]], self.scores[nodes[piece]] = number, score

    def edges(self, points: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces found in ``points``: where they start, their length and trie node.

        ``room`` is the number of characters from each place to its segment's end.
        """
        at, length, found = np.arange(len(points)), 0, []
        node = at
        while len(at):
            if length:
                keys = node.astype(np.int64) << SHIFT | points[at + length]
                place = np.searchsorted(self.keys, keys)
                known, node = self.keys[place] == keys, self.targets[place]
            else:
                node = self.initial[points]
                known = node > 0
            at, node, length = at[known], node[known], length + 1
            whole = self.ids[node] >= 0
            found.append((at[whole], np.full(whole.sum(), length), node[whole]))
            more = room[at] > length
            at, node = at[more], node[more]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (at, at, at)


@dataclass
class Solved:
    """Best paths of many segments: flat ids, each segment's offset, count and score, and the loss of its second best."""

    ids: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    scores: np.ndarray
    losses: np.ndarray


class Segmenter:
    """Solves piece lattices; a character in no piece is spelled as bytes at a low score."""

    def __init__(self, model: PieceModel, best: int = 3):
        self.pieces, self.byte_ids, self.best = model.pieces, model.byte_ids, best
        self.beginnings = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        # scores below -1e6 mark pieces kept out of use; they don't set the scale
        self.unknown = min((s for _, s in self.pieces.values() if s > -1e6), default=0) - 10
        self.trie = PieceTrie(model)
        self.ranked = Memo(self.search, 10_000)

    def viterbi(self, found: list[str]) -> Solved:
        """Best paths and second-best losses of all segments at once, by a forward and a backward pass."""
        sizes = np.array([len(s) for s in found])
        points = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(found)), sizes)
        first = np.cumsum(sizes) - sizes
        inside = np.arange(len(points)) - first[owner]
        at, length, node = self.trie.edges(points, sizes[owner] - inside)
        single = np.zeros(len(points), bool)
        single[at[length == 1]] = True
        lost = np.flatnonzero(~single)
        ids = np.concatenate([self.trie.ids[node], np.full(len(lost), -1, np.int32)])
        score = np.concatenate([self.trie.scores[node], np.full(len(lost), float(self.unknown))])
        at = np.concatenate([at, lost])
        length = np.concatenate([length, np.ones(len(lost), np.int64)])
        depth = inside[at].astype(np.uint16 if sizes.max() < 1 << 16 else np.int64)  # short integers sort faster
        order = np.argsort(depth, kind="stable")
        at, length, ids, score = at[order], length[order], ids[order], score[order]
        start = at + owner[at]  # places between characters; each segment has one more than characters
        end = start + length
        levels = np.searchsorted(depth[order], np.arange(sizes.max() + 1))
        bounds = list(zip(levels[:-1], levels[1:]))
        entry, leave = first + np.arange(len(found)), first + np.arange(len(found)) + sizes
        forward, backward = np.full((2, len(points) + len(found)), -np.inf)
        forward[entry], backward[leave] = 0, 0
        for a, b in bounds:
            np.maximum.at(forward, end[a:b], forward[start[a:b]] + score[a:b])
        for a, b in reversed(bounds):
            np.maximum.at(backward, start[a:b], backward[end[a:b]] + score[a:b])
        tight = np.flatnonzero(forward[start] + score == forward[end])
        into = np.zeros(len(forward), np.int64)
        into[end[tight]] = tight
        chosen, here, going = np.zeros(len(at), bool), leave, np.arange(len(found))
        while len(going):
            edge = into[here]
            chosen[edge] = True
            here = start[edge]
            left = here > entry[going]
            here, going = here[left], going[left]
        losses = np.full(len(found), np.inf)
        other = np.flatnonzero(~chosen)
        segment = owner[at[other]]
        np.minimum.at(losses, segment, forward[leave[segment]] - (forward[start] + score + backward[end])[other])
        taken = np.full(len(points), -1)
        taken[at[chosen]] = np.flatnonzero(chosen)
        path = taken[taken >= 0]
        spelled, letters = ids[path], points[at[path]]
        width = np.where(spelled >= 0, 1, 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF))
        flat = np.repeat(spelled, width)
        place = np.cumsum(width) - width
        for k in np.flatnonzero(spelled < 0):
            flat[place[k]:place[k] + width[k]] = [self.byte_ids[b] for b in chr(letters[k]).encode("utf-8", "surrogatepass")]
        counts = np.bincount(owner[at[path]], width, len(found)).astype(np.int64)
        return Solved(flat, np.cumsum(counts) - counts, counts, forward[leave], losses)

    def lattice(self, segment: str) -> tuple[list[list[tuple[int, int | None, float]]], list[float]]:
        """For every end the pieces ``(start, id, score)`` reaching it, and the best score up to it."""
        n = len(segment)
        ending: list[list] = [[] for _ in range(n + 1)]
        forward = [0.0] + [-np.inf] * n
        pieces, beginnings = self.pieces, self.beginnings
        for start in range(n):
            base, alone = forward[start], True
            for end in range(start + 1, n + 1):
                part = segment[start:end]
                if part not in beginnings:
                    break
                piece = pieces.get(part)
                if piece is not None:
                    alone = alone and end > start + 1
                    ending[end].append((start, piece[0], piece[1]))
                    if base + piece[1] > forward[end]:
                        forward[end] = base + piece[1]
            if alone:
                ending[start + 1].append((start, None, self.unknown))
                forward[start + 1] = max(forward[start + 1], base + self.unknown)
        return ending, forward

    def search(self, segment: str) -> list[tuple[float, np.ndarray]]:
        """The ``best`` best paths of one segment as ``(loss, ids)``, by backward A* search.

        Among equal estimates the newest path goes first, so a tie is followed to its
        end before another one is begun.
        """
        ending, forward = self.lattice(segment)
        heap, order, found = [(-forward[-1], 0, len(segment), 0.0, None)], 0, []
        while heap and len(found) < self.best:
            estimate, _, at, own, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path is not None:
                    ids += path[0]
                    path = path[1]
                found.append((forward[-1] + estimate, np.array(ids, np.int32)))
                continue
            for start, piece, score in ending[at]:
                order += 1
                ids = (piece,) if piece is not None else [
                    self.byte_ids[b] for b in segment[start].encode("utf-8", "surrogatepass")]
                heapq.heappush(heap, (-(own + score + forward[start]), -order, start, own + score, (ids, path)))
        return found

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, float, list]]:
        """Per text the best ids, their score, and the next best as ``(score, changes to the best ids)``."""
        numbers: dict[str, int] = {SPACE: 0}
        chains = [[numbers.setdefault(s, len(numbers)) for s in segments(t)] for t in texts]
        names, solved, out = list(numbers), self.viterbi(list(numbers)), []
        for chain in map(np.array, chains):
            if not len(chain):
                out.append((np.empty(0, np.int32), 0.0, []))
                continue
            counts = solved.counts[chain]
            starts = np.cumsum(counts) - counts
            ids = solved.ids[np.repeat(solved.offsets[chain] - starts, counts) + np.arange(counts.sum())]
            score = solved.scores[chain].sum()
            losses = solved.losses[chain]
            near = np.argsort(losses, kind="stable") if len(chain) < self.best else np.argpartition(losses, self.best - 2)
            combined = [(0.0, ())]  # best combinations of one path per segment, as (loss, changes)
            for k in near[:self.best - 1]:
                ranked = self.ranked[names[chain[k]]]
                own = ids[starts[k]:starts[k] + counts[k]]
                same = next((n for n, (_, i) in enumerate(ranked) if np.array_equal(i, own)), 0)
                options = [(0.0, None), *(r for n, r in enumerate(ranked) if n != same)]
                combined = heapq.nsmallest(self.best, (
                    (loss + more, changes + ((int(starts[k]), int(counts[k]), new),) if new is not None else changes)
                    for loss, changes in combined for more, new in options), key=lambda c: c[0])
            out.append((ids, float(score), [(float(score - loss), sorted(c, key=lambda x: x[0])) for loss, c in combined[1:]]))
        return out


@lru_cache(maxsize=1)
def segmenter(model: PieceModel, best: int) -> Segmenter:
    """The segmenter of a Python worker, shared by its tasks."""
    return Segmenter(model, best)


def _arrays(encoded: list[tuple[np.ndarray, float, list]]) -> pa.Array:
    """The encodings as one Arrow array of :data:`RESULT`."""
    lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)
    packed = lambda parts: lists(map(len, parts), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))
    others = [a for _, _, alternatives in encoded for a in alternatives]
    changes = [c for _, changed in others for c in changed]
    change = pa.StructArray.from_arrays(
        [pa.array([c[0] for c in changes], pa.int32()), pa.array([c[1] for c in changes], pa.int32()),
         packed([c[2] for c in changes])], ["start", "length", "ids"])
    alternative = pa.StructArray.from_arrays(
        [pa.array([s for s, _ in others], pa.float64()), lists([len(c) for _, c in others], change)], ["score", "changes"])
    return pa.StructArray.from_arrays(
        [packed([ids for ids, _, _ in encoded]), pa.array([score for _, score, _ in encoded], pa.float64()),
         lists([len(a) for _, _, a in encoded], alternative)], ["ids", "score", "alternatives"])


def encoding(docs: DataFrame, text: str = "text", best: int = 3, model_path: str | None = None) -> Column:
    """The ``best`` highest-scoring piece sequences of each whole text.

    ``ids`` and ``score`` are the best sequence; ``alternatives`` lists the
    following ones as replacements of stretches of ``ids``. NULL and empty
    texts have no ids, score 0 and no alternatives; a text with fewer
    segmentations than asked for lists those it has.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf(RESULT)
    def encode(texts: pa.Array) -> pa.Array:
        solver = segmenter(shared.value, best)
        slices = [_arrays(solver.encode([t.decode("utf-8", "replace") for t in part])) for _, part in text_slices(texts, SLICE)]
        return pa.concat_arrays(slices or [_arrays([])])

    return encode(docs[text])


def decoding(docs: DataFrame, ids: str = "ids", model_path: str | None = None) -> Column:
    """The text of each id sequence; NULL and empty sequences give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        model = shared.value
        spelled = dict(enumerate(t.replace(SPACE, " ").encode() for t in model.texts))
        spelled |= {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
        table, out = pa.array([spelled[i] for i in range(len(spelled))], pa.binary()), []
        for start in range(0, len(sequences), 200):  # bounds the memory of the looked-up pieces
            part = sequences.slice(start, 200)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(part), 0).to_pylist()])
            pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(part.flatten()))
            out += [t[1:].decode("utf-8", "replace") for t in pc.binary_join(pieces, b"").to_pylist()]
        return pa.array(out, pa.string())

    return decode(docs[ids])


def encoded(docs: DataFrame, best: int = 3, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``pieces`` (the n best encodings) added; a column of that name is replaced."""
    return docs.withColumn("pieces", encoding(docs, "text", best, model_path))
