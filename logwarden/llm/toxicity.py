"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is the sum of hashed rows for the word itself and for its
beginnings, so inflected forms of an insult share most of its meaning. Filters
of one, two and three words slide over the embedded text, each keeps its
largest response, and a logistic layer turns those responses into a score
between 0 and 1. Decision thresholds are calibrated per language on labelled
documents left out of the fit.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.batches import text_slices
from logwarden.sources.session import cut_lineage

WORD = re.compile(r"\w+")
DIMENSIONS, FILTERS = 12, 8
WIDTHS = (1, 2, 3)
BEGINNINGS = (4, 5, 6, 7, 8)
WIDTH = 1 + len(BEGINNINGS)  # embedding rows of a word
UNSEEN = 0  # row of what no training text held; it stays zero


@dataclass
class ToxicityModel:
    """Trained weights and decision thresholds, bounded by the training sample.

    ``hashes`` gives the embedding row of each trained word part by its 64-bit
    hash; any other part has the zero row.
    """

    hashes: dict[int, int]
    embeddings: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.7


def part_hashes(word: str) -> list[int]:
    """Hashes of the word and, with a mark, of its beginnings; always equally many."""
    digest = xxhash.xxh3_64_intdigest
    found = [digest(word)]
    found += [digest(word[:n] + "*") for n in BEGINNINGS if len(word) >= n]
    return found + [UNSEEN] * (WIDTH - len(found))


class Vocabulary(dict):
    """Numbers words as they appear and holds their embedding rows; bounded, emptied when full."""

    def __init__(self, model: ToxicityModel, limit: int = 120_000):
        super().__init__()
        self.model, self.limit, self.rows = model, limit, model.hashes
        self.reset()

    def reset(self) -> None:
        self.clear()
        self[""] = 0
        self.parts = array("i", [UNSEEN] * WIDTH)  # rows of all words, one after another
        self.vectors = np.zeros((1, DIMENSIONS), np.float32)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self.parts) // WIDTH
        self.parts.extend([self.rows.get(h, UNSEEN) for h in part_hashes(word)])
        return number

    def numbers(self, text: str) -> np.ndarray:
        """The text's lower-cased words by number; a text without words has one empty word."""
        words = WORD.findall(text.lower()) or [""]
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def embedded(self) -> np.ndarray:
        """One vector per numbered word."""
        new = np.array(self.parts[len(self.vectors) * WIDTH:]).reshape(-1, WIDTH)
        if len(new):
            self.vectors = np.concatenate([self.vectors, self.model.embeddings[new].sum(axis=1)])
        return self.vectors


def _responses(model: ToxicityModel, texts: list[np.ndarray], vectors: np.ndarray):
    """Largest filter responses per text, all responses, the padded words and where texts start."""
    pad = np.zeros(max(WIDTHS) - 1, np.int64)
    ids = np.concatenate([x for t in texts for x in (t, pad)])
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + len(pad))[:-1]])
    parts = vectors[ids] @ model.filters
    out = np.empty((len(ids), len(WIDTHS) * FILTERS), np.float32)
    column = 0
    for k, width in enumerate(WIDTHS):
        block = out[:, k * FILTERS:(k + 1) * FILTERS]
        block[:] = parts[:, column:column + FILTERS]
        for j in range(1, width):
            shifted = parts[j:, column + j * FILTERS:column + (j + 1) * FILTERS]
            block[:len(shifted)] += shifted
        column += width * FILTERS
    for j in range(len(pad)):  # windows that start in the padding belong to no text
        out[starts + lengths + j] = -np.inf
    return np.maximum.reduceat(out, starts), out, ids, starts, lengths


def _score(model: ToxicityModel, top: np.ndarray) -> np.ndarray:
    z = np.maximum(top + model.bias, 0) @ model.weights + model.offset
    return 1 / (1 + np.exp(-z.astype(np.float64)))


def scores(model: ToxicityModel, texts: list[str], words: Vocabulary | None = None) -> np.ndarray:
    """The score of each text, between 0 and 1."""
    words = Vocabulary(model) if words is None else words
    if len(words) > words.limit:
        words.reset()
    numbered = [words.numbers(t) for t in texts]
    return _score(model, _responses(model, numbered, words.embedded())[0])


def _numbered(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The texts' lower-cased words by number, and the part hashes of each numbered word.

    Word 0 stands in a text without words and has no parts. All but the distinct words
    themselves is kept in arrays, which take a fraction of the memory of Python numbers.
    """
    names: dict[str, int] = {"": 0}
    numbered = []
    for text in texts:
        words = WORD.findall(text.lower()) or [""]
        numbered.append(np.fromiter((names.setdefault(w, len(names)) for w in words), np.int32, len(words)))
    hashes = np.fromiter(chain.from_iterable(map(part_hashes, names)), np.uint64, len(names) * WIDTH).reshape(-1, WIDTH)
    hashes[0] = UNSEEN
    return numbered, hashes


def fit(texts: list[str], toxic: np.ndarray, langs: list[str], epochs: int = 8, seed: int = 7) -> ToxicityModel:
    """Train on labelled texts; every fifth text only calibrates the thresholds.

    Word parts found in fewer than three training texts stay unseen.
    """
    rng = np.random.default_rng(seed)
    columns = len(WIDTHS) * FILTERS
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    aside = np.arange(len(texts)) % 5 == 4
    train = np.flatnonzero(~aside)
    numbered, hashes = _numbered([texts[i] for i in train])
    numbered = dict(zip(train.tolist(), numbered))
    found = np.unique(hashes)
    parts = np.searchsorted(found, hashes).astype(np.int32)
    del hashes
    spread = np.zeros(len(found), np.int64)
    for words in numbered.values():
        spread[np.unique(parts[np.unique(words)])] += 1
    known = (spread >= 3) & (found != UNSEEN)
    parts = np.where(known, np.cumsum(known), UNSEEN).astype(np.int32)[parts]
    model = ToxicityModel(
        {h: row for row, h in enumerate(found[known].tolist(), 1)}, normal(0.05, known.sum() + 1, DIMENSIONS),
        normal(0.3, DIMENSIONS, sum(WIDTHS) * FILTERS), np.zeros(columns, np.float32),
        np.abs(normal(0.3, columns)), np.full(1, -1, np.float32))
    model.embeddings[UNSEEN] = 0
    share = np.clip(toxic[train].mean() if len(train) else 0.5, 1e-3, 1 - 1e-3)
    cost = np.where(toxic, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    squares: dict[str, np.ndarray] = {}

    def step(name: str, gradient: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
        value = getattr(model, name)
        held = squares.setdefault(name, np.full(value.shape, 1e-5, np.float32))
        held[at] += gradient ** 2
        value[at] -= rate * gradient / np.sqrt(held[at])

    for _ in range(epochs):
        rng.shuffle(train)
        for batch in np.array_split(train, max(1, len(train) // 32)):
            if not len(batch):
                continue
            used, local = np.unique(np.concatenate([numbered[i] for i in batch] + [[0]]), return_inverse=True)
            vectors = model.embeddings[parts[used]].sum(axis=1)
            cuts = np.cumsum([len(numbered[i]) for i in batch])
            top, out, ids, starts, lengths = _responses(model, np.split(local[:-1], cuts)[:-1], vectors)
            active = np.maximum(top + model.bias, 0)
            error = ((_score(model, top) - toxic[batch]) * cost[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * model.weights * (active > 0)
            best = np.array([out[s:s + n].argmax(axis=0) + s for s, n in zip(starts, lengths)])
            filters, rows, pulls, column = np.zeros_like(model.filters), [], [], 0
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    at, cols = ids[best[:, own] + j], slice(column, column + FILTERS)
                    filters[:, cols] = np.einsum("bf,bfd->df", back[:, own], vectors[at])
                    pull = back[:, own, None] * model.filters[:, cols].T
                    where = parts[used[at]]
                    rows.append(where.ravel())
                    pulls.append(np.repeat(pull.reshape(-1, DIMENSIONS), where.shape[-1], axis=0))
                    column += FILTERS
            touched, group = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(total, group, np.concatenate(pulls))
            total[touched == UNSEEN] = 0
            step("weights", active.T @ error)
            step("bias", back.sum(axis=0))
            step("offset", error.sum(keepdims=True))
            step("filters", filters)
            step("embeddings", total, touched)
    _calibrate(model, texts, toxic, langs, np.flatnonzero(aside))
    return model


def _calibrate(model: ToxicityModel, texts, toxic, langs, held: np.ndarray) -> None:
    """Per language the threshold with fewest errors on held texts, closest to the common one."""
    if not len(held):
        return
    words = Vocabulary(model)
    found = np.concatenate([scores(model, [texts[i]], words) for i in held])
    for lang in sorted({langs[i] for i in held if langs[i] is not None}):
        own = np.array([langs[i] == lang for i in held])
        truth, score = toxic[held][own], found[own]
        if truth.any() and not truth.all():
            options = np.arange(0.3, 0.96, 0.05)
            errors = [((score >= t) != truth).sum() for t in options]
            best = options[np.array(errors) == min(errors)]
            model.thresholds[lang] = float(best[np.abs(best - model.threshold).argmin()])


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6000, max_chars: int = 30_000_000,
                   row_filter=None) -> ToxicityModel:
    """Fit the classifier on a bounded sample of labelled documents.

    At most ``rows`` labelled texts, of any length but ``max_chars`` characters together, are
    fetched, half of them toxic where there are enough, chosen by a hash of
    the id. ``row_filter`` can reserve labelled rows for evaluation. Rows
    without id, text or label are not used; without any usable row every score is 0.5.
    """
    marked = labels.select("doc_id", F.col("toxic").alias("_toxic")).dropna().dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", F.col("text").alias("_text"), F.col("lang").alias("_lang")).where(
        F.col("doc_id").isNotNull() & F.col("_text").isNotNull())
    if row_filter is not None:
        marked = marked.where(row_filter)
    usable = texts.select("doc_id", F.length("_text").alias("_size")).join(marked, "doc_id")
    chosen = [usable.where(F.col("_toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
              for kind in (1, 0)]  # ids alone, so that no task sends more than a few bytes a row
    so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)  # over the sample only
    picked = cut_lineage(chosen[0].unionByName(chosen[1]).withColumn("_size", F.sum("_size").over(so_far))
                         .where(F.col("_size") <= max_chars).select("doc_id", "_toxic").distinct())
    sample = sorted(texts.join(F.broadcast(picked), "doc_id").limit(rows).collect(), key=lambda r: (r["doc_id"], r["_text"]))
    shuffled = [sample[i] for i in np.random.default_rng(3).permutation(len(sample))]
    return fit([r["_text"] for r in shuffled], np.array([r["_toxic"] == 1 for r in shuffled], bool),
               [r["_lang"] for r in shuffled])


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity", verdict: str = "toxic") -> DataFrame:
    """Adds the score of each whole text and whether it reaches its language's threshold.

    The score depends on the text alone. NULL and empty texts are scored as
    a text of one unknown word. Languages without a calibrated threshold, NULL
    included, use the common one. Other columns pass unchanged, but columns
    named like the two added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        words, out = Vocabulary(shared.value), [np.empty(0)]
        for _, part in text_slices(texts):
            out.append(scores(shared.value, [t.decode("utf-8", "replace") for t in part], words))
        return pa.array(np.concatenate(out))

    limit = F.lit(model.threshold)
    for lang, value in model.thresholds.items():
        limit = F.when(F.col("lang") == lang, F.lit(value)).otherwise(limit)
    return docs.withColumn(score, toxicity("text")).withColumn(verdict, F.col(score) >= limit)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier trained on ``labels`` accepts; columns are unchanged."""
    scored = with_toxicity(docs, train_toxicity(docs, labels), "_toxicity", "_rejected")
    return scored.where(~F.col("_rejected")).drop("_toxicity", "_rejected")
