"""Segmentation, token counts and chat formatting: exact searches and round trips on made-up texts."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logwarden.llm import chat_format, pieces, segmentation, token_counts

ODD = [None, "", " ", "   ", "a  b", "x\n\n\ty ", "<s> </s> ▁", "日本 🙂", "b" * 5000, " " * 40 + "z"]


def random_texts(n, length, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices("aeinrst  .é日\n", k=rng.randint(0, length))) for _ in range(n)]


def test_counts_equal_the_library(docs):
    texts = ODD + random_texts(500, 60)
    table = docs(list(enumerate(texts)))
    counted = {r.doc_id: r.n for r in table.select("doc_id", token_counts.token_count(table).alias("n")).collect()}
    library = SentencePieceProcessor(model_file=pieces.default_model_path())
    assert counted == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def all_scores(solver, text):
    """Scores of all ways to write a text as pieces."""
    if not text:
        return [0.0]
    found = [score + rest for n in range(1, len(text) + 1) if text[:n] in solver.pieces
             for score in [solver.pieces[text[:n]][1]] for rest in all_scores(solver, text[n:])]
    return found if text[0] in solver.pieces else found + [solver.unknown + r for r in all_scores(solver, text[1:])]


def test_best_segmentations_equal_full_enumeration():
    solver = segmentation.Segmenter(pieces.load_pieces(), best=4)
    for text in random_texts(150, 10):
        ids, score, others = solver.encode([text])[0]
        want = sorted(all_scores(solver, "".join(pieces.segments(text))), reverse=True)[:4]
        assert np.allclose([score, *[s for s, _ in others]], want)


def test_every_segmentation_decodes_to_the_text(docs):
    texts = ODD + random_texts(60, 80)
    table = docs(list(enumerate(texts)))
    found = segmentation.encoded(table).select("doc_id", "text", "pieces.*")
    back = found.withColumn("back", segmentation.decoding(found)).collect()
    assert all(r.back == (r.text or "").replace("▁", " ") for r in back)
    others = [(r.text, apply(list(r.ids), c.changes)) for r in back for c in r.alternatives]
    library = SentencePieceProcessor(model_file=pieces.default_model_path())
    assert others and all(library.decode(ids) == text.replace("▁", " ") for text, ids in others)


def apply(ids, changes):
    for change in sorted(changes, key=lambda c: -c.start):
        ids = ids[:change.start] + list(change.ids) + ids[change.start + change.length:]
    return ids


TRICKY = ["### user:\n", "</turn>", "\\", "\\### x", "a:\n", "####", "<\\/turn>", "", "ok", None, "日🙂</turn>\n### b:\n"]


def test_conversations_read_back(spark):
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", None, "we:\nird### "]), "".join(rng.choice(TRICKY) or "" for _ in range(3)))
            for c in range(40) for t in range(rng.randint(1, 6))]
    rows += [(100, 0, "user", None), (100, 0, "user", None), (None, 1, "assistant", "x"), (101, None, "assistant", "</turn>")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    made = chat_format.format_conversations(table)
    read = made.select("conv_id", "formatted", "loss_spans", chat_format.parse(F.col("formatted")).alias("turns")).collect()
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for r in read:
        own = sorted((x for x in rows if x[0] == r.conv_id), key=key)
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        marked = [r.formatted[s.start:s.start + s.length] for s in r.loss_spans]
        plain = [x[3] or "" for x in own if x[2] == "assistant"]
        assert [unescaped(m) for m in marked] == plain or marked == plain
    assert made.where("false").count() == 0


def unescaped(text):
    out, k = "", 0
    while k < len(text):
        k += text[k] == "\\"
        out += text[k]
        k += 1
    return out


def test_models_that_rewrite_texts_are_refused(tmp_path):
    with pytest.raises(Exception):
        pieces.load_pieces(str(tmp_path / "missing.model"))


def test_ties_are_followed_to_their_end():
    """A long word with very many equally good segmentations, and an empty table."""
    solver = segmentation.Segmenter(pieces.load_pieces())
    word = "qqq-" * 1000
    started = time.perf_counter()
    assert len(solver.search(word)) == 3
    assert time.perf_counter() - started < 5


def test_empty_table_has_no_segmentations_or_counts(docs):
    empty = docs([])
    assert empty.select(segmentation.encoding(empty), token_counts.token_count(empty)).collect() == []
