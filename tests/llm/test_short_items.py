"""Benchmark items that are short or written without blanks, odd pipeline inputs. All texts are made up for the tests."""

import pytest

import corpus_pipeline
from logwarden.llm import decontamination, near_dedup, toxicity


def leaks(spark, docs, texts, items):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs(list(enumerate(texts))), benchmark).collect())


def test_short_and_unspaced_items(spark, docs):
    texts = ["so The answer, is 42! now", "the answer was 42", "他说北京是中国的首都城市吗", "北京很大", "", None, "the answer"]
    assert leaks(spark, docs, texts, ["answer is 42", "北京是中国的首都", "...", None]) == [(0, 0), (2, 1)]


def test_very_long_text(spark, docs):
    assert leaks(spark, docs, ["word " * 300_000 + "one two three four five six"], ["one two three four five six"]) == [(0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "x " * 200_000), (3, "x " * 200_000), (None, "a")]])
def test_stages_take_odd_tables(spark, docs, tmp_path, rows):
    table = docs(rows)
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    for kept in (toxicity.without_toxic(table, labels), near_dedup.without_near_duplicates(table)):
        assert kept.columns == table.columns
        assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows}


def test_whole_pipeline(spark, docs, tmp_path):
    clean = " ".join(f"word{i}" for i in range(60))
    leaked = "what is the name of the tallest made up mountain"
    rows = [(1, clean), (2, clean), (3, clean + " more"), (4, f"so {leaked} then"), (5, None), (6, "其他 text")]
    docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r.pieces for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [1, 5, 6] and found[1].ids and not found[5].ids
