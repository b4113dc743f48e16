"""The segmentation query decodes what it encoded. All texts are made up for the test."""

from logwarden.llm import queries


def test_every_document_reads_back(spark, docs, tmp_path):
    texts = [None, "", " ", "a  b", "x\n\ty ", "▁ 日本 🙂", "plain words"]
    docs(list(enumerate(texts))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.best_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.round_trip for r in rows} == dict.fromkeys(range(len(texts)), True)
