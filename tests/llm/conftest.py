"""Small tables for the corpus operations, with odd rows. All texts are made up for the tests."""

import pytest

ODD = "doc_id bigint, text string, lang string, source string, n_chars int, _score string"


@pytest.fixture
def docs(spark):
    """Builds a documents table from ``(doc_id, text)`` pairs, with an extra column of a clashing name."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in rows], ODD)
    return build
