from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, row_key string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table, with extra columns whose names the operators use inside."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x", None) for i, t in rows], DOCUMENTS)

    return build
