"""Small tables and the vocabulary folder for the tests of the corpus operators."""

from __future__ import annotations

import pytest

from aquifer.llm.tables import prepare

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) or whole rows."""
    prepare(spark)

    def build(rows, extra=""):
        full = [r if len(r) > 2 else (r[0], r[1], "en", "made up", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS + extra)

    return build
