"""Tables that the corpus tests build from rows of their own."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """``documents(rows)``: a documents table from ``(doc_id, text)`` or ``(doc_id, text, lang)``."""
    def build(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "made up", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build
