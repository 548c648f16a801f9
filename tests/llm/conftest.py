"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs; text columns that clash by name come along."""

    def build(rows):
        full = [(i, t, "en", f"src{(i or 0) % 3}", len(t) if t is not None else None, 1, "x") for i, t in rows]
        kind = "doc_id long, text string, lang string, source string, n_chars long, component_id int, part string"
        return spark.createDataFrame(full, kind)

    return build
