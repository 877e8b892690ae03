"""Builders for small corpora; all texts in these tests are made up for the test."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A function that turns (doc_id, text) pairs into a documents table."""

    def build(rows):
        full = [(i, text, "en", "made-up", len(text or "")) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
