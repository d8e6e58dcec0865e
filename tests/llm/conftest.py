"""Helpers of the tests on text and vectors."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) rows, dealt over three partitions."""
    def build(rows):
        return spark.createDataFrame([(i, t, "xx") for i, t in rows],
                                     "doc_id long, text string, lang string").repartition(3)
    return build
