"""Rows that the tests of text preparation share. All texts in these tests are made up."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows, partitions=3):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a.example", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, COLUMNS).repartition(partitions)

    return make
