"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text), with columns whose names operators use for their results."""

    def make(rows):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        return table.selectExpr("doc_id", "text", "'x' AS score", "'x' AS row", "'x' AS lang", "'x' AS fingerprint", "'x' AS id").repartition(3)

    return make


#: Odd rows that every operator must take: null and empty text, no words, no id, a repeated row, a long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "no id here"), (4, "again and again"), (4, "again and again"), (5, "é ß 漢字 🙂"), (6, "long text " * 60_000)]
