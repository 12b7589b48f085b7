"""Small tables with the rows that real corpora surprise with."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, `rank` string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and long texts, repeated rows, and a clashing column name."""
    rows = [
        (1, None, None, None, None, None),
        (2, "", "en", "a", 0, "x"),
        (3, " \n\t ", "en", "a", 4, "x"),
        (None, "a text without a number", "en", None, 23, None),
        (4, "the same words stand here twice in the table", "en", "a", 44, "x"),
        (4, "the same words stand here twice in the table", "en", "a", 44, "x"),
        (5, "word " * 30_000, "en", "b", 150_000, "y"),
        (6, "9" * 5_000 + "İ.   \U0001f600 \x00 日本", "de", "b", 5_000, "y"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
