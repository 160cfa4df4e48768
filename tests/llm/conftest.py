"""Helpers for tests on small rows that the tests build; all their texts are made up."""

from __future__ import annotations

import pytest


@pytest.fixture
def rows(spark):
    """Build a DataFrame from a list of tuples and a schema."""
    return lambda data, schema: spark.createDataFrame(data, schema)


DOCUMENT = "doc_id long, text string, lang string, source string, fp string, size long, node long"


@pytest.fixture
def odd_documents(rows):
    """Documents with nulls, empty and long texts, repeats, and columns that operators use inside."""
    long = " ".join(f"w{i}" for i in range(30_000))
    texts = [None, "", " \t\n", "one", "One", long, long, "the end of the line is near", "12 34", "é ß ñ"]
    data = [(i, t, None, "a" if i % 3 else None, "x", 7, None) for i, t in enumerate(texts)]
    return rows(data + data[3:5] + [(None, "no id", "en", "b", None, None, None)], DOCUMENT)
