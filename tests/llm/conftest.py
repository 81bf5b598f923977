"""Small tables with odd rows for the corpus operators."""

from __future__ import annotations

import pytest

# Texts made up for the tests: null, empty, blank, repeated, non-ASCII and long ones.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Same text here", "Same  text\nhere ", "Same text here",
    "don't we'll  stop\u00a0now's ½²3 \r\n\n end  ", "漢字 🎉 e\u0301\u2003x 'tis ''s '",
    "a b c d e " * 40, "line one\nline one\nline two\nline one\n\n\n", "x" * 5000,
    "word " * 3000 + "tail", "the quick brown fox jumps over the lazy dog " * 2,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts under ids 0 to n-1, a repeated row, and columns with clashing names."""
    rows = [(i, t, "id", 1, 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + [rows[4]],
                                 "doc_id long, text string, run string, size int, digest int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
