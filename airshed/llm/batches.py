"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

CHUNK_CHARS = 1_000_000


def text_chunks(batch: pa.RecordBatch, column: str,
                chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Slices of a batch as (first row, texts), each of about ``chars`` characters.

    A slice holds at least one row, so memory follows the longest text and not
    the number of rows Spark puts into a batch.  A null text becomes "".
    """
    first, texts, size = 0, [], 0
    for value in batch.column(column):
        text = value.as_py() or ""
        if texts and size + len(text) > chars:
            yield first, texts
            first, texts, size = first + len(texts), [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield first, texts
