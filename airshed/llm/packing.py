"""Packing of token sequences into training windows with the sum-of-squares rule.

Every document is encoded and closed with an end token.  Whole windows are cut
from its front; the rest goes, as it arrives, to the fill level where it keeps
the sum of squared counts of partly filled windows smallest.  An array holds
the count of open windows at each level, so a choice costs one pass over the
levels.

Each partition packs its own documents.  When its input ends, the fullest of the
windows that are still open are filled with pieces cut from the emptiest; the
last tokens, fewer than a window, are cut into windows of power-of-two lengths, which need no
padding.  So no task waits for another, memory holds open windows only, and no
sequence is padded whatever the number of partitions.

A null or empty text gives the end token alone.  Repeated rows are packed as
often as they come.  An empty table gives no rows.  Columns other than the id
and the text are not passed on.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import text_chunks
from airshed.llm.bpe import BytePairs, vocabulary_path
from airshed.sources.tables import read_table

# A piece of a document: row id, first token, ids, tokens of the whole document.
Piece = tuple[object, int, np.ndarray, int]
ROWS_PER_BATCH = 2_000


class WindowPacker:
    """Places pieces shorter than a window online; yields windows as they fill."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def level_for(self, size: int) -> int:
        """The fill level (0: a new window) whose choice adds least to the sum of squares."""
        last = self.window - size
        gain = 2 * self.counts[size:self.window + 1] + 1
        gain[last] = 0  # a full window is no longer counted
        gain[1:] -= 2 * self.counts[1:last + 1] - 1
        usable = self.counts[:last + 1] > 0
        usable[0] = True
        # Of equal choices the fullest window, which leaves the smaller gap.
        best = np.flatnonzero(usable & (gain == gain[usable].min()))
        return int(best[-1])

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into a window; the window's pieces if that filled it."""
        size = len(piece[2])
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        if level:
            self.counts[level] -= 1
        if level + size == self.window:
            return pieces
        self.counts[level + size] += 1
        self.open[level + size].append(pieces)
        return None

    def rest(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows from the emptiest; what is left gets power-of-two lengths."""
        windows = deque(w for level in self.open for w in level)
        left = sum(len(p[2]) for w in windows for p in w)
        self.__init__(self.window)
        spare: list[Piece] = []
        while left:
            filled = windows.pop() if left >= self.window else []
            size = self.window if filled else 1 << (left.bit_length() - 1)
            room = size - sum(len(p[2]) for p in filled)
            while room:
                if not spare:
                    spare = windows.popleft()[::-1]
                row, start, ids, total = spare.pop()
                if len(ids) > room:
                    spare.append((row, start + room, ids[room:], total))
                    ids = ids[:room]
                filled.append((row, start, ids, total))
                room -= len(ids)
            left -= size
            yield filled


def packed_windows(documents: Iterator[tuple[object, np.ndarray]],
                   window: int) -> Iterator[list[Piece]]:
    """Every window of a stream of (row id, ids), as its pieces in order."""
    packer = WindowPacker(window)
    for row, ids in documents:
        whole = len(ids) - len(ids) % window
        for start in range(0, whole, window):
            yield [(row, start, ids[start:start + window], len(ids))]
        if whole < len(ids):
            # A copy, so that an open window does not keep a chunk of other texts.
            filled = packer.place((row, whole, ids[whole:].copy(), len(ids)))
            if filled:
                yield filled
    yield from packer.rest()


def pack_batches(batches: Iterator[pa.RecordBatch], pairs: BytePairs, window: int, end_id: int,
                 id_col: str, text_col: str, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    codec = pairs.codec()

    def documents():
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for first, texts in text_chunks(batch, text_col):
                ids, bounds = codec.encode(texts)
                ids = ids.astype("<u4")
                rows = batch.column(id_col).slice(first, len(texts)).to_pylist()
                for row, a, b in zip(rows, bounds[:-1], bounds[1:]):
                    yield row, np.concatenate([ids[a:b], end])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [id_col, "start", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # The partition's number in the high bits makes sequence numbers unique.
    sequence = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []
    for pieces in packed_windows(documents(), window):
        offset = 0
        for row, start, ids, total in pieces:
            rows.append((row, start, ids.tobytes(), total, sequence, offset))
            offset += len(ids)
        sequence += 1
        if len(rows) >= ROWS_PER_BATCH:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def pack_documents(df: DataFrame, pairs: BytePairs, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a window.

    Columns: the document's id, ``start`` (its tokens before the piece), ``ids``
    (little-endian unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id``
    (the window) and ``offset`` (the piece's place in it).
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = df.schema[id_col].dataType
    id_type = to_arrow_type(kind)
    schema = (f"`{id_col}` {kind.simpleString()}, start long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return df.select(id_col, text_col).mapInArrow(
        lambda b: pack_batches(b, pairs, window, end_id, id_col, text_col, id_type), schema)


def sequence_layout(df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies among the training windows, with a checksum."""
    pairs = BytePairs.from_tokenizer(vocabulary_path("byte_bpe_50k.json", tokenizer_dir))
    return pack_documents(df, pairs).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training windows of at most 2048 tokens."""
    return sequence_layout(read_table(spark, tables_dir, "documents"))
