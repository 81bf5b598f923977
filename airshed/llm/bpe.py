"""Byte-level BPE encoding and decoding of whole documents.

A text is split into pieces by the usual byte-level pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and every piece is encoded by the BPE model of the ``tokenizers`` library over
the byte-to-character alphabet.  Natural text repeats its pieces, so the split
runs as array operations over a chunk of texts, and only pieces that are not in
a bounded cache reach the model.

Null and empty texts have no ids.  Rows keep their order; repeated rows and
repeated ids are encoded as they come.  Columns other than the id and the text
are not passed on, so clashing names cannot occur.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import text_chunks
from airshed.sources.tables import read_table

SPACE, LETTER, NUMBER, OTHER, EDGE = range(5)
# Stands between two texts; not a character, so no text holds it.
EDGE_POINT = 0x110000
# The characters that \s matches (Unicode property White_Space).
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
MULTIPLIER = 0x9E3779B97F4A7C15
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 22
# Powers of a multiplier that are kept; larger ones are products of two.
POWERS = 1 << 14


@functools.cache
def byte_alphabet() -> list[str]:
    """The printable character that stands for each of the 256 bytes.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@functools.cache
def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(EDGE_POINT)), np.uint8, EDGE_POINT)
    table = np.append(table, np.uint8(EDGE))
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where the pieces of the split pattern begin, for texts joined by EDGE_POINT."""
    kind = _character_classes()[points]
    start = np.empty(len(points), bool)
    start[0] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start |= kind == EDGE
    # White space before other text: the run gives up its last character, which
    # joins the next piece if it is a plain space.
    after = np.flatnonzero(start[1:] & (kind[:-1] == SPACE) & (kind[1:] != EDGE)) + 1
    start[after - 1] = True
    start[after[points[after - 1] == 0x20]] = False
    # English contractions: an apostrophe that begins a piece, then s, t, m, d, re, ve or ll.
    quote = np.flatnonzero((points[:-1] == 0x27) & start[:-1] & (kind[1:] == LETTER))
    if len(quote):
        one = points[quote + 1]
        two = points[np.minimum(quote + 2, len(points) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))
                | (two == ord("l")) & (one == ord("l")))
        start[quote[short | long] + 1] = False
        end = np.concatenate([quote[short] + 2, quote[long & ~short] + 3])
        end = end[end < len(points)]
        start[end[kind[end] == LETTER]] = True
    return start


@functools.cache
def _powers(base: int) -> np.ndarray:
    """The first POWERS powers of ``base`` modulo 2**64."""
    return np.multiply.accumulate(np.array([1] + [base] * (POWERS - 1), np.uint64))


def _power_steps(base: int, count: int) -> np.ndarray:
    """Every POWERS-th power of ``base``, up to at least the ``count``-th power."""
    step = pow(base, POWERS, 1 << 64)
    return np.multiply.accumulate(np.array([1] + [step] * (count // POWERS), np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``points``, equal for equal contents."""
    value = mix(points.astype(np.uint64) + np.uint64(MULTIPLIER))
    for i, step in enumerate(_power_steps(MULTIPLIER, len(points))):
        part = value[i * POWERS:(i + 1) * POWERS]
        part *= _powers(MULTIPLIER)[:len(part)] * step
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    down = _powers(inverse)[start % POWERS] * _power_steps(inverse, len(points))[start // POWERS]
    return mix((total[end] - total[start]) * down + (end - start).astype(np.uint64))


class BytePairs:
    """A byte-level BPE vocabulary: merges for encoding and bytes for decoding."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab, self.merges = vocab, merges
        self.key = hashlib.sha1(repr((len(vocab), merges)).encode()).hexdigest()

    @classmethod
    def from_ranks(cls, path: str) -> BytePairs:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        alphabet = byte_alphabet()
        written = {t: "".join(alphabet[b] for b in t) for t in ranks}
        merges = []
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                left, right = _halves(token, rank, ranks)
                merges.append((written[left], written[right]))
        return cls({written[t]: r for t, r in ranks.items()}, merges)

    @classmethod
    def from_tokenizer(cls, path: str) -> BytePairs:
        """Read the BPE model of a ``tokenizers`` JSON file."""
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        return cls(model["vocab"], merges)

    def codec(self) -> Codec:
        """The codec of this vocabulary, made once in each Python process."""
        if self.key not in _CODECS:
            _CODECS[self.key] = Codec(self)
        return _CODECS[self.key]


_CODECS: dict[str, Codec] = {}


def _halves(token: bytes, rank: int, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The last two parts that merging by all lower ranks leaves of a token."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        options = [(r, i) for i in range(len(parts) - 1)
                   if (r := ranks.get(parts[i] + parts[i + 1], rank)) < rank]
        i = min(options)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


class Codec:
    """Encodes and decodes with one vocabulary; keeps a bounded cache of pieces."""

    def __init__(self, pairs: BytePairs):
        from tokenizers import Tokenizer, models, pre_tokenizers

        self.model = Tokenizer(models.BPE(vocab=pairs.vocab, merges=pairs.merges))
        self.model.pre_tokenizer = pre_tokenizers.Split("\n", "removed")
        # Byte 0xFF is in no UTF-8 text, so it can part the pieces; the alphabet has no "\n".
        self.to_alphabet = dict(enumerate(byte_alphabet())) | {0xFF: "\n"}
        back = {c: b for b, c in enumerate(byte_alphabet())}
        self.token_bytes = [b""] * (max(pairs.vocab.values()) + 1)
        for token, i in pairs.vocab.items():
            if all(c in back for c in token):
                self.token_bytes[i] = bytes(back[c] for c in token)
        self.byte_lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        self._clear()

    def _clear(self) -> None:
        self.slot_hash = np.zeros(CACHE_SLOTS, np.uint64)
        self.slot_first = np.zeros(CACHE_SLOTS, np.int32)
        self.slot_count = np.zeros(CACHE_SLOTS, np.int32)
        self.ids, self.used = np.zeros(CACHE_IDS, np.int32), 0

    def _model_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and how many each piece has."""
        joined = b"\xff".join(p.encode("utf-8") for p in pieces)
        mapped = joined.decode("latin-1").translate(self.to_alphabet)
        coded = self.model.encode(mapped, add_special_tokens=False)
        return np.array(coded.ids, np.int32), np.bincount(coded.word_ids, minlength=len(pieces))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids begin and end."""
        edge = np.array([EDGE_POINT], np.uint32)
        points = np.concatenate([x for t in texts for x in
                                 (np.frombuffer(t.encode("utf-32-le"), np.uint32), edge)])
        first = np.flatnonzero(piece_starts(points))
        end = np.append(first[1:], len(points))
        edges = points[first] == EDGE_POINT
        hashes = span_hashes(points, first, end)
        slot = (hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        at, count = self.slot_first[slot].astype(np.int64), self.slot_count[slot].astype(np.int64)
        count[edges] = 0
        missing = np.flatnonzero((self.slot_hash[slot] != hashes) & ~edges)
        if len(missing):
            _, example, inverse = np.unique(hashes[missing], return_index=True,
                                            return_inverse=True)
            new, sizes = self._model_ids([points[first[i]:end[i]].tobytes().decode("utf-32-le")
                                          for i in missing[example]])
            if self.used + len(new) > len(self.ids):
                # Start the cache again; ids that this call found in it stay valid.
                kept = self._gather(at, count, missing)
                self._clear()
                if len(new) + len(kept[0]) > CACHE_IDS:
                    self.ids = np.zeros(len(new) + len(kept[0]), np.int32)
                self.ids[:len(kept[0])], self.used, at = kept[0], len(kept[0]), kept[1]
            begins = self.used + np.cumsum(sizes) - sizes
            self.ids[self.used:self.used + len(new)] = new
            self.used += len(new)
            at[missing], count[missing] = begins[inverse], sizes[inverse]
            where = slot[missing[example]]
            self.slot_hash[where] = hashes[missing[example]]
            self.slot_first[where], self.slot_count[where] = begins, sizes
            # Two new pieces may share a slot, whose three fields all hold the last one's.
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(at - total[:-1], count) + np.arange(total[-1])]
        return ids, np.concatenate([[0], total[np.flatnonzero(edges)]])

    def _gather(self, at: np.ndarray, count: np.ndarray,
                skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = count.copy()
        count[skip] = 0
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(at - total[:-1], count) + np.arange(total[-1])]
        return ids, total[:-1].copy()

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The bytes behind the ids, whole even where a character is split between ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text behind the ids; parts of a character without the rest become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", errors="replace")

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each id; ids that share a character both cover it."""
        raw = np.frombuffer(text.encode("utf-8"), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        end = np.cumsum(self.byte_lengths[ids])
        return character[end - self.byte_lengths[ids]], character[end - 1] + 1


def encode_batches(batches: Iterator[pa.RecordBatch], pairs: BytePairs, id_col: str,
                   text_col: str, offsets: bool = False) -> Iterator[pa.RecordBatch]:
    """Batches of (id, ids), with the ids' character spans if ``offsets`` is set."""
    codec = pairs.codec()
    for batch in batches:
        for first, texts in text_chunks(batch, text_col):
            ids, bounds = codec.encode(texts)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            columns = {id_col: batch.column(id_col).slice(first, len(texts)), "ids": lists}
            if offsets:
                spans = [codec.offsets(t, ids[a:b]) for t, a, b in
                         zip(texts, bounds[:-1], bounds[1:])]
                for k, name in enumerate(("starts", "ends")):
                    flat = np.concatenate([s[k] for s in spans]).astype(np.int32)
                    columns[name] = pa.ListArray.from_arrays(lists.offsets, pa.array(flat))
            yield pa.RecordBatch.from_pydict(columns)


def decode_batches(batches: Iterator[pa.RecordBatch], pairs: BytePairs) -> Iterator[pa.RecordBatch]:
    """The same batches with a column ``decoded``: the bytes behind the column ``ids``."""
    codec = pairs.codec()
    for batch in batches:
        decoded = [codec.decode_bytes(x.values.to_numpy().tolist() if x.is_valid else [])
                   for x in batch.column("ids")]
        yield batch.append_column("decoded", pa.array(decoded, pa.binary()))


def encode_documents(df: DataFrame, pairs: BytePairs, id_col: str = "doc_id",
                     text_col: str = "text", offsets: bool = False) -> DataFrame:
    """One row per document: its id and ``ids``, with ``starts`` and ``ends`` on request."""
    kind = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return df.select(id_col, text_col).mapInArrow(
        lambda batches: encode_batches(batches, pairs, id_col, text_col, offsets), schema)


def decode_documents(df: DataFrame, pairs: BytePairs, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``df`` (an id and ``ids``), with the column ``decoded`` (binary)."""
    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, "ids").mapInArrow(
        lambda batches: decode_batches(batches, pairs),
        f"`{id_col}` {kind}, ids array<int>, decoded binary")


def round_trip(df: DataFrame, pairs: BytePairs, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode and decode each document in one pass: its id, ``ids`` and ``decoded``."""
    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches, pairs, id_col, text_col), pairs),
        f"`{id_col}` {kind}, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    pairs = BytePairs.from_ranks(vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    coded = round_trip(read_table(spark, tables_dir, "documents"), pairs)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """A vocabulary file in ``tokenizer_dir``, or in the folder TOKENIZER_DIR names."""
    import os

    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
