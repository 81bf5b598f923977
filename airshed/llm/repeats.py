"""Removal of long strings that repeat anywhere in a corpus, with suffix arrays.

A byte goes when a string of ``length`` bytes that covers it also starts at
another place, in the same or another document.

Which places have to be compared is settled first.  Every string of that length
contains one anchor: its short substring with the smallest hash.  Equal strings
have equal anchors, so only strings around an anchor that occurs twice can
repeat.  Each text falls into segments, one per anchor, that together hold every
string once.  Segments with the same anchor meet in one shard, whose suffix array
(built by induced sorting) puts equal strings side by side; the common prefix of
neighbours, kept by text position, tells which strings repeat.

Equal texts are compared once: a text that occurs twice repeats as a whole.
Equal segments in a shard are stored once with a mark that they repeat.  An
anchor with very many segments is met in pairs of blocks, so that a shard's size
is bounded.

Null and empty texts have nothing to remove, and neither have texts shorter than
``length``.  Repeated rows are equal texts, so all their bytes go.  An empty table
gives no rows.  Other columns are ignored.  Removal may split a character; the
remaining bytes are returned as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.batches import text_chunks
from airshed.llm.bpe import mix, span_hashes
from airshed.llm.suffix_arrays import common_prefixes, suffix_array
from airshed.sources.tables import read_table
from airshed.workspace import materialize

LENGTH = 200
ANCHOR = 40
# Bits that hold a position next to a hash; longer texts are read in overlapping parts.
POSITION_BITS = 26
PART = (1 << POSITION_BITS) - LENGTH
CHUNK_CHARS = 2_000_000
SHARD_BYTES = 2_000_000
# Segments around one anchor that meet at once.
BLOCK_SEGMENTS = 50_000
# Strings that a segment holds at most; padding falls into many equal segments of this size.
SEGMENT_STRINGS = 20_000


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    rows = -(-len(values) // width)
    grid = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    grid[:len(values)] = values
    grid = grid.reshape(rows, width)
    to_end = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(grid, 1).ravel()
    return np.minimum(to_end[:count], from_start[width - 1:width - 1 + count])


def segments(raw: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """The anchors' hashes, the first and end start position of the strings around each, and its occurrences.

    Neighbouring strings whose anchors are equal share a segment, also where the anchor
    occurs again and again, as in padding.
    """
    keys, begins, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    times = [np.zeros(0, np.int64)]
    for base in range(0, len(raw) - length + 1, PART):
        part = raw[base:base + PART + length - 1]
        at = np.arange(len(part) - anchor + 1)
        hashes = span_hashes(part, at, at + anchor)
        low = np.uint64((1 << POSITION_BITS) - 1)
        chosen = _window_minimum((hashes & ~low) | at.astype(np.uint64), length - anchor + 1) & low
        moved = np.concatenate([[True], chosen[1:] != chosen[:-1]])
        found = hashes[chosen.astype(np.int64)]
        other = np.concatenate([[True], found[1:] != found[:-1]])
        run = np.maximum.accumulate(np.where(other, np.arange(len(found)), 0))
        begin = np.flatnonzero((np.arange(len(found)) - run) % SEGMENT_STRINGS == 0)
        keys.append(found[begin])
        begins.append(begin + base)
        ends.append(np.append(begin[1:], len(found)) + base)
        # A segment that goes on with the last one's anchor holds it too.
        times.append(np.maximum(np.add.reduceat(moved.astype(np.int64), begin), 1))
    return np.concatenate(keys), np.concatenate(begins), np.concatenate(ends), np.concatenate(times)


def _texts_once(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Chunks of (columns, texts as bytes); equal texts of a chunk appear once."""
    for batch in batches:
        for first, texts in text_chunks(batch, "text", CHUNK_CHARS):
            rows = batch.slice(first, len(texts)).select(columns).to_pylist()
            once = {r[columns[0]]: (r, t) for r, t in zip(rows, texts)}
            yield [r for r, _ in once.values()], [np.frombuffer(t.encode("utf-8"), np.uint8)
                                                  for _, t in once.values()]


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (key, anchor, text_key, times) to count anchors by key.

    An anchor that a chunk holds several times is counted there: one row takes the
    count into the shuffle, the others travel under keys of their own.
    """
    for rows, texts in _texts_once(batches, ["text_key"]):
        cut = [segments(t, length) for t in texts]
        found = [c[0] for c in cut]
        anchors = np.concatenate(found)
        owner = np.repeat(np.array([r["text_key"] for r in rows], np.int64), [len(f) for f in found])
        _, first, inverse = np.unique(anchors, return_index=True, return_inverse=True)
        times = np.bincount(inverse, np.concatenate([c[3] for c in cut])).astype(np.int64)[inverse]
        key = anchors.copy()
        others = np.ones(len(anchors), bool)
        others[first] = False
        key[others] = mix(anchors[others] ^ mix(owner[others].view(np.uint64)))
        yield pa.RecordBatch.from_pydict({"key": key.view(np.int64), "anchor": anchors.view(np.int64),
                                          "text_key": owner, "times": times})


SEGMENT_FIELDS = pa.schema([("unit", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()),
                            ("segment", pa.binary())])


def _segment_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The segments around anchors that occur elsewhere too, under the unit where they meet."""
    for rows, texts in _texts_once(batches, ["text_key", "anchors"]):
        units, keys, starts, found = [], [], [], []
        for r, raw in zip(rows, texts):
            blocks = {a["anchor"]: a["blocks"] for a in r["anchors"]}
            anchors, begin, end, _ = segments(raw, length)
            data = raw.tobytes()
            for a, i, j in zip(anchors.view(np.int64).tolist(), begin.tolist(), end.tolist()):
                count = blocks.get(a, 0)
                own = (r["text_key"] + i) % count if count else 0
                for other in range(count):
                    units.append(a if count == 1 else hash((a, min(own, other), max(own, other))))
                    keys.append(r["text_key"])
                    starts.append(i)
                    found.append(data[i:j + length - 1])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
            (units, keys, starts, found), SEGMENT_FIELDS)], schema=SEGMENT_FIELDS)


def repeated_starts(found: list[bytes], length: int) -> list[np.ndarray]:
    """For each of several different texts, where strings begin that occur twice among them."""
    sizes = np.array([len(f) + 1 for f in found])
    text = np.frombuffer(b"\xff".join(found) + b"\xff", np.uint8)  # no UTF-8 text holds 0xFF
    order = suffix_array(text.astype(np.uint16))
    shared = common_prefixes(text, order, length)
    repeats = shared >= length
    following = np.flatnonzero(repeats[order])
    repeats[order[following - 1]] = True
    first = np.cumsum(sizes) - sizes
    return [np.flatnonzero(repeats[a:a + n - length]) for a, n in zip(first, sizes)]


def _repeat_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Rows (text_key, start, end): bytes to remove, from segments that come ordered by unit."""
    places: dict[bytes, list[tuple[int, int]]] = {}
    held, last = 0, None

    def spans() -> pa.RecordBatch:
        out = []
        for (segment, where), starts in zip(places.items(), repeated_starts(list(places), length)):
            if len(set(where)) > 1:
                runs = [(0, len(segment))]
            else:
                cut = np.flatnonzero(np.diff(starts) > length)
                runs = list(zip(starts[np.append(0, cut + 1)].tolist(),
                                (starts[np.append(cut, -1)] + length).tolist())) if len(starts) else []
            out += [(key, at + a, at + b) for key, at in set(where) for a, b in runs]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(3)],
                                          ["text_key", "start", "end"])

    for batch in batches:
        for unit, key, start, segment in zip(*(c.to_pylist() for c in batch.columns)):
            if unit != last and held > SHARD_BYTES:
                yield spans()
                places, held = {}, 0
            last = unit
            if segment not in places:
                places[segment] = []
                held += len(segment)
            places[segment].append((key, start))
    if places:
        yield spans()


def _remaining_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that remain of each text, and how many were removed in how many runs."""
    for batch in batches:
        out = []
        for key, text, spans in zip(*(batch.column(c) for c in ("text_key", "text", "spans"))):
            raw, kept, at, removed, runs = text.as_py().encode("utf-8"), [], 0, 0, 0
            last = -1
            for span in sorted((s["start"], s["end"]) for s in spans.as_py()):
                start, end = span
                runs += start > last
                kept.append(raw[at:max(at, start)])
                removed += max(0, end - max(at, start))
                at = last = max(at, end)
            out.append((key.as_py(), b"".join(kept) + raw[at:], removed, runs))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.int64(), pa.int64()))]
            if out else [pa.array([], t) for t in (pa.int64(), pa.binary(), pa.int64(), pa.int64())],
            ["text_key", "remaining", "n_removed", "n_spans"])


def remove_repeats(df: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The documents, and what remains of the texts that have repeats.

    The first table has one row per input row: ``id``, ``text_key`` (equal for equal
    texts), ``n_bytes``, ``text_sha256`` and ``copies`` (rows with this text).  The
    second has ``text_key``, ``remaining`` (binary), ``n_removed`` and ``n_spans`` for
    texts that occur once and share strings with others or with themselves.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = df.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    rows = materialize(texts.select("id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"),
                                    F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")))
    copies = rows.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    documents = rows.join(copies.drop("first"), "text_key")

    anchors = (texts.filter(F.octet_length("text") >= length).select("text_key", "text")
               .mapInArrow(lambda b: _anchor_rows(b, length), "key long, anchor long, text_key long, times long"))
    # Copies of a text bring the same rows from several chunks, which is not a repeat within texts.
    counted = anchors.selectExpr("anchor", "text_key", "times",
                                 "min(text_key) OVER (PARTITION BY key) AS low",
                                 "max(text_key) OVER (PARTITION BY key) AS high")
    shared = materialize(counted.filter("low <> high OR times > 1").select("anchor", "text_key"))
    crowded = (shared.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK_SEGMENTS).cast("int").alias("blocks"))
               .filter("blocks > 1"))
    shared = (shared.join(crowded, "anchor", "left").groupBy("text_key")
              .agg(F.collect_set(F.struct("anchor", F.coalesce("blocks", F.lit(1)).alias("blocks"))).alias("anchors")))
    first = copies.select("text_key", "first")
    wanted = shared.join(first, "text_key")
    met = materialize(texts.join(wanted, (texts["text_key"] == wanted["text_key"])
                                 & texts["id"].eqNullSafe(wanted["first"]))
                      .select(texts["text_key"], "text", "anchors"))
    spans = (met.mapInArrow(lambda b: _segment_rows(b, length),
                            "unit long, text_key long, start long, segment binary")
             .repartition("unit").sortWithinPartitions("unit")
             .mapInArrow(lambda b: _repeat_rows(b, length), "text_key long, start long, end long"))
    listed = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    once = copies.filter("copies = 1").select("text_key")
    remaining = (met.select("text_key", "text").join(listed, "text_key").join(once, "text_key", "left_semi")
                 .select("text_key", "text", "spans")
                 .mapInArrow(_remaining_rows, "text_key long, remaining binary, n_removed long, n_spans long"))
    return documents, remaining


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, what removing repeated 200-byte strings takes away and leaves."""
    documents, remaining = remove_repeats(read_table(spark, tables_dir, "documents"))
    left = remaining.select("text_key", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)

    def one_of(gone, part, none):
        return F.when(whole, gone).otherwise(F.coalesce(part, none))

    zero = F.lit(0).cast("long")
    return documents.join(left, "text_key", "left").select(
        F.col("id").alias("doc_id"), "n_bytes",
        one_of(F.col("n_bytes"), F.col("n_removed"), zero).alias("n_removed"),
        one_of(F.lit(1).cast("long"), F.col("n_spans"), zero).alias("n_spans"),
        one_of(F.sha2(F.lit(b""), 256), F.col("kept_sha256"), F.col("text_sha256")).alias("kept_sha256"))
