"""Near duplicates by SimHash fingerprints that differ in few bits.

A text's fingerprint has 64 bits; each is set if it is set in over half of the
hashes of the text's word shingles.  Texts whose fingerprints differ in at most
``radius`` bits are linked, and linked texts form a group.

How the work is split:

1.  Texts with the same fingerprint are one node.
2.  The 64 bits are cut into bands, more than ``radius`` of them, so two linked
    fingerprints agree in some bands entirely.  Fingerprints that agree there are
    dealt into the same unit; the more there are, the more bits must agree, so
    units keep their size.  A crowded unit is dealt into blocks that meet in pairs.
3.  Within a unit all fingerprints are compared in tiles, by exclusive-or and bit
    counts.  They are sorted by their number of set bits, and tiles whose numbers
    differ by more than the radius are skipped.  A unit hands on one link per
    fingerprint at most, which keeps its groups together.

Null, empty and blank texts have the fingerprint zero and are linked like others.
Repeated rows count as often as they come.  A row without an id starts no links
and takes the group of its fingerprint, or null.  Texts may be as long as a task's
memory holds.  An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.components import connected_components
from airshed.operators.dims import broadcast_if_small
from airshed.sources.tables import read_table
from airshed.workspace import materialize

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
# Hashes of a text that are counted at once.
HASHES = 200_000
# Fingerprints that a unit holds on average, those beyond which it is dealt into blocks, and those of a tile.
UNIT = 4_096
CROWDED = 32_768
TILE = 512


def fingerprint(text: bytes, words: int) -> int:
    """The 64 bits of a text, as a signed integer."""
    plain = b" ".join(text.translate(LOWER).split())
    if not plain:
        return 0
    blanks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    begin = np.concatenate([[0], blanks + 1])
    end = np.concatenate([blanks, [len(plain)]])
    count = max(1, len(begin) - words + 1)
    begin, end = begin[:count], end[-count:]
    votes = np.zeros(64, np.int64)
    for i in range(0, count, HASHES):
        spans = zip(begin[i:i + HASHES].tolist(), end[i:i + HASHES].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        bits = pa.array([fingerprint(t.as_py() or b"", words) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("id"), bits], ["id", "bits"])


def agreeing_bits(bands: int, radius: int) -> list[int]:
    """Masks of the bits of every choice of bands in which linked fingerprints may agree."""
    edges = [64 * i // bands for i in range(bands + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, bands - radius)]


def bands_for(fingerprints: int, radius: int) -> int:
    """The fewest bands whose agreeing bits spread that many fingerprints over units."""
    bands = radius + 1
    while fingerprints > UNIT << (64 // bands * (bands - radius)) and bands < 64:
        bands += 1
    return bands


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after joining the groups of a[i] and b[i]; a group is named by its first member."""
    while True:
        of_a, of_b = group[a], group[b]
        apart = of_a != of_b
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        group[np.maximum(of_a, of_b)[apart]] = np.minimum(of_a, of_b)[apart]
        while not np.array_equal(further := group[group], group):
            group = further


def link_unit(unit: pa.Table, radius: int) -> pa.Table:
    """Links (a, b) that join all fingerprints of a unit that are connected within it."""
    bits = unit.column("bits").to_numpy().view(np.uint64)
    ones = np.bitwise_count(bits)
    order = np.argsort(ones, kind="stable")
    bits, ones = bits[order], ones[order].astype(int)
    group = np.arange(len(bits))
    for i in range(0, len(bits), TILE):
        most = ones[i:i + TILE][-1] + radius
        for j in range(i, len(bits), TILE):
            if ones[j] > most:
                break
            near = np.bitwise_count(bits[i:i + TILE, None] ^ bits[None, j:j + TILE]) <= radius
            a, b = np.nonzero(near)
            group = merge_groups(group, a + i, b + j)
    ids = unit.column("id").to_numpy()[order]
    tied = np.flatnonzero(group != np.arange(len(group)))
    return pa.table({"a": ids[tied], "b": ids[group[tied]]})


def near_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` (id, bits) that differ in at most ``radius`` bits."""
    count = nodes.count()
    masks = agreeing_bits(bands_for(count, radius), radius)
    units = max(1, count * len(masks) // UNIT)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    agreed = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m)))
                                 for i, m in enumerate(signed))))
    dealt = nodes.select("id", "bits", agreed.alias("agreed")).select(
        "id", "bits", F.pmod("agreed", F.lit(units)).alias("unit"))
    crowded = materialize(dealt.groupBy("unit").count().filter(F.col("count") > CROWDED).select(
        "unit", F.ceil(F.col("count") / CROWDED).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    met = (dealt.join(broadcast_if_small(crowded), "unit", "left")
           .select("id", "bits", "unit", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
           .select("id", "bits", "unit", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return met.groupBy("unit", "low", "high").applyInArrow(
        lambda unit: link_unit(unit, radius), "a long, b long")


def simhash_groups(df: DataFrame, words: int = 5, radius: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: ``id`` (long), ``bits`` and ``component``, the smallest id linked to it."""
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = materialize(texts.mapInArrow(lambda b: _fingerprint_rows(b, words), "id long, bits long"))
    nodes = materialize(rows.filter("id IS NOT NULL").groupBy("bits").agg(F.min("id").alias("id")))
    groups = connected_components(near_links(nodes, radius))
    named = nodes.join(groups, nodes["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component"))
    return rows.join(named, "bits", "left").select("id", "bits", "component")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document over four-word shingles, and its group within four bits."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"), words=4, radius=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))
