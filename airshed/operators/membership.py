"""Telling which rows of a wide table may have a partner, before the table is exchanged for a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits that every task holds at most.
MOST_WORDS = 1 << 18


def mark_likely(df: DataFrame, key: str, keys: DataFrame, out: str) -> DataFrame:
    """``df`` with ``out``: true where ``key`` is in ``keys`` (one column), and on a few other rows.

    The keys are hashed into a bit table of bounded size, eight bits a key while that
    is possible; with more keys more other rows are marked.  No row of ``keys`` is missed.
    """
    words = min(MOST_WORDS, keys.count() // 8 + 1)

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(words * 64))

    at = keys.select(place(keys.columns[0]).alias("__place")).distinct()
    table = at.groupBy(F.shiftright("__place", 6).alias("__word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(__place & 63 AS INT))")).alias("__bits"))
    placed = df.withColumn("__place", place(key)).withColumn("__word", F.shiftright("__place", 6))
    bit = F.expr("getbit(__bits, CAST(__place & 63 AS INT)) = 1")
    return placed.join(F.broadcast(table), "__word", "left").select(
        *[placed[c] for c in df.columns], F.coalesce(bit, F.lit(False)).alias(out))
