"""Exact duplicates by a tree of merges over digest runs.

A text's identity is the SHA-256 digest of the text without white space.  The
rows are dealt into runs by their id, and each run keeps one entry per digest:
the row to keep and the number of rows.  In every round, groups of neighbouring
runs exchange their entries and merge them, so a digest never has more entries
in one place than the runs that merge there, however many copies a text has.
The winners then go back down the same tree, round by round, to every row.

The longest original text of a group stays; of equally long ones that with the
smallest id.  A null text counts as empty, so null, empty and blank texts form
one group.  Repeated rows count as often as they come; of rows that share their
id, text length and digest, all are marked as kept.  A null id stays only if its group
has no other longest row.  An empty table gives no rows.  Other columns of the input are
ignored, so clashing names do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import read_table
from airshed.workspace import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Runs at the leaves of the tree, and how many merge into one in each round.
RUNS = 512
FAN_IN = 8


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def digest_rows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``digest``, ``length`` in characters and ``run``."""
    text = F.col(text_col)
    return df.select(
        F.col(id_col).alias("id"),
        F.unhex(F.sha2(normalised(text).cast("binary"), 256)).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).alias("length"),
        F.pmod(F.xxhash64(id_col), F.lit(RUNS)).cast("int").alias("run"))


def merge_runs(rows: DataFrame) -> list[DataFrame]:
    """The merged entries (digest, run, best, size) of every level, leaves first.

    ``best`` orders by length downwards, then by id upwards with nulls last.
    """
    best = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id")
    level = rows.groupBy("digest", "run").agg(F.min(best).alias("best"), F.count("*").alias("size"))
    levels, runs = [level], RUNS
    while runs > 1:
        level = (level.withColumn("run", F.shiftright("run", FAN_IN.bit_length() - 1))
                 .groupBy("digest", "run")
                 .agg(F.min("best").alias("best"), F.sum("size").alias("size")))
        runs //= FAN_IN
        levels.append(level)
    return levels


def mark_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``digest``, ``length``, ``keep_id``, ``group_size``, ``kept``."""
    rows = materialize(digest_rows(df, id_col, text_col))
    levels = merge_runs(rows)
    shift = FAN_IN.bit_length() - 1
    winners = levels.pop()
    while levels:
        below = levels.pop().select("digest", "run")
        winners = (below.withColumn("parent", F.shiftright("run", shift))
                   .join(winners.withColumnRenamed("run", "parent"), ["digest", "parent"])
                   .drop("parent"))
    return rows.join(winners, ["digest", "run"]).select(
        "id", "digest", "length", F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("best.id"))
         & (F.col("length") == -F.col("best.shorter"))).alias("kept"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and its text digest."""
    marked = mark_duplicates(read_table(spark, tables_dir, "documents"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that stay, one per group of equal texts, with all columns.

    Rows that share both id and text differ in nothing that could choose between
    them, so any one of them stays.
    """
    marked = mark_duplicates(df, id_col, text_col)
    gone = marked.filter("NOT kept").select("id", "length", "digest").distinct()
    repeated = marked.filter("kept").groupBy("id", "length", "digest").count().filter("count > 1").drop("count")
    key = F.struct(F.col(id_col).alias("id"), F.coalesce(F.length(text_col), F.lit(0)).alias("length"),
                   F.unhex(F.sha2(normalised(F.col(text_col)).cast("binary"), 256)).alias("digest"))
    keyed = df.select(key.alias("key"), F.struct("*").alias("row"))

    def same(other: DataFrame) -> Column:
        return (keyed["key.id"].eqNullSafe(other["id"]) & (keyed["key.length"] == other["length"])
                & (keyed["key.digest"] == other["digest"]))

    left = keyed.join(gone, same(gone), "left_anti")
    if repeated.isEmpty():
        return left.select("row.*")
    again = left.join(repeated, same(repeated), "left_semi").dropDuplicates(["key"])
    return left.join(repeated, same(repeated), "left_anti").unionByName(again).select("row.*")
