"""How far the sources of a corpus differ in their words.

Within each language, every source gets a smoothed share for every common term,
and two sources differ by the sum over all terms of the squared difference of
their shares over the sum of both.  Beside the pairs, the audit names the terms
by which a source stands out from its language.  Shares are whole numbers of
billionths and all sums are exact, so results do not depend on partitions.

How the work is split:

1.  A translate table lowers A-Z and blanks all other ASCII characters but
    letters in one pass over a text's bytes; splitting gives its terms and a
    counter their frequencies.  These are added up by source within a task, so
    that few rows leave it.
2.  Rows of a term meet in one place, where they are summed by source and over
    the language, and terms in too few documents go.
3.  Each language's terms are dealt into blocks.  A block holds the shares of all
    sources for its terms as one matrix, so only one row per pair of sources
    leaves it, not one per pair and term.

Null text, language and source count as empty.  A source without terms is still
compared, and in a language without common terms all pairs differ by 0.  Repeated
rows count as often as they come; texts may be as long as a task's memory holds.
An empty table gives no rows.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.batches import text_chunks
from airshed.sources.tables import read_table
from airshed.workspace import materialize

# Letters and all bytes of non-ASCII characters stay, in lower case; other bytes become blanks.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
# Terms of single texts that a task holds before it adds them up.
HELD_COUNTS = 4_000_000
# Shares in the matrix of one block of terms.
BLOCK_SHARES = 500_000


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, term, n, docs) summed over texts; a null term stands for the source itself."""
    sources: dict[tuple[str, str], int] = {}
    held: list[pa.Table] = []

    def summed() -> Iterator[pa.RecordBatch]:
        sums = pa.concat_tables(held).group_by(["source", "term"], use_threads=False).aggregate(
            [("n", "sum"), ("n", "count")])
        lang, source = (pa.array(names, pa.string()).take(sums["source"].combine_chunks()) for names in zip(*sources))
        return iter(pa.table([lang, source, *(sums[c] for c in ("term", "n_sum", "n_count"))],
                             ["lang", "source", "term", "n", "docs"]).to_batches())

    for batch in batches:
        keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        for first, texts in text_chunks(batch, "text"):
            terms, counts, sizes = [], [], []
            for text in texts:
                found = Counter((text or b"").translate(TERM_BYTES).split())
                terms += found
                counts += found.values()
                sizes.append(len(found))
            source = np.array([sources.setdefault(k, len(sources)) for k in keys[first:first + len(texts)]])
            # One more row for each text, without a term: its source counts even if it has none.
            held.append(pa.table({
                "source": np.concatenate([np.repeat(source, sizes), source]),
                "term": pa.chunked_array([pa.array(terms, pa.binary()).cast(pa.string()), pa.nulls(len(texts), pa.string())]),
                "n": np.array(counts + [0] * len(texts), np.int64)}))
        if sum(map(len, held)) > HELD_COUNTS:
            yield from summed()
            held.clear()
    if held:
        yield from summed()


def term_counts(df: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term by ``lang`` and ``source``.

    The rows of a term lie in one partition, whatever their source.
    """
    def filled(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(""))

    texts = df.select(filled(text_col).cast("binary").alias("text"), filled(lang_col).alias("lang"),
                      filled(source_col).alias("source"))
    rows = texts.mapInArrow(_term_rows, "lang string, source string, term string, n long, docs long")
    return (rows.repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _pair_rows(block: pa.Table) -> pa.Table:
    """Differences between all sources over one block of terms.

    Rows without a term hold a source's share of a term that it lacks.
    """
    lacking = block.filter(pc.is_null(block["term"])).sort_by("source")
    held = block.filter(pc.is_valid(block["term"]))
    names = lacking["source"].to_numpy()
    terms, column = np.unique(held["term"].to_numpy(), return_inverse=True)
    shares = np.repeat(lacking["share"].to_numpy()[:, None], len(terms), axis=1)
    shares[np.searchsorted(names, held["source"].to_numpy()), column] = held["share"].to_numpy()
    first, second = np.triu_indices(len(names), 1)
    values = [np.zeros(0, np.int64)]
    for i in range(len(names) - 1):
        apart, both = shares[i + 1:] - shares[i], shares[i + 1:] + shares[i]
        values.append((apart * apart // both).sum(axis=1))
    return pa.table({"lang": pa.repeat(block["lang"][0], 2 * len(first)),
                     "source": pa.array(names[np.concatenate([first, second])], pa.string()),
                     "item": pa.array(names[np.concatenate([second, first])], pa.string()),
                     "value": np.tile(np.concatenate(values), 2)})


def audit_sources(df: DataFrame, least_docs: int = 10, top_terms: int = 10, **columns: str) -> DataFrame:
    """Rows (lang, source, part, item, value, rank).

    Part ``pair`` compares a source with every other of its language, part ``term``
    lists its ``top_terms`` most outstanding terms.  ``columns`` go to ``term_counts``.
    """
    everywhere = Window.partitionBy("lang", "term")
    held = materialize(
        term_counts(df, **columns)
        .select("lang", "source", "term", "n", F.sum("n").over(everywhere).alias("lang_n"),
                F.sum("docs").over(everywhere).alias("docs"))
        .filter((F.col("docs") >= least_docs) | F.col("term").isNull()).drop("docs"))
    langs = held.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = materialize(held.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang"))

    def share(n: str, total: str) -> str:
        return f"1 + (1000000000BD * ({n} + 2)) div ({total} + 2 * terms)"

    rated = held.filter("term IS NOT NULL").join(sources, ["lang", "source"]).selectExpr(
        "lang", "source", "term", f"{share('n', 'total')} AS share", f"{share('lang_n', 'lang_total')} AS usual")
    sizes = sources.groupBy("lang").agg(
        F.ceil(F.greatest(F.lit(1), F.count("*") * F.max("terms") / BLOCK_SHARES)).cast("int").alias("blocks"))
    lacking = sources.join(sizes, "lang").selectExpr(
        "lang", "source", "CAST(NULL AS STRING) AS term",
        f"CASE WHEN terms > 0 THEN {share('0', 'total')} ELSE 1 END AS share",
        "explode(sequence(0, blocks - 1)) AS block")
    dealt = rated.join(sizes, "lang").selectExpr(
        "lang", "source", "term", "share", "CAST(pmod(xxhash64(term), blocks) AS INT) AS block")
    pairs = (dealt.unionByName(lacking).groupBy("lang", "block")
             .applyInArrow(_pair_rows, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    outstanding = rated.filter("share > usual").selectExpr(
        "lang", "source", "term AS item", "((share - usual) * (share - usual)) div (share + usual) AS value")

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns_out = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [part.withColumn("rank", F.row_number().over(best_first)).withColumn("part", F.lit(name))
              for part, name in ((pairs, "pair"), (outstanding, "term"))]
    return ranked[0].select(columns_out).unionByName(
        ranked[1].filter(F.col("rank") <= top_terms).select(columns_out))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of the documents, and the terms that set each apart."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
