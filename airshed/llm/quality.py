"""Quality rules as a short-circuit cascade, cheapest rejections first.

Every rule is a column expression that is true for a bad text.  A bounded
sample gives each rule's cost (the time to evaluate it) and its selectivity
(the share it rejects); the rules then run in order of rejections per second,
and a text that one rule rejects is not looked at by the next.  The order
changes the time only: a text stays when no rule rejects it.

Words are runs of characters other than ASCII white space.  Chinese, Japanese, Thai
and some other scripts write words without spaces between them, so texts mostly in
these are not turned away for long words.  A null or empty
text has no words and is rejected.  Repeated rows are judged alike.  An empty
table gives no rows.  Columns other than the text are not read, so further
columns do no harm.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import read_table
from airshed.workspace import materialize

SPACE = r"[\x20\x09-\x0D]+"
# Thai, Lao, Tibetan, Burmese, Khmer, Tai scripts, kana and Chinese characters with their punctuation.
UNSPACED = (r"\u0E00-\u109F\u1780-\u17FF\u1950-\u1AAF\u3000-\u312F\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\uF900-\uFAFF\uFF01-\uFF9F\x{20000}-\x{3FFFF}")
WINDOW = 5
SAMPLE_ROWS = 1_000


@dataclass(frozen=True)
class Rule:
    """A named rule; ``reject`` is true for texts it turns away."""

    name: str
    reject: Column


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(text_words: Column) -> Column:
    """Words that lie in a window of five found at least twice in the text.

    Windows are compared by a 64-bit hash of their words.
    """
    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(order, lambda s: F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"].eqNullSafe(x["h"]))
                     | (F.get(s, k + 1)["h"].eqNullSafe(x["h"]))), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.array_sort(again), start, lambda a, i: F.struct(
            (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total"), i.alias("last")),
            lambda a: a["total"])

    hashes = F.when(F.size(text_words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(text_words) - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(text_words, i, WINDOW))))
    return F.coalesce(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h))), F.lit(0)).cast("long")


def measures(text: Column, text_words: Column | None = None) -> dict[str, Column]:
    """The figures that the rules compare, as expressions over a text and its words, if already split."""
    text = F.coalesce(text, F.lit(""))
    text_words = words(text) if text_words is None else text_words
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(text_words).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_unspaced": F.length(F.regexp_replace(text, f"[^{UNSPACED}]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(text_words, repeated_words),
    }


def base_rules(m: dict[str, Column]) -> list[Rule]:
    return [
        Rule("few_words", m["n_words"] < 10),
        Rule("repeated_words", 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    ]


def text_rules(m: dict[str, Column]) -> list[Rule]:
    """All rules: the base ones, symbols in the text, odd word lengths, repeated lines."""
    return base_rules(m) + [
        Rule("symbols", 100 * m["n_symbols"] > 10 * m["n_words"]),
        Rule("word_length", (m["word_chars"] < 2 * m["n_words"])
             | (m["word_chars"] > 12 * m["n_words"]) & (2 * m["n_unspaced"] <= m["word_chars"])),
        Rule("repeated_lines", 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    ]


def order_rules(df: DataFrame, rules: list[Rule], text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per second, measured on about ``sample_rows`` rows."""
    rows = df.count()
    sample = df.select(text_col)
    if rows > sample_rows:
        sample = sample.sample(fraction=sample_rows / rows, seed=7)
    # Sampled where the rows lie, then brought together, so that the time of a run is the rule's
    # and not the scheduler's.
    sample = materialize(sample.repartition(1))

    def seconds_and_rejected(rule: Rule) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.reject)).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(seconds_and_rejected(Rule("none", F.lit(False)))[0] for _ in range(2))
    gain = {}
    for rule in rules:
        runs = [seconds_and_rejected(rule) for _ in range(2)]
        cost = max(min(s for s, _ in runs) - idle, 1e-4)
        gain[rule.name] = runs[0][1] / cost
    return sorted(gain, key=gain.get, reverse=True)


def first_rejection(rules: list[Rule], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects the row; null if none does."""
    by_name = {r.name: r.reject for r in rules}
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(by_name[name], F.lit(name)).otherwise(verdict)
    return verdict


def keep_good_texts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with all their columns."""
    text = F.col(text_col)
    order = order_rules(df, text_rules(measures(text)), text_col)
    # Several rules look at the words, so they are split once for all.
    rejected_by = let(words(F.coalesce(text, F.lit(""))),
                      lambda w: first_rejection(text_rules(measures(text, w)), order))
    return df.filter(rejected_by.isNull())


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures and the verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    order = order_rules(docs, text_rules(measures(F.col("text"))))
    measured = docs.select("doc_id", *(c.alias(n) for n, c in measures(F.col("text")).items()))
    figures = {n: F.col(n) for n in measured.columns}
    rules = text_rules(figures)
    kept = first_rejection(rules, order).isNull()
    # Named in the listed order, so that measured times don't change the result.
    rejected_by = first_rejection(rules, [r.name for r in rules])
    base_failed = F.lit(False)
    for rule in base_rules(figures):
        base_failed = base_failed | rule.reject
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), kept.alias("kept"),
        rejected_by.alias("rejected_by"))
