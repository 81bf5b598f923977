"""The measures against plain Python, and a cascade whose order changes nothing."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from airshed.llm import quality


def plain_measures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    counts = Counter(windows)
    covered = {k for i, w in enumerate(windows) if counts[w] > 1 for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(found), "word_chars": sum(map(len, found)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def check(df):
    measured = df.select("doc_id", "text", *(c.alias("m_" + n) for n, c in
                                              quality.measures(F.col("text")).items()))
    for r in measured.collect():
        expected = plain_measures(r.text)
        assert {n: r["m_" + n] for n in expected} == expected, r.doc_id


def test_measures_of_odd_texts(odd_documents):
    check(odd_documents)


def test_measures_of_a_corpus(spark, sf01):
    check(spark.read.parquet(os.path.join(sf01, "documents.parquet")))


def test_order_does_not_change_the_verdict(odd_documents):
    rules = quality.text_rules(quality.measures(F.col("text")))
    names = [r.name for r in rules]
    kept = [sorted(r.doc_id for r in odd_documents.filter(
        quality.first_rejection(rules, order).isNull()).collect())
        for order in (names, names[::-1])]
    assert kept[0] == kept[1]
    assert sorted(quality.order_rules(odd_documents, rules)) == sorted(names)


def test_clean_texts_stay(spark, sf01):
    """Labelled texts of good quality pass, apart from the very short ones."""
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    good = spark.read.parquet(os.path.join(sf01, "labels.parquet")).filter("quality = 1")
    kept = quality.keep_good_texts(docs)
    long_enough = docs.filter(F.size(quality.words(F.col("text"))) >= 10).join(good, "doc_id")
    assert long_enough.join(kept, "doc_id", "left_anti").count() <= 0.01 * long_enough.count()


def test_scripts_without_spaces(spark):
    """Clean texts stay where words are not set apart; long words of other scripts do not."""
    # Sentences made up for the test, one a line.
    lines = {"zh": "第{}个监测站今天早上报告了较低的颗粒物浓度，下午风向改变以后数值略有上升。",
             "ja": "{}番目の観測所では、今朝の粒子状物質の濃度が低く、午後に風向きが変わると少し上がりました。",
             "th": "สถานีที่{}รายงานว่าค่าฝุ่นละอองในตอนเช้าต่ำและเพิ่มขึ้นเล็กน้อยในตอนบ่าย",
             "ko": "{}번째 관측소는 낮은 농도를 보고했습니다.",
             "junk": "{}" + "loremipsumdolor" * 3}
    rows = [(k, "\n".join(line.format(i) for i in range(1, 13))) for k, line in lines.items()]
    kept = quality.keep_good_texts(spark.createDataFrame(rows, "doc_id string, text string"))
    assert {r.doc_id for r in kept.collect()} == {"zh", "ja", "th", "ko"}


def test_empty_table(no_documents):
    assert quality.keep_good_texts(no_documents).count() == 0
