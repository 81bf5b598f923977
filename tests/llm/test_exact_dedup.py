"""Groups of equal texts against a plain dictionary."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

from airshed.llm import exact_dedup


def plain_groups(docs):
    groups = defaultdict(list)
    for r in docs:
        text = r.text or ""
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text).encode()).hexdigest()
        groups[digest].append((-len(text), r.doc_id))
    return groups


def check(df):
    groups = plain_groups(df.collect())
    rows = exact_dedup.mark_duplicates(df).collect()
    assert len(rows) == df.count()
    for r in rows:
        group = groups[bytes(r.digest).hex()]
        assert (r.keep_id, r.group_size) == (min(group)[1], len(group))
        assert r.kept == (r.id == r.keep_id)


def test_odd_rows(odd_documents):
    check(odd_documents)


def test_corpus(spark, sf01):
    check(spark.read.parquet(os.path.join(sf01, "documents.parquet")))


def test_dropping_keeps_one_row_of_each_group(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(
        min(g)[1] for g in plain_groups(docs.collect()).values())


def test_empty_table(no_documents):
    assert exact_dedup.mark_duplicates(no_documents).count() == 0


def test_dropping_keeps_all_columns(spark):
    rows = spark.createDataFrame([(1, "a b", "x"), (2, "ab", "y"), (1, "a b", "z"), (None, None, None)],
                                 "doc_id long, text string, _key string")
    assert sorted((r.doc_id or 0, r["_key"] is None) for r in exact_dedup.drop_duplicates(rows).collect()) == [
        (0, True), (1, False)]
