"""Source differences against dictionaries of all counts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

from airshed.llm import source_audit


def plain(docs, least_docs=10, top=10):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for r in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[r.lang or "", r.source or ""].update(terms)
        holders[r.lang or ""].update(set(terms))
    out = []
    for lang in {la for la, _ in counts}:
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        groups = {s: c for (la, s), c in counts.items() if la == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        rated = {s: shares(c) for s, c in groups.items()}
        usual = shares(sum(groups.values(), Counter()))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s, p in rated.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in rated.items() if o != s]
            terms = [(-apart(p[t], usual[t]), t.encode()) for t in kept if groups[s][t] and p[t] > usual[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, n) for n, (v, i) in enumerate(items, 1)]
    return sorted(out)


def test_odd_rows(spark):
    # Texts made up for the test.
    rows = [("a", "x", "One two THREE"), ("a", "x", "one two two"), ("a", "y", "one two ÉCOLE école é1é"),
            ("a", "z", None), ("a", None, ""), (None, None, "one one"), (None, "x", "~{|}[\\]^_`@09"),
            ("b", "only", "one two"), ("c", "x", "rare"), ("c", "y", "seldom"), ("a", "x", "one two two"),
            ("a", "y", "three 漢字 漢字 ONE"), ("a", "z", "two " * 5000 + "漢字")]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, n int")
    got = sorted(map(tuple, source_audit.audit_sources(df, least_docs=2).collect()))
    assert got == plain(df.collect(), least_docs=2)


def test_many_blocks_and_small_counters(spark, sf001, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_SHARES", 500)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert sorted(map(tuple, source_audit.audit_sources(docs).collect())) == plain(docs.collect())


def test_corpus(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    assert sorted(map(tuple, source_audit.source_divergence(spark, sf01).collect())) == plain(docs.collect())


def test_empty_table(spark):
    none = spark.createDataFrame([], "lang string, source string, text string")
    assert source_audit.audit_sources(none).count() == 0
