"""Suffix arrays against sorting, removal against a count of all strings."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import repeats, suffix_arrays


@settings(max_examples=300, deadline=None)
@given(st.integers(1, 6).flatmap(lambda top: st.lists(st.integers(0, top), min_size=1, max_size=60)))
def test_suffix_array(values):
    for s in (np.array(values), np.array(values) * suffix_arrays.FEW_CHARACTERS):
        assert suffix_arrays.suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i: s[i:].tolist())


@settings(max_examples=100, deadline=None)
@given(st.binary(min_size=2, max_size=80).map(lambda b: bytes(x % 3 for x in b)), st.integers(1, 30))
def test_common_prefixes(text, most):
    raw = np.frombuffer(text, np.uint8)
    order = suffix_arrays.suffix_array(raw.astype(np.uint16))
    shared = suffix_arrays.common_prefixes(raw, order, most)
    for a, b in zip(order[:-1], order[1:]):
        assert shared[b] == min(most, len(os.path.commonprefix([text[a:], text[b:]])))


def plain_removal(texts, length):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if counts[r[i:i + length]] > 1:
                gone[i:i + length] = True
        left = bytes(b for b, g in zip(r, gone) if not g)
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        out.append((len(r), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    return out


def report(spark, df, path):
    df.write.parquet(os.path.join(path, "documents.parquet"))
    return {r.doc_id: tuple(r)[1:] for r in repeats.repeat_report(spark, path).collect()}


def check(spark, texts, path, **columns):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert report(spark, df, path) == dict(enumerate(plain_removal(texts, repeats.LENGTH)))


def passages(seed):
    """Texts that share passages of lengths around the limit; made up for the tests."""
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choice("abcdefghij é\n") for _ in range(n))

    shared = [prose(n) for n in (150, 190, 199, 200, 201, 260, 400, 900)]
    texts = [None, "", "short", "x" * 199, "y" * 201, "z" * 5000, "ab" * 150]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(rng.randrange(80)), rng.choice(shared), rng.choice(shared)[:rng.randrange(400)]])
                             for _ in range(rng.randrange(1, 6))))
    return texts + texts[10:14] + texts[3:5]


def test_shared_passages(spark, scratch):
    check(spark, passages(1), scratch)


def test_crowded_anchors(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_SEGMENTS", 40)
    texts = [t for t in passages(2) if t is None or len(t) < 3000]
    check(spark, texts, scratch)


def test_long_texts_are_read_in_parts(monkeypatch):
    """Every string lies in one segment, and equal strings around equal anchors."""
    monkeypatch.setattr(repeats, "PART", 300)
    anchor_of = {}
    for text in passages(3):
        raw = (text or "").encode()
        keys, begins, ends, _ = repeats.segments(np.frombuffer(raw, np.uint8))
        starts = [i for a, b in zip(begins, ends) for i in range(a, b)]
        assert starts == list(range(max(0, len(raw) - repeats.LENGTH + 1)))
        for key, a, b in zip(keys, begins, ends):
            for i in range(a, b):
                assert anchor_of.setdefault(raw[i:i + repeats.LENGTH], key) == key


def test_padding(spark, scratch, monkeypatch):
    """Runs of one or a few characters give few segments, and lose the same bytes as by counting."""
    for unit in (b" ", b"-=", b"abc "):
        raw = unit * (1_000_000 // len(unit))
        _, begins, ends, times = repeats.segments(np.frombuffer(raw, np.uint8))
        different = {raw[a:b + repeats.LENGTH - 1] for a, b in zip(begins, ends)}
        assert len(begins) <= 60 and len(different) <= 10 and times.max() > 1
    monkeypatch.setattr(repeats, "SEGMENT_STRINGS", 700)
    check(spark, [" " * 9000, "start" + "-=" * 2000 + "end", "abc " * 52, " " * 200, " " * 201, "q" + " " * 230 + "r"], scratch)


def test_corpus(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeat_report(spark, sf001).collect()}
    assert got == dict(zip((r.doc_id for r in rows), plain_removal([r.text for r in rows], repeats.LENGTH)))


def test_odd_rows(spark, odd_documents, no_documents, scratch):
    rows = odd_documents.collect()
    expected = dict(zip((r.doc_id for r in rows), plain_removal([r.text for r in rows], repeats.LENGTH)))
    assert report(spark, odd_documents, os.path.join(scratch, "odd")) == expected
    assert report(spark, no_documents, os.path.join(scratch, "none")) == {}
