"""Encoding equals the tiktoken library's, decoding gives the text back."""

from __future__ import annotations

import base64

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import bpe

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS = bpe.vocabulary_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs():
    return bpe.BytePairs.from_ranks(RANKS)


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents_match_the_reference(spark, odd_documents, pairs, reference):
    rows = bpe.round_trip(odd_documents, pairs).collect()
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert r.ids == reference.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def test_empty_table(no_documents, pairs):
    assert bpe.encode_documents(no_documents, pairs).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(" \n\t'\"stmdrevlL1½²éß漢🎉\u3000\xa0\x85.#"),
                        max_size=30), min_size=1, max_size=5))
def test_splitting_of_odd_characters(texts):
    codec = bpe.BytePairs.from_tokenizer(bpe.vocabulary_path("byte_bpe_50k.json")).codec() \
        if not bpe._CODECS else next(iter(bpe._CODECS.values()))
    ids, bounds = codec.encode(texts)
    plain = _plain()
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == plain.encode_ordinary(text)


def _plain(cache=[]):
    if not cache:
        with open(RANKS, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        cache.append(tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks,
                                       special_tokens={}))
    return cache[0]


def test_offsets_cover_split_characters(pairs):
    codec = pairs.codec()
    text = "Hi 🎉 漢"
    ids, _ = codec.encode([text])
    starts, ends = codec.offsets(text, ids)
    assert starts[0] == 0 and ends[-1] == len(text)
    for i, a, b in zip(ids, starts, ends):
        piece = codec.decode_bytes([int(i)])
        assert piece in text[a:b].encode()
    assert len(ids) > len(set(zip(starts, ends)))  # the emoji is split between ids
    assert codec.decode([int(ids[2])]).count("\ufffd") >= 1


def test_cache_restart_keeps_ids(pairs, monkeypatch):
    codec = bpe.Codec(pairs)
    codec.ids = np.zeros(40, np.int32)
    monkeypatch.setattr(bpe, "CACHE_IDS", 40)
    texts = ["alpha beta gamma", "alpha delta epsilon zeta", "beta zeta alpha eta theta " * 3]
    for text in texts * 3:
        ids, _ = codec.encode([text])
        assert codec.decode(ids.tolist()) == text
        assert ids.tolist() == _plain().encode_ordinary(text)
