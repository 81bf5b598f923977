"""The result columns of the jobs over a data set folder, against plain loops."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from airshed.llm import bpe, exact_dedup, extraction, packing, quality, secret_scan, url_rules, warc
from tests.llm.test_url_rules import plain as plain_verdict

WORDS = r"[^\x20\x09-\x0D]+"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return {r.page_id: r for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}


def test_token_digests(spark, sf001, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.token_digests(spark, sf001).collect():
        ids = plain.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(" ".join(map(str, ids))), sha256(texts[r.doc_id]))


def test_training_sequences(spark, sf001, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_training_sequences(spark, sf001).collect():
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert (r.ids_crc32, r.doc_tokens) == (zlib.crc32(part), len(ids[r.doc_id]))
        pieces[r.doc_id].append((r.start, r.length))
        windows[r.sequence_id].append((r.offset, r.length))
    for spans, size in [*((pieces[i], len(t)) for i, t in ids.items()), *((w, None) for w in windows.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        assert end == size if size else end <= 2048


def test_url_verdicts(spark, sf001, pages):
    got = url_rules.url_verdicts(spark, sf001).collect()
    assert sorted(r.page_id for r in got) == sorted(pages)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(pages[r.page_id].url, url_rules.CRAWL_RULES)


def test_quality_report(spark, sf001, texts):
    got = quality.quality_report(spark, sf001).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        found = re.findall(WORDS, texts[r.doc_id])
        places = defaultdict(list)
        for i in range(len(found) - 4):
            places[tuple(found[i:i + 5])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(WORDS, x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.n_symbols) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated),
            len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])))
        assert r.base_failed == (len(found) < 10 or 100 * len(repeated) > 20 * len(found))
        assert r.kept == (r.rejected_by is None) and not (r.kept and r.base_failed)


def test_exact_duplicates(spark, sf001, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[sha256(re.sub(r"[\x20\x09-\x0D]", "", text))].append((-len(text), i))
    expected = [(i, min(g)[1], len(g), i == min(g)[1], digest) for digest, g in groups.items() for _, i in g]
    assert sorted(map(tuple, exact_dedup.exact_duplicates(spark, sf001).collect())) == sorted(expected)


def test_secret_report(spark, sf001, texts):
    kinds = {"assign": (r"(?:(?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
             "access": (r"(AKIA[A-Z0-9]+)", 20), "hex": (r"([0-9a-f]+)", 24)}
    for r in secret_scan.secret_report(spark, sf001).collect():
        found = [(m.start(), k, m.end(), name) for k, (name, (pattern, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, texts[r.doc_id]) if len(m[1]) >= least]
        spans = [f"{name}:{start}:{end}" for start, _, end, name in sorted(found)]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(f[3] == k for f in found) for k in kinds]
        assert r.base_sha256 == sha256(",".join(spans)) and set(spans) <= set(r.spans.split(","))


def test_archived_pages(spark, sf001, pages):
    first = {}
    for i in sorted(pages):
        first.setdefault((pages[i].html or "").encode(), i)
    expected = []
    for i, page in pages.items():
        payload = (page.html or "").encode()
        revisit = first[payload] != i
        expected.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if revisit else "response", first[payload] if revisit else None))
    got = warc.archive_pages(spark, sf001).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_page_texts(spark, sf001, pages):
    got = extraction.page_texts(spark, sf001).collect()
    assert sorted((r.page_id, r.url or "") for r in got) == sorted((i, p.url or "") for i, p in pages.items())
    assert all(r.n_chars == len(r.text) for r in got) and sum(r.n_chars > 0 for r in got) > 0.9 * len(got)
