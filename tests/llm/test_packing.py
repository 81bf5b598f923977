"""Every token lies in one piece, windows have no gaps and need no padding."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from airshed.llm import packing
from airshed.llm.bpe import BytePairs, vocabulary_path


def check(rows, expected, window):
    documents, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids)
        documents[r.doc_id].append((r.start, ids))
        windows[r.sequence_id].append((r.offset, len(ids)))
    for doc, ids in expected.items():
        pieces = sorted(documents[doc], key=lambda p: p[0])
        copies = sum(p[0] == 0 for p in pieces)
        assert sum(len(p[1]) for p in pieces) == copies * len(ids)
        for start, piece in pieces:
            assert piece.tolist() == ids[start:start + len(piece)]
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at == window or at & (at - 1) == 0 and at < window


def test_packing_keeps_every_token(odd_documents):
    path = vocabulary_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
                for r in odd_documents.collect()}
    for window in (64, 2048):
        packed = packing.pack_documents(odd_documents.repartition(3), BytePairs.from_tokenizer(path), window)
        check(packed.collect(), expected, window)


def test_sum_of_squares_choice():
    packer = packing.WindowPacker(10)
    packer.counts[[4, 6]] = 5, 1
    packer.open[4] = [[("a", 0, np.zeros(4), 4)] for _ in range(5)]
    packer.open[6] = [[("b", 0, np.zeros(6), 6)]]

    def squares(counts):
        return int((counts[1:10] ** 2).sum())

    for size in range(1, 10):
        options = {}
        for level in [0, 4, 6]:
            if level + size <= 10:
                after = packer.counts.copy()
                after[level] -= level > 0
                after[level + size] += 1
                options[level] = squares(after)
        assert options[packer.level_for(size)] == min(options.values())


def test_placed_windows_stay_whole():
    """At the end only the emptiest windows are cut, to fill the others."""
    packer = packing.WindowPacker(10)
    for name, size in (("a", 8), ("b", 8), ("c", 7), ("d", 6), ("e", 4)):
        packer.counts[size] += 1
        packer.open[size].append([(name, 0, np.arange(size), size)])
    windows = list(packer.rest())
    assert [sum(len(p[2]) for p in w) for w in windows] == [10, 10, 10, 2, 1]
    assert [(w[0][0], len(w[0][2])) for w in windows[:3]] == [("b", 8), ("a", 8), ("c", 7)]
    placed = sorted((name, start + i) for w in windows for name, start, ids, _ in w for i in range(len(ids)))
    assert placed == [(n, i) for n, size in zip("abcde", (8, 8, 7, 6, 4)) for i in range(size)]


def test_empty_table(no_documents):
    pairs = BytePairs.from_tokenizer(vocabulary_path("byte_bpe_50k.json"))
    assert packing.pack_documents(no_documents, pairs).count() == 0
