"""Fingerprints and their groups against plain loops over texts and pairs."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import xxhash

from airshed.llm import simhash


def plain_fingerprint(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """The smallest id that each id reaches, by comparing all pairs."""
    group = {i: i for i in prints}
    todo = set(prints)
    for start in sorted(prints):
        if start not in todo:
            continue
        front = [start]
        todo.discard(start)
        while front:
            i = front.pop()
            group[i] = start
            near = [j for j in todo if (prints[i] ^ prints[j]).bit_count() <= radius]
            todo.difference_update(near)
            front += near
    return group


def test_odd_texts(odd_documents):
    rows = simhash.simhash_groups(odd_documents, words=4).collect()
    assert len(rows) == odd_documents.count()
    prints = {r.doc_id: plain_fingerprint(r.text, 4) for r in odd_documents.collect()}
    group = plain_groups(prints, 4)
    for r in rows:
        assert (r.bits % 2**64, r.component) == (prints[r.id], group[r.id])


def test_texts_longer_than_one_count(monkeypatch):
    monkeypatch.setattr(simhash, "HASHES", 7)
    text = " ".join(f"w{i % 37}" for i in range(300))
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == plain_fingerprint(text, 4)


def random_prints(count):
    """Fingerprints in chains of few changed bits, and others on their own."""
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(count // 4)]
    while len(prints) < count:
        changed = rng.choice(prints)
        for b in rng.sample(range(64), rng.randint(1, 6)):
            changed ^= 1 << b
        prints.append(changed)
    return dict(enumerate(dict.fromkeys(prints)))


def signed(bits):
    return bits - 2**64 if bits >> 63 else bits


def test_every_unit_joins_all_its_links(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    prints = random_prints(400)
    unit = pa.table({"id": list(prints), "bits": [signed(p) for p in prints.values()]})
    links = simhash.link_unit(unit, 4).to_pylist()
    parent = {i: i for i in prints}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for link in links:
        parent[root(link["a"])] = root(link["b"])
    group = plain_groups(prints, 4)
    for i in prints:
        for j in prints:
            assert (root(i) == root(j)) == (group[i] == group[j])


def test_more_bands_and_crowded_units_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 50)
    monkeypatch.setattr(simhash, "bands_for", lambda count, radius: radius + 2)
    prints = random_prints(600)
    nodes = spark.createDataFrame([(i, signed(p)) for i, p in prints.items()], "id long, bits long")
    links = simhash.near_links(nodes, 4)
    group = plain_groups(prints, 4)
    named = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert {i: named.get(i, i) for i in prints} == group


def test_bands_grow_with_the_number_of_fingerprints():
    assert [simhash.bands_for(n, 4) for n in (0, 10**6, 10**8, 10**11)] == [5, 5, 6, 7]
    for bands in (5, 6, 7):
        assert all(m.bit_count() >= (64 // bands) * (bands - 4) for m in simhash.agreeing_bits(bands, 4))


def test_corpus(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()
    prints = {r.doc_id: plain_fingerprint(r.text, 4) for r in docs}
    group = plain_groups(prints, 4)
    assert sorted(map(tuple, simhash.fingerprint_groups(spark, sf001).collect())) == sorted(
        (i, f"{p:016x}", group[i]) for i, p in prints.items())


def test_rows_without_id_and_empty_table(spark, no_documents):
    rows = spark.createDataFrame([(None, "a b c"), (3, "A  b c"), (None, "else")], "doc_id long, text string")
    assert sorted((r.id, r.component) for r in simhash.simhash_groups(rows).collect() if r.id) == [(3, 3)]
    assert sorted(str(r.component) for r in simhash.simhash_groups(rows).collect()) == ["3", "3", "None"]
    assert simhash.simhash_groups(no_documents).count() == 0
