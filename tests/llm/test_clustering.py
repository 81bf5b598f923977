"""Vector clusters against a plain loop over vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import os

from airshed.llm import clustering


def plain(rows, k, rounds, dims):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]

    def near(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(near(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    return [(i, near(v)[1], near(v)[0]) for i, v in kept], centroids


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, []), (5, [1.0]),
            (6, [nan, 1.0]), (7, [1.0, -inf]), (8, [None, 2.0]), (None, [-0.001, 3.0]), (9, [0.5, 0.5]), (10, [7.0, 7.1])]
    df = spark.createDataFrame([(i, v, 1, 1) for i, v in rows],
                               "vec_id long, embedding array<float>, id int, cluster int")
    for k in (1, 3, 50):
        placed, centroids = clustering.cluster_vectors(df, k, rounds=2, dims=2)
        expected, final = plain([(r.vec_id, r.embedding) for r in df.collect()], k, 2, 2)
        assert centroids == final
        assert sorted(map(tuple, placed.collect()), key=str) == sorted(expected, key=str)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    placed, centroids = clustering.cluster_vectors(none, 3, rounds=2, dims=2)
    assert (placed.count(), centroids) == (0, [])


def test_corpus(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select("vec_id", "embedding").collect()
    placed, centroids = plain(map(tuple, rows), 40, 5, 64)
    spread = [sum(d for _, c, d in placed if c == n) for n in range(40)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(i, c, d, spread[c], sum(spread), digests[c]) for i, c, d in placed]
    assert sorted(map(tuple, clustering.embedding_clusters(spark, sf001).collect())) == sorted(expected)
