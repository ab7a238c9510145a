"""Clusters of vectors against a plain loop over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cinelake.llm.centroids import NeighbourLists, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_brute_force(rows, dims, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c
                     for i, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for *_, d in found)
    return sorted((i, c, d, sum(x for _, k, x in found if k == c), total,
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found)


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(3)
    for k in (1, 2, 17):
        centroids = rng.integers(-3, 4, (k, 3))
        vectors = rng.integers(-4, 5, (500, 3))
        far = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        best, distance = NeighbourLists(centroids).nearest(vectors)
        assert best.tolist() == far.argmin(axis=1).tolist()
        assert distance.tolist() == far.min(axis=1).tolist()


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_equal_brute_force(spark, clusters):
    rng = np.random.default_rng(clusters)
    rows = [(i, rng.normal(i % 5, 0.4, 4).astype(np.float32).tolist(), "x") for i in range(300)]
    rows += [(300 + i, [1.0, 1.0, 1.0, 1.0], "copy") for i in range(40)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0] * 5, "x"), (903, [1.0, None, 0.0, 0.0], "x"),
             (904, [float("nan"), 0.0, 0.0, 0.0], "x"), (905, [0.0, float("inf"), 0.0, 0.0], "x"),
             (7, rows[8][1], "repeated id")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = cluster_vectors(df, dims=4, clusters=clusters, rounds=3)
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, 4, clusters, 3)


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, [1e30] * 4, "x")], SCHEMA)
    assert cluster_vectors(df, dims=4).collect() == []
