"""Clustering and neighbour search against brute force over the same vectors."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from recordflow.llm.centroid_clusters import SortedCentroids, cluster_vectors
from recordflow.llm.one_bit_search import nearest_vectors, search_block

SCHEMA = "vec_id long, embedding array<float>, cluster int, vector string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of 6 components with ties, copies, a copied zero vector, and unusable ones."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-8, 8, 6).astype(float).tolist()) for i in range(400)]
    rows += [(i, rows[20][1]) for i in range(400, 480)]  # more copies than neighbours are asked for
    rows += [(500, None), (501, [1.0] * 5 + [None]), (502, [NAN] * 6), (503, [INF] + [0.0] * 5), (504, []), (505, [1.0] * 5)]
    rows += [(506, [0.0] * 6), (507, [0.0] * 6), (508, [0.3, -0.3, 1e-9, -1e-9, 2.5, 100.0]), (None, [1.0] * 6), (7, [3.0] * 6)]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(3)


def usable(vector, dims: int) -> bool:
    return vector is not None and len(vector) == dims and all(x is not None and math.isfinite(x) for x in vector)


def plain_clusters(rows: list[tuple], k: int, rounds: int):
    """Every distance to every centroid, in whole numbers."""
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if usable(v, 6)]
    salted = lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=salted)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=str), centroids


@pytest.mark.parametrize("k", [1, 5, 30])
def test_clusters_equal_plain_k_means(table, vectors, k):
    assigned, clusters = cluster_vectors(table, k=k, rounds=4, dims=6)
    expected, centroids = plain_clusters(vectors, k, 4)
    assert sorted((tuple(r) for r in assigned.collect()), key=str) == expected
    found = {r.cluster: r for r in clusters.collect()}
    assert {c: r.centroid for c, r in found.items()} == {c: centroids[c] for _, c, _ in expected}
    for c, r in found.items():
        assert r.cluster_inertia == sum(d for _, own, d in expected if own == c)
        assert r.inertia == sum(d for _, _, d in expected)


def test_more_clusters_than_vectors_and_none(spark):
    two = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    assigned, clusters = cluster_vectors(two, dims=2)
    assert sorted(r.distance for r in assigned.collect()) == [0, 0] and clusters.count() == 2
    for df in cluster_vectors(two.limit(0), dims=2):
        assert df.collect() == []


def test_walk_finds_the_nearest_centroid():
    rng = np.random.default_rng(1)
    for k, dims, most in ((1, 1, 3), (7, 1, 9), (40, 2, 20), (16, 30, 2), (300, 4, 1000)):
        centroids, points = rng.integers(-most, most, (k, dims)), rng.integers(-2 * most, 2 * most, (500, dims))
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        number, distance = SortedCentroids(centroids).nearest(points)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_too_large_values_are_refused(spark):
    huge = spark.createDataFrame([(1, [2.0e5, 0.0])], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="would not fit"):
        cluster_vectors(huge, dims=2)


def plain_neighbours(rows: list[tuple], k: int, every: int):
    alive = [(i, v) for i, v in rows if i is not None and v and usable(v, len(v)) and any(v)]
    asked = {}
    for i, v in alive:
        if i % every == 0 and (i not in asked or v < asked[i]):
            asked[i] = v
    out = {}
    for i, v in asked.items():
        near = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in alive if j != i and len(w) == len(v))
        out[i] = [(j, -s) for s, j in near[:k]]
    return out


def test_neighbours_equal_brute_force_with_ties(table, vectors):
    rows = nearest_vectors(table, k=20, every=7, confidence=6.0).orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    exact = lambda near: {q: [(j, round(s, 4)) for j, s in n] for q, n in near.items() if q != 508}
    assert exact(found) == exact(plain_neighbours(vectors, 20, 7))


def test_few_candidates(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.0, 1.0]), (20, [9.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(three).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.0)]
    assert nearest_vectors(three.limit(0)).collect() == []


def test_recall_over_stored_embeddings(spark):
    """At least 0.9 of the true neighbours are found; here nearly all are."""
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = table.where("embedding is not null").orderBy("vec_id").toPandas()
    ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    asked = ids % 20 == 0
    products = matrix[asked] @ matrix.T
    products[ids[asked][:, None] == ids] = -np.inf
    best = np.argsort(-products, axis=1, kind="stable")[:, :20]
    true = {(q, ids[j]) for q, near in zip(ids[asked], best) for j in near}
    found = {(r.query_id, r.vec_id) for r in nearest_vectors(table).collect()}
    assert len(found) == len(true) and len(found & true) >= 0.98 * len(true)
    whole = search_block(ids[asked], matrix[asked], ids, matrix, 20)  # one block, as in large tables
    found = {(q, v) for q, v in zip(ids[asked][whole[0]], ids[whole[1]])}
    assert len(found & true) >= 0.98 * len(true)
