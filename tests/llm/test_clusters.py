"""Clustering against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tidewater.llm.clusters import _distances, assign, cluster_vectors, embedding_clusters


def direct(rows, clusters, rounds):
    """Plain k-means in whole numbers."""
    centroids = [v for _, v in sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), centroids


def test_matches_comparing_everything(spark):
    rng = random.Random(3)
    centres = [[rng.randrange(-60, 60) for _ in range(4)] for _ in range(5)]
    rows = [(i, [c + rng.randrange(-6, 7) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 420)] + [(7, rows[9][1]), (500, [1 << 26] * 4), (501, [0] * 4)]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, "id bigint, vector array<bigint>"), clusters=7)
    assert (sorted(map(tuple, found.collect())), centroids) == direct(rows, 7, 3)


def test_bounds_rule_out_most_centroids_of_clustered_vectors():
    rng = np.random.default_rng(4)
    centres = rng.integers(-4000, 4000, (16, 64))
    x = centres[rng.integers(0, 16, 2000)] + rng.integers(-20, 20, (2000, 64))
    near, best, computed = assign(x, _distances(x, centres[:6]), centres, centres[:6])
    every = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (near == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
    assert computed < 2 * len(x)


def test_few_equal_and_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    assert sorted(map(tuple, cluster_vectors(table([(1, [2]), (2, [2]), (3, [2])]))[0].collect())) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert cluster_vectors(table([]))[0].count() == 0


def test_embeddings_with_odd_vectors(spark, scratch_dir):
    rng = random.Random(8)
    good = [(i, [rng.uniform(-1, 1) for _ in range(64)]) for i in range(60)]
    odd = [(90, None), (91, [0.5] * 63), (92, [0.5] * 63 + [None]), (93, [float("nan")] * 64), (94, [float("inf")] * 64), (95, []), (96, [1e30] * 64)]
    spark.createDataFrame(good + odd, "vec_id bigint, embedding array<float>").selectExpr("*", "'x' as cluster", "1 as id").write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = embedding_clusters(spark, scratch_dir).collect()
    whole = [(i, [int(np.floor(np.float64(np.float32(x)) * 64)) for x in v]) for i, v in good]
    expected, centroids = direct(whole, 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == expected
    inertia = sum(d for _, _, d in expected)
    for r in got:
        assert r.inertia == inertia and r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
