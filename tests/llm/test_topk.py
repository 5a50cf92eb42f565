"""Exact top-k search against scoring every pair."""

from __future__ import annotations

import random

import numpy as np

from tidewater.llm.topk import embedding_neighbours, group_bounds, nearest
from tidewater.llm.vectors import usable


def direct(rows, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    return sorted(out)


def test_matches_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.topk.CHUNK", 50)
    rng = random.Random(6)
    centres = [[rng.randrange(-900, 900) for _ in range(5)] for _ in range(6)]
    rows = [(i, [float(c + rng.randrange(-9, 9)) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 560)] + [(600, [0.0] * 5)]
    odd = [(700, None), (701, [1.0, None, 0.0, 0.0, 0.0]), (702, [float("nan")] * 5), (703, [float("inf")] * 5), (None, [1.0] * 5)]
    data = usable(spark.createDataFrame(rows + odd, "v bigint, e array<double>"), "v", "e")
    got = nearest(data.where("id % 7 = 0"), data, 5).collect()
    assert sorted(map(tuple, got)) == direct(rows, [r for r in rows if r[0] % 7 == 0], 5)


def test_few_and_no_rows(spark):
    data = usable(spark.createDataFrame([(1, [1.0]), (2, [2.0, 3.0])], "v bigint, e array<double>"), "v", "e")
    assert sorted(map(tuple, nearest(data, data, 5).collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    assert nearest(data.limit(0), data.limit(0), 5).count() == 0


def test_distant_groups_are_skipped():
    """Forty tight clusters in all directions: a group of queries needs only a few groups of data."""
    rng = np.random.default_rng(5)
    pivots = rng.normal(size=(40, 16))
    pivots *= 100 / np.linalg.norm(pivots, axis=1)[:, None]
    radius, closest = np.full(40, 2.0), np.full((40, 6), 1.0)
    bounds = group_bounds(pivots, radius, np.full(40, 102.0), radius, closest)
    assert bounds.needed.diagonal().all() and bounds.needed.sum() < 0.1 * 40 * 40
    empty = group_bounds(pivots, radius, np.full(40, 102.0), radius, np.full((40, 6), np.inf))
    assert empty.needed.all()


def test_embeddings_are_scored_in_whole_numbers(spark, scratch_dir):
    rng = random.Random(8)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(0, 1500, 5)] + [(2000, None)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    whole = [(i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in rows if v]
    got = embedding_neighbours(spark, scratch_dir)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == direct(whole, [r for r in whole if r[0] % 100 == 0], 10)
