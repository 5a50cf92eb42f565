"""Recall of the graph search against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm.neighbours import embedding_search, neighbour_graph, search


def recall(found, ids, x, k):
    got = {}
    for r in found:
        got.setdefault(r[0], []).append(r[2])
    hits = 0
    for q, near in got.items():
        scores = x @ x[ids.index(q)]
        scores[ids.index(q)] = -np.inf
        hits += len({ids[i] for i in np.argsort(-scores, kind="stable")[:k]} & set(near))
    return hits / (k * len(got))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_stored_vectors(spark, data_dir, scale):
    rows = spark.read.parquet(str(data_dir / scale / "embeddings.parquet")).orderBy("vec_id").collect()
    found = embedding_search(spark, str(data_dir / scale)).select("query_id", "rank", "vec_id").collect()
    assert len(found) == 20 * len([r for r in rows if r.vec_id % 20 == 0])
    assert recall(found, [r.vec_id for r in rows], np.array([r.embedding for r in rows], float), 20) >= 0.9


def test_rounds_of_improvement(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.neighbours.GROUP", 100)
    x = np.random.default_rng(0).normal(size=(1500, 12))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[1400:] = x[7]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, vector array<double>")
    found = search(df.where("id % 50 = 1"), df, neighbour_graph(df), 10).collect()
    assert recall(found, list(range(1500)), x, 10) >= 0.9


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id bigint, vector array<double>")
    assert sorted(map(tuple, search(df, df, neighbour_graph(df), 5).collect())) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]
    assert search(df.limit(0), df.limit(0), neighbour_graph(df.limit(0)), 5).count() == 0


def test_walk_goes_on_to_the_best_row(spark):
    rows = spark.createDataFrame([(i, [float(i)]) for i in range(1, 9)], "id bigint, vector array<double>")
    chain = spark.createDataFrame([(i, [i + 1]) for i in range(1, 8)], "id bigint, near array<bigint>")
    assert [tuple(r) for r in search(rows.where("id = 1"), rows, chain, 1).collect()] == [(1, 1, 8, 8.0)]
