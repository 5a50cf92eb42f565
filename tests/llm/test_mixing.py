"""Source targets against sharing round by round, and what the mix takes against the targets."""

from __future__ import annotations

import random

import pytest

from tidewater.llm.mixing import mix_sources


def shared(sizes, weights=(5, 2, 1), budget=1.5, most=2):
    """Share by weight, stop sources at their limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), budget * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40])), rng.choice(["a", "a", "a", "b", "é", "", None, "z"])) for i in range(900)]
    rows += [(1000, None, "void"), (1001, "", "void"), (1002, "one two", "single")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r.doc: r for r in mix_sources(df).collect()}
    sizes, most = {}, {}
    for i, t, s in rows:
        n = len((t or "").split())
        assert got[i]["size"] == n and 0 <= got[i].repeats <= 2
        sizes[s], most[s] = sizes.get(s, 0) + n, max(most.get(s, 0), n)
    for s, target in shared(sizes).items():
        own = [got[i] for i, _, x in rows if x == s]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[s]
        assert abs(sum(r["size"] * r.repeats for r in own) - target) <= most[s] / 2 + 1e-6
    assert {i: r.repeats for i, r in got.items()} == {r.doc: r.repeats for r in mix_sources(df.repartition(7)).collect()}


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mix_sources(df).count() == 0
    clash = spark.createDataFrame([(1, "a b", "s", 9, "t")], "doc_id bigint, text string, source string, size int, target string")
    row = mix_sources(clash).first()
    assert (row["size"], row.source_size, row.target) == (2, 2, 3.0) and row.repeats in (1, 2)
