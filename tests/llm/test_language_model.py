"""Language-model scores against direct counts, numeric gradients and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm import attention, language_model
from tidewater.llm.language_model import score_texts


def words(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


def direct(rows, held):
    """Base score of every text from counts of all words."""
    counts = Counter(w for d, t in rows if not held(d) for w in words(t))
    total = sum(counts.values())
    score = lambda t: sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words(t))
    return {d: (len(words(t)), sum(counts[w] > 0 for w in words(t)), total, score(t)) for d, t in rows}


@pytest.mark.parametrize("frequent", [200_000, 3])
def test_base_score_matches_direct_counts(documents, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["a", "B", "é", ".", "漢"]) for _ in range(rng.choice([1, 2, 3])))
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(word() for _ in range(rng.randrange(40)))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "w" * 3000), (204, "only here 　 x"), (206, "Many " * 5000), (207, rows[3][1])]
    got = score_texts(documents(rows).selectExpr("*", "'x' as _row", "1 as score"), F.col("doc_id") % 5 == 1).collect()
    expected = direct(rows, lambda d: d % 5 == 1)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert r.base_score == pytest.approx(expected[r.doc_id][3], rel=1e-9) and -1e6 < r.score < 0


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    pieces, begins = rng.integers(0, attention.SIDE ** 2, 90), np.array([0, 40, 41, 90])
    rows = attention.windows(pieces, attention.window_places(begins))
    flat = attention.fresh(np.ones(attention.SIDE ** 2)).astype(np.float64)
    change, loss = attention.gradient(flat, rows)
    assert loss == pytest.approx(-attention.log_probabilities(flat, pieces, begins).mean())
    at = 0
    for name, shape in attention.SHAPES.items():
        size = int(np.prod(shape))
        i = at + int(np.abs(change[at:at + size]).argmax())
        step = np.zeros_like(flat)
        step[i] = 1e-5
        slope = (attention.gradient(flat + step, rows)[1] - attention.gradient(flat - step, rows)[1]) / 2e-5
        assert change[i] == pytest.approx(slope, rel=1e-4), name
        at += size


def test_windows_score_every_piece_once_and_only_from_earlier_ones():
    rng = np.random.default_rng(2)
    pieces = rng.integers(0, attention.SIDE ** 2, 100)
    flat = attention.fresh(np.ones(attention.SIDE ** 2))
    whole = attention.log_probabilities(flat, pieces, np.array([0, 60, 100]))
    assert len(whole) == 98
    changed = pieces.copy()
    changed[30:60] = 0
    again = attention.log_probabilities(flat, changed, np.array([0, 60, 100]))
    assert np.allclose(whole[:29], again[:29]) and np.allclose(whole[59:], again[59:]) and not np.allclose(whole[30:59], again[30:59])


def test_beats_word_shares_on_held_out_texts(spark, data_dir):
    scores = language_model.document_scores(spark, str(data_dir / "sf0.01")).where("held_out")
    model, base = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base


def test_trains_on_every_piece_of_the_texts_learned_from():
    path = language_model.default_pieces()
    end = language_model._encoder(path)[2]
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["red", "Blue", "green", "unforeseeable"]) for _ in range(rng.randrange(900))) for _ in range(1500)] + ["", None]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts), "learn": [i % 5 != 0 for i in range(len(texts))]})
    rows = pa.Table.from_batches(language_model._count(path)([batch])).to_pylist()
    counts = Counter()
    for r in rows:
        if r["piece"] is not None:
            counts[r["piece"]] += r["learned"]
    runs = [r for r in rows if r["run"] is not None]
    found = [language_model.run_windows(np.frombuffer(r["run"], np.int32), end) for r in runs]
    assert len(runs) > 1 and [len(w) for w in found] == [r["n_windows"] for r in runs]
    predicted = np.concatenate(found)[:, attention.SPAN + 1:]
    assert Counter(predicted[predicted >= 0].tolist()) == counts
    assert language_model.passes(10 ** 9) == 1 and language_model.passes(10) == language_model.ROUNDS


def test_nothing_to_learn_from(documents):
    assert score_texts(documents([]), F.lit(False)).count() == 0
    row = score_texts(documents([(1, "a b")]), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == pytest.approx(0) and row.score < 0


def test_scoring_takes_little_memory(peak_memory):
    path = language_model.default_pieces()
    slots, shares, within = language_model._slots(np.ones(language_model._encoder(path)[2] + 1))
    frequent = pa.table({"word": pa.array([b"a"]), "learned": [1]})
    assert peak_memory(language_model._score(path, language_model.PieceModel(attention.fresh(shares), slots, within), frequent)) < 45
