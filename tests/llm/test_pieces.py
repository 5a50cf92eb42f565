"""Encoding against the model's own encoder, and exact round trips."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from tidewater.llm import pieces
from tidewater.llm.pieces import decode, default_model, encode


def test_equals_the_models_encoder(spark, data_dir, documents):
    own = SentencePieceProcessor(model_file=default_model())
    rng = random.Random(8)
    odd = ["", None, " ", "  a  b\n\tc ", "▁y é\U0001d4b3", "x" * 5000, "ab" * 300 + " " * 90 + "!", "\n\n\n", "日本語 текст", "a\x00b",
           "".join(rng.choices("abcdehrt", k=400))]
    texts = [r.text for r in spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet")).select("text").collect()]
    rows = list(enumerate(odd + texts))
    got = {r.doc_id: r for r in decode(encode(documents(rows).repartition(4))).collect()}
    for i, text in rows:
        assert got[i].piece_ids == own.encode(text or ""), text
        assert got[i].n_pieces == len(got[i].piece_ids)
        if "▁" not in (text or ""):
            assert got[i].decoded == (text or "")


def test_empty_table_and_clashing_columns(spark, documents):
    assert encode(documents([])).count() == 0
    clash = documents([(1, "a b")]).selectExpr("*", "'x' as piece_ids", "'y' as decoded")
    assert decode(encode(clash)).first().decoded == "a b"


def test_a_task_takes_little_memory(monkeypatch, peak_memory):
    model = pieces.PieceModel(default_model())
    monkeypatch.setattr(pieces, "PieceModel", lambda path: model)
    assert peak_memory(pieces._encode(default_model(), True)) < 25
