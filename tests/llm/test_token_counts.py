"""Totals kept by signed changes against counting the current documents afresh."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tidewater.llm.token_counts import commit, corpus_token_totals, count_tokens, signed_changes, totals


def test_changes_equal_a_fresh_count(spark, scratch_dir):
    def counted(rows):
        return count_tokens(spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string"))

    first = [(1, "a b c", "web", "en"), (2, None, "web", None), (3, "hello there", None, "de"), (4, "gone", "old", "en")]
    second = [(1, "a b c", "web", "en"), (2, "now with text", "web", None), (3, "hello there", "moved", "de"), (5, "new", "web", "en")]
    store = f"{scratch_dir}/totals"
    commit(signed_changes(counted(first).limit(0), counted(first)), store, "day 1")
    for _ in range(2):  # committed twice, as after a retry
        commit(signed_changes(counted(first), counted(second)), store, "day 2")
    fresh = Counter()
    for r in counted(second).collect():
        fresh[r.source, r.lang, "documents"] += 1
        fresh[r.source, r.lang, "tokens"] += r.tokens
    got = Counter()
    for r in totals(spark, store).collect():
        got[r.source, r.lang, "documents"], got[r.source, r.lang, "tokens"] = r.documents, r.tokens
    assert +got == +fresh and got["web", "en", "documents"] == 2


def test_corpus_totals_hold_every_document(spark, scratch_dir):
    rows = [(i, f"text number {i % 30}", "first" if i < 30 else "copies", "en") for i in range(60)] + [(None, "no id", None, None), (90, None, "first", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    fresh = count_tokens(docs).groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.sum("tokens")).collect()
    assert {tuple(r) for r in corpus_token_totals(spark, scratch_dir).collect()} == {tuple(r) for r in fresh}
