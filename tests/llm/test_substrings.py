"""Removal of repeated passages against a direct search, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from tidewater.llm.substrings import _hash_windows, _unpack, document_repeats, remove_repeats


def direct(rows, window):
    """Every window of every text looked up in all texts with a smaller id."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    out = {}
    for d, w in words.items():
        earlier = {tuple(v[i:i + window]) for e, v in words.items() if e < d for i in range(len(v) - window + 1)}
        gone = {i + j for i in range(len(w) - window + 1) if tuple(w[i:i + window]) in earlier for j in range(window)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def found(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_matches_direct_search(documents):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(9)]
    rows = [(i, None if i == 7 else "") for i in (7, 8)]
    for i in range(10, 70):
        words = [rng.choice("abc") for _ in range(rng.randrange(0, 40))]
        if i % 3 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        rows.append((i, rng.choice([" ", "\n", "\t \x0b"]).join(words)))
    rows += [(100, "é x " * 12), (101, "é x " * 12), (102, "word " * 3000)]
    assert found(remove_repeats(documents(rows), window=4)) == direct(rows, 4)


def test_empty_table_and_clashing_columns(documents):
    assert remove_repeats(documents([])).count() == 0
    clash = documents([(1, "a b c d"), (2, "a b c d")]).selectExpr("doc_id", "text", "'x' as starts", "7 as n_words", "'y' as doc")
    assert found(remove_repeats(clash, window=3)) == {1: (4, 0, "a b c d"), 2: (4, 4, "")}


def test_rows_without_an_id_and_repeated_rows_stay(documents):
    rows = [(None, "a b c"), (1, "a b c"), (2, "a b c"), (2, "a b c")]
    got = sorted(((r.doc_id or 0, r.n_removed) for r in remove_repeats(documents(rows), window=2).collect()))
    assert got == [(0, 0), (1, 0), (2, 3), (2, 3)]


def test_a_passage_in_every_document_does_not_fill_one_range():
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{passage} own{i}".encode() for i in range(4000)]
    sent = list(_hash_windows(13, 50)(iter([pa.RecordBatch.from_pydict({"doc": list(range(4000)), "text": pa.array(texts).cast(pa.string())})])))
    held = np.zeros(50, int)
    for r in pa.Table.from_batches(sent).to_pylist():
        held[r["bucket"]] += len(_unpack(r["docs"]))
    assert held.sum() == 4000 * 19 and held.max() < 2 * held.mean()


def test_documents_report(spark, scratch_dir):
    long = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"a  {long}"), (2, f"{long} é"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, document_repeats(spark, scratch_dir).collect())) == [
        (1, 21, 0, digest(f"a {long}")), (2, 21, 20, digest("é")), (3, 0, 0, digest(""))]
