"""Resampling towards a target against counting every n-gram's text."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from tidewater.llm import resampling
from tidewater.llm.resampling import ngram_buckets, resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return crc32(feature.encode()) % 10_000


def direct(rows, target, percent):
    """Every n-gram spelled out and hashed by itself."""
    s = Counter(bucket(f) for _, t in rows for f in features(t)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 10_000) / ((s[b] + 1) * (sum(t.values()) + 10_000))))
    out = {}
    for d, text in rows:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{d}".encode()).hexdigest()[:8], 16)
        out[d] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)]
    order = sorted((-x[2], d) for d, x in out.items() if x[4] >= 20)
    for rank, (_, d) in enumerate(order[:len(order) * percent // 100], 1):
        out[d][3] = rank
    return {d: tuple(x[:4]) for d, x in out.items()}


def test_matches_spelled_out_ngrams(documents, spark, monkeypatch):
    monkeypatch.setattr(resampling, "AT_ONCE", 1000)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice(["a", "B", "é", "7", "ß", "漢", " "]) for _ in range(rng.choice([1, 2, 3, 90])))
    rows = [(i, rng.choice([" ", ", ", "\n", "_-"]).join(word() for _ in range(rng.randrange(0, 60)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "--- !"), (203, "Aa b " * 4000), (204, "x" * 70_000)] + [(i, rows[3][1]) for i in range(210, 230)]
    target = [rows[5][1], None, rows[6][1]]
    got = resample(documents(rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=30).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == direct(rows, target, 30)
    assert len(got) == len(rows)


def test_crc_of_every_ngram():
    texts = ["One, two  THREE four".encode(), None, "é one".encode()]
    counts, parts = ngram_buckets(texts, buckets=1 << 32 - 1)
    found = Counter((int(o), int(b)) for owners, buckets in parts for o, b in zip(owners, buckets))
    assert counts.tolist() == [4, 0, 2]
    assert found == Counter((i, crc32(f.encode()) % (1 << 31)) for i, t in enumerate(texts) for f in features(t and t.decode())[1])


def test_prefers_texts_like_the_target(documents, spark):
    rng = random.Random(1)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(2)) for _ in range(60))
    rows = [(i, text("xyz" if i % 10 == 0 else "abcdefgh")) for i in range(400)]
    target = spark.createDataFrame([(text("xyz"),) for _ in range(20)], "text string")
    drawn = [r.doc_id for r in resample(documents(rows), target, percent=10).where("rank is not null").collect()]
    assert len(drawn) == 40 and all(d % 10 == 0 for d in drawn)


def test_odd_tables(documents, spark):
    target = spark.createDataFrame([], "text string")
    assert resample(documents([]), target).count() == 0
    long = "a b " * 20
    rows = documents([(None, long), (1, long), (1, long), (2, "a")]).selectExpr("*", "'x' as rank", "'y' as lang", "1 as _part")
    got = resample(rows, target, percent=100).collect()
    assert sorted((r.doc_id or 0, r.rank or 0, r.lang) for r in got) == [(0, 0, "y"), (1, 1, "y"), (1, 2, "y"), (2, 0, "y")]
    assert [r.score for r in got if r.doc_id is None] == [None]
