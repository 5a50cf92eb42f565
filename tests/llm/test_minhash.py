"""Near-duplicate groups against comparing every pair, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from math import comb

from tidewater.llm.components import components
from tidewater.llm.minhash import MATCHES, POSTED, SHARED, SIGNATURE, near_duplicates


def direct(rows, words, similarity=0.8):
    sets = {}
    for d, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[d] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    root = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 100 * similarity * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {d: low if r == high else r for d, r in root.items()}
    return {d: (len(sets[d]), root[d]) for d in sets}


def found(df):
    return {r.doc: (r.n_shingles, r.root) for r in df.collect()}


def test_matches_comparing_every_pair(documents):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one two"), (4, "One TWO"), (5, "É x y z a"), (6, "é x y z a")]
    for group in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([8, 60, 200]))]
        for copy in range(rng.choice([1, 2, 30])):
            words = list(base)
            for _ in range(rng.randrange(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
            rows.append((len(rows) + 100, " ".join(words)))
    assert found(near_duplicates(documents(rows), words=4)) == direct(rows, 4)


def test_long_posting_lists_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr("tidewater.llm.minhash.BLOCK", 7)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[:50] + [f"v{i}"] + base[50:])) for i in range(60)]
    assert {r for _, r in found(near_duplicates(documents(rows))).values()} == {0}


def test_empty_and_repeated_rows(documents):
    assert near_duplicates(documents([])).count() == 0
    rows = [(2, "a b c d e f")] * 3 + [(1, "a b c d e f"), (None, "a b c d e f")]
    got = sorted((r.doc, r.root) for r in near_duplicates(documents(rows)).collect())
    assert got == [(1, 1), (2, 1), (2, 1), (2, 1)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (140, 129)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {140: 100}


def test_links_at_the_threshold_are_hardly_ever_missed():
    """Chance that two sets of similarity 0.8 agree in too few coordinates to be compared."""
    below = lambda n, least: sum(comb(n, i) * 0.8 ** i * 0.2 ** (n - i) for i in range(least))
    assert below(POSTED, SHARED) + below(SIGNATURE, MATCHES) < 2e-8
