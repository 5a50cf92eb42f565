"""Licence phrases against a direct search of each text."""

from __future__ import annotations

import random
import re

from tidewater.llm.licenses import BASE_PHRASES, OTHER_PHRASES, WORDINGS, license_report


def direct(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, p) for p in BASE_PHRASES | OTHER_PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    base = [i for i, p in places if p in BASE_PHRASES]
    return (len(words), len(base), min(base, default=None), max(base, default=None),
            ",".join(sorted({BASE_PHRASES[p] for _, p in places if p in BASE_PHRASES})),
            ",".join(sorted({(BASE_PHRASES | OTHER_PHRASES)[p] for _, p in places})))


def test_matches_direct_search(documents):
    rng = random.Random(2)
    parts = ["GNU", "General", "Public", "license", "apache", "CC", "by", "nc", "MIT", "é", "word", "2", "version", "3", *BASE_PHRASES, *OTHER_PHRASES]
    rows = [(i, rng.choice(["", "--", "("]) + rng.choice([" ", ", ", "\n-"]).join(rng.choices(parts, k=rng.randrange(30)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "..."), (903, "mit license " * 3000), (904, "MİT LICENSE mit license")]
    got = license_report(documents(rows)).collect()
    assert {r.doc: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got} == {i: direct(t) for i, t in rows}
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in got)


def test_empty_and_repeated_rows(documents):
    assert license_report(documents([])).count() == 0
    assert [r.n_base for r in license_report(documents([(1, "mit license")] * 3)).collect()] == [1, 1, 1]


def test_terms_without_the_name_of_their_licence(documents):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer."""
    texts = [f"some words first {mit}, and more", bsd, mit.replace("free of charge", "for a fee"), f"{bsd} {mit}",
             " ".join(sorted(mit.split())), "Permission is hereby granted, free of charge, to park here.", *(w.text for w in WORDINGS)]
    got = {r.doc: (r.labels, r.n_base) for r in license_report(documents([*enumerate(texts)] + [(i, "plain") for i in range(100, 200)])).collect()}
    assert [got[i] for i in range(len(texts))] == [(x, 0) for x in ["mit", "bsd", "", "bsd,mit", "", "", *(w.label for w in WORDINGS)]]
