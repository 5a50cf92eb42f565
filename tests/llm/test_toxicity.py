"""Toxicity lexicon and scores; insults and texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.llm.toxicity import FuzzyLexicon, Term, document_toxicity, held_out, learn_lexicon, score_texts


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_edit_distances():
    terms = ["rubbish", "dimwit", "dunce", "oaf", "blatherskite"]
    lexicon = FuzzyLexicon([Term(t, True, 1.0) for t in terms] + [Term("zorg", False, 0.9)])
    rng = random.Random(1)
    for _ in range(4000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(1, len(word) + 1)
            word[at:at + rng.randrange(2)] = rng.choice(["", "a", "t", "i"])
        word = "".join(word)
        near = [distance(word[1:], t[1:]) for t in terms if word[0] == t[0] and
                distance(word[1:], t[1:]) <= (2 if len(t) >= 10 else 1 if len(t) >= 5 else 0)]
        assert lexicon.weight(word) == (0 if not near else {0: 1.0, 1: 0.6, 2: 0.45}[min(near)]), word
    assert lexicon.weight("zorgish") == 0.9 and lexicon.weight("zor") == 0


def test_quotation_is_not_abuse(spark):
    terms = [Term("dimwit", True, 0.95), Term("rubbish", True, 0.95)]
    texts = ["You DIMWIT!", 'The word "dimwit" is old.', "dimwti rubish rubbissh", "A fine day.", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("toxicity", F.lit("x"))
    scores = {r.doc_id: r.toxicity for r in score_texts(rows, terms).collect()}
    assert scores[0] > 0.9 and scores[1] < 0.5 and scores[2] > 0.5 and scores[3] == scores[4] == scores[5] < 0.1


def test_learns_terms_and_tolerates_missing_labels(spark):
    rows = [(i, f"plain text number{i} here " + ("dimwit " if i % 5 == 0 else "") + f"zorg{i} " * (i % 7 == 0), int(i % 5 == 0 or i % 7 == 0))
            for i in range(300)] + [(900, None, 1), (901, "dimwit", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    terms = learn_lexicon(df.drop("toxic"), df.drop("text"))
    assert {(t.text, t.whole) for t in terms} == {("dimwit", True), ("zorg", False)}
    assert learn_lexicon(df.drop("toxic"), df.drop("text").limit(0)) == []


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    counts = {(r.toxic, r.predicted): r["count"] for r in document_toxicity(spark, folder).where("held_out")
              .join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.9
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.02


def test_one_misspelled_word_is_enough_but_clean_words_are_spared(spark):
    rows = [(i, f"plain text number{i} " + ("you dunce" if i % 5 == 0 else "we dance"), int(i % 5 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    texts = ["you dunse", "you dnce", 'the word "dunse" is old', "they dance", "a fine day"]
    scored = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), learn_lexicon(df.drop("toxic"), df.drop("text")))
    assert [r.toxicity >= 0.5 for r in scored.orderBy("doc_id").collect()] == [True, True, False, False, False]


def test_planted_misspellings_and_clean_texts(spark, data_dir):
    """Insults in stored texts are misspelled for the test by an x after their third letter."""
    folder = str(data_dir / "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    lexicon = learn_lexicon(docs, labels.where(~held_out()))
    insults = r"(?i)\\b(tra|idi|clo|los|mor)(sh|ot|wn|er|on)\\b"
    tested = docs.join(labels.where(held_out()), "doc_id").select("text", "toxic")
    planted = tested.where("toxic = 1").where(F.expr(f"text rlike '{insults}'")).withColumn(
        "text", F.expr(f"regexp_replace(text, '{insults}', concat('$1', 'x', '$2'))"))
    share = lambda df: score_texts(df, lexicon).agg(F.avg((F.col("toxicity") >= 0.5).cast("int"))).first()[0]
    found, false_alarms = share(planted), share(tested.where("toxic = 0"))
    assert found > 0.9 and false_alarms < 0.02, (found, false_alarms)
