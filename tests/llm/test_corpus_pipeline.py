"""The stages on documents made up for the test, and end to end on stored tables."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tidewater.llm.pieces import decode


def test_stages_take_effect_and_keep_clean_documents(spark, scratch_dir):
    essay = [f"word{i}" for i in range(300)]
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = {i: f"Clean  text\nnumber {i} " + " ".join(f"t{i}x{j}" for j in range(40)) for i in [*range(20), *range(100, 180)]}
    texts |= {i: f"you dimwit number{i} " + " ".join(f"b{i}x{j}" for j in range(9)) for i in range(20, 40)}
    texts |= {50: " ".join(essay), 51: " ".join(essay[:150] + ["changed"] + essay[151:]), 52: None, 53: ""}
    texts |= {60: f"{passage} first", 61: f"second starts here and goes on for a while {passage} then ends with other words "}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(i, int(20 <= i < 40)) for i in [*range(40), *range(100, 180)]], "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, scratch_dir)
    assert {r.doc_id for r in clean.collect()} == set(texts) - set(range(20, 40))
    single = stages["near_duplicates"](spark, clean, scratch_dir)
    assert {r.doc_id for r in single.collect()} == set(texts) - set(range(20, 40)) - {51}
    cut = {r.doc_id: r for r in stages["repeated_passages"](spark, single, scratch_dir).collect()}
    assert cut[61].text == "second starts here and goes on for a while then ends with other words" and cut[61].n_chars == len(cut[61].text)
    assert all(cut[i].text == texts[i] for i in cut if i != 61)


def test_runs_end_to_end(spark, data_dir):
    out = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_pieces", "piece_ids"]
    assert out.count() > 50 and decode(out).where("decoded != text").count() == 0


COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_rows_without_an_id_or_with_the_same_one_are_documents_like_others(spark, scratch_dir):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(None, text(i)) for i in range(20)] + [(7, text(i)) for i in range(20, 26)] + [(8, text(0)), (9, text(20)), (7, None)]
    spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in rows], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    single = stages["near_duplicates"](spark, docs, scratch_dir)
    assert Counter(r.text for r in single.collect()) == Counter({t for _, t in rows})
    assert Counter(r.text for r in stages["repeated_passages"](spark, docs, scratch_dir).collect()).total() == len(rows)
    # One source alone gives 150% of its words: every text once or twice.
    mixed = Counter((r.doc_id, r.text) for r in stages["source_mix"](spark, docs, scratch_dir).collect() if r.text)
    given = Counter((d, t) for d, t in rows if t)
    assert set(mixed) == set(given) and all(given[k] <= n <= 2 * given[k] for k, n in mixed.items())
    assert abs(mixed.total() - 1.5 * given.total()) <= 1


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
