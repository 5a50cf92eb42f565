"""Licence notices in texts, found through a positional index of rare words.

Every licence phrase is a template of words at relative positions.  Of a text
only the words that occur in some template are kept, with their positions.
Each template is looked up under its rarest word (highest inverse document
frequency over the whole corpus); such a hit fixes where the phrase would
start, and the other words must stand at their places from there.

Licence terms that do not name their licence are found by their wording.  Each
text's rarest licence words are looked up in every wording and fix where it
would start; enough of its words must stand near their places from there, and
its key phrases must be complete.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.operators.joins import join_dimension
from tidewater.sources.tables import read_table

#: Base phrases and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Phrases that name a version or another licence; each holds its mandatory words in full.
OTHER_PHRASES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-attribution",
}


class Wording(NamedTuple):
    """A passage of licence terms and the phrases in it that must not be missing."""
    label: str
    text: str
    keys: tuple[str, ...]


WORDINGS = [
    Wording("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the rights "
            "to use copy modify merge publish distribute sublicense and or sell copies of the software",
            ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Wording("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met redistributions of source code must retain the above copyright notice this list of "
            "conditions and the following disclaimer",
            ("redistribution and use in source and binary forms", "source code must retain the above copyright notice")),
    Wording("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies",
            ("purpose with or without fee is hereby granted", "permission notice appear in all copies")),
    Wording("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to "
            "alter it and redistribute it freely subject to the following restrictions",
            ("permission is granted to anyone to use this software", "alter it and redistribute it freely")),
    Wording("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify "
            "publish use compile sell or distribute this software either in source code form or as a compiled binary",
            ("free and unencumbered software released into the public domain",)),
    Wording("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
            "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
            "transmit the software",
            ("person or organization obtaining a copy", "reproduce display distribute execute and transmit the software")),
    Wording("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable "
            "copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and distribute "
            "the work and such derivative works in source or object form",
            ("contributor hereby grants to you a perpetual worldwide", "derivative works in source or object form")),
    Wording("gpl", "verbatim copies of the program s source code as you receive it in any medium provided that you conspicuously and "
            "appropriately publish on each copy an appropriate copyright notice",
            ("verbatim copies of the program s source code as you receive it", "conspicuously and appropriately publish on each copy")),
]
#: Words too common to look up; their places in a wording stay free.
SMALL_WORDS = frozenset("a all an and any are as by each for in is it no of on or s such that the this to use with you".split())
#: Rarest words of a text that are looked up in each wording, so that one licence does not hide another.
RAREST = 8
#: Words by which parts of a wording may be shifted, and the share of its words that must be there.
SHIFT, SHARE = 16, 0.6
#: Every byte that is not part of a word once A-Z is folded.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(phrase, label, phrase in BASE_PHRASES, word, at, len(phrase.split()))
            for phrase, label in (BASE_PHRASES | OTHER_PHRASES).items() for at, word in enumerate(phrase.split())]
    for key in sorted({k for w in WORDINGS for k in w.keys}):
        words = _places(key)
        rows += [(key, None, False, word, at, len(words)) for at, word in words]
    return spark.createDataFrame(rows, "phrase string, label string, base boolean, word string, at int, length int")


def _places(text: str) -> list[tuple[int, str]]:
    return [(at, word) for at, word in enumerate(text.split()) if word not in SMALL_WORDS]


def _find_wordings(hits: DataFrame, idf: DataFrame, keys: DataFrame) -> DataFrame:
    """Places of whole wordings among the licence words ``hits``, given each
    word's ``idf`` and the places of key phrases."""
    spark = hits.sparkSession
    index = spark.createDataFrame([(n, word, at) for n, w in enumerate(WORDINGS) for at, word in _places(w.text)], "wording int, word string, at int")
    parts = spark.createDataFrame([(n, key, f" {w.text} ".split(f" {key} ")[0].count(" ")) for n, w in enumerate(WORDINGS) for key in w.keys],
                                  "wording int, phrase string, at int")
    needed = spark.createDataFrame([(n, w.label, " ".join(w.text.split()[:8]), len(_places(w.text)), len(w.keys)) for n, w in enumerate(WORDINGS)],
                                   "wording int, label string, opening string, n_words int, n_keys int")
    # Windows overlap by half, so words shifted by up to SHIFT share one.
    window = lambda start: F.explode(F.array(F.floor(start / SHIFT), F.floor(start / SHIFT) + 1)).alias("window")
    place = ["doc", "wording", "window"]
    rarest = (hits.select("doc", "word").distinct().join(F.broadcast(index.select("wording", "word").distinct().join(idf, "word")), "word")
              .groupBy("doc", "wording")
              .agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("idf")).alias("order"), "word"))), 1, RAREST).alias("rare"))
              .select("doc", "wording", F.explode("rare.word").alias("word")))
    placed = hits.join(F.broadcast(index), "word").select("doc", "word", "wording", "at", window(F.col("place") - F.col("at")))
    looked_up = placed.join(rarest, ["doc", "wording", "word"], "left_semi").select(place).distinct()
    aligned = placed.join(looked_up, place, "left_semi").groupBy(place).agg(F.count_distinct("at").alias("words"))
    start = F.col("start") - F.col("at")
    complete = (keys.join(F.broadcast(parts), "phrase").select("doc", "wording", "phrase", "idf", start.alias("start"), window(start))
                .groupBy(place).agg(F.count_distinct("phrase").alias("keys"), F.min("start").alias("start"), F.max("idf").alias("idf")))
    return (aligned.join(complete, place).join(F.broadcast(needed), "wording")
            .where((F.col("words") >= SHARE * F.col("n_words")) & (F.col("keys") == F.col("n_keys")))
            .groupBy("doc", F.col("opening").alias("phrase"), "label", F.lit(False).alias("base"), "start").agg(F.max("idf").alias("idf")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The places of licence phrases, and the size of every document.

    The first table has a row per place: ``doc``, ``phrase`` (of a wording, its opening), ``label``,
    ``base``, ``start`` (in words from 0) and ``idf``, the summed rarity of the
    phrase's words.  The second has ``doc`` and ``n_words`` for every row of
    ``docs``; a null text has none.  Rows that share an id must share the text.
    """
    spark = docs.sparkSession
    templates = _templates(spark)
    vocabulary = sorted({w for p in BASE_PHRASES | OTHER_PHRASES for w in p.split()} | {word for w in WORDINGS for _, word in _places(w.text)})
    folded = F.translate(F.coalesce(F.col(text_col), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(F.regexp_replace(folded, f"^{_GAPS}|{_GAPS}$", ""), _GAPS)
    found = F.filter(F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("place"), w.alias("word")))),
                     lambda hit: hit.isNotNull())
    scanned = stored(docs.select(F.col(id_col).alias("doc"), words.alias("words")).select(
        "doc", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).cast("bigint").alias("n_words"),
        found.alias("hits")), "licence-words")

    hits = scanned.where(F.size("hits") > 0).dropDuplicates(["doc"]).select("doc", F.explode("hits").alias("hit")).select("doc", "hit.*")
    holders = (scanned.select(F.explode(F.array_distinct(F.col("hits.word"))).alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("texts")))
    total = scanned.count()
    idf = F.log(F.lit(total + 1.0) / (F.coalesce("texts", F.lit(0)) + 1))
    rarity = templates.join(holders, "word", "left").withColumn("idf", idf)
    anchors = rarity.groupBy("phrase").agg(F.max_by(F.struct("word", "at"), F.struct("idf", "at")).alias("rare"))
    starts = (hits.join(F.broadcast(anchors.select("phrase", "rare.*")), "word")
              .select("doc", "phrase", (F.col("place") - F.col("at")).cast("bigint").alias("start")))
    placed = (hits.join(F.broadcast(rarity), "word")
              .select("doc", "phrase", (F.col("place") - F.col("at")).cast("bigint").alias("start"), "label", "base", "length", "idf"))
    matched = stored(placed.join(starts, ["doc", "phrase", "start"], "left_semi")
               .groupBy("doc", "phrase", "label", "base", "start", "length")
               .agg(F.count(F.lit(1)).alias("words"), F.sum("idf").alias("idf"))
               .where("words = length").drop("words", "length"), "licence-phrases")
    wordings = _find_wordings(hits, holders.select("word", idf.alias("idf")), matched.where("label is null"))
    return matched.where("label is not null").unionByName(wordings), scanned.select("doc", "n_words")


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc``, ``n_words``, how often base phrases occur
    (``n_base``) and where first and last, ``base_labels``, ``labels`` (both
    sorted and joined by commas, empty without any) and ``score``, which
    approaches 1 with the rarity of the phrases found and is 0 without any."""
    places, sizes = find_licenses(docs, id_col, text_col)
    base = F.when(F.col("base"), F.col("start"))
    labels = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    summary = stored(places.groupBy("doc").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        labels(F.when(F.col("base"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"),
        (1 - F.exp(-F.max("idf"))).alias("score")), "licence-places")
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return join_dimension(sizes, summary, ["doc"], "left").na.fill(none)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    return license_report(read_table(spark, folder, "documents")).withColumnRenamed("doc", "doc_id")
