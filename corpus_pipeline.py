"""Preparation of a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps with
the columns it was given; the last one adds their encoding.  ``docs`` must be a
stored table: decisions are joined back by the place of each row in it, so rows
without an id, or with the same one, are documents like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import minhash, mixing, pieces, substrings, toxicity
from tidewater.llm.storage import stored
from tidewater.operators.joins import join_dimension
from tidewater.sources.tables import read_table

#: Words that a passage must repeat before it is cut: whole passages, not turns of phrase.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    labels = read_table(spark, folder, "labels").where(~toxicity.held_out()).select("doc_id", "toxic")
    return toxicity.score_texts(docs, toxicity.learn_lexicon(docs, labels)).where("toxicity < 0.5").select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, the place of each row in the stored table."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first in the table, of each group of near copies."""
    rows = _numbered(docs)
    copies = stored(minhash.near_duplicates(rows, "_row").where("doc != root").select(F.col("doc").alias("_row")), "near-copies")
    return join_dimension(rows, copies.withColumn("_copy", F.lit(True)), ["_row"], "left").where("_copy is null").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds too."""
    cut = substrings.remove_repeats(_numbered(docs), "_row", window=PASSAGE_WORDS, layout=True)
    return cut.withColumn("text", F.col("kept_text")).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    ).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = _numbered(docs)
    taken = stored(mixing.mix_sources(rows, "_row").where("repeats > 0").select(F.col("doc").alias("_row"), F.col("repeats").alias("_repeats")), "mix")
    return join_dimension(rows, taken, ["_row"]).withColumn(
        "_repeat", F.explode(F.sequence(F.lit(1), F.col("_repeats").cast("int")))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their piece ids."""
    return pieces.encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_targets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
