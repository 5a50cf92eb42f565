"""Mixing sources to target weights under a word budget.

Each document gets a hash; a source's documents below a hash threshold are
taken once more than the others.  The threshold is found from histograms:
words are summed by source and hash bucket, the bucket in which the budget
runs out is cut into finer buckets, and so on until it holds one hash.  Only
sums move, nothing is sorted, and a larger budget always takes a superset of
what a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.operators.joins import join_dimension
from tidewater.sources.tables import read_table

#: Sources in code point order, null last, get these weights in turn.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and the most a source may be repeated.
BUDGET, MOST_REPEATS = 1.5, 2.0
#: Hash bits settled by each histogram, and the number of histograms.
LEVEL_BITS, LEVELS = 12, 4


def word_count(text):
    """Words of a text column, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``sizes`` (``source_key``, ``source``, ``source_size``) with the words each source should give.

    The budget is shared by weight.  A source cannot give more than
    ``most_repeats`` times its size; what it cannot give is shared among the
    others.  That fixed point is found in one pass over the sources in the
    order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy("reach", "source_key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("reach", F.col("limit") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(budget)))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                        / F.sum("weight").over(rest))
            .withColumn("level", F.max(F.when(F.col("level") < F.col("reach"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("level").isNull(), F.col("limit"))
                        .otherwise(F.least("limit", F.col("level") * F.col("weight"))))
            .select("source_key", "source_size", "target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Hash threshold of each source: documents below it are taken once more."""
    open_ = targets.select(
        "source_key", F.col("target").alias("left"), "source_size",
        F.lit(0).cast("bigint").alias("prefix")).withColumn(
        "left", F.when(F.col("source_size") > 0, F.col("left") - F.floor(F.col("left") / F.col("source_size")) * F.col("source_size"))
        .otherwise(0.0)).drop("source_size")
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = join_dimension(sized, open_, ["source_key"]).where(
            F.shiftright("place", shift + LEVEL_BITS) == F.col("prefix"))
        sums = inside.groupBy("source_key", "left", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source_key").orderBy("bucket")
        # The bucket in which the budget runs out: the last one that begins within it.
        edge = (sums.withColumn("before", F.sum("words").over(upto) - F.col("words"))
                .where(F.col("before") <= F.col("left"))
                .groupBy("source_key").agg(F.max(F.struct("bucket", "before", "left", "words")).alias("e")))
        open_ = stored(edge.select("source_key", (F.col("e.left") - F.col("e.before")).alias("left"),
                                   F.col("e.bucket").alias("prefix"), F.col("e.words").alias("words")), "mix-thresholds")
        if level < LEVELS:
            open_ = open_.drop("words")
    # One hash is left: take it if that comes nearer to the budget.
    return open_.select("source_key", (F.col("prefix") + (F.col("left") * 2 > F.col("words")).cast("bigint")).alias("threshold"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document: ``doc`` (its id), ``size`` in
    words, ``source_size``, ``target`` and ``repeats``.

    Whole documents are taken, so a source misses its target by half of one
    document at most.  The choice depends on ids alone: reruns agree, and rows
    that share an id are taken together.  A null text has no words; null is a
    source of its own; an empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - LEVEL_BITS * LEVELS)
    sized = stored(docs.select(F.col(id_col).alias("doc"), key.alias("source_key"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), place.alias("place")), "document-sizes")
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, budget, most_repeats), "mix-targets")
    plan = stored(targets.join(_thresholds(sized.where("size > 0"), targets), "source_key", "left"), "mix-plan")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    more = F.coalesce(F.col("place") < F.col("threshold"), F.lit(False)).cast("bigint")
    return join_dimension(sized.drop("source"), plan, ["source_key"]).select(
        "doc", "size", "source_size", "target",
        F.least(whole + more, F.lit(int(most_repeats))).cast("bigint").alias("repeats"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("repeats")).alias("taken"))
