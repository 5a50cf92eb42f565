"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes (documents added, withdrawn or counted anew) becomes signed
sums, which are appended to a store; the totals are the sum over all batches.
A batch that is committed again, after a failure or by a retry, counts once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.pieces import default_model, encode
from tidewater.llm.storage import stored
from tidewater.session import workspace
from tidewater.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """``doc``, ``source``, ``lang``, ``tokenizer`` (the model file's name),
    ``tokens`` and ``digest`` (of the text) for every row; a null text has no tokens."""
    model = model or default_model()
    rows = docs.select(F.col(id_col).alias("doc"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"),
                       F.lit(os.path.splitext(os.path.basename(model))[0]).alias("tokenizer"),
                       F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("digest"), F.col(text_col).alias("text"))
    return encode(rows, model, ids=False).select("doc", *KEYS, F.col("n_pieces").alias("tokens"), "digest")


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the counts ``before`` into ``after``: rows of ``KEYS``,
    ``tokens`` and ``sign``.  A revised document is its old count taken off and
    its new one added; unchanged documents cancel out when summed."""
    part = lambda df, sign: df.select(*KEYS, "tokens", F.lit(sign).alias("sign"))
    return part(after, 1).unionByName(part(before, -1))


def commit(changes: DataFrame, store: str, batch: str) -> None:
    """Append the signed sums of ``changes`` to the store as batch ``batch``.

    Each attempt is marked with an id of its own and its number of rows, so
    readers can pick one complete attempt of each batch.
    """
    sums = stored(changes.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("tokens") * F.col("sign")).alias("tokens"))
                  .where("documents != 0 or tokens != 0"), "token-changes")
    (sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "rows": F.lit(sums.count())})
     .write.mode("append").parquet(store))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``KEYS`` with their ``documents`` and ``tokens`` after all committed batches; groups that are empty again are left out."""
    changes = spark.read.parquet(store)
    complete = (changes.groupBy("batch", "attempt").agg(F.count(F.lit(1)).alias("found"), F.max("rows").alias("rows"))
                .where("found = rows").groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return (changes.join(complete, ["batch", "attempt"], "left_semi").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0"))


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of all documents, reached by changes of every kind.

    A tenth of the documents is imported as drafts, the first half of their
    texts, and revised later; another tenth is withdrawn and added again.
    """
    store = workspace(spark, "token-totals")
    docs = read_table(spark, folder, "documents")
    tenth = F.pmod(F.xxhash64("doc"), F.lit(10))
    counts = stored(count_tokens(docs), "token-counts")
    revised, withdrawn = counts.where(tenth == 0), counts.where(tenth == 1)
    half = F.expr("left(text, cast(length(text) / 2 as int))")
    drafts = stored(count_tokens(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0).withColumn("text", half)), "token-drafts")
    commit(signed_changes(counts.limit(0), counts.where(tenth != 0).unionByName(drafts)), store, "import")
    commit(signed_changes(drafts.unionByName(withdrawn), revised), store, "revise-and-withdraw")
    commit(signed_changes(withdrawn.limit(0), withdrawn), store, "add-again")
    return totals(spark, store)
