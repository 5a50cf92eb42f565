"""Drawing documents that look like a target text collection (importance resampling).

Texts are compared by their n-grams, hashed into buckets.  A document's weight
is how much likelier its n-grams are in the target than among all documents,
and random noise that is fixed by its id turns the highest scores into a
weighted draw without replacement.

An n-gram's hash is the CRC-32 of its text.  Each document is scanned once for
the running CRC after every word.  Bytes in front of an n-gram shift through
the CRC register linearly over GF(2), so the CRC of the text before it, shifted
by the n-gram's length, cancels them out of the CRC of the text up to its end.
"""

from __future__ import annotations

import math
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import partitions, stored
from tidewater.llm.words import text_slices
from tidewater.sources.tables import read_table

#: Longest n-gram in words, and buckets that n-grams are hashed into.
LONGEST, BUCKETS = 3, 10_000
#: Shortest document in words that may be drawn, and how many of a hundred are.
LEAST_WORDS, DRAWN_PERCENT = 20, 5
#: N-grams hashed at once, which bounds memory.
AT_ONCE = 200_000

_POLYNOMIAL = 0xEDB88320
#: A-Z in lower case; white space for every other ASCII byte that is no letter or digit.
_NORMAL = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def _shift_tables() -> np.ndarray:
    """For each k, what each byte of a register becomes after 2**k zero bytes."""
    zero_bit = lambda r: np.where(r & 1, (r >> 1) ^ _POLYNOMIAL, r >> 1)
    by_byte = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        by_byte = zero_bit(by_byte).astype(np.uint32)
    tables = [by_byte]
    for _ in range(31):
        tables.append(_apply(tables[-1], tables[-1]))
    return np.stack(tables)


def _apply(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return table[0][registers & 255] ^ table[1][registers >> 8 & 255] ^ table[2][registers >> 16 & 255] ^ table[3][registers >> 24]


_SHIFTS = _shift_tables()


def shift(registers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC registers after as many zero bytes as ``lengths`` says."""
    registers = registers.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        registers[at] = _apply(_SHIFTS[k], registers[at])
    return registers


def ngram_buckets(texts: list[bytes | None], longest: int = LONGEST, buckets: int = BUCKETS):
    """Each text's number of words, and an iterator over the n-grams of all
    texts: parts of at most ``AT_ONCE``, as numbers of texts (ascending) and buckets."""
    split = [(text or b"").translate(_NORMAL).split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = list(chain.from_iterable(split))
    owners = np.repeat(np.arange(len(texts)), counts)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1)
    upto = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    # The CRC up to an n-gram's first letter: one space more than up to the word before.
    before = shift(upto[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))

    def parts():
        for n in range(1, longest + 1):
            for start in range(0, len(words) - n + 1, AT_ONCE):
                at = np.arange(start, min(start + AT_ONCE, len(words) - n + 1))
                at = at[owners[at] == owners[at + n - 1]]
                size = ends[at + n - 1] - ends[at] + lengths[at]
                yield owners[at], (upto[at + n] ^ shift(before[at], size)) % np.uint32(buckets)

    return counts, parts()


def _count(longest: int, buckets: int):
    """N-grams of a task's texts by bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for _, texts in text_slices(batches, most=AT_ONCE * 5):
            for _, found in ngram_buckets(texts, longest, buckets)[1]:
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "found"])
    return count


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Tasks send a number per bucket, whatever their texts."""
    total = np.zeros(buckets, np.int64)
    found = docs.select(F.col(text_col).alias("text")).where("text is not null").mapInArrow(_count(longest, buckets), "bucket int, found bigint")
    for bucket, n in found.groupBy("bucket").agg(F.sum("found")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def weigh(batches):
        for piece, texts in text_slices(batches, "_text", AT_ONCE * 5):
            features, weights = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            counts, parts = ngram_buckets(texts, longest, len(gains))
            for owners, found in parts:
                first = np.flatnonzero(np.diff(owners, prepend=-1))
                if len(first):
                    features[owners[first]] += np.diff(first, append=len(owners))
                    weights[owners[first]] += np.add.reduceat(gains[found], first)
            out = piece.drop_columns(["_text"])
            for name, values in (("n_words", counts), ("n_features", features), ("weight", weights)):
                out = out.append_column(name, pa.array(values))
            yield out
    return weigh


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
             percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without ``text_col``, with ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``: from 1 in order of the draw, null for documents not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` of a
    hundred are drawn, those with the highest scores, ties to the smaller id.
    A null text has no words.  A row without an id has no score and is never
    drawn; rows that share an id are drawn one by one.  Columns of ``docs``
    named like a result are replaced.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    added = ("n_words", "n_features", "weight", "score", "rank")
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "_text", "_part", *added)], F.col(text_col).alias("_text"))
    zero = F.lit(0).cast("bigint")
    weighed = rows.mapInArrow(_weigh(gains, LONGEST), rows.drop("_text").select("*", *[zero.alias(c) for c in added[:3]]).schema)
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform))).cast("bigint")), "draw-scores")
    enough = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = scored.where(enough).count() * percent // 100

    # Ranks without gathering the table: rows in score order over many tasks, numbered within each.
    order = [F.col("score").desc(), F.col(id_col)]
    dealt = stored(scored.where(enough).repartitionByRange(partitions(docs), *order).withColumn("_part", F.spark_partition_id()), "draw-order")
    before, starts = 0, []
    for r in sorted(dealt.groupBy("_part").count().collect()):
        starts.append((r["_part"], before))
        before += r["count"]
    starts = docs.sparkSession.createDataFrame(starts, "_part int, _before bigint")
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) + F.col("_before")
    ranked = (dealt.join(F.broadcast(starts), "_part").withColumn("rank", place.cast("bigint"))
              .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("_part", "_before"))
    return ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its score, and the rank of those drawn to resemble the benchmark's texts."""
    found = resample(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
