"""Near-duplicate documents by MinHash signatures and an inverted join.

A document's set of word shingles gives ``POSTED`` coordinates, each the
smallest value of the set under one permutation, and a longer, coarser
signature.  Two documents that are similar enough agree in most coordinates,
so they surely share one of the rarest few: each document is posted under
those only (prefix), and coordinate values that a single document holds drop
out.  Within a posting list signatures are compared, each pair only in the
first list it shares (skip), and pairs above the match threshold are
confirmed on the full shingle sets.

Documents with equal sets form one class from the start.  Confirmation stops
as soon as two classes are connected, so a group of many near copies costs
about one comparison per member, and only spanning links leave a task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.storage import stored
from tidewater.llm.words import mix, runs, text_slices, word_codes
from tidewater.operators.joins import join_dimension
from tidewater.sources.tables import read_table

#: Coordinates that may be posted; similar documents agree in at least SHARED of them.
POSTED = 24
#: Two sets of similarity 0.8 agree in fewer than 7 of 24 coordinates once in 100 million cases.
SHARED = 7
#: Coordinates of the comparison signature, and how many must match at similarity 0.8; fewer do once in 30 billion cases.
SIGNATURE, MATCHES = 128, 70
#: Members of a posting list compared in one task; longer lists are cut into pairs of blocks.
BLOCK = 2048
#: Counters that rank coordinate values by how common they are; a fixed number.
COUNTERS = 1 << 16

_ODDS = (mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_set(codes: np.ndarray, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run."""
    return np.unique(runs(codes, min(words, len(codes)))) if len(codes) else codes


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each permutation."""
    low = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 8192):
        low = np.minimum(low, (values[at:at + 8192, None] * _ODDS).min(axis=0))
    return low


def _describe(words: int):
    def describe(batches):
        for piece, texts in text_slices(batches):
            codes, begins = word_codes(texts, lower=True)
            sizes, keys, values, marks = [], [], [], []
            for start, end in zip(begins[:-1], begins[1:]):
                shingles = shingle_set(codes[start:end], words)
                low = _signature(shingles)
                sizes.append(len(shingles))
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                values.append(mix(low[:POSTED].astype(np.uint64) + (np.arange(POSTED, dtype=np.uint64) << np.uint64(32)))
                              .view(np.int64).tolist())
                marks.append(low.astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(values, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                names=["doc", "n_shingles", "set_key", "coordinates", "signature"])
    return describe


def _rarest(counts: np.ndarray):
    """Post each class under its rarest coordinate values, in an order that all classes share."""
    def post(batches):
        for batch in batches:
            values = np.array(batch.column("coordinates").to_pylist(), np.int64).reshape(-1, POSTED)
            common = counts[values & (COUNTERS - 1)]
            order = np.lexsort((values, common), axis=1)[:, :POSTED - SHARED + 1]
            chosen = np.take_along_axis(values, order, 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(chosen.tolist(), pa.list_(pa.int64()))],
                                             names=["doc", "posted"])
    return post


class _Groups:
    """Union of members by position."""

    def __init__(self, count: int):
        self.parent = list(range(count))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def _likely_pairs(table: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of member pairs of two blocks (or of one) whose signatures match often enough
    and whose set sizes allow the similarity, best matches first.  A pair counts only in the
    first of the posting lists that it shares."""
    here = table["value"][0].as_py() if len(table) else 0
    posted = np.array(table["posted"].to_pylist(), np.int64).reshape(len(table), -1)
    marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, SIGNATURE)
    sizes, side = np.asarray(table["n_shingles"]), np.asarray(table["side"])
    same = bool((side == 2).all())
    left = np.flatnonzero(side != 1) if same else np.flatnonzero(side == 0)
    right = left if same else np.flatnonzero(side == 1)
    needed = MATCHES - round(SIGNATURE * (0.8 - similarity))
    found = []
    for i in left:
        others = right[right > i] if same else right
        others = others[np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i])]
        matches = (marks[others] == marks[i]).sum(axis=1)
        others, matches = others[matches >= needed], matches[matches >= needed]
        shared = np.isin(posted[others], posted[i])
        first = np.where(shared, posted[others], np.iinfo(np.int64).max).min(axis=1) == here
        found.append(np.stack([np.full(first.sum(), i), others[first], matches[first]]))
    pairs = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
    pairs = pairs[:, np.argsort(-pairs[2], kind="stable")]
    return pairs[0], pairs[1]


def _with_partner(similarity: float):
    """Members of a cell that have a likely partner in it."""
    def members(table: pa.Table) -> pa.Table:
        a, b = _likely_pairs(table, similarity)
        return table.take(pa.array(np.union1d(a, b).astype(np.int64)))
    return members


def _confirmed(similarity: float):
    """Links of a cell confirmed on full sets, as many as connect its members."""
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        groups, found = _Groups(len(sets)), []
        for i, j in zip(*(x.tolist() for x in _likely_pairs(table, similarity))):
            if groups.find(i) != groups.find(j):
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= round(100 * similarity) * (len(sets[i]) + len(sets[j]) - both):
                    groups.join(i, j)
                    found.append((i, j))
        ids = np.asarray(table["doc"])
        at = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[at[:, 0]], "b": ids[at[:, 1]]})
    return links


def _sets(words: int):
    def sets(batches):
        for piece, texts in text_slices(batches):
            codes, begins = word_codes(texts, lower=True)
            packed = [shingle_set(codes[s:e], words).tobytes() for s, e in zip(begins[:-1], begins[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("doc"), pa.array(packed, pa.binary())], names=["doc", "shingles"])
    return sets


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Group of each document: ``doc``, ``n_shingles`` and ``root``, the
    smallest id reachable over links between documents whose sets of
    ``words``-word shingles have at least ``similarity`` (0.8 to 1) in common.

    Words are split at ASCII white space and A-Z is folded.  A text shorter
    than a shingle is one shingle; a null or empty text has none and is linked
    to nothing.  Rows without an id are left out; rows that share an id must
    share the text.  Ids are whole numbers.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")).where(F.col("doc").isNotNull())
    described = stored(texts.mapInArrow(
        _describe(words), "doc bigint, n_shingles bigint, set_key binary, coordinates array<bigint>, signature binary"), "signatures")
    classes = stored(described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc").alias("doc"), F.count(F.lit(1)).alias("copies"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("coordinates").alias("coordinates"), F.any_value("signature").alias("signature")), "shingle-sets")

    counts = np.zeros(COUNTERS, np.int64)
    for slot, n in (classes.select(F.explode("coordinates").alias("value"))
                    .groupBy(F.col("value").bitwiseAND(F.lit(COUNTERS - 1)).alias("slot")).count().collect()):
        counts[slot] = n
    posted = stored(classes.select("doc", "coordinates").mapInArrow(_rarest(counts), "doc bigint, posted array<bigint>"), "posted")
    postings = posted.select("doc", F.explode("posted").alias("value"))
    lists = postings.groupBy("value").count().where("count > 1")
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("i"), F.greatest("own", other).alias("j"),
        F.when(F.col("own") < other, 0).when(F.col("own") > other, 1).otherwise(2).alias("side")))
    members = (postings.join(lists, "value").withColumn("blocks", F.ceil(F.col("count") / F.lit(BLOCK)))
               .withColumn("own", F.pmod(F.xxhash64("doc"), F.col("blocks")))
               .select("value", "doc", F.explode(cells).alias("at")).select("value", "at.*", "doc")
               .join(posted.join(classes.select("doc", "n_shingles", "signature"), "doc"), "doc")
               .select("value", "i", "j", "side", "doc", "posted", "n_shingles", "signature"))
    likely = stored(members.groupBy("value", "i", "j").applyInArrow(_with_partner(similarity), members.schema), "likely-members")

    involved = likely.select("doc").distinct()
    sets = stored(join_dimension(texts, involved, ["doc"]).dropDuplicates(["doc"])
                  .mapInArrow(_sets(words), "doc bigint, shingles binary"), "shingles")
    links = likely.join(sets, "doc").groupBy("value", "i", "j").applyInArrow(_confirmed(similarity), "a bigint, b bigint")
    roots = components(links)

    regrouped = (classes.select("set_key", "doc", "copies").join(roots.withColumnRenamed("node", "doc"), "doc", "left")
                 .where("copies > 1 or root is not null")
                 .select("set_key", F.coalesce("root", "doc").alias("root")))
    return join_dimension(described.select("doc", "n_shingles", "set_key"), regrouped, ["set_key"], "left").select(
        "doc", "n_shingles", F.coalesce("root", "doc").alias("root"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shingle count, its group of near copies, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, folder, "documents"), words=4)
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("root").alias("component_id"),
                        (F.col("doc") == F.col("root")).alias("kept"))
