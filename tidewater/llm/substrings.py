"""Removal of passages that repeat across documents.

Every window of ``window`` consecutive words is hashed (Rabin-Karp over word
codes) and the documents holding it are compared: all but the one with the
smallest id lose the words the window covers.  Windows that touch merge into
maximal removal intervals.

The windows of a corpus outnumber its words' documents by hundreds, so they
travel packed: a task sends one row per hash range with its window hashes,
documents and places as byte planes.  Copies met within a slice of texts are
settled there and go straight to the block of their document, so a passage
that a third of all documents share reaches its hash range once per slice, not
once per document.

Ranges come from a second hash.  Windows are equal when both agree, and there
are more ranges in a larger corpus, so chance matches stay below one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import partitions, stored
from tidewater.llm.words import mix, runs, text_slices, word_codes
from tidewater.operators.joins import join_dimension
from tidewater.sources.tables import read_table

#: Shortest repeated passage, in words.
WINDOW = 13
#: Text bytes whose windows one hash range holds, which bounds a task's memory.
RANGE_BYTES = 4_000_000
_RANGE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

_PACKED = "bucket int, hashes binary, docs binary, places binary"


def _pack(values: np.ndarray) -> bytes:
    """Differences as byte planes: nearly all planes are zeros, which the shuffle's codec removes."""
    steps = np.diff(values, prepend=0).astype("<i8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<i8").ravel())


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack(x) for x in column.to_pylist()] or [np.empty(0, np.int64)])


def _smallest_holder(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window, the smallest document id among the windows of equal hash."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    smallest = np.minimum.reduceat(docs[order], first)
    holder = np.empty(len(docs), np.int64)
    holder[order] = np.repeat(smallest, np.diff(first, append=len(docs)))
    return holder


def _deal(numbers: np.ndarray, count: int):
    """The rows of each number below ``count`` that occurs."""
    order = np.argsort(numbers, kind="stable")
    cuts = np.searchsorted(numbers[order], np.arange(count + 1))
    return [(int(n), order[cuts[n]:cuts[n + 1]]) for n in np.flatnonzero(np.diff(cuts))]


def _block(docs: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(docs.astype(np.uint64)) % np.uint64(blocks)).astype(np.int64)


def _hash_windows(window: int, buckets: int):
    """Windows by hash range; those known to repeat have no hashes and go by the block of their document."""
    def rows(parts, docs, places, hashes=None):
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in parts], pa.int32()), pa.array([None if hashes is None else hashes[p].tobytes() for _, p in parts], pa.binary())]
            + [pa.array([_pack(x[p]) for _, p in parts], pa.binary()) for x in (docs, places)], names=["bucket", "hashes", "docs", "places"])

    def hash_batches(batches):
        for piece, texts in text_slices(batches):
            codes, begins = word_codes(texts)
            counts = np.diff(begins)
            hashes = runs(codes, window)
            ids = np.repeat(np.asarray(piece.column("doc"), np.int64), counts)[:len(hashes)]
            places = (np.arange(len(codes)) - np.repeat(begins[:-1], counts))[:len(hashes)]
            whole = np.flatnonzero(places + window <= np.repeat(counts, counts)[:len(hashes)])
            if not len(whole):
                continue
            bucket = (runs(codes, window, _RANGE_BASE)[whole] % np.uint64(buckets)).astype(np.int64)
            hashes, docs, places = hashes[whole], ids[whole], places[whole]
            first = docs == _smallest_holder(hashes, docs)
            yield rows(_deal(bucket[first], buckets), docs[first], places[first], hashes[first])
            if not first.all():
                docs, places = docs[~first], places[~first]
                yield rows(_deal(_block(docs, buckets), buckets), docs, places)
    return hash_batches


def _settle_windows(blocks: int):
    """Windows of one hash range: keep those that a smaller document holds too, by block of documents."""
    def settle(table: pa.Table) -> pa.Table:
        asked, known = table.filter(table["hashes"].is_valid()), table.filter(table["hashes"].is_null())
        hashes = np.frombuffer(b"".join(asked["hashes"].to_pylist()), np.uint64)
        docs, places = _unpack_all(asked["docs"]), _unpack_all(asked["places"])
        if len(hashes):
            again = docs > _smallest_holder(hashes, docs)
            docs, places = docs[again], places[again]
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        parts = _deal(_block(docs, blocks), blocks)
        return pa.table({"block": pa.array([b for b, _ in parts] + known["bucket"].to_pylist(), pa.int32()),
                         "docs": pa.array([_pack(docs[p]) for _, p in parts] + known["docs"].to_pylist(), pa.binary()),
                         "places": pa.array([_pack(places[p]) for _, p in parts] + known["places"].to_pylist(), pa.binary())})
    return settle


def _merge_windows(window: int):
    """Windows of one block of documents: merge those that overlap or touch into intervals."""
    def merge(table: pa.Table) -> pa.Table:
        docs, places = _unpack_all(table["docs"]), _unpack_all(table["places"])
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        new_doc = np.diff(docs, prepend=docs[0] - 1) != 0
        first = np.flatnonzero(new_doc | (np.diff(places, prepend=0) > window))
        last = np.append(first[1:], len(docs)) - 1
        starts, ends = places[first], places[last] + window
        begins = np.flatnonzero(new_doc[first])
        offsets = pa.array(np.append(begins, len(first)), pa.int32())
        return pa.table({"doc": docs[first][begins],
                         "starts": pa.ListArray.from_arrays(offsets, pa.array(starts, pa.int64())),
                         "ends": pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int64()))})
    return merge


def repeated_intervals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """Maximal runs of repeated words: ``doc``, ``starts`` and ``ends`` (word
    places from 0, ends exclusive), one row per document that has any.

    A word is repeated when a window covering it also occurs in a document
    with a smaller id.  Ids are whole numbers; rows without an id or text
    take no part.  Rows that share an id count as copies of one document.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")).where(
        F.col("doc").isNotNull() & F.col("text").isNotNull())
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(partitions(docs), -(-size // RANGE_BYTES))
    return (texts.mapInArrow(_hash_windows(window, buckets), _PACKED)
            .groupBy("bucket").applyInArrow(_settle_windows(buckets), "block int, docs binary, places binary")
            .groupBy("block").applyInArrow(_merge_windows(window),
                                           "doc bigint, starts array<bigint>, ends array<bigint>"))


def _cut(layout: bool):
    def cut(batches):
        for piece, texts in text_slices(batches, "_text"):
            total, removed, kept = [], [], []
            for text, starts, ends in zip(texts, piece.column("starts").to_pylist(), piece.column("ends").to_pylist()):
                words = (text or b"").split()
                total.append(len(words))
                for start, end in zip(reversed(starts or []), reversed(ends or [])):
                    del words[start:end]
                removed.append(total[-1] - len(words))
                kept.append(text if layout and not starts else b" ".join(words))
            out = piece.drop_columns(["_text", "starts", "ends"])
            for name, values, kind in (("n_words", total, pa.int64()), ("n_removed", removed, pa.int64()),
                                       ("kept_text", kept, pa.binary())):
                array = pa.array(values, kind)
                out = out.append_column(name, array.cast(pa.string()) if name == "kept_text" else array)
            yield out
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, layout: bool = False) -> DataFrame:
    """``docs`` without ``text_col``, plus ``n_words``, ``n_removed`` and
    ``kept_text``: the words left, joined by single spaces.

    Every row of ``docs`` comes back once.  A null text has no words and
    leaves an empty text; a row without an id keeps all its words.  With
    ``layout`` a text that loses nothing stays as it is, null included.  Columns
    of ``docs`` named like a result column are replaced by it.
    """
    intervals = stored(repeated_intervals(docs, id_col, text_col, window), "repeated-intervals")
    keep = [c for c in docs.columns
            if c not in (text_col, "n_words", "n_removed", "kept_text", "starts", "ends", "_text", "_doc")]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("_text"),
                       F.col(id_col).cast("bigint").alias("_doc"))
    marked = join_dimension(rows, intervals.withColumnRenamed("doc", "_doc"), ["_doc"], "left").drop("_doc")
    schema = marked.drop("_text", "starts", "ends").select(
        "*", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"),
        F.lit(None).cast("string").alias("kept_text")).schema
    return marked.mapInArrow(_cut(layout), schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
