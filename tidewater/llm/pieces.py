"""SentencePiece encoding and decoding of whole texts with a BPE model.

A piece never reaches across a space into the next word, so a text is encoded
word by word, and each distinct word of a batch once.  All words of a batch
are merged side by side: every step joins the best adjacent pair of pieces in
each word, found by joining the pairs to the model's table of merges, until no
word has a pair left.
"""

from __future__ import annotations

import heapq
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import text_slices
from tidewater.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words longer than this are merged one by one with a heap, in n log n steps.
LONG_WORD = 64
#: Text bytes encoded at once, which bounds the memory of a task.
SLICE_BYTES = 1_000_000
_NONE = np.iinfo(np.int64).max


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceModel:
    """The pieces of a model file and the merges they allow."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        source = SentencePieceProcessor(model_file=path)
        count = source.get_piece_size()
        self.texts = [source.id_to_piece(i) for i in range(count)]
        special = {i for i in range(count) if source.is_control(i) or source.is_unknown(i) or source.is_byte(i)}
        self.byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.decoded = [b"" if i in special else t.replace(SPACE, " ").encode() for i, t in enumerate(self.texts)]
        for b, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([b])
        ids = {t: i for i, t in enumerate(self.texts) if i not in special}
        self.letters = np.full(0x110000, -1, np.int32)
        for text, i in ids.items():
            if len(text) == 1:
                self.letters[ord(text)] = i
        order = {i: n for n, i in enumerate(sorted(ids.values(), key=lambda i: -source.get_score(i)))}
        scores = np.array([source.get_score(i) for i in range(count)])
        # Pieces of equal score rank equally, so that the leftmost pair goes first.
        self.rank = np.zeros(count, np.int64)
        for i, n in order.items():
            self.rank[i] = n
        ordered = sorted(ids.values(), key=lambda i: -scores[i])
        for before, i in zip(ordered, ordered[1:]):
            if scores[before] == scores[i]:
                self.rank[i] = self.rank[before]
        merges = {ids[t[:k]] * count + ids[t[k:]]: i for t, i in ids.items() for k in range(1, len(t))
                  if t[:k] in ids and t[k:] in ids}
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[p] for p in sorted(merges)], np.int32)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        pair = left.astype(np.int64) * len(self.texts) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], -1)


def _merge_word(model: PieceModel, ids: list[int]) -> list[int]:
    """Pieces of one long word: best pair first, then the leftmost."""
    after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    waiting: list[tuple] = []

    def offer(lefts: list[int]):
        lefts = [i for i in lefts if i >= 0 and after[i] < len(ids)]
        made = model.join(np.array([ids[i] for i in lefts], np.int64), np.array([ids[after[i]] for i in lefts], np.int64))
        for i, piece in zip(lefts, made.tolist()):
            if piece >= 0:
                heapq.heappush(waiting, (int(model.rank[piece]), i, ids[i], ids[after[i]], after[i], piece))

    alive = [True] * len(ids)
    offer(list(range(len(ids))))
    while waiting:
        _, i, left, right, j, piece = heapq.heappop(waiting)
        if alive[i] and j < len(ids) and alive[j] and after[i] == j and (ids[i], ids[j]) == (left, right):
            ids[i], alive[j], after[i] = piece, False, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer([before[i], i])
    return [x for x, kept in zip(ids, alive) if kept]


def _merge_words(model: PieceModel, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the letters ``ids`` of many words at once; returns pieces and their words, in order."""
    def made(at):
        inside = (at >= 0) & (at + 1 < len(ids))
        at = np.where(inside, at, 0)
        follows = np.minimum(at + 1, len(ids) - 1)
        return np.where(inside & (word[at] == word[follows]), model.join(ids[at], ids[follows]), -1)

    piece = made(np.arange(len(ids)))
    done = []
    while len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        key = np.where(piece >= 0, (model.rank[piece] << 32) + np.arange(len(ids)), _NONE)
        best = np.minimum.reduceat(key, first)
        finished = np.repeat(best == _NONE, np.diff(first, append=len(ids)))
        done.append((ids[finished], word[finished]))
        at = best[best != _NONE] & 0xFFFFFFFF
        ids[at] = piece[at]
        keep = ~finished
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        ids, word, piece, at = ids[keep], word[keep], piece[keep], place[at]
        if len(ids):
            piece[at] = made(at)
            earlier = at[at > 0] - 1
            piece[earlier] = made(earlier)
    pieces, words = (np.concatenate(x) for x in zip(*done)) if done else (ids, word)
    order = np.argsort(words, kind="stable")
    return pieces[order], words[order]


def encode_texts(model: PieceModel, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's begin."""
    words = [re.findall(" +[^ ]*", " " + text.decode().replace(SPACE, " ")) if text else [] for text in texts]
    sizes = [len(w) for w in words]
    coded = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
    del words  # An object per word, which nothing needs any more.
    distinct = [w.replace(" ", SPACE) for w in coded.dictionary.to_pylist()]
    lengths = np.array([len(w) for w in distinct], np.int64)
    letters = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(distinct)), lengths)
    # A letter without a piece of its own stays apart as -2 - letter and becomes bytes at the end.
    ids = model.letters[letters].astype(np.int64)
    ids = np.where(ids < 0, -2 - letters.astype(np.int64), ids)
    long = lengths[word] > LONG_WORD if len(word) else np.empty(0, bool)
    pieces, owners = _merge_words(model, ids[~long], word[~long])
    slow = [(w, p) for w in np.flatnonzero(lengths > LONG_WORD)
            for p in _merge_word(model, ids[np.searchsorted(word, w):np.searchsorted(word, w, "right")].tolist())]
    if slow:
        owners, pieces = np.append(owners, [w for w, _ in slow]), np.append(pieces, [p for _, p in slow])
        order = np.argsort(owners, kind="stable")
        owners, pieces = owners[order], pieces[order]
    unknown = np.flatnonzero(pieces < 0)
    if len(unknown):
        spelled = [model.byte_ids[list(chr(-2 - p).encode())] for p in pieces[unknown].tolist()]
        width = np.ones(len(pieces), np.int64)
        width[unknown] = [len(x) for x in spelled]
        owners, pieces = np.repeat(owners, width), np.repeat(pieces, width)
        pieces[pieces < 0] = np.concatenate(spelled)
    begin = np.searchsorted(owners, np.arange(len(distinct) + 1))
    size = np.diff(begin)
    used = np.asarray(coded.indices)
    ends = np.cumsum(size[used])
    flat = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[used] - (ends - size[used]), size[used])
    begins = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))]
    return pieces[flat].astype(np.int32), begins


def _encode(path: str, ids: bool):
    def encode(batches):
        model = PieceModel(path)
        for piece, texts in text_slices(batches, "_text", SLICE_BYTES):
            found, begins = encode_texts(model, texts)
            out = piece.drop_columns(["_text"]).append_column("n_pieces", pa.array(np.diff(begins), pa.int64()))
            if ids:
                out = out.append_column("piece_ids", pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(found)))
            yield out
    return encode


def encode(docs: DataFrame, model: str | None = None, text_col: str = "text", ids: bool = True) -> DataFrame:
    """``docs`` with ``n_pieces`` and, unless ``ids`` is off, ``piece_ids``: what
    the model's own encoder gives.  Null and empty texts have no pieces.
    Columns with these names are replaced.  The model file must be readable on
    every node."""
    rows = docs.drop("n_pieces", "piece_ids", "_text").withColumn("_text", F.col(text_col))
    added = {"n_pieces": F.lit(0).cast("bigint")} | ({"piece_ids": F.array().cast("array<int>")} if ids else {})
    return rows.mapInArrow(_encode(model or default_model(), ids), rows.drop("_text").withColumns(added).schema)


def _decode(path: str):
    def decode(batches):
        pieces = pa.array(PieceModel(path).decoded, pa.large_binary())
        for batch in batches:
            column = batch.column("piece_ids")
            spelled = pieces.take(column.flatten())
            ends = np.frombuffer(spelled.buffers()[1], np.int64)[:len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
            cuts = ends[np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0))))].tolist()
            letters = memoryview(spelled.buffers()[2] or b"")
            # The first letter is the space that encoding puts before a text.
            texts = [str(letters[a + 1:b], "utf-8", "replace") if given else None
                     for a, b, given in zip(cuts[:-1], cuts[1:], column.is_valid().to_pylist())]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))
    return decode


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``piece_ids`` stand for."""
    rows = encoded.drop("decoded")
    return rows.mapInArrow(_decode(model or default_model()), rows.withColumn("decoded", F.lit(None).cast("string")).schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("text").alias("digest"))
    decoded = decode(encode(docs).drop("text"))
    return decoded.select("doc_id", "n_pieces", "piece_ids", (F.xxhash64("decoded") == F.col("digest")).alias("exact"))
