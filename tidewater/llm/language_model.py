"""Scoring texts with a language model learned from the corpus itself.

A small causal self-attention model (``attention``) predicts subword pieces.
It is trained on every window of the texts learned from: each round, tasks
train on windows of their own and Spark averages the weights.  The base score, for comparison, comes from
the share of each word among all words of the texts learned from.

Word counts are exact and never leave the cluster as a whole.  The most
frequent words, a fixed number, go to every task; the rest are looked up by a
join, in which no word is frequent any more.
"""

from __future__ import annotations

import base64
import math
import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import attention
from tidewater.llm.storage import stored
from tidewater.llm.words import text_slices
from tidewater.sources.tables import read_table

PIECES_FILE = "byte_bpe_50k.tiktoken"
#: Words, and parts of long ones, are split into pieces by themselves.
_PATTERN = r" ?[^ ]{1,64}| "
#: Text bytes counted at once: each slice stores every word it has.
SLICE_BYTES = 4_000_000
#: Text bytes scored at once; nothing is stored by slice there, so they can be fewer and take less memory.
SCORED_BYTES = 1_000_000
#: Words known to every task: the most frequent ones of up to LETTERS bytes.
FREQUENT, LETTERS = 200_000, 40
#: Every window is trained on once; a small corpus again, up to once a round, until LEAST windows were.
LEAST = 250_000
#: Windows that one task trains on between two averages, and how often weights are averaged.
SHARE, ROUNDS = 60_000, 4
#: Whole texts are stored for training in runs of about so many pieces.
RUN_PIECES = 50_000
RATE = 0.01


def default_pieces() -> str:
    """The piece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


@lru_cache(1)
def _encoder(path: str):
    """The encoder of a piece file, which of its pieces start a word, and the id that ends a text."""
    from tiktoken import Encoding
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    end = max(ranks.values()) + 1
    starts = np.zeros(end + 1, bool)
    starts[[rank for piece, rank in ranks.items() if piece[:1] == b" "]] = True
    return Encoding("pieces", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), starts, end


class _Slice:
    """Words and pieces of some texts, A-Z in lower case."""

    def __init__(self, texts: list[bytes | None], path: str):
        encoder, starts, end = _encoder(path)
        split = [(text or b"").lower().split() for text in texts]
        self.sizes = np.array([len(words) for words in split], np.int64)
        coded = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
        del split  # An object per word, which nothing needs any more.
        self.distinct, self.words = coded.dictionary, np.asarray(coded.indices)
        spelled = encoder.encode_to_numpy(b"".join(chain.from_iterable((b" ", w) for w in self.distinct.to_pylist())).decode(errors="replace")).astype(np.int32)
        first = np.append(np.flatnonzero(starts[spelled]), len(spelled))
        size = np.diff(first)[self.words]
        ends = np.cumsum(size)
        pieces = spelled[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[self.words] - (ends - size), size)]
        # Each text stands between two ends.
        cuts = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(self.sizes)))]
        self.pieces = np.insert(pieces, np.repeat(cuts, 2)[1:-1], end)
        self.begins = cuts + 2 * np.arange(len(cuts))

    def word_counts(self, texts: np.ndarray) -> np.ndarray:
        """How often each distinct word stands in the marked texts."""
        return np.bincount(self.words[np.repeat(texts, self.sizes)], minlength=len(self.distinct))


#: Small rows of three kinds, told apart by what is not null: words, pieces and runs of texts to train on.
_COUNTS = "word binary, found bigint, learned bigint, piece int, run binary, place bigint, n_windows bigint"


def _rows(count: int, **columns) -> pa.RecordBatch:
    """Rows of ``_COUNTS``, null in all other columns."""
    kinds = {"word": pa.binary(), "piece": pa.int32(), "run": pa.binary()}
    names = [field.split()[0] for field in _COUNTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[n], kinds.get(n, pa.int64())) if n in columns else pa.nulls(count, kinds.get(n, pa.int64()))
                                       for n in names], names=names)


def _runs(s: _Slice, learn: np.ndarray) -> list[np.ndarray]:
    """Pieces of the marked texts, cut between texts."""
    sizes = np.diff(s.begins)[learn]
    kept = s.pieces[np.repeat(learn, np.diff(s.begins))].astype(np.int32)
    ends = np.cumsum(sizes)
    return np.split(kept, ends[:-1][np.diff(ends // RUN_PIECES) > 0]) if len(kept) else []


def _places(run: np.ndarray, end: int) -> np.ndarray:
    """Places of all windows of a run of texts, each of which stands between two ``end``."""
    return attention.window_places(np.append(np.flatnonzero(run == end)[::2], len(run)))


def run_windows(run: np.ndarray, end: int) -> np.ndarray:
    """All windows of a run of texts."""
    return attention.windows(run, _places(run, end))


def _count(path: str):
    """Counts of each slice of texts, and the texts to train on as pieces."""
    def count(batches):
        context = TaskContext.get()
        place = (context.partitionId() if context else 0) << 32
        for part, texts in text_slices(batches, most=SLICE_BYTES):
            s, learn = _Slice(texts, path), np.asarray(part.column("learn").to_pylist(), bool)
            yield _rows(len(s.distinct), word=s.distinct, found=s.word_counts(np.ones(len(texts), bool)), learned=s.word_counts(learn))
            inside = np.repeat(learn, np.diff(s.begins))
            inside[s.begins[:-1]] = False
            pieces = np.bincount(s.pieces[inside])
            used = np.flatnonzero(pieces)
            yield _rows(len(used), piece=used.astype(np.int32), learned=pieces[used])
            for run in _runs(s, learn):
                yield _rows(1, run=[run.tobytes()], place=[place], n_windows=[len(_places(run, _encoder(path)[2]))])
                place += 1
    return count


class PieceModel(NamedTuple):
    """A trained model: its weights, the slot of each piece, and the log
    probability of each piece within its slot (the last slot holds all rare ones)."""
    weights: np.ndarray
    slots: np.ndarray
    within: np.ndarray


def _slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each piece, count of each slot, and log probability of each piece within its slot."""
    room = attention.SIDE ** 2 - 1
    slots = np.full(len(counts), room, np.int64)
    slots[np.argsort(-counts, kind="stable")[:room]] = np.arange(min(room, len(counts)))
    within, rare = np.zeros(len(counts)), slots == room
    within[rare] = np.log((counts[rare] + 0.5) / (counts[rare] + 0.5).sum())
    return slots, np.bincount(slots, counts, room + 1), within


def _train(weights: np.ndarray, slots: np.ndarray, end: int, rate: float, seed: int):
    """Weights after training on all windows of one group, and a one, times the number
    of windows, in whole steps of 2**-24."""
    def train(table: pa.Table) -> pa.Table:
        found = []
        for run in table.sort_by("place")["run"]:
            rows = run_windows(np.frombuffer(run.as_py(), np.int32), end)
            found.append(np.where(rows < 0, -1, slots[rows]).astype(np.int16))
        rows = np.concatenate(found)
        trained = np.append(attention.train(weights, rows, rate, seed), np.float32(1))
        return pa.table({"weights": pa.array([np.rint(trained * 2.0 ** 24).astype(np.int64) * len(rows)], pa.list_(pa.int64()))})
    return train


def passes(windows: int) -> int:
    """How many of the ``ROUNDS`` train on each window, at least one."""
    return min(ROUNDS, max(1, round(LEAST / max(windows, 1))))


def _fit(counted: DataFrame, path: str) -> PieceModel:
    """Train on all texts to learn from.  Sums are whole numbers, so a task that runs again changes nothing."""
    end = _encoder(path)[2]
    counts = np.zeros(end + 1, np.int64)
    for piece, n in counted.where("piece is not null").groupBy("piece").agg(F.sum("learned")).collect():
        counts[piece] = n
    slots, shares, within = _slots(counts)
    weights, total = attention.fresh(shares), counted.agg(F.sum("n_windows")).first()[0] or 0
    times = passes(total)
    groups = max(1, -(-total * times // (ROUNDS * SHARE)))
    runs = counted.where("run is not null").select("run", "place", F.pmod(F.xxhash64("place"), F.lit(groups)).alias("trainer"))
    for at in range(ROUNDS if total else 0):
        turn = runs.where(F.pmod(F.col("place") + at, F.lit(ROUNDS)) < times)
        trained = turn.groupBy("trainer").applyInArrow(_train(weights, slots, end, RATE / 2 ** at, at), "weights array<bigint>")
        sums = trained.select(F.posexplode("weights").alias("at", "w")).groupBy("at").agg(
            F.sum(F.col("w").cast("decimal(38,0)")).cast("double").alias("w")).orderBy("at").toArrow()["w"].to_numpy()
        if len(sums):
            weights = (sums[:-1] / sums[-1]).astype(np.float32)
    return PieceModel(weights, slots, within)


def _frequent(words: DataFrame) -> pa.Table:
    """The words that are at least as frequent as some power of two, ``FREQUENT`` at most."""
    short = words.where(F.octet_length("word") <= LETTERS)
    sizes = dict(short.groupBy(F.floor(F.log2("found")).alias("power")).count().collect())
    least, held = max(sizes, default=0) + 1, 0
    while least and held + sizes.get(least - 1, 0) <= FREQUENT:
        least -= 1
        held += sizes.get(least, 0)
    return short.where(F.floor(F.log2("found")) >= least).select("word", "learned").toArrow()


def _score(path: str, model: PieceModel, frequent: pa.Table):
    known, learned = frequent["word"].combine_chunks(), np.append(np.asarray(frequent["learned"], np.int64), 0)

    def score(batches):
        for part, texts in text_slices(batches, "_text", SCORED_BYTES):
            s = _Slice(texts, path)
            logs = attention.log_probabilities(model.weights, model.slots[s.pieces], s.begins).astype(np.float64)
            predicted = np.ones(len(s.pieces), bool)
            predicted[s.begins[:-1]] = False
            logs += model.within[s.pieces[predicted]]
            total = np.add.reduceat(logs, s.begins[:-1] - np.arange(len(texts))) / math.log(10)

            at = np.asarray(pc.index_in(s.distinct, known).fill_null(len(known)))[s.words]
            text = np.repeat(np.arange(len(texts)), s.sizes)
            found = at < len(known)
            shares = np.bincount(text[found], np.log10(learned[at[found]] + 0.5), len(texts)).astype(np.float64)
            rare = s.distinct.take(pa.array(s.words[~found]))
            offsets = np.concatenate(([0], np.cumsum(np.bincount(text[~found], minlength=len(texts)))))
            out = part.drop_columns(["_text"])
            for name, values in (("n_tokens", s.sizes + 1), ("n_known", np.bincount(text[learned[at] > 0], minlength=len(texts))),
                                 ("base_score", shares), ("score", total), ("_rare", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare))):
                out = out.append_column(name, pa.array(values) if isinstance(values, np.ndarray) else values)
            yield out
    return score


def score_texts(docs: DataFrame, held_out: Column, text_col: str = "text", pieces: str | None = None) -> DataFrame:
    """``docs`` without ``text_col``, with ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities of the whole text.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end; a null text has only the end.  Rows for which ``held_out`` is not
    false are scored but not learned from.  ``n_known`` of a text's tokens are
    among the ``train_tokens`` learned from.  ``base_score`` multiplies the
    shares of the words, half a count added to each; ``score`` is the
    attention model's, which reads the words with single spaces between them.
    Columns of ``docs`` named like a result are replaced.  The piece file must
    be readable on every node.
    """
    path = pieces or default_pieces()
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(~held_out, F.lit(False)).alias("learn"))
    counted = stored(texts.mapInArrow(_count(path), _COUNTS), "slice-counts")
    words = stored(counted.where("word is not null").groupBy("word").agg(F.sum("found").alias("found"), F.sum("learned").alias("learned")), "word-counts")
    ends = counted.where(F.col("piece") == _encoder(path)[2]).agg(F.sum("learned")).first()[0] or 0
    tokens, distinct = words.agg(F.coalesce(F.sum("learned"), F.lit(0)) + ends, F.count_if(F.col("learned") > 0) + int(ends > 0)).first()

    added = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double", "_rare": "array<binary>"}
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "_text", "_row", "train_tokens", *added)], F.col(text_col).alias("_text"))
    schema = rows.drop("_text").select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()]).schema
    scored = stored(rows.mapInArrow(_score(path, _fit(counted, path), _frequent(words)), schema)
                    .withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(words.select("word", "learned"), "word")
            .groupBy("_row").agg(F.sum(F.log10(F.col("learned") + 0.5)).alias("_rest"), F.count_if(F.col("learned") > 0).alias("_more")))
    rest = F.coalesce("_rest", F.lit(0.0)) + math.log10(ends + 0.5) - F.col("n_tokens") * math.log10(tokens + 0.5 * (distinct + 1))
    return scored.drop("_rare").join(rare, "_row", "left").withColumns({
        "base_score": F.col("base_score") + rest, "n_known": F.col("n_known") + F.coalesce("_more", F.lit(0)) + int(ends > 0),
        "train_tokens": F.lit(tokens).cast("bigint")}).drop("_row", "_rest", "_more")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(docs.withColumn("held_out", held_out), F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
