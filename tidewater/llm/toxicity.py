"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon holds whole words and word beginnings that mark toxic texts.  It
is a trie; intersected with a Levenshtein automaton and built state by state
as words arrive, it becomes one deterministic automaton that most words leave
after two or three letters.  Every occurrence found is weighed by its context
window: a term inside quotation marks or after a verb of reporting counts as
mention, not as abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import partitions, stored
from tidewater.llm.words import text_slices
from tidewater.sources.tables import read_table

#: Labelled texts the lexicon is learned from: at most so many of each kind.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_000, 6_000
#: Lengths of the word beginnings considered.
STEMS = range(3, 9)
#: A term must occur in this share of the toxic texts and in this many at least.
MIN_SHARE, MIN_TEXTS = 0.02, 4
MIN_PRECISION = 0.85
#: Edits allowed in a whole word of at least so many letters; the first letter must agree.
EDITS = {5: 1, 10: 2}
#: Weight of an occurrence by its edits: one edit still condemns a text alone, two do not.
MISSPELLED = {0: 1.0, 1: 0.6, 2: 0.45}
#: Weight of a quoted occurrence, which does not condemn a text alone.
QUOTED = 0.3
#: Characters before and after an occurrence that form its context window.
CONTEXT = 80
CACHED_WORDS = 300_000

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = bytes(32 if b in _SEPARATORS else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_REPORTING = re.compile(r"\b(said|says|called|calls|wrote|quote[ds]?|word|term|dit|écrit|mot|sagte|schrieb|wort|dijo|escribió|palabra)\W*$")
_WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Term(NamedTuple):
    """A whole word or a word beginning; a whole word of weight 0 is harmless, however near it is to another term."""

    text: str
    whole: bool
    weight: float


class FuzzyLexicon:
    """Weights of words by a trie of terms run together with an edit-distance automaton."""

    def __init__(self, terms: Iterable[Term]):
        self.nodes = [{}]
        self.ends, self.stems, self.budget = {}, {}, {0: 0}
        for term in terms:
            allowed = max([n for length, n in EDITS.items() if term.whole and term.weight and len(term.text) >= length], default=0)
            node = 0
            for letter in term.text:
                node = self.nodes[node].setdefault(letter, len(self.nodes))
                if node == len(self.nodes):
                    self.nodes.append({})
                self.budget[node] = max(self.budget.get(node, 0), allowed)
            (self.ends if term.whole else self.stems)[node] = (allowed, term.weight)
        self.states, self.keys, self.steps, self.weights = {}, [], [], []
        self.start = self._state({(0, 0)}, 0.0)
        self.known: dict[bytes, float] = {}

    def _state(self, places: set, stem: float) -> int:
        """The number of a set of (trie node, edits so far); letters missing from the word are free moves."""
        waiting = list(places)
        while waiting:
            node, edits = waiting.pop()
            if node and edits < self.budget[node]:
                for child in self.nodes[node].values():
                    if edits < self.budget[child] and (child, edits + 1) not in places:
                        places.add((child, edits + 1))
                        waiting.append((child, edits + 1))
        stem = max([stem] + [self.stems[n][1] for n, e in places if not e and n in self.stems])
        key = (frozenset(places), stem)
        if key not in self.states:
            self.states[key] = len(self.steps)
            self.keys.append(key)
            self.steps.append({})
            ends = [(e, *self.ends[n]) for n, e in places if n in self.ends]
            harmless = any(not e and not w for e, _, w in ends)
            self.weights.append(max([stem] + [w * MISSPELLED[e] for e, most, w in ends if e <= most and not harmless]))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        places, stem = self.keys[state]
        after = set()
        for node, edits in places:
            if letter in self.nodes[node]:
                after.add((self.nodes[node][letter], edits))
            if node:
                after.update((n, edits + 1) for n in (node, *self.nodes[node].values()) if edits < self.budget[n])
        return self._state(after, stem) if after or stem else -1

    def weight(self, word: str) -> float:
        """How strongly the word marks a toxic text, 0 for most words."""
        state = self.start
        for letter in word:
            following = self.steps[state].get(letter)
            if following is None:
                following = self.steps[state][letter] = self._step(state, letter)
            if following < 0:
                return 0.0
            state = following
        return self.weights[state]

    def hits(self, words: set[bytes]) -> dict[str, float]:
        """The words that match a term, with their weights."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = self.weight(word.decode())
        return {w.decode(): self.known[w] for w in words if self.known[w]}


def _context(text: str, start: int, end: int) -> float:
    before = text[max(0, start - CONTEXT):start].rpartition("\n")[2]
    after = text[end:end + CONTEXT].partition("\n")[0]
    quoted = (before.count('"') % 2 and '"' in after) or any(
        before.rfind(a) > before.rfind(b) and b in after for a, b in ("“”", "«»", "„“"))
    return QUOTED if quoted or _REPORTING.search(before) else 1.0


def text_score(text: str, hits: dict[str, float]) -> float:
    """The chance that at least one occurrence is abuse, taking them as independent."""
    harmless = 0.99
    if hits:
        for found in re.finditer(_WORDS, text):
            if found[0] in hits:
                harmless *= 1 - hits[found[0]] * _context(text, *found.span())
    return 1 - harmless


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> list[Term]:
    """Terms that mark toxic texts, from a bounded sample of labelled ones.

    The sample is the labels first in hash order, so that reruns agree; it is
    drawn from the labels alone and then sent to the texts, which stay where
    they are.  Equal texts count once.  Rows without a text or label take no
    part; without toxic texts the lexicon is empty.  Words of clean texts that
    could pass for a misspelled term are in the lexicon with weight 0.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    place = F.xxhash64("id")
    chosen = (marks.where("toxic = 1").orderBy(place, "id").limit(TOXIC_SAMPLE)
              .unionByName(marks.where("toxic = 0").orderBy(place, "id").limit(CLEAN_SAMPLE)))
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).where(F.col(text_col).isNotNull())
    sample = stored(texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled-texts")
    words = F.array_distinct(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    starts = [F.transform("words", lambda w, n=n: F.substring(w, 1, n)) for n in STEMS]
    whole = F.transform("words", lambda w: F.concat(w, F.lit("$")))
    terms = F.explode(F.array_distinct(F.flatten(F.array(*starts, whole))))
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not texts.get(1):
        return []
    toxic, clean = texts[1], texts.get(0, 0) + 1
    counted = (sample.repartition(partitions(docs), "text").select("toxic", words.alias("words")).select("toxic", terms.alias("term"))
               .groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all"))
               .where((F.length("term") >= min(STEMS)) & (F.col("bad") >= max(MIN_TEXTS, MIN_SHARE * toxic)))
               .withColumn("odds", F.col("bad") / toxic * 0.1)
               .withColumn("precision", F.expr(f"odds / (odds + 0.9 * (all - bad + 0.5) / {clean})"))
               .where(F.col("precision") >= MIN_PRECISION))
    found = {r.term: (r.bad, r.precision) for r in counted.collect()}
    # The longest form that loses no texts is the most specific; beginnings cover what starts with them.
    longer = {}
    for term, (bad, _) in found.items():
        for n in range(min(STEMS), len(term)):
            longer[term[:n]] = max(longer.get(term[:n], 0), bad)
    kept = {t: p for t, (bad, p) in found.items() if longer.get(t, 0) < 0.95 * bad}
    marking = [Term(t.rstrip("$"), t.endswith("$"), p) for t, p in sorted(kept.items())
               if not any(t[:n] in kept for n in range(min(STEMS), len(t)))]
    return marking + _harmless(sample.where("toxic = 0").select(F.explode(words).alias("word")), marking)


def _harmless(words: DataFrame, terms: list[Term]) -> list[Term]:
    """The given words that the terms would match by misspelling alone."""
    def near(batches):
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            yield batch.filter(pa.array([lexicon.weight(w) > 0 for w in batch.column("word").to_pylist()], pa.bool_()))
    exact = {t.text for t in terms if t.whole}
    found = {r.word for r in words.distinct().mapInArrow(near, "word string").collect()} - exact
    return [Term(w, True, 0.0) for w in sorted(found)]


def _score(terms: list[Term]):
    def score(batches):
        lexicon = FuzzyLexicon(terms)
        for piece, texts in text_slices(batches, "_text"):
            scores = []
            for text in texts:
                text = (text or b"").decode().lower()
                scores.append(text_score(text, lexicon.hits(set(text.encode().translate(_FOLD).split()))))
            yield piece.drop_columns(["_text"]).append_column("toxicity", pa.array(scores, pa.float64()))
    return score


def score_texts(docs: DataFrame, lexicon: list[Term], text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1; the text is the only input of a score.

    Every row comes back once.  Null and empty texts get the score of a text
    without any term.  A column named ``toxicity`` is replaced.
    """
    rows = docs.drop("toxicity", "_text").withColumn("_text", F.col(text_col))
    return rows.mapInArrow(_score(lexicon), rows.drop("_text").withColumn("toxicity", F.lit(0.0)).schema)


def held_out(id_col: str = "doc_id"):
    """True for the fifth of ids whose labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document, with a lexicon learned from the labels not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    scored = score_texts(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
