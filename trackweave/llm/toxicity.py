"""Toxicity scores from a learned lexicon, tolerant of misspelling and aware of quotation.

The lexicon is learned from labelled documents: words that stand in many
different surroundings in toxic texts and hardly any in clean ones (copies of
one text count once that way). Scoring walks a trie of these terms with the
Levenshtein automaton of each word, so a word one edit away from a term is
caught too. Words around a hit tell quotation and report from abuse. A logistic
model over the hits of a text gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.texts import land, map_texts, read_documents
from trackweave.sources.tables import read_table

#: Labelled documents that a model is fitted on, at most.
FIT_ROWS = 20_000
#: A term must stand between so many different pairs of neighbours in toxic texts.
MIN_SURROUNDINGS = 6
#: Words before and after a hit that are looked at.
WINDOW = 6
#: Distinct words that a Python worker remembers.
CACHED_WORDS = 500_000
#: Marks of quotation, and words that report what others said, in four languages.
QUOTES = "\"“”„«»‹›"
REPORTING = frozenset((
    "said", "says", "called", "calls", "wrote", "writes", "quoted", "quote", "quotes", "word", "term",
    "sagte", "sagt", "nannte", "nennt", "schrieb", "zitat", "zitierte", "wort", "begriff",
    "dit", "disait", "appelé", "traité", "écrit", "citation", "cite", "mot", "terme",
    "dijo", "dice", "llamó", "llamado", "escribió", "cita", "citó", "palabra", "término"))
_WORD = re.compile(r"[^\W\d_]+")


class Lexicon:
    """Terms in a trie, searched with the Levenshtein automaton of a word."""

    def __init__(self, terms: Sequence[str]):
        self.terms = frozenset(terms)
        self.trie: dict = {}
        # One edit leaves one half of the term as it was, at its end of the word.
        self.heads, self.tails = set(), set()
        for term in self.terms:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
            self.heads.add(term[:len(term) // 2])
            self.tails.add(term[len(term) // 2:])
        self.head_sizes = sorted({len(x) for x in self.heads})
        self.tail_sizes = sorted({len(x) for x in self.tails})

    def nearest(self, word: str) -> tuple[str, int] | None:
        """A term at most one edit away and its distance; words under five
        letters must match exactly."""
        if word in self.terms:
            return word, 0
        if len(word) < 5 or not (any(word[:n] in self.heads for n in self.head_sizes)
                                 or any(word[-n:] in self.tails for n in self.tail_sizes)):
            return None
        # A state of the automaton is the row of edit distances up to the place in the trie.
        pending = [(self.trie, tuple(range(len(word) + 1)))]
        while pending:
            node, row = pending.pop()
            if "" in node and row[-1] <= 1:
                return node[""], row[-1]
            for letter, child in node.items():
                if letter:
                    after = [row[0] + 1]
                    for i, own in enumerate(word):
                        after.append(min(after[i] + 1, row[i + 1] + 1, row[i] + (own != letter)))
                    if min(after) <= 1:
                        pending.append((child, tuple(after)))
        return None


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: lexicon terms, harmless words that resemble them, weights."""

    terms: tuple[str, ...]
    harmless: tuple[str, ...]
    weights: tuple[float, ...]


class Matcher:
    """Hits and features of texts for one lexicon."""

    def __init__(self, terms: Sequence[str], harmless: Sequence[str]):
        self.lexicon = Lexicon(terms)
        self.seen: set[str] = set(harmless)
        self.known: dict[str, int] = {term: 0 for term in terms}
        self.harmless = frozenset(harmless)

    def hits(self, words: list[str]) -> dict[str, int]:
        """Distinct words that are terms or near one, with their distance."""
        distinct = set(words)
        for word in distinct - self.seen:
            near = self.lexicon.nearest(word)
            if near:
                self.known[word] = near[1]
        if len(self.seen) > CACHED_WORDS:
            self.seen = set(self.harmless)
        self.seen |= distinct
        return {word: self.known[word] for word in distinct & self.known.keys()}

    def features(self, text: str) -> list[float]:
        """Exact and misspelled hits, those in quotation, and their share of the words."""
        lower = text.lower()
        words = _WORD.findall(lower)
        found = self.hits(words)
        exact = near = quoted = 0.0
        if found:
            places = list(_WORD.finditer(lower))
            for i, word in enumerate(words):
                if word in found:
                    share = self.quotation(lower, words, places, i)
                    quoted += share
                    if found[word]:
                        near += 1 - share
                    else:
                        exact += 1 - share
        hits = exact + near + quoted
        return [1.0, np.log1p(exact), np.log1p(near), np.log1p(quoted),
                100 * hits / max(len(words), 1) if hits else 0.0, float(hits > 0)]

    @staticmethod
    def quotation(text: str, words: list[str], places: list, i: int) -> float:
        """From 0 (said by the author) to 1 (quoted or reported): marks of
        quotation on both sides, or reporting words, near ones counting more."""
        first, last = max(0, i - WINDOW), min(len(words), i + WINDOW + 1)
        before = text[places[first].start():places[i].start()]
        after = text[places[i].end():places[last - 1].end() + 1]
        if any(q in before for q in QUOTES) and any(q in after for q in QUOTES):
            return 1.0
        reports = [abs(i - j) for j in range(first, last) if words[j] in REPORTING]
        return 1 - min(reports) / (WINDOW + 1) if reports else 0.0


@lru_cache(maxsize=1)
def _matcher(model: ToxicityModel) -> Matcher:
    return Matcher(model.terms, model.harmless)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = set()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = ["", *_WORD.findall((text or "").lower()), ""]
            rows.update((words[i], f"{words[i - 1]} {words[i + 1]}", toxic)
                        for i in range(1, len(words) - 1) if len(words[i]) >= 4)
        word, around, toxic = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(around, pa.string()),
                                          pa.array(toxic, pa.int32())], ["word", "around", "toxic"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Learn a model from documents labelled ``toxic`` 0 or 1.

    ``usable`` chooses the labels that may be used. At most ``FIT_ROWS`` are,
    picked by a hash of the id; labels without a value or a document are left
    out, an id labelled twice counts as toxic if one label says so. Without
    toxic and clean examples the model finds nothing toxic.
    """
    rows = labels.filter(usable) if usable is not None else labels
    chosen = (rows.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    sample = land(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("text", "toxic"), "toxicity-sample")
    words = (sample.mapInArrow(_surroundings, "word string, around string, toxic int").distinct()
             .groupBy("word").agg(F.sum("toxic").alias("bad"),
                                  F.sum(1 - F.col("toxic")).alias("good")))
    terms = tuple(sorted(r["word"] for r in words.filter(
        (F.col("bad") >= MIN_SURROUNDINGS) & (F.col("bad") >= 20 * F.col("good"))).collect()))

    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            near = [w for w in batch.column(0).to_pylist() if w not in lexicon.terms and lexicon.nearest(w)]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["word"])

    harmless = tuple(sorted(r["word"] for r in words.filter("good > 0 and good * 2 >= bad").select("word")
                            .mapInArrow(resembling, "word string").collect()))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms, harmless)
        for batch in batches:
            rows = [matcher.features(text or "") for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)],
                                             ["x", "toxic"])

    data = sample.mapInArrow(measured, "x array<double>, toxic int").collect()
    return ToxicityModel(terms, harmless, _logistic([r["x"] for r in data], [r["toxic"] for r in data]))


def _logistic(x: list[list[float]], y: list[int]) -> tuple[float, ...]:
    """Weights of a ridge logistic regression, by Newton's method."""
    if len(set(y)) < 2:
        return (-5.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    a, b = np.array(x), np.array(y, float)
    w = np.zeros(a.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        pull = np.full(len(w), 1e-2)
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(pull + 1e-6),
                               a.T @ (b - p) - pull * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text",
                   carry: Sequence[str] = ("doc_id",), score_col: str = "score") -> DataFrame:
    """The ``carry`` columns of every document and its score from 0 to 1.

    Whole texts are read, row by row: nothing is shuffled. Null and empty texts
    get the score of a text without hits; repeated rows score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        matcher, weights = _matcher(sent.value), np.array(sent.value.weights)

        def run(texts: list[str]) -> list[pa.Array]:
            x = np.array([matcher.features(text) for text in texts])
            return [pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))]
        return run

    return map_texts(docs, start, f"`{score_col}` double", text_col=text_col, carry=carry)


def held_out(id_col: str = "doc_id", parts: int = 4) -> Column:
    """Documents that no model learns from: those whose id hashes to remainder 2."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_documents(spark, root)
    model = fit_toxicity(docs, read_table(spark, root, "labels"), ~held_out())
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
