"""Toxicity scores from a learned lexicon, matched with tolerance for misspellings.

The lexicon is learned from labelled documents: words, or beginnings of words,
that are frequent in toxic documents and nearly absent elsewhere. A trie of its
terms is intersected with a Levenshtein automaton that allows one edit in terms
of ``FUZZY_LETTERS`` letters or more (two more for beginnings of words); the states that occur are kept in a table,
so a word costs one look-up per letter until no term is left in reach.

A match counts by its context: between quotation marks, or shortly after a word
of reporting such as "said", it is quotation rather than abuse. Plain matches,
misspelled matches and quoted matches enter a logistic model fitted on the same
labelled documents.

Results for odd rows: a null text scores like an empty one; repeated rows score
alike; without labelled documents, or with one label only, every text gets the
share of toxic labels (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers, slices

#: Labelled documents of each label that the lexicon and the model learn from, picked by a hash of their id.
LEARN_FROM = 3000
TOXIC = 0.3
FUZZY_LETTERS = 5
WINDOW = 6  # words before a match in which a word of reporting counts
REPORTING = {"said", "says", "wrote", "called", "quote", "quoted", "quoting", "reported", "dijo", "dit", "sagte", "schrieb"}
_WORD = re.compile(r"\w+")
# Marks pair up in order, however far apart, within a paragraph: up to an empty line.
_QUOTED = re.compile(r"[\"“«„](?:[^\"”»“\n]|\n(?![^\S\n]*\n))+[\"”»“]")


def learn_terms(texts: list[str], toxic: list[int]) -> dict[str, bool]:
    """Terms that mark toxic texts; True for a beginning of words, False for a whole word.

    A term stands in at least four toxic texts and one in a hundred of them, and hardly ever elsewhere.
    """
    least = max(4, sum(toxic) / 100)
    there, elsewhere, whole = Counter(), Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        words = set(_WORD.findall(text.lower()))
        starts = {w[:n] for w in words for n in range(4, min(len(w), 12) + 1)}
        (there if label else elsewhere).update(starts)
        if label:
            whole.update(words)
    share = (len(toxic) - sum(toxic)) / max(1, sum(toxic))
    marks = {s for s, n in there.items() if n >= least and elsewhere[s] * 20 <= n * share}
    terms = {}
    for start in sorted(marks, key=len):
        if any(start[:n] in terms for n in range(4, len(start))):
            continue
        # A beginning is made longer as long as it stays in nearly the same texts.
        while longer := [s for s in (start + c for c in {m[len(start)] for m in marks if len(m) > len(start) and m.startswith(start)}) if there[s] >= 0.95 * there[start]]:
            start = longer[0]
        terms[start] = whole[start] < 0.8 * there[start]
    return terms


class FuzzyLexicon:
    """Trie of terms crossed with a Levenshtein automaton of one edit."""

    def __init__(self, terms: dict[str, bool]):
        self.children: list[dict[str, int]] = [{}]
        self.depth, self.ends, self.far = [0], {}, [False]
        for term, start in terms.items():
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.far.append(False)
                node = self.children[node][letter]
                self.far[node] |= len(term) >= FUZZY_LETTERS
            self.ends[node] = (start, len(term) >= FUZZY_LETTERS + 2 * start)
        self.far[0] = True
        self.states = {self._closed({(0, 0)}): 0}
        self.sets = [*self.states]
        self.moves: dict[tuple[int, str], int] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes reached when a letter of the term is missing from the word."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values() if self.far[child]})

    def _move(self, state: int, letter: str) -> int:
        out = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                out.add((self.children[node][letter], edits))
            if not edits and self.far[node]:
                out.add((node, 1))
                out |= {(child, 1) for child in self.children[node].values() if self.far[child]}
        closed = self._closed(out)
        to = self.states.setdefault(closed, len(self.states))
        if to == len(self.sets):
            self.sets.append(closed)
        self.moves[state, letter] = to
        return to

    def _accepts(self, state: int, at_end: bool) -> int | None:
        """Fewest edits to a term: one that begins the word, or at its end a whole word."""
        found = [edits for node, edits in self.sets[state] if node in self.ends
                 and (at_end or self.ends[node][0]) and (not edits or self.ends[node][1])]
        return min(found, default=None)

    def edits(self, word: str) -> int | None:
        """0 if the word holds a term, 1 if it does with one edit, else None."""
        state, best = 0, None
        for letter in word:
            state = self.moves[state, letter] if (state, letter) in self.moves else self._move(state, letter)
            if not self.sets[state]:
                return best
            found = self._accepts(state, False)
            if found == 0:
                return 0
            best = found if best is None else best
        found = self._accepts(state, True)
        return best if found is None else found


class ToxicityModel:
    """Lexicon and logistic weights."""

    def __init__(self, texts: list[str], toxic: list[int], share: float | None = None):
        """``share`` is the share of toxic documents where the model will be used, if the texts' own isn't."""
        # Terms come from one half of the texts and weights from the other, where matches are as reliable as in new texts.
        learned, weighed = (list(zip(texts, toxic, strict=True))[i::2] for i in (0, 1))
        self.lexicon = FuzzyLexicon(learn_terms([t for t, _ in learned], [y for _, y in learned]))
        # Words of clean texts that are one edit from a term are words of their own, not misspellings.
        clean = {w for t, label in learned if not label for w in _WORD.findall(t.lower())}
        self.own_words = {w for w in clean if self.lexicon.edits(w) == 1}
        self.known: dict[str, int | None] = {}
        own = float(np.mean([y for _, y in weighed])) if weighed else 0.0
        self.share = share if share is not None else float(np.mean(toxic)) if toxic else 0.0
        self.weights = None
        if 0 < own < 1 and 0 < self.share < 1:
            self.weights = _fit(np.array([self.features(t) for t, _ in weighed]), np.array([y for _, y in weighed], float))
            self.weights[0] += np.log(self.share / (1 - self.share)) - np.log(own / (1 - own))
        self.known.clear()  # tasks fill it anew

    def features(self, text: str) -> tuple[float, float, float]:
        """Logarithms of the numbers of different plain, misspelled and quoted terms."""
        words = _WORD.findall(text.lower())
        known, plain, fuzzy, quoted = self.known, set(), set(), set()
        if len(known) > 500_000:
            known.clear()
        for w in words:
            if w not in known:
                known[w] = None if w in self.own_words else self.lexicon.edits(w)
        hits = [i for i, w in enumerate(words) if known[w] is not None]
        if hits:
            inside = Counter(w for m in _QUOTED.finditer(text) for w in _WORD.findall(m[0].lower()) if known.get(w) is not None)
            for i in hits:
                if inside[words[i]] > 0:
                    inside[words[i]] -= 1
                    quoted.add(words[i])
                elif not REPORTING.isdisjoint(words[max(0, i - WINDOW) : i]):
                    quoted.add(words[i])
                elif known[words[i]]:
                    fuzzy.add(words[i])
                else:
                    plain.add(words[i])
        return np.log2(1 + len(plain)), np.log2(1 + len(fuzzy)), np.log2(1 + len(quoted))

    def score(self, text: str) -> float:
        if self.weights is None:
            return self.share
        return float(1 / (1 + np.exp(-(self.weights[0] + np.dot(self.weights[1:], self.features(text))))))


def _fit(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic model by Newton steps; the penalty keeps them finite where the labels separate."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1]), slope)
    return weights


def fit(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from up to ``LEARN_FROM`` documents of each label."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, label).distinct()
    picked = [known.where(F.col(label) == value).orderBy(F.xxhash64(key), key).limit(LEARN_FROM) for value in (0, 1)]
    ids = F.broadcast(picked[0].union(picked[1]))  # at most twice LEARN_FROM rows
    rows = sorted(documents.select(key, text).join(ids, key).select(key, F.coalesce(text, F.lit("")), label).collect())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return ToxicityModel([r[1] for r in rows], [r[2] for r in rows], share)


def score(documents: DataFrame, model: ToxicityModel, *, text: str = "text", into: str = "score") -> DataFrame:
    """Add the toxicity score, from 0 to 1, to every document; a column already named ``into`` is replaced."""
    spark = documents.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c != into]
    schema = documents.select(*[f"`{c}`" for c in kept]).schema.add(into, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            scores = [shared.value.score(t or "") for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, into])

    return documents.mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out and score all documents."""
    model = fit(documents, labels.where(~held_out()))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
