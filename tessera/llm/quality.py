"""A quality classifier learned from pairs of documents, one better than the other.

The Bradley-Terry model gives each document a score such that the difference of
two scores is the log-odds that the first is the better one. Scores are linear in
``FEATURES``, measures of a text's letters, marks and repeated words, so they are
learned by logistic loss on the differences of two documents' features: every
labelled document is in ``PARTNERS`` pairs or more. A quantile of
the scores then divides good from bad: as many labelled documents lie below it as
are labelled bad. The reported score is 0.3 there and grows with the learned one.

All labelled documents take part, however many there are: tasks hold them in
groups, and each step of the learning adds up what it needs over all groups.

Results for odd rows: a null text scores like an empty one; repeated rows score
alike; without labelled documents, or with one label only, every text gets the
share of good labels (0 without any). Labels other than 0 and 1 are not used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import free_name, prepare_workers, slices, text_buffers
from tessera.llm.shingles import find_words, word_hashes
from tessera.operators.materialize import materialize

#: Documents of the commoner label that a task holds at once, and the fewest of the rarer one that they meet.
TOGETHER = 4000
FEWEST = 64
PARTNERS = 8
#: Parts into which a range of scores is cut to find the line between good and bad.
STEPS = 2048
GOOD = 0.3
FEATURES = ("length", "word length", "capitals", "digits", "full stops", "other stops", "marks", "line breaks", "same word again", "same pair again")

_KINDS = np.zeros((256, 6), np.float32)
for _at, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?;:", b"#$%&*+/<=>@[]^_{|}~\\", b"\n")):
    _KINDS[list(_bytes), _at] = 1

#: Joins what a function of (good documents, bad documents) finds in each group; adds it up, unless told otherwise.
Total = Callable[..., np.ndarray]


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    raw, bounds = text_buffers(texts)
    starts, _ = find_words(raw, bounds)
    words, edges = word_hashes(texts)
    counts, sizes = np.diff(edges), np.diff(bounds)
    out = np.zeros((len(texts), len(FEATURES)))
    out[:, 0] = np.log1p(counts)
    per_word = np.maximum(counts, 1)
    out[:, 1] = np.log1p(sizes / per_word)
    for at in range(_KINDS.shape[1]):
        sums = np.concatenate([[0], np.cumsum(_KINDS[raw, at], dtype=np.int64)])
        out[:, 2 + at] = np.log1p(np.diff(sums[bounds]) / per_word)
    row = np.repeat(np.arange(len(texts)), counts)
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1]))
    out[:, 8] = np.bincount(row[again], minlength=len(texts)) / per_word
    within = np.flatnonzero(row[1:] == row[:-1])
    pairs = words[within] * np.uint64(0x9E3779B97F4A7C15) + words[within + 1] + row[within].astype(np.uint64)
    _, first = np.unique(pairs, return_index=True)
    fresh = np.bincount(row[within[first]], minlength=len(texts))
    out[:, 9] = 1 - (fresh + 1) / per_word.clip(1)
    return out


class QualityModel:
    """Weights of the features, and the line between good and bad."""

    def __init__(self, rows: np.ndarray, good: np.ndarray, share: float | None = None):
        """``share`` is the share of good documents where the model will be used, if the rows' own isn't."""
        better, worse = rows[good == 1], rows[good == 0]
        self.learn(lambda measure, join=np.add: measure(better, worse), len(better), len(worse), share)

    def learn(self, total: Total, n_good: int, n_bad: int, share: float | None = None) -> QualityModel:
        """Learn from so many documents of each label; ``total`` goes through the groups that they are in."""
        self.share, self.weights = share if share is not None else n_good / max(1, n_good + n_bad), None
        if not n_good or not n_bad or not 0 < self.share < 1:
            return self
        sums = total(lambda *sides: np.stack([np.concatenate([[len(x)], x.sum(axis=0), (x**2).sum(axis=0)]) for x in sides])).reshape(2, -1)
        # Documents that are in several groups count once in all.
        each = np.array([n_good, n_bad]) / sums[:, 0]
        mean, squares = (each @ sums[:, 1:] / (n_good + n_bad)).reshape(2, -1)
        self.middle, self.spread = mean, np.sqrt((squares - mean**2).clip(0)) + 1e-9
        self.weights = _fit(lambda weights: total(lambda *sides: _pull(_pairs(*sides) / self.spread, weights)), len(mean))
        self.line = self._find_line(total, np.array([self.share, 1 - self.share]) / sums[:, 0])
        return self

    def _find_line(self, total: Total, each: np.ndarray) -> float:
        """Between the score that the share of bad documents doesn't exceed and the next one; where these are equal, at them.

        ``each`` is what a good and a bad document add to the share.
        """
        low = -total(lambda *sides: -self._plain(np.concatenate(sides)).min(keepdims=True), np.maximum)[0]
        high, below = np.nextafter(total(lambda *sides: self._plain(np.concatenate(sides)).max(keepdims=True), np.maximum)[0], np.inf), 0.0
        for _ in range(3):
            edges = np.linspace(low, high, STEPS + 1)
            counts = each @ total(lambda *sides: np.stack([_counts(self._plain(x), edges) for x in sides])).reshape(2, -1)
            at = min(int(np.searchsorted(below + np.cumsum(counts), 1 - self.share - 1e-9)), STEPS - 1)
            below += counts[:at].sum()
            low, high = edges[at], edges[at + 1]
        if below + counts[at] - (1 - self.share) > each.max() * (1 - 1e-6):
            return float(low)
        last, following = total(lambda *sides: _around(self._plain(np.concatenate(sides)), high), np.maximum) * (1, -1)
        return float((last + following) / 2 if np.isfinite(following) else last)

    def _plain(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.middle) / self.spread @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(rows), self.share)
        above = self._plain(rows) - self.line + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-above.clip(-500, 500)))


def _counts(scores: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many scores are from each edge up to the next one."""
    at = np.searchsorted(edges, scores, side="right") - 1
    return np.bincount(at[(at >= 0) & (at < len(edges) - 1)], minlength=len(edges) - 1).astype(float)


def _around(scores: np.ndarray, edge: float) -> np.ndarray:
    """The largest score below the edge, and the smallest other one, negated."""
    return np.array([scores[scores < edge].max(initial=-np.inf), (-scores[scores >= edge]).max(initial=-np.inf)])


def _pairs(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    """Differences of documents that meet: the longer list is gone through once a turn, the shorter one again and again."""
    n = max(len(better), len(worse)) if len(better) and len(worse) else 0
    at = np.arange(n * PARTNERS)
    return better[(at + at // max(1, n)) % max(1, len(better))] - worse[at % max(1, len(worse))] if n else np.zeros((0, better.shape[1]))


def _pull(differences: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the logistic loss of these pairs, one row for each weight."""
    wins = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
    return np.column_stack([-differences.T @ (1 - wins), (differences * (wins * (1 - wins))[:, None]).T @ differences])


def _fit(pull: Callable[[np.ndarray], np.ndarray], count: int, penalty: float = 1.0) -> np.ndarray:
    """Weights under which the better document of each pair wins, by Newton steps; the penalty keeps them finite."""
    weights = np.zeros(count)
    for _ in range(30):
        found = pull(weights).reshape(count, -1)
        step = np.linalg.solve(found[:, 1:] + penalty * np.eye(count), found[:, 0] + penalty * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from every labelled document; only sums over their features leave the tasks."""
    prepare_workers(documents.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([x.tobytes() for x in features(batch.column("text"))], pa.binary())], names=["key", "x"])

    # Features are much shorter than texts, so they are what is joined with the labels.
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    measured = texts.mapInArrow(measure, f"key {texts.schema['key'].dataType.simpleString()}, x binary")
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    rows = materialize(measured.join(known, "key").select("key", "label", "x"), "quality_features")
    counts = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    groups = materialize(_deal(rows, counts), "quality_groups") if len(counts) == 2 else rows

    def total(measure: Callable[..., np.ndarray], join: np.ufunc = np.add) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [measure(*(np.frombuffer(row[side]).reshape(-1, len(FEATURES)) for side in ("good", "bad"))) for batch in batches for row in batch.to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([join.reduce(found).tobytes()])], names=["found"])

        return join.reduce([np.frombuffer(r.found) for r in sorted(groups.mapInArrow(run, "found binary").collect())])

    labelled = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    return QualityModel.__new__(QualityModel).learn(total, counts.get(1, 0), counts.get(0, 0), labelled.get(1, 0) / max(1, sum(labelled.values())))


def _deal(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Put all documents into groups of about ``TOGETHER`` of the commoner label, one row per group.

    Documents of the rarer label are in as many groups as it takes to have about ``FEWEST`` of them, or all, in each.
    """
    rare = min(counts, key=lambda label: (counts[label], label))
    groups = math.ceil(max(counts.values()) / TOGETHER)
    times = min(groups, math.ceil(groups * FEWEST / counts[rare]))
    # Keys may follow a pattern, such as sources in turn, which mustn't decide who meets whom in every group.
    place = F.xxhash64("key") if groups > 1 else F.col("key")
    turns = F.sequence(F.lit(0), F.when(F.col("label") == rare, times - 1).otherwise(0))
    dealt = rows.select("*", F.explode(turns).alias("turn")).select(
        F.pmod(F.pmod(F.xxhash64("key"), F.lit(groups)) + F.col("turn"), F.lit(groups)).alias("group"), place.alias("place"), "label", "x")

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("x", "ascending")])
        sides = (group.filter(pc.equal(group.column("label"), label)).column("x").to_pylist() for label in (1, 0))
        return pa.table({name: pa.array([b"".join(side)], pa.binary()) for name, side in zip(("good", "bad"), sides, strict=True)})

    return dealt.groupBy("group").applyInArrow(pack, "good binary, bad binary")


def score(documents: DataFrame, model: QualityModel, *, text: str = "text", into: str = "score") -> DataFrame:
    """Add the quality score, from 0 to 1, to every document; a column already named ``into`` is replaced."""
    spark = documents.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c.lower() != into.lower()]
    read = free_name(documents, "_text")
    schema = documents.select(*[f"`{c}`" for c in kept]).schema.add(into, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, read):
            scores = shared.value.score(features(batch.column(read)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], names=[*kept, into])

    return documents.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias(read)).mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out and score all documents."""
    model = fit(documents, labels.where(~held_out()))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
