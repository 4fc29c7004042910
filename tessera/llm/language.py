"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of a bounded sample
of labelled text. A new text is parsed against it: the longest piece that
occurs in the sample is one phrase, and the next phrase starts where it ends.
Text of the same language needs few, long phrases. The language with the fewest
phrases per character wins.

Texts are lower-cased, and every run of characters that are not letters counts
as one space. Automata read UTF-8 bytes, so that every letter of every script
counts while the tables stay small. Parsing runs on stretches of ``STRETCH`` bytes side by side,
so a phrase also ends where a stretch ends.

Results for odd rows: a null text, or one without letters, is ``und`` with
score 0; equal phrase counts go to the first language in alphabetical order; a
single learned language wins with score 1; without any labelled text every text
is ``und``. All other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.batches import free_name, prepare_workers, slices

UNKNOWN = "und"
#: The labelled sample: documents per language, and characters of them that each automaton holds.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS = 20_000
STRETCH = 256


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case code point of every letter, and a space for everything else."""
    table = np.full(0x110000, 32, np.int32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            lower = letter.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def normalise(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the letters and single spaces of all texts end to end, and the offsets of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    folded = _folded()[points]
    keep = folded != 32
    keep[1:] |= folded[:-1] != 32
    full = bounds[:-1][bounds[:-1] < bounds[1:]]
    keep[full] = folded[full] != 32
    kept = folded[keep]
    sizes = 1 + (folded > 0x7F) + (folded > 0x7FF) + (folded > 0xFFFF)
    ends = np.concatenate([[0], np.cumsum(np.where(keep, sizes, 0))])
    return np.frombuffer(kept.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8), ends[bounds]


def _automaton(codes: list[int], letters: int) -> np.ndarray:
    """Moves of the suffix automaton of ``codes``, as (next row start) * 2 + (1 if a new phrase starts).

    Where the automaton has no move, the letter starts a new phrase from the root.
    """
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    root = np.array([moves[0].get(c, 0) for c in range(letters)], np.int32)
    table = np.tile(root * letters * 2 + 1, (len(moves), 1)).astype(np.int32)
    for state, own in enumerate(moves):
        if own:
            table[state, list(own)] = np.fromiter(own.values(), np.int32, len(own)) * letters * 2
    return table.ravel()


class LanguageModel:
    """One automaton per language over a shared alphabet."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = {k: normalise([samples[k]])[0] for k in self.languages}
        # Code 0 stands for bytes that no sample holds.
        self.codes = np.zeros(256, np.int32)
        known = np.unique(np.concatenate([*texts.values(), np.zeros(0, np.uint8)]))
        self.codes[known] = np.arange(1, len(known) + 1)
        self.tables = [_automaton(self.codes[texts[k]].tolist(), len(known) + 1) for k in self.languages]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases each text needs by each language, and its bytes."""
        points, bounds = normalise(texts)
        sizes = np.diff(bounds)
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        if not len(points) or not self.languages:
            return counts, sizes
        codes = self.codes[points]
        rows = np.repeat(np.arange(len(texts)), -(-sizes // STRETCH))
        number = np.arange(len(rows)) - np.searchsorted(rows, rows)
        starts = bounds[rows] + number * STRETCH
        lengths = np.minimum(bounds[rows + 1] - starts, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        rows, starts, lengths = rows[order], starts[order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(STRETCH), side="left")
        columns = [codes[starts[:n] + i] for i, n in enumerate(going.tolist()) if n]
        for k, table in enumerate(self.tables):
            state, ended = np.zeros(len(rows), np.int32), np.ones(len(rows), np.int32)
            for column in columns:
                n = len(column)
                move = table[state[:n] + column]
                ended[:n] += move & 1
                state[:n] = move >> 1
            counts[:, k] = np.bincount(rows, ended, len(texts))
        return counts, sizes

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Best language and score of each text: how much of the phrases of the best two the second needs, on 0 to 1."""
        counts, sizes = self.phrases(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = counts.argmin(axis=1)
        ranked = np.sort(counts, axis=1)
        score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(self.languages) > 1 else np.ones(len(texts))
        lettered = sizes > 0
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], np.where(lettered, score, 0)


def fit(labelled: DataFrame, *, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from up to ``SAMPLE_DOCUMENTS`` documents of each language, picked by a hash of their key."""
    labelled = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy(language).orderBy(F.xxhash64(key), F.col(key))
    picked = (labelled.select(key, language).withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= SAMPLE_DOCUMENTS).select(key).distinct())
    chosen = [r[0] for r in picked.collect()]
    # Of a longer text, one stretch from a place that its key decides.
    spare = F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(0))
    part = F.substring(text, (F.pmod(F.xxhash64(key, F.lit(1)), spare + 1) + 1).cast("int"), F.lit(SAMPLE_CHARACTERS))
    rows = labelled.where(F.col(key).isin(chosen)).select(language, part, key).collect()
    samples: dict[str, list[str]] = {}
    for name, value, _ in sorted(rows, key=lambda r: (r[0], len(r[1]), str(r[2]))):
        samples.setdefault(name, []).append(value)
    return LanguageModel({name: _spread(values) for name, values in samples.items()})


def _spread(texts: list[str]) -> str:
    """An equal share of ``SAMPLE_CHARACTERS`` from every text, shorter ones leaving theirs to the longer.

    The shares come from different places: the first text's from its start, the last one's from near its end.
    """
    left, out = SAMPLE_CHARACTERS, []
    for i, text in enumerate(texts):
        size = left // (len(texts) - i)
        start = max(0, len(text) - size) * i // len(texts)
        out.append(text[start : start + size])
        left -= len(out[-1])
    return " ".join(out)


def identify(documents: DataFrame, model: LanguageModel, *, text: str = "text", language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the predicted language and its score to every document; columns of these names are replaced."""
    spark = documents.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in {language, score}]
    schema = documents.select(*[f"`{c}`" for c in kept]).schema.add(language, "string").add(score, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches, text, 4 << 20):
            found, scores = own.identify([t or "" for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(found, pa.string()), pa.array(scores)],
                                             names=[*kept, language, score])

    return documents.mapInArrow(run, schema)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def language_report(documents: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out and predict the language of all."""
    model = fit(documents.where(~held_out()))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(documents: DataFrame, *, text: str = "text", language: str = "lang", wanted: list[str] | None = None) -> DataFrame:
    """The documents whose text has a recognisable language, one of ``wanted`` if that is given.

    Documents without a language get the predicted one; languages already named stay.
    """
    found, score = free_name(documents, "lang_pred"), free_name(documents, "lang_score")
    judged = identify(documents, fit(documents, text=text, language=language), text=text, language=found, score=score)
    kept = judged.where(F.col(found) != UNKNOWN) if wanted is None else judged.where(F.col(found).isin(wanted))
    return kept.withColumn(language, F.coalesce(language, found)).drop(found, score)
