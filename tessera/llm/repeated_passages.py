"""Removal of passages that repeat within or across documents, by sliding runs of sentences.

A run of consecutive sentences is long enough with ``RUN_WORDS`` words and at
least two sentences. The shortest such run that starts with each sentence and the
shortest that ends with it are hashed, so that runs cover a repeated passage from
its first sentence to its last, and the hashes are joined over all documents. The
first place of a run, by document id and position, stays; every sentence that any
later place covers is removed.

A sentence ends at ``.``, ``!``, ``?`` or a line break. Long ones are cut further
after words picked by their hash or followed by themselves, so that a passage inside unpunctuated text is
cut alike wherever it stands.

Results for odd rows: a null text stays null and an empty one empty, with
nothing removed; texts shorter than a run keep all; of equal texts the one with
the smallest id stays whole; documents without an id stay whole and count as
first; rows with equal ids and texts count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import prepare_workers, slices, text_buffers
from tessera.llm.near_duplicates import _membership
from tessera.llm.shingles import _BYTE, _LOWER, find_words, run_hashes
from tessera.operators.materialize import materialize

RUN_WORDS = 20
#: Sentences with more words are cut further, on average after every fourth word.
LONG_SENTENCE = 20
_END = np.isin(np.arange(256), [*b".!?"])


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes; first word of each sentence, with the end of the last; first byte of each word; sentences per text."""
    raw, bounds = text_buffers(texts)
    starts, ends = find_words(raw, bounds)
    hashes = run_hashes(_BYTE[_LOWER[raw]], starts, ends)
    if not len(starts):
        return hashes, np.zeros(1, np.int64), starts, np.zeros(len(bounds), np.int64)
    lines = np.cumsum(raw == 10)
    final = _END[raw[ends - 1]]
    final[:-1] |= lines[starts[1:]] > lines[ends[:-1] - 1]
    of_text = np.searchsorted(starts, bounds)
    final[of_text[1:][of_text[1:] > of_text[:-1]] - 1] = True
    stops = np.flatnonzero(final) + 1
    size = np.diff(stops, prepend=0)
    inner = hashes % np.uint64(4) == 0
    inner[:-1] |= hashes[1:] == hashes[:-1]
    final |= np.repeat(size > LONG_SENTENCE, size) & inner
    first = np.concatenate([[0], np.flatnonzero(final) + 1])
    return hashes, first, starts, np.searchsorted(first, of_text)


def find_runs(first: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, end and text of the shortest runs that start or end with each sentence, each run once."""
    at = np.arange(len(first) - 1)
    text = np.searchsorted(bounds, at, side="right") - 1
    end = np.maximum(np.searchsorted(first, first[at] + RUN_WORDS), at + 2)
    start = np.minimum(np.searchsorted(first, first[at + 1] - RUN_WORDS, side="right") - 1, at - 1)
    whole = end <= bounds[text + 1]
    other = start >= bounds[text]
    other[other] = end[start[other]] != at[other] + 1
    return np.append(at[whole], start[other]), np.append(end[whole], at[other] + 1), np.append(text[whole], text[other])


def _runs(wanted=None):
    """Hash and place of each run; with ``wanted``, a broadcast bitmap, only of those that may be in it.

    A place has the number of the first sentence in its upper half and the number of sentences in its lower half.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first, _, bounds = sentences(batch.column("text"))
            start, end, text = find_runs(first, bounds)
            found = run_hashes(hashes, first[start], first[end]).view(np.int64)
            if wanted is not None:
                bit = found & (len(wanted.value) * 64 - 1)
                held = (wanted.value[bit >> 6] >> (bit & 63)) & 1 == 1
                found, start, end, text = found[held], start[held], end[held], text[held]
            yield pa.RecordBatch.from_arrays([
                pa.array(found), batch.column("doc").take(pa.array(text)), pa.array((start - bounds[text]) << 32 | (end - start))],
                names=["run", "doc", "at"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        raw, edges = text_buffers(batch.column("text"))
        _, first, starts, bounds = sentences(batch.column("text"))
        texts, counts, removed, spans = [], np.diff(bounds), [], []
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            gone = np.zeros(counts[i] + 1, bool)
            for place in runs or ():
                gone[place >> 32 : (place >> 32) + (place & 0xFFFFFFFF)] = True
            # A sentence reaches to the start of the next one, the first from the start of its text.
            cuts = np.concatenate([[edges[i]], starts[first[bounds[i] + 1 : bounds[i + 1]]], [edges[i + 1]]]) if counts[i] else edges[i : i + 2]
            kept, out, at = [], [], 0
            turns = [0, *(np.flatnonzero(gone[1 : counts[i]] != gone[: counts[i] - 1]) + 1).tolist(), len(cuts) - 1] if counts[i] else [0, 1]
            for a, b in zip(turns[:-1], turns[1:], strict=True):
                part = raw[cuts[a] : cuts[b]].tobytes().decode("utf-8", "replace")
                if gone[a]:
                    out.append({"start": at, "end": at + len(part)})
                else:
                    kept.append(part)
                at += len(part)
            texts.append("".join(kept) if batch.column("text")[i].is_valid else None)
            removed.append(int(gone[: counts[i]].sum()))
            spans.append(out)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc"), pa.array(texts, pa.string()), pa.array(counts), pa.array(removed, pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=["doc", "text", "n_sentences", "n_removed", "removed"])


def remove_repeats(documents: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the ``text`` left, ``n_sentences``, ``n_removed`` and ``removed``.

    ``removed`` lists the character ranges of the original text that were taken out, ends exclusive.
    """
    prepare_workers(documents.sparkSession)
    # A key may repeat with different texts, so a document is its key and its text.
    texts = documents.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")).alias("doc"), F.col(text).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    # Runs are found twice rather than stored: they take more room than the texts. The second time, a bitmap keeps most of
    # those that don't repeat out of the shuffle.
    columns = f"run bigint, doc {kind}, at bigint"
    place = F.struct("doc", "at")
    first = texts.mapInArrow(_runs(), columns).groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = materialize(first.where("n > 1").select("run", "first"), "repeated_runs")
    wanted = documents.sparkSession.sparkContext.broadcast(_membership(first.select(F.col("run").alias("doc"))))
    runs = texts.mapInArrow(_runs(wanted), columns)
    later = runs.join(first, "run").where(F.col("doc.key").isNotNull() & ~place.eqNullSafe(F.col("first"))).groupBy("doc").agg(F.collect_list("at").alias("runs"))
    return (texts.join(later, "doc", "left")
            .mapInArrow(_cut, f"doc {kind}, text string, n_sentences bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>")
            .select(F.col("doc.key").alias(key), F.col("text").alias(text), "n_sentences", "n_removed", "removed"))
