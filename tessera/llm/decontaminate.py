"""Benchmark decontamination by Wu-Manber search over words.

Every run of ``WINDOW`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern. Patterns of one length share a shift
table: for a pair of neighbouring words it holds how far the search may move
before that pair could end a pattern. Pairs that no pattern holds, nearly all
of a clean text, skip a whole window. Where the shift is zero, the pair's
bucket gives the patterns that end with it, and these are compared word by word.

Results for odd rows: a null text, or one without words, has no words, no hits
and is clean; items without an id or without words match nothing; an empty benchmark leaves
every document clean. Repeated item ids are reported once per document.
Columns other than the text pass through unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import free_name, prepare_workers

WINDOW = 13
#: Benchmark words searched for in one pass; a larger benchmark takes further passes of the same size.
WORDS_PER_PASS = 1_000_000

# Words are runs of lower-case letters, digits and bytes above 0x7F; A to Z are lower-cased, the rest separates.
_CLEAN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256))

OVERLAP = "n_words bigint, n_hit bigint, items array<string>, spans array<bigint>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_CLEAN).split()


class PatternTable:
    """Shift table and suffix buckets of the patterns of one length."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.bucket: dict[tuple, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple, item: str) -> None:
        for end in range(self.block, self.length + 1):
            pair = pattern[end - self.block : end]
            self.shift[pair] = min(self.length - end, self.shift.get(pair, self.skip))
        self.bucket[pattern[-self.block :]][pattern].add(item)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of every occurrence and the items that hold it."""
        end, n, block, skip, shift = self.length, len(text), self.block, self.skip, self.shift
        while end <= n:
            pair = tuple(text[end - block : end])
            step = shift.get(pair, skip)
            if not step:
                found = self.bucket[pair].get(tuple(text[end - self.length : end]))
                if found:
                    yield end - self.length, found
                step = 1
            end += step


def pattern_tables(items: Iterable[tuple[str, str | None]], window: int = WINDOW) -> list[PatternTable]:
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        if item is None:
            continue
        found = words(text)
        length = min(window, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            tables.setdefault(length, PatternTable(length)).add(tuple(found[start : start + length]), item)
    for table in tables.values():
        table.bucket = {k: dict(v) for k, v in table.bucket.items()}
    return list(tables.values())


def _passes(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in groups of whole items of about ``WORDS_PER_PASS`` words."""
    group, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        group.append((row[0], row[1]))
        size += len(row[1] or "") // 4 + 1
        if size >= WORDS_PER_PASS:
            yield group
            group, size = [], 0
    yield group


def find_overlaps(documents: DataFrame, benchmark: DataFrame, *, into: str = "overlap", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Add the column ``into`` with what each document shares with the benchmark.

    Its fields: ``n_words``; ``n_hit``, the words inside any benchmark window;
    ``items``, the benchmark items with such windows, sorted as text; ``spans``,
    first word and end of each stretch of hit words. A column already named
    ``into`` is replaced. Each pass broadcasts a bounded part of the benchmark
    and adds to what earlier passes found.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    found = documents.withColumn(into, F.struct(F.lit(0), F.lit(0), F.array(), F.array()).cast(f"struct<{OVERLAP}>"))
    for group in _passes(benchmark, item, item_text):
        found = found.mapInArrow(_matcher(spark.sparkContext.broadcast(group), text, into, window), found.schema)
    return found


def _matcher(shared, text: str, into: str, window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables(shared.value, window)
        for batch in batches:
            column = batch.schema.get_field_index(into)
            out = []
            for value, before in zip(batch.column(text), batch.column(column).to_pylist(), strict=True):
                found = words(value.as_py())
                hits, runs = set(before["items"]), [*zip(before["spans"][::2], before["spans"][1::2], strict=True)]
                for table in tables:
                    for start, owners in table.search(found):
                        hits |= owners
                        runs.append((start, start + table.length))
                merged: list[list[int]] = []
                for start, end in sorted(runs):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                out.append({"n_words": len(found), "n_hit": sum(b - a for a, b in merged), "items": sorted(hits),
                            "spans": [x for run in merged for x in run]})
            yield batch.set_column(column, batch.schema.field(column), pa.array(out, batch.schema.field(column).type))

    return match


def is_contaminated(overlap: str, share: int = 20) -> Column:
    """True where at least one word in ``share`` lies inside a benchmark window."""
    n_words, n_hit = F.col(overlap).n_words, F.col(overlap).n_hit
    return (n_hit > 0) & (n_hit * share >= n_words)


def overlap_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, hit words, number and digest of matching items, and the verdict."""
    found = find_overlaps(documents.select("doc_id", "text"), benchmark)
    items = F.col("overlap").items
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        is_contaminated("overlap").alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns only."""
    into = free_name(documents, "overlap")
    return find_overlaps(documents, benchmark, into=into).where(~is_contaminated(into)).drop(into)
