"""Exact n-gram Jaccard join of documents with a token-group matrix.

The join finds every pair of texts whose sets of word shingles have a Jaccard
similarity of at least ``percent`` / 100, in three steps:

1. *Groups of similar documents.* Two sets that similar differ in few shingles.
   Each set is therefore cut by a hash into one part more than the differences
   it may have, so that similar sets agree on at least one whole part. Documents
   connected through equal parts form a group; no link crosses groups.
2. *Blocks.* A group's documents are dealt to blocks of bounded size, and each
   pair of blocks is one unit of work, so a huge group spreads over many tasks.
3. *Token-group matrix.* Within a unit, neighbouring documents form small groups
   whose token unions are stored. A query document can only reach the threshold
   with a member if its overlap with the group's union does; only such groups
   are opened, and their members are compared exactly.

Texts are compared by the 64-bit hashes of their shingles.

Results for odd rows: a null text, or one without words, has no shingles and is
linked with nothing; equal texts are always linked; a null document id is kept,
and doesn't name a component unless all its documents lack ids. Rows with equal
ids are separate documents with the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import free_name, prepare_workers, slices
from tessera.llm.components import connected_components
from tessera.llm.shingles import mix, shingle_sets
from tessera.operators.joins import broadcast_if_small
from tessera.operators.materialize import materialize

#: Shingles in a block of documents that are compared with each other in one task.
BLOCK_SHINGLES = 1 << 19
#: Shingles whose parts share a bucket when parts of several texts are looked for.
BUCKET_SHINGLES = 1 << 20
#: Documents whose token union is stored together.
GROUP_DOCUMENTS = 16
#: Least and most counters in a sketch. Larger sets have more, at least one for every eight shingles, as far as that goes.
CELLS = 128, 1 << 14
#: Documents with an equal part are sorted by size, and each is compared by sketch with so many before it. Where even more
#: are of a fitting size, it is also connected with its neighbour unseen, which can only make groups larger.
COMPARED = 512
#: Dropped documents that are sent to all tasks, as one number each.
DROPPED_AT_ONCE = 4_000_000


@lru_cache(maxsize=8)
def _size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least set size of each class, its number of parts, and how many of a set's parts may be empty.

    Classes are so wide that similar sets lie in the same class or in neighbouring ones. A set of size a and a larger
    one differ in at most a * (100 - percent) / percent shingles.
    """
    least = [1]
    while least[-1] < 1 << 40:
        least.append((least[-1] * 100 // percent) * 100 // percent + 1)
    least = np.array(least, np.int64)
    differ = (least[1:] - 1) * (100 - percent) // percent
    spare = differ // 16 + (differ > 0)
    return least, differ + 1 + spare, spare


def signatures(tokens: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of parts of each set such that any two similar sets share one, and the set that each belongs to."""
    least, n_parts, spare = _size_classes(percent)
    sizes = np.diff(bounds)
    own = np.searchsorted(least, sizes, side="right") - 1
    found, owner = [], []
    # A set is the smaller or equal one of a pair in its own class, and may be the larger one for the class below.
    smaller = -(-sizes * percent // 100) < least[np.maximum(own, 0)]
    for classes, sets in ((own, np.flatnonzero(sizes > 0)), (own - 1, np.flatnonzero((sizes > 0) & (own > 0) & smaller))):
        if not len(sets):
            continue
        size = sizes[sets]
        parts = n_parts[classes[sets]]
        first = np.cumsum(parts) - parts
        row = np.repeat(np.arange(len(sets)), size)
        at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + bounds[sets][row]
        value = mix(tokens[at])
        part = first[row] + (value % parts[row].astype(np.uint64)).astype(np.int64)
        value = mix(value)
        low = np.bincount(part, (value & np.uint64(0xFFFFFFFF)).astype(float), first[-1] + parts[-1]).astype(np.uint64)
        high = np.bincount(part, (value >> np.uint64(32)).astype(float), first[-1] + parts[-1]).astype(np.uint64)
        full = np.bincount(part, minlength=len(low)) > 0
        of = np.repeat(np.arange(len(sets)), parts)
        number = np.arange(len(low)) - first[of]
        label = (classes[sets][of] << 44 | number).astype(np.uint64)
        found.append(mix(low + (high << np.uint64(32)) + mix(label))[full])
        owner.append(sets[of[full]])
        # Sets with too many empty parts might share only those: they also give their smallest shingles, of which
        # similar sets share at least one.
        empty = parts - np.bincount(of[full], minlength=len(sets))
        for s in sets[empty > spare[classes[sets]]]:
            shared = -(-int(sizes[s]) * percent // 100)
            found.append(mix(tokens[bounds[s] : bounds[s + 1] - shared + 1] ^ np.uint64(0x5BF0)))
            owner.append(np.full(len(found[-1]), s))
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.concatenate(owner or [np.zeros(0, np.int64)])


def _with_size(size: int):
    """Number of shingles, and a sketch: how many of them fall into each of a power of two of cells, up to 255."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, bounds = shingle_sets(batch.column("text"), size)
            sizes = np.diff(bounds)
            cells = np.clip(1 << np.ceil(np.log2(np.maximum(sizes, 8) / 8)).astype(np.int64), *CELLS)
            edges = np.concatenate([[0], np.cumsum(cells)])
            cell = np.repeat(edges[:-1], sizes) + (tokens >> np.uint64(40)).astype(np.int64) % np.repeat(cells, sizes)
            counts = np.minimum(np.bincount(cell, minlength=edges[-1]), 255).astype(np.uint8)
            sketches = [counts[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc"), pa.array(sizes), pa.array(sketches, pa.binary())],
                names=["key", "doc", "n_shingles", "sketch"])

    return run


def _part_hashes(size: int, percent: int, buckets: int):
    """The parts of all texts, dealt to buckets: short hashes of a bucket's parts, and the text of each.

    Half of a hash is enough within a bucket. Two parts that agree there by chance only cost one comparison more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=4 << 20):
            docs, first = np.unique(batch.column("doc").to_numpy(), return_index=True)
            found, owner = signatures(*shingle_sets(batch.column("text").take(pa.array(first)), size), percent)
            bucket = (found % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, part, doc = bucket[order], (found[order] >> np.uint64(32)).astype(np.uint32), docs[owner[order]]
            edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
            runs = list(zip(edges[:-1], edges[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[edges[:-1]]), *(pa.array([x[a:b].tobytes() for a, b in runs], pa.binary()) for x in (part, doc))],
                names=["bucket", "parts", "docs"])

    return run


def _parts_of_several(key: tuple, table: pa.Table) -> pa.Table:
    """Parts of a bucket that at least two different texts have, named after these texts."""
    part, doc = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("parts", np.uint32), ("docs", np.int64)))
    order = np.argsort(part)
    same = part[order][1:] == part[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((doc[order], part[order]))]
    part, doc = part[order], doc[order]
    fresh = np.ones(len(part), bool)
    fresh[1:] = (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])
    part, doc = part[fresh], doc[fresh]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    texts = np.diff(first, append=len(part))
    names = mix(np.add.reduceat(mix(doc.view(np.uint64)), first)) if len(first) else np.zeros(0, np.uint64)
    several = np.repeat(texts > 1, texts)
    return pa.table({"part": np.repeat(names, texts)[several].view(np.int64), "doc": doc[several]})


def _distances(sketches: np.ndarray):
    """A function of two arrays of rows that gives the distances between their sketches.

    Sketches that are compared have as many cells or twice as many; the larger one is folded to the size of the other.
    """
    cells = np.fromiter(map(len, sketches), np.int64, len(sketches))
    place, tables = {}, {}
    for size in np.unique(cells).tolist():
        own, double = np.flatnonzero(cells == size), np.flatnonzero(cells == 2 * size)
        folded = np.frombuffer(b"".join(sketches[double]), np.uint8).reshape(-1, 2, size).sum(axis=1, dtype=np.int16)
        tables[size] = np.concatenate([np.frombuffer(b"".join(sketches[own]), np.uint8).reshape(-1, size), np.minimum(folded, 255)])
        place[size] = np.zeros(len(cells), np.int64)
        place[size][np.concatenate([own, double])] = np.arange(len(own) + len(double))

    def between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart, least = np.zeros(len(a), np.int64), np.minimum(cells[a], cells[b])
        for size in np.unique(least).tolist():
            at = np.flatnonzero(least == size)
            table, row = tables[size], place[size]
            apart[at] = np.abs(table[row[a[at]]] - table[row[b[at]]]).sum(axis=1)
        return apart

    return between


def _connect(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each node is connected with, once the nodes ``a`` are also connected with the nodes ``b``."""
    while (least[a] != least[b]).any():
        u, v = least[a], least[b]
        np.minimum.at(least, np.maximum(u, v), np.minimum(u, v))
        while (least[least] != least).any():
            least = least[least]
    return least


def _close_pairs(percent: int):
    """Links between documents that may be similar, from rows sorted by part.

    Each document of a batch is linked with one that stands for all it is connected with there, so that many alike
    documents don't give a link for every two of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            part, doc, n = (batch.column(c).to_numpy() for c in ("part", "doc", "n"))
            sketch = np.array([*batch.column("sketch").to_pylist(), None], object)[:-1]
            own = (part, doc, n, sketch)
            part, doc, n, sketch = own if tail is None else (np.concatenate([a[-COMPARED:], b]) for a, b in zip(tail, own, strict=True))
            tail, fresh = (part, doc, n, sketch), len(part) - batch.num_rows
            docs, node = np.unique(doc, return_inverse=True)
            least, distances = np.arange(len(docs)), _distances(sketch)
            for back in range(1, min(COMPARED, len(part) - 1) + 1):
                at = np.flatnonzero(part[back:] == part[:-back]) + back
                at = at[(at >= fresh) & (n[at - back] * 100 >= n[at] * percent)]
                if not len(at):
                    break
                new = at[least[node[at]] != least[node[at - back]]]
                total = n[new] + n[new - back]
                near = new[distances(new, new - back) * (100 + percent) <= total * (100 - percent)]
                least = _connect(least, node[near], node[near - back])
                if back == COMPARED:
                    least = _connect(least, node[at], node[at - 1])
                    least = _connect(least, node[at], node[at - back])
            linked = np.flatnonzero(least != np.arange(len(docs)))
            yield pa.RecordBatch.from_arrays([pa.array(docs[linked]), pa.array(docs[least[linked]])], names=["u", "v"])

    return run


def _membership(docs: DataFrame) -> np.ndarray:
    """A bitmap of hashed documents, as 64-bit words: bounded in size, and sure only about those that are not in it."""
    bits = min(1 << 28, max(1 << 20, 1 << (16 * docs.count()).bit_length()))
    place = docs.select((F.col("doc").bitwiseAND(bits - 1)).alias("bit"))
    words = place.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("set")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("set").to_numpy()
    return bitmap


def _token_sets(size: int, wanted):
    """Shingles of the texts that may be in ``wanted``, a broadcast bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = wanted.value
        for batch in slices(batches):
            bit = batch.column("doc").to_numpy() & (len(bitmap) * 64 - 1)
            batch = batch.filter(pa.array((bitmap[bit >> 6] >> (bit & 63)) & 1 == 1))
            tokens, bounds = shingle_sets(batch.column("text"), size)
            packed = [tokens[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc"), pa.array(packed, pa.binary())], names=["key", "doc", "tokens"])

    return run


def _compare(percent: int):
    """Links within a unit: each document's linked rows, and a document that stands for all it is connected with."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        left, right = key[1].as_py(), key[2].as_py()
        docs, first = np.unique(table.column("doc").to_numpy(), return_index=True)
        table = table.take(first)
        block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
        sets = [np.frombuffer(t.as_py(), np.uint64) for t in table.column("tokens")]
        # Similar documents mostly have the same smallest shingle; sorted by it, they stand in the same groups.
        order = np.lexsort(([int(s[0]) for s in sets], block))
        docs, block, copies, sets = docs[order], block[order], copies[order], [sets[i] for i in order]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
        edges = np.arange(0, len(sets), GROUP_DOCUMENTS)
        stops = np.minimum(edges + GROUP_DOCUMENTS, len(sets))
        unions = [np.unique(tokens[bounds[a] : bounds[b]]) for a, b in zip(edges, stops, strict=True)]
        union_at = np.cumsum([0, *map(len, unions)])[:-1]
        union = np.concatenate(unions)
        marked = np.zeros(tokens.max() + 1, np.int32)
        root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        for q in range(len(sets)):
            own = tokens[bounds[q] : bounds[q + 1]]
            marked[own] = 1
            g0 = q // GROUP_DOCUMENTS
            held = np.add.reduceat(marked[union[union_at[g0] :]], union_at[g0:] - union_at[g0])
            opened = np.flatnonzero(held * 100 >= percent * len(own)) + g0
            for run_ in np.split(opened, np.flatnonzero(np.diff(opened) > 1) + 1) if len(opened) else ():
                a, b = max(edges[run_[0]], q + 1), stops[run_[-1]]
                if a >= b:
                    continue
                shared = np.add.reduceat(marked[tokens[bounds[a] : bounds[b]]], bounds[a:b] - bounds[a])
                linked = shared * 100 >= percent * (sizes[q] + sizes[a:b] - shared)
                if left != right:
                    linked &= block[a:b] != block[q]
                linked = np.flatnonzero(linked) + a
                if len(linked):
                    links[q] += copies[linked].sum()
                    links[linked] += copies[q]
                    joined = np.unique(root[np.append(linked, q)])
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
            marked[own] = 0
        return pa.table({"u": docs, "v": docs[root], "links": links})

    return run


def _shared_parts(texts: DataFrame, shingle: int, percent: int, shingles: int) -> DataFrame:
    """Parts that at least two different texts have, with each text that has them.

    Nearly all parts belong to one text only, and there are many for each text. So they are shuffled packed, not as rows.
    Parts that the same texts have lead to the same pairs: they all get one name, made from those texts.
    """
    buckets = 1 << (shingles // BUCKET_SHINGLES).bit_length()
    parts = texts.select("doc", "text").mapInArrow(_part_hashes(shingle, percent, buckets), "bucket int, parts binary, docs binary")
    return parts.groupBy("bucket").applyInArrow(_parts_of_several, "part bigint, doc bigint").distinct()


def find_near_duplicates(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 5,
                         percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest key that links reach from the document, its own included, and ``n_links`` the
    number of documents it is linked with directly.
    """
    prepare_workers(documents.sparkSession)
    texts = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("doc"), F.col(text).alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    rows = materialize(texts.mapInArrow(_with_size(shingle), f"key {kind}, doc bigint, n_shingles bigint, sketch binary"), "sizes")
    distinct = rows.where("n_shingles > 0").groupBy("doc").agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.max("n_shingles").alias("n"))

    # 1. Groups of documents that may be similar.
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    parts = materialize(_shared_parts(texts, shingle, percent, shingles), "parts")
    sketches = rows.select("doc", F.col("n_shingles").alias("n"), "sketch").join(parts.select("doc").distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    sorted_parts = parts.join(sketches, "doc").repartition("part").sortWithinPartitions("part", "n", "doc")
    close = sorted_parts.select("part", "doc", "n", "sketch").mapInArrow(_close_pairs(percent), "u bigint, v bigint")
    groups = connected_components(close).withColumnsRenamed({"node": "doc", "component": "group"})

    # 2. Blocks of bounded size within each group.
    members = materialize(distinct.join(groups, "doc"), "members")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("doc", F.lit(1)), "blocks").cast("int"))
    # Most texts are in no group: a bitmap keeps them out of the shuffle.
    wanted = documents.sparkSession.sparkContext.broadcast(_membership(members))
    sets = texts.mapInArrow(_token_sets(shingle, wanted), f"key {kind}, doc bigint, tokens binary")
    same = (F.col("m.doc") == F.col("t.doc")) & F.col("m.key").eqNullSafe(F.col("t.key"))
    sets = sets.alias("t").join(members.alias("m"), same).select("m.doc", "m.copies", "m.group", "m.block", "m.blocks", "t.tokens")
    units = (sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}).drop("blocks", "other"))

    # 3. Exact comparison, unit by unit.
    found = materialize(units.groupBy("group", "left", "right").applyInArrow(_compare(percent), "u bigint, v bigint, links bigint"), "links")
    components = connected_components(found).withColumnsRenamed({"node": "doc"})
    links = found.groupBy(F.col("u").alias("doc")).agg(F.sum("links").alias("links"))
    named = distinct.join(components, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    names = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(names, "component").join(links, "doc", "left")
    named = named.select("doc", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(named, "doc", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each set of connected near duplicates: the one with the smallest key.

    A key that repeats with different texts names several documents; the smallest text hash then decides. Rows that repeat
    both stay or go together, and rows without a key stay.
    """
    name, row = free_name(documents, "_document"), free_name(documents, "_row")
    named = documents.withColumn(name, F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text")))
    found = find_near_duplicates(named.select(name, text), key=name, text=text, shingle=shingle, percent=percent)
    dropped = found.where((F.col(name) != F.col("component_id")) & F.col(name)["key"].isNotNull()).select(F.xxhash64(name).alias(row)).distinct()
    # One number for each dropped document goes to the texts, which needn't be shuffled then.
    dropped = broadcast_if_small(materialize(dropped, "dropped"), DROPPED_AT_ONCE)
    return named.withColumn(row, F.xxhash64(name)).join(dropped, row, "left_anti").drop(name, row)
