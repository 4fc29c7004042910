"""Exact top-k inner products by norm-bucketed retrieval.

Vectors are sorted by length into buckets. Each query first meets the bucket of
the longest vectors, whose k-th best product is a floor for its result. A bucket
is then skipped when even a parallel vector of its greatest length stays below
the floor. Otherwise the floor gives a local cosine threshold: where it is low,
only vectors too short to reach it are left out; where it is high, the query's
largest coordinate also bounds what the matching coordinate of a candidate may
be. The products of the vectors left are computed in full.

Components are turned into integers, so products are exact and ties are real;
they go to the smaller id.

Results for odd rows: vectors that are null or hold null or non-finite
components take no part, as query or candidate, nor do rows without an id; a
vector is compared with those of its own number of components; a query with
fewer than k candidates gets them all; rows with equal ids are left out of each
other's results; a row that repeats both id and vector counts once, and different
query vectors with one id share one result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.batches import prepare_workers
from tessera.operators.materialize import materialize

BUCKET_ROWS = 8192
QUERY_ROWS = 2048
#: Local cosine thresholds from which coordinates are checked before products are computed.
COORDINATE_COSINE = 0.8


def _pack(limit: int):
    """Rows in the order given, as blocks of ids and vectors with the greatest and least length in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            # Repeated rows follow each other.
            fresh = np.ones(batch.num_rows, bool)
            ids = batch.column("id").to_numpy()
            for i in [0, *(np.flatnonzero(ids[1:] == ids[:-1]) + 1).tolist()]:
                before = batch.slice(i - 1, 1) if i else last
                fresh[i] = before is None or not batch.slice(i, 1).equals(before)
            last = batch.slice(batch.num_rows - 1, 1)
            batch = batch.filter(pa.array(fresh))
            if not batch.num_rows:
                continue
            dims = batch.column("dims").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)]
            for a, b in ((i, min(i + limit, end)) for start, end in zip(cuts[:-1], cuts[1:], strict=True) for i in range(start, end, limit)):
                part = batch.slice(a, b - a)
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype("<i8")
                lengths = part.column("length").to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "dims": pa.array([int(dims[a])], pa.int32()), "longest": [float(lengths.max())], "rows": pa.array([b - a], pa.int32()),
                    "ids": [part.column("id").to_numpy().astype("<i8").tobytes()], "vectors": [vectors.tobytes()]})

    return run


BLOCK = "dims int, longest double, rows int, ids binary, vectors binary"


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search(k: int):
    """Each query's best candidates in one bucket, given the floor it has from the longest vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            ids, query_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
            vectors = np.frombuffer(row["vectors"], "<i8").reshape(len(ids), -1)
            queries = np.frombuffer(row["queries"], "<i8").reshape(len(query_ids), -1)
            floors = np.frombuffer(row["floors"], "<f8") if row["floors"] else np.full(len(query_ids), -np.inf)
            lengths, query_lengths = (np.linalg.norm(x.astype(float), axis=1) for x in (vectors, queries))
            if lengths.max() * query_lengths.max() < 1 << 52:  # floating-point products of such integers are exact, and faster
                vectors, queries = vectors.astype(float), queries.astype(float)
            order = np.argsort(-lengths)
            ids, vectors, lengths = ids[order], vectors[order], lengths[order]
            found: list[tuple] = []
            for q, (query, floor, length) in enumerate(zip(queries, floors, query_lengths, strict=True)):
                # Length pruning; the small margin covers rounding of the lengths.
                reach = np.searchsorted(-lengths * length * (1 + 1e-9), -floor, side="right") if np.isfinite(floor) else len(ids)
                if not reach:
                    continue
                near = slice(0, reach)
                cosine = floor / (length * lengths[0]) if floor > 0 else 0.0
                if cosine >= COORDINATE_COSINE:
                    # With unit vectors u and v, u.v >= c needs |u_f - v_f| <= sqrt(2 - 2c) in every coordinate f.
                    f = np.abs(query).argmax()
                    own = vectors[near, f] / np.maximum(lengths[near], 1e-300)
                    least = floor / (length * np.maximum(lengths[near], 1e-300))
                    near = np.flatnonzero(np.abs(own - query[f] / length) <= np.sqrt(np.maximum(2 - 2 * least, 0)) + 1e-6)
                scores = vectors[near] @ query
                other = (ids[near] != query_ids[q]) & (scores >= floor)
                scores, candidates = scores[other], ids[near][other]
                top = _best(scores, candidates, k)
                found.append((np.full(len(top), query_ids[q]), candidates[top], scores[top].astype(np.int64)))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["query_id", "id", "score"])

    return run


FOUND = "query_id bigint, id bigint, score bigint"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _add_floors(k: int):
    """Each query's k-th best score among the longest vectors, in the order of its block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            ids = np.frombuffer(row["query_ids"], "<i8")
            [searched] = [*_search(k)(iter([pa.RecordBatch.from_pylist([{**row, "floors": None}])]))]
            owner, score = searched.column("query_id").to_numpy(), searched.column("score").to_numpy()
            count = {i: 0 for i in ids.tolist()}
            least: dict[int, float] = {}
            for i, s in zip(owner.tolist(), score.tolist(), strict=True):
                count[i] += 1
                least[i] = min(s, least.get(i, np.inf))
            floors = np.array([least[i] if count[i] == k else -np.inf for i in ids.tolist()], "<f8")
            lengths = np.linalg.norm(np.frombuffer(row["queries"], "<i8").reshape(len(ids), -1).astype(float), axis=1)
            needs = float((floors / np.maximum(lengths, 1e-300)).min())
            yield pa.RecordBatch.from_pydict({
                "dims": pa.array([row["dims"]], pa.int32()), "query_ids": [row["query_ids"]], "queries": [row["queries"]], "floors": [floors.tobytes()], "needs": [needs]})

    return run


def top_products(vectors: DataFrame, is_query: Column, *, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """The k candidates with the highest inner product for each query row: ``query_id``, ``rank``, ``key``, ``score``.

    Components count as ``floor(scale * x)``. Queries and candidates come from the same table; a query doesn't find itself.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = (vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(key).cast("bigint").alias("id"), whole.alias("vector"), is_query.alias("asked")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = materialize(rows.withColumns({"length": F.sqrt(square), "dims": F.size("vector")}), "vectors")
    parts = max(1, -(-rows.count() // BUCKET_ROWS))
    buckets = (rows.repartitionByRange(parts, "dims", F.desc("length"), "id").sortWithinPartitions("dims", F.desc("length"), "id", "vector")
               .select("id", "vector", "length", "dims").mapInArrow(_pack(BUCKET_ROWS), BLOCK))
    buckets = materialize(buckets, "buckets")
    queries = (rows.where("asked").repartitionByRange(max(1, parts // 8), "dims", "length", "id").sortWithinPartitions("dims", "length", "id", "vector")
               .select("id", "vector", "length", "dims").mapInArrow(_pack(QUERY_ROWS), BLOCK)
               .select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    longest = buckets.groupBy("dims").agg(F.max_by(F.struct("ids", "vectors"), F.struct("longest", "rows")).alias("b")).select("dims", "b.*")
    asked = queries.join(longest, "dims").mapInArrow(_add_floors(k), "dims int, query_ids binary, queries binary, floors binary, needs double")
    asked = materialize(asked, "queries")
    # Blocks of queries go to every share of the buckets, and there meet those long enough for at least one of their floors.
    shares = min(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = buckets.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))
    asked = asked.withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))))
    pairs = dealt.join(asked, ["share", "dims"]).where(F.col("longest") * (1 + 1e-9) >= F.col("needs"))
    found = pairs.select("ids", "vectors", "query_ids", "queries", "floors").mapInArrow(_search(k), FOUND)
    return _ranked(found, k).select("query_id", "rank", F.col("id").alias(key), "score")
