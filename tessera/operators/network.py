"""A dense binary classifier trained on weighted rows.

MLlib's perceptron takes no row weights, so this network is trained here. In each
epoch every partition sums the gradient of its rows' weighted cross-entropy, the
sums are added up, and the driver takes one step with them (Adam). Only gradients
and network weights travel, never rows, and the result doesn't depend on how the
rows are partitioned, but for rounding.

Hidden layers are rectified. Small first weights and a penalty on large ones keep
the network close to a linear one where rows are few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.session import ship_package

RATE = 0.003
PENALTY = 0.02
SUMS = "total double, slopes binary"

#: One matrix per layer, with the biases as its last row.
Network = list[np.ndarray]


def new_network(widths: list[int], seed: int) -> Network:
    draw = np.random.default_rng(seed)
    return [np.vstack([draw.normal(0, math.sqrt(0.5 / a), (a, b)), np.zeros(b)]) for a, b in zip(widths[:-1], widths[1:], strict=True)]


def probabilities(network: Network, x: np.ndarray) -> np.ndarray:
    return _forward(network, x)[1]


def _forward(network: Network, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Input of each layer, and the probability of label 1."""
    inputs = []
    for i, layer in enumerate(network):
        inputs.append(x)
        x = x @ layer[:-1] + layer[-1]
        if i < len(network) - 1:
            x = np.maximum(x, 0)
    return inputs, 1 / (1 + np.exp(-np.clip(x[:, 0], -30, 30)))


def gradient(network: Network, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Slopes of the weighted cross-entropy, summed over the rows, for all weights end to end."""
    inputs, p = _forward(network, x)
    error, slopes = ((p - y) * weight)[:, None], []
    for layer, given in zip(network[::-1], inputs[::-1], strict=True):
        slopes.append(np.vstack([given.T @ error, error.sum(axis=0)]).ravel())
        error = error @ layer[:-1].T * (given > 0)
    return np.concatenate(slopes[::-1])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [r for batch in batches for r in batch.to_pylist()]
    if rows:
        yield _sums(sum(r["total"] for r in rows), sum(np.frombuffer(r["slopes"], "<f8") for r in rows))


def _sums(total: float, slopes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"total": [total], "slopes": [slopes.astype("<f8").tobytes()]})


def _layers(flat: np.ndarray, like: Network) -> Network:
    return [part.reshape(layer.shape) for part, layer in zip(np.split(flat, np.cumsum([layer.size for layer in like])[:-1]), like, strict=True)]


def fit_network(rows: DataFrame, hidden: list[int], epochs: int, seed: int = 42, *, features: str = "features", label: str = "label",
                weight: str = "weight") -> Network:
    """Train on array ``features``, 0/1 ``label`` and ``weight``; without rows the network stays untrained."""
    spark = rows.sparkSession
    ship_package(spark)
    first = rows.select(features).first()
    network = new_network([len(first[0]) if first else 1, *hidden, 1], seed)
    given = rows.select(features, label, weight)
    groups = math.ceil(math.sqrt(spark.sparkContext.defaultParallelism))
    mean, square = 0.0, 0.0
    for epoch in range(1, epochs + 1):
        shared = spark.sparkContext.broadcast(network)

        def summed(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total, slopes = 0.0, 0.0
            for batch in batches:
                if batch.num_rows:
                    x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                    y, w = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (1, 2))
                    total += float(w.sum())
                    slopes = slopes + gradient(shared.value, x, y, w)
            if total:
                yield _sums(total, slopes)

        parts = given.mapInArrow(summed, SUMS).repartition(groups).mapInArrow(_add_up, SUMS).collect()
        shared.destroy()
        if not parts:
            break
        slope = sum(np.frombuffer(p.slopes, "<f8") for p in parts) / sum(p.total for p in parts)
        # Biases carry no penalty.
        slope = slope + PENALTY * np.concatenate([np.vstack([layer[:-1], 0 * layer[-1:]]).ravel() for layer in network])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        step = RATE * mean / (1 - 0.9**epoch) / (np.sqrt(square / (1 - 0.999**epoch)) + 1e-8)
        network = [layer - change for layer, change in zip(network, _layers(step, network), strict=True)]
    return network


def add_probability(rows: DataFrame, network: Network, *, features: str = "features", into: str = "probability") -> DataFrame:
    """Add the probability of label 1."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(features).flatten().to_numpy(zero_copy_only=False)
            found = probabilities(shared.value, values.reshape(batch.num_rows, -1)) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, into])

    return rows.mapInArrow(run, rows.select("*").schema.add(into, "double"))


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    rows = [(i, j, row.tolist()) for i, layer in enumerate(network) for j, row in enumerate(layer)]
    spark.createDataFrame(rows, "layer int, position int, weights array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_network(spark: SparkSession, path: str) -> Network:
    rows = spark.read.parquet(path).orderBy("layer", "position").collect()
    return [np.array([r.weights for r in rows if r.layer == i]) for i in range(rows[-1].layer + 1)]
