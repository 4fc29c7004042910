"""SHA-256 over ordered pieces of text that may be too many for one row or one task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.batches import prepare_workers

EMPTY = hashlib.sha256().hexdigest()


def ordered_digests(pieces: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """Columns ``key`` and ``sha256``: the digest of each key's pieces in ascending ``order``, joined by ``separator``.

    Pieces stream through the digest in sorted order, so a task never holds more than one batch of them. Null keys count
    as one key and null pieces as empty text.
    """
    prepare_workers(pieces.sparkSession)
    kind = pieces.schema[key].dataType.simpleString()
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, found = [], []
            for name, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or name != current:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((text or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(found, pa.string())], names=["key", "sha256"])
            kept = batch.column(0).type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kept), pa.array([digest.hexdigest()])], names=["key", "sha256"])

    sorted_pieces = pieces.repartition(key).sortWithinPartitions(key, order).select(key, piece)
    return sorted_pieces.mapInArrow(run, f"key {kind}, sha256 string").withColumnRenamed("key", key)
