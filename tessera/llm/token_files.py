"""Token ids as flat binary files that training code can memory-map.

A dataset is a folder of numbered parts in ascending document order. Each part
has three files without headers:

* ``part-00000.tokens``: the ids of its documents end to end, as little-endian
  unsigned integers of the width named in the index;
* ``part-00000.offsets``: 64-bit unsigned start of each document within the
  part's ids, and the end of the last one;
* ``part-00000.keys``: 64-bit signed document ids. Documents without an id come
  first in the dataset; the index counts them for each part.

The ``index`` table beside them has one row per part with its counts and its
base, the number of ids in all earlier parts, from a prefix sum over the parts.

Results for odd rows: a null text has only the end id; documents with equal ids
are all kept, next to each other; documents without an id are kept and read back
without one; an empty table gives a dataset without parts.

The folder must be one that all executors share: a mounted path or any store
that ``pyarrow.fs`` opens. A part is written under a name of its own attempt
and then renamed, so a repeated or lost task never leaves a broken part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import prepare_workers, slices
from tessera.llm.bpe import codec, read_definition
from tessera.session import work_path

#: Text in one part, at most on average; smaller tables are spread over the session's shuffle partitions.
PART_BYTES = 512 << 20
#: Pieces whose ids one task remembers before it starts over.
REMEMBERED = 1_000_000
INDEX = "part int, n_documents bigint, n_tokens bigint, base bigint, width int, n_unnamed bigint"


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, *, end_id: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the dataset; returns its index table."""
    spark = documents.sparkSession
    prepare_workers(spark)
    definition = read_definition(tokenizer)
    largest = max(Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1, end_id)
    width = 2 if largest < 1 << 16 else 4
    shared = spark.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, sizes, keys, unnamed = _encoder(shared.value), TaskContext.get().partitionId(), [], [], 0
        store, root = fs.FileSystem.from_uri(folder)
        name, attempt = f"{root}/part-{part:05d}", uuid4().hex
        with store.open_output_stream(f"{name}.tokens.{attempt}") as out:
            for batch in slices(batches, text, 4 << 20):
                for value in batch.column(text).to_pylist():
                    ids = np.array([*encode(value or ""), end_id], f"<u{width}")
                    sizes.append(len(ids))
                    out.write(ids.tobytes())
                unnamed += batch.column(key).null_count
                keys.append(batch.column(key).cast(pa.int64()).fill_null(0).to_numpy())
        if not sizes:
            store.delete_file(f"{name}.tokens.{attempt}")
            return
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8")
        for kind, data in (("offsets", offsets), ("keys", np.concatenate(keys).astype("<i8"))):
            with store.open_output_stream(f"{name}.{kind}.{attempt}") as out:
                out.write(data.tobytes())
        for kind in ("tokens", "offsets", "keys"):
            store.move(f"{name}.{kind}.{attempt}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "n_documents": [len(sizes)], "n_tokens": [int(offsets[-1])],
                                             "n_unnamed": [unnamed]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    ordered = documents.select(key, text).repartitionByRange(parts, key).sortWithinPartitions(key)
    # One small row for each part comes to the driver, which adds up the bases.
    written = sorted(ordered.mapInArrow(write, "part int, n_documents bigint, n_tokens bigint, n_unnamed bigint").collect())
    bases = [0, *accumulate(r.n_tokens for r in written)]
    index = spark.createDataFrame([(r.part, r.n_documents, r.n_tokens, base, width, r.n_unnamed) for r, base in zip(written, bases, strict=False)], INDEX)
    index.coalesce(1).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a dataset: ``doc_id``, global ``start``, ``n_tokens`` and ``ids_crc32``.

    ``ids_crc32`` is the checksum of the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in (r for batch in batches for r in batch.to_pylist()):
            name = f"{root}/part-{row['part']:05d}"
            keys, offsets = (_numbers(store, f"{name}.{kind}", dtype) for kind, dtype in (("keys", "<i8"), ("offsets", "<u8")))
            tokens = _numbers(store, f"{name}.tokens", f"<u{row['width']}")
            bounds = offsets.astype(np.int64)
            for at in range(0, len(keys), 10_000):
                edge = bounds[at : at + 10_001]
                sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True)]
                named = np.arange(at, at + len(sums)) >= row["n_unnamed"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys[at : at + 10_000], mask=~named), "start": edge[:-1] + row["base"], "n_tokens": np.diff(edge),
                    "ids_crc32": pa.array(sums, pa.int64())})

    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    parts = max(1, index.count())
    return index.repartition(parts, "part").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_report(documents: DataFrame, tokenizer: str, *, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Write the documents as token files, in a new shared folder unless one is given, and read them back."""
    folder = folder or work_path(documents.sparkSession, "tokens", fresh=True)
    write_tokens(documents, tokenizer, folder, end_id=end_id)
    return read_tokens(documents.sparkSession, folder)


def _numbers(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's numbers, mapped into memory where the store is a mounted folder."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


@lru_cache(maxsize=2)
def _encoder(definition: str):
    """A function from text to ids that gives what the tokenizers library gives for this file.

    Where the library cuts texts into the pieces of byte-level BPE, it encodes each different piece once.
    """
    own = Tokenizer.from_str(definition)
    own.no_truncation()
    own.no_padding()
    if not codec(definition).cuts_alike:
        return lambda text: own.encode(text, add_special_tokens=False).ids

    class Known(dict):
        def __missing__(self, piece: str | int) -> list[int]:
            self[piece] = ids = [piece] if isinstance(piece, int) else own.encode(piece, add_special_tokens=False).ids
            return ids

    known, pieces = Known(), codec(definition).pieces

    def encode(text: str) -> Iterator[int]:
        if len(known) > REMEMBERED:
            known.clear()
        return chain.from_iterable(map(known.__getitem__, pieces(text)))

    return encode
