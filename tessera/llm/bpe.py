"""Byte-level BPE encoding and decoding with a pair occurrence index.

A partition's texts are cut into pieces (words with their leading space, runs
of digits, of other marks, of white space), and every piece not seen before is
laid out as byte symbols in one long row. An index maps each pair of
neighbouring symbols that has a merge rank to all its positions. The ranks that
occur are applied in ascending order, each to all its positions at once, and
the pairs this creates or breaks are updated in the index. The pieces' token
ids then serve every text that holds them.

Results for odd rows: a null text encodes as the empty text, with no ids; the
strings of special tokens become their ids, as the vocabulary's own library
does, and decode to the same strings. Repeated and very long texts need nothing
special.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tessera.llm.batches import prepare_workers, slices

_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same pieces, found faster, for texts in which the two engines agree on what letters, digits and spaces are.
_COMMON_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_UNCOMMON = re.compile(r"[^\t\n\r -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f]")
#: Pieces remembered by one task before it starts over, and characters of text encoded together; both bound its memory.
REMEMBERED = 250_000
TOGETHER = 12_000_000


class _Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``picked`` of ``flat`` end to end, and the end of each."""
    length = sizes[picked]
    ends = np.cumsum(length)
    at = np.repeat(starts[picked] - ends + length, length)
    at += np.arange(len(at))
    return flat[at], ends


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable letter; others than these take code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairIndexCodec:
    """Encoder and decoder for the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = _byte_letters()
        #: Whether the file asks for just the pieces that this class cuts.
        self.cuts_alike = not spec["normalizer"] and spec["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        vocabulary = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in special.items()}
        self.special = special
        longest_first = sorted(special, key=len, reverse=True)
        self.split_special = re.compile("|".join(map(re.escape, longest_first))) if special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.left, self.right = left, right
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.byte_id = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_id[byte] = vocabulary[letter]
        tokens = [self.token_bytes.get(i, b"") for i in range(max(self.token_bytes) + 1)]
        self.token_flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.forget()

    def forget(self) -> None:
        self.number = _Numbering()
        self.flat, self.start, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or -1."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], -1)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces end to end, and how many each piece has."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        # One row of symbols, with -1 between pieces so that no pair crosses them.
        starts = np.concatenate([[1], np.cumsum(sizes + 1) + 1])
        symbol = np.full(starts[-1], -1, np.int64)
        inside = np.ones(len(symbol), bool)
        inside[0] = False
        inside[starts[1:] - 1] = False
        symbol[inside] = self.byte_id[np.frombuffer(b"".join(raw), np.uint8)]
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self._rank(symbol[positions], symbol[after[positions]])
            positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for i, rank in enumerate(ranks[cuts[:-1]].tolist()):
                group = positions[cuts[i] : cuts[i + 1]]
                if rank in index:
                    index[rank].append(group)
                else:
                    index[rank] = [group]
                    heapq.heappush(active, rank)

        add(np.flatnonzero(inside[:-1] & inside[1:]))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = np.concatenate(lists) if len(lists) > 1 else lists[0]
            a, b = self.left[rank], self.right[rank]
            at = at[(symbol[at] == a) & (symbol[after[at]] == b)]
            if len(at) > 1:
                at = np.sort(at)
                at = at[np.concatenate([[True], at[1:] != at[:-1]])]
            if a == b and len(at) > 1:
                # In a run of one symbol every second pair merges, counted from the run's start.
                new_run = np.concatenate([[True], after[at[:-1]] != at[1:]])
                first = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - first) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at] = self.made[rank]
            symbol[gone] = -2
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            add(np.concatenate([left[symbol[left] >= 0], at]))
        kept = symbol >= 0
        ends = np.concatenate([[0], np.cumsum(kept)])[starts]
        return symbol[kept].astype(np.uint32), np.diff(ends)

    def _learn(self) -> None:
        """Encode the pieces that were numbered since the last call."""
        fresh = list(islice(self.number, len(self.size), None))
        if fresh:
            # Special tokens are numbered by their id and need no merging.
            plain = [p for p in fresh if p.__class__ is str]
            flat, size = self._merge(plain)
            if len(plain) < len(fresh):
                at = [i for i, p in enumerate(fresh) if p.__class__ is not str]
                whole = np.zeros(len(fresh), np.int64)
                whole[[i for i, p in enumerate(fresh) if p.__class__ is str]] = size
                flat = np.insert(flat, np.cumsum(whole)[at], [fresh[i] for i in at])
                whole[at] = 1
                size = whole
            self.flat = np.concatenate([self.flat, flat])
            self.size = np.concatenate([self.size, size])
            self.start = np.cumsum(self.size) - self.size

    def encode_batches(self, batches: list[list[str]]) -> Iterator[list[np.ndarray]]:
        """The token ids of each text, batch by batch; new pieces of all batches are encoded together."""
        if len(self.number) > REMEMBERED:
            self.forget()
        number = self.number.__getitem__
        cut = []
        for texts in batches:
            pieces = [np.fromiter(map(number, self.pieces(t)), np.int32) for t in texts]
            cut.append((np.concatenate(pieces or [np.zeros(0, np.int32)]), np.cumsum([len(p) for p in pieces], dtype=np.int64)))
        self._learn()
        for picked, bounds in cut:
            ids, ends = _gather(self.flat, self.start, self.size, picked)
            yield np.split(ids, np.concatenate([[0], ends])[bounds[:-1]]) if len(bounds) else []

    def encode(self, text: str) -> list[int]:
        return next(self.encode_batches([[text]]))[0].tolist()

    def pieces(self, text: str) -> list:
        """The pieces of a text; special tokens stand as their id."""
        if self.split_special is None or not self.split_special.search(text):
            return (_PIECE if _UNCOMMON.search(text) else _COMMON_PIECE).findall(text)
        out, at = [], 0
        for m in self.split_special.finditer(text):
            out += _PIECE.findall(text[at : m.start()])
            out.append(self.special[m[0]])
            at = m.end()
        return out + _PIECE.findall(text[at:])

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; broken UTF-8 gives replacement characters."""
        return _gather(self.token_flat, self.token_start, self.token_size, ids)[0].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> PairIndexCodec:
    return PairIndexCodec(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(documents: DataFrame, tokenizer: str, *, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``: each text's token ids as packed little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of the tokenizer file on the driver, which sends its content to the tasks.
    """
    return _apply(documents, tokenizer, text, {into: ("binary", lambda ids, _: ids.astype("<u4").tobytes())})


def round_trip(documents: DataFrame, tokenizer: str, *, text: str = "text", tokens: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """As :func:`encode`, and add the text decoded from those ids."""
    return _apply(documents, tokenizer, text,
                  {tokens: ("binary", lambda ids, _: ids.astype("<u4").tobytes()), decoded: ("string", lambda ids, c: c.decode(ids))})


def round_trip_report(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: token count and digests of the ids and of the text decoded from them."""
    return _apply(documents.select("doc_id", "text"), tokenizer, "text", {
        "n_tokens": ("bigint", lambda ids, _: len(ids)),
        "ids_sha256": ("string", lambda ids, _: hashlib.sha256(ids.astype("<u4")).hexdigest()),
        "decoded_sha256": ("string", lambda ids, c: hashlib.sha256(c.decode(ids).encode()).hexdigest()),
    }).drop("text")


def _apply(documents: DataFrame, tokenizer: str, text: str, made: dict) -> DataFrame:
    """Add columns computed from each text's token ids; a column of the same name is replaced."""
    spark = documents.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(read_definition(tokenizer))
    kept = [c for c in documents.columns if c == text or c not in made]
    types = ", ".join(f"`{name}` {kind}" for name, (kind, _) in made.items())
    schema = documents.select(*[f"`{c}`" for c in kept]).schema
    for field in spark.createDataFrame([], types).schema:
        schema = schema.add(field)
    arrow = {"binary": pa.binary(), "string": pa.string(), "bigint": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for group in _groups(batches, text):
            encoded = own.encode_batches([[t or "" for t in b.column(text).to_pylist()] for b in group])
            for batch, ids in zip(group, encoded, strict=True):
                new = [pa.array([f(x, own) for x in ids], arrow[kind]) for kind, f in made.values()]
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new, names=[*kept, *made])

    return documents.mapInArrow(run, schema)


def _groups(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[list[pa.RecordBatch]]:
    """Batches that together hold about ``TOGETHER`` bytes, in slices small enough for the arrays built from them."""
    group, size = [], 0
    for batch in slices(batches, text, TOGETHER // 6):
        group.append(batch)
        size += batch.column(text).nbytes
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group
