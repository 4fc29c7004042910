"""The trie of conversation beginnings, built by truncation peeling.

Training cost is saved where conversations begin alike, since a shared beginning
needs to be encoded only once. A node of the trie is a distinct sequence of
first turns. Nodes are found from the deepest turn up: once nothing longer is
left, a node is complete and is written with its aggregates, loses its last turn,
and merges with what this leaves: the same beginning of other conversations, and
conversations that end there. So nodes are aggregated while they are discovered,
in one pass over the sorted conversations.

Tasks peel ranges of the sorted conversations and hold no more than one
conversation's nodes at a time, however many share a beginning. Only nodes on the
border of two ranges stay unfinished; these few are peeled once more together.
Going through all conversations level by level instead would take as many rounds
as the longest has turns.

A conversation is held as one code of ``CODE`` characters for each turn (a digest
of role and text, and the number of words), never as its texts.

Results for odd rows: a null role or text counts as empty; turns without a number
come first, and turns with equal numbers stand in the order of their codes;
repeated rows are turns of their own; rows without a conversation id are left
out, as they belong to no conversation; an empty table has no nodes, not even the
root. Columns other than the four named ones are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.digests import EMPTY, ordered_digests
from tessera.operators.materialize import materialize

CODE = 40
#: Conversation ids that share all but this many low bits are listed together before they are digested.
ID_BITS = 16
COUNTS = "first bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
#: A finished node has no ``path``; an unfinished one has only its path and what has been counted so far.
NODE = f"path string, depth int, node binary, parent binary, {COUNTS}"
ROOT = b"\0" * 16


def _code(role: Column, text: Column) -> Column:
    """What identifies a turn: 32 characters of digest and 8 of its number of words."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(words), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, *, key: str = "conv_id", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, the codes of its turns in order.

    ``conversations`` may name more conversations by ``key``; those without turns have an empty path.
    """
    code = _code(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    place = F.struct(F.col(turn).isNotNull().alias("numbered"), F.coalesce(turn, F.lit(0)).alias("turn"), code.alias("code"))
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("conv_id"), place.alias("place"))
    if conversations is not None:
        named = conversations.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("place"))
    return rows.groupBy("conv_id").agg(F.array_join(F.transform(in_order, lambda p: p["code"]), "").alias("path"))


class _Node:
    """A node whose longer conversations may not all have been peeled yet."""

    __slots__ = ("children", "convs", "ends", "first", "leaves", "name", "saved")

    def __init__(self, name: bytes):
        self.name, self.first, self.ends = name, None, None
        self.convs = self.children = self.leaves = self.saved = 0

    def add(self, first: int, convs: int, children: int, leaves: int, saved: int, ends: str | None) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved
        self.ends = self.ends or ends

    def counts(self) -> tuple:
        return self.first, self.convs, self.children, self.leaves, self.saved, self.ends


def _peel(bordered: bool):
    """Peel sorted paths; where the range has neighbours, nodes that they may also have stay unfinished."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = ("first", "n_convs", "n_children", "n_leaves", "saved_tokens")
        kind = pa.schema([("path", pa.string()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
                          *((c, pa.int64()) for c in numbers), ("ends", pa.string())])
        path, open_nodes, border, out = "", [_Node(ROOT)], None, []

        def strip() -> None:
            """Take the last turn off the current path."""
            node, depth = open_nodes.pop(), len(open_nodes)
            if depth <= border:
                if node.convs:
                    out.append((path[: depth * CODE], None, None, None, *node.counts()))
                return
            node.leaves = max(node.leaves, 1)
            if depth:
                node.saved += (node.convs - 1) * int(path[depth * CODE - 8 : depth * CODE], 16)
                open_nodes[-1].add(node.first, node.convs, 1, node.leaves, node.saved, None)
            out.append((None, depth, node.name, open_nodes[-1].name if depth else None, *node.counts()))

        def written() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * len(kind)
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kind.types, strict=True)], schema=kind)
            out.clear()
            return batch

        for batch in batches:
            for new, *counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                turns = len(new) // CODE
                if border is None:
                    border = turns if bordered else -1
                shared = 0
                while shared < min(turns, len(open_nodes) - 1) and new.startswith(path[shared * CODE : (shared + 1) * CODE], shared * CODE):
                    shared += 1
                while len(open_nodes) > shared + 1:
                    strip()
                if path:
                    border = min(border, shared)
                path = new
                for at in range(shared, turns):
                    open_nodes.append(_Node(hashlib.blake2b(open_nodes[-1].name + new[at * CODE : (at + 1) * CODE].encode(), digest_size=16).digest()))
                open_nodes[-1].add(*counts)
            yield written()
        if border is not None:
            border = len(open_nodes) if bordered else -1
            while open_nodes:
                strip()
            yield written()

    return run


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per node, named by its smallest member ``conv_id`` and its ``depth``.

    Columns: ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words of shared turns in the subtree, without their
    first use) and ``ends_sha256``, the digest of the ids of the conversations that end at the node.
    """
    whole = materialize(conversation_paths(turns, conversations, **columns), "conversations")
    none = F.lit(0).cast("bigint")
    alike = whole.groupBy("path").agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs")).join(_endings(whole), "path")
    alike = alike.select("path", "first", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"), F.col("sha256").alias("ends"))
    found = materialize(alike.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_peel(True), NODE), "trie_ranges")
    # What is left of each range: no more than the branches of its first and its last conversation.
    borders = found.where("path is not null").select(alike.columns).coalesce(1).sortWithinPartitions("path")
    nodes = materialize(found.where("path is null").union(borders.mapInArrow(_peel(False), NODE)), "trie")
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(EMPTY)).alias("ends_sha256"))


def _endings(whole: DataFrame) -> DataFrame:
    """Digest of the ascending ids of all conversations with the same turns, comma-joined.

    However many they are, ids are first listed in groups of bounded size; only the lists then stream through the digest.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    lists = whole.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("block")).agg(F.array_join(ids, ",").alias("ids"))
    return ordered_digests(lists, "path", "block", "ids", ",")
