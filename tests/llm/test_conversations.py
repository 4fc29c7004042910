"""The prefix trie and the repair of conversations against brute force, on invented turns."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tessera.llm import conversation_repair as repair
from tessera.llm.digests import ordered_digests
from tessera.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(WORDS.findall(node[-1][1])) if node else 0)
        ends = sorted(k for k in members[node] if len(conversations[k]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  leaves[node], saved[node], digest(",".join(map(str, ends)))))
    return rows


@pytest.mark.parametrize("merge_ranges", ["true", "false"])
def test_trie_matches_brute_force(spark, merge_ranges):
    draw, rows, conversations = random.Random(4), [], {}
    for key in [*range(60), 70_000, 140_000]:
        turns = tuple((draw.choice(["user", "assistant"]), draw.choice(["one two", "three", ""])) for _ in range(draw.choice([1, 2, 3, 30])))
        conversations[key] = turns
        rows += [(key, 10 * i if i else None, role, text or None, "a caller's column") for i, (role, text) in enumerate(turns)]
    conversations[99] = ()
    names = spark.createDataFrame([(99,), (3,), (None,)], "conv_id long")
    rows.append((None, 0, "user", "of no conversation", None))
    draw.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_ranges)
    try:
        found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), names).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(set(found)) and set(found) == brute_force_trie(conversations)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    plans = repair.plan_repairs(none)
    assert plans.count() == 0 and repair.apply_repairs(none, plans).count() == 0
    assert ordered_digests(none, "conv_id", "turn", "text", ",").count() == 0


def search(kinds):
    """Cheapest repair by Dijkstra's search over (rows read, state)."""
    heap, done = [(0, "", 0, repair.START)], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(kinds) and state in repair.SOUND:
            return cost, audit
        for letter in "ua":
            if (state, letter) in repair.MOVES:
                heapq.heappush(heap, (cost + 2, audit + "I", at, repair.MOVES[state, letter]))
        if at < len(kinds):
            kind = kinds[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            for letter in "sua" if kind != repair.GONE else "":
                if (state, letter) in repair.MOVES and (letter == kind.lower() or letter != "s"):
                    own = letter == kind.lower()
                    heapq.heappush(heap, (cost + kind.isupper() + (0 if own else 2), audit + ("K" if own else "R"), at + 1, repair.MOVES[state, letter]))


def test_cheapest_repair_matches_a_search_of_all_repairs():
    draw = random.Random(6)
    for kinds in ["", "s", "x", *("".join(draw.choice("suaoSUAOx") for _ in range(draw.randint(1, 12))) for _ in range(2000))]:
        assert repair.cheapest_repair(kinds) == search(kinds), kinds


def test_a_long_conversation_is_repaired():
    kinds = "ua" * 20_000 + "u"
    assert repair.cheapest_repair(kinds) == (2, "K" * 40_001 + "I")


def test_faults_are_counted_and_repaired(spark):
    rows = [(1, None, "system", "Be kind.", None), (1, 1, "user", "Hello.", None), (1, 2, "assistant", "Hi", None), (1, 2, "assistant", "Hi", None),
            (1, 5, "assistant", "Once more.", None), (1, 6, "user", None, None), (2, 0, None, "No role.", None), (None, 0, "user", "Lost.", None)]
    turns, names = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    plans = {r.conv_id: r for r in repair.plan_repairs(turns, names).collect()}
    assert tuple(plans[1])[1:8] == (2, 1, 1, 1, 2, 9, "KKDDKD")
    assert (plans[2].cost, plans[2].audit, plans[3].cost, plans[3].audit) == (3, "D", 0, "")
    repaired = repair.apply_repairs(turns, repair.plan_repairs(turns, names))
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Once more.")]


def test_digests_keep_the_order_of_pieces(spark):
    rows = [(key, i, f"p{i}") for key in (1, 2, None) for i in range(500)]
    random.Random(1).shuffle(rows)
    found = ordered_digests(spark.createDataFrame(rows, "k long, i long, piece string"), "k", "i", "piece", "|").collect()
    assert {(r.k, r.sha256) for r in found} == {(k, digest("|".join(f"p{i}" for i in range(500)))) for k in (1, 2, None)}
