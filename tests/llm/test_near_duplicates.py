"""The near-duplicate join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from tessera.llm import near_duplicates as nd


def brute_force(docs, size, percent):
    sets = {}
    for key, text in docs:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    name, links = {k: k for k in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {k: new if v == old else v for k, v in name.items()}
    return {k: (len(sets[k]), name[k], links[k]) for k in sets}


def made_up_texts(seed=5):
    """Invented texts with copies that differ in a few words, and odd ones."""
    draw, docs = random.Random(seed), []
    for length in (3, 5, 8, 12, 40, 150):
        base = [f"w{draw.randrange(200)}" for _ in range(length)]
        for _ in range(15):
            words = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, length // 30])):
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            docs.append((len(docs), " ".join(words)))
    return docs + [(900 + i, t) for i, t in enumerate([None, "", " \n", "One", "one", "one two"])]


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    docs = made_up_texts()
    for size, percent, block in ((4, 85, 1 << 19), (5, 80, 1500)):
        monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
        found = nd.find_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), shingle=size, percent=percent)
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute_force(docs, size, percent)


def test_near_copies_are_found_among_many_texts_with_the_same_words(spark):
    draw, docs = random.Random(3), []
    for topic in range(60):
        # Invented texts: two differ in a word, and many others have seven of their ten words.
        base = [f"t{topic}w{k}" for k in range(10)]
        texts = [[*base[1:], "x"], [*base[1:], "y"]]
        texts += [draw.sample(base, 7) + [f"z{draw.randrange(10**9)}" for _ in range(3)] for _ in range(120)]
        docs += [(topic * 1000 + i, " ".join(words)) for i, words in enumerate(texts)]
    found = nd.find_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), shingle=1, percent=80)
    pairs = {r.doc_id: r.component_id for r in found.where("doc_id % 1000 < 2").collect()}
    assert [topic for topic in range(60) if pairs[topic * 1000] != pairs[topic * 1000 + 1]] == []


def test_one_of_each_group_stays_with_its_own_columns(spark):
    rows = [(1, "a b c d e f", "x"), (2, "A b  c d e f", "y"), (3, "other words stand here now", "z"), (4, None, None)]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, _dropped string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[3]]


def test_a_copy_stays_where_a_key_has_several_texts(spark):
    one, other = "a b c d e f", "other words stand here now"
    rows = [(5, one), (5, other), (7, one), (3, other), (None, one), (8, "unlike the rest of them")]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} in ({(None, one), (3, other), rows[5]}, {(None, one), (3, other), (5, one), rows[5]})


def test_empty_table(spark):
    assert nd.find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_never_overstate_the_difference_of_sets():
    words = [f"w{i}" for i in range(3000)]
    texts = [words[:1000], words[:1100], words[500:1700], words[:90], words[5:100]]
    rows = pa.RecordBatch.from_pydict({"key": list(range(5)), "doc": list(range(5)), "text": [" ".join(t) for t in texts]})
    sketches = next(nd._with_size(5)(iter([rows]))).column("sketch").to_pylist()
    assert {len(s) for s in sketches} == {128, 256}
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    pairs = [(0, 1), (1, 2), (0, 2), (3, 4), (1, 1)]
    found = nd._distances(np.array(sketches, object))(*np.array(pairs).T)
    assert all(d <= len(sets[a] ^ sets[b]) for d, (a, b) in zip(found, pairs, strict=True))
    assert found[1] > 100 and found[4] == 0


def test_texts_stay_where_they_are_when_copies_are_dropped(spark):
    rows = [(1, "a b c d e f"), (2, "A b  c d e f"), (3, "other words stand here now")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = nd.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id for r in kept.collect()} == {1, 3}
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_parts_take_at_most_half_the_room_of_rows():
    # Invented texts, long enough for many parts each.
    texts = [" ".join(f"w{(i * 7919 + k * k) % 5003}" for k in range(400)) for i in range(50)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(50)), "text": texts})
    packed = next(nd._part_hashes(5, 80, 4)(iter([batch])))
    size = sum(len(b) for c in ("parts", "docs") for b in packed.column(c).to_pylist())
    n = len(nd.signatures(*nd.shingle_sets(pa.array(texts), 5), 80)[0])
    assert packed.num_rows == 4 and size == 12 * n
