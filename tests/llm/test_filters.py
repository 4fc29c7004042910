"""Benchmark overlap, personal data, language, toxicity, passages, URLs and vectors on small made-up rows."""

import random

import numpy as np

from pyspark.sql import functions as F
from tessera.llm import decontaminate, language, personal_data, repeated_passages, toxicity, url_rules, vector_search

PASSAGE = " ".join(f"b{i}" for i in range(20))


def test_benchmark_windows_are_found_and_clean_texts_stay(spark):
    docs = spark.createDataFrame([(1, f"some words {PASSAGE.upper()}! end", "k"), (2, "b0 b1 b2 other", "k"), (3, None, None)], "doc_id long, text string, overlap string")
    bench = spark.createDataFrame([(7, PASSAGE), (8, "tiny item"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.overlap_report(docs, bench).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].n_items, found[1].contaminated) == (23, 20, 1, True)
    assert (found[2].n_hit, found[3].n_words, found[3].contaminated) == (0, 0, False)
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()) == [2, 3]


def test_personal_data_is_located_and_redacted(spark):
    # Invented contact data in the patterns that the operator looks for.
    text = "é mail a.b@c.de. or %x@d.e.f call 415-555-1234, 4111-1111-1111-1111 DE89 3704 0044 0532 0130 00, 999.1.1.1 1.2.3.4"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = sorted(personal_data.personal_data_report(docs).collect())
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 1, 1, 0)
    for span in first.spans.split(","):
        kind, start, end = span.split(":")
        assert text[int(start) : int(end)] in {"email": ("a.b@c.de", "%x@d.e.f"), "ip": ("1.2.3.4",), "card": ("4111-1111-1111-1111",),
                                              "iban": ("DE89 3704 0044 0532 0130 00",), "local_phone": ("415-555-1234",)}[kind]
    assert second.spans == ""
    redacted = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert redacted == ["é mail [EMAIL]. or [EMAIL] call [LOCAL_PHONE], [CARD] [IBAN], 999.1.1.1 [IP]", None]


def test_languages_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = language.identify(spark.createDataFrame([(None,), ("12 !",)], "text string"), language.LanguageModel({"en": "the text"}))
    assert [r.lang_pred for r in odd.collect()] == ["und", "und"]


def test_scripts_are_told_apart():
    samples = {"el": "η γάτα κάθεται στο σπίτι και κοιτάζει έξω", "en": "the cat sits in the house and looks out", "ja": "猫は家の中に座って外を見ています",
               "ru": "кошка сидит в доме и смотрит на улицу", "zh": "猫坐在房子里看着外面的街道"}
    model = language.LanguageModel(samples)
    assert model.identify(["στο σπίτι", "in the house", "座っています", "в доме", "看着房子", "ʬ"])[0][:5] == sorted(samples)
    counts, sizes = model.phrases(["the cat", "猫坐在房子"])
    assert counts[0, 1] == 1 == counts[1, 4] and sizes.tolist() == [7, 15]


def test_long_quotations_count_as_one():
    # Invented insult, quoted in a passage of many lines.
    quoted = 'They read: "' + "a line of the passage\n" * 60 + 'blargh" and went on.'
    model = toxicity.ToxicityModel([], [])
    model.lexicon = toxicity.FuzzyLexicon({"blargh": False})
    assert model.features(quoted) == (0, 0, 1) and model.features(quoted + " You blargh.") == (1, 0, 1)


def test_toxic_terms_are_learned_and_quotes_told_apart():
    # Invented insults; "blargh" stands for any abusive word.
    bad = [f"you are a blargh number{i}" for i in range(60)]
    good = [f"a plain sentence about number{i}" for i in range(200)] + [f"he said blargh about number{i}" for i in range(8)]
    model = toxicity.ToxicityModel(bad + good, [1] * len(bad) + [0] * len(good))
    assert model.score("such a blargh") >= toxicity.TOXIC > model.score("he said blargh")
    assert model.score("") < toxicity.TOXIC
    assert [model.lexicon.edits(w) for w in ("blargh", "blarhh", "window")] == [0, 1, None]


def test_later_copies_of_a_passage_go(spark):
    passage = " ".join(f"Word{i} and more of it here." for i in range(12))
    rows = [(1, f"First text. {passage} End."), (2, f"Second one. {passage} Other end."), (3, "Short."), (4, None)]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[2].text == "Second one. Other end."
    assert (found[3].text, found[4].text, found[2].n_removed) == ("Short.", None, 12)


def test_a_repeated_key_keeps_the_text_that_never_repeats(spark):
    passage, own = (" ".join(f"{w}{i} and more of it here." for i in range(12)) for w in ("Word", "Own"))
    rows = [(1, passage), (5, passage), (5, own)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, passage), (5, ""), (5, own)]


def test_passages_of_unequal_sentences_go_to_their_last_sentence(spark):
    draw, rows, own = random.Random(2), [], {}
    for i, lengths in enumerate([(10, 10, 18, 3, 12, 3), *([draw.randint(1, 19) for _ in range(9)] for _ in range(40))]):
        passage = " ".join(" ".join(f"p{i}s{k}w{j}" for j in range(n)) + "." for k, n in enumerate(lengths))
        own[1000 + i] = f"Own start {i}. ", f"Own end {i}."
        rows += [(i, passage), (1000 + i, f"{own[1000 + i][0]}{passage} {own[1000 + i][1]}")]
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {key: "".join(own[key]) if key in own else text for key, text in rows}


def test_longest_url_rule_decides(spark):
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "http://x.org/", "http://b.com/de/1", "http://b.net/1", "no url", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = [(r.host, r.rule, r.verdict) for r in url_rules.url_report(rows).orderBy("page_id").collect()]
    assert found[:4] == [("a.example.org", "example.org/es/", "block"), ("example.org", "example.org/en/1", "block"), ("x.org", "org/", "allow"), ("b.com", "com/de/", "block")]
    assert [f[:2] for f in found[4:]] == [("b.net", None), ("", None), ("", None)]


def test_mined_rules_judge_other_urls(spark):
    # Invented URLs: one word of the path goes with each verdict, and twenty query keys with none.
    keys = "&".join(f"key{chr(97 + i)}={i}" for i in range(20))
    urls = [f"http://a.{'com/de' if i % 2 else 'org'}/{'casino' if i % 2 else 'library'}/{i}?{keys}" for i in range(600)]
    urls += ["http://b.net/casino/1", "http://b.net/library/2", "http://b.net/other/3", "http://b.net/?keya=1", None]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, tokens string")
    found = url_rules.judge(pages)
    assert found.columns == ["page_id", "url", "tokens", "host", "path", "rule", "verdict"]
    assert [r.verdict for r in found.where("page_id >= 600").orderBy("page_id").collect()] == ["block", "allow", "allow", "allow", "allow"]
    assert url_rules.judge(pages.where("false")).count() == 0


def test_rules_that_need_two_tokens_are_mined(spark):
    rows = [(f"u{i}", [f"path {w}" for w in words], verdict) for i, (words, verdict) in enumerate(
        [(["x", "y"], "block"), (["x", "z"], "allow"), (["y", "z"], "allow")] * 40)]
    found = {}
    for r in url_rules.mine(spark.createDataFrame(rows, "url string, tokens array<string>, verdict string")).collect():
        found.setdefault((r.rule_id, r.verdict), set()).add(r.token)
    assert sorted((v, sorted(t)) for (_, v), t in found.items()) == [("allow", ["path z"]), ("block", ["path x", "path y"])]


def test_top_products_match_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(300, 8)) * draw.choice([0.2, 1, 3], (300, 1)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8)]
    rows += rows[15:50]  # repeated rows, queries among them
    found = vector_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(expected) and set(found) == expected
