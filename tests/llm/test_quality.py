"""The quality classifier on held-out labels and odd rows."""

import numpy as np
import pyarrow as pa

from tessera.llm import quality


def test_held_out_labels_are_predicted(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    found = quality.quality_report(documents, labels)
    assert found.count() == documents.count()
    judged = found.where("held_out").join(labels, "doc_id").groupBy("quality").agg({"predicted": "avg"}).collect()
    shares = {r[0]: r[1] for r in judged}
    assert shares[1] >= 0.95 and shares.get(0, 0) <= 0.1


def test_the_better_of_two_documents_scores_higher():
    # Invented texts: plain sentences against shouted, repeated words.
    good = [f"A plain sentence about thing{i} stands here." for i in range(30)]
    bad = [f"BUY!! thing{i} thing{i} thing{i} NOW!! NOW!!" for i in range(10)]
    rows = quality.features(pa.array(good + bad))
    scores = quality.QualityModel(rows, np.array([1] * 30 + [0] * 10)).score(rows)
    assert scores[:30].min() >= quality.GOOD > scores[30:].max()


def test_features_count_letters_marks_and_repeats():
    found = dict(zip(quality.FEATURES, np.round(quality.features(pa.array(["a a B#!\na a", None, ""])), 6).tolist()[0], strict=True))
    assert found["same word again"] == 0.4 and found["same pair again"] == 0.2
    assert found["capitals"] == found["marks"] == found["other stops"] == found["line breaks"] == round(float(np.log1p(0.2)), 6)
    assert np.isfinite(quality.features(pa.array(["", None, "x"]))).all()


def test_odd_rows_get_scores(spark):
    documents = spark.createDataFrame([(1, "Some text.", "own"), (1, "Some text.", "own"), (2, None, None), (None, "", "x")], "doc_id long, text string, _text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    rows = quality.score(documents, quality.fit(documents, labels)).collect()
    assert len(rows) == 4 and rows[0] == rows[1] and all(0 <= r.score <= 1 for r in rows)
    assert quality.quality_report(documents.where("false"), labels.where("false")).count() == 0


def test_every_labelled_document_is_learned_from(spark):
    # Invented texts: every ninth document shouts, and some others do so a little.
    texts = [("word " * (i % 50 + 1) + ("NOW!! " * (i % 7 + 1) if i % 9 == 0 or i % 31 == 0 else ".")) for i in range(9500)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 9 != 0)) for i in range(9500)], "doc_id long, quality int")
    model, rows = quality.fit(documents, labels), quality.features(pa.array(texts))
    assert np.allclose(model.middle, rows.mean(axis=0), atol=1e-9)
    at_once = quality.QualityModel(rows, np.array([int(i % 9 != 0) for i in range(9500)]))
    assert np.abs(model.score(rows) - at_once.score(rows)).max() < 0.05


def test_few_documents_of_one_label_meet_all_others(spark):
    # Invented texts: three of 9,000 documents are bad, fewer than there are groups of good ones.
    texts = [f"A plain sentence about thing{i}." if i % 3000 else "BUY!! BUY!! NOW!!" for i in range(9000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3000 > 0)) for i in range(9000)], "doc_id long, quality int")
    found = quality.score(documents, quality.fit(documents, labels))
    assert [r.doc_id for r in found.where(f"score < {quality.GOOD}").orderBy("doc_id").collect()] == [0, 3000, 6000]
