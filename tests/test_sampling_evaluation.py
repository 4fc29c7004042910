from collections import Counter

from pyspark.sql import functions as F

from tessera.operators import evaluation, history, sampling


def test_undersample_and_split_sizes(spark):
    df = spark.createDataFrame([(i, 0 if i < 8 else 1) for i in range(10)], "k int, label int")
    balanced = sampling.undersample(df, "label", ["k"], 42)
    assert Counter(r.label for r in balanced.collect()) == {0: 2, 1: 2}
    seven = spark.createDataFrame([(i,) for i in range(7)], "k int")
    split = sampling.train_test_split(seven, ["k"], 0.5, 42)
    assert Counter(r.split for r in split.collect()) == {"train": 3, "test": 4}


def test_rank_independent_of_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(3000)], "k int, label int")
    a = {r.k: r.fold for r in sampling.stratified_kfold(df.coalesce(1), "label", ["k"], 5, 7).collect()}
    b = {r.k: r.fold for r in sampling.stratified_kfold(df.repartition(11), "label", ["k"], 5, 7).collect()}
    assert a == b
    sizes = Counter((k % 3, f) for k, f in a.items())
    for label in range(3):
        counts = [sizes[(label, f)] for f in range(5)]
        assert max(counts) - min(counts) <= 1


def test_sample_n_exact(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "k int")
    assert sampling.sample_n(df, ["k"], 123, 42).count() == 123
    assert sampling.sample_n(df, ["k"], 900, 42).count() == 500


def test_largest_remainder_quotas():
    assert sampling.largest_remainder_quotas({"a": 5, "b": 3, "c": 2}, 3) == {"a": 1, "b": 1, "c": 1}
    assert sampling.largest_remainder_quotas({"a": 5, "b": 5}, 3) == {"a": 2, "b": 1}
    assert sum(sampling.largest_remainder_quotas({"x": 7, "y": 7, "z": 7}, 10).values()) == 10


def test_three_way_split_quotas(spark):
    rows = [(f"p{i}", "a" if i < 50 else ("b" if i < 80 else "c")) for i in range(100)]
    df = spark.createDataFrame(rows, "path string, label string")
    split = sampling.stratified_three_way(df, "label", ["path"], 0.8, 0.5, 42).collect()
    counts = Counter(r.split for r in split)
    assert counts == {"train": 80, "test": 10, "validation": 10}
    assert len({r.path for r in split}) == 100


def test_confusion_zero_cells_and_recall(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "actual int, predicted int")
    cm = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(df, "actual", "predicted", 2).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    none = spark.createDataFrame([(0, 0.2, 0)], "y int, p double, pred int")
    m = evaluation.binary_metrics(none, [], "y", "p", "pred").first()
    assert m.recall == 0.0 and m.rows == 1


def test_best_epoch_nan_and_ties(spark):
    from datetime import datetime

    t0, t1 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [(1, "x", 1, "validation", "loss", float("nan"), t0), (1, "x", 2, "validation", "loss", 0.5, t0),
            (1, "x", 3, "validation", "loss", 0.5, t0), (1, "x", 2, "validation", "loss", 0.9, t1),
            (1, "x", 1, "validation", "recall", 0.7, t0), (1, "x", 2, "validation", "recall", 0.7, t0)]
    df = spark.createDataFrame(rows, "run_id bigint, task string, epoch int, split string, metric string, "
                                     "value double, logged_at timestamp")
    best = {r.metric: (r.best_epoch, r.best_value, r.epochs)
            for r in history.best_epochs(history.latest_lines(df)).collect()}
    assert best["loss"] == (3, 0.5, 3)  # epoch 2 was re-logged later with 0.9
    assert best["recall"] == (1, 0.7, 2)
    assert F is not None
