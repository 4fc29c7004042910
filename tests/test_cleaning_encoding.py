from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import functions as F

from tessera.operators import cleaning, encoding
from tessera.operators.evaluation import class_weights


def test_sentinel_and_default_tokens(spark):
    df = spark.createDataFrame([(1, "?"), (2, ""), (3, "None"), (4, "NULL"), (5, " ?")], "k int, v string")
    sentinel = {r.k: r.v for r in cleaning.sentinel_read(df).collect()}
    assert sentinel == {1: None, 2: "", 3: "None", 4: "NULL", 5: " ?"}
    default = {r.k: r.v for r in cleaning.default_na_read(df).collect()}
    assert default == {1: "?", 2: None, 3: None, 4: None, 5: " ?"}
    miss = {r.k: r.missing_columns for r in cleaning.missing_columns(df, "k", ["?"], count_null=False).collect()}
    assert miss[1] == ["v"] and miss[2] == []


def test_nan_is_missing_in_default_mode(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.0)], "k int, x double")
    got = {r.k: r.x for r in cleaning.default_na_read(df).collect()}
    assert got[1] is None and got[2] == 1.0


def test_profile_and_sparse_limit(spark):
    # column a: exactly half missing (kept); column b: just over half (dropped)
    rows = [(i, None if i < 5 else "x", None if i < 6 else "y") for i in range(10)]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    profile = cleaning.missing_profile(df)
    shares = {r.column_name: (r.position, r.missing_share) for r in profile.collect()}
    assert shares["a"] == (2, 0.5) and shares["b"] == (3, 0.6)
    assert cleaning.sparse_column_names(profile, 0.5) == ["b"]


def test_complete_rows_keep_empty_text(spark):
    df = spark.createDataFrame([(1, float("nan"), "a"), (2, None, "b"), (3, 1.0, ""), (4, 2.0, None)],
                               "k int, x double, s string")
    assert sorted(r.k for r in cleaning.complete_rows(df).collect()) == [3]


def test_one_hot_vocabulary_order(spark):
    df = spark.createDataFrame([(10, "b"), (2, "B"), (2, "a")], "k bigint, t string")
    vocab = encoding.fit_one_hot_vocabulary(df, ["k", "t"]).orderBy("position").collect()
    assert [r.dummy_name for r in vocab] == ["k_2", "k_10", "t_B", "t_a", "t_b"]
    assert [r.ones for r in vocab] == [2, 1, 1, 1, 1]


def test_sparse_indicators_take_100_000_values(spark, tmp_path):
    df = spark.range(100_000).select("id", F.when(F.col("id") % 2 == 0, "even").alias("t"))
    vocabulary = encoding.fit_one_hot_vocabulary(df, ["id", "t"])
    encoding.sparse_indicators(vocabulary).save(f"{tmp_path}/indicators")
    stage = CountVectorizerModel.load(f"{tmp_path}/indicators")
    assert stage.vocabulary[:3] == ["id_0", "id_1", "id_2"] and stage.vocabulary[-1] == "t_even"
    some = spark.createDataFrame([(7, None), (99_998, "even"), (100_000, "odd"), (None, None)], "id bigint, t string")
    got = [r.indicators for r in stage.transform(encoding.add_indicator_names(some, ["id", "t"])).collect()]
    assert [v.indices.tolist() for v in got] == [[7], [99_998, 100_000], [], []]
    assert all(v.size == 100_001 and set(v.values) <= {1.0} for v in got)


def test_sparse_indicators_agree_with_indicator_columns(spark):
    df = spark.createDataFrame([(10, "b"), (2, ""), (2, None), (None, "a")], "k bigint, t string")
    vocabulary = encoding.fit_one_hot_vocabulary(df, ["k", "t"])
    dense = F.array(*encoding.indicator_columns(df, encoding.vocabulary_entries(vocabulary)))
    named = encoding.add_indicator_names(df.withColumn("dense", dense), ["k", "t"])
    rows = encoding.sparse_indicators(vocabulary).transform(named).collect()
    assert len(rows) == 4 and all(r.indicators.toArray().tolist() == r.dense for r in rows)


def test_frequency_encoding_shares(spark):
    df = spark.createDataFrame([(1, "x", 7), (2, "x", 8), (3, "y", 8), (4, "x", 8)], "k int, c string, d bigint")
    shares = encoding.fit_shares(df, ["c", "d"])
    got = {r.k: (r.c_freq, r.d_freq) for r in encoding.add_shares(df, shares, ["c", "d"], "_freq").collect()}
    assert got == {1: (0.75, 0.25), 2: (0.75, 0.75), 3: (0.25, 0.75), 4: (0.75, 0.75)}
    new = spark.createDataFrame([(1, "unseen", None)], df.schema)
    assert [tuple(r)[3:] for r in encoding.add_shares(new, shares, ["c", "d"], "_freq").collect()] == [(0.0, 0.0)]


def test_population_scaler(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    means, stds = encoding.fit_population_scaler(df, "features", 2)
    assert means == [2.0, 5.0] and stds == [1.0, 0.0]
    got = [r.features for r in encoding.apply_population_scaler(df, "features", means, stds).collect()]
    assert sorted(got) == [[-1.0, 0.0], [1.0, 0.0]]


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "label int")
    got = {r.label: r.weight for r in class_weights(df, "label", 2).collect()}
    assert got == {0: 0.625, 1: 2.5}
    assert F is not None
