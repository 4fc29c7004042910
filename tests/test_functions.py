import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import apply_threshold, argmax_index, day_of_year, floor_cents_sum, one_hot_array


def test_floor_cents_exact_and_literal(spark):
    df = spark.createDataFrame([("a", 0.29), ("b", 1.999), ("c", -1.005), ("d", None)], "g string, v double")
    got = {r.g: r.t for r in df.groupBy("g").agg(floor_cents_sum("v").alias("t")).collect()}
    assert got == {"a": 0.29, "b": 1.99, "c": -1.01, "d": None}
    literal = {r.g: r.t for r in df.groupBy("g").agg(floor_cents_sum("v", exact=False).alias("t")).collect()}
    assert literal["a"] == 0.28


def test_floor_cents_independent_of_partitioning(spark):
    rows = [(i % 7, (i * 37 % 1000) / 100.0) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, v double")
    one = sorted(df.coalesce(1).groupBy("g").agg(floor_cents_sum("v").alias("t")).collect())
    many = sorted(df.repartition(13).groupBy("g").agg(floor_cents_sum("v").alias("t")).collect())
    assert one == many


def test_day_of_year_strict(spark):
    df = spark.createDataFrame([("2012-12-31",), ("2014-01-01",), (None,)], "d string")
    got = [r[0] for r in df.select(day_of_year("d", "yyyy-MM-dd")).collect()]
    assert got == [366, 1, None]
    bad = spark.createDataFrame([("junk",)], "d string")
    with pytest.raises(Exception, match="not a valid date"):
        bad.select(day_of_year("d", "yyyy-MM-dd")).collect()


def test_thresholds_and_argmax_ties(spark):
    df = spark.createDataFrame([(0.40, [0.2, 0.5, 0.5, 0.1]), (0.5, [0.9, 0.9, 0.0, 0.0])], "p double, s array<double>")
    rows = df.select(apply_threshold("p", 0.40, True).alias("ge"), apply_threshold("p", 0.5, False).alias("gt"),
                     argmax_index("s").alias("am"), one_hot_array(F.lit(2), 4).alias("oh")).collect()
    assert [(r.ge, r.gt, r.am) for r in rows] == [(1, 0, 1), (1, 0, 0)]
    assert rows[0].oh == [0, 0, 1, 0]
    assert not math.isnan(rows[0].ge)
