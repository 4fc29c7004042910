import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import network
from tessera.operators.evaluation import balanced_accuracy
from tessera.plans import booking, booking_models


def test_gradient_matches_differences():
    draw = np.random.default_rng(1)
    layers = network.new_network([3, 4, 1], 5)
    x, y, w = draw.normal(size=(20, 3)), draw.integers(0, 2, 20).astype(float), draw.random(20)

    def loss(layers):
        p = network.probabilities(layers, x)
        return -(w * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum()

    slopes, at = network.gradient(layers, x, y, w), 0
    for layer in layers:
        for place in np.ndindex(layer.shape):
            layer[place] += 1e-6
            more = loss(layers)
            layer[place] -= 2e-6
            assert slopes[at] == pytest.approx((more - loss(layers)) / 2e-6, abs=1e-4)
            layer[place] += 1e-6
            at += 1


def test_row_weights_decide_between_equal_rows(spark):
    # Made up: equal features with both labels; the weight of label 1 is three times as high.
    rows = spark.createDataFrame([([1.0, 0.0], i % 2, 3.0 if i % 2 else 1.0) for i in range(40)], "features array<double>, label int, weight double")
    trained = network.fit_network(rows.repartition(3), [4], 60)
    again = network.fit_network(rows.coalesce(1), [4], 60)
    p = network.probabilities(trained, np.array([[1.0, 0.0]]))[0]
    assert 0.6 < p < 0.8 and p == pytest.approx(network.probabilities(again, np.array([[1.0, 0.0]]))[0])
    assert len(network.fit_network(rows.limit(0), [4], 2)) == 2


@pytest.fixture(scope="module")
def csv(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("csv") / "searches")
    spark.read.parquet(os.path.join(data_dir, "sf0.01", "searches.parquet")).write.option("header", "true").csv(path)
    return path


def test_csv_searches_equal_the_table(spark, data_dir, csv):
    source = os.path.join(data_dir, "sf0.01")
    read, table = booking.read_searches_csv(spark, csv), booking.load_searches(spark, source)
    assert read.dtypes == table.dtypes
    assert read.exceptAll(table).count() == table.exceptAll(read).count() == 0


def test_later_searches_are_scored_from_the_past_alone(spark, csv, tmp_path):
    found = booking_models.score_new_searches(spark, csv, output=str(tmp_path)).cache()
    searches = booking.read_searches_csv(spark, csv)
    assert found.join(searches.filter("date_time < '2014'"), "row_index").count() == 0
    judged = found.join(searches.select("row_index", "is_booking"), "row_index")
    recalls = [r[0] for r in judged.groupBy("is_booking").agg(F.avg((F.col("booking") == F.col("is_booking")).cast("int"))).select(F.col("avg(CAST((booking = is_booking) AS INT))")).collect()]
    assert sum(recalls) / 2 >= 0.57
    one = found.orderBy("row_index").first()
    alone = booking_models.score_searches(searches.filter(F.col("row_index") == one.row_index).withColumn("is_booking", 1 - F.col("is_booking")), str(tmp_path)).first()
    assert (alone.features, alone.booking) == (one.features, one.booking) and alone.probability == pytest.approx(one.probability)


def test_booking_job_beats_chance_clearly(spark, data_dir):
    confusion = booking_models.booking_training_job(spark, os.path.join(data_dir, "sf0.01"))
    assert confusion.count() == 4 and balanced_accuracy(confusion) >= 0.6
