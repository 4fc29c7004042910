"""Booking models: forest importances on balanced data, the class-weighted network job, and scoring of later searches.

A saved booking model is a folder with all that scoring needs: the shares of the
six high-cardinality ids, the means and deviations of the features, and the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scores import apply_threshold
from tessera.operators import encoding, network
from tessera.operators import models as M
from tessera.operators import sampling
from tessera.operators.evaluation import confusion_matrix
from tessera.operators.materialize import materialize
from tessera.plans import booking as BK
from tessera.session import work_path

SEED = 42
HIDDEN = [32, 128, 64]
EPOCHS = 40
THRESHOLD = 0.5


def booking_feature_importances(spark: SparkSession, source: str) -> DataFrame:
    """Importances of a 100-tree forest fitted on the train half of the balanced searches."""
    table, names = BK.full_feature_table(spark, source)
    table = materialize(table, "booking_full_features")
    balanced = sampling.undersample(table, "label", [BK.KEY], SEED)
    split = sampling.train_test_split(balanced, [BK.KEY], 0.5, SEED, purpose="balanced_split")
    train = split.filter(F.col("split") == "train")
    model = M.forest(100, None, seed=SEED).fit(M.with_vector(train))
    return M.importances_table(spark, names, model.importances())


def booking_training_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The whole booking job; returns the test confusion matrix at probability > 0.5."""
    out = output or work_path(spark, "booking_job", fresh=True)
    BK.search_missing_profile(spark, source).write.mode("overwrite").parquet(f"{out}/missing_profile")
    booking_feature_importances(spark, source).write.mode("overwrite").parquet(f"{out}/feature_importances")
    encoded = BK.encoded_searches(spark, source)
    table = materialize(BK.feature_rows(encoded), "booking_features")
    names = BK.frozen_feature_names()
    means, stds = encoding.fit_population_scaler(table, "features", len(names))
    encoding.save_scaler(spark, f"{out}/scaler", names, means, stds)
    scaled = encoding.apply_population_scaler(table, "features", means, stds)
    weighted = M.add_balanced_weights(scaled)
    split = materialize(sampling.train_test_split(weighted, [BK.KEY], 0.3, SEED, purpose="network_split"),
                        "booking_network_split")
    trained = network.fit_network(split.filter(F.col("split") == "train"), HIDDEN, EPOCHS, SEED)
    network.save_network(spark, trained, f"{out}/network")
    pred = network.add_probability(split.filter(F.col("split") == "test"), trained)
    pred = pred.withColumn("predicted", apply_threshold("probability", THRESHOLD, inclusive=False))
    cm = confusion_matrix(pred, "label", "predicted", 2)
    cm.write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    return spark.read.parquet(f"{out}/confusion_matrix")


def train_booking_model(searches: DataFrame, path: str) -> None:
    """Fit preparation and network on loaded searches and save both to ``path``."""
    spark = searches.sparkSession
    complete = BK.with_days(searches)
    shares = encoding.fit_shares(complete, BK.FREQUENCY_COLUMNS)
    shares.write.mode("overwrite").parquet(f"{path}/shares")
    table = materialize(BK.feature_rows(encoding.add_shares(complete, shares, BK.FREQUENCY_COLUMNS, BK.FREQUENCY_SUFFIX)), "booking_features")
    names = BK.frozen_feature_names()
    means, stds = encoding.fit_population_scaler(table, "features", len(names))
    encoding.save_scaler(spark, f"{path}/scaler", names, means, stds)
    rows = materialize(M.add_balanced_weights(encoding.apply_population_scaler(table, "features", means, stds)), "booking_history")
    network.save_network(spark, network.fit_network(rows, HIDDEN, EPOCHS, SEED), f"{path}/network")


def score_searches(searches: DataFrame, path: str) -> DataFrame:
    """Scaled features and booking probability of each complete search, by the model saved at ``path``.

    Only the saved shares and scales are used, so no search's score depends on the others, nor on whether it was booked.
    """
    spark = searches.sparkSession
    _, means, stds = encoding.load_scaler(spark, f"{path}/scaler")
    complete = BK.with_days(searches.drop(BK.LABEL))
    encoded = encoding.add_shares(complete, spark.read.parquet(f"{path}/shares"), BK.FREQUENCY_COLUMNS, BK.FREQUENCY_SUFFIX)
    scaled = encoding.apply_population_scaler(BK.feature_rows(encoded), "features", means, stds)
    scored = network.add_probability(scaled, network.load_network(spark, f"{path}/network"))
    return scored.withColumn("booking", apply_threshold("probability", THRESHOLD, inclusive=False))


def score_new_searches(spark: SparkSession, path: str, first_new: str = "2014-01-01", output: str | None = None) -> DataFrame:
    """Train on the searches of a CSV file before the day ``first_new`` and score the later ones with the saved model."""
    searches = BK.read_searches_csv(spark, path)
    out = output or work_path(spark, "booking_scoring", fresh=True)
    train_booking_model(searches.filter(F.col("date_time") < first_new), out)
    return score_searches(searches.filter(F.col("date_time") >= first_new), out)
