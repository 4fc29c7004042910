"""Booking preparation: hotel searches to a scaled 40-feature table.

Steps: load with the usual missing tokens (and NaN) as null; profile missing
cells and report, without dropping, columns over 90% missing; keep complete
searches; derive day of year of the search time, check-in and check-out;
one-hot encode six low-cardinality columns and frequency encode six
high-cardinality ids; assemble the frozen 40-feature vector; scale to zero mean
and unit population deviation.

The model-side jobs live in :mod:`tessera.plans.booking_models`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import day_of_year
from tessera.operators import cleaning, encoding, sampling
from tessera.operators.dependencies import column_dependencies
from tessera.operators.evaluation import class_weights
from tessera.operators.materialize import materialize
from tessera.session import work_path
from tessera.sources.files import read_csv_default_na
from tessera.sources.tables import read_table

TABLE = "searches"
KEY = "row_index"
LABEL = "is_booking"
SEED = 42
REPORT_LIMIT = 0.9

NUMERIC_FEATURES = ["orig_destination_distance", "is_mobile", "is_package", "srch_adults_cnt",
                    "srch_children_cnt", "srch_rm_cnt", "cnt"]
DAY_FEATURES = [("date_of_year", "date_time", "yyyy-MM-dd HH:mm:ss"),
                ("check_in", "srch_ci", "yyyy-MM-dd"),
                ("check_out", "srch_co", "yyyy-MM-dd")]
ONE_HOT_COLUMNS = ["site_name", "posa_continent", "user_location_country", "channel",
                   "srch_destination_type_id", "hotel_continent"]
FREQUENCY_COLUMNS = ["user_location_region", "user_location_city", "srch_destination_id",
                     "hotel_country", "hotel_market", "hotel_cluster"]
FREQUENCY_SUFFIX = "_Encoded"

# The model's frozen indicator selection: (source column, value), in feature order.
FROZEN_INDICATORS = [
    ("site_name", 2), ("site_name", 8), ("site_name", 11), ("site_name", 34),
    ("posa_continent", 1), ("posa_continent", 3),
    ("user_location_country", 66), ("user_location_country", 205),
    ("channel", 0), ("channel", 1), ("channel", 2), ("channel", 3), ("channel", 4), ("channel", 5), ("channel", 9),
    ("srch_destination_type_id", 1), ("srch_destination_type_id", 3), ("srch_destination_type_id", 4),
    ("srch_destination_type_id", 5), ("srch_destination_type_id", 6),
    ("hotel_continent", 2), ("hotel_continent", 3), ("hotel_continent", 4), ("hotel_continent", 6),
]


def frozen_feature_names() -> list[str]:
    return (NUMERIC_FEATURES + [d[0] for d in DAY_FEATURES] + [f"{c}_{v}" for c, v in FROZEN_INDICATORS]
            + [f"{c}{FREQUENCY_SUFFIX}" for c in FREQUENCY_COLUMNS])


def load_searches(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.default_na_read(read_table(spark, source, TABLE))


def search_default_na_read(spark: SparkSession, source: str) -> DataFrame:
    raw = read_table(spark, source, TABLE)
    return cleaning.missing_columns(raw, KEY, cleaning.DEFAULT_NA_TOKENS, nan_is_missing=True)


def search_missing_profile(spark: SparkSession, source: str, limit: float = REPORT_LIMIT) -> DataFrame:
    """Missing share per column, flagging (not dropping) those strictly over ``limit``."""
    profile = cleaning.missing_profile(load_searches(spark, source))
    return profile.withColumn("over_limit", F.col("missing_share") > F.lit(limit))


def read_searches_csv(spark: SparkSession, path: str) -> DataFrame:
    """Searches from headed CSV files, with the usual missing tokens as null."""
    text = read_csv_default_na(spark, path)
    kinds = {"orig_destination_distance": "double", "date_time": "string", "srch_ci": "string", "srch_co": "string"}
    return text.select(*[F.col(c).cast(kinds.get(c, "bigint")).alias(c) for c in text.columns])


def complete_searches(spark: SparkSession, source: str) -> DataFrame:
    """Searches with no missing cell, with the three day-of-year features added."""
    return with_days(load_searches(spark, source))


def with_days(searches: DataFrame) -> DataFrame:
    complete = cleaning.complete_rows(searches)
    complete = complete.withColumns({name: day_of_year(src, fmt, src) for name, src, fmt in DAY_FEATURES})
    return materialize(complete, "complete_searches")


def search_day_of_year(spark: SparkSession, source: str) -> DataFrame:
    return complete_searches(spark, source).select(KEY, *[d[0] for d in DAY_FEATURES])


def search_one_hot_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    vocab = encoding.fit_one_hot_vocabulary(complete_searches(spark, source), ONE_HOT_COLUMNS)
    return vocab.select("position", "dummy_name", "source_column", F.col("value").cast("bigint").alias("value"),
                        "ones")


def search_id_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """How nearly each encoded column settles each other one, over the complete searches."""
    complete = cleaning.complete_rows(load_searches(spark, source))
    return column_dependencies(complete, [*ONE_HOT_COLUMNS, *FREQUENCY_COLUMNS])


def encoded_searches(spark: SparkSession, source: str) -> DataFrame:
    complete = complete_searches(spark, source)
    return encoding.add_shares(complete, encoding.fit_shares(complete, FREQUENCY_COLUMNS), FREQUENCY_COLUMNS, FREQUENCY_SUFFIX)


def search_frequency_encoding(spark: SparkSession, source: str) -> DataFrame:
    return encoded_searches(spark, source).select(KEY, *[f"{c}{FREQUENCY_SUFFIX}" for c in FREQUENCY_COLUMNS])


def _frozen_features(encoded: DataFrame) -> F.Column:
    cols = [F.col(c).cast("double") for c in NUMERIC_FEATURES]
    cols += [F.col(d[0]).cast("double") for d in DAY_FEATURES]
    cols += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for c, v in FROZEN_INDICATORS]
    cols += [F.col(f"{c}{FREQUENCY_SUFFIX}") for c in FREQUENCY_COLUMNS]
    return F.array(*cols)


def feature_rows(encoded: DataFrame) -> DataFrame:
    """The key, the label where the searches have one, and the frozen features."""
    label = [F.col(LABEL).cast("int").alias("label")] if LABEL in encoded.columns else []
    return encoded.select(KEY, *label, _frozen_features(encoded).alias("features"))


def booking_feature_table(spark: SparkSession, source: str) -> DataFrame:
    return feature_rows(encoded_searches(spark, source))


def labelled_searches(spark: SparkSession, source: str) -> DataFrame:
    """Complete searches as (row_index, label), for draws and weights that need no features."""
    return cleaning.complete_rows(load_searches(spark, source)).select(KEY, F.col(LABEL).cast("int").alias("label"))


def booking_standardized_features(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Scaled 40-feature table; the fitted means and deviations are written under ``output``."""
    table = materialize(booking_feature_table(spark, source), "booking_features")
    names = frozen_feature_names()
    means, stds = encoding.fit_population_scaler(table, "features", len(names))
    encoding.save_scaler(spark, f"{output or work_path(spark, 'booking', fresh=True)}/scaler", names, means, stds)
    return encoding.apply_population_scaler(table, "features", means, stds)


def booking_undersample(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    return sampling.undersample(labelled_searches(spark, source), "label", [KEY], seed)


def booking_class_weights(spark: SparkSession, source: str) -> DataFrame:
    return class_weights(labelled_searches(spark, source), "label", 2)


def booking_train_test_split(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    return sampling.train_test_split(labelled_searches(spark, source), [KEY], 0.3, seed, purpose="network_split")


def full_feature_table(spark: SparkSession, source: str) -> tuple[DataFrame, list[str]]:
    """All candidate features before the frozen selection, with their names."""
    encoded = encoded_searches(spark, source)
    entries = encoding.vocabulary_entries(encoding.fit_one_hot_vocabulary(encoded, ONE_HOT_COLUMNS))
    cols = ([F.col(c).cast("double") for c in NUMERIC_FEATURES] + [F.col(d[0]).cast("double") for d in DAY_FEATURES]
            + encoding.indicator_columns(encoded, entries) + [F.col(f"{c}{FREQUENCY_SUFFIX}") for c in FREQUENCY_COLUMNS])
    names = (NUMERIC_FEATURES + [d[0] for d in DAY_FEATURES] + [e[0] for e in entries]
             + [f"{c}{FREQUENCY_SUFFIX}" for c in FREQUENCY_COLUMNS])
    table = encoded.select(KEY, F.col(LABEL).cast("int").alias("label"), F.array(*cols).alias("features"))
    return table, names
