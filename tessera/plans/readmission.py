"""Readmission preparation: hospital encounters to a model-ready feature table.

Order of work, as the readmission model needs it:

1. load with ``?`` as the only missing token (``''``, ``None``, ``NULL`` stay values);
2. profile missing cells (null or ``''``) and drop columns more than half missing,
   plus the two identifiers, *before* dropping incomplete rows;
3. one-hot encode the categorical columns with named indicators, frequency
   encode the three diagnosis codes, keep the eight count columns;
4. label 1 when ``readmitted`` is exactly ``<30``.

The model-side jobs (forest, feature elimination, grid search, save and
reload, the whole training job) live in :mod:`tessera.plans.readmission_models`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, encoding, sampling
from tessera.operators.materialize import materialize
from tessera.sources.files import read_csv_sentinel, read_stacked_codes
from tessera.sources.tables import read_table

TABLE = "encounters"
KEY = "encounter_id"
ID_COLUMNS = ["encounter_id", "patient_nbr"]
LABEL_SOURCE = "readmitted"
POSITIVE = "<30"
SPARSE_LIMIT = 0.5
SEED = 42

COUNT_COLUMNS = ["time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
                 "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses"]
CODE_COLUMNS = ["admission_type_id", "discharge_disposition_id", "admission_source_id"]
# The 23 medication columns, in table order.
DRUG_COLUMNS = [
    "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride", "acetohexamide",
    "glipizide", "glyburide", "tolbutamide", "pioglitazone", "rosiglitazone", "acarbose", "miglitol",
    "troglitazone", "tolazamide", "examide", "citoglipton", "insulin", "glyburide_metformin",
    "glipizide_metformin", "glimepiride_pioglitazone", "metformin_rosiglitazone", "metformin_pioglitazone",
]
ONE_HOT_COLUMNS = ["race", "gender", "age", *CODE_COLUMNS, "payer_code", "medical_specialty", "max_glu_serum", "A1Cresult",
                   *DRUG_COLUMNS, "change", "diabetesMed"]
DIAG_COLUMNS = ["diag_1", "diag_2", "diag_3"]


def load_encounters(spark: SparkSession, source: str) -> DataFrame:
    """The encounters with exact ``?`` cells as null and all else unchanged."""
    return cleaning.sentinel_read(read_table(spark, source, TABLE))


def read_encounters_csv(spark: SparkSession, path: str) -> DataFrame:
    """Encounters from headed CSV files, with exact ``?`` cells as null; hyphens in column names become underscores."""
    text = read_csv_sentinel(spark, path)
    text = text.toDF(*[c.replace("-", "_") for c in text.columns])
    numbers = {*ID_COLUMNS, *COUNT_COLUMNS, *CODE_COLUMNS}
    return text.select(*[F.col(c).cast("bigint") if c in numbers else F.col(c) for c in text.columns])


def encounter_sentinel_read(spark: SparkSession, source: str) -> DataFrame:
    """Per encounter, the columns whose value is exactly ``?``, in table order."""
    raw = read_table(spark, source, TABLE)
    return cleaning.missing_columns(raw, KEY, cleaning.SENTINEL_TOKENS, count_null=False)


def encounter_missing_profile(spark: SparkSession, source: str) -> DataFrame:
    """Share of encounters missing each column (null after loading, or empty text)."""
    return cleaning.missing_profile(load_encounters(spark, source))


def encounter_sparse_columns(spark: SparkSession, source: str, limit: float = SPARSE_LIMIT) -> DataFrame:
    """Columns strictly more than ``limit`` missing."""
    return cleaning.sparse_columns(encounter_missing_profile(spark, source), limit)


def complete_encounters(spark: SparkSession, source: str, limit: float = SPARSE_LIMIT) -> tuple[DataFrame, list[str]]:
    """Encounters after cleaning (sparse and id columns dropped, then incomplete rows), and the dropped names.

    ``encounter_id`` stays as the row key; it is never a feature.
    """
    return clean(load_encounters(spark, source), limit)


def clean(loaded: DataFrame, limit: float = SPARSE_LIMIT, ids: tuple[str, ...] = (KEY,)) -> tuple[DataFrame, list[str]]:
    """As :func:`complete_encounters`, keeping the ``ids`` columns whatever they miss."""
    sparse = cleaning.sparse_column_names(cleaning.missing_profile(loaded), limit)
    kept = cleaning.drop_columns(loaded, [c for c in sparse if c not in ids])
    kept = kept.drop(*[c for c in ID_COLUMNS if c not in ids])
    return materialize(cleaning.complete_rows(kept, ignore=list(ids)), "complete_encounters"), sparse


def encounter_complete_rows(spark: SparkSession, source: str) -> DataFrame:
    return complete_encounters(spark, source)[0].select(KEY)


def one_hot_sources(columns: list[str]) -> list[str]:
    return [c for c in ONE_HOT_COLUMNS if c in columns]


def encounter_one_hot_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Indicator names, order and counts over the complete encounters."""
    complete, _ = complete_encounters(spark, source)
    vocab = encoding.fit_one_hot_vocabulary(complete, one_hot_sources(complete.columns))
    return vocab.select("position", "dummy_name", "source_column", "value", "ones")


def diagnosis_value_shares(spark: SparkSession, source: str) -> DataFrame:
    """Share of each code within each diagnosis column, over its non-missing values (one scan)."""
    loaded = load_encounters(spark, source)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in DIAG_COLUMNS])
    counts = (loaded.select(F.inline(entries)).filter(F.col("code").isNotNull())
              .groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("rows")))
    # one window partition per diagnosis column over its distinct codes (a small table)
    from pyspark.sql.window import Window

    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "code", "rows", (F.col("rows") / total).alias("share"))


def diagnosis_frequency_encoding(spark: SparkSession, source: str) -> DataFrame:
    complete, _ = complete_encounters(spark, source)
    encoded = encoding.add_shares(complete, encoding.fit_shares(complete, DIAG_COLUMNS), DIAG_COLUMNS, "_freq")
    return encoded.select(KEY, *[f"{c}_freq" for c in DIAG_COLUMNS])


@dataclass
class FeaturePrep:
    """A fitted readmission preparation: vocabulary, shares of diagnosis codes and feature names."""

    vocabulary: list
    shares: DataFrame
    feature_names: list[str]
    sparse_columns: list[str]


def _label() -> F.Column:
    return F.when(F.col(LABEL_SOURCE) == F.lit(POSITIVE), 1).otherwise(0).cast("int").alias("label")


def labelled_encounters(spark: SparkSession, source: str) -> DataFrame:
    """Complete encounters as (encounter_id, label), for draws and weights that need no features."""
    return complete_encounters(spark, source)[0].select(KEY, _label())


def fit_feature_table(spark: SparkSession, source: str) -> tuple[DataFrame, FeaturePrep]:
    """Complete encounters as (encounter_id, label, features array<double>), with the fitted preparation."""
    return fit_features(load_encounters(spark, source))


def fit_features(loaded: DataFrame) -> tuple[DataFrame, FeaturePrep]:
    complete, sparse = clean(loaded)
    prep = fit_prep(complete, sparse)
    return encode_complete(complete, prep), prep


def fit_prep(complete: DataFrame, sparse: list[str]) -> FeaturePrep:
    entries = encoding.vocabulary_entries(encoding.fit_one_hot_vocabulary(complete, one_hot_sources(complete.columns)))
    names = COUNT_COLUMNS + [e[0] for e in entries] + [f"{c}_freq" for c in DIAG_COLUMNS]
    return FeaturePrep(entries, encoding.fit_shares(complete, DIAG_COLUMNS), names, sparse)


def encode_complete(complete: DataFrame, prep: FeaturePrep, selected: list[str] | None = None, *more: str) -> DataFrame:
    """Features of complete encounters by a fitted preparation, with the label where its source column is given.

    ``selected`` names the features wanted, in order; default all. ``more`` columns are passed on.
    """
    encoded = encoding.add_shares(complete, prep.shares, DIAG_COLUMNS, "_freq")
    features = ([F.col(c).cast("double") for c in COUNT_COLUMNS]
                + encoding.indicator_columns(encoded, prep.vocabulary)
                + [F.col(f"{c}_freq") for c in DIAG_COLUMNS])
    by_name = dict(zip(prep.feature_names, features, strict=True))
    label = [_label()] if LABEL_SOURCE in complete.columns else []
    return encoded.select(KEY, *more, *label, F.array(*[by_name[f] for f in selected or prep.feature_names]).alias("features"))


def encode_new(encounters: DataFrame, prep: FeaturePrep, selected: list[str] | None = None) -> DataFrame:
    """Features of encounters that the preparation wasn't fitted on; incomplete ones are left out, as in fitting."""
    unused = {*prep.sparse_columns, *ID_COLUMNS} - {KEY}
    complete = cleaning.complete_rows(encounters.drop(*unused), ignore=[KEY])
    return encode_complete(materialize(complete, "new_encounters"), prep, selected)


def save_prep(spark: SparkSession, prep: FeaturePrep, path: str) -> None:
    """Write the fitted vocabulary, shares, feature names and left-out columns for reuse."""
    tables = {
        "vocabulary": ([(i, *e) for i, e in enumerate(prep.vocabulary, 1)],
                       "position int, dummy_name string, source_column string, value string, number double"),
        "features": (list(enumerate(prep.feature_names)), "position int, feature string"),
        "sparse_columns": ([(c,) for c in prep.sparse_columns], "column_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
    prep.shares.write.mode("overwrite").parquet(f"{path}/shares")


def load_prep(spark: SparkSession, path: str) -> FeaturePrep:
    """The preparation that :func:`save_prep` wrote to ``path``."""
    vocabulary = spark.read.parquet(f"{path}/vocabulary").orderBy("position").drop("position").collect()
    features = spark.read.parquet(f"{path}/features").orderBy("position").collect()
    return FeaturePrep(
        [tuple(r) for r in vocabulary], spark.read.parquet(f"{path}/shares"),
        [r.feature for r in features], [r.column_name for r in spark.read.parquet(f"{path}/sparse_columns").collect()])


def readmission_feature_table(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Model-ready table; writes the fitted preparation and the table under ``output``."""
    from tessera.session import work_path

    table, prep = fit_feature_table(spark, source)
    out = output or work_path(spark, "readmission", fresh=True)
    save_prep(spark, prep, f"{out}/prep")
    table.write.mode("overwrite").parquet(f"{out}/feature_table")
    return spark.read.parquet(f"{out}/feature_table")


def readmission_by_code(spark: SparkSession, source: str, codes: str) -> DataFrame:
    """Early readmission per admission, discharge and source code, named by the stacked code tables in file ``codes``."""
    early = (F.col(LABEL_SOURCE) == POSITIVE).alias("early")
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in CODE_COLUMNS])
    counts = (read_table(spark, source, TABLE).select(early, F.inline(entries)).groupBy("column_name", "code")
              .agg(F.count("*").alias("encounters"), F.count_if("early").alias("early")))
    return counts.join(read_stacked_codes(spark, codes), ["column_name", "code"], "left").select(
        "column_name", "code", "description", "encounters", "early", (F.col("early") / F.col("encounters")).alias("early_share"))


def encounter_sample_n(spark: SparkSession, source: str, n: int = 5000, seed: int = SEED) -> DataFrame:
    complete = encounter_complete_rows(spark, source)
    return sampling.sample_n(complete, [KEY], n, seed)


def readmission_undersample(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    return sampling.undersample(labelled_encounters(spark, source), "label", [KEY], seed)


def readmission_train_test_split(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    balanced = readmission_undersample(spark, source, seed)
    return sampling.train_test_split(balanced, [KEY], 0.5, seed, purpose="balanced_split")


def readmission_stratified_folds(spark: SparkSession, source: str, k: int = 5, seed: int = SEED) -> DataFrame:
    return sampling.stratified_kfold(labelled_encounters(spark, source), "label", [KEY], k, seed)


def readmission_class_weights(spark: SparkSession, source: str, k: int = 2) -> DataFrame:
    from tessera.operators.evaluation import class_weights

    return class_weights(labelled_encounters(spark, source), "label", k)
