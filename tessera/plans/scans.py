"""Brain-scan image jobs over the ``scan_files`` table (path, modification_time, length, content).

Data side: manifest of class folders, class index, seeded two-stage
stratified split (80/10/10), materialised split folders, decoding to RGB,
pixel geometry (resize, rescale, brightness, crop, downscale, channel swap),
model input rows and batched inference with a caller-supplied model.
The classifier itself is in :mod:`tessera.plans.scan_models`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.scores import one_hot_array
from tessera.operators import images, sampling
from tessera.operators.joins import broadcast_if_small
from tessera.operators.materialize import materialize
from tessera.session import path_exists, work_path
from tessera.sources.tables import read_table

TABLE = "scan_files"
SEED = 42
HOLDOUT_SEED = 123
MODEL_SIZE = 299
CROP_BOX = {"left": 4, "top": 2, "width": 16, "height": 12}


def _files(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, TABLE)


def scan_image_manifest(spark: SparkSession, source: str) -> DataFrame:
    """(path, label) per file directly inside a class folder, the earlier split folder skipped."""
    return images.image_manifest(_files(spark, source).select("path"))


def class_index_table(manifest: DataFrame) -> DataFrame:
    """label -> 0-based index in code-point order, with file counts (one row per class)."""
    counts = manifest.groupBy("label").agg(F.count(F.lit(1)).alias("files"))
    # one row per class, so an unpartitioned window over it is cheap
    return counts.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("class_index"),
                         "files")


def scan_class_index(spark: SparkSession, source: str) -> DataFrame:
    return class_index_table(scan_image_manifest(spark, source))


def stratified_split(manifest: DataFrame, seed: int = SEED) -> DataFrame:
    return sampling.stratified_three_way(manifest, "label", ["path"], 0.8, 0.5, seed)


def scan_stratified_split(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    return stratified_split(scan_image_manifest(spark, source), seed).select("path", "label", "split")


def scan_class_counts(spark: SparkSession, source: str) -> DataFrame:
    """Files per (split, label), plus per label over all splits (``split = 'all'``)."""
    split = scan_stratified_split(spark, source)
    # one pass: the rollup's (label, null) rows are the per-label totals; the grand total is dropped
    return (split.rollup("label", "split").agg(F.count(F.lit(1)).alias("files"))
            .filter(F.col("label").isNotNull())
            .select(F.coalesce(F.col("split"), F.lit("all")).alias("split"), "label", "files"))


def decoded_table(spark: SparkSession, source: str) -> DataFrame:
    """Manifest joined to file bytes and decoded; includes excluded files with their ``reason``."""
    files = _files(spark, source)
    manifest = images.image_manifest(files.select("path"))
    with_content = images.spread(manifest.join(files.select("path", "content"), "path"), manifest.count())
    return materialize(images.decode_images(with_content), "decoded_scans")


def decoded_images(spark: SparkSession, source: str) -> DataFrame:
    return decoded_table(spark, source).filter(F.col("reason").isNull()).drop("reason")


def scan_image_decode(spark: SparkSession, source: str) -> DataFrame:
    return decoded_images(spark, source).select("path", "label", "height", "width", "channels", "pixels")


def scan_decode_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """Excluded manifest files counted by reason (not an image name, unreadable)."""
    return images.exclusion_counts(decoded_table(spark, source))


def scan_image_resize(spark: SparkSession, source: str, size: int = MODEL_SIZE) -> DataFrame:
    return images.resize(decoded_images(spark, source), size)


def scan_image_rescale(spark: SparkSession, source: str) -> DataFrame:
    return images.rescale(decoded_images(spark, source))


def scan_image_swap_channels(spark: SparkSession, source: str) -> DataFrame:
    return images.swap_channels(decoded_images(spark, source))


def scan_image_crop(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Cut the same box out of every image that holds it; ``<output>/excluded`` has the number of those that don't."""
    decoded = decoded_images(spark, source)
    out = output or work_path(spark, "scan_crop", fresh=True)
    images.crop_exclusions(decoded, **CROP_BOX).write.mode("overwrite").parquet(f"{out}/excluded")
    return images.crop(decoded, **CROP_BOX)


def scan_image_downscale(spark: SparkSession, source: str, factor: int = 5) -> DataFrame:
    return images.downscale(decoded_images(spark, source), factor)


def validation_holdout(decoded_split: DataFrame, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Pool train and validation images; floor(n / 9) of them, unstratified, become validation."""
    pool = decoded_split.filter(F.col("split").isin("train", "validation"))
    n = pool.count()
    return sampling.train_test_split(pool, ["path"], 1.0 / 9.0, seed, purpose="holdout", rounding="floor",
                                     n_rows=n, test_name="validation", train_name="training", column="subset")


def split_decoded(spark: SparkSession, source: str) -> DataFrame:
    """Decodable images with their stratified split (computed over the whole manifest)."""
    split = scan_stratified_split(spark, source).select("path", "split")
    return decoded_images(spark, source).join(split, "path")


def scan_validation_holdout(spark: SparkSession, source: str) -> DataFrame:
    held = validation_holdout(split_decoded(spark, source).select("path", "label", "split"))
    return held.select("path", "label", "subset")


def scan_image_brightness(spark: SparkSession, source: str, epoch: int = 1, seed: int = SEED) -> DataFrame:
    """Brightness shift of the training images of the holdout split for one epoch."""
    training = scan_validation_holdout(spark, source).filter(F.col("subset") == "training").select("path")
    return images.brightness(decoded_images(spark, source).join(training, "path"), epoch, seed)


def model_input(decoded: DataFrame, index: DataFrame, size: int = MODEL_SIZE) -> DataFrame:
    """Resized, 0-1 scaled pixels with class index and one-hot label."""
    return resized_input(with_class_index(decoded, index), index.count(), size)


def with_class_index(decoded: DataFrame, index: DataFrame) -> DataFrame:
    labels = decoded.select("path", "label").join(broadcast_if_small(index.select("label", "class_index")), "label")
    return decoded.join(labels.select("path", "class_index"), "path")


def resized_input(indexed: DataFrame, k: int, size: int = MODEL_SIZE, more: dict[str, str] | None = None) -> DataFrame:
    """Model input of images that have their class index and ``more`` columns; resized pixels are never shuffled."""
    resized = images.resize(indexed, size, 255.0, {"class_index": "int"} | (more or {}))
    return resized.select("path", F.col("class_index").alias("label_index"),
                          one_hot_array("class_index", k).alias("one_hot"), "pixels", *(more or {}))


def scan_model_input(spark: SparkSession, source: str) -> DataFrame:
    index = scan_class_index(spark, source)
    return model_input(decoded_images(spark, source), index)


def summary_model(batch: np.ndarray) -> np.ndarray:
    """Example scoring model: [mean, max, share of values above 0.5] per input row."""
    return np.stack([batch.mean(axis=1), batch.max(axis=1), (batch > 0.5).mean(axis=1)], axis=1)


def batch_inference(df: DataFrame, input_col: str, make_model, input_size: int, output_size: int,
                    batch_size: int = 16) -> DataFrame:
    """Apply a caller-supplied model (ndarray batch -> ndarray batch) to every row in Arrow batches.

    ``make_model`` is called once per Python worker and returns the predict
    function; each row's output depends only on its own input.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, DoubleType

    # A row can be a megabyte or more, and by default a task takes thousands of rows at once.
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")
    udf = predict_batch_udf(make_model, return_type=ArrayType(DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[input_size]])
    return df.withColumn("scores", udf(F.col(input_col)))


def _make_summary_model():
    return summary_model


def scan_batch_inference(spark: SparkSession, source: str, batch_size: int = 16) -> DataFrame:
    """The example summary model applied to every model-input image."""
    rows = scan_model_input(spark, source)
    out = batch_inference(rows, "pixels", _make_summary_model, MODEL_SIZE * MODEL_SIZE * 3, 3, batch_size)
    return out.select("path", "scores")


def scan_split_materialize(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Store every manifest file's bytes under its split (train_val or test) and class.

    A split is written anew unless its last write was completed, so a rerun
    after a stop neither duplicates nor loses files. Without a ``target`` every
    call gets a folder of its own. Returns file counts per (stored_split, label)
    read back from what was stored.
    """
    root = target or work_path(spark, "scan_splits", fresh=True)
    files = _files(spark, source)
    split = scan_stratified_split(spark, source)
    stored = (split.withColumn("stored_split", F.when(F.col("split") == "test", "test").otherwise("train_val"))
              .join(files.select("path", "content"), "path")
              .select("stored_split", "label", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                      "path", "content"))
    for name in ("train_val", "test"):
        folder = f"{root}/stored_split={name}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            (stored.filter(F.col("stored_split") == name).drop("stored_split")
             .write.mode("overwrite").partitionBy("label").parquet(folder))
    # With a schema, folder names such as 01 stay texts.
    back = spark.read.schema("path string, stored_split string, label string").parquet(root)
    return back.groupBy("stored_split", "label").agg(F.count(F.lit(1)).alias("files"))


def holdout_rows(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """(model input with ``subset`` in training/validation/test, class index)."""
    index = scan_class_index(spark, source)
    decoded_split = split_decoded(spark, source)
    held = validation_holdout(decoded_split.select("path", "label", "split")).select("path", "subset")
    test = decoded_split.filter(F.col("split") == "test").select("path", F.lit("test").alias("subset"))
    subsets = held.unionByName(test)
    indexed = with_class_index(decoded_split.select("path", "label", "height", "width", "pixels"), index).join(subsets, "path")
    return resized_input(indexed, index.count(), more={"subset": "string"}), index
