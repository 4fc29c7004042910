"""A stored scan dataset that grows: new scans join it unless it already shows their picture.

The dataset is a folder with one delivery after another, ``files/delivery=<n>/split=<split>/label=<class>``, each file's
bytes beside a digest of its decoded picture. So a new delivery is compared by digests alone, without decoding or even
reading stored scans again, and files stored earlier are never written anew. A delivery counts once it is complete;
the next run writes a stopped one anew. ``excluded/delivery=<n>`` counts the files left out, by reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import images
from tessera.operators.materialize import materialize
from tessera.plans.scans import stratified_split
from tessera.sources.monthly import complete_deliveries

STORED_SCHEMA = "path string, picture string, content binary, split string, label string"


def picture_digests(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Scans in the class folders ``<folder>/data/<class>`` as (path, label, picture), and the files left out by reason.

    ``picture`` is equal for scans of equal height, width and RGB values, whatever their name, class or format.
    """
    files = materialize(images.picture_files(spark, folder), "picture_files")
    picture = F.concat_ws(":", "height", "width", F.sha2("pixels", 256)).alias("picture")
    decoded = images.read_image_folder(spark, folder).select(images.path_below(folder, F.col("path")).alias("path"), picture)
    whole = files.filter(F.col("reason").isNull()).select("path", "label")
    return materialize(whole.join(decoded, "path"), "picture_digests"), images.exclusion_counts(files)


def stored_scans(spark: SparkSession, dataset: str) -> DataFrame:
    """Every scan of the dataset's complete deliveries."""
    paths = [f"{dataset}/files/delivery={n + 1}" for n in range(complete_deliveries(spark, f"{dataset}/files"))]
    # With a schema, class folders named like numbers stay texts.
    if not paths:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).option("basePath", f"{dataset}/files").parquet(*paths).drop("delivery")


def _store(scans: DataFrame, excluded: DataFrame, folder: str, dataset: str) -> None:
    """Store ``scans`` (path, label, picture, split) with their bytes from ``folder`` as the next delivery."""
    spark = scans.sparkSession
    number = complete_deliveries(spark, f"{dataset}/files") + 1
    excluded.coalesce(1).write.mode("overwrite").parquet(f"{dataset}/excluded/delivery={number}")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    files = files.select(images.path_below(folder, F.col("path")).alias("path"), "content")
    (files.join(scans, "path").select("path", "picture", "content", "split", "label")
     .write.mode("overwrite").partitionBy("split", "label").parquet(f"{dataset}/files/delivery={number}"))


def start_dataset(spark: SparkSession, folder: str, splits: DataFrame, dataset: str) -> None:
    """Store every decodable scan of ``folder`` in its split of ``splits`` (path, split)."""
    scans, excluded = picture_digests(spark, folder)
    _store(scans.join(splits.select("path", "split"), "path"), excluded, folder, dataset)


def add_scans(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Add the scans of ``folder`` that show a new picture, split among themselves by class.

    Returns every decodable arrival: ``path``, ``label``, ``same_as`` and ``split``. ``same_as`` is the lowest stored path
    with its picture or, if none has it, the lowest arriving path, unless that is the scan itself. Only scans without it
    are added and have a split.
    """
    arrived, excluded = picture_digests(spark, folder)
    stored = stored_scans(spark, dataset).groupBy("picture").agg(F.min("path").alias("stored"))
    first = arrived.groupBy("picture").agg(F.min("path").alias("first")).join(stored, "picture", "left")
    other = F.when(F.col("path") != F.col("first"), F.col("first"))
    arrived = materialize(arrived.join(first, "picture").select("path", "label", "picture", F.coalesce("stored", other).alias("same_as")), "arrived_scans")
    new = arrived.filter(F.col("same_as").isNull()).select("path", "label", "picture")
    new = materialize(stratified_split(new), "new_scans")
    _store(new, excluded, folder, dataset)
    return arrived.join(new.select("path", "split"), "path", "left").select("path", "label", "same_as", "split")
