"""A table keyed by one column that absorbs batches with insert-or-replace semantics.

Each merge writes a complete new version of the table to ``<root>/v=<n>``;
a version counts only once its job committed (Spark's committer writes
``_SUCCESS`` last), so a merge interrupted by a lost executor or driver leaves
the previous version current and can simply be re-run. Merging a batch that
was already merged leaves the rows unchanged, because an incoming record
replaces the stored record with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class KeyedTable:
    """Versioned Parquet table keyed by ``key``."""

    def __init__(self, root: str, key: str):
        self.root = root.rstrip("/")
        self.key = key

    def committed_versions(self, spark: SparkSession) -> list[int]:
        fs, root, jvm = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        versions = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
        return sorted(versions)

    def _version_path(self, n: int) -> str:
        return f"{self.root}/v={n:06d}"

    def read(self, spark: SparkSession) -> DataFrame | None:
        versions = self.committed_versions(spark)
        return spark.read.parquet(self._version_path(versions[-1])) if versions else None

    def merge(self, spark: SparkSession, batch: DataFrame, partitions: int | None = None) -> int:
        """Insert new keys and replace known ones; returns the new version number."""
        incoming = batch.dropDuplicates([self.key])
        current = self.read(spark)
        if current is None:
            merged = incoming
        else:
            kept = current.join(incoming.select(self.key), self.key, "left_anti")
            merged = kept.unionByName(incoming.select(*current.columns))
        versions = self.committed_versions(spark)
        n = (versions[-1] + 1) if versions else 1
        out = merged.repartition(partitions, self.key) if partitions else merged
        out.write.mode("overwrite").parquet(self._version_path(n))
        return n


def split_batches(df: DataFrame, n: int, key: str) -> list[DataFrame]:
    """Cut a table into n batches by a hash of the row.

    The batch depends on the row's values alone, so every row is in exactly one batch however Spark partitions each read.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    tagged = df.withColumn("_batch", bucket)
    return [tagged.filter(F.col("_batch") == i).drop("_batch") for i in range(n)]
