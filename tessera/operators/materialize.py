"""Lineage cuts: write an intermediate table to the shared work folder and read it back.

Used where a cleaned table feeds several passes (counts, vocabularies,
frequency tables, the final projection): each pass then scans compact
Parquet with column pruning instead of re-running the cleaning, a lost
executor does not force recomputation from the source, and the optimizer
sees a plain scan instead of a long chain of wide projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import work_path

#: Whether Spark deletes a query's shuffle files when the query ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = work_path(spark, "stage", name, fresh=True)
    # The stored table replaces the shuffles that led to it, so their files needn't take room beside the next step's.
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.parquet(path)
