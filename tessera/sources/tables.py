"""Named Parquet tables in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path


def read_table(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; ``columns`` limits the scan (column pruning)."""
    df = spark.read.parquet(table_path(source_dir, name))
    return df.select(*columns) if columns else df


def read_table_or_fail(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Like :func:`read_table` but raises an error that names the source when it cannot be read."""
    try:
        return read_table(spark, source, name)
    except Exception as exc:  # AnalysisException, IOError ...
        raise FileNotFoundError(f"cannot read trip source {table_path(source, name)}: {exc}") from exc
