"""Feature encoding: named one-hot indicators, frequency encoding, population scaling.

Each encoder has a fit step that produces a small table (a vocabulary, a
frequency table, per-position statistics) and a transform step that is a
single projection or a join. Fitted tables can be written and read back, so
scoring later data uses the same encoding.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.operators.materialize import materialize

# The indicator projection has a column for each value, so more values than this need sparse vectors.
MAX_VOCABULARY = 50_000


def _value_text(df: DataFrame, column: str) -> F.Column:
    return F.col(column).cast("string")


def fit_one_hot_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (source column, observed value), with its 1-based position and count.

    Values of numeric columns sort numerically (2 before 10); text sorts by code
    point, case-sensitive and untrimmed. Nulls are not values. One scan: every
    row contributes one (column, value) entry per source column, and the map-side
    partial aggregation collapses them before the shuffle.
    """
    entries = []
    for i, c in enumerate(columns):
        numeric = isinstance(df.schema[c].dataType, T.NumericType)
        entries.append(F.struct(
            F.lit(i).alias("col_pos"), F.lit(c).alias("source_column"),
            _value_text(df, c).alias("value"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num_key")))
    exploded = df.select(F.inline(F.array(*entries))).filter(F.col("value").isNotNull())
    counts = exploded.groupBy("col_pos", "source_column", "value", "num_key").agg(F.count(F.lit(1)).alias("ones"))
    # one task orders the distinct values, not the rows
    order = F.row_number().over(Window.orderBy("col_pos", "num_key", "value"))
    return (counts.withColumn("position", order.cast("int"))
            .select("position", F.concat_ws("_", "source_column", "value").alias("dummy_name"),
                    "source_column", "value", F.col("ones").cast("bigint"), "num_key"))


def vocabulary_entries(vocabulary: DataFrame) -> list[tuple[str, str, str, float | None]]:
    """(dummy_name, source_column, value, numeric value) in position order, checked for size and clashes."""
    rows = vocabulary.orderBy("position").limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"one-hot vocabulary exceeds {MAX_VOCABULARY} entries; use sparse_indicators")
    names = [r.dummy_name for r in rows]
    if len(set(names)) != len(names):
        raise ValueError("one-hot vocabulary produces duplicate indicator names")
    return [(r.dummy_name, r.source_column, r.value, r.num_key) for r in rows]


def indicator_columns(df: DataFrame, entries) -> list[F.Column]:
    """0/1 double indicators, one per vocabulary entry; an unseen value gives all zeros."""
    cols = []
    for _name, source, value, num in entries:
        if isinstance(df.schema[source].dataType, T.NumericType):
            cond = F.col(source).cast("double") == F.lit(float(num))
        else:
            cond = F.col(source) == F.lit(value)
        cols.append(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))
    return cols


def sparse_indicators(vocabulary: DataFrame, out: str = "indicators") -> CountVectorizerModel:
    """A persistable stage that turns the names of :func:`add_indicator_names` into a sparse 0/1 vector, for any number of values.

    Its ``vocabulary`` names the vector's positions, in the order of ``position``. Unseen values are left out. The driver and
    each executor hold all names, as they do a model's weights for them; columns of ids are better encoded by their shares.
    """
    names = [r.dummy_name for r in vocabulary.select("position", "dummy_name").orderBy("position").collect()]
    if not names:
        raise ValueError("one-hot vocabulary is empty")
    if len(set(names)) != len(names):
        raise ValueError("one-hot vocabulary produces duplicate indicator names")
    return CountVectorizerModel.from_vocabulary(names, "indicator_names", out)


def add_indicator_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``indicator_names``: the name of each column's indicator that is 1 for the row; nulls have none.

    Columns need the types that they had when the vocabulary was fitted, as names hold the values' text.
    """
    names = [F.when(F.col(c).isNotNull(), F.concat_ws("_", F.lit(c), _value_text(df, c))) for c in columns]
    return df.withColumn("indicator_names", F.array_compact(F.array(*names)))


def fit_shares(df: DataFrame, columns: list[str]) -> DataFrame:
    """Share of all rows that hold each value: ``column_name``, ``value`` (as text), ``share``; nulls are not values.

    One pass counts the values of all columns. The stored table is as large as their vocabularies together.
    """
    total = float(df.count())
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), _value_text(df, c).alias("value")) for c in columns])
    counts = df.select(F.inline(entries)).filter(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    return materialize(counts.select("column_name", "value", (F.col("count") / F.lit(total)).alias("share")), "shares")


def add_shares(df: DataFrame, shares: DataFrame, columns: list[str], suffix: str) -> DataFrame:
    """Add ``<column><suffix>``: the fitted share of the row's value, 0 for a value that has none.

    The planner sees the size of the stored shares: small ones are broadcast, so that hot values need no shuffle, and
    large ones are joined with adaptive skew handling.
    """
    for c in columns:
        own = shares.filter(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("share").alias(f"{c}{suffix}"))
        df = df.join(own, _value_text(df, c) == F.col("_value"), "left").drop("_value").fillna(0.0, [f"{c}{suffix}"])
    return df


def fit_population_scaler(df: DataFrame, features: str, width: int) -> tuple[list[float], list[float]]:
    """Per-position mean and population standard deviation of an array column (one pass).

    A constant position gets the deviation 0 exactly, whatever rounding does to the sums.
    """
    f = F.col(features)
    row = df.agg(*[F.avg(f[j]).alias(f"m{j}") for j in range(width)],
                 *[F.when(F.min(f[j]) == F.max(f[j]), 0.0).otherwise(F.stddev_pop(f[j])).alias(f"s{j}")
                   for j in range(width)]).first()
    means = [float(row[f"m{j}"]) if row[f"m{j}"] is not None else 0.0 for j in range(width)]
    stds = [float(row[f"s{j}"]) if row[f"s{j}"] is not None else 0.0 for j in range(width)]
    return means, stds


def apply_population_scaler(df: DataFrame, features: str, means: list[float], stds: list[float],
                            out: str | None = None) -> DataFrame:
    """(x - mean) / std per position; 0 where the std is 0 (a constant feature)."""
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in stds])
    scaled = F.transform(F.col(features), lambda x, j: F.when(s[j] == 0, F.lit(0.0)).otherwise((x - m[j]) / s[j]))
    return df.withColumn(out or features, scaled)


def save_scaler(spark: SparkSession, path: str, names: list[str], means: list[float], stds: list[float]) -> None:
    rows = [(i, n, m, s) for i, (n, m, s) in enumerate(zip(names, means, stds))]
    (spark.createDataFrame(rows, "position int, feature string, mean double, std double")
     .coalesce(1).write.mode("overwrite").parquet(path))


def load_scaler(spark: SparkSession, path: str) -> tuple[list[str], list[float], list[float]]:
    rows = spark.read.parquet(path).orderBy("position").collect()
    return [r.feature for r in rows], [r.mean for r in rows], [r.std for r in rows]
