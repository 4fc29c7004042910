"""Missing-value handling: token mapping, missing profiles, sparse columns, complete rows.

All profiles are a single aggregation pass with one conditional count per
column; only the per-column profile (one row per column) ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that pandas' CSV reader treats as missing by default, in its documented order.
DEFAULT_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

SENTINEL_TOKENS = ["?"]


def _is_string(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def _is_floating(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.DoubleType, T.FloatType))


def missing_condition(df: DataFrame, name: str, tokens: list[str], nan_is_missing: bool) -> F.Column:
    """True where a cell counts as missing under the given tokens."""
    field = df.schema[name]
    c = F.col(name)
    cond = c.isNull()
    if _is_string(field) and tokens:
        cond = cond | c.isin(*tokens)
    if nan_is_missing and _is_floating(field):
        cond = cond | F.isnan(c)
    return cond


def load_with_missing(df: DataFrame, tokens: list[str], nan_is_missing: bool = False) -> DataFrame:
    """Turn missing cells into SQL null; every other cell is unchanged (exact, case-sensitive match)."""
    out = []
    for field in df.schema.fields:
        name = field.name
        if (_is_string(field) and tokens) or (nan_is_missing and _is_floating(field)):
            cond = missing_condition(df, name, tokens, nan_is_missing)
            out.append(F.when(cond, F.lit(None).cast(field.dataType)).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def missing_columns(df: DataFrame, key: str, tokens: list[str], nan_is_missing: bool = False,
                    count_null: bool = True) -> DataFrame:
    """Per row: the key and the names of its missing columns in table order."""
    flags = []
    for field in df.schema.fields:
        cond = missing_condition(df, field.name, tokens, nan_is_missing)
        if not count_null:
            cond = F.col(field.name).isin(*tokens) if (_is_string(field) and tokens) else F.lit(False)
        flags.append(F.when(cond, F.lit(field.name)))
    return df.select(F.col(key), F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("missing_columns"))


def sentinel_read(df: DataFrame, tokens: list[str] = SENTINEL_TOKENS) -> DataFrame:
    """Only the exact sentinel text is missing; '', 'None', 'NULL' and the rest stay values."""
    return load_with_missing(df, tokens, nan_is_missing=False)


def default_na_read(df: DataFrame, tokens: list[str] = DEFAULT_NA_TOKENS) -> DataFrame:
    """The usual missing tokens, empty text and floating NaN become null."""
    return load_with_missing(df, tokens, nan_is_missing=True)


def missing_profile(df: DataFrame, blank_is_missing: bool = True) -> DataFrame:
    """One row per column: name, 1-based position, missing rows (null or ''), share of all rows."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, field in enumerate(df.schema.fields):
        cond = F.col(field.name).isNull()
        if blank_is_missing and _is_string(field):
            cond = cond | (F.col(field.name) == F.lit(""))
        aggs.append(F.count_if(cond).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.col(f"_m{i}").alias("missing")) for i, f in enumerate(df.schema.fields)]
    return (wide.select(F.col("_n"), F.inline(F.array(*entries)))
            .select("column_name", F.col("position").cast("int"), F.col("missing").cast("bigint"),
                    F.try_divide(F.col("missing").cast("double"), F.col("_n").cast("double")).alias("missing_share")))


def sparse_columns(profile: DataFrame, limit: float = 0.5) -> DataFrame:
    """Columns whose missing share is strictly above ``limit``."""
    return profile.filter(F.col("missing_share") > F.lit(limit)).select("column_name", "missing_share")


def sparse_column_names(profile: DataFrame, limit: float = 0.5) -> list[str]:
    """Names of the sparse columns (one row per column reaches the driver)."""
    return [r.column_name for r in sparse_columns(profile, limit).orderBy("column_name").collect()]


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*names)


def complete_rows(df: DataFrame, ignore: list[str] = ()) -> DataFrame:
    """Rows with no null (or floating NaN) in any column outside ``ignore``; '' survives."""
    subset = [c for c in df.columns if c not in set(ignore)]
    return df.dropna(how="any", subset=subset)
