"""Monthly trip files whose column types and name spelling drift from month to month.

A single multi-path scan (or ``mergeSchema``) cannot reconcile bigint with int
or double in the same column, so each month is read on its own, its vendor id
is cast to bigint, and the months are unioned by name. ``unionByName`` matches
names case-insensitively (the session default) and widens numeric types.
Catalyst flattens the unions, pushes filters into every branch and prunes
unread columns from every month's scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import path_exists

DEFAULT_PATTERN = "yellow_tripdata_{year}-{month:02d}.parquet"


class MissingMonthError(FileNotFoundError):
    """A month's file is absent or unreadable."""


def monthly_paths(source: str, year: int, months=range(1, 13), pattern: str = DEFAULT_PATTERN) -> list[tuple[int, str]]:
    base = source.rstrip("/")
    return [(m, f"{base}/{pattern.format(year=year, month=m)}") for m in months]


def _case_insensitive_col(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def read_monthly_parquet(spark: SparkSession, source: str, year: int = 2023, months=range(1, 13),
                         pattern: str = DEFAULT_PATTERN, bigint_columns=("VendorID",),
                         month_column: str | None = None) -> DataFrame:
    """Read one file per month and union them by name, widening types.

    ``month_column`` names a column to add that holds the month of each row's file.
    Any month that is missing or unreadable raises :class:`MissingMonthError`
    naming that month; nothing is read partially.
    """
    frames = []
    for month, path in monthly_paths(source, year, months, pattern):
        try:
            df = spark.read.parquet(path)
            df.schema  # resolves the footer now, so a corrupt file fails here
        except Exception as exc:
            raise MissingMonthError(f"month {year}-{month:02d} cannot be read from {path}: {exc}") from exc
        casts = {}
        for name in bigint_columns:
            actual = _case_insensitive_col(df, name)
            if actual is not None:
                casts[actual] = F.col(actual).cast("bigint")
        if month_column:
            casts[month_column] = F.lit(month)
        frames.append(df.withColumns(casts) if casts else df)
    if not frames:
        raise ValueError("no months requested")
    return reduce(lambda a, b: a.unionByName(b), frames)


def store_month(spark: SparkSession, file: str, table: str, month: int) -> None:
    """Store a month's file in ``table``, in place of whatever was delivered for that month before."""
    store_delivery(read_month(spark, file), table, month)


def read_month(spark: SparkSession, file: str) -> DataFrame:
    """One month's file, with the vendor id as bigint."""
    trips = spark.read.parquet(file)
    vendor = _case_insensitive_col(trips, "VendorID")
    return trips.withColumn(vendor, F.col(vendor).cast("bigint")) if vendor else trips


def store_delivery(rows: DataFrame, table: str, month: int) -> None:
    """Store ``rows`` as the month's part of ``table``.

    A delivery has a folder of its own and counts once it is complete, so a stop loses nothing, the next run writes a
    stopped delivery anew, and other months' files are not touched. Earlier deliveries stay on disk.
    """
    folder = f"{table}/month={month:02d}"
    rows.write.mode("overwrite").parquet(f"{folder}/delivery={complete_deliveries(rows.sparkSession, folder) + 1}")


def complete_deliveries(spark: SparkSession, folder: str) -> int:
    """Number of complete deliveries in ``folder``, which are numbered from 1."""
    n = 0
    while path_exists(spark, f"{folder}/delivery={n + 1}/_SUCCESS"):
        n += 1
    return n


def read_stored_months(spark: SparkSession, table: str, months=range(1, 13), month_column: str = "file_month") -> DataFrame:
    """The last complete delivery of every stored month, with the month in ``month_column``."""
    frames = [spark.read.parquet(path).withColumn(month_column, F.lit(m)) for m, path in last_deliveries(spark, table, months).items()]
    return reduce(DataFrame.unionByName, frames)


def last_deliveries(spark: SparkSession, table: str, months=range(1, 13)) -> dict[int, str]:
    """Folder of the last complete delivery of every stored month."""
    counts = {m: complete_deliveries(spark, f"{table}/month={m:02d}") for m in months}
    if not any(counts.values()):
        raise ValueError(f"no month is stored in {table}")
    return {m: f"{table}/month={m:02d}/delivery={n}" for m, n in counts.items() if n}


def month_summary(trips: DataFrame, months, month_column: str, amount_col: str = "total_amount") -> DataFrame:
    """Trips and floored revenue of each month's file; a file without rows has 0 of both."""
    from tessera.functions.money import floor_cents_sum

    asked = trips.sparkSession.createDataFrame([(m,) for m in months], "month int")
    found = trips.groupBy(F.col(month_column).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), floor_cents_sum(amount_col).alias("revenue"))
    return asked.join(found, "month", "left").fillna(0, ["trips", "revenue"]).orderBy("month")
