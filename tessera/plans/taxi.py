"""Trip reporting jobs over the ``taxi_trips`` table.

Each report job reads the trips, keeps one row per trip id, aggregates, writes
a headed CSV under ``<output>/<report>`` (replacing earlier output) and
returns the report. The suite reads and de-duplicates the trips once, writes
the distinct projection to the shared work folder (a lineage cut that all six
reports scan), and then runs the six aggregates against it.

Run the suite from the command line with::

    spark-submit --py-files tessera.zip tessera/plans/taxi.py --data_source DIR --output_uri DIR [--year 2023] [--reports df_vendor,...]
"""

from __future__ import annotations

import argparse
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.money import exact_double_sum
from tessera.operators import reports as R
from tessera.session import work_path
from tessera.sources.monthly import (DEFAULT_PATTERN, last_deliveries, month_summary, read_month, read_monthly_parquet,
                                     store_delivery)
from tessera.sources.tables import read_table, read_table_or_fail

TRIPS = "taxi_trips"


def _output(spark: SparkSession, output: str | None) -> str:
    return output if output else work_path(spark, "reports", fresh=True)


def _distinct(spark: SparkSession, source: str, report: str) -> DataFrame:
    return R.distinct_trips(read_table(spark, source, TRIPS), R.REPORT_COLUMNS[report])


def _publish(report_df: DataFrame, output: str, name: str, show: bool = True, vertical: bool = False) -> DataFrame:
    """Write the report, print its first rows and return it as written.

    The returned table is read back, so it is not computed again and never shows an older run's figures.
    """
    path = f"{output.rstrip('/')}/{name}"
    R.write_csv_report(report_df, path)
    written = report_df.sparkSession.read.csv(path, header=True, schema=report_df.schema)
    if show:
        written.show(20, truncate=False, vertical=vertical)
    return written


def vendor_report(spark: SparkSession, source: str, output: str | None = None, show: bool = True) -> DataFrame:
    """Distinct trips per vendor, written to ``<output>/df_vendor``."""
    df = R.vendor_report(_distinct(spark, source, "df_vendor"))
    return _publish(df, _output(spark, output), "df_vendor", show)


def payment_type_report(spark: SparkSession, source: str, output: str | None = None, show: bool = True) -> DataFrame:
    """Floored revenue per payment type, written to ``<output>/df_payment_type``."""
    df = R.payment_type_report(_distinct(spark, source, "df_payment_type"))
    return _publish(df, _output(spark, output), "df_payment_type", show)


def rate_code_report(spark: SparkSession, source: str, output: str | None = None, show: bool = True) -> DataFrame:
    """Floored revenue per rate code, null first, written to ``<output>/df_rate_code``."""
    df = R.rate_code_report(_distinct(spark, source, "df_rate_code"))
    return _publish(df, _output(spark, output), "df_rate_code", show)


def revenue_components_report(spark: SparkSession, source: str, output: str | None = None,
                              show: bool = True) -> DataFrame:
    """One row of floored component totals, written to ``<output>/df_rev`` and printed vertically."""
    df = R.revenue_components_report(_distinct(spark, source, "df_rev"))
    return _publish(df, _output(spark, output), "df_rev", show, vertical=True)


def day_hour_report(spark: SparkSession, source: str, output: str | None = None, show: bool = True) -> DataFrame:
    """Per pickup date and hour totals, written to ``<output>/df_day_hour``."""
    df = R.day_hour_report(_distinct(spark, source, "df_day_hour"))
    return _publish(df, _output(spark, output), "df_day_hour", show)


def route_report(spark: SparkSession, source: str, output: str | None = None, show: bool = True) -> DataFrame:
    """Per directed route totals by revenue, written to ``<output>/df_routes``."""
    df = R.route_report(_distinct(spark, source, "df_routes"))
    return _publish(df, _output(spark, output), "df_routes", show)


def top_routes(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Preview of the k routes with the highest floored revenue."""
    return R.top_routes(_distinct(spark, source, "df_routes"), k)


def vendor1_trip_count(spark: SparkSession, source: str, vendor: int = 1) -> DataFrame:
    """Distinct trips of one vendor, asked in SQL against the view ``taxi_trip``."""
    register_trip_view(spark, source)
    return spark.sql(
        f"SELECT CAST(COUNT(DISTINCT trip_id) AS BIGINT) AS Vendor1Count FROM taxi_trip WHERE VendorId = {int(vendor)}")


def register_trip_view(spark: SparkSession, source: str, name: str = "taxi_trip") -> DataFrame:
    """Expose the trips to SQL under ``name``."""
    trips = read_table(spark, source, TRIPS)
    trips.createOrReplaceTempView(name)
    return trips


def fare_quantiles(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of trip total per payment type.

    ``percentile_approx`` keeps a bounded-size sketch per group and task, so the
    shuffle carries sketches, not rows; its rank error is at most n/accuracy
    (0.01% by default) and every result is an actual value of the group.
    """
    trips = R.distinct_trips(read_table(spark, source, TRIPS), ["payment_type", "total_amount"])
    q = F.percentile_approx("total_amount", [0.5, 0.95], accuracy)
    return (trips.groupBy(F.col("payment_type").cast("bigint").alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("payment_type", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
            .orderBy("payment_type"))


def daily_distinct_routes(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and approximate distinct directed routes per pickup date.

    The route count is a HyperLogLog++ sketch (relative standard deviation
    ``rsd``), so per-date state stays a few kilobytes however many trips a day holds.
    """
    trips = R.distinct_trips(read_table(spark, source, TRIPS),
                             [R.PICKUP, "PULocationID", "DOLocationID"])
    return (trips.groupBy(F.to_date(R.PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("routes"))
            .orderBy("pickup_date"))


def report_suite(spark: SparkSession, source: str, output: str | None = None,
                 reports: list[str] | None = None, show: bool = True, year: int | None = None,
                 key: str | None = "trip_id") -> DataFrame:
    """Produce the selected trip reports (default all six) in one run.

    With a ``year``, ``source`` holds that year's twelve monthly files instead of one table. ``key`` names the column
    by which re-sent trips are told; None counts every row.
    Returns one row per report written: its name and its number of data rows.
    """
    selected = list(R.REPORTS) if not reports else list(reports)
    unknown = [r for r in selected if r not in R.REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    output = _output(spark, output)
    trips = read_monthly_parquet(spark, source, year) if year else read_table_or_fail(spark, source, TRIPS)
    needed = sorted({c for r in selected for c in R.REPORT_COLUMNS[r]})
    distinct_path = work_path(spark, "distinct_trips", fresh=True)
    R.distinct_trips(trips, needed, key).write.mode("errorifexists").parquet(distinct_path)
    distinct = spark.read.parquet(distinct_path)
    counts = []
    for name in selected:
        df = _publish(R.REPORTS[name](distinct), output, name, show, vertical=(name == "df_rev"))
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def monthly_report_job(spark: SparkSession, source: str, output: str | None = None, year: int = 2023) -> DataFrame:
    """Write the six reports from a year's monthly files, every row counted.

    Returns one row per report, taken from what was written: its data rows, and the sums of its trips and revenue.
    """
    output = _output(spark, output)
    report_suite(spark, source, output, show=False, year=year, key=None)
    return written_totals(spark, output)


def written_totals(spark: SparkSession, output: str) -> DataFrame:
    """Data rows of each report written to ``output``, and the sums of its trips and revenue: null without that column, 0 without rows."""
    rows = []
    for name in R.REPORTS:
        written = spark.read.csv(f"{output}/{name}", header=True)
        sums = [F.coalesce(exact_double_sum(c), F.lit(0.0)) if c in written.columns else F.lit(None).cast("double") for c in ("TripCount", "TotalRevenue")]
        rows.append(written.agg(F.lit(name).alias("report"), F.count("*").alias("rows"), sums[0].cast("bigint").alias("trips"), sums[1].alias("revenue")))
    return reduce(DataFrame.union, rows)


def add_month_to_reports(spark: SparkSession, file: str, month: int, totals: str, output: str) -> DataFrame:
    """Bring the six reports in ``output`` up to date from a new monthly file, every row counted.

    ``totals`` keeps what the reports need of each month: exact sums per group, so earlier files aren't read again and
    totals are floored once over all months. Running a month again, after a stop or with a corrected file, replaces its
    own sums. Returns the same rows as :func:`monthly_report_job`, for the months so far.
    """
    trips = read_month(spark, file)
    parts = [R.partial_totals(trips, name).withColumn("report", F.lit(name)) for name in R.REPORTS]
    store_delivery(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), totals, month)
    stored = spark.read.parquet(*last_deliveries(spark, totals).values())
    for name, report in R.REPORTS.items():
        R.write_csv_report(report(stored.filter(F.col("report") == name)), f"{output}/{name}")
    return written_totals(spark, output)


def monthly_file_union(spark: SparkSession, source: str, year: int = 2023, months=range(1, 13),
                       pattern: str | None = None) -> DataFrame:
    """Read monthly trip files by name pattern, union by name, and summarise per month."""
    trips = read_monthly_parquet(spark, source, year, months, pattern or DEFAULT_PATTERN, month_column="file_month")
    return month_summary(trips, months, "file_month")


def quarantine(spark: SparkSession, source: str, year: int = 2023, output: str | None = None) -> DataFrame:
    """Split distinct trips into clean and quarantined tables; return the quarantined ones.

    Writes ``clean``, ``quarantine`` and ``rule_counts`` under ``output``.
    """
    from tessera.operators.quality import quarantine_trips, rule_counts

    trips = R.distinct_trips(read_table(spark, source, TRIPS))
    out = output or work_path(spark, "quarantine", fresh=True)
    flagged = quarantine_trips(trips, year)
    flagged.write.mode("overwrite").parquet(f"{out}/flagged")
    flagged = spark.read.parquet(f"{out}/flagged")
    flagged.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out}/clean")
    bad = flagged.filter(F.size("reasons") > 0)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    rule_counts(flagged).write.mode("overwrite").parquet(f"{out}/rule_counts")
    return spark.read.parquet(f"{out}/quarantine").select("trip_id", "reasons")


def quarantine_rule_counts(spark: SparkSession, source: str, year: int = 2023) -> DataFrame:
    """Distinct trips failing each quarantine rule (a trip failing two rules counts under both)."""
    from tessera.operators.quality import quarantine_trips, rule_counts

    return rule_counts(quarantine_trips(R.distinct_trips(read_table(spark, source, TRIPS)), year))


def trip_upsert(spark: SparkSession, source: str, batches: int = 4, target: str | None = None) -> DataFrame:
    """Merge the trips into a table keyed by trip id, in several batches, and return the target."""
    from tessera.operators.merge import KeyedTable, split_batches

    table = KeyedTable(target or work_path(spark, "trip_table", fresh=True), key="trip_id")
    trips = read_table(spark, source, TRIPS)
    for batch in split_batches(trips, batches, key="trip_id"):
        table.merge(spark, batch)
    return table.read(spark)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Produce the trip reports as headed CSV files.")
    parser.add_argument("--data_source", required=True, help="folder holding taxi_trips.parquet, or monthly files")
    parser.add_argument("--output_uri", required=True, help="folder that receives one sub-folder per report")
    parser.add_argument("--reports", default="", help="comma-separated subset of " + ",".join(R.REPORTS))
    parser.add_argument("--year", type=int, help="read the twelve monthly files of this year")
    parser.add_argument("--key", help="column that tells re-sent trips (default trip_id; with --year, every row counts)")
    args = parser.parse_args(argv)
    from tessera.session import get_session

    spark = get_session("trip reports")
    try:
        selected = [r for r in args.reports.split(",") if r] or None
        key = args.key or (None if args.year else "trip_id")
        report_suite(spark, args.data_source, args.output_uri, selected, year=args.year, key=key).show()
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())


# Expected-result SQL (DuckDB dialect, tables registered as views under their names) used by the tests
# to check the report jobs: one row per distinct trip, exact decimal sums floored to the cent.
DISTINCT_TRIPS_SQL = "(SELECT DISTINCT * FROM taxi_trips)"
VENDOR_REPORT_SQL = f"""
SELECT CAST(VendorID AS BIGINT) AS VendorID, CAST(COUNT(*) AS BIGINT) AS TripCount
FROM {DISTINCT_TRIPS_SQL} t GROUP BY 1"""
PAYMENT_TYPE_REPORT_SQL = f"""
SELECT CAST(payment_type AS BIGINT) AS payment_type,
       CAST(FLOOR(SUM(CAST(total_amount AS DECIMAL(28,6))) * 100) / 100 AS DOUBLE) AS TotalRevenue
FROM {DISTINCT_TRIPS_SQL} t GROUP BY 1 ORDER BY 1"""
RATE_CODE_REPORT_SQL = f"""
SELECT RatecodeID AS RateCodeID,
       CAST(FLOOR(SUM(CAST(total_amount AS DECIMAL(28,6))) * 100) / 100 AS DOUBLE) AS TotalRevenue
FROM {DISTINCT_TRIPS_SQL} t GROUP BY 1 ORDER BY 1 NULLS FIRST"""
REVENUE_COMPONENTS_SQL = "SELECT " + ", ".join(
    f"CAST(FLOOR(SUM(CAST({src} AS DECIMAL(28,6))) * 100) / 100 AS DOUBLE) AS {name}"
    for name, src in R.REVENUE_COMPONENTS) + f" FROM {DISTINCT_TRIPS_SQL} t"
DAY_HOUR_REPORT_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS Date, CAST(HOUR(tpep_pickup_datetime) AS INTEGER) AS Hour,
       CAST(COUNT(*) AS BIGINT) AS TripCount,
       CAST(FLOOR(SUM(CAST(total_amount AS DECIMAL(28,6))) * 100) / 100 AS DOUBLE) AS TotalRevenue,
       CAST(SUM(CAST(passenger_count AS DECIMAL(28,6))) AS DOUBLE) AS TotalPassengers,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28,6))) AS DOUBLE) AS TotalDistance
FROM {DISTINCT_TRIPS_SQL} t GROUP BY 1, 2 ORDER BY 1, 2"""
ROUTE_AGGREGATE_SQL = f"""
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
       CAST(COUNT(*) AS BIGINT) AS TripCount,
       CAST(FLOOR(SUM(CAST(total_amount AS DECIMAL(28,6))) * 100) / 100 AS DOUBLE) AS TotalRevenue,
       CAST(SUM(CAST(trip_distance AS DECIMAL(28,6))) AS DOUBLE) AS TotalDistance,
       CAST(SUM(CAST(passenger_count AS DECIMAL(28,6))) AS DOUBLE) AS TotalPassengers
FROM {DISTINCT_TRIPS_SQL} t GROUP BY 1, 2"""
ROUTE_REPORT_SQL = ROUTE_AGGREGATE_SQL + " ORDER BY TotalRevenue DESC, PULocationID, DOLocationID"
TOP_ROUTES_SQL = ROUTE_REPORT_SQL + " LIMIT 20"
VENDOR1_TRIP_COUNT_SQL = "SELECT CAST(COUNT(DISTINCT trip_id) AS BIGINT) AS Vendor1Count FROM taxi_trips WHERE VendorID = 1"
QUARANTINE_SQL = f"""
SELECT trip_id, reasons FROM (
  SELECT trip_id, list_filter([
      CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END,
      CASE WHEN total_amount < 0 THEN 'negative_total' END,
      CASE WHEN YEAR(tpep_pickup_datetime) <> 2023 THEN 'pickup_outside_year' END], lambda x: x IS NOT NULL) AS reasons
  FROM {DISTINCT_TRIPS_SQL} t) WHERE len(reasons) > 0"""
UPSERT_SQL = f"SELECT * FROM {DISTINCT_TRIPS_SQL} t"
DAILY_TRIPS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(COUNT(*) AS BIGINT) AS trips,
       CAST(COUNT(DISTINCT (PULocationID, DOLocationID)) AS BIGINT) AS routes
FROM {DISTINCT_TRIPS_SQL} t GROUP BY 1"""
QUARANTINE_RULE_COUNTS_SQL = f"""
SELECT rule, CAST(COUNT(*) AS BIGINT) AS trips FROM (SELECT UNNEST(reasons) AS rule FROM ({QUARANTINE_SQL}) q) r
GROUP BY 1"""
