"""Trip reports: small aggregates over the (distinct) trip table.

Every report is a hash aggregate with a map-side partial phase, so only one
partial row per group and task crosses the shuffle whatever the skew of the
group key (a pickup zone or vendor holding a large share of rows costs
nothing extra). Money is summed exactly (see ``tessera.functions.money``).

The input must already hold one row per trip; :func:`distinct_trips` does
that with a single shuffle on ``trip_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.money import exact_double_sum, exact_sum, floor_cents_sum

PICKUP = "tpep_pickup_datetime"

# Columns each report reads, so the distinct-trip projection can be pruned to what is used.
REPORT_COLUMNS = {
    "df_vendor": ["VendorID"],
    "df_payment_type": ["payment_type", "total_amount"],
    "df_rate_code": ["RatecodeID", "total_amount"],
    "df_rev": ["fare_amount", "extra", "mta_tax", "improvement_surcharge", "tip_amount",
               "tolls_amount", "congestion_surcharge", "airport_fee"],
    "df_day_hour": [PICKUP, "total_amount", "passenger_count", "trip_distance"],
    "df_routes": ["PULocationID", "DOLocationID", "total_amount", "trip_distance", "passenger_count"],
}

# Columns that reports group by, with the types they report; they sum the others.
GROUP_COLUMNS = {"VendorID": "bigint", "payment_type": "bigint", "RatecodeID": "double", PICKUP: "timestamp",
                 "PULocationID": "int", "DOLocationID": "int"}

# Output name -> source column of the one-row component report, in report order.
REVENUE_COMPONENTS = [
    ("TotalFare", "fare_amount"),
    ("TotalExtra", "extra"),
    ("TotalMTA", "mta_tax"),
    ("TotalImprovementSurcharge", "improvement_surcharge"),
    ("TotalTipAmount", "tip_amount"),
    ("TotalTollsAmount", "tolls_amount"),
    ("TotalCongestionSurcharge", "congestion_surcharge"),
    ("TotalAirportFee", "airport_fee"),
]


def distinct_trips(trips: DataFrame, columns: list[str] | None = None, key: str | None = "trip_id") -> DataFrame:
    """One row per trip id. Re-sent records are exact copies, so any copy may stay.

    ``columns`` prunes the projection before the shuffle. Without a ``key`` every row is a trip of its own.
    """
    if columns is not None:
        wanted = [key] * (key is not None) + [c for c in columns if c != key]
        trips = trips.select(*wanted)
    return trips if key is None else trips.dropDuplicates([key])


def partial_totals(trips: DataFrame, report: str) -> DataFrame:
    """Sums from which ``report`` can be made as from the trips, one row per group, with the number of ``trips`` in it.

    Sums stay exact decimals, so that totals of several deliveries can be added before they are floored.
    """
    groups = {c: F.col(c).cast(GROUP_COLUMNS[c]) for c in REPORT_COLUMNS[report] if c in GROUP_COLUMNS}
    if PICKUP in groups:
        groups[PICKUP] = F.date_trunc("hour", PICKUP)
    sums = [exact_sum(c).alias(c) for c in REPORT_COLUMNS[report] if c not in groups]
    return trips.groupBy(*[g.alias(c) for c, g in groups.items()]).agg(F.count(F.lit(1)).alias("trips"), *sums)


def _trip_count(trips: DataFrame) -> Column:
    """Number of trips, whether each has a row or they come as partial totals."""
    return (F.sum("trips") if "trips" in trips.columns else F.count(F.lit(1))).alias("TripCount")


def vendor_report(trips: DataFrame) -> DataFrame:
    """Trips per vendor (vendor id cast to bigint). Order is not part of the result."""
    return (trips.groupBy(F.col("VendorID").cast("bigint").alias("VendorID"))
            .agg(_trip_count(trips)))


def payment_type_report(trips: DataFrame) -> DataFrame:
    """Floored revenue per payment type, ascending."""
    return (trips.groupBy(F.col("payment_type").cast("bigint").alias("payment_type"))
            .agg(floor_cents_sum("total_amount").alias("TotalRevenue"))
            .orderBy("payment_type"))


def rate_code_report(trips: DataFrame) -> DataFrame:
    """Floored revenue per rate code; the null code is its own group and sorts first."""
    return (trips.groupBy(F.col("RatecodeID").cast("double").alias("RateCodeID"))
            .agg(floor_cents_sum("total_amount").alias("TotalRevenue"))
            .orderBy(F.col("RateCodeID").asc_nulls_first()))


def revenue_components_report(trips: DataFrame) -> DataFrame:
    """One row with the floored total of each charge component."""
    return trips.agg(*[floor_cents_sum(src).alias(name) for name, src in REVENUE_COMPONENTS])


def day_hour_report(trips: DataFrame) -> DataFrame:
    """Trips, revenue, passengers and distance per pickup date and hour, ascending."""
    return (trips.groupBy(F.to_date(PICKUP).alias("Date"), F.hour(PICKUP).cast("int").alias("Hour"))
            .agg(_trip_count(trips),
                 floor_cents_sum("total_amount").alias("TotalRevenue"),
                 exact_double_sum("passenger_count").alias("TotalPassengers"),
                 exact_double_sum("trip_distance").alias("TotalDistance"))
            .orderBy("Date", "Hour"))


def route_aggregate(trips: DataFrame) -> DataFrame:
    """Unsorted per-route totals (directed zone pairs)."""
    return (trips.groupBy(F.col("PULocationID").cast("int").alias("PULocationID"),
                          F.col("DOLocationID").cast("int").alias("DOLocationID"))
            .agg(_trip_count(trips),
                 floor_cents_sum("total_amount").alias("TotalRevenue"),
                 exact_double_sum("trip_distance").alias("TotalDistance"),
                 exact_double_sum("passenger_count").alias("TotalPassengers")))


def route_report(trips: DataFrame) -> DataFrame:
    """Per-route totals by revenue descending, no limit; ties broken by zone ids for a stable order."""
    return route_aggregate(trips).orderBy(F.desc("TotalRevenue"), "PULocationID", "DOLocationID")


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k routes with the highest floored revenue (a top-k, planned as TakeOrderedAndProject)."""
    return route_aggregate(trips).orderBy(F.desc("TotalRevenue"), "PULocationID", "DOLocationID").limit(k)


REPORTS = {
    "df_vendor": vendor_report,
    "df_payment_type": payment_type_report,
    "df_rate_code": rate_code_report,
    "df_rev": revenue_components_report,
    "df_day_hour": day_hour_report,
    "df_routes": route_report,
}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Headed CSV replacing earlier output; a null is an empty field.

    Reports are small aggregates, so they are written as one file; the sort
    order of a sorted report survives because one task writes it in order.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", "true")
     .option("nullValue", "").option("emptyValue", "\"\"").csv(path))
