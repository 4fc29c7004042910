"""Row-level validity rules for trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trip_rules(year: int) -> list[tuple[str, F.Column]]:
    """(rule name, failing condition), in alphabetical order of name.

    A null in a checked column never fails a rule.
    """
    return [
        ("dropoff_before_pickup", F.col(DROPOFF) < F.col(PICKUP)),
        ("negative_total", F.col("total_amount") < 0),
        ("pickup_outside_year", F.year(PICKUP) != F.lit(int(year))),
    ]


def quarantine_trips(trips: DataFrame, year: int = 2023) -> DataFrame:
    """Add ``reasons``: the names of the failed rules, sorted, empty when the trip is clean."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in trip_rules(year)])
    return trips.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """Trips failing each rule (a trip failing two rules counts under both)."""
    return (flagged.select(F.explode("reasons").alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("trips")))
