"""How nearly one column's value settles another's, from pairs of rows that agree."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(n: str) -> Column:
    """Unordered pairs of ``n`` rows; decimal, as they outgrow 64 bits."""
    rows = F.col(n).cast("decimal(19,0)")
    return F.sum(rows * (rows - 1) / 2)


def column_dependencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ordered pair of different columns, ``leader`` and ``follower``; nulls are not values.

    ``pairs``: unordered pairs of rows with equal leader values; ``agreement``: the share of them with equal follower values
    too; ``chance``: that share among all pairs of rows. One pass counts the values of every column and of every two
    columns together; no pairs of rows are formed.
    """
    value = {c: F.col(c).cast("string") for c in columns}
    entries = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), value[a].alias("x"), value[b].alias("y")) for a, b in combinations(columns, 2)]
    entries += [F.struct(F.lit(a).alias("a"), F.lit(a).alias("b"), value[a].alias("x"), value[a].alias("y")) for a in columns]
    counts = df.select(F.inline(F.array(*entries))).filter(F.col("x").isNotNull() & F.col("y").isNotNull()).groupBy("a", "b", "x", "y").count()
    found = {(r.a, r.b): (r.equal, r.n) for r in counts.groupBy("a", "b").agg(_pairs("count").alias("equal"), F.sum("count").alias("n")).collect()}
    rows = []
    for leader in columns:
        for follower in columns:
            if leader != follower:
                same, _ = found.get((leader, leader), (0, 0))
                both, _ = found.get((leader, follower)) or found.get((follower, leader)) or (0, 0)
                alike, n = found.get((follower, follower), (0, 0))
                rows.append((leader, follower, int(same), float(both / same) if same else None, float(alike) / (n * (n - 1) / 2) if n > 1 else None))
    return df.sparkSession.createDataFrame(rows, "leader string, follower string, pairs bigint, agreement double, chance double")
