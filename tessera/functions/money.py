"""Exact money sums.

Summing doubles depends on the order of addition, so a total floored to the
cent can change with partitioning (a lone 0.29 is 0.28999... as a double and
floors to 0.28). Each value is therefore cast to a fixed-point decimal first;
decimal addition is exact and associative, so partial sums can be combined in
any order and the floor is stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six decimal places hold every cent amount exactly and leave room for sub-cent values.
MONEY_TYPE = "decimal(28,6)"


def exact_sum(col: str | Column) -> Column:
    """Order-independent sum of a double column, returned as a decimal (null if all null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_TYPE))


def floor_cents_sum(col: str | Column, exact: bool = True) -> Column:
    """Sum floored to two decimals toward minus infinity, as double.

    ``exact=False`` gives the literal double formula ``floor(sum(c) * 100) / 100``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not exact:
        return (F.floor(F.sum(c) * 100) / 100).cast("double")
    total = exact_sum(c)
    return (F.floor(total * 100) / 100).cast("double")


def exact_double_sum(col: str | Column) -> Column:
    """Sum accumulated in decimal and returned as double, stable under any partitioning."""
    return exact_sum(col).cast("double")
