"""Date and time parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_hour_parts(ts: str | Column) -> tuple[Column, Column]:
    """Calendar date and hour (0-23) of a timestamp, as stored (no zone shift)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c), F.hour(c)


def day_of_year(text: str | Column, fmt: str, name: str | None = None, strict: bool = True) -> Column:
    """Day of year (1-366) of a date or timestamp string.

    With ``strict`` a non-null text that does not parse raises an error naming
    the column; otherwise it becomes null. Far-future years are kept as written.
    """
    c = F.col(text) if isinstance(text, str) else text
    label = name or (text if isinstance(text, str) else "value")
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if strict:
        parsed = F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"{label}: not a valid date: "), c.cast("string"))).cast("timestamp")
        )
    return F.dayofyear(parsed)
