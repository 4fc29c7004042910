"""Expressions over class-score arrays and probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax_index(scores: str | Column) -> Column:
    """0-based index of the largest element; the lowest index on ties."""
    s = _col(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def apply_threshold(probability: str | Column, threshold: float, inclusive: bool) -> Column:
    """1 when the probability reaches the threshold (``>=`` if inclusive, else ``>``), else 0."""
    p = _col(probability)
    hit = p >= F.lit(threshold) if inclusive else p > F.lit(threshold)
    return F.when(hit, 1).otherwise(0).cast("int")


def clip_probability(p: str | Column, eps: float = EPSILON) -> Column:
    """Clip to [eps, 1 - eps] so that logarithms stay finite."""
    return F.least(F.greatest(_col(p), F.lit(eps)), F.lit(1.0 - eps))


def one_hot_array(index: str | Column, k: int) -> Column:
    """Length-k integer array with 1 at ``index`` and 0 elsewhere."""
    i = _col(index)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.when(j == i, 1).otherwise(0))
