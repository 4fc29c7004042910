"""Seeded pseudo-random draws that do not depend on partitioning.

A draw is a 64-bit hash of (seed, purpose, row key). Each purpose gets its own
salt so that two draws over the same rows (for example an under-sample followed
by a split) are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Signed 64-bit hash of the seed, the purpose and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def seeded_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Uniform double in [0, 1) derived from :func:`seeded_hash`."""
    h = seeded_hash(seed, purpose, *keys)
    # keep the top 53 bits so the value is exact in a double
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
