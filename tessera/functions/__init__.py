"""Column expressions built only from Spark's built-in functions (JVM-side, codegen'd)."""

from tessera.functions.money import exact_sum, floor_cents_sum
from tessera.functions.dates import date_hour_parts, day_of_year
from tessera.functions.scores import apply_threshold, argmax_index, clip_probability, one_hot_array
from tessera.functions.hashing import seeded_hash, seeded_uniform

__all__ = [
    "exact_sum", "floor_cents_sum", "date_hour_parts", "day_of_year", "apply_threshold",
    "argmax_index", "clip_probability", "one_hot_array", "seeded_hash", "seeded_uniform",
]
