"""Exact, reproducible sampling and splitting without a global sort.

Every row gets a seeded 64-bit hash of its key (``tessera.functions.hashing``);
a row's rank is its position in (hash, key) order within its group. Ranks are
computed in a distributed way: the hash range is cut into 2^b buckets whose
order follows the hash order, bucket sizes are counted (a small table),
running offsets are taken over the bucket counts, and ``row_number`` is only
evaluated inside one (group, bucket), which holds about n / 2^b rows. No step
puts a whole group, let alone the whole table, into one task.

Sizes are exact (a rank either is or is not within a quota) and membership
depends only on seed, purpose and key, never on partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.hashing import seeded_hash

# Target rows per (group, bucket) window partition.
ROWS_PER_BUCKET = 50_000


def bucket_bits(n_rows: int) -> int:
    return int(min(24, max(4, math.ceil(math.log2(max(1, n_rows) / ROWS_PER_BUCKET + 1)))))


def seeded_rank(df: DataFrame, key_cols: list[str], seed: int, purpose: str,
                group_cols: list[str] | None = None, n_rows: int | None = None,
                rank_col: str = "_rank") -> DataFrame:
    """Add ``rank_col``: 1-based rank of each row by (seeded hash, key) within its group."""
    group_cols = list(group_cols or [])
    bits = bucket_bits(n_rows if n_rows is not None else df.count())
    h = seeded_hash(seed, purpose, *key_cols)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = tagged.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(running), F.lit(0))).drop("_c")
    within = Window.partitionBy(*group_cols, "_b").orderBy("_h", *key_cols)
    ranked = tagged.join(offsets, [*group_cols, "_b"], "inner")
    rank = (F.col("_off") + F.row_number().over(within)).cast("bigint").alias(rank_col)
    return ranked.select(*[F.col(c) for c in df.columns], rank)


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class (one row per class reaches the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).agg(F.count(F.lit(1))).collect()}


def undersample(df: DataFrame, label: str, key: list[str], seed: int = 42, purpose: str = "undersample") -> DataFrame:
    """Cut every class to the size of the smallest, drawn without replacement."""
    counts = class_counts(df, label)
    if not counts:
        return df
    m = min(counts.values())
    ranked = seeded_rank(df, key, seed, purpose, [label], n_rows=sum(counts.values()))
    return ranked.filter(F.col("_rank") <= m).drop("_rank")


def split_by_rank(df: DataFrame, key: list[str], test_rows: int, seed: int, purpose: str,
                  n_rows: int, test_name: str = "test", train_name: str = "train",
                  column: str = "split") -> DataFrame:
    ranked = seeded_rank(df, key, seed, purpose, n_rows=n_rows)
    return ranked.withColumn(column, F.when(F.col("_rank") <= test_rows, F.lit(test_name))
                             .otherwise(F.lit(train_name))).drop("_rank")


def train_test_split(df: DataFrame, key: list[str], test_fraction: float, seed: int = 42,
                     purpose: str = "train_test_split", rounding: str = "ceil", n_rows: int | None = None,
                     test_name: str = "test", train_name: str = "train", column: str = "split") -> DataFrame:
    """Unstratified split: exactly ceil (or floor) of fraction * n rows are test."""
    n = n_rows if n_rows is not None else df.count()
    raw = test_fraction * n
    test_rows = math.ceil(raw - 1e-9) if rounding == "ceil" else math.floor(raw + 1e-9)
    return split_by_rank(df, key, test_rows, seed, purpose, n, test_name, train_name, column)


def sample_n(df: DataFrame, key: list[str], n: int, seed: int = 42, purpose: str = "sample_n") -> DataFrame:
    """Exactly min(n, rows) rows, every row equally likely."""
    ranked = seeded_rank(df, key, seed, purpose)
    return ranked.filter(F.col("_rank") <= n).drop("_rank")


def stratified_kfold(df: DataFrame, label: str, key: list[str], k: int = 5, seed: int = 42,
                     purpose: str = "kfold") -> DataFrame:
    """``fold`` in 0..k-1; within each class the fold sizes differ by at most one."""
    ranked = seeded_rank(df, key, seed, purpose, [label])
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def group_kfold(df: DataFrame, group: str, k: int = 5, seed: int = 42, purpose: str = "group_kfold") -> DataFrame:
    """``fold`` in 0..k-1, one for all rows of a group; the folds' group counts differ by at most one. Null is a group too."""
    groups = df.select(F.col(group).alias("_group")).distinct()
    folds = seeded_rank(groups, ["_group"], seed, purpose).select("_group", ((F.col("_rank") - 1) % k).cast("int").alias("fold"))
    return df.join(folds, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def largest_remainder_quotas(counts: dict, quota: int) -> dict:
    """Give each class floor(share * quota); hand the rest out by largest fraction, ties by label."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base, frac = {}, []
    for c, cnt in counts.items():
        exact_num = cnt * quota  # share * quota = cnt * quota / n, kept in integers
        base[c] = exact_num // n
        frac.append((-(exact_num % n), str(c), c))
    rest = quota - sum(base.values())
    for _, _, c in sorted(frac)[:rest]:
        base[c] += 1
    return base


def stratified_take(df: DataFrame, label: str, key: list[str], quotas: dict, seed: int, purpose: str,
                    n_rows: int, flag: str = "_take") -> DataFrame:
    """Mark ``flag`` true for quotas[c] seeded rows of each class c."""
    ranked = seeded_rank(df, key, seed, purpose, [label], n_rows=n_rows)
    quota_expr = F.lit(0)
    for c, q in quotas.items():
        quota_expr = F.when(F.col(label) == F.lit(c), F.lit(int(q))).otherwise(quota_expr)
    return ranked.withColumn(flag, F.col("_rank") <= quota_expr).drop("_rank")


def stratified_three_way(df: DataFrame, label: str, key: list[str], train_fraction: float = 0.8,
                         test_share_of_rest: float = 0.5, seed: int = 42) -> DataFrame:
    """Two-stage stratified split into train, test and validation.

    Stage 1 holds out n - floor(train_fraction * n) rows, stage 2 gives
    floor(test_share_of_rest * m) of those m rows to test, the rest to validation.
    Each stage spreads its quota over classes by :func:`largest_remainder_quotas`.
    """
    counts = class_counts(df, label)
    n = sum(counts.values())
    held = n - math.floor(train_fraction * n + 1e-9)
    q1 = largest_remainder_quotas(counts, held)
    stage1 = stratified_take(df, label, key, q1, seed, "stratified_stage1", n, "_held")
    m = held
    test_quota = math.floor(test_share_of_rest * m + 1e-9)
    q2 = largest_remainder_quotas({c: q1[c] for c in counts}, test_quota)
    held_rows = stage1.filter(F.col("_held")).drop("_held")
    stage2 = stratified_take(held_rows, label, key, q2, seed, "stratified_stage2", m, "_test")
    split2 = stage2.withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("validation"))).drop(
        "_test")
    train = stage1.filter(~F.col("_held")).drop("_held").withColumn("split", F.lit("train"))
    return train.unionByName(split2)
