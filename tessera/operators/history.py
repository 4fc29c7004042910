"""Training-history tables: latest line per epoch, best epochs, learning curves.

Log lines may be repeated (retried writes) and a resumed run logs later epochs
again; the line with the latest ``logged_at`` wins. Reduction is a grouped
``max_by``, so it merges map-side and needs no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["run_id", "epoch", "split", "metric"]
METRICS = ["loss", "accuracy", "precision", "recall"]
SPLITS = ["train", "validation"]
# Metrics where a smaller value is better; every other metric is maximised.
MINIMISED = ("loss",)


def latest_lines(history: DataFrame) -> DataFrame:
    """One row per (run_id, epoch, split, metric): the value with the latest ``logged_at``."""
    return history.groupBy(*LINE_KEY).agg(
        F.max_by("value", "logged_at").alias("value"),
        F.max_by("task", "logged_at").alias("task"),
        F.max("logged_at").alias("logged_at"))


def best_epochs(latest: DataFrame) -> DataFrame:
    """Per (run_id, split, metric): the best epoch and its value; NaN never wins, ties to the lowest epoch."""
    v = F.col("value")
    # order key: smaller is better for both kinds, so maximised metrics are negated
    score = F.when(F.col("metric").isin(*MINIMISED), v).otherwise(-v)
    candidate = F.when(~F.isnan(v) & v.isNotNull(), F.struct(score.alias("s"), F.col("epoch").alias("e"), v.alias("v")))
    return (latest.groupBy("run_id", "split", "metric")
            .agg(F.min(candidate).alias("_best"), F.countDistinct("epoch").alias("epochs"))
            .select("run_id", "split", "metric", F.col("_best.e").cast("int").alias("best_epoch"),
                    F.col("_best.v").alias("best_value"), F.col("epochs").cast("bigint")))


def learning_curves(latest: DataFrame, metrics: list[str] = METRICS, splits: list[str] = SPLITS) -> DataFrame:
    """One row per (run_id, epoch) with ``<split>_<metric>`` columns side by side (null where not logged)."""
    cols = []
    for m in metrics:
        for s in splits:
            cond = (F.col("split") == s) & (F.col("metric") == m)
            cols.append(F.first(F.when(cond, F.col("value")), ignorenulls=True).alias(f"{s}_{m}"))
    return latest.groupBy("run_id", "epoch").agg(F.first("task", ignorenulls=True).alias("task"), *cols)
