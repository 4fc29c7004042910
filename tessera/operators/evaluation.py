"""Evaluation of scored rows: confusion matrices, binary and multiclass metrics, class weights.

Every metric is one grouped aggregation with conditional counts, so scored
tables of any size reduce to a few numbers per group without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.scores import EPSILON, argmax_index, clip_probability

CURVE_BUCKETS = 1000


def class_weights(df: DataFrame, label: str = "label", k: int = 2) -> DataFrame:
    """Balanced weights: n / (k * rows of the class), one row per class present."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    # the window runs over one row per class
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (n.cast("double") / (F.lit(float(k)) * F.col("rows"))).alias("weight"))


def confusion_cells(df: DataFrame, group_cols: list[str], actual: str, predicted: str, k: int) -> DataFrame:
    """k x k confusion counts per group, zero cells included.

    One aggregation computes all k*k conditional counts per group; the cells are
    then unfolded, so no label grid has to be joined in.
    """
    cells = [F.count_if((F.col(actual) == a) & (F.col(predicted) == p)) for a in range(k) for p in range(k)]
    grid = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), c.alias("n"))
            for (a, p), c in zip([(a, p) for a in range(k) for p in range(k)], cells)]
    wide = df.groupBy(*group_cols).agg(F.array(*grid).alias("_cells"))
    return (wide.select(*group_cols, F.inline("_cells"))
            .select(*group_cols, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.col("n").cast("bigint")))


def confusion_matrix(df: DataFrame, actual: str = "label", predicted: str = "prediction", k: int = 2) -> DataFrame:
    """Global k x k confusion matrix, zero cells included."""
    return confusion_cells(df, [], actual, predicted, k).orderBy("actual", "predicted")


def binary_metrics(df: DataFrame, group_cols: list[str], actual: str, probability: str, predicted: str) -> DataFrame:
    """Rows, positive-class recall (0 when no positives) and clipped binary cross-entropy per group."""
    y = F.col(actual)
    q = clip_probability(probability)
    loss = -(y * F.ln(q) + (1 - y) * F.ln(1 - q))
    tp = F.count_if((y == 1) & (F.col(predicted) == 1))
    pos = F.count_if(y == 1)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.try_divide(tp.cast("double"), pos.cast("double")), F.lit(0.0)).alias("recall"),
        F.avg(loss).alias("log_loss"))


def multiclass_metrics(df: DataFrame, group_cols: list[str], actual: str, scores: str,
                       threshold: float = 0.5, eps: float = EPSILON) -> DataFrame:
    """Rows, clipped cross-entropy, argmax accuracy, and one-hot precision and recall at ``threshold``.

    Cells are (row, class) pairs; a cell is predicted when its score is strictly
    above ``threshold`` and true when its class is the actual class.
    """
    s = F.col(scores)
    q_true = F.element_at(s, F.col(actual) + 1)
    predicted_cells = F.size(F.filter(s, lambda x: x > F.lit(threshold)))
    true_predicted = F.when(q_true > F.lit(threshold), 1).otherwise(0)
    tp = F.sum(true_predicted)
    pc = F.sum(predicted_cells)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-F.ln(clip_probability(q_true, eps))).alias("loss"),
        F.avg(F.when(argmax_index(s) == F.col(actual), 1.0).otherwise(0.0)).alias("accuracy"),
        F.coalesce(F.try_divide(tp.cast("double"), pc.cast("double")), F.lit(0.0)).alias("precision"),
        (tp.cast("double") / F.count(F.lit(1)).cast("double")).alias("recall"))


def balanced_accuracy(confusion: DataFrame) -> float:
    """Mean of the per-class recalls of a small confusion table (collected)."""
    rows = confusion.collect()
    classes = sorted({r.actual for r in rows})
    recalls = []
    for c in classes:
        total = sum(r.n for r in rows if r.actual == c)
        hit = sum(r.n for r in rows if r.actual == c and r.predicted == c)
        recalls.append(hit / total if total else 0.0)
    return sum(recalls) / len(recalls) if recalls else 0.0


def threshold_curve(df: DataFrame, group_cols: list[str], actual: str, probability: str) -> DataFrame:
    """Precision and recall at every distinct probability of each group, taken as threshold (``>=``).

    Rows are first counted by probability. Running totals are then taken within ``CURVE_BUCKETS`` ranges of probability, on
    top of the totals of the higher ranges, so that no task has to hold a whole group.
    """
    counts = df.groupBy(*group_cols, F.col(probability).alias("threshold")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(actual) == 1).alias("_hits"))
    counts = counts.withColumn("_range", F.floor(F.col("threshold") * CURVE_BUCKETS))
    ranges = counts.groupBy(*group_cols, "_range").agg(F.sum("_n").alias("_above"), F.sum("_hits").alias("_hits_above"))
    higher = Window.partitionBy(*group_cols).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group_cols, "_range", F.sum("_hits_above").over(Window.partitionBy(*group_cols)).alias("_all"),
                           *[F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(c) for c in ("_above", "_hits_above")])
    within = Window.partitionBy(*group_cols, "_range").orderBy(F.desc("threshold"))
    flagged, caught = F.col("_above") + F.sum("_n").over(within), F.col("_hits_above") + F.sum("_hits").over(within)
    return counts.join(ranges, [*group_cols, "_range"]).select(
        *group_cols, "threshold", flagged.alias("flagged"), caught.alias("caught"), (caught / flagged).alias("precision"),
        F.coalesce(F.try_divide(caught, F.col("_all")), F.lit(0.0)).alias("recall"))
