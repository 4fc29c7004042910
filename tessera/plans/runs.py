"""Jobs over logged training runs (``fit_history``) and scored hold-out rows (``model_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scores import apply_threshold, argmax_index
from tessera.operators import evaluation, history
from tessera.sources.tables import read_table

SCORES = "model_scores"
HISTORY = "fit_history"

# Decision rule of each binary task: (threshold on the positive-class probability, inclusive?).
BINARY_THRESHOLDS = {"readmission": (0.40, True), "booking": (0.5, False)}
MULTICLASS_TASK = "mri"
MULTICLASS_K = 4


def scored_rows(spark: SparkSession, source: str, tasks: list[str] | None = None) -> DataFrame:
    """One row per score id, null scores left out, optionally limited to some tasks."""
    df = read_table(spark, source, SCORES)
    if tasks:
        df = df.filter(F.col("task").isin(*tasks))
    return df.filter(F.col("scores").isNotNull()).dropDuplicates(["score_id"])


def null_score_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct scored rows left out because scoring failed, per task."""
    df = read_table(spark, source, SCORES).filter(F.col("scores").isNull()).dropDuplicates(["score_id"])
    return df.groupBy("task").agg(F.count(F.lit(1)).alias("left_out"))


def argmax_predicted_class(spark: SparkSession, source: str) -> DataFrame:
    df = scored_rows(spark, source)
    return df.select("score_id", "run_id", "task", "split", "actual",
                     argmax_index("scores").alias("predicted"), F.array_max("scores").alias("top_score"))


def _binary_predictions(spark: SparkSession, source: str, task: str) -> DataFrame:
    threshold, inclusive = BINARY_THRESHOLDS[task]
    df = scored_rows(spark, source, [task])
    return df.withColumn("predicted", apply_threshold(F.col("scores")[1], threshold, inclusive))


def threshold_confusion(spark: SparkSession, source: str, task: str) -> DataFrame:
    """2 x 2 confusion matrices per (run_id, split) at the task's decision rule, zero cells included."""
    df = _binary_predictions(spark, source, task)
    return evaluation.confusion_cells(df, ["run_id", "split"], "actual", "predicted", 2)


def readmission_threshold_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Early readmission predicted at probability 0.40 or more."""
    return threshold_confusion(spark, source, "readmission")


def booking_threshold_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Booking predicted at probability strictly above 0.5."""
    return threshold_confusion(spark, source, "booking")


def multiclass_confusion_by_run(spark: SparkSession, source: str) -> DataFrame:
    df = scored_rows(spark, source, [MULTICLASS_TASK]).withColumn("predicted", argmax_index("scores"))
    return evaluation.confusion_cells(df, ["run_id", "split"], "actual", "predicted", MULTICLASS_K)


def binary_run_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Recall at each task's threshold and binary cross-entropy per binary run and split."""
    df = scored_rows(spark, source, list(BINARY_THRESHOLDS))
    rule = None
    for task, (threshold, inclusive) in BINARY_THRESHOLDS.items():
        hit = apply_threshold(F.col("scores")[1], threshold, inclusive)
        rule = F.when(F.col("task") == task, hit) if rule is None else rule.when(F.col("task") == task, hit)
    df = df.withColumn("predicted", rule).withColumn("p", F.col("scores")[1])
    m = evaluation.binary_metrics(df, ["run_id", "split", "task"], "actual", "p", "predicted")
    return m.select("run_id", "split", "task", "rows", "recall", "log_loss")


def multiclass_run_metrics(spark: SparkSession, source: str) -> DataFrame:
    df = scored_rows(spark, source, [MULTICLASS_TASK])
    return evaluation.multiclass_metrics(df, ["run_id", "split"], "actual", "scores")


def best_epoch_per_metric(spark: SparkSession, source: str) -> DataFrame:
    return history.best_epochs(history.latest_lines(read_table(spark, source, HISTORY)))


def learning_curves(spark: SparkSession, source: str) -> DataFrame:
    return history.learning_curves(history.latest_lines(read_table(spark, source, HISTORY)))


def binary_threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Precision and recall of each binary run and split at every possible threshold."""
    df = scored_rows(spark, source, list(BINARY_THRESHOLDS)).withColumn("p", F.col("scores")[1])
    return evaluation.threshold_curve(df, ["task", "run_id", "split"], "actual", "p")


def training_length_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy of the scan-classifier runs by the number of epochs they trained: in training, validation and test."""
    lines = history.latest_lines(read_table(spark, source, HISTORY).filter(F.col("task") == MULTICLASS_TASK))
    lengths = lines.groupBy("run_id").agg(F.max("epoch").cast("int").alias("epochs"))
    last = lines.filter((F.col("metric") == "accuracy") & ~F.isnan("value")).join(lengths, "run_id").filter(F.col("epoch") == F.col("epochs"))
    accuracy = [F.avg(F.when(F.col("split") == s, F.col("value"))).alias(f"{s}_accuracy") for s in history.SPLITS]
    right = (argmax_index("scores") == F.col("actual")).cast("int")
    tested = (scored_rows(spark, source, [MULTICLASS_TASK]).filter(F.col("split") == "test").join(lengths, "run_id")
              .groupBy("epochs").agg(F.count("*").alias("test_rows"), F.avg(right).alias("test_accuracy")))
    return (lengths.groupBy("epochs").agg(F.count("*").alias("runs")).join(last.groupBy("epochs").agg(*accuracy), "epochs", "left")
            .join(tested, "epochs", "left").fillna(0, ["test_rows"]))


# Expected-result SQL (DuckDB dialect) for the tests. DuckDB lists are 1-based.
_SCORED_SQL = "(SELECT DISTINCT * FROM model_scores WHERE scores IS NOT NULL{})"
ARGMAX_PREDICTED_CLASS_SQL = f"""
SELECT score_id, run_id, task, split, actual,
       CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS predicted, list_max(scores) AS top_score
FROM {_SCORED_SQL.format('')} s"""


def _binary_confusion_sql(task: str, rule: str) -> str:
    return f"""
WITH s AS (SELECT run_id, split, actual, CASE WHEN {rule} THEN 1 ELSE 0 END AS predicted
           FROM {_SCORED_SQL.format(f" AND task = '{task}'")} x),
g AS (SELECT DISTINCT run_id, split FROM s),
cells AS (SELECT g.run_id, g.split, a.a AS actual, p.p AS predicted
          FROM g, (SELECT UNNEST([0, 1]) AS a) a, (SELECT UNNEST([0, 1]) AS p) p)
SELECT c.run_id, c.split, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(COUNT(s.actual) AS BIGINT) AS n
FROM cells c LEFT JOIN s ON s.run_id = c.run_id AND s.split = c.split AND s.actual = c.actual
     AND s.predicted = c.predicted
GROUP BY 1, 2, 3, 4"""


READMISSION_THRESHOLD_CONFUSION_SQL = _binary_confusion_sql("readmission", "scores[2] >= 0.40")
BOOKING_THRESHOLD_CONFUSION_SQL = _binary_confusion_sql("booking", "scores[2] > 0.5")
MULTICLASS_CONFUSION_SQL = f"""
WITH s AS (SELECT run_id, split, actual, list_position(scores, list_max(scores)) - 1 AS predicted
           FROM {_SCORED_SQL.format(" AND task = 'mri'")} x),
g AS (SELECT DISTINCT run_id, split FROM s),
cells AS (SELECT g.run_id, g.split, a.a AS actual, p.p AS predicted
          FROM g, (SELECT UNNEST([0, 1, 2, 3]) AS a) a, (SELECT UNNEST([0, 1, 2, 3]) AS p) p)
SELECT c.run_id, c.split, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       CAST(COUNT(s.actual) AS BIGINT) AS n
FROM cells c LEFT JOIN s ON s.run_id = c.run_id AND s.split = c.split AND s.actual = c.actual
     AND s.predicted = c.predicted
GROUP BY 1, 2, 3, 4"""
BINARY_RUN_METRICS_SQL = f"""
WITH s AS (SELECT run_id, split, task, actual AS y, scores[2] AS p,
                  CASE WHEN task = 'readmission' THEN scores[2] >= 0.40 ELSE scores[2] > 0.5 END AS hit
           FROM {_SCORED_SQL.format(" AND task IN ('readmission', 'booking')")} x)
SELECT run_id, split, task, CAST(COUNT(*) AS BIGINT) AS rows,
       COALESCE(SUM(CASE WHEN y = 1 AND hit THEN 1 ELSE 0 END) * 1.0 / NULLIF(SUM(CASE WHEN y = 1 THEN 1 ELSE 0 END), 0), 0.0) AS recall,
       AVG(-(y * LN(LEAST(GREATEST(p, 1e-7), 1 - 1e-7)) + (1 - y) * LN(1 - LEAST(GREATEST(p, 1e-7), 1 - 1e-7)))) AS log_loss
FROM s GROUP BY 1, 2, 3"""
MULTICLASS_RUN_METRICS_SQL = f"""
WITH s AS (SELECT run_id, split, actual, scores, scores[actual + 1] AS q
           FROM {_SCORED_SQL.format(" AND task = 'mri'")} x)
SELECT run_id, split, CAST(COUNT(*) AS BIGINT) AS rows,
       AVG(-LN(LEAST(GREATEST(q, 1e-7), 1 - 1e-7))) AS loss,
       AVG(CASE WHEN list_position(scores, list_max(scores)) - 1 = actual THEN 1.0 ELSE 0.0 END) AS accuracy,
       COALESCE(SUM(CASE WHEN q > 0.5 THEN 1 ELSE 0 END) * 1.0
                / NULLIF(SUM(len(list_filter(scores, lambda v: v > 0.5))), 0), 0.0) AS precision,
       SUM(CASE WHEN q > 0.5 THEN 1 ELSE 0 END) * 1.0 / COUNT(*) AS recall
FROM s GROUP BY 1, 2"""
_LATEST_SQL = """(SELECT run_id, epoch, split, metric, arg_max(value, logged_at) AS value,
                  arg_max(task, logged_at) AS task FROM fit_history GROUP BY 1, 2, 3, 4)"""
BEST_EPOCH_PER_METRIC_SQL = f"""
WITH l AS {_LATEST_SQL},
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, split, metric ORDER BY
        CASE WHEN metric = 'loss' THEN value ELSE -value END, epoch) AS rn
      FROM l WHERE NOT isnan(value)),
e AS (SELECT run_id, split, metric, COUNT(DISTINCT epoch) AS epochs FROM l GROUP BY 1, 2, 3)
SELECT e.run_id, e.split, e.metric, CAST(r.epoch AS INTEGER) AS best_epoch, r.value AS best_value,
       CAST(e.epochs AS BIGINT) AS epochs
FROM e LEFT JOIN r ON r.run_id = e.run_id AND r.split = e.split AND r.metric = e.metric AND r.rn = 1"""
LEARNING_CURVES_SQL = f"""
WITH l AS {_LATEST_SQL}
SELECT run_id, epoch, any_value(task) AS task,
""" + ",\n".join(
    f"  MAX(CASE WHEN split = '{s}' AND metric = '{m}' THEN value END) AS {s}_{m}"
    for m in ("loss", "accuracy", "precision", "recall") for s in ("train", "validation")) + """
FROM l GROUP BY 1, 2"""
NULL_SCORE_COUNTS_SQL = """
SELECT task, CAST(COUNT(*) AS BIGINT) AS left_out
FROM (SELECT DISTINCT * FROM model_scores WHERE scores IS NULL) s GROUP BY 1"""

BINARY_THRESHOLD_CURVE_SQL = f"""
WITH s AS (SELECT task, run_id, split, actual, scores[2] AS p
           FROM {_SCORED_SQL.format(" AND task IN ('readmission', 'booking')")} x),
t AS (SELECT DISTINCT task, run_id, split, p FROM s),
c AS (SELECT t.task, t.run_id, t.split, t.p AS threshold, COUNT(*) FILTER (s.p >= t.p) AS flagged,
             COUNT(*) FILTER (s.p >= t.p AND actual = 1) AS caught, COUNT(*) FILTER (actual = 1) AS positives
      FROM t JOIN s USING (task, run_id, split) GROUP BY 1, 2, 3, 4)
SELECT task, run_id, split, threshold, flagged, caught, caught / flagged AS precision,
       CASE WHEN positives = 0 THEN 0 ELSE caught / positives END AS recall
FROM c"""
TRAINING_LENGTH_COMPARISON_SQL = f"""
WITH l AS (SELECT * FROM {_LATEST_SQL} x WHERE task = 'mri'),
n AS (SELECT run_id, MAX(epoch) AS epochs FROM l GROUP BY 1),
a AS (SELECT epochs, AVG(value) FILTER (split = 'train') AS train, AVG(value) FILTER (split = 'validation') AS validation
      FROM l JOIN n USING (run_id) WHERE epoch = epochs AND metric = 'accuracy' AND NOT isnan(value) GROUP BY 1),
t AS (SELECT epochs, COUNT(*) AS rows, AVG(CASE WHEN list_position(scores, list_max(scores)) - 1 = actual THEN 1.0 ELSE 0 END) AS accuracy
      FROM {_SCORED_SQL.format(" AND task = 'mri' AND split = 'test'")} s JOIN n USING (run_id) GROUP BY 1)
SELECT epochs, CAST(COUNT(*) AS BIGINT), ANY_VALUE(a.train), ANY_VALUE(validation), COALESCE(ANY_VALUE(t.rows), 0), ANY_VALUE(t.accuracy)
FROM n LEFT JOIN a USING (epochs) LEFT JOIN t USING (epochs) GROUP BY 1"""
