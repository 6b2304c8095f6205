"""Evaluation jobs over stored classifier scores (the model_scores table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallerflow.operators import evaluation as ev
from tallerflow.sources.tables import read_table

RUN = ["run_name"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and threshold: per-class precision, recall, F1, support, averages, accuracy."""
    return ev.class_report(ev.confusion_counts(_scores(spark, data_dir), RUN), RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and threshold: true / false positives and negatives."""
    return ev.confusion_counts(_scores(spark, data_dir), RUN)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: precision and recall at every distinct score threshold."""
    return ev.precision_recall_curve(_scores(spark, data_dir), RUN)


def best_threshold_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the threshold with the best class-1 F1 and a run summary."""
    scores = _scores(spark, data_dir)
    m = ev.class1_metrics(ev.confusion_counts(scores, RUN), RUN)
    order = Window.partitionBy("run_name").orderBy(F.desc("f1_class_1"), F.asc("threshold"))
    best = (m.withColumn("_r", F.row_number().over(order)).filter("_r = 1")
             .select("run_name", F.col("threshold").alias("best_threshold"), F.col("f1_class_1").alias("best_f1"),
                     F.col("precision_class_1").alias("precision_at_best"),
                     F.col("recall_class_1").alias("recall_at_best"),
                     F.col("support_class_1").cast("bigint").alias("positives")))
    at05 = m.filter(F.col("threshold") == 0.5).select("run_name", F.col("f1_class_1").alias("f1_at_05"))
    info = scores.groupBy("run_name").agg(F.min("window_days").alias("window_days"),
                                          F.bool_or("use_smote").alias("use_smote"))
    out = info.join(best, "run_name").join(at05, "run_name", "left")
    return out.select("run_name", "window_days", "use_smote", "best_threshold", "best_f1",
                      "precision_at_best", "recall_at_best", "f1_at_05", "positives")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and tenth of the score range: mean predicted and observed failure rate, and the run's mean difference.

    A score on an edge belongs to the upper bin.  Scores outside [0, 1] are left out.
    """
    score = F.col("score")
    place = sum((F.when(score >= edge / 10, 1).otherwise(0) for edge in range(1, 10)), F.lit(0))
    usable = _scores(spark, data_dir).where(score.between(0, 1) & ~F.isnan(score))
    bins = usable.groupBy("run_name", place.cast("int").alias("bin")).agg(
        F.count("*").alias("rows"), F.avg("score").alias("mean_score"), F.avg((F.col("label") == 1).cast("double")).alias("observed_rate"))
    run = Window.partitionBy("run_name")
    error = F.sum(F.abs(F.col("mean_score") - F.col("observed_rate")) * F.col("rows")).over(run) / F.sum("rows").over(run)
    return bins.withColumn("calibration_error", error)


# DuckDB cross-check statements (tables registered as views under their names).
_COUNTS = """
SELECT run_name, t.threshold,
       count(*) FILTER (WHERE label <> 1 AND NOT coalesce(score >= t.threshold, false)) AS tn,
       count(*) FILTER (WHERE label <> 1 AND coalesce(score >= t.threshold, false)) AS fp,
       count(*) FILTER (WHERE label = 1 AND NOT coalesce(score >= t.threshold, false)) AS fn,
       count(*) FILTER (WHERE label = 1 AND coalesce(score >= t.threshold, false)) AS tp
FROM model_scores, (VALUES (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE), (0.6::DOUBLE)) t(threshold)
GROUP BY run_name, t.threshold
"""

CONFUSION_MATRIX_SQL = _COUNTS


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) ELSE 0.0 END"


def _f1(p: str, r: str) -> str:
    return f"CASE WHEN ({p}) + ({r}) <> 0 THEN 2 * ({p}) * ({r}) / (({p}) + ({r})) ELSE 0.0 END"


_CLASS = f"""
WITH c AS ({_COUNTS}),
m AS (
  SELECT *, tn + fp + fn + tp AS n, tp + fn AS s1, tn + fp AS s0,
         {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1,
         {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
         {_div('tp + tn', 'tn + fp + fn + tp')} AS accuracy
  FROM c),
f AS (SELECT *, {_f1('p1', 'r1')} AS f1_1, {_f1('p0', 'r0')} AS f1_0 FROM m)
"""

THRESHOLD_REPORT_SQL = _CLASS + f"""
SELECT run_name, threshold, '0' AS class, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support, accuracy FROM f
UNION ALL SELECT run_name, threshold, '1', p1, r1, f1_1, s1, accuracy FROM f
UNION ALL SELECT run_name, threshold, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n, accuracy FROM f
UNION ALL SELECT run_name, threshold, 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
                 {_div('f1_0 * s0 + f1_1 * s1', 'n')}, n, accuracy FROM f
"""

PRECISION_RECALL_CURVE_SQL = """
WITH s AS (
  SELECT run_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY run_name, score),
c AS (
  SELECT run_name, score,
         sum(pos) OVER (PARTITION BY run_name ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY run_name ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY run_name) AS all_pos
  FROM s)
SELECT run_name, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN all_pos > 0 THEN tp / all_pos ELSE 0.0 END AS recall
FROM c
UNION ALL
SELECT DISTINCT run_name, NULL::DOUBLE, 1.0, 0.0 FROM model_scores WHERE score IS NOT NULL
"""

BEST_THRESHOLD_PER_RUN_SQL = _CLASS + """
, best AS (
  SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY f1_1 DESC, threshold ASC) AS rk FROM f),
info AS (SELECT run_name, min(window_days) AS window_days, bool_or(use_smote) AS use_smote
         FROM model_scores GROUP BY run_name)
SELECT b.run_name, info.window_days, info.use_smote, b.threshold AS best_threshold, b.f1_1 AS best_f1,
       b.p1 AS precision_at_best, b.r1 AS recall_at_best,
       (SELECT f1_1 FROM f WHERE f.run_name = b.run_name AND f.threshold = 0.5) AS f1_at_05,
       b.s1 AS positives
FROM best b JOIN info ON b.run_name = info.run_name
WHERE b.rk = 1
"""

SCORE_CALIBRATION_SQL = """
WITH b AS (
  SELECT run_name, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda e: e <= score))::INTEGER AS bin,
         count(*) AS rows, avg(score) AS mean_score, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
  FROM model_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) GROUP BY ALL)
SELECT *, sum(abs(mean_score - observed_rate) * rows) OVER (PARTITION BY run_name) / sum(rows) OVER (PARTITION BY run_name) AS calibration_error
FROM b
"""
