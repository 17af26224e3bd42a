"""Evaluation jobs over the log of served predictions.

Each served prediction gets its observed outcome from the failures table, and
every model version is evaluated on its own rows with the metrics of
:mod:`wearcast.operators.metrics`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import metrics, reliability, served
from wearcast.session import work_dir
from wearcast.sources.raw import load_tables
from wearcast.spec import DEFAULT_SPEC as SPEC

LABELS = list(SPEC.classes)
BY_VERSION = ["model_version"]


def served_prediction_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct served prediction with the failure observed within 21 h after it."""
    t = load_tables(spark, data_dir, ("predictions", "failures"))
    return metrics.served_prediction_truth(t["predictions"], t["failures"])


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(served_prediction_truth(spark, data_dir), BY_VERSION)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth x prediction counts per model version, all 25 cells."""
    cm = metrics.confusion_matrix(_counts(spark, data_dir), BY_VERSION, LABELS)
    return cm.select("model_version", "true_label", "predicted_label", "n")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per model version and class."""
    return metrics.per_class_metrics(_counts(spark, data_dir), BY_VERSION, LABELS)


def multiclass_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro scores per model version, as the training report gives them."""
    return metrics.multiclass_summary(_counts(spark, data_dir), BY_VERSION, LABELS)


def micro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled one-against-all counts and micro scores per model version."""
    return metrics.micro_metrics(_counts(spark, data_dir), BY_VERSION, LABELS)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of always predicting the most frequent true class."""
    return metrics.majority_baseline(_counts(spark, data_dir), BY_VERSION, LABELS)


def cohen_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement beyond chance per model version."""
    return metrics.cohen_kappa(_counts(spark, data_dir), BY_VERSION, LABELS)


def uniform_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected scores of a uniform random guesser."""
    return metrics.uniform_baseline(_counts(spark, data_dir), BY_VERSION, LABELS)


def weighted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected scores of a guesser drawing classes at their true frequencies."""
    return metrics.weighted_baseline(_counts(spark, data_dir), BY_VERSION, LABELS)


def metric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 23-metric table by class per model version."""
    return metrics.metric_table(_counts(spark, data_dir), BY_VERSION, LABELS)


def metrics_mean_over_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of each metric over model versions, as folds are averaged."""
    return metrics.mean_over_groups(metric_table(spark, data_dir), BY_VERSION)


def metrics_report(
    spark: SparkSession, data_dir: str, context: dict | None = None
) -> DataFrame:
    """The nested evaluation report per model version, also written as JSON documents."""
    report = metrics.report(_counts(spark, data_dir), BY_VERSION, LABELS, context)
    out = work_dir(spark, f"reports/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")
    save_report(report, out)
    return spark.read.schema(report.schema).json(out)


def save_report(report: DataFrame, out_dir: str) -> None:
    """Writes one JSON document per evaluation group."""
    report.write.mode("overwrite").json(out_dir)


def monitor_served_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month accuracy, failure recall, false alarms and macro F1 per version."""
    truth = served_prediction_truth(spark, data_dir).withColumn(
        "month", F.trunc(F.to_date(SPEC.time), "month")
    )
    group = ["model_version", "month"]
    none = F.lit(SPEC.no_failure)
    base = truth.groupBy(*group).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg((F.col("predicted_failure") == F.col("truth")).cast("double")).alias("accuracy"),
        F.count_if(F.col("truth") != none).cast("long").alias("failure_rows"),
        F.count_if((F.col("truth") != none) & (F.col("predicted_failure") == F.col("truth"))).alias("_hit"),
        F.count_if((F.col("truth") == none) & (F.col("predicted_failure") != none)).cast("long").alias("false_alarms"),
    )
    macro = metrics.multiclass_summary(metrics.confusion_counts(truth, group), group, LABELS).select(
        *group, "macro_f1"
    )
    return base.join(macro, group, "left").select(
        *group,
        "rows",
        "accuracy",
        "failure_rows",
        F.when(F.col("failure_rows") > 0, F.col("_hit") / F.col("failure_rows")).alias("failure_recall"),
        "false_alarms",
        "macro_f1",
    )


def alarm_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures caught against false alarms at each alarm threshold, per model version."""
    t = load_tables(spark, data_dir, ("predictions", "failures"))
    return reliability.alarm_threshold_curve(t["predictions"], t["failures"])


def failure_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early the labels warn of each failure, and whether a served prediction did."""
    t = load_tables(spark, data_dir, ("telemetry", "failures", "predictions"))
    return reliability.failure_lead_time(t["telemetry"], t["failures"], t["predictions"])


def maintenance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's machines expected to fail, most certain first."""
    t = load_tables(spark, data_dir, ("predictions", "maint", "machines"))
    return reliability.maintenance_worklist(t["predictions"], t["maint"], t["machines"])


def served_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether served probabilities can be taken at their word, by model version, class and tenth."""
    t = load_tables(spark, data_dir, ("predictions", "failures"))
    return served.probability_calibration(t["predictions"], t["failures"])


def compare_served_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served model versions in pairs, on the buckets that both have scored."""
    t = load_tables(spark, data_dir, ("predictions", "failures"))
    return served.compare_versions(t["predictions"], t["failures"])


def unwatched_machine_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """When missing readings left a machine without features, and so without predictions."""
    t = load_tables(spark, data_dir, ("telemetry", "failures"))
    return served.unwatched_spans(t["telemetry"], t["failures"])
