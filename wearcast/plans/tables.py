"""Table jobs over a folder of raw fleet tables.

Each function takes a Spark session and the folder holding ``telemetry``,
``errors``, ``maint``, ``failures`` and ``machines`` (Parquet files named after
the table) and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import events, labels, profiling, reliability, splits, timeseries
from wearcast.plans import features
from wearcast.plans.feature_job import TRAIN_CUTOFF, VALIDATE_CUTOFF
from wearcast.session import materialize
from wearcast.sources.raw import load_tables
from wearcast.spec import DEFAULT_SPEC as SPEC


def _tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, data_dir, tuple(names))


def hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per machine and hour with readings: hourly signal means and reading count."""
    return timeseries.hourly_readings(_tables(spark, data_dir, "telemetry")["telemetry"])


def bucket_statistics_3h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and 3 h bucket, mean and sample deviation of each signal."""
    t = _tables(spark, data_dir, "telemetry")["telemetry"]
    return timeseries.bucket_statistics(timeseries.hourly_grid(t))


def rolling_signal_stats_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24 h mean and deviation of each signal at every reading hour."""
    return timeseries.rolling_signal_stats(_tables(spark, data_dir, "telemetry")["telemetry"])


def telemetry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 sensor features per machine and 3 h bucket, incomplete buckets dropped."""
    return timeseries.telemetry_features(_tables(spark, data_dir, "telemetry")["telemetry"])


def error_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged error with one 0/1 column per known code."""
    return events.error_indicators(_tables(spark, data_dir, "errors")["errors"])


def error_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted errors of each type per machine and logged time."""
    return events.error_counts_per_hour(_tables(spark, data_dir, "errors")["errors"])


def error_counts_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error counts at every reading hour of every machine, zero-filled."""
    t = _tables(spark, data_dir, "telemetry", "errors")
    return events.error_counts_on_grid(t["telemetry"], t["errors"])


def rolling_error_counts_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24 h count of each error type at every reading hour."""
    t = _tables(spark, data_dir, "telemetry", "errors")
    return events.rolling_error_counts(t["telemetry"], t["errors"])


def error_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and 3 h bucket, the trailing 24 h count of each error type."""
    t = _tables(spark, data_dir, "telemetry", "errors")
    return events.error_count_features(t["telemetry"], t["errors"])


def maint_telemetry_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading hours and replacement times merged into one timeline per machine."""
    t = _tables(spark, data_dir, "telemetry", "maint")
    return events.maint_timeline(t["telemetry"], t["maint"])


def last_replacement_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every timeline point, the last replacement time of each component."""
    t = _tables(spark, data_dir, "telemetry", "maint")
    return events.last_replacement_asof(t["telemetry"], t["maint"])


def component_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each component's last replacement at every timeline point in 2023."""
    t = _tables(spark, data_dir, "telemetry", "maint")
    return events.component_age_days(t["telemetry"], t["maint"])


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-feature table per machine and 3 h bucket."""
    return features.assembled_features_from(
        _tables(spark, data_dir, "telemetry", "errors", "maint", "machines")
    )


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-feature table with failure labels."""
    return features.labeled_features_from(load_tables(spark, data_dir))


def failures_on_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the failures at exactly their time."""
    t = _tables(spark, data_dir, "telemetry", "failures")
    return labels.failures_on_buckets(timeseries.telemetry_features(t["telemetry"]), t["failures"])


def lost_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures that cannot label any feature row, with the reason."""
    t = _tables(spark, data_dir, "telemetry", "failures")
    return labels.lost_failures(timeseries.telemetry_features(t["telemetry"]), t["failures"])


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows with their split by the fixed cutoffs."""
    lab = labeled_features(spark, data_dir)
    return splits.assign_split(lab, TRAIN_CUTOFF, VALIDATE_CUTOFF).select(
        SPEC.key, SPEC.time, SPEC.label, "split"
    )


def fallback_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted 70 % and 85 % time cutoffs of the labeled rows."""
    return splits.fallback_cutoffs(labeled_features(spark, data_dir))


def fallback_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows split 70/15/15 by position in time."""
    lab = labeled_features(spark, data_dir).select(SPEC.key, SPEC.time, SPEC.label)
    return splits.fallback_split(lab)


def split_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, failure rows and machines per split."""
    return splits.split_row_counts(chronological_split(spark, data_dir))


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding backtest folds with train, validate and test roles."""
    # The fold bounds take several passes over the rows; compute them once.
    lab = materialize(labeled_features(spark, data_dir).select(SPEC.key, SPEC.time, SPEC.label))
    return splits.time_folds(lab)


def sorted_timeline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows numbered in machine, time, label order."""
    lab = labeled_features(spark, data_dir).select(SPEC.key, SPEC.time, SPEC.label)
    return profiling.with_global_position(lab, [SPEC.key, SPEC.time, SPEC.label]).select(
        "position", SPEC.key, SPEC.time, SPEC.label
    )


def first_rows_with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 rows labeled comp4."""
    return profiling.first_rows_with_label(labeled_features(spark, data_dir), "comp4", 16)


def failure_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted labels the classifier predicts, with their index."""
    return profiling.class_labels(labeled_features(spark, data_dir).select(SPEC.label), SPEC.label)


def signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each raw signal."""
    return profiling.signal_profile(_tables(spark, data_dir, "telemetry")["telemetry"])


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of hourly values per machine model."""
    t = _tables(spark, data_dir, "telemetry", "machines")
    return profiling.approx_signal_quantiles(t["telemetry"], t["machines"])


def event_type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each error, replacement and failure code."""
    t = _tables(spark, data_dir, "errors", "maint", "failures")
    return profiling.event_type_frequencies(t["errors"], t["maint"], t["failures"])


def age_histogram_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine age by model in 20 shared bins."""
    return profiling.age_histogram_by_model(_tables(spark, data_dir, "machines")["machines"])


def machine_signal_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine 1000's raw readings strictly between 2023-03-01 and 2023-03-15."""
    t = _tables(spark, data_dir, "telemetry")["telemetry"]
    return profiling.time_slice(
        t, 1000, "2023-03-01 00:00:00", "2023-03-15 00:00:00",
        [SPEC.time, *SPEC.signals],
    )


def _matrix_inputs(spark: SparkSession, data_dir: str):
    t = _tables(spark, data_dir, "telemetry")["telemetry"]
    ids = profiling.smallest_keys(t, 4)
    return timeseries.hourly_readings(t), ids


def signal_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly voltage as a time-by-machine matrix for the four smallest machine ids."""
    hourly, ids = _matrix_inputs(spark, data_dir)
    return profiling.to_wide(hourly, "volt", ids)


def signal_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voltage matrix turned back into one row per machine and hour."""
    hourly, ids = _matrix_inputs(spark, data_dir)
    return profiling.to_long(profiling.to_wide(hourly, "volt", ids), ids, "volt")


def component_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each component lasts on each machine model, from the fleet's own history."""
    t = _tables(spark, data_dir, "telemetry", "maint", "failures", "machines")
    return reliability.component_survival(t["telemetry"], t["maint"], t["failures"], t["machines"])


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly signal means and deviations per machine model, overall and before failures."""
    t = _tables(spark, data_dir, "telemetry", "machines", "failures")
    return reliability.feature_drift_by_month(t["telemetry"], t["machines"], t["failures"])
