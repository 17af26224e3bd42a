"""Failure labels on feature rows.

Failures meet the feature rows through a union ordered per machine: a window keyed
by (machine, time) finds the failures at a row's exact time, and a bounded row
frame looks ahead over the machine's next feature rows. No join of the wide
feature table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import is_on_grid
from wearcast.spec import DEFAULT_SPEC, FleetSpec


def distinct_failures(failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Failure events with identical repeated rows counted once."""
    return (
        failures.select(spec.key, spec.time, F.col("failure"))
        .repartition(spec.key)
        .dropDuplicates()
    )


def _with_failures_here(
    rows: DataFrame, failures: DataFrame, spec: FleetSpec
) -> DataFrame:
    """Adds ``_here``: sorted distinct failure components at each row's exact time."""
    f = distinct_failures(failures, spec).select(
        spec.key, spec.time, F.lit(False).alias("_row"), F.col("failure").alias("_fail")
    )
    u = (
        rows.withColumn("_row", F.lit(True))
        .withColumn("_fail", F.lit(None).cast("string"))
        .unionByName(f, allowMissingColumns=True)
    )
    at = Window.partitionBy(spec.key, spec.time)
    return (
        u.withColumn("_here", F.array_sort(F.collect_set("_fail").over(at)))
        .filter("_row")
        .drop("_row", "_fail")
    )


def failures_on_buckets(
    features: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per feature row and distinct failure at exactly its time (NULL if none)."""
    keyed = _with_failures_here(features.select(spec.key, spec.time), failures, spec)
    return keyed.select(
        spec.key,
        spec.time,
        F.explode_outer(F.when(F.size("_here") > 0, F.col("_here"))).alias("failure"),
    )


def lost_failures(
    features: DataFrame,
    failures: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Distinct failures that match no feature row, with the reason.

    ``off_grid`` when the time is not a whole bucket label, else ``no_bucket``.
    """
    keys = features.select(spec.key, spec.time).distinct()
    lost = distinct_failures(failures, spec).join(keys, [spec.key, spec.time], "left_anti")
    return lost.select(
        spec.key,
        spec.time,
        "failure",
        F.when(is_on_grid(spec.time, spec.bucket_hours), "no_bucket")
        .otherwise("off_grid")
        .alias("reason"),
    )


def _labels(features: DataFrame, failures: DataFrame, spec: FleetSpec) -> DataFrame:
    """Adds ``_label``: the label of each feature row and the time of the row it comes from."""
    here = _with_failures_here(features, failures, spec)
    ahead = (
        Window.partitionBy(spec.key)
        .orderBy(spec.time)
        .rowsBetween(1, spec.horizon_steps)
    )
    own = F.transform("_here", lambda f: F.struct(f.alias("label"), F.col(spec.time).alias("at")))
    none = F.struct(F.lit(spec.no_failure).alias("label"), F.lit(None).cast("timestamp_ntz").alias("at"))
    labeled = here.withColumn(
        "_ahead", F.first(F.when(F.size("_here") > 0, F.element_at(own, 1)), ignorenulls=True).over(ahead)
    )
    label = F.explode(F.when(F.size("_here") > 0, own).otherwise(F.array(F.coalesce("_ahead", none))))
    return labeled.select(*features.columns, label.alias("_label"))


def label_with_failures(
    features: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Labels each feature row with the component that fails at it or soon after.

    A row with failures at its exact time appears once per distinct component.
    Any other row takes the alphabetically first component of the nearest later
    row, among the machine's next ``horizon_steps`` feature rows, that has a
    failure; otherwise ``none``. The horizon counts rows, not hours.
    """
    return _labels(features, failures, spec).select(*features.columns, F.col("_label.label").alias(spec.label))


def warning_rows(
    features: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """The feature rows that a failure labels, with that ``failure`` and its time ``failed_at``."""
    return (
        _labels(features, failures, spec)
        .where("_label.at IS NOT NULL")
        .select(*features.columns, F.col("_label.label").alias("failure"), F.col("_label.at").alias("failed_at"))
    )
