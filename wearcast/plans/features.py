"""The feature table: 27 features per machine and 3-hour bucket, then failure labels.

One plan computes everything. Its exchanges are: de-duplication of readings,
the hourly aggregate (readings and errors together), one exchange on the machine
key that serves the trailing frames, the bucket aggregate and the as-of window
for component ages, and small exchanges for the replacement, failure and machine
tables that join it. Those small tables meet the feature rows by union or by a
join on the machine key alone, so the feature rows themselves move once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearcast.operators.events import with_component_ages
from wearcast.operators.labels import label_with_failures
from wearcast.operators.timeseries import (
    FLEET_STEP,
    bucket_features,
    hourly_grid,
    on_fleet_axis,
    with_trailing_frames,
)
from wearcast.spec import DEFAULT_SPEC, FleetSpec


def feature_columns(spec: FleetSpec = DEFAULT_SPEC) -> list[str]:
    """Keys followed by the 27 features in contract order."""
    return [spec.key, spec.time, *spec.feature_names]


def attach_machines(df: DataFrame, machines: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Left lookup of model and age; machines absent from the dimension get NULL.

    The join is keyed by the machine id alone, so a feature table already
    partitioned by machine is not shuffled again; adaptive execution turns it
    into a broadcast when the dimension's measured size is small.
    """
    dim = machines.select(spec.key, "model", "age")
    return df.join(dim, spec.key, "left")


def assembled_features(
    telemetry: DataFrame,
    errors: DataFrame,
    maint: DataFrame,
    machines: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    strict_ages: bool = False,
) -> DataFrame:
    """The 27-feature table, one row per complete telemetry bucket.

    Sensor features and error counts come from one hourly grid and one pass of
    trailing frames. Error counts are NULL for buckets without a full 24 h error
    frame. Component ages are taken as of the bucket label T; with ``strict_ages``, a
    replacement at T itself doesn't count, so a repair can't tell of the failure it mends.
    """
    grid = hourly_grid(telemetry, spec, errors)
    rolled = with_trailing_frames(grid, spec)
    feats = bucket_features(rolled, spec, with_signals=True, with_errors=True)
    feats = feats.dropna(subset=spec.sensor_features).select(
        spec.key, spec.time, *spec.sensor_features, *spec.error_count_columns
    )
    aged = with_component_ages(feats, maint, spec, strict_ages)
    return attach_machines(aged, machines, spec).select(*feature_columns(spec))


def labeled_features(
    telemetry: DataFrame,
    errors: DataFrame,
    maint: DataFrame,
    machines: DataFrame,
    failures: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    strict_ages: bool = False,
) -> DataFrame:
    """Assembled features with a ``failure`` label (see :func:`label_with_failures`)."""
    feats = assembled_features(telemetry, errors, maint, machines, spec, strict_ages)
    return label_with_failures(feats, failures, spec)


def labeled_features_from(tables: dict[str, DataFrame], spec: FleetSpec = DEFAULT_SPEC, strict_ages: bool = False) -> DataFrame:
    return labeled_features(
        tables["telemetry"],
        tables["errors"],
        tables["maint"],
        tables["machines"],
        tables["failures"],
        spec,
        strict_ages,
    )


def assembled_features_from(tables: dict[str, DataFrame], spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    return assembled_features(
        tables["telemetry"], tables["errors"], tables["maint"], tables["machines"], spec
    )


def fleet_axis_features(telemetry: DataFrame, errors: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Sensor features and error counts whose trailing frames span 24 hours of fleet operation.

    For fleets that rest together: hours in which no machine has a reading don't count, so
    frames reach back across them, while a machine that misses an hour of the others has no
    24 h values until it has left the frame. One row per machine and bucket with all sensor
    features; error counts are NULL without a full frame.
    """
    grid = on_fleet_axis(hourly_grid(telemetry, spec, errors))
    rolled = with_trailing_frames(grid, spec, FLEET_STEP)
    feats = bucket_features(rolled, spec, with_signals=True, with_errors=True)
    return feats.dropna(subset=spec.sensor_features).select(spec.key, spec.time, *spec.sensor_features, *spec.error_count_columns)
