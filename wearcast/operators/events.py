"""Error counts and component replacement ages on a machine's timeline.

Errors and replacements are sparse event tables. They are aggregated before they
meet the (much larger) reading grid, and they meet it through a union on the
machine key rather than a join, so the grid is never shuffled again for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import days_between, epoch_micros
from wearcast.operators.timeseries import (
    HOUR,
    bucket_features,
    counted_errors,
    error_indicator_columns,
    hourly_grid,
    with_trailing_error_counts,
)
from wearcast.spec import DEFAULT_SPEC, FleetSpec


def error_indicators(errors: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Every error row with one 0/1 column per known code (exact match)."""
    return errors.select(spec.key, spec.time, "errorID", *error_indicator_columns(spec))


def error_counts_per_hour(errors: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Counted errors of each type per machine and logged time (not rounded)."""
    return (
        counted_errors(errors, spec)
        .groupBy(spec.key, spec.time)
        .agg(
            *[
                F.count_if(F.col("errorID") == F.lit(e)).cast("long").alias(f"{e}count")
                for e in spec.error_codes
            ]
        )
    )


def error_counts_on_grid(
    telemetry: DataFrame, errors: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Error counts at every grid hour, 0 where nothing was logged exactly then."""
    return hourly_grid(telemetry, spec, errors).select(
        spec.key, spec.time, *spec.error_count_columns
    )


def rolling_error_counts(
    telemetry: DataFrame, errors: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Trailing 24 h count of each error type at every grid hour (NULL unless 24 grid hours)."""
    n = spec.frame_hours
    rolled = with_trailing_error_counts(hourly_grid(telemetry, spec, errors), spec)
    return rolled.select(
        spec.key, spec.time, *[f"{e}count_{n}h" for e in spec.error_codes]
    )


def error_count_features(
    telemetry: DataFrame, errors: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per machine and bucket, the 24 h error counts sampled at the bucket's first full hour."""
    rolled = with_trailing_error_counts(hourly_grid(telemetry, spec, errors), spec)
    feats = bucket_features(rolled, spec, with_signals=False, with_errors=True)
    return feats.dropna(subset=spec.error_count_columns).select(
        spec.key, spec.time, *spec.error_count_columns
    )


def counted_replacements(maint: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Replacements with an exact component code, identical repeats once."""
    # Partitioning on the machine key first lets the de-duplication and any later
    # union with machine-partitioned rows reuse this one exchange.
    return (
        maint.filter(F.col("comp").isin(list(spec.components)))
        .select(spec.key, spec.time, "comp")
        .repartition(spec.key)
        .dropDuplicates()
    )


def maint_timeline(
    telemetry: DataFrame, maint: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """One row per machine and distinct time that is a grid hour or a replacement time."""
    hours = hourly_grid(telemetry, spec).select(
        spec.key, spec.time, F.lit(True).alias("has_reading"), F.lit(None).cast("string").alias("comp")
    )
    repl = counted_replacements(maint, spec).select(
        spec.key, spec.time, F.lit(False).alias("has_reading"), "comp"
    )
    return (
        hours.unionByName(repl)
        .groupBy(spec.key, spec.time)
        .agg(
            F.max("has_reading").alias("has_reading"),
            *[
                F.max(F.when(F.col("comp") == F.lit(c), 1).otherwise(0)).cast("int").alias(c)
                for c in spec.components
            ],
        )
    )


def with_last_replacement(
    points: DataFrame,
    maint: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    prefix: str = "last_",
    strict: bool = False,
) -> DataFrame:
    """Backward as-of join: for each point, the latest replacement of each component.

    ``points`` holds at least the key and time columns; every point row is kept
    once. A replacement at the point's own time counts, unless ``strict``. The two inputs meet in a
    union ordered per machine, so no range join or pair expansion is needed and
    the work is linear in rows.
    """
    repl = counted_replacements(maint, spec)
    pts = points.withColumn("_point", F.lit(True))
    ev = repl.select(
        spec.key,
        spec.time,
        F.lit(False).alias("_point"),
        F.col("comp").alias("_comp"),
    )
    u = pts.withColumn("_comp", F.lit(None).cast("string")).unionByName(
        ev, allowMissingColumns=True
    )
    # A strict frame ends a microsecond before the point, the finest step of a timestamp.
    order, last = (epoch_micros(spec.time), -1) if strict else (F.col(spec.time), Window.currentRow)
    w = Window.partitionBy(spec.key).orderBy(order).rangeBetween(Window.unboundedPreceding, last)
    out = u.select(
        "*",
        *[
            F.max(F.when(F.col("_comp") == F.lit(c), F.col(spec.time))).over(w).alias(f"{prefix}{c}")
            for c in spec.components
        ],
    )
    return out.filter("_point").drop("_point", "_comp")


def last_replacement_asof(
    telemetry: DataFrame, maint: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """For every timeline point, when each component was last replaced (at or before it)."""
    timeline = maint_timeline(telemetry, maint, spec).select(spec.key, spec.time)
    return with_last_replacement(timeline, maint, spec)


def with_component_ages(
    points: DataFrame, maint: DataFrame, spec: FleetSpec = DEFAULT_SPEC, strict: bool = False
) -> DataFrame:
    """Adds ``compN``: fractional days since that component's last replacement, NULL before one.

    With ``strict``, only replacements before the point's own time count.
    """
    asof = with_last_replacement(points, maint, spec, "_last_", strict)
    return asof.select(
        *[c for c in points.columns],
        *[days_between(f"_last_{c}", spec.time).alias(c) for c in spec.components],
    )


def component_age_days(
    telemetry: DataFrame,
    maint: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    after: str | None = "2023-01-01 00:00:00",
) -> DataFrame:
    """Component ages at every grid hour and replacement time of each machine.

    The optional ``after`` filter keeps times strictly after it and runs after the
    ages are found, so earlier replacements still count.
    """
    timeline = maint_timeline(telemetry, maint, spec).select(spec.key, spec.time)
    ages = with_component_ages(timeline, maint, spec)
    if after is not None:
        ages = ages.filter(F.col(spec.time) > F.lit(after).cast("timestamp_ntz"))
    return ages
