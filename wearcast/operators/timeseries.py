"""Hourly grid, trailing frames and bucket statistics over sensor readings.

Plan shape: raw readings are shuffled once, by machine and hour, to be de-duplicated
and collapsed to one row per machine and hour. After that collapse a machine holds at
most one row per hour of its history, so the trailing frames that follow, each machine's
hours in order, never see an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import bucket_end_index, hour_index, hours_to_time, nan_to_null
from wearcast.session import dealt_out
from wearcast.spec import DEFAULT_SPEC, FleetSpec

# Internal column holding whole hours since the epoch.
HOUR = "_hour"
# Internal column holding the bucket end as an hour index.
BUCKET = "_bucket"
# Internal column holding an hour's place among the hours in which the fleet ran.
FLEET_STEP = "_step"
# Hours of the clock whose places are numbered together.
AXIS_BLOCK_HOURS = 4096


def clean_readings(telemetry: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys and signals with NaN turned into NULL; values are otherwise kept as read."""
    return telemetry.select(
        F.col(spec.key),
        F.col(spec.time),
        *[nan_to_null(s).alias(s) for s in spec.signals],
    )


def distinct_readings(telemetry: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Readings and their ``_hour``, identical repeated rows counted once.

    They are dealt out by machine and hour, so that all rows of a grid hour are together as well.
    """
    rows = clean_readings(telemetry, spec).withColumn(HOUR, hour_index(spec.time))
    return rows.repartition(spec.key, HOUR).dropDuplicates()


def counted_errors(errors: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Error rows whose code is exactly one of the known codes; repeats are kept."""
    return errors.filter(F.col("errorID").isin(list(spec.error_codes)))


def error_indicator_columns(spec: FleetSpec = DEFAULT_SPEC, code_col: str = "errorID") -> list[Column]:
    """One 0/1 column per error code; NULL or unknown codes give all zeros."""
    return [
        F.when(F.col(code_col) == F.lit(e), 1).otherwise(0).cast("int").alias(e)
        for e in spec.error_codes
    ]


def hourly_grid(
    telemetry: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    errors: DataFrame | None = None,
) -> DataFrame:
    """One row per machine and hour holding at least one reading (a grid hour).

    Each signal is the mean of its non-null values over the hour's distinct
    readings; ``n_readings`` counts those readings. With ``errors`` given, the
    counted errors whose time equals a grid hour exactly are added as
    ``errorNcount`` columns (0 when none); errors off the hour or at hours without a
    reading are lost. Telemetry and errors meet in one aggregate, so counting errors
    costs no join. The result keeps the internal hour index column ``_hour``.
    """
    readings = distinct_readings(telemetry, spec).select(
        F.col(spec.key),
        HOUR,
        *[F.col(s) for s in spec.signals],
        F.lit(1).alias("_reading"),
        *[F.lit(0).alias(e) for e in (spec.error_codes if errors is not None else ())],
    )
    rows = readings
    if errors is not None:
        errs = counted_errors(errors, spec).filter(
            F.col(spec.time) == hours_to_time(hour_index(spec.time))
        )
        errs = errs.select(
            F.col(spec.key),
            hour_index(spec.time).alias(HOUR),
            *[F.lit(None).cast("double").alias(s) for s in spec.signals],
            F.lit(0).alias("_reading"),
            *error_indicator_columns(spec),
        ).repartition(spec.key, HOUR)
        rows = readings.unionByName(errs)
    grid = rows.groupBy(spec.key, HOUR).agg(
        *[F.avg(s).alias(s) for s in spec.signals],
        F.sum("_reading").cast("long").alias("n_readings"),
        *[
            F.sum(e).cast("long").alias(f"{e}count")
            for e in (spec.error_codes if errors is not None else ())
        ],
    )
    if errors is not None:
        grid = grid.filter(F.col("n_readings") > 0)
    return grid.withColumn(spec.time, hours_to_time(F.col(HOUR)))


def hourly_readings(telemetry: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Public form of the hourly grid: keys, hourly signal means and reading counts."""
    return hourly_grid(telemetry, spec).select(
        spec.key, spec.time, *spec.signals, "n_readings"
    )


def on_fleet_axis(grid: DataFrame) -> DataFrame:
    """Adds ``_step``: the number of different hours before this one in which any machine has a row.

    Trailing frames over ``_step`` span hours in which the fleet ran: an hour missing for all
    machines stretches them, one missing for a single machine still empties its frames.
    Places are counted within blocks of the clock, then moved on by the hours of earlier
    blocks, so no task sorts the whole axis.
    """
    block = F.floor(F.col(HOUR) / F.lit(AXIS_BLOCK_HOURS))
    hours = grid.select(HOUR).distinct().withColumn("_block", block)
    # One row for each block of hours: half a year of the clock.
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hours.groupBy("_block").count().select("_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy(HOUR)) - 1
    axis = hours.withColumn("_within", within).join(blocks, "_block").select(HOUR, (F.col("_before") + F.col("_within")).alias(FLEET_STEP))
    return grid.join(axis, HOUR)


def _add_moments(rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample deviation of every ``n`` successive values of each row, added up in order."""
    ends = rows.shape[1] - n + 1
    total, mean, squares = np.zeros((3, len(rows), ends))
    for i in range(n):
        value = rows[:, i : i + ends]
        total += value
        delta = value - mean
        step = delta / (i + 1)
        mean += step
        squares += delta * (delta - step)
    return total / n, np.sqrt(squares / (n - 1)) if n > 1 else np.full_like(total, np.nan)


def _trailing(n: int, sums: bool) -> Callable[..., Column]:
    """A function of machine, step and columns, for rows in that order: each column's figures over the last ``n`` steps.

    Figures are a struct's fields in turn: the mean and the deviation of each column, or with ``sums`` its sum. They are
    NULL unless all steps exist with a value. Rows come in batches, so the last ones are carried over to the next.
    """

    def figures(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kept = None
        for batch in batches:
            key, step, *columns = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in batch)
            place = np.stack([c.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in (key, step)])
            values = np.stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in columns])
            there = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in (step, *columns)])
            if kept is None:
                kept = np.zeros((2, n - 1), np.int64), np.zeros((len(columns), n - 1), values.dtype), np.zeros((len(columns) + 1, n - 1), bool)
            place, values, there = (np.concatenate(pair, axis=1) for pair in zip(kept, (place, values, there), strict=True))
            kept = place[:, len(place[0]) - n + 1 :], values[:, len(place[0]) - n + 1 :], there[:, len(place[0]) - n + 1 :]
            missing = np.pad(np.cumsum(~there, axis=1), ((0, 0), (1, 0)))
            whole = missing[:, n:] == missing[:, :-n]
            first, last = place[:, : len(key)], place[:, n - 1 :]
            whole = whole[1:] & whole[0] & (first[0] == last[0]) & (last[1] - first[1] == n - 1)
            with np.errstate(all="ignore"):
                found = [np.lib.stride_tricks.sliding_window_view(values, n, axis=1).sum(axis=2)] if sums else _add_moments(values, n)
            yield pa.StructArray.from_arrays(
                [pa.array(part[i], mask=~whole[i]) for i in range(len(columns)) for part in found], names=[f"_{i}" for i in range(len(columns) * len(found))]
            )

    def call(key: str, *columns: str) -> Column:
        kind, width = ("long", 1) if sums else ("double", 2)
        fields = ", ".join(f"_{i} {kind}" for i in range(width * (len(columns) - 1)))
        # Keys may have several fields, so a hash tells neighbouring machines apart.
        # What a row gets depends on those before it, so Spark must neither repeat the call nor drop the sort.
        return F.arrow_udf(figures, f"struct<{fields}>").asNondeterministic()(F.xxhash64(key), *columns)

    return call


def with_trailing_frames(
    grid: DataFrame, spec: FleetSpec = DEFAULT_SPEC, axis: str = HOUR, signals: bool = True, errors: bool = True
) -> DataFrame:
    """Adds the trailing statistics of :func:`with_trailing_signal_stats`, :func:`with_trailing_error_counts` or both.

    Each machine's hours pass by in order, and a batch of frames is added up at once.
    """
    n = spec.frame_hours
    rows = dealt_out(grid, spec.key).sortWithinPartitions(spec.key, axis)
    names: dict[str, Column] = {}
    if signals:
        rows = rows.withColumn("_signals", _trailing(n, False)(spec.key, axis, *spec.signals))
        found = [f"{s}_{kind}_{n}h" for s in spec.signals for kind in ("mean", "sd")]
        names |= {name: F.col(f"_signals._{i}") for i, name in enumerate(found)}
    if errors:
        rows = rows.withColumn("_errors", _trailing(n, True)(spec.key, axis, *spec.error_count_columns))
        names |= {f"{c}_{n}h": F.col(f"_errors._{i}") for i, c in enumerate(spec.error_count_columns)}
    return rows.select(*grid.columns, *[column.alias(name) for name, column in names.items()])


def with_trailing_signal_stats(grid: DataFrame, spec: FleetSpec = DEFAULT_SPEC, axis: str = HOUR) -> DataFrame:
    """Adds ``<s>_mean_24h`` and ``<s>_sd_24h`` for every grid hour.

    Both are NULL unless all hours of the frame exist for the machine with a
    non-null value of the signal, so a missing hour nulls every frame that spans it
    and frames never stretch across gaps. ``axis`` is the column that counts the
    frame's steps: hours of the clock, or those of :func:`on_fleet_axis`.
    """
    return with_trailing_frames(grid, spec, axis, errors=False)


def with_trailing_error_counts(grid: DataFrame, spec: FleetSpec = DEFAULT_SPEC, axis: str = HOUR) -> DataFrame:
    """Adds ``errorNcount_24h``: the frame's error sum, NULL unless it holds 24 grid hours."""
    return with_trailing_frames(grid, spec, axis, signals=False)


def first_non_null(value: str | Column, order: str | Column) -> Column:
    """Value at the smallest ``order`` among rows where the value is not NULL."""
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(v, F.when(v.isNotNull(), o))


def bucket_statistics(grid: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean and sample deviation of each signal per machine and bucket; no row dropped."""
    b = spec.bucket_hours
    return (
        grid.withColumn(BUCKET, bucket_end_index(F.col(HOUR), b))
        .groupBy(spec.key, BUCKET)
        .agg(
            F.count(F.lit(1)).alias("n_hours"),
            *[F.avg(s).alias(f"{s}_mean") for s in spec.signals],
            *[F.stddev_samp(s).alias(f"{s}_sd") for s in spec.signals],
        )
        .withColumn(spec.time, hours_to_time(F.col(BUCKET)))
        .select(
            spec.key,
            spec.time,
            "n_hours",
            *[f"{s}_mean" for s in spec.signals],
            *[f"{s}_sd" for s in spec.signals],
        )
    )


def bucket_features(
    rolled: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    with_signals: bool = True,
    with_errors: bool = False,
) -> DataFrame:
    """One row per machine and bucket from a grid that carries trailing statistics.

    Sensor features are the bucket's 3 h mean and deviation plus the 24 h values at
    the earliest hour of the bucket where each is non-null; error features are the
    24 h counts sampled the same way. Rows are not dropped here.
    """
    b = spec.bucket_hours
    n = spec.frame_hours
    aggs: list[Column] = [F.count(F.lit(1)).alias("n_hours")]
    if with_signals:
        aggs += [F.avg(s).alias(spec.mean_3h(s)) for s in spec.signals]
        aggs += [F.stddev_samp(s).alias(spec.sd_3h(s)) for s in spec.signals]
        aggs += [first_non_null(f"{s}_mean_{n}h", HOUR).alias(spec.mean_24h(s)) for s in spec.signals]
        aggs += [first_non_null(f"{s}_sd_{n}h", HOUR).alias(spec.sd_24h(s)) for s in spec.signals]
    if with_errors:
        aggs += [first_non_null(f"{e}count_{n}h", HOUR).alias(f"{e}count") for e in spec.error_codes]
    return (
        rolled.withColumn(BUCKET, bucket_end_index(F.col(HOUR), b))
        .groupBy(spec.key, BUCKET)
        .agg(*aggs)
        .withColumn(spec.time, hours_to_time(F.col(BUCKET)))
        .drop(BUCKET)
    )


def telemetry_features(telemetry: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """The 16 sensor features per machine and bucket; rows with any NULL feature dropped."""
    grid = hourly_grid(telemetry, spec)
    feats = bucket_features(with_trailing_signal_stats(grid, spec), spec)
    return feats.dropna(subset=spec.sensor_features).select(
        spec.key, spec.time, *spec.sensor_features
    )


def rolling_signal_stats(telemetry: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Trailing 24 h mean and deviation of each signal at every grid hour."""
    n = spec.frame_hours
    rolled = with_trailing_signal_stats(hourly_grid(telemetry, spec), spec)
    return rolled.select(
        spec.key,
        spec.time,
        *[f"{s}_mean_{n}h" for s in spec.signals],
        *[f"{s}_sd_{n}h" for s in spec.signals],
    )
