"""Live tables of closed event-time windows: bucket statistics, error counts and features.

Each job is one Structured Streaming query. Readings are reduced to one row per machine and
hour, and hours to windows; Spark's watermark, the newest event time less the allowed lateness
(of the slowest feed where several meet), says when a window is closed. Closed windows are
appended once by the file sink, whatever the batches and restarts.

The last windows of a feed stay open until later events arrive. ``drain`` completes the table
that is returned with them, worked out from the feed's own files by the batch plan. Nothing of
this is stored, so when the feed goes on, those windows close in their turn.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wearcast.functions.columns import days_between, floor_to_hour, hour_index, nan_to_null, ntz_literal
from wearcast.operators import timeseries
from wearcast.operators.events import counted_replacements
from wearcast.plans.features import assembled_features, feature_columns
from wearcast.sources.raw import SCHEMAS
from wearcast.spec import DEFAULT_SPEC, FleetSpec
from wearcast.streaming.live import DEFAULT_LATENESS, EVENT_TIME, dedup_readings, read_feed, run_to_parquet, with_event_time

HOUR = timeseries.HOUR


def _hours(spark: SparkSession, readings: str, errors: str | None, lateness: str, max_files: int | None, spec: FleetSpec) -> DataFrame:
    """Each machine's hours with a reading: ``window``, mean signals and, with ``errors``, counts of errors at the full hour."""
    feed = dedup_readings(read_feed(spark, readings, "telemetry", max_files), lateness, spec)
    rows = feed.select(spec.key, EVENT_TIME, *[nan_to_null(s).alias(s) for s in spec.signals], F.lit(1).alias("_reading"))
    codes = spec.error_codes if errors else ()
    if errors:
        events = with_event_time(read_feed(spark, errors, "errors", max_files), lateness, spec)
        events = timeseries.counted_errors(events, spec).filter(F.col(spec.time) == floor_to_hour(spec.time))
        rows = rows.unionByName(events.select(spec.key, EVENT_TIME, F.lit(0).alias("_reading"), "errorID"), allowMissingColumns=True)
    counts = [F.count_if(F.col("errorID") == F.lit(e)).alias(f"{e}count") for e in codes]
    hours = rows.groupBy(spec.key, F.window(EVENT_TIME, "1 hour")).agg(*[F.avg(s).alias(s) for s in spec.signals], F.sum("_reading").alias("_readings"), *counts)
    return hours.filter("_readings > 0").drop("_readings")


def _zone_free(time: str) -> Column:
    return F.col(time).cast("timestamp_ntz")


def _emitted(spark: SparkSession, output: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(like.schema).parquet(output)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)


def _run(closed: DataFrame, output: str, checkpoint: str, time: str, drain: Callable[[Column], DataFrame] | None) -> DataFrame:
    """Appends the windows that close with what has arrived by now, and returns all of them.

    ``drain`` builds the rows of the feed's files whose ``time`` fulfils a condition.
    """
    spark = closed.sparkSession
    run_to_parquet(closed, output, checkpoint)
    table = _emitted(spark, output, closed)
    if drain is None:
        return table
    # Windows close for all machines at once, so whatever ends after the last one is still open.
    last = table.agg(F.max(time)).first()[0]
    return table.unionByName(drain(F.lit(True) if last is None else F.col(time) > ntz_literal(last)).select(table.columns))


def _files(spark: SparkSession, feed: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(feed)


def stream_bucket_statistics(
    spark: SparkSession, readings: str, output: str, checkpoint: str,
    lateness: str = DEFAULT_LATENESS, drain: bool = False, max_files: int | None = 1, spec: FleetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Bucket means and deviations of hourly values, appended when the bucket closes."""
    hours = _hours(spark, readings, None, lateness, max_files, spec)
    buckets = hours.groupBy(spec.key, F.window("window", f"{spec.bucket_hours} hours")).agg(
        F.count(F.lit(1)).alias("n_hours"), *[F.avg(s).alias(f"{s}_mean") for s in spec.signals], *[F.stddev_samp(s).alias(f"{s}_sd") for s in spec.signals]
    )
    closed = buckets.withColumn(spec.time, _zone_free("window.end")).drop("window")

    def rest(open_: Column) -> DataFrame:
        return timeseries.bucket_statistics(timeseries.hourly_grid(_files(spark, readings, "telemetry"), spec), spec).filter(open_)

    columns = [spec.key, spec.time, "n_hours", *[f"{s}_mean" for s in spec.signals], *[f"{s}_sd" for s in spec.signals]]
    return _run(closed.select(columns), output, checkpoint, spec.time, rest if drain else None)


def stream_error_counts(
    spark: SparkSession, errors: str, output: str, checkpoint: str,
    lateness: str = DEFAULT_LATENESS, drain: bool = False, max_files: int | None = 1, spec: FleetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Counts of each known error type per machine and hour, appended when the hour closes."""
    counts = [F.count_if(F.col("errorID") == F.lit(e)).alias(f"{e}count") for e in spec.error_codes]
    events = timeseries.counted_errors(with_event_time(read_feed(spark, errors, "errors", max_files), lateness, spec), spec)
    closed = events.groupBy(spec.key, F.window(EVENT_TIME, "1 hour")).agg(*counts).withColumn("hour", _zone_free("window.start"))

    def rest(open_: Column) -> DataFrame:
        known = timeseries.counted_errors(_files(spark, errors, "errors"), spec).filter(F.col(spec.time).isNotNull())
        return known.groupBy(spec.key, floor_to_hour(spec.time).alias("hour")).agg(*counts).filter(open_)

    return _run(closed.select(spec.key, "hour", *[f"{e}count" for e in spec.error_codes]), output, checkpoint, "hour", rest if drain else None)


def _moments(values: Column) -> Column:
    """Count, sum and squared deviations of an array's values, added up in order."""

    def add(m: Column, x: Column) -> Column:
        n, delta = m["n"] + 1, x - m["mean"]
        return F.struct(n.alias("n"), (m["sum"] + x).alias("sum"), (m["mean"] + delta / n).alias("mean"), (m["m2"] + delta * (delta - delta / n)).alias("m2"))

    zero = F.lit(0.0)
    return F.aggregate(F.filter(values, lambda x: x.isNotNull()), F.struct(zero.alias("n"), zero.alias("sum"), zero.alias("mean"), zero.alias("m2")), add)


def _frame_moments(frame: Callable[[Column], Column], value: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda at: _moments(F.transform(frame(at), value))


def window_features(hours: Column, end: Column, spec: FleetSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """The sensor features and error counts of the bucket that ends at hour ``end``.

    ``hours`` has the machine's hours that the bucket's trailing frames reach, in order. The rules
    are those of the batch table: 24-hour values count only if every hour of the frame has one, and the
    bucket takes them at its first hour where they exist.
    """
    n = spec.frame_hours
    bucket = F.filter(hours, lambda h: h[HOUR] >= end - spec.bucket_hours)
    frame = lambda at: F.filter(hours, lambda h: (h[HOUR] > at[HOUR] - n) & (h[HOUR] <= at[HOUR]))
    field = lambda name: lambda h: h[name]
    mean = lambda m: F.try_divide(m["sum"], m["n"])
    deviation = lambda m: F.when(m["n"] > 1, F.sqrt(m["m2"] / (m["n"] - 1)))
    out = {}
    for s in spec.signals:
        own = _moments(F.transform(bucket, field(s)))
        frames = F.transform(bucket, _frame_moments(frame, field(s)))
        full = F.get(F.filter(frames, lambda m: m["n"] == n), F.lit(0))
        out |= {spec.mean_3h(s): mean(own), spec.sd_3h(s): deviation(own), spec.mean_24h(s): mean(full), spec.sd_24h(s): deviation(full)}
    whole = F.get(F.filter(F.transform(bucket, frame), lambda f: F.size(f) == n), F.lit(0))
    for column in spec.error_count_columns:
        out[column] = F.aggregate(F.transform(whole, field(column)), F.lit(0).cast("long"), lambda a, b: a + b)
    return out


def stream_features(
    spark: SparkSession, readings: str, errors: str, maint: DataFrame, machines: DataFrame, output: str, checkpoint: str,
    lateness: str = DEFAULT_LATENESS, drain: bool = False, max_files: int | None = 1, spec: FleetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Live 27-feature rows from readings and errors, appended when their bucket closes.

    A bucket closes when both feeds have moved the allowed lateness past it. An hour goes into the
    windows of all buckets whose trailing frames reach it, as one small row.
    """
    hours = _hours(spark, readings, errors, lateness, max_files, spec).withColumn(HOUR, hour_index(_zone_free("window.start")))
    reach = spec.frame_hours + spec.bucket_hours
    row = F.struct(HOUR, *spec.signals, *spec.error_count_columns)
    windows = hours.groupBy(spec.key, F.window("window", f"{reach} hours", f"{spec.bucket_hours} hours")).agg(F.array_sort(F.collect_list(row)).alias("_hours"))
    windows = windows.withColumn(spec.time, _zone_free("window.end")).drop("window")
    found = windows.select(spec.key, spec.time, *[c.alias(name) for name, c in window_features(F.col("_hours"), hour_index(spec.time), spec).items()])
    found = found.dropna(subset=spec.sensor_features)
    # A machine has few replacements, so they fit in one row that its buckets look up.
    replaced = counted_replacements(maint, spec).groupBy(spec.key).agg(*[F.collect_list(F.when(F.col("comp") == F.lit(c), F.col(spec.time))).alias(f"_{c}") for c in spec.components])
    aged = found.join(replaced, spec.key, "left").join(machines.select(spec.key, "model", "age"), spec.key, "left")
    last = lambda c: F.array_max(F.filter(f"_{c}", lambda t: t <= F.col(spec.time)))
    closed = aged.withColumns({c: days_between(last(c), spec.time) for c in spec.components}).select(feature_columns(spec))

    def rest(open_: Column) -> DataFrame:
        return assembled_features(_files(spark, readings, "telemetry"), _files(spark, errors, "errors"), maint, machines, spec).filter(open_)

    return _run(closed, output, checkpoint, spec.time, rest if drain else None)
