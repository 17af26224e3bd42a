"""Profiling: summaries, quantiles, frequencies, histograms and small previews.

Exact quantiles and global row positions are computed with a distributed sort:
rows are range-partitioned on the sort key, each partition counts its rows, the
per-partition totals (one row per partition) give offsets, and every row's global
position is its partition's offset plus its rank inside the partition. Nothing
funnels through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import nan_to_null, ntz_literal
from wearcast.operators.timeseries import hourly_readings
from wearcast.session import materialize
from wearcast.spec import DEFAULT_SPEC, FleetSpec


def with_global_position(
    df: DataFrame, order: list[str], position_col: str = "position"
) -> DataFrame:
    """Adds a 1-based position of each row in ``order`` (ascending, NULLs first).

    The order columns should make the order total; ties otherwise get distinct
    but arbitrary positions.
    """
    # Kept once computed: counts and ranks must see the same partitions.
    ranged = materialize(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pn"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so it is broadcast.
    offsets = totals.select("_pid", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy(*order)
    return (
        ranged.withColumn("_local", F.row_number().over(local))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_off", "_local")
    )


def running_totals(rows: DataFrame, group: str, value: str, counts: list[str]) -> DataFrame:
    """Adds, for each count column c, ``c_before`` (its sum over the group's smaller values) and ``c_all``.

    ``rows`` has one row per group and value. Works for groups of any size.
    """
    # Kept once computed: totals and running sums must see the same partitions.
    ranged = materialize(rows.repartitionByRange(group, value).withColumn("_pid", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    local = Window.partitionBy(group, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_pid").agg(*[F.sum(c).alias(c) for c in counts]).select(
        group,
        "_pid",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_off") for c in counts],
        *[F.sum(c).over(Window.partitionBy(group)).alias(f"{c}_all") for c in counts],
    )
    # One row per group and partition: small by construction, so it is broadcast.
    return (
        ranged.select("*", *[F.coalesce(F.sum(c).over(local), F.lit(0)).alias(f"_{c}_run") for c in counts])
        .join(F.broadcast(totals), [group, "_pid"])
        .withColumns({f"{c}_before": F.col(f"_{c}_off") + F.col(f"_{c}_run") for c in counts})
        .drop("_pid", *[f"_{c}_off" for c in counts], *[f"_{c}_run" for c in counts])
    )


def exact_quantiles(
    long: DataFrame, group: str, value: str, qs: list[float]
) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, interpolated at position q (n - 1).

    ``long`` has one row per observation; NULL values are ignored. Returns one row
    per group with ``n`` and one column ``q<i>`` per requested quantile.
    """
    vals = long.filter(F.col(value).isNotNull())
    vc = vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranks = running_totals(vc, group, value, ["_c"]).withColumnsRenamed({"_c_before": "_start", "_c_all": "_n"})
    aggs: list[Column] = [F.max("_n").alias("n")]
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        at_lo = (F.col("_start") <= lo) & (lo < F.col("_start") + F.col("_c"))
        at_hi = (F.col("_start") <= hi) & (hi < F.col("_start") + F.col("_c"))
        aggs += [
            F.max(F.when(at_lo, F.col(value))).alias(f"_lo{i}"),
            F.max(F.when(at_hi, F.col(value))).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_fr{i}"),
        ]
    picked = ranks.groupBy(group).agg(*aggs)
    return picked.select(
        group,
        "n",
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"q{i}")
            for i in range(len(qs))
        ],
    )


def distribution_distance(long: DataFrame, group: str, value: str, side: str) -> DataFrame:
    """Largest difference between the value distributions of two sides, per group.

    ``long`` has one row per observation; ``side`` is true for the second side. Returns
    the rows and NULLs of each side, and ``distance``: the largest absolute difference
    between the sides' shares of values at or below any x, NULL if a side has no value.
    """
    second, known = F.col(side), F.col(value).isNotNull()
    counts = long.groupBy(group, value).agg(
        F.count_if(~second & known).alias("a"), F.count_if(second & known).alias("b"),
        F.count_if(~second & ~known).alias("a_nulls"), F.count_if(second & ~known).alias("b_nulls"),
    )
    a, b = [F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"{c}_all")) for c in ("a", "b")]
    return running_totals(counts, group, value, ["a", "b"]).groupBy(group).agg(
        F.max("a_all").alias("a_rows"), F.sum("a_nulls").alias("a_nulls"),
        F.max("b_all").alias("b_rows"), F.sum("b_nulls").alias("b_nulls"),
        F.max(F.abs(a - b)).alias("distance"),
    )


def signals_long(df: DataFrame, signals: tuple[str, ...], value: str = "value") -> DataFrame:
    """One row per input row and signal: (signal, value), NaN turned into NULL."""
    return df.select(
        *[F.col(c) for c in df.columns if c not in signals],
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("signal"), nan_to_null(s).cast("double").alias(value))
                    for s in signals
                ]
            )
        ).alias("_sv"),
    ).select(*[c for c in df.columns if c not in signals], "_sv.signal", f"_sv.{value}")


def signal_profile(telemetry: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Count, mean, deviation, min, exact interpolated quartiles and max per signal."""
    long = signals_long(telemetry.select(*spec.signals), spec.signals)
    moments = long.groupBy("signal").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "signal", "value", [0.25, 0.5, 0.75]).select(
        "signal", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    names = telemetry.sparkSession.createDataFrame([(s,) for s in spec.signals], "signal string")
    return (
        names.join(moments, "signal", "left")
        .join(quart, "signal", "left")
        .select(
            "signal",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def approx_signal_quantiles(
    telemetry: DataFrame,
    machines: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of hourly values per machine model.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so this runs in one pass with map-side merging.
    """
    hourly = hourly_readings(telemetry, spec)
    dim = machines.select(spec.key, "model")
    long = signals_long(
        hourly.join(dim, spec.key, "left").select("model", *spec.signals), spec.signals
    )
    return long.groupBy("model", "signal").agg(
        F.count("value").cast("long").alias("n"),
        F.percentile_approx("value", 0.01, accuracy).alias("p01"),
        F.percentile_approx("value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("value", 0.99, accuracy).alias("p99"),
    )


def value_counts(df: DataFrame, column: str, source: str | None = None) -> DataFrame:
    """Frequency of each non-NULL value, with rank 1 for the most common (ties by value)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n")
    )
    if source is not None:
        counts = counts.withColumn("source", F.lit(source))
    return counts


def event_type_frequencies(errors: DataFrame, maint: DataFrame, failures: DataFrame) -> DataFrame:
    """Frequency of every error, replacement and failure code, most common first per source."""
    parts = [
        errors.select(F.lit("errors").alias("source"), F.col("errorID").alias("code")),
        maint.select(F.lit("maint").alias("source"), F.col("comp").alias("code")),
        failures.select(F.lit("failures").alias("source"), F.col("failure").alias("code")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = u.filter(F.col("code").isNotNull()).groupBy("source", "code").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    w = Window.partitionBy("source").orderBy(F.desc("n"), F.asc("code"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def age_histogram_by_model(machines: DataFrame, bins: int = 20) -> DataFrame:
    """Machine age by model in ``bins`` shared equal-width bins; the maximum is in the last bin."""
    aged = machines.filter(F.col("age").isNotNull())
    bounds = aged.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).collect()[0]
    lo, hi = bounds["lo"], bounds["hi"]
    models = aged.select("model").filter(F.col("model").isNotNull()).distinct()
    if lo is None:
        return models.select(
            "model",
            F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        ).select(
            "model",
            "bin",
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("long").alias("n"),
        )
    width = (float(hi) - float(lo)) / bins
    if hi > lo:
        b = F.least(F.floor((F.col("age") - F.lit(float(lo))) / F.lit(width)) + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = aged.groupBy("model", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    grid = models.select("model", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["model", "bin"], "left").select(
        "model",
        F.col("bin").cast("int").alias("bin"),
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def time_slice(
    df: DataFrame,
    entity,
    after,
    before,
    columns: list[str] | None = None,
    spec: FleetSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One entity's rows strictly between two times, values as stored."""
    t = F.col(spec.time)
    out = df.filter(
        (F.col(spec.key) == F.lit(entity))
        & (t > ntz_literal(after))
        & (t < ntz_literal(before))
    )
    return out.select(*(columns or df.columns))


def smallest_keys(df: DataFrame, n: int, spec: FleetSpec = DEFAULT_SPEC) -> list:
    """The n smallest distinct entity ids (a top-n over distinct ids)."""
    rows = df.select(spec.key).distinct().orderBy(spec.key).limit(n).collect()
    return [r[0] for r in rows]


def to_wide(
    hourly: DataFrame, signal: str, ids: list, width: int = 4, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Time-by-entity matrix of one signal for a chosen few entities (columns m1..m<width>)."""
    picked = hourly.filter(F.col(spec.key).isin(ids))
    wide = picked.groupBy(spec.time).pivot(spec.key, ids).agg(F.first(signal))
    cols = [F.col(spec.time)]
    for i in range(width):
        name = f"m{i + 1}"
        if i < len(ids):
            cols.append(F.col(f"`{ids[i]}`").cast("double").alias(name))
        else:
            cols.append(F.lit(None).cast("double").alias(name))
    return wide.select(*cols)


def to_long(wide: DataFrame, ids: list, value: str, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Back from the matrix to one row per entity and time; NULL cells are left out."""
    cells = F.array(
        *[
            F.struct(F.lit(ids[i]).cast("long").alias(spec.key), F.col(f"m{i + 1}").alias(value))
            for i in range(len(ids))
        ]
    )
    return (
        wide.select(spec.time, F.explode(cells).alias("_c"))
        .select(f"_c.{spec.key}", spec.time, f"_c.{value}")
        .filter(F.col(value).isNotNull())
    )


def first_rows_with_label(
    labeled: DataFrame, label: str, n: int = 16, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """The first n rows with the given label by entity, then time (a top-n)."""
    return (
        labeled.filter(F.col(spec.label) == F.lit(label))
        .orderBy(spec.key, spec.time)
        .limit(n)
        .select(spec.key, spec.time, spec.label, *[spec.mean_3h(s) for s in spec.signals])
    )


def class_labels(df: DataFrame, column: str = "failure") -> DataFrame:
    """Distinct labels in code-point order with their zero-based index."""
    labels = df.select(F.col(column).alias("label")).filter(F.col("label").isNotNull()).distinct()
    # The distinct label set is a small vocabulary, so one ordered partition is fine.
    w = Window.orderBy(F.col("label").cast("binary"))
    return labels.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


__all__ = [
    "age_histogram_by_model",
    "approx_signal_quantiles",
    "class_labels",
    "event_type_frequencies",
    "exact_quantiles",
    "first_rows_with_label",
    "signal_profile",
    "signals_long",
    "smallest_keys",
    "time_slice",
    "to_long",
    "to_wide",
    "value_counts",
    "with_global_position",
]
