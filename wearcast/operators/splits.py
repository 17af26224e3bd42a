"""Time-based train / validate / test splits and expanding backtest folds.

Cutoffs are found from the distinct timestamps and their row counts, never from
the rows themselves: the number of distinct bucket labels is bounded by the time
span, so the single-partition running sum below stays small however many machines
the fleet has. Only the resulting scalars reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import ntz_literal
from wearcast.spec import DEFAULT_SPEC, FleetSpec

SPLITS = ("train", "validate", "test")


def assign_split(df: DataFrame, c1, c2, time_col: str = "datetime") -> DataFrame:
    """Adds ``split``: train before c1, validate in [c1, c2), test from c2 on."""
    t = F.col(time_col)
    c1l = ntz_literal(c1)
    c2l = ntz_literal(c2)
    return df.withColumn(
        "split",
        F.when(t < c1l, "train").when(t < c2l, "validate").otherwise("test"),
    )


def _time_counts(df: DataFrame, time_col: str) -> DataFrame:
    """Distinct times with their row count and the number of rows before them."""
    counts = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("_n"))
    run = Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_upto", F.sum("_n").over(run)).withColumn(
        "_before", F.col("_upto") - F.col("_n")
    )


def values_at_positions(df: DataFrame, time_col: str, positions: list[int]) -> list:
    """The sorted column's values at the given zero-based row positions (repeats count)."""
    ct = _time_counts(df, time_col)
    conds = [
        F.max(F.when((F.col("_before") <= p) & (F.lit(p) < F.col("_upto")), F.col(time_col))).alias(f"p{i}")
        for i, p in enumerate(positions)
    ]
    row = ct.agg(*conds).collect()[0]
    return [row[f"p{i}"] for i in range(len(positions))]


def fallback_cutoffs(
    df: DataFrame, time_col: str = "datetime", fractions: tuple[float, float] = (0.7, 0.85)
) -> DataFrame:
    """One row with c1, c2 at rows floor(0.7 n) and floor(0.85 n) of the sorted times, and n."""
    ct = _time_counts(df, time_col)
    total = F.sum("_n").over(Window.partitionBy())
    with_n = ct.withColumn("_total", total)
    # Products are taken in floating point: n = 90 gives positions 62 and 76.
    pos = [F.floor(F.col("_total").cast("double") * F.lit(f)) for f in fractions]
    picked = with_n.agg(
        *[
            F.max(F.when((F.col("_before") <= p) & (p < F.col("_upto")), F.col(time_col))).alias(name)
            for p, name in zip(pos, ("c1", "c2"))
        ],
        F.max("_total").cast("long").alias("n_rows"),
    )
    return picked


def fallback_split(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """70/15/15 split by position in time; rows tied at a cutoff go to the later split."""
    row = fallback_cutoffs(df, time_col).collect()[0]
    return assign_split(df, row["c1"], row["c2"], time_col)


def chronological_split(
    df: DataFrame,
    train_cutoff=None,
    validate_cutoff=None,
    time_col: str = "datetime",
) -> DataFrame:
    """Split by fixed cutoffs; with either cutoff missing, fall back to 70/15/15 by rows."""
    if train_cutoff is None or validate_cutoff is None:
        return fallback_split(df, time_col)
    return assign_split(df, train_cutoff, validate_cutoff, time_col)


def interpolated_time_quantile(df: DataFrame, q: float, time_col: str = "datetime"):
    """Row-weighted quantile of a time column, interpolated linearly (position q (n - 1))."""
    n = df.count()
    if n == 0:
        return None
    pos = q * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    v_lo, v_hi = values_at_positions(df, time_col, [lo, hi])
    frac = pos - lo
    delta = v_hi - v_lo
    micros = delta // dt.timedelta(microseconds=1)
    return v_lo + dt.timedelta(microseconds=int(round(micros * frac)))


# Expanding backtest folds: (last training time, first test time) pairs, 24 h apart,
# at 01:00 on the last day of July, August and September and on the day after.
DEFAULT_FOLD_THRESHOLDS = (
    ("2023-07-31 01:00:00", "2023-08-01 01:00:00"),
    ("2023-08-31 01:00:00", "2023-09-01 01:00:00"),
    ("2023-09-30 01:00:00", "2023-10-01 01:00:00"),
)


def time_folds(
    df: DataFrame,
    thresholds=DEFAULT_FOLD_THRESHOLDS,
    validation_fraction: float = 0.1,
    time_col: str = "datetime",
) -> DataFrame:
    """Expanding folds with a gap, one row per fold and row that takes part in it.

    Fit rows have time < last_train; of those, rows at or after the interpolated
    (1 - validation_fraction) quantile of fit times validate and the rest train.
    Test rows have time > first_test and run to the end of the data, so test sets
    of successive folds overlap. ``role`` is train, validate or test; folds are
    numbered from 1.
    """
    parts = []
    t = F.col(time_col)
    for i, (last_train, first_test) in enumerate(thresholds):
        lt = dt.datetime.fromisoformat(last_train) if isinstance(last_train, str) else last_train
        ft = dt.datetime.fromisoformat(first_test) if isinstance(first_test, str) else first_test
        fit = df.filter(t < ntz_literal(lt))
        q = interpolated_time_quantile(fit, 1.0 - validation_fraction, time_col)
        fit_role = (
            F.when(t >= ntz_literal(q), "validate").otherwise("train")
            if q is not None
            else F.lit("train")
        )
        fold = df.select(
            F.lit(i + 1).cast("int").alias("fold"),
            "*",
            F.when(t < ntz_literal(lt), fit_role)
            .when(t > ntz_literal(ft), "test")
            .alias("role"),
        ).filter(F.col("role").isNotNull())
        parts.append(fold)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_row_counts(split_df: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, failure-labeled rows and distinct machines per split, all three always present."""
    spark = split_df.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(spec.label) != F.lit(spec.no_failure)).alias("failure_rows"),
        F.count_distinct(spec.key).alias("machines"),
    )
    return names.join(counts, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("failure_rows", F.lit(0)).cast("long").alias("failure_rows"),
        F.coalesce("machines", F.lit(0)).cast("long").alias("machines"),
    )


__all__ = [
    "SPLITS",
    "assign_split",
    "chronological_split",
    "fallback_cutoffs",
    "fallback_split",
    "interpolated_time_quantile",
    "split_row_counts",
    "time_folds",
    "values_at_positions",
]
