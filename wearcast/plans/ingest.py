"""Ingestion: read the raw tables with their declared schemas, validate, quarantine.

A row is invalid when its code column is not exactly one of the known codes
(NULL included): ``errors.errorID`` against error1..error5, ``maint.comp`` and
``failures.failure`` against comp1..comp4, ``machines.model`` against
model1..model4. Telemetry rows are never invalid; NaN signals become NULL.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.functions.columns import floor_to_hour, hour_index, nan_to_null
from wearcast.session import work_dir
from wearcast.sources.raw import RAW_TABLES, load_tables
from wearcast.spec import DEFAULT_SPEC, FleetSpec


def code_columns(spec: FleetSpec = DEFAULT_SPEC) -> dict[str, tuple[str, tuple[str, ...]]]:
    """Table -> (code column, valid codes)."""
    return {
        "errors": ("errorID", spec.error_codes),
        "maint": ("comp", spec.components),
        "failures": ("failure", spec.components),
        "machines": ("model", spec.models),
    }


def validity(df: DataFrame, table: str, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``reason``: NULL for a valid row, else 'null_code' or 'unknown_code'."""
    codes = code_columns(spec)
    if table not in codes:
        return df.withColumn("reason", F.lit(None).cast("string"))
    col, valid = codes[table]
    c = F.col(col)
    return df.withColumn(
        "reason",
        F.when(c.isNull(), "null_code").when(~c.isin(list(valid)), "unknown_code"),
    )


def clean_table(df: DataFrame, table: str, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    if table == "telemetry":
        return df.select(
            *[nan_to_null(c).alias(c) if c in spec.signals else F.col(c) for c in df.columns]
        )
    return df


def quarantine_rows(tables: dict[str, DataFrame], spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Every invalid row (repeats kept) with its table, machine, time, code and reason."""
    parts = []
    for table, (col, _) in code_columns(spec).items():
        if table not in tables:
            continue
        df = validity(tables[table], table, spec).filter(F.col("reason").isNotNull())
        t = F.col(spec.time) if spec.time in df.columns else F.lit(None).cast("timestamp_ntz")
        parts.append(
            df.select(
                F.lit(table).alias("table_name"),
                F.col(spec.key),
                t.alias(spec.time),
                F.col(col).alias("code"),
                "reason",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_counts(tables: dict[str, DataFrame], spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows read, valid and quarantined per table (one aggregate pass per table)."""
    parts = []
    for table, df in tables.items():
        v = validity(df, table, spec)
        parts.append(
            v.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col("reason").isNull()).alias("rows_valid"),
            ).select(
                F.lit(table).alias("table_name"),
                F.col("rows_read").cast("long"),
                F.col("rows_valid").cast("long"),
                (F.col("rows_read") - F.col("rows_valid")).cast("long").alias("rows_quarantined"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest(
    spark: SparkSession, data_dir: str, out_dir: str, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reads the raw tables (failing on a schema mismatch), writes valid rows per table
    and quarantined rows with their reason, and returns the counts per table."""
    tables = load_tables(spark, data_dir, RAW_TABLES)
    for table, df in tables.items():
        valid = validity(clean_table(df, table, spec), table, spec).filter(F.col("reason").isNull()).drop("reason")
        valid.write.mode("overwrite").parquet(f"{out_dir}/valid/{table}")
    quarantine_rows(tables, spec).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return ingest_counts(tables, spec)


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts of the five raw tables; valid and quarantined rows are written."""
    out = work_dir(spark, f"ingest/{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")
    return ingest(spark, data_dir, out)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invalid rows of errors, maint, failures and machines, with the reason."""
    return quarantine_rows(load_tables(spark, data_dir, ("errors", "maint", "failures", "machines")))


def telemetry_quality(telemetry: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Per machine and calendar day, counts of raw reading problems the feature plan absorbs.

    n_rows (rows), n_distinct (distinct rows, NaN as NULL), n_conflicting (keys of
    the day carried by more than one distinct row), n_off_hour and n_incomplete
    (distinct rows off the hour, or with a NULL signal), n_grid_hours (hours with a
    reading) and missing_hours (hours of the day between the machine's first and
    last reading hour over all data that hold no reading).

    Raw rows are only grouped by the whole row or aggregated map-side, so a machine
    that sends most readings is spread over many tasks; the day-level tables that
    follow have one row per machine and day.
    """
    day = F.to_date(spec.time).alias("day")
    cleaned = telemetry.select(spec.key, spec.time, *[nan_to_null(s).alias(s) for s in spec.signals])
    rows = telemetry.groupBy(spec.key, day).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    distinct = cleaned.dropDuplicates()
    incomplete = F.lit(False)
    for sig in spec.signals:
        incomplete = incomplete | F.col(sig).isNull()
    per_day = distinct.groupBy(spec.key, day).agg(
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.count_if(F.col(spec.time) != floor_to_hour(spec.time)).cast("long").alias("n_off_hour"),
        F.count_if(incomplete).cast("long").alias("n_incomplete"),
        F.count_distinct(hour_index(spec.time)).cast("long").alias("n_grid_hours"),
    )
    conflicts = (
        distinct.groupBy(spec.key, spec.time)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .groupBy(spec.key, day)
        .agg(F.count_if(F.col("_versions") > 1).cast("long").alias("n_conflicting"))
    )
    span = distinct.groupBy(spec.key).agg(
        F.min(hour_index(spec.time)).alias("_first"), F.max(hour_index(spec.time)).alias("_last")
    )
    day_start = F.unix_date(F.col("day")).cast("long") * 24
    lo = F.greatest(F.col("_first"), day_start)
    hi = F.least(F.col("_last"), day_start + 23)
    covered = F.greatest(hi - lo + 1, F.lit(0))
    return (
        rows.join(per_day, [spec.key, "day"], "left")
        .join(conflicts, [spec.key, "day"], "left")
        .join(span, spec.key, "left")
        .select(
            spec.key,
            "day",
            "n_rows",
            "n_distinct",
            F.coalesce("n_conflicting", F.lit(0)).cast("long").alias("n_conflicting"),
            "n_off_hour",
            "n_incomplete",
            "n_grid_hours",
            (covered - F.col("n_grid_hours")).cast("long").alias("missing_hours"),
        )
    )


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of raw telemetry problems per machine."""
    return telemetry_quality(load_tables(spark, data_dir, ("telemetry",))["telemetry"])
