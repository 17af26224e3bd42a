"""The batch feature job: raw tables in, labeled feature splits written out.

The output is three folders (``split=train``, ``split=validate``,
``split=test``) of headered CSV, each holding exactly its rows in machine, then
time order. The rows are partitioned by ranges of machines and sorted within
partitions, so part files in name order give that global order without
funnelling the table through one task. Reading the folders back with the
declared schema gives the same rows and types.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from wearcast.operators import splits
from wearcast.plans import features
from wearcast.session import work_dir
from wearcast.sources.raw import load_tables
from wearcast.spec import DEFAULT_SPEC, FleetSpec

#: Tables that the feature job reads.
INPUTS = ("telemetry", "errors", "maint", "failures", "machines")

# Fixed cutoffs of the batch feature job's chronological split.
TRAIN_CUTOFF = "2023-08-01 00:00:00"
VALIDATE_CUTOFF = "2023-09-01 00:00:00"

#: Readings of the machines whose rows are written by one task.
READINGS_PER_PART = 250_000
#: Column of rows in the order in which they are written: the task that writes them.
PART = "_part"

WRITE_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
READ_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "mode": "FAILFAST"}


def split_schema(spec: FleetSpec = DEFAULT_SPEC) -> T.StructType:
    """Declared schema of the written splits (the split column comes from the folder)."""
    fields = [T.StructField(spec.key, T.LongType()), T.StructField(spec.time, T.TimestampNTZType())]
    for f in spec.feature_names:
        if f == "model":
            fields.append(T.StructField(f, T.StringType()))
        elif f == "age":
            fields.append(T.StructField(f, T.IntegerType()))
        elif f in spec.error_count_columns:
            fields.append(T.StructField(f, T.LongType()))
        else:
            fields.append(T.StructField(f, T.DoubleType()))
    fields.append(T.StructField(spec.label, T.StringType()))
    fields.append(T.StructField("split", T.StringType()))
    return T.StructType(fields)


def labeled_splits(
    tables: dict[str, DataFrame],
    train_cutoff: str | None = TRAIN_CUTOFF,
    validate_cutoff: str | None = VALIDATE_CUTOFF,
    spec: FleetSpec = DEFAULT_SPEC,
    strict_ages: bool = False,
) -> DataFrame:
    """Labeled features with their split; either cutoff missing means the 70/15/15 fallback."""
    lab = features.labeled_features_from(tables, spec, strict_ages)
    return splits.chronological_split(lab, train_cutoff, validate_cutoff, spec.time)


def in_key_order(df: DataFrame, readings: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """``df`` dealt out by ranges of machines that have about equally many ``readings``, and sorted as it is written.

    Spark's own range partitioning would work out all of ``df`` once more to find the ranges.
    """
    parts = 1 + readings.count() // READINGS_PER_PART
    bounds = readings.agg(F.percentile_approx(spec.key, [i / parts for i in range(1, parts)])).first()[0] if parts > 1 else []
    before = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col(spec.key))) if bounds else F.lit(0)
    return _sorted(df.withColumn(PART, before).repartitionById(parts, F.col(PART)), spec)


def _sorted(df: DataFrame, spec: FleetSpec) -> DataFrame:
    return df.sortWithinPartitions("split", spec.key, spec.time, spec.label)


def write_splits(df: DataFrame, out_dir: str, spec: FleetSpec = DEFAULT_SPEC) -> None:
    """Writes a folder for each split. Rows from :func:`in_key_order` stay where they are; others are put in order."""
    rows = df.drop(PART) if PART in df.columns else _sorted(df.repartitionByRange(spec.key, spec.time), spec)
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy("split").csv(out_dir)


def read_splits(
    spark: SparkSession, out_dir: str, spec: FleetSpec = DEFAULT_SPEC, single_precision: bool = False
) -> DataFrame:
    """The written rows; ``single_precision`` holds their fractional features as 4-byte floats."""
    rows = spark.read.options(**READ_OPTIONS).schema(split_schema(spec)).csv(out_dir)
    if single_precision:
        rows = rows.withColumns({f.name: F.col(f.name).cast("float") for f in rows.schema if f.dataType == T.DoubleType()})
    return rows


def split_counts(df: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per split, the feature job's report."""
    return splits.split_row_counts(df, spec)


def input_digest(spark: SparkSession, data_dir: str) -> str:
    """Tells states of the raw tables in ``data_dir`` apart, by their files' names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    seen = [files.load(f"{data_dir}/{name}.parquet").select("path", "length", "modificationTime") for name in INPUTS]
    parts = reduce(DataFrame.union, seen).select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    count, total = parts.agg(F.count("h"), F.sum("h")).first()
    return hashlib.sha1(f"{data_dir}|{count}|{total}".encode()).hexdigest()[:16]


def feature_splits(
    spark: SparkSession,
    data_dir: str,
    spec: FleetSpec = DEFAULT_SPEC,
    train_cutoff: str | None = TRAIN_CUTOFF,
    validate_cutoff: str | None = VALIDATE_CUTOFF,
    strict_ages: bool = False,
) -> DataFrame:
    """The written splits of ``data_dir``; a missing cutoff means the 70/15/15 fallback.

    With ``strict_ages``, component ages count earlier replacements only.

    A finished write is used again only for the same input files and cutoffs. The
    row counts are written last, so a write without them was interrupted and is redone.
    """
    settings = hashlib.sha1(repr((spec, train_cutoff, validate_cutoff, strict_ages)).encode()).hexdigest()[:12]
    out = work_dir(spark, f"splits/{input_digest(spark, data_dir)}-{settings}")
    columns = [f.name for f in split_schema(spec).fields]
    try:
        spark.read.json(f"{out}/row_counts")
    except AnalysisException:
        raw = load_tables(spark, data_dir)
        rows = labeled_splits(raw, train_cutoff, validate_cutoff, spec, strict_ages)
        write_splits(in_key_order(rows, raw["telemetry"], spec), f"{out}/rows", spec)
        split_counts(read_splits(spark, f"{out}/rows", spec), spec).coalesce(1).write.mode("overwrite").json(f"{out}/row_counts")
    return read_splits(spark, f"{out}/rows", spec).select(*columns)


def labeled_feature_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch feature job's output, read back from the written split folders."""
    return feature_splits(spark, data_dir)
