"""Keeping the labeled feature table current while raw rows keep arriving.

Raw rows arrive as files in a folder for each table. A streaming query notices new files and
rebuilds only the days that they can change: from the day of the earliest row that depends on
them to the newest one. The table is partitioned by day, and dynamic partition overwrite
replaces those days alone, so all others keep their files.

The query's checkpoint knows which files have been merged. A run that is stopped repeats its
last batch, and since days are always rebuilt from the raw files, the result is the same.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wearcast.functions.columns import ntz_literal
from wearcast.operators import splits
from wearcast.plans import features
from wearcast.plans.feature_job import TRAIN_CUTOFF, VALIDATE_CUTOFF
from wearcast.session import materialize
from wearcast.sources.raw import SCHEMAS
from wearcast.spec import DEFAULT_SPEC, FleetSpec

FEEDS = ("telemetry", "errors", "maint", "failures")
DAY = "day"


def _stored(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def first_changed(new: DataFrame, stored: DataFrame | None, spec: FleetSpec = DEFAULT_SPEC) -> dt.datetime | None:
    """The time of the earliest feature row that the ``new`` raw rows (key and time) can change.

    A raw row changes feature rows of its machine from its own time on, and the labels of the
    seven rows before those, which look ahead to them.
    """
    start = materialize(new.filter(F.col(spec.time).isNotNull()).groupBy(spec.key).agg(F.min(spec.time).alias("_from")))
    first = start.agg(F.min("_from")).first()[0]
    if stored is None or first is None:
        return first
    before = stored.select(spec.key, spec.time).distinct().join(start, spec.key).filter(F.col(spec.time) < F.col("_from"))
    rank = F.row_number().over(Window.partitionBy(spec.key).orderBy(F.desc(spec.time)))
    earlier = before.withColumn("_rank", rank).filter(F.col("_rank") <= spec.horizon_steps).agg(F.min(spec.time)).first()[0]
    return min(first, earlier) if earlier else first


def refresh_features(
    spark: SparkSession, feeds: str, machines: DataFrame, table: str, checkpoint: str, max_files: int | None = None, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Merges all files that arrived below ``feeds`` since the last run into ``table``, and returns it.

    ``feeds`` has a folder of Parquet files for each of telemetry, errors, maint and failures.
    With ``max_files``, so many new files of each are merged at a time.
    """

    def arriving(name: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
        reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        return reader.parquet(f"{feeds}/{name}").select(spec.key, spec.time)

    def merge(new: DataFrame, _: int) -> None:
        changed = first_changed(new, _stored(spark, table), spec)
        if changed is None:
            return
        day = changed.replace(hour=0, minute=0, second=0, microsecond=0)
        raw = {name: spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", "true").parquet(f"{feeds}/{name}") for name in FEEDS}
        # A bucket reads back over its own hours and its trailing frames.
        since = F.col(spec.time) >= ntz_literal(day - dt.timedelta(hours=spec.frame_hours + spec.bucket_hours))
        rows = features.labeled_features(raw["telemetry"].filter(since), raw["errors"].filter(since), raw["maint"], machines, raw["failures"], spec)
        rows = rows.filter(F.col(spec.time) >= ntz_literal(day)).withColumn(DAY, F.to_date(spec.time))
        rows.repartition(DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table)

    arrivals = reduce(DataFrame.union, map(arriving, FEEDS))
    arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    found = _stored(spark, table)
    if found is None:
        empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in FEEDS}
        return features.labeled_features(empty["telemetry"], empty["errors"], empty["maint"], machines, empty["failures"], spec)
    return found.drop(DAY)


def with_splits(table: DataFrame, train_cutoff: str | None = TRAIN_CUTOFF, validate_cutoff: str | None = VALIDATE_CUTOFF, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """The feature table with its chronological split, as the feature job gives it."""
    return splits.chronological_split(table, train_cutoff, validate_cutoff, spec.time)
