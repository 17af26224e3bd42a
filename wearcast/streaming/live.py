"""Live jobs over feeds of readings and scoring requests: de-duplication and rejects.

Feeds are file sources (a folder that producers add Parquet files to). Every job
keeps its progress in a checkpoint folder, so a restarted query resumes after
the last committed micro-batch. Event times are zone-free timestamps; the
watermark needs a zoned timestamp, so each job derives ``_event_time`` with the
session pinned to UTC. The watermark delay is the lateness the job waits for:
rows later than that may be left out of time-windowed results, so it should
exceed the feed's worst delay (readings can arrive four days late).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearcast.sources import requests as rq
from wearcast.sources.raw import SCHEMAS
from wearcast.spec import DEFAULT_SPEC, FleetSpec

EVENT_TIME = "_event_time"
DEFAULT_LATENESS = "5 days"
#: Parts of a query's state for each core, and the fewest that a query gets.
PARTS_PER_CORE, FEWEST_PARTS = 2, 24
PARTITIONS = "spark.sql.shuffle.partitions"


def read_feed(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A streaming DataFrame over a folder of Parquet files of one table."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(path)


def with_event_time(df: DataFrame, lateness: str, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    return df.withColumn(EVENT_TIME, F.col(spec.time).cast(T.TimestampType())).withWatermark(
        EVENT_TIME, lateness
    )


def dedup_readings(readings: DataFrame, lateness: str = DEFAULT_LATENESS, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Drops re-sent readings: each distinct row once, values as sent.

    Rows are equal when all columns are (Spark's grouping treats NaN as equal to
    NaN and NULL as equal to NULL). The state of emitted rows is kept in the
    checkpoint until the watermark passes them, i.e. for the allowed lateness.
    """
    cols = [spec.time, spec.key, *spec.signals]
    return with_event_time(readings.select(*cols), lateness, spec).dropDuplicates([*cols, EVENT_TIME])


def request_rejects(requests: DataFrame) -> DataFrame:
    """Bad scoring requests as they arrive (stateless, so nothing is held back)."""
    return rq.request_rejects(requests)


@contextmanager
def few_state_parts(spark: SparkSession) -> Iterator[None]:
    """Live queries that run within keep their state in a few parts for each core.

    Every batch writes a file for each part of each state, however little has changed, so the
    session's partitions for large batch jobs would cost more than the work itself. A session with
    fewer partitions keeps them, and so does a query that goes on from its checkpoint.
    """
    usual = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(usual), max(FEWEST_PARTS, PARTS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, usual)


def run_to_parquet(df: DataFrame, output: str, checkpoint: str, mode: str = "append") -> None:
    """Runs a streaming query over everything available now, into a Parquet folder.

    The file sink and the checkpoint together give exactly-once output: a restart
    resumes from the last committed batch and never writes a batch twice.
    """
    writer = df.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    with few_state_parts(df.sparkSession):
        writer.outputMode(mode).trigger(availableNow=True).start().awaitTermination()
