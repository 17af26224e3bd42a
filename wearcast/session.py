"""Session helpers: a configured session for jobs and a shared work folder.

Intermediate tables that are read several times (the training table, fold
tables) are cut from their lineage with ``DataFrame.checkpoint`` into the folder
the cluster names in ``spark.checkpoint.dir``. The library never invents a local
folder: when no checkpoint folder is configured it falls back to a persisted
copy, which Spark recomputes from lineage if an executor is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "wearcast", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution, UTC time and the web UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job outputs below the shared checkpoint folder."""
    base = spark.conf.get("spark.wearcast.workDir", None) or checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or spark.wearcast.workDir"
        )
    return f"{base.rstrip('/')}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once for repeated use, cutting lineage when a checkpoint folder exists."""
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def dealt_out(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` hashed by the columns into as many partitions as the session's shuffles have.

    Readings compress well but are sorted and grouped at full size. Without a number, Spark joins
    partitions by their compressed size, until a task's rows no longer fit in its memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
