"""Prepares a training corpus: from raw documents to shards in training order.

Each stage is a function of (spark, docs, data_dir); its result is written and read again
before the next one starts, so a lost executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.llm import decontamination, mixing, near_duplicates, quality, sharding
from wearcast.llm.queries import table
from wearcast.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; null and empty texts are judged too, repeated rows alike."""
    rules = quality.train(docs, table(spark, data_dir, "labels"), ~quality.held_out())
    return quality.score_quality(docs, rules, score="_chance").where(F.col("_chance") >= 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of each group of near duplicates, and every document without words."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is text of benchmark items, and cuts the passages out of all others.

    A cut document's ``n_chars``, if there is one, is counted anew. Null and empty texts stay, and
    repeated rows are treated alike.
    """
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = decontamination.find_contamination(rows, table(spark, data_dir, "benchmark"), keep=["row"]).where(~decontamination.contaminated())
    found = found.select("row.*", F.size("spans").alias("_cuts"), decontamination.without_spans(F.col("row.text"), F.col("spans")).alias("_left"))
    renewed = {"text": F.col("_left"), "n_chars": F.when(F.col("_cuts") > 0, F.length("_left").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*[renewed[c].alias(c) if c in renewed else c for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources get their weights, and sorts them in training order.

    A null or empty text is taken as often as its neighbours; a null source is one of its own.
    """
    return mixing.training_order(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of each document, and its slot there: documents read from files keep the order they were written in."""
    return sharding.assign_shards(docs, order=sharding.written_order() if docs.inputFiles() else None)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages, kept in the session's shared work folder."""
    docs = table(spark, data_dir, "documents")
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
