"""Scoring requests as they land.

Each micro-batch is parsed, rejected requests go to the rejects folder and the
accepted ones are scored with the saved model. Both outputs are written under
``batch=<id>`` with overwrite, so a batch replayed after a failure replaces its
own earlier partial output instead of duplicating it; the checkpoint records
committed batches, so a restart never replays them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.operators.model import FailureModel
from wearcast.plans.scoring import score_request_rows
from wearcast.sources import requests as rq
from wearcast.streaming.live import read_feed


def score_on_arrival(
    spark: SparkSession,
    landing: str,
    model: FailureModel,
    output: str,
    rejects: str,
    checkpoint: str,
    max_files: int | None = 1,
) -> DataFrame:
    """Scores every request file in ``landing`` not yet processed; returns all output so far."""
    feed = read_feed(spark, landing, "scoring_requests", max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rq.request_rejects(batch).write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        score_request_rows(batch, model).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    q = (
        feed.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(output).drop("batch")
