"""Batch scoring of raw files and of scoring requests with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators.model import FailureModel
from wearcast.plans.features import assembled_features
from wearcast.plans.requests import raw_request_features, spread_requests
from wearcast.session import materialize
from wearcast.sources import requests as rq
from wearcast.sources.raw import load_tables, read_table
from wearcast.spec import DEFAULT_SPEC as SPEC

PROBA = [f"proba_{c}" for c in SPEC.classes]
RAW_INPUTS = ("telemetry", "errors", "maint", "machines")


def score_request_rows(requests: DataFrame, model: FailureModel) -> DataFrame:
    """Predictions for every feature row of every accepted request.

    Raw-mode requests are featurised from their own rows; aggregated ones are
    aligned to the model's feature order. ``position`` is NULL for raw mode.
    """
    raw = raw_request_features(requests).withColumn("position", F.lit(None).cast("int"))
    agg = rq.features_from_aggregated_requests(requests, model.feature_order)
    keys = ["request_id", "position", SPEC.key, SPEC.time]
    both = raw.select(*keys, *model.feature_order).unionByName(agg.select(*keys, *model.feature_order))
    return model.transform(both).select(*keys, "predicted_failure", *PROBA)


def score_requests(requests: DataFrame, model: FailureModel, rejects_dir: str | None = None) -> DataFrame:
    """The scoring service as a batch job; rejected requests optionally written with reasons."""
    if rejects_dir:
        rq.request_rejects(requests).write.mode("overwrite").parquet(rejects_dir)
    return score_request_rows(requests, model)


def score_raw_files(
    spark: SparkSession,
    input_dir: str,
    model: FailureModel,
    output_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Reads raw files (CSV or Parquet), builds unlabeled features, scores, writes by date.

    Dates already present in the output are overwritten, not appended to, so
    scoring the same files twice leaves one copy of each prediction. Returns the
    predictions of this input; other dates stay in the output folder untouched.
    """
    if fmt == "parquet":
        t = load_tables(spark, input_dir, RAW_INPUTS)
    else:
        t = {name: read_table(spark, f"{input_dir.rstrip('/')}/{name}.{fmt}", name, fmt) for name in RAW_INPUTS}
    feats = assembled_features(t["telemetry"], t["errors"], t["maint"], t["machines"])
    scored = model.transform(feats.select(SPEC.key, SPEC.time, *model.feature_order)).select(
        SPEC.key, SPEC.time, F.to_date(SPEC.time).alias("date"), "predicted_failure", *PROBA
    )
    scored = materialize(scored)
    dates = [r["date"] for r in scored.select("date").distinct().collect()]
    (
        scored.repartitionByRange("date", SPEC.key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(output_dir)
    )
    written = spark.read.schema(scored.schema).parquet(output_dir).filter(F.col("date").isin(dates))
    return written.select(SPEC.key, SPEC.time, "date", "predicted_failure", *PROBA)


def requests_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_requests(load_tables(spark, data_dir, ("scoring_requests",))["scoring_requests"])
