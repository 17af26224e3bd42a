"""Stored results are used again only if they are whole and made from the same input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wearcast.operators import profiling
from wearcast.plans import feature_job


def test_splits_follow_their_input(spark, data_root, tmp_path):
    for name in feature_job.INPUTS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = feature_job.labeled_feature_splits(spark, str(tmp_path)).count()
    some = spark.read.parquet(f"{data_root}/sf0.001/telemetry.parquet").where("machineID % 2 = 0")
    some.write.mode("overwrite").parquet(f"{tmp_path}/telemetry.parquet")
    after = feature_job.labeled_feature_splits(spark, str(tmp_path))
    from wearcast.plans import tables

    assert 0 < after.count() == tables.labeled_features(spark, str(tmp_path)).count() < before


def test_interrupted_write_is_redone(spark, data_root, monkeypatch):
    whole = f"{data_root}/sf0.001"
    cutoffs = {"train_cutoff": "2023-05-01 00:00:00", "validate_cutoff": "2023-06-01 00:00:00"}
    write = feature_job.write_splits

    def interrupted(df, out, spec):
        write(df.limit(0), out, spec)
        raise RuntimeError("lost")

    monkeypatch.setattr(feature_job, "write_splits", interrupted)
    with pytest.raises(RuntimeError):
        feature_job.feature_splits(spark, whole, **cutoffs)
    monkeypatch.setattr(feature_job, "write_splits", write)
    assert feature_job.feature_splits(spark, whole, **cutoffs).count() > 0


def test_positions_and_quartiles_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(7)
        rows = profiling.with_global_position(df, ["x"]).collect()
        assert all(r["position"] == r["x"] + 1 for r in rows)
        q = profiling.exact_quantiles(df.select(F.lit("a").alias("g"), F.col("x").cast("double").alias("v")), "g", "v", [0.25, 0.5]).first()
        assert (q["n"], q["q0"], q["q1"]) == (5000, 1249.75, 2499.5)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
