"""Retraining: caller's cutoffs and folders, approval, and models that another application loads."""

from __future__ import annotations

import dataclasses
import os
import subprocess
import sys
from pathlib import Path


from wearcast.plans import tables, training

PARAMS = dataclasses.replace(training.JOB_PARAMS, max_iter=2)

# Loads a saved model in an application of its own and counts test rows that score as the fitted model did.
OTHER_APPLICATION = """
import sys
from pyspark.sql import functions as F
from wearcast.operators.model import FailureModel
from wearcast.plans import feature_job, training
from wearcast.session import build_session
spark = build_session(master="local[2]", **{"spark.sql.shuffle.partitions": "2"})
folder = sys.argv[1]
columns = ["machineID", "datetime", "failure", "predicted_failure", *training.PROBA]
rows = feature_job.read_splits(spark, folder + "/splits", single_precision=True).where("split = 'test'")
scores = FailureModel.load(spark, folder + "/model").transform(rows).select(columns)
fitted = spark.read.parquet(folder + "/model/fitted_scores").select(columns)
print("rows", rows.count(), "equal", scores.join(fitted, columns, "left_semi").count())
"""


def test_saved_models_score_alike_in_another_application(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    times = [r.datetime for r in tables.labeled_features(spark, data_dir).select("datetime").sort("datetime").collect()]
    first, second, third = (str(times[len(times) * k // 10]) for k in (5, 6, 8))
    cutoffs = {"current": (first, second), "candidate": (second, third), "empty": ("2000-01-01 00:00:00", first)}
    out = {r.model: r for r in training.retrain_and_approve(spark, data_dir, str(tmp_path), cutoffs, PARAMS, single_precision=True).collect()}
    assert [out[m].approved for m in cutoffs].count(True) == 1 and not out["empty"].approved
    assert (out["empty"].train_rows, out["empty"].accuracy, out["empty"].macro_f1) == (0, None, None)
    assert out["current"].train_rows == sum(str(t) < first for t in times)
    assert {r.test_rows for r in out.values()} == {sum(str(t) >= third for t in times)}
    run = subprocess.run(
        [sys.executable, "-c", OTHER_APPLICATION, str(tmp_path / "candidate")],
        capture_output=True, text=True, timeout=240, cwd=Path(__file__).resolve().parents[1],
        env={k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))},
    )
    counts = run.stdout.split()
    assert counts[0] == "rows" and int(counts[1]) > 0 and counts[1] == counts[3], run.stderr[-2000:]


def test_approval_needs_test_rows(spark, data_root):
    late = {"current": ("2000-01-01 00:00:00", "2100-01-01 00:00:00"), "candidate": ("2000-01-01 00:00:00", "2100-01-01 00:00:00")}
    rows = training.retrain_and_approve(spark, os.path.join(data_root, "sf0.001"), cutoffs=late, params=PARAMS).collect()
    assert [(r.model, r.test_rows, r.macro_f1, r.approved) for r in rows] == [("current", 0, None, True), ("candidate", 0, None, False)]
