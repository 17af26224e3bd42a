"""What keeps the feature job's cost in step with its input."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from wearcast.operators.timeseries import HOUR, hourly_grid, with_trailing_frames
from wearcast.plans import feature_job
from wearcast.sources.raw import load_tables
from wearcast.spec import DEFAULT_SPEC as SPEC


def test_trailing_frames_equal_windows_across_batches(spark):
    # Two machines with a missing hour, a missing value and a machine without a name.
    hours = spark.range(400).select(F.when(F.col("id") < 150, 1).when(F.col("id") < 330, 2).cast("long").alias(SPEC.key), F.col("id").alias(HOUR)).where(f"{HOUR} != 40")
    signals = [F.when(F.col(HOUR) != 200 + 3 * i, F.rand(i) * 100).alias(s) for i, s in enumerate(SPEC.signals)]
    grid = hours.select("*", *signals, *[(F.col(HOUR) % (i + 2)).alias(c) for i, c in enumerate(SPEC.error_count_columns)]).localCheckpoint()
    w = Window.partitionBy(SPEC.key).orderBy(HOUR).rangeBetween(-23, 0)
    stats = [F.when(F.count(s).over(w) == 24, f(s).over(w)).alias(f"{s}_{kind}_24h") for s in SPEC.signals for kind, f in (("mean", F.avg), ("sd", F.stddev_samp))]
    counts = [F.when(F.count(F.lit(1)).over(w) == 24, F.sum(c).over(w)).alias(f"{c}_24h") for c in SPEC.error_count_columns]
    expected = grid.select("*", *stats, *counts)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = with_trailing_frames(grid).sort(HOUR).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected.sort(HOUR).collect()
    composite = grid.withColumn(SPEC.key, F.struct(F.lit(5).alias("request_id"), SPEC.key))
    assert [r[2:] for r in with_trailing_frames(composite).sort(HOUR).collect()] == [r[2:] for r in found]
    assert sum(r[f"{SPEC.signals[0]}_sd_24h"] is not None for r in found) > 100


def test_splits_are_worked_out_once_and_in_order(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(feature_job, "READINGS_PER_PART", 5000)
    raw = load_tables(spark, f"{data_root}/sf0.01")
    rows = feature_job.labeled_splits(raw).localCheckpoint()
    worked_out = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            worked_out.add(batch.num_rows)
            yield batch

    feature_job.write_splits(feature_job.in_key_order(rows.mapInArrow(count, rows.schema), raw["telemetry"]), str(tmp_path / "rows"))
    assert worked_out.value == rows.count()
    files = sorted((tmp_path / "rows" / "split=train").glob("*.csv"))
    keys = [tuple(line.split(",")[:2]) for f in files for line in f.read_text().splitlines()[1:]]
    keys = [(int(machine), time) for machine, time in keys]
    assert len(files) > 1 and keys == sorted(keys)


def test_readings_stay_spread_out_however_well_they_compress(spark, data_root):
    readings = load_tables(spark, f"{data_root}/sf0.001")["telemetry"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert with_trailing_frames(hourly_grid(readings), errors=False).rdd.getNumPartitions() == tasks
