"""Readers and writers: declared schemas, split folders, quality report."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wearcast.plans import feature_job, ingest
from wearcast.sources import raw


def test_schema_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "errors.parquet")
    spark.createDataFrame([(dt.datetime(2023, 1, 1), "7", "error1")], "datetime timestamp_ntz, machineID string, errorID string").write.parquet(path)
    with pytest.raises(raw.SchemaMismatch):
        raw.read_table(spark, path, "errors")


def test_csv_and_parquet_read_alike(spark, tmp_path):
    rows = [(dt.datetime(2023, 1, 1, 1, 0, 0, 5), 7, "error1"), (dt.datetime(2023, 1, 1, 2), 8, None)]
    df = spark.createDataFrame(rows, raw.ERRORS_SCHEMA)
    df.write.options(header="true", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(str(tmp_path / "errors.csv"))
    back = raw.read_table(spark, str(tmp_path / "errors.csv"), "errors", "csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_split_folders_round_trip(spark, data_root, tmp_path):
    tables = raw.load_tables(spark, os.path.join(data_root, "sf0.001"))
    df = feature_job.labeled_splits(tables)
    out = str(tmp_path / "splits")
    feature_job.write_splits(df, out)
    assert sorted(p for p in os.listdir(out) if p.startswith("split=")) == ["split=test", "split=train", "split=validate"]
    back = feature_job.read_splits(spark, out).select(*df.columns)
    assert back.schema == df.select(*df.columns).schema or [f.dataType for f in back.schema] == [f.dataType for f in df.schema]
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # each folder holds its rows in machine, then time order
    train_files = sorted(os.listdir(os.path.join(out, "split=train")))
    parts = [f for f in train_files if f.startswith("part-")]
    keys = []
    for p in parts:
        keys += [(r["machineID"], r["datetime"]) for r in spark.read.options(header="true", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").schema(feature_job.split_schema()).csv(os.path.join(out, "split=train", p)).select("machineID", "datetime").collect()]
    assert keys == sorted(keys)


def test_quarantine_and_counts_partition_the_input(spark, data_root):
    tables = raw.load_tables(spark, os.path.join(data_root, "odd"))
    counts = {r["table_name"]: r for r in ingest.ingest_counts(tables).collect()}
    q = ingest.quarantine_rows(tables)
    for name, r in counts.items():
        assert r["rows_read"] == r["rows_valid"] + r["rows_quarantined"]
        assert q.filter(F.col("table_name") == name).count() == r["rows_quarantined"]
    assert counts["telemetry"]["rows_quarantined"] == 0
    assert {r["reason"] for r in q.collect()} <= {"null_code", "unknown_code"}


def test_quality_report_counts(spark):
    t = dt.datetime(2023, 1, 1, 5)
    rows = [(t, 1, 1.0, 2.0, 3.0, 4.0)] * 3 + [
        (t, 1, 1.5, 2.0, 3.0, 4.0),
        (t + dt.timedelta(minutes=7), 1, float("nan"), None, 0.0, 9999.0),
        (t + dt.timedelta(hours=3), 1, 1.0, 1.0, 1.0, 1.0),
        (t + dt.timedelta(days=1, hours=-4), 1, 1.0, 1.0, 1.0, 1.0),
    ]
    got = {r["day"]: r for r in ingest.telemetry_quality(spark.createDataFrame(rows, raw.TELEMETRY_SCHEMA)).collect()}
    r = got[dt.date(2023, 1, 1)]
    assert (r["n_rows"], r["n_distinct"], r["n_conflicting"], r["n_off_hour"], r["n_incomplete"]) == (6, 4, 1, 1, 1)
    # the machine reads from 05:00 on day one to 01:00 on day two: hours 05..23 of
    # day one lie in that span and 17 of them hold no reading
    assert (r["n_grid_hours"], r["missing_hours"]) == (2, 17)
    r2 = got[dt.date(2023, 1, 2)]
    assert (r2["n_rows"], r2["n_grid_hours"], r2["missing_hours"]) == (1, 1, 1)
