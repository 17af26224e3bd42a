"""Live jobs: stream equals batch on closed buckets, restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from wearcast.operators import events as ev
from wearcast.operators import timeseries
from wearcast.plans.features import assembled_features
from wearcast.sources.raw import ERRORS_SCHEMA, TELEMETRY_SCHEMA, load_tables
from wearcast.streaming import features as closed
from wearcast.streaming import live

T0 = dt.datetime(2023, 2, 1)


def readings(n_hours=60, machines=(1, 2)):
    rows = []
    for m in machines:
        for h in range(n_hours):
            t = T0 + dt.timedelta(hours=h)
            rows.append((t, m, float(h + m), float(2 * h), float(h % 5), float(m)))
            if h == 3:
                rows.append((t, m, float("nan"), None, 1.0, 1.0))
            if h % 7 == 0:
                rows.append((t, m, float(h + m), float(2 * h), float(h % 5), float(m)))  # re-sent copy
    return rows


def land(spark, rows, schema, folder, parts):
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(folder)


def test_state_has_few_parts_in_a_session_for_large_jobs(spark, tmp_path):
    feed, usual = str(tmp_path / "feed"), spark.conf.get(live.PARTITIONS)
    land(spark, readings(5), TELEMETRY_SCHEMA, feed, 1)
    most = max(live.FEWEST_PARTS, live.PARTS_PER_CORE * spark.sparkContext.defaultParallelism)
    try:
        for name, wanted, parts in (("large", most + 20, most), ("small", 3, 3)):
            spark.conf.set(live.PARTITIONS, wanted)
            live.run_to_parquet(live.dedup_readings(live.read_feed(spark, feed, "telemetry")), str(tmp_path / name), str(tmp_path / f"{name}-ck"))
            assert len([d for d in os.listdir(tmp_path / f"{name}-ck" / "state" / "0") if d.isdigit()]) == parts
            assert spark.conf.get(live.PARTITIONS) == str(wanted)
    finally:
        spark.conf.set(live.PARTITIONS, usual)


def test_dedup_stream_equals_batch_distinct_and_survives_restart(spark, tmp_path):
    rows = readings()
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, rows[: len(rows) // 2], TELEMETRY_SCHEMA, feed, 2)
    q = live.dedup_readings(live.read_feed(spark, feed, "telemetry", 1)).drop(live.EVENT_TIME)
    live.run_to_parquet(q, out, ck)
    # a re-sent copy with NaN must match its earlier copy
    rows = rows + [rows[0]]
    land(spark, rows[len(rows) // 2:], TELEMETRY_SCHEMA, feed, 2)
    q = live.dedup_readings(live.read_feed(spark, feed, "telemetry", 1)).drop(live.EVENT_TIME)
    live.run_to_parquet(q, out, ck)  # a restart resumes after the committed batches
    got = spark.read.parquet(out)
    want = spark.createDataFrame(rows, TELEMETRY_SCHEMA).dropDuplicates()
    assert got.columns == ["datetime", "machineID", "volt", "rotate", "pressure", "vibration"]
    assert got.count() == want.count() == len(set(rows))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def rounded(df, cols):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.select(*cols).collect())


def test_stream_bucket_statistics_equal_batch_across_a_restart(spark, tmp_path):
    # rows arrive in time order across machines, as a live feed would deliver them
    rows = sorted(readings(n_hours=200), key=lambda r: (r[0], r[1]))
    feed = str(tmp_path / "feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    half = len(rows) // 2
    land(spark, rows[:half], TELEMETRY_SCHEMA, feed, 3)
    first = closed.stream_bucket_statistics(spark, feed, out, ck, "6 hours")
    n_first = first.count()
    land(spark, rows[half:], TELEMETRY_SCHEMA, feed, 3)
    got = closed.stream_bucket_statistics(spark, feed, out, ck, "6 hours", drain=True)
    batch = timeseries.bucket_statistics(timeseries.hourly_grid(spark.createDataFrame(rows, TELEMETRY_SCHEMA)))
    assert 0 < n_first < got.count()
    assert got.count() == got.select("machineID", "datetime").distinct().count()
    assert rounded(got, batch.columns) == rounded(batch, batch.columns)


def test_stream_error_counts_per_hour(spark, tmp_path):
    rows = [(T0 + dt.timedelta(minutes=20 * i), 1, ["error1", "error2", "ERROR1", None][i % 4]) for i in range(60)]
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    land(spark, rows, ERRORS_SCHEMA, feed, 3)
    got = closed.stream_error_counts(spark, feed, out, ck, "2 hours", drain=True)
    byhour = {r["hour"]: (r["error1count"], r["error2count"]) for r in got.collect()}
    assert byhour[T0] == (1, 1) and len(byhour) == 20
    total = ev.error_counts_per_hour(spark.createDataFrame(rows, ERRORS_SCHEMA)).agg(F.sum("error1count"), F.sum("error2count")).collect()[0]
    assert (sum(v[0] for v in byhour.values()), sum(v[1] for v in byhour.values())) == (total[0], total[1])


def by_arrival(df, first, last, parts, folder):
    """Adds the share of rows from ``first`` to ``last`` (0 to 1), in the table's own order, as files."""
    rows = df.coalesce(1).collect()
    land(df.sparkSession, rows[int(first * len(rows)):int(last * len(rows))], df.schema, folder, parts)


@pytest.mark.parametrize("reading_files, error_files", [(2, 5), (5, 1)])
def test_live_features_equal_batch_however_feeds_are_cut(spark, data_root, tmp_path, reading_files, error_files):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    readings, errors, out, ck = (str(tmp_path / n) for n in ("readings", "errors", "out", "ck"))

    def run(drain):
        return closed.stream_features(spark, readings, errors, t["maint"], t["machines"], out, ck, drain=drain)

    def same(got, want):
        got = got.select(*want.columns)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    # The files keep the order of arrival, late rows included.
    by_arrival(t["telemetry"], 0, 0.6, reading_files, readings)
    by_arrival(t["errors"], 0, 0.6, error_files, errors)
    first = run(drain=True)
    same(run(drain=True), first)  # nothing new
    by_arrival(t["telemetry"], 0.6, 1, reading_files, readings)
    by_arrival(t["errors"], 0.6, 1, error_files, errors)
    want = assembled_features(t["telemetry"], t["errors"], t["maint"], t["machines"])
    closed_only = run(drain=False).select(*want.columns)
    assert closed_only.count() > 0 and closed_only.exceptAll(want).count() == 0
    same(run(drain=True), want)


def test_a_stopped_query_goes_on_where_it_was(spark, tmp_path):
    rows = sorted(readings(n_hours=100), key=lambda r: (r[0], r[1]))
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    land(spark, rows[:200], TELEMETRY_SCHEMA, feed, 3)
    run = lambda: closed.stream_bucket_statistics(spark, feed, out, ck, "6 hours", drain=True)
    run()
    # Made up for the test: a file that can't be read stops the query between two batches.
    broken = tmp_path / "feed" / "broken.parquet"
    broken.write_bytes(b"no parquet")
    with pytest.raises(StreamingQueryException):
        run()
    spark.createDataFrame(rows[200:], TELEMETRY_SCHEMA).toPandas().to_parquet(broken, coerce_timestamps="us")
    batch = timeseries.bucket_statistics(timeseries.hourly_grid(spark.createDataFrame(rows, TELEMETRY_SCHEMA)))
    assert rounded(run(), batch.columns) == rounded(batch, batch.columns)


def test_empty_feed_gives_an_empty_table(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    spark.createDataFrame([], ERRORS_SCHEMA).write.parquet(feed)
    got = closed.stream_error_counts(spark, feed, out, ck, drain=True)
    assert got.count() == 0 and got.columns[:2] == ["machineID", "hour"]
