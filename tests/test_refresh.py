"""Refresh by day: equals the batch table, survives a stop, and leaves unaffected days alone."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from wearcast.plans import features, refresh
from wearcast.sources.raw import load_tables


def _files(table: Path) -> dict[str, set[str]]:
    return {day.name: {f.name for f in day.glob("*.parquet")} for day in table.glob("day=*")}


def test_increments_equal_the_batch_table(spark, data_root, tmp_path, monkeypatch):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    newest = features.labeled_features_from(t).agg(F.max("datetime")).first()[0]
    cuts = [newest - dt.timedelta(days=d) for d in (30, 15)]
    feeds, table, checkpoint = tmp_path / "feeds", tmp_path / "table", str(tmp_path / "checkpoint")

    def arrive(since, until) -> None:
        for name in refresh.FEEDS:
            rows = t[name].coalesce(1)
            rows = rows if since is None else rows.where(F.col("datetime") >= since)
            (rows if until is None else rows.where(F.col("datetime") < until)).write.mode("append").parquet(str(feeds / name))

    run = lambda: refresh.refresh_features(spark, str(feeds), t["machines"], str(table), checkpoint)

    def same() -> None:
        got = run()
        seen = {name: spark.read.schema(t[name].schema).parquet(str(feeds / name)) for name in refresh.FEEDS}
        want = features.labeled_features(seen["telemetry"], seen["errors"], seen["maint"], t["machines"], seen["failures"]).select(got.columns)
        got, want = Counter(got.collect()), Counter(want.collect())
        assert got == want and got

    arrive(None, cuts[0])
    same()
    before = _files(table)
    same()
    assert _files(table) == before  # nothing new

    arrive(cuts[0], cuts[1])
    built = features.labeled_features
    with monkeypatch.context() as m:
        m.setattr(features, "labeled_features", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    assert features.labeled_features is built
    same()
    after = _files(table)
    old = [day for day in before if day < f"day={(cuts[0] - dt.timedelta(days=15)).date()}"]
    assert old and all(after[day] == before[day] for day in old) and after != before

    arrive(cuts[1], None)
    same()


def test_what_new_rows_can_change(spark):
    at = lambda d, h=0: dt.datetime(2023, 3, d, h)
    schema = "machineID long, datetime timestamp_ntz"
    stored = spark.createDataFrame([(1, at(5, h)) for h in range(0, 24, 3)] + [(2, at(1)), (2, at(9))], schema)
    new = lambda *rows: spark.createDataFrame(list(rows), schema)
    assert refresh.first_changed(new((1, at(6))), stored) == at(5, 3)
    assert refresh.first_changed(new((2, at(9))), stored) == at(1)
    assert refresh.first_changed(new((3, at(7)), (3, None)), stored) == at(7)
    assert refresh.first_changed(new((3, None)), stored) is None and refresh.first_changed(new((1, at(2))), None) == at(2)
