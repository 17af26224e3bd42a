"""Hand-computed cases for the feature, label, split and metric rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearcast.operators import events, labels, metrics, splits, timeseries
from wearcast.operators.model import balanced_weights
from wearcast.sources import raw
from wearcast.spec import DEFAULT_SPEC as SPEC

T0 = dt.datetime(2020, 1, 1)


def telemetry(spark, rows):
    return spark.createDataFrame(rows, raw.TELEMETRY_SCHEMA)


def ramp(machine=1, skip=(), replace=None):
    out = []
    for h in range(30):
        if h in skip:
            continue
        t = T0 + dt.timedelta(hours=h)
        values = replace.get(h, [h]) if replace else [h]
        for v in values:
            out.append((t, machine, float(v), float(v), float(v), float(v)))
    return out


def feature_rows(df):
    return [
        (r["machineID"], r["datetime"], r["voltmean_3h"], r["voltsd_3h"], round(r["voltmean_24h"], 6), round(r["voltsd_24h"], 6))
        for r in df.orderBy("machineID", "datetime").collect()
    ]


def test_ramp_gives_three_buckets(spark):
    got = feature_rows(timeseries.telemetry_features(telemetry(spark, ramp())))
    assert got == [
        (1, dt.datetime(2020, 1, 2, 0), 22.0, 1.0, 11.5, 7.071068),
        (1, dt.datetime(2020, 1, 2, 3), 25.0, 1.0, 12.5, 7.071068),
        (1, dt.datetime(2020, 1, 2, 6), 28.0, 1.0, 15.5, 7.071068),
    ]


def test_gap_nulls_the_frames_spanning_it_and_leaves_other_machines(spark):
    got = feature_rows(timeseries.telemetry_features(telemetry(spark, ramp() + ramp(2, skip=(2,)))))
    assert [r for r in got if r[0] == 1] == feature_rows(timeseries.telemetry_features(telemetry(spark, ramp())))
    assert [(r[1], r[4]) for r in got if r[0] == 2] == [
        (dt.datetime(2020, 1, 2, 3), 14.5),
        (dt.datetime(2020, 1, 2, 6), 15.5),
    ]


def test_two_readings_in_one_hour_average_and_repeats_count_once(spark):
    base = feature_rows(timeseries.telemetry_features(telemetry(spark, ramp())))
    split = ramp(replace={h: [h] for h in range(30)} | {22: [20, 24]})
    # an exact repeat of a row must not change anything either
    repeated = split + [split[5]]
    assert feature_rows(timeseries.telemetry_features(telemetry(spark, repeated))) == base
    hourly = timeseries.hourly_readings(telemetry(spark, repeated)).filter(
        F.col("datetime") == T0 + dt.timedelta(hours=22)
    ).collect()[0]
    assert hourly["volt"] == 22.0 and hourly["n_readings"] == 2


def test_nan_counts_as_null(spark):
    rows = ramp()
    t, m, *_ = rows[3]
    rows[3] = (t, m, float("nan"), 3.0, 3.0, 3.0)
    hourly = timeseries.hourly_readings(telemetry(spark, rows)).filter(F.col("datetime") == t).collect()[0]
    assert hourly["volt"] is None and hourly["rotate"] == 3.0


def test_error_counts_on_the_ramp(spark):
    errs = spark.createDataFrame(
        [
            (T0, 1, "error1"),
            (T0 + dt.timedelta(hours=24), 1, "error1"),
            (T0 + dt.timedelta(hours=24), 1, "error1"),
            (T0 + dt.timedelta(hours=2, minutes=30), 1, "error2"),
            (T0 + dt.timedelta(hours=5), 1, "ERROR1"),
            (T0 + dt.timedelta(hours=6), 1, None),
        ],
        raw.ERRORS_SCHEMA,
    )
    got = events.error_count_features(telemetry(spark, ramp()), errs).orderBy("datetime").collect()
    assert [r["error1count"] for r in got] == [1, 2, 2]
    assert all(r[f"error{i}count"] == 0 for r in got for i in range(2, 6))


def test_component_ages(spark):
    maint = spark.createDataFrame(
        [
            (dt.datetime(2014, 12, 13, 6), 1, "comp1"),
            (dt.datetime(2014, 6, 1, 6), 1, "comp2"),
            (dt.datetime(2014, 7, 31, 6), 1, "comp3"),
            (dt.datetime(2014, 7, 16, 6), 1, "comp4"),
            (dt.datetime(2014, 7, 16, 6), 1, "comp4"),
            (dt.datetime(2015, 1, 4, 12), 2, "comp1"),
            (dt.datetime(2015, 1, 4, 9), 1, "Comp1"),
        ],
        raw.MAINT_SCHEMA,
    )
    pts = spark.createDataFrame(
        [(1, dt.datetime(2015, 1, 4, 9)), (1, dt.datetime(2015, 1, 4, 12)), (2, dt.datetime(2015, 1, 4, 12)), (2, dt.datetime(2015, 1, 4, 9))],
        "machineID long, datetime timestamp_ntz",
    )
    got = {
        (r["machineID"], r["datetime"].hour): (r["comp1"], r["comp2"], r["comp3"], r["comp4"])
        for r in events.with_component_ages(pts, maint).collect()
    }
    assert got[(1, 9)] == (22.125, 217.125, 157.125, 172.125)
    assert got[(1, 12)] == (22.25, 217.25, 157.25, 172.25)
    assert got[(2, 12)] == (0.0, None, None, None)
    assert got[(2, 9)] == (None, None, None, None)


def test_labels_look_seven_rows_ahead(spark):
    start = dt.datetime(2023, 5, 1, 3)
    feats = spark.createDataFrame(
        [(m, start + dt.timedelta(hours=3 * i), float(i)) for m in (1, 2) for i in range(10)],
        "machineID long, datetime timestamp_ntz, x double",
    )
    t9 = start + dt.timedelta(hours=27)
    fails = spark.createDataFrame(
        [(t9, 1, "comp2"), (t9, 1, "comp1"), (t9, 1, "comp1")], raw.FAILURES_SCHEMA
    )
    got = labels.label_with_failures(feats, fails).filter("machineID = 1").orderBy("datetime", "failure").collect()
    assert [r["failure"] for r in got] == ["none"] * 2 + ["comp1"] * 7 + ["comp1", "comp2"]
    other = labels.label_with_failures(feats, fails).filter("machineID = 2").collect()
    assert {r["failure"] for r in other} == {"none"} and len(other) == 10


@pytest.mark.parametrize("n,expected", [(10, (7, 1, 2)), (90, (62, 14, 14))])
def test_fallback_split_by_rows(spark, n, expected):
    df = spark.createDataFrame(
        [(i, dt.datetime(2023, 1, 1) + dt.timedelta(hours=i)) for i in range(n)],
        "machineID long, datetime timestamp_ntz",
    )
    got = {r["split"]: r["count"] for r in splits.fallback_split(df).groupBy("split").count().collect()}
    assert (got.get("train", 0), got.get("validate", 0), got.get("test", 0)) == expected


def test_fallback_ties_go_to_the_later_split(spark):
    times = [dt.datetime(2023, 1, 1)] * 6 + [dt.datetime(2023, 1, 2)] * 4
    df = spark.createDataFrame(list(enumerate(times)), "machineID long, datetime timestamp_ntz")
    row = splits.fallback_cutoffs(df).collect()[0]
    assert row["c1"] == dt.datetime(2023, 1, 2) and row["n_rows"] == 10
    got = {r["split"]: r["count"] for r in splits.fallback_split(df).groupBy("split").count().collect()}
    assert got == {"train": 6, "test": 4}


def confusion(spark, labels_=("a", "b", "c"), matrix=((5, 1, 0), (1, 2, 0), (1, 0, 0))):
    rows = []
    for i, t in enumerate(labels_):
        for j, p in enumerate(labels_):
            rows += [("g", t, p)] * matrix[i][j]
    df = spark.createDataFrame(rows, "g string, truth string, predicted_failure string")
    return metrics.confusion_counts(df, ["g"])


def by_label(df, col):
    return {r["label"]: round(r[col], 6) for r in df.collect()}


def test_metrics_hand_case(spark):
    c = confusion(spark)
    lab = ["a", "b", "c"]
    pcm = metrics.per_class_metrics(c, ["g"], lab)
    assert by_label(pcm, "precision") == {"a": 0.714286, "b": 0.666667, "c": 0.0}
    assert by_label(pcm, "recall") == {"a": 0.833333, "b": 0.666667, "c": 0.0}
    assert by_label(pcm, "f1") == {"a": 0.769231, "b": 0.666667, "c": 0.0}
    s = metrics.multiclass_summary(c, ["g"], lab).collect()[0]
    assert (round(s["accuracy"], 6), round(s["macro_precision"], 6), round(s["macro_recall"], 6), round(s["macro_f1"], 6)) == (
        0.7, 0.460317, 0.5, 0.478632,
    )
    mm = metrics.micro_metrics(c, ["g"], lab).collect()[0]
    assert round(mm["micro_f1"], 6) == 0.7 and round(mm["average_accuracy"], 6) == 0.8
    k = metrics.cohen_kappa(c, ["g"], lab).collect()[0]
    assert round(k["expected_accuracy"], 6) == 0.51 and round(k["kappa"], 6) == 0.387755
    mb = {r["label"]: (round(r["accuracy"], 6), round(r["precision"], 6), r["recall"], round(r["f1"], 6)) for r in metrics.majority_baseline(c, ["g"], lab).collect()}
    assert mb["a"] == (0.6, 0.6, 1.0, 0.75) and mb["b"] == (0.0, 0.0, 0.0, 0.0)
    assert by_label(metrics.uniform_baseline(c, ["g"], lab), "f1") == {"a": 0.428571, "b": 0.315789, "c": 0.153846}
    assert set(by_label(metrics.weighted_baseline(c, ["g"], lab), "accuracy").values()) == {0.46}
    table = metrics.metric_table(c, ["g"], lab)
    assert table.count() == 23 * 3
    assert {r["metric"] for r in table.collect()} == set(metrics.METRIC_NAMES)


def test_unseen_label_changes_only_the_full_table_macro_f1(spark):
    c = confusion(spark)
    lab = ["a", "b", "c", "d"]
    s = metrics.multiclass_summary(c, ["g"], lab).collect()[0]
    assert round(s["macro_f1"], 6) == 0.478632
    t = metrics.metric_table(c, ["g"], lab).filter("metric = 'macro F1'").collect()
    assert {round(r["value"], 6) for r in t} == {0.358974}


def test_balanced_weights(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 3 + [("c",)], "failure string")
    got = {r["label"]: round(r["weight"], 6) for r in balanced_weights(df).collect()}
    assert got == {"a": 0.555556, "b": 1.111111, "c": 3.333333}


def test_confusion_matrix_keeps_zero_cells(spark):
    cm = metrics.confusion_matrix(confusion(spark), ["g"], ["a", "b", "c"])
    assert cm.count() == 9 and sum(r["n"] for r in cm.collect()) == 10


def test_truth_window_is_nearest_failure_within_horizon(spark):
    T = dt.datetime(2023, 3, 1, 3)
    preds = spark.createDataFrame(
        [(T, 1, "v1", T, "none", 1.0, 0.0, 0.0, 0.0, 0.0), (T, 1, "v1", T, "none", 1.0, 0.0, 0.0, 0.0, 0.0),
         (T + dt.timedelta(hours=3), 1, "v1", T, "none", 1.0, 0.0, 0.0, 0.0, 0.0),
         (T, 2, "v1", T, "comp1", 0.0, 1.0, 0.0, 0.0, 0.0)],
        raw.PREDICTIONS_SCHEMA,
    )
    fails = spark.createDataFrame(
        [(T + dt.timedelta(hours=21), 1, "comp3"), (T + dt.timedelta(hours=21), 1, "comp2"),
         (T + dt.timedelta(hours=25), 2, "comp1")],
        raw.FAILURES_SCHEMA,
    )
    got = {(r["machineID"], r["datetime"]): r["truth"] for r in metrics.served_prediction_truth(preds, fails).collect()}
    assert got == {(1, T): "comp2", (1, T + dt.timedelta(hours=3)): "comp2", (2, T): "none"}
