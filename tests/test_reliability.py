"""Reliability reports on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from wearcast.operators import reliability
from wearcast.operators.profiling import distribution_distance
from wearcast.spec import DEFAULT_SPEC as SPEC

START = dt.datetime(2023, 3, 1)
READING = "machineID long, datetime timestamp_ntz, volt double, rotate double, pressure double, vibration double"
FAILURE = "machineID long, datetime timestamp_ntz, failure string"
PREDICTION = ("machineID long, datetime timestamp_ntz, model_version string, scored_at timestamp_ntz, predicted_failure string, "
              + ", ".join(f"proba_{c} double" for c in SPEC.classes))


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def readings(spark, hours: int, machine: int = 1):
    rows = [(machine, START + dt.timedelta(hours=h), float(h % 7), float(h % 5), float(h % 3), float(h % 2)) for h in range(hours)]
    return spark.createDataFrame(rows, READING)


def test_survival_of_lives_2_failed_3_censored_5_failed(spark):
    telemetry = readings(spark, 24 * 12)
    maint = spark.createDataFrame(
        [(1, day(-3), "comp1"), (1, day(0), "comp1"), (1, day(2), "comp1"), (1, day(5), "comp1"), (1, day(5), "comp1"), (1, day(6), "Comp1")],
        "machineID long, datetime timestamp_ntz, comp string",
    )
    failures = spark.createDataFrame([(1, day(2), "comp1"), (1, day(10), "comp1")], FAILURE)
    machines = spark.createDataFrame([], "machineID long, model string, age int")
    rows = reliability.component_survival(telemetry, maint, failures, machines).orderBy("days").collect()
    assert [(r.model, r.component, r.days, r.at_risk, r.failed, round(r.survival, 6)) for r in rows] == [
        (None, "comp1", 2, 3, 1, 0.666667), (None, "comp1", 5, 1, 1, 0.0),
    ]


def test_lead_time_of_two_components_failing_together(spark):
    # The first full day of readings ends in the bucket labeled 24:00; ten buckets later is 51:00.
    failed = START + dt.timedelta(hours=51)
    failures = spark.createDataFrame([(1, failed, "comp2"), (1, failed, "comp1"), (1, failed, "comp1"), (2, failed, "comp3")], FAILURE)
    made = failed - dt.timedelta(hours=21)
    served = [(1, made, "v1", made, "comp2", 0.1, 0.6, 0.1, 0.1, 0.1)] * 2 + [(1, failed, "v1", failed, "comp1", 0.6, 0.1, 0.1, 0.1, 0.1)]
    out = reliability.failure_lead_time(readings(spark, 51), failures, spark.createDataFrame(served, PREDICTION))
    found = {(r.machineID, r.failure): (r.lead_hours, r.predictions_in_time, r.flagged) for r in out.collect()}
    assert found == {(1, "comp1"): (21.0, 1, False), (1, "comp2"): (0.0, 1, True), (2, "comp3"): (None, 0, False)}


def test_threshold_is_strict_and_nan_never_alarms(spark):
    rows = [(1, day(k), "v1", day(k), "none", 0.0, 0.0, 0.0, 0.0, p) for k, p in enumerate([0.29, float("nan"), 0.995, -0.0])]
    failures = spark.createDataFrame([(1, day(0), "comp1"), (1, day(0), "comp2"), (1, day(9), "comp1")], FAILURE)
    curve = {r.p: r for r in reliability.alarm_threshold_curve(spark.createDataFrame(rows, PREDICTION), failures).collect()}
    assert sorted(curve) == list(range(1, 100))
    assert [curve[p].alarms for p in (1, 29, 30, 99)] == [1, 1, 2, 2]
    assert [curve[p].caught for p in (1, 29, 30, 99)] == [0, 0, 1, 1]
    assert {r.failures for r in curve.values()} == {1} and {r.false_alarms for r in curve.values()} == {1}


@pytest.mark.parametrize("first, second, distance", [
    ([1.0, 2.0, 3.0, 4.0], [3.0, 4.0], 0.5), ([1.0, 2.0, 2.0], [1.0, 2.0, 2.0], 0.0), ([1.0, None], [5.0, 6.0], 1.0), ([None], [1.0], None),
])
def test_distribution_distance(spark, first, second, distance):
    rows = [("f", v, False) for v in first] + [("f", v, True) for v in second]
    row = distribution_distance(spark.createDataFrame(rows, "feature string, value double, sent boolean"), "feature", "value", "sent").first()
    assert row.distance == distance
    assert (row.a_rows, row.a_nulls) == (len(first) - first.count(None), first.count(None))
