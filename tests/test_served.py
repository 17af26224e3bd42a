"""Calibration, unwatched machines, frames on the fleet's axis and strict ages: hand cases."""

from __future__ import annotations

import datetime as dt

import pytest

from wearcast.operators import events, served
from wearcast.plans.features import fleet_axis_features
from wearcast.sources import raw

MONDAY = dt.datetime(2023, 5, 1)


def hours(n):
    return MONDAY + dt.timedelta(hours=n)


def readings(spark, given):
    """One reading for each machine and hour; every signal reads the hour's number."""
    rows = [(hours(h), m, *[float(h)] * 4) for m, of in given.items() for h in of]
    return spark.createDataFrame(rows, "datetime timestamp_ntz, machineID long, volt double, rotate double, pressure double, vibration double").select(
        *[f.name for f in raw.TELEMETRY_SCHEMA]
    )


def event_rows(spark, rows, code):
    return spark.createDataFrame(rows, f"machineID long, datetime timestamp_ntz, {code} string")


def test_frames_reach_across_hours_in_which_the_whole_fleet_rests(spark):
    # Machine 1 misses hour 10 with all others; machine 2 also misses hour 12 alone.
    given = {1: [h for h in range(28) if h != 10], 2: [h for h in range(28) if h not in (10, 12)]}
    errors = event_rows(spark, [(1, hours(0), "error1"), (1, hours(5), "error1"), (1, hours(10), "error1")], "errorID")
    out = {(r.machineID, r.datetime): r for r in fleet_axis_features(readings(spark, given), errors).collect()}
    assert set(out) == {(1, hours(27))}
    found = out[1, hours(27)]
    assert found.voltmean_24h == pytest.approx(12.083333, abs=1e-6)
    # The error at hour 10 has no reading to stand beside.
    assert found.error1count == 2


def test_a_silence_of_any_length_costs_one_step_of_its_hours(spark):
    # The second day of readings is a thousand days later, in another block of the axis.
    given = {1: [*range(12), *range(24_000, 24_015)]}
    out = fleet_axis_features(readings(spark, given), event_rows(spark, [], "errorID")).orderBy("datetime").collect()
    # Each bucket shows its first full frame.
    frames = {hours(24_012): range(0, 12), hours(24_015): range(1, 12)}
    assert {r.datetime for r in out} == set(frames)
    for r in out:
        late = 24 - len(frames[r.datetime])
        assert r.voltmean_24h == pytest.approx((sum(frames[r.datetime]) + sum(range(24_000, 24_000 + late))) / 24)


def test_strict_ages_leave_out_repairs_at_the_row_s_own_time(spark):
    day = dt.timedelta(days=1)
    repairs = event_rows(spark, [(1, MONDAY, "comp1"), (1, MONDAY + 10 * day, "comp1")], "comp")
    points = spark.createDataFrame([(1, MONDAY), (1, MONDAY + 10 * day), (1, MONDAY + 11 * day)], "machineID long, datetime timestamp_ntz")
    ages = lambda strict: [r.comp1 for r in events.with_component_ages(points, repairs, strict=strict).orderBy("datetime").collect()]
    assert ages(False) == [0.0, 0.0, 1.0]
    assert ages(True) == [None, 10.0, 1.0]


def test_unwatched_spans(spark):
    failures = [(1, hours(21), "comp1"), (1, hours(21), "comp1"), (1, hours(22), "comp1"), (1, hours(40), "comp2"), (2, hours(40), "comp2")]
    telemetry = readings(spark, {1: [h for h in range(48) if h != 30]})
    found = served.unwatched_spans(telemetry.union(telemetry), event_rows(spark, failures, "failure")).orderBy("started").collect()
    assert [tuple(r)[1:] for r in found] == [(hours(3), hours(21), 7, 0, 1), (hours(33), hours(48), 6, 0, 1)]
    # Three silent days within one run.
    telemetry = readings(spark, {1: [*range(6), *range(78, 81)]})
    assert [tuple(r)[3:] for r in served.unwatched_spans(telemetry, event_rows(spark, [], "failure")).collect()] == [(27, 24, 0)]


def test_calibration_puts_borders_into_the_tenth_above(spark):
    chances = [0.1, 0.15, 0.19, 0.2, float("nan"), 1.0, -0.1]
    rows = [(hours(24 * k), 1, "v", "none", p, 0.0, 0.0, 0.0, 0.0) for k, p in enumerate(chances)]
    names = "datetime timestamp_ntz, machineID long, model_version string, predicted_failure string, proba_comp1 double, proba_comp2 double, proba_comp3 double, proba_comp4 double, proba_none double"
    predictions = spark.createDataFrame(rows + rows, names)
    found = served.probability_calibration(predictions, event_rows(spark, [(1, hours(2), "comp1")], "failure"))
    found = {r.tenth: (r.rows, round(r.mean_probability, 6), round(r.observed_share, 6)) for r in found.where("label = 'comp1'").collect()}
    assert found == {2: (3, 0.146667, 0.333333), 3: (1, 0.2, 0.0), 10: (1, 1.0, 0.0)}
