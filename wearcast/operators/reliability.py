"""Reliability reports: warnings before failures, service lists, component lives, drift.

Failures, replacements and alarms are sparse beside the readings, so they are made to
meet them by equal keys: a failure names the hours or time blocks before it, and rows
join on those. No range join and no pair expansion beyond one block is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, hour_index, nan_to_null
from wearcast.operators.events import counted_replacements, with_component_ages
from wearcast.operators.labels import distinct_failures, warning_rows
from wearcast.operators.metrics import served_prediction_truth
from wearcast.operators.timeseries import hourly_readings, telemetry_features
from wearcast.spec import DEFAULT_SPEC, FleetSpec

#: Hours before a failure that count as a warning: seven steps of three hours.
WARNING_HOURS = 21


def rows_before(events: DataFrame, rows: DataFrame, hours: int, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Pairs each event with its machine's rows of the last ``hours`` hours, both ends included.

    The event's time becomes ``event_time``. Time is cut into blocks of ``hours``, so the
    rows an event needs lie in its own block and the one before.
    """
    def block(t: str):
        return F.floor(epoch_micros(t) / F.lit(hours * MICROS_PER_HOUR))

    marks = events.withColumnRenamed(spec.time, "event_time").withColumn(
        "_block", F.explode(F.array(block("event_time") - 1, block("event_time")))
    )
    earliest = F.timestamp_add("HOUR", F.lit(-hours), F.col("event_time"))
    return (
        rows.withColumn("_block", block(spec.time))
        .join(marks, [spec.key, "_block"])
        .where(F.col(spec.time).between(earliest, F.col("event_time")))
        .drop("_block")
    )


def alarm_threshold_curve(predictions: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Alarms, false alarms and failures caught if ``proba_none`` below p % raises an alarm.

    One row per model version and p from 1 to 99. Each row is reduced to the lowest p at
    which it is an alarm, so one pass over the predictions serves every threshold. NaN
    and NULL are never alarms. Components that fail together are one failure.
    """
    x = F.col("proba_none")
    # p / 100 isn't exact in binary, so the neighbours of the rounded percentage are compared too.
    p = F.floor(x * 100)
    lowest = F.when(x < p / 100, p).when(x < (p + 1) / 100, p + 1).otherwise(p + 2)
    level = F.when(x.isNull() | F.isnan(x), 100).otherwise(F.greatest(F.lit(1), F.least(F.lit(100), lowest))).alias("level")

    judged = served_prediction_truth(predictions, failures, spec, keep=["proba_none"])
    alarms = judged.groupBy("model_version", level).agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count_if(F.col("truth") == spec.no_failure).alias("false_alarms"),
        F.lit(0).alias("failures"),
    )
    served = predictions.select(spec.key, spec.time, "model_version", level)
    caught = (
        rows_before(failures.select(spec.key, spec.time).distinct(), served, WARNING_HOURS, spec)
        .groupBy("model_version", spec.key, "event_time")
        .agg(F.min("level").alias("level"))
        .groupBy("model_version", "level")
        .agg(F.lit(0).alias("alarms"), F.lit(0).alias("false_alarms"), F.count(F.lit(1)).alias("failures"))
    )
    # At most 100 levels a version from here on.
    steps = alarms.unionByName(caught).withColumn("p", F.explode(F.sequence(F.lit(1), F.lit(99))))
    reached = F.col("level") <= F.col("p")
    return steps.groupBy("model_version", "p").agg(
        *[F.sum(F.when(reached, F.col(c)).otherwise(0)).alias(c) for c in ("alarms", "false_alarms")],
        F.sum("failures").alias("failures"),
        F.sum(F.when(reached, F.col("failures")).otherwise(0)).alias("caught"),
    )


def failure_lead_time(
    telemetry: DataFrame, failures: DataFrame, predictions: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """For each distinct failure, hours from its earliest warning row, and whether it was predicted in time.

    Warning rows are the feature rows that take their label from the failure; one that
    labels none has a NULL lead. A prediction is in time if it was made for the 21 hours
    before the failure and scored before it.
    """
    keys = [spec.key, spec.time, "failure"]
    events = distinct_failures(failures, spec)
    warned = (
        warning_rows(telemetry_features(telemetry, spec).select(spec.key, spec.time), failures, spec)
        .groupBy(spec.key, F.col("failed_at").alias(spec.time), "failure")
        .agg(F.min(spec.time).alias("_first"))
    )
    served = (
        rows_before(events, predictions.select(spec.key, spec.time, "model_version", "scored_at", "predicted_failure"), WARNING_HOURS, spec)
        .where(F.col("scored_at") < F.col("event_time"))
        .groupBy(spec.key, F.col("event_time"), "failure")
        .agg(
            F.count_distinct(F.struct(spec.time, "model_version")).alias("_served"),
            F.max(F.col("predicted_failure") == F.col("failure")).alias("_flagged"),
        )
        .withColumnRenamed("event_time", spec.time)
    )
    lead = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col(spec.time)) / F.lit(float(MICROS_PER_HOUR))
    return events.join(warned, keys, "left").join(served, keys, "left").select(
        *keys,
        lead.alias("lead_hours"),
        F.coalesce("_served", F.lit(0)).cast("long").alias("predictions_in_time"),
        F.coalesce("_flagged", F.lit(False)).alias("flagged"),
    )


def maintenance_worklist(
    predictions: DataFrame, maint: DataFrame, machines: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per day, the machines with an alarm, ranked by the probability of their most certain one.

    Ties go to the latest time, then the last model version; NaN ranks below every
    number. A day's ranking holds one row per machine, so its size is bounded by the fleet.
    """
    probability = F.coalesce(*[F.when(F.col("predicted_failure") == c, F.col(f"proba_{c}")) for c in spec.components])
    alarm = F.struct(
        nan_to_null(probability).alias("certainty"), F.col(spec.time), F.col("model_version"),
        F.col("predicted_failure").alias("component"), probability.alias("probability"),
    )
    best = (
        predictions.where(F.col("predicted_failure").isin(list(spec.components)))
        .groupBy(F.to_date(spec.time).alias("day"), spec.key)
        .agg(F.max(alarm).alias("_best"))
        .select("day", spec.key, "_best.*")
    )
    aged = with_component_ages(best, maint, spec).join(machines.select(spec.key, "model", "age"), spec.key, "left")
    by_certainty = Window.partitionBy("day").orderBy(F.desc_nulls_last("certainty"), F.asc(spec.key))
    return aged.select(
        "day", spec.key, F.row_number().over(by_certainty).alias("rank"), spec.time, "model_version", "component", "probability",
        F.coalesce(*[F.when(F.col("component") == c, F.col(c)) for c in spec.components]).alias("component_age"),
        "model", "age",
    )


def component_survival(
    telemetry: DataFrame, maint: DataFrame, failures: DataFrame, machines: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Kaplan-Meier survival of each component by machine model, in full days of service.

    A life runs from a replacement, once the machine sends readings, to the component's
    next failure or replacement; lives that don't end in a failure are censored, at the
    latest at the machine's last reading. One row per length at which a life failed.
    """
    part = [spec.key, "component"]
    observed = telemetry.groupBy(spec.key).agg(F.min(spec.time).alias("_from"), F.max(spec.time).alias("_until"))
    replaced = counted_replacements(maint, spec).select(
        spec.key, F.col("comp").alias("component"), spec.time, F.lit(True).alias("replaced"), F.lit(False).alias("failed")
    )
    failed = failures.where(F.col("failure").isin(list(spec.components))).select(
        spec.key, F.col("failure").alias("component"), spec.time, F.lit(False).alias("replaced"), F.lit(True).alias("failed")
    )
    events = replaced.unionByName(failed).groupBy(*part, spec.time).agg(F.max("replaced").alias("replaced"), F.max("failed").alias("failed"))
    in_time = Window.partitionBy(*part).orderBy(spec.time)
    lives = (
        events.withColumn("_end", F.lead(spec.time).over(in_time))
        .withColumn("_failed", F.coalesce(F.lead("failed").over(in_time), F.lit(False)))
        .where("replaced")
        .join(observed, spec.key)
        .where(F.col(spec.time) >= F.col("_from"))
        .withColumn("_end", F.coalesce("_end", "_until"))
        .where(F.col("_end") > F.col(spec.time))
        .join(machines.select(spec.key, "model"), spec.key, "left")
    )
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col(spec.time), F.col("_end")) / F.lit(MICROS_PER_DAY)).cast("int")
    lengths = lives.groupBy("model", "component", days.alias("days")).agg(
        F.count(F.lit(1)).alias("_lives"), F.count_if("_failed").alias("failed")
    )
    # One row per length in days from here on.
    group = Window.partitionBy("model", "component")
    at_risk = lengths.withColumn("at_risk", F.sum("_lives").over(group.orderBy(F.desc("days")))).where("failed > 0")
    survival = F.product(1 - F.col("failed") / F.col("at_risk")).over(group.orderBy("days"))
    return at_risk.select("model", "component", "days", "at_risk", "failed", survival.alias("survival"))


def feature_drift_by_month(
    telemetry: DataFrame, machines: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Monthly count, mean and deviation of each signal per machine model, overall and before failures.

    An hour counts as before a failure if one follows within 21 hours, or at it. Machines
    missing from the dimension form the group with a NULL model.
    """
    at = epoch_micros(spec.time) / F.lit(MICROS_PER_HOUR)
    warned = failures.select(
        spec.key, F.explode(F.sequence(F.ceil(at) - WARNING_HOURS, F.floor(at))).alias("_hour")
    ).distinct().withColumn("_warned", F.lit(True))
    hours = (
        hourly_readings(telemetry, spec)
        .withColumn("_hour", hour_index(spec.time))
        .join(warned, [spec.key, "_hour"], "left")
        .join(machines.select(spec.key, "model"), spec.key, "left")
    )

    def summary(value):
        return [F.count(value), F.avg(value), F.stddev_samp(value)]

    stats = hours.groupBy("model", F.trunc(F.to_date(spec.time), "month").alias("month")).agg(
        *[
            stat.alias(f"_{s}_{k}")
            for s in spec.signals
            for k, stat in enumerate(summary(F.col(s)) + summary(F.when(F.col("_warned"), F.col(s))))
        ]
    )
    names = ("n", "mean", "sd", "pre_failure_n", "pre_failure_mean", "pre_failure_sd")
    per_signal = [F.struct(F.lit(s).alias("signal"), *[F.col(f"_{s}_{k}").alias(n) for k, n in enumerate(names)]) for s in spec.signals]
    return stats.select("model", "month", F.inline(F.array(*per_signal)))
