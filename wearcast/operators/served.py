"""Served models against what happened: calibration, versions side by side, and machines nobody watches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import hour_index, hours_to_time
from wearcast.operators.metrics import served_prediction_truth
from wearcast.operators.timeseries import BUCKET, bucket_features, hourly_grid, with_trailing_signal_stats
from wearcast.spec import DEFAULT_SPEC, FleetSpec

MILLION = 1_000_000


def _chances(spec: FleetSpec) -> list[str]:
    return [f"proba_{c}" for c in spec.classes]


def probability_calibration(predictions: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """How often each class really follows at each tenth of probability, for each served model version.

    Probabilities count in whole millionths, so that a border such as 0.3 falls into the tenth
    above it; 1 belongs to the last tenth. NaN and values outside 0 to 1 are left out. A class
    whose observed_share is far below its mean_probability is announced too surely.
    """
    truth = served_prediction_truth(predictions, failures, spec, keep=_chances(spec))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.when(F.col(f"proba_{c}").between(-1.0, 2.0), F.round(F.col(f"proba_{c}") * MILLION).cast("int")).alias("p")) for c in spec.classes]))
    rows = truth.select("model_version", "truth", each.alias("_of")).where(F.col("_of.p").between(0, MILLION))
    tenth = F.least(F.floor(F.col("_of.p") / (MILLION // 10)) + 1, F.lit(10)).cast("int")
    return rows.groupBy("model_version", F.col("_of.label").alias("label"), tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg("_of.p") / MILLION).alias("mean_probability"),
        F.avg((F.col("truth") == F.col("_of.label")).cast("int")).alias("observed_share"),
    )


def compare_versions(predictions: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Every two served model versions on the machines and times that both have scored, by true class.

    A version is surer than the other where it gives the truth a higher probability; NaN is
    below every number. Counting machines beside rows shows whether a lead comes from a few
    machines. Repeated predictions count once. A machine and time has one entry for each version
    that scored it, so forming pairs there stays small.
    """
    truth = served_prediction_truth(predictions, failures, spec, keep=_chances(spec))
    chance = F.coalesce(*[F.when(F.col("truth") == c, F.col(f"proba_{c}")) for c in spec.classes])
    chance = F.when(F.isnan(chance), F.lit(float("-inf"))).otherwise(chance)
    scored = F.struct("model_version", (F.col("predicted_failure") == F.col("truth")).alias("right"), chance.alias("chance"))
    buckets = truth.groupBy(spec.key, spec.time, "truth").agg(F.sort_array(F.collect_list(scored)).alias("_by"))
    later = lambda a, i: F.transform(F.slice("_by", i + 2, F.size("_by")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = buckets.select(spec.key, "truth", F.explode(F.flatten(F.transform("_by", later))).alias("_p")).select(spec.key, "truth", "_p.*")
    a, b = F.col("a.right"), F.col("b.right")
    counts = {
        "rows": F.lit(True), "both_right": a & b, "only_a_right": a & ~b, "only_b_right": ~a & b, "both_wrong": ~a & ~b,
        "a_surer": F.col("a.chance") > F.col("b.chance"), "b_surer": F.col("b.chance") > F.col("a.chance"),
    }
    of_pair = [F.col("a.model_version").alias("version_a"), F.col("b.model_version").alias("version_b")]
    machines = pairs.groupBy(*of_pair, F.col("truth").alias("label"), spec.key).agg(*[F.count_if(hit).alias(name) for name, hit in counts.items()])
    labels = F.explode(F.array(*map(F.lit, spec.classes)))
    found = machines.groupBy("version_a", "version_b", "label").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.count_if(F.col("a_surer") > F.col("b_surer")).alias("a_better_machines"),
        F.count_if(F.col("b_surer") > F.col("a_surer")).alias("b_better_machines"),
    )
    # Classes that no common row has get zeros.
    every = found.select("version_a", "version_b").distinct().select("*", labels.alias("label"))
    return every.join(found, ["version_a", "version_b", "label"], "left").fillna(0)


def unwatched_spans(telemetry: DataFrame, failures: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Runs of buckets in which a machine has no sensor features, and the failures that fall into them.

    A machine's buckets reach from its first reading to its last. started and ended are a run's
    first and last bucket label, buckets their number, silent_buckets those without any reading,
    and failures the different failures from started to ended. Buckets without readings are never
    made: a run is what lies between two watched buckets, so a long silence costs one row.
    """
    b = spec.bucket_hours
    feats = bucket_features(with_trailing_signal_stats(hourly_grid(telemetry, spec), spec), spec)
    watched = F.forall(F.array(*spec.sensor_features), lambda x: x.isNotNull())
    feats = feats.select(spec.key, hour_index(spec.time).alias(BUCKET), watched.alias("_watched"))
    in_time = Window.partitionBy(spec.key).orderBy(BUCKET)
    # A stretch is a watched bucket and the buckets after it that have readings but no features.
    stretches = feats.withColumn("_stretch", F.count_if("_watched").over(in_time)).groupBy(spec.key, "_stretch").agg(
        F.max(F.when(F.col("_watched"), F.col(BUCKET))).alias("_from"), F.count_if(~F.col("_watched")).alias("_heard"),
        F.min(BUCKET).alias("_first"), F.max(BUCKET).alias("_last"),
    )
    following = F.lead("_from").over(Window.partitionBy(spec.key).orderBy("_stretch"))
    runs = stretches.select(
        spec.key, "_heard", F.coalesce(F.col("_from") + b, F.col("_first")).alias("_start"), F.coalesce(following - b, F.col("_last")).alias("_end")
    ).where(F.col("_start") <= F.col("_end"))
    runs = runs.select(
        spec.key, hours_to_time(F.col("_start")).alias(spec.time),
        F.struct(
            hours_to_time(F.col("_start")).alias("started"), hours_to_time(F.col("_end")).alias("ended"),
            F.floor((F.col("_end") - F.col("_start")) / b + 1).alias("buckets"), "_heard",
        ).alias("_run"),
    )
    # Failures and runs meet in one timeline for each machine: the latest run that has started is the only one that can hold a failure.
    events = failures.select(spec.key, spec.time, spec.label).distinct().withColumn("_failure", F.lit(True))
    latest = F.last("_run", ignorenulls=True).over(Window.partitionBy(spec.key).orderBy(spec.time).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = runs.unionByName(events, allowMissingColumns=True).withColumn("_run", latest).where("_run IS NOT NULL")
    counted = timeline.groupBy(spec.key, "_run").agg(F.count_if(F.col("_failure") & (F.col(spec.time) <= F.col("_run.ended"))).alias("failures"))
    return counted.select(
        spec.key, "_run.started", "_run.ended", "_run.buckets", (F.col("_run.buckets") - F.col("_run._heard")).alias("silent_buckets"), "failures"
    )
