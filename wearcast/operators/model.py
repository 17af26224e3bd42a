"""Failure classifier: encoding, balanced weights, boosted trees, scoring, persistence.

The trees are those of :mod:`wearcast.operators.boosting`. Their input is one array of numbers:
a 0/1 entry for each machine model seen in training, then the numeric features, with missing
values filled from the training rows. Encoding is a column expression, so scoring a row needs
nothing but that row, and the fitted model is saved with its encoding and feature order.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearcast.operators import boosting
from wearcast.operators.boosting import BoostParams, Ensemble
from wearcast.session import materialize
from wearcast.spec import DEFAULT_SPEC, FleetSpec

FEATURES = "features"

def _session() -> SparkSession:
    # The active session is per thread; fits started from worker threads share the
    # one session of the application.
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def class_vocabulary(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-NULL values (a small vocabulary, collected to the driver)."""
    rows = df.select(column).filter(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def label_encoding(df: DataFrame, classes: list[str], spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``label_index`` (position in the sorted classes, NULL if unseen) and ``decoded``."""
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(spec.label))
    index = F.when(idx > 0, (idx - 1).cast("int"))
    decoded = F.when(index.isNotNull(), F.element_at(F.array(*[F.lit(c) for c in classes]), index + 1))
    return df.withColumn("label_index", index).withColumn("decoded", decoded)


def balanced_weights(train: DataFrame, spec: FleetSpec = DEFAULT_SPEC) -> DataFrame:
    """Per class: rows and weight n / (k * n_c); the weights of all rows sum to n."""
    counts = train.groupBy(F.col(spec.label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy()
    # One row per class: the unpartitioned window runs over k rows only.
    return counts.select(
        "label",
        F.col("rows").cast("long").alias("rows"),
        (F.sum("rows").over(every) / (F.count(F.lit(1)).over(every) * F.col("rows"))).alias("weight"),
    )


def feature_vector(
    df: DataFrame, vocabulary: list[str], spec: FleetSpec = DEFAULT_SPEC
) -> DataFrame:
    """Adds ``features`` as an array: one-hot model (vocabulary order), then 26 numerics, NULL kept."""
    onehot = [
        F.when(F.col("model") == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in vocabulary
    ]
    nums = [F.col(c).cast("double") for c in spec.numeric_features]
    return df.withColumn("vocabulary", F.array(*[F.lit(v) for v in vocabulary])).withColumn(
        FEATURES, F.array(*onehot, *nums)
    )


@dataclass
class Encoding:
    """How feature columns become numbers; learned from one fit's training rows."""

    vocabulary: list[str]
    #: What a missing numeric feature counts as.
    fill: dict[str, float]

    def column(self, spec: FleetSpec) -> Column:
        return encoded(F.array(*map(F.lit, self.vocabulary)).cast("array<string>"), F.array(*[F.lit(self.fill[c]) for c in spec.numeric_features]), spec)


def encoded(vocabulary: Column, fill: Column, spec: FleetSpec = DEFAULT_SPEC) -> Column:
    """The features as one array: an entry for each known machine model, then the numbers with ``fill`` where missing."""
    onehot = F.transform(vocabulary, lambda v: F.coalesce((F.col("model") == v).cast("double"), F.lit(0.0)))
    nums = F.array(*[F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in spec.numeric_features])
    return F.concat(onehot, F.zip_with(nums, fill, lambda x, other: F.coalesce(x, other)))


@dataclass
class FailureModel:
    """A fitted multiclass failure classifier."""

    classes: list[str]
    feature_order: list[str]
    encoding: Encoding
    ensemble: Ensemble
    params: dict = field(default_factory=dict)
    spec: FleetSpec = DEFAULT_SPEC

    @property
    def vector_names(self) -> list[str]:
        """What each entry of the feature array is called; a category's entries share its name."""
        indicators = ["model" if self.params.get("categorical") else f"model_{v}" for v in self.encoding.vocabulary]
        return indicators + list(self.spec.numeric_features)

    def transform(self, df: DataFrame, output_classes: list[str] | None = None) -> DataFrame:
        """Adds ``predicted_failure`` and one ``proba_<class>`` per class; rows are scored alone."""
        out_classes = output_classes or list(self.spec.classes)
        ensemble = self.ensemble

        @F.arrow_udf("array<double>")
        def chances(features: pa.Array) -> pa.Array:
            found = boosting.probabilities(ensemble.scores(boosting.matrix(features)))
            ends = np.arange(0, found.size + 1, len(found), dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.ascontiguousarray(found.T).ravel())

        scored = df.withColumn("_chances", chances(self.encoding.column(self.spec)))
        place = {c: i for i, c in enumerate(self.classes)}
        scored = scored.select(*df.columns, *[(F.col("_chances")[place[c]] if c in place else F.lit(0.0)).alias(f"proba_{c}") for c in out_classes])
        # argmax, first in class order on ties
        best = F.lit(None).cast("string")
        best_p = F.lit(-1.0)
        for c in out_classes:
            p = F.col(f"proba_{c}")
            best = F.when(p > best_p, F.lit(c)).otherwise(best)
            best_p = F.greatest(best_p, p)
        return scored.withColumn("predicted_failure", best)

    def save(self, path: str) -> None:
        """Writes the trees, a row for each, and beside them the encoding and the feature order."""
        spark = _session()
        parts = self.ensemble.parts()
        places = np.indices(parts[0].shape[:3]).reshape(3, -1).astype(np.int32)
        lists = [pa.array(list(part.reshape(-1, part.shape[-1]))) for part in parts]
        trees = pa.table([*map(pa.array, places), *lists], names=[*TREE_PLACE, *TREE_PARTS])
        spark.createDataFrame(trees).write.mode("overwrite").parquet(f"{path}/trees")
        contract = {
            "classes": self.classes,
            "feature_order": self.feature_order,
            "vocabulary": self.encoding.vocabulary,
            "imputation": self.encoding.fill,
            "params": self.params,
        }
        spark.createDataFrame([(json.dumps(contract),)], "contract string").coalesce(1).write.mode("overwrite").text(f"{path}/contract")

    @staticmethod
    def load(spark: SparkSession, path: str, spec: FleetSpec = DEFAULT_SPEC) -> FailureModel:
        contract = json.loads(spark.read.text(f"{path}/contract").collect()[0][0])
        trees = spark.read.parquet(f"{path}/trees").toArrow().sort_by([(c, "ascending") for c in TREE_PLACE])
        shape = [trees.column(c)[-1].as_py() + 1 for c in TREE_PLACE]
        parts = [trees.column(c).combine_chunks().flatten().to_numpy().reshape(*shape, -1) for c in TREE_PARTS]
        return FailureModel(
            contract["classes"], contract["feature_order"], Encoding(contract["vocabulary"], contract["imputation"]), Ensemble(*parts),
            contract.get("params", {}), spec,
        )


TREE_PLACE = ("round", "member", "class")
TREE_PARTS = ("feature", "threshold", "gain", "value")


def _encodings(train: DataFrame, spec: FleetSpec) -> dict[int, Encoding]:
    """For each fit: its machine models, and the mean of each number; a component never replaced counts as -1 days."""
    means = [F.avg(F.nanvl(F.col(c).cast("double"), F.lit(None))).alias(c) for c in spec.numeric_features]
    rows = train.groupBy("fit").agg(F.sort_array(F.collect_set("model")).alias("model"), *means).collect()
    return {r["fit"]: Encoding(r["model"], {c: -1.0 if c in spec.components or r[c] is None else r[c] for c in spec.numeric_features}) for r in rows}


def fit_classifiers(
    train: DataFrame,
    params: dict[int, BoostParams],
    validation: DataFrame | None = None,
    patience: int = 100,
    spec: FleetSpec = DEFAULT_SPEC,
) -> dict[int, tuple[FailureModel, list[float]]]:
    """Fits one classifier for each value of the column ``fit``, all in the same Spark jobs.

    A fit with ``validation`` rows keeps the round with the least validation log loss and stops
    ``patience`` rounds after it; the losses come with the model. Validation rows of a class that
    no training row has are not measured. Rows without a label take no part.
    """
    spark = train.sparkSession
    train = materialize(train.select("fit", *spec.feature_names, spec.label).where(F.col(spec.label).isNotNull()))
    classes, encodings = class_vocabulary(train, spec.label), _encodings(train, spec)
    if not encodings:
        return {}
    # One row for each fit.
    learned = [(fit, e.vocabulary, [e.fill[c] for c in spec.numeric_features]) for fit, e in encodings.items()]
    learned = F.broadcast(spark.createDataFrame(learned, "fit int, _vocabulary array<string>, _fill array<double>"))
    features = encoded(F.col("_vocabulary"), F.col("_fill"), spec)
    label = F.array_position(F.array(*map(F.lit, classes)), F.col(spec.label)).cast("int") - 1
    # A few class rows for each fit, so the weights are broadcast.
    counts = train.groupBy("fit", spec.label).count()
    share = Window.partitionBy("fit")
    balanced = F.sum("count").over(share) / (F.count(F.lit(1)).over(share) * F.col("count"))
    uniform = [fit for fit in encodings if not params[fit].balanced]
    weights = counts.select("fit", spec.label, F.when(F.col("fit").isin(uniform), 1.0).otherwise(balanced).alias("weight"))
    rows = train.join(F.broadcast(weights), ["fit", spec.label]).join(learned, "fit").select("fit", label.alias("label"), "weight", features.alias(FEATURES))
    if validation is not None:
        known = validation.where(F.col(spec.label).isin(classes))
        validation = known.join(learned, "fit").select("fit", label.alias("label"), features.alias(FEATURES))
    fits = boosting.boost(rows, len(classes), params, validation, patience)
    return {
        fit: (FailureModel(classes, list(spec.feature_names), encodings[fit], f.ensemble, asdict(params[fit]) | {"best_rounds": f.best}, spec), f.losses)
        for fit, f in fits.items()
    }


def fit_failure_classifier(train: DataFrame, params: BoostParams | None = None, spec: FleetSpec = DEFAULT_SPEC) -> FailureModel:
    """Fits the classifier on labeled training rows, with all its rounds."""
    return fit_classifiers(train.withColumn("fit", F.lit(0)), {0: params or BoostParams()}, spec=spec)[0][0]


EARLY_STOP_PARAMS = BoostParams(max_iter=4000, step_size=0.03, max_leaves=63, feature_subset="all", balanced=False, categorical=True, exact_sums=False)


def fit_with_early_stopping(
    train: DataFrame,
    validation: DataFrame,
    params: BoostParams | None = None,
    max_rounds: int = 4000,
    patience: int = 100,
    spec: FleetSpec = DEFAULT_SPEC,
) -> tuple[FailureModel, int, list[float]]:
    """The classifier as it was at its best round, that round's number, and the validation loss of each round measured."""
    params = replace(params or EARLY_STOP_PARAMS, max_iter=max_rounds)
    fit = F.lit(0).alias("fit")
    model, losses = fit_classifiers(train.select("*", fit), {0: params}, validation.select("*", fit), patience, spec)[0]
    return model, model.params["best_rounds"], losses


def feature_importances(model: FailureModel, path: str) -> DataFrame:
    """Total gain and number of splits of each input feature, over the trees saved below ``path``."""
    spark = _session()
    splits = spark.read.parquet(f"{path}/trees").select(F.explode(F.arrays_zip("feature", "gain")).alias("split")).select("split.*")
    per = splits.where("gain > 0").groupBy(F.col("feature").alias("_fi")).agg(F.sum("gain").alias("gain"), F.count(F.lit(1)).alias("split"))
    catalog = spark.createDataFrame(list(enumerate(model.vector_names)), "_fi long, feature string")
    return catalog.join(F.broadcast(per), "_fi", "left").groupBy("feature").agg(
        F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"), F.coalesce(F.sum("split"), F.lit(0)).alias("split")
    )


def mean_importance(importances: DataFrame, n_models: int) -> DataFrame:
    """Sum of each feature's gain over the models divided by the number of models."""
    return (
        importances.groupBy("feature")
        .agg((F.sum("gain") / F.lit(float(n_models))).alias("gain_mean"))
        .orderBy(F.desc("gain_mean"), F.asc("feature"))
    )
