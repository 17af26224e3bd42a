"""Training, scoring and backtesting jobs.

The registered jobs train with :data:`JOB_PARAMS` and keep the fitted model in the
shared work folder (below ``spark.checkpoint.dir``), keyed by the data folder and
the settings, so the jobs that need a model (prediction, importances, round trip,
batch and request scoring) train it once and load it afterwards.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wearcast.functions.columns import ntz_literal
from wearcast.operators import metrics, model as M, splits
from wearcast.operators.model import BoostParams, FailureModel
from wearcast.plans import feature_job, scoring, tables
from wearcast.session import materialize, work_dir
from wearcast.spec import DEFAULT_SPEC as SPEC

# The production classifier: 300 rounds at rate 0.05, trees of up to 64 leaves,
# 0.8 of the features per tree, balanced class weights, seed 42. Leaves need this much
# evidence because a class may have few failures; see compare_boosting_settings.
JOB_PARAMS = BoostParams(max_iter=300, step_size=0.05, max_depth=6, feature_subset="0.8", seed=42, l2=10.0, exact_sums=False)
#: Settings worth comparing: from leaves that trust few rows to cautious and shallow ones.
CANDIDATES = {
    "plain": replace(JOB_PARAMS, l2=0.0),
    "production": JOB_PARAMS,
    "large leaves": replace(JOB_PARAMS, min_instances_per_node=50),
    "shallow": replace(JOB_PARAMS, max_depth=4),
}
# Early stopping: at most 4000 rounds at rate 0.03, up to 63 leaves, unweighted, the
# machine model as a category, patience 100.
PATIENCE = 100
#: Train and validate cutoffs of the model in service and of the one with a month more of data.
RETRAINING = {"current": ("2023-08-01 00:00:00", "2023-09-01 00:00:00"), "candidate": ("2023-09-01 00:00:00", "2023-10-01 00:00:00")}
PROBA = [f"proba_{c}" for c in SPEC.classes]


def split_features(spark: SparkSession, data_dir: str, strict_ages: bool = False) -> DataFrame:
    """Labeled features with their chronological split, as the feature job wrote them."""
    return feature_job.feature_splits(spark, data_dir, strict_ages=strict_ages)


def _model_path(spark: SparkSession, data_dir: str, params: BoostParams, strict_ages: bool) -> str:
    made_from = feature_job.input_digest(spark, data_dir)
    key = hashlib.sha1(f"{made_from}|{dataclasses.asdict(params)}|{strict_ages}".encode()).hexdigest()[:16]
    return work_dir(spark, f"models/{key}")


def train_on_splits(split_rows: DataFrame, path: str, params: BoostParams = JOB_PARAMS) -> None:
    """Fits the classifier on the train rows and saves it below ``path``, replacing a model there.

    ``split_rows`` may come from any folder that :func:`feature_job.read_splits` reads. The
    fitted model's scores of the test rows are kept beside it, so a later application can
    check that the model it loads still gives them.
    """
    model = M.fit_failure_classifier(split_rows.filter(F.col("split") == "train"), params)
    test = split_rows.filter(F.col("split") == "test")
    model.transform(test).select(SPEC.key, SPEC.time, SPEC.label, "predicted_failure", *PROBA).write.mode("overwrite").parquet(
        f"{path}/fitted_scores"
    )
    model.save(path)


def trained_model(
    spark: SparkSession, data_dir: str, params: BoostParams = JOB_PARAMS, strict_ages: bool = False
) -> tuple[FailureModel, str]:
    """The model trained on the train split of ``data_dir``; fitted once, then loaded."""
    path = _model_path(spark, data_dir, params, strict_ages)
    try:
        return FailureModel.load(spark, path), path
    except AnalysisException:
        pass
    train_on_splits(split_features(spark, data_dir, strict_ages), path, params)
    return FailureModel.load(spark, path), path


def _scored(model: FailureModel, rows: DataFrame, keys: list[str]) -> DataFrame:
    return model.transform(rows).select(
        *keys, F.col(SPEC.label).alias("true_failure"), "predicted_failure", *PROBA
    )


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index of every labeled row in the sorted train labels, and back."""
    sp = split_features(spark, data_dir).select(SPEC.key, SPEC.time, SPEC.label, "split")
    classes = M.class_vocabulary(sp.filter(F.col("split") == "train"), SPEC.label)
    return M.label_encoding(sp, classes)


def feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric vector the classifier sees: one-hot model, then 26 numeric features."""
    sp = split_features(spark, data_dir)
    vocab = M.class_vocabulary(sp.filter(F.col("split") == "train"), "model")
    return M.feature_vector(sp, vocab).select(SPEC.key, SPEC.time, SPEC.label, "split", "vocabulary", M.FEATURES)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights n / (k n_c) of the train split."""
    return M.balanced_weights(split_features(spark, data_dir).filter(F.col("split") == "train"))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and target of the train split; keys kept beside, nothing dropped or imputed."""
    train = split_features(spark, data_dir).filter(F.col("split") == "train")
    return train.select(SPEC.key, SPEC.time, F.col(SPEC.label).alias("target"), *SPEC.feature_names)


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the classifier on train and scores the validate and test rows."""
    model, _ = trained_model(spark, data_dir)
    rows = split_features(spark, data_dir).filter(F.col("split") != "train")
    return _scored(model, rows, ["split", SPEC.key, SPEC.time])


def predict_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted component and class probabilities for every test row."""
    model, _ = trained_model(spark, data_dir)
    test = split_features(spark, data_dir).filter(F.col("split") == "test")
    return _scored(model, test, [SPEC.key, SPEC.time])


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total gain and split count per feature of the fitted trees."""
    model, path = trained_model(spark, data_dir)
    return M.feature_importances(model, path)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the fitted model's scores of the test rows with those of the saved model in a new session."""
    _, path = trained_model(spark, data_dir)
    reloaded = FailureModel.load(spark.newSession(), path)
    if reloaded.feature_order != list(SPEC.feature_names):
        raise AssertionError("the saved feature order differs from the one trained with")
    keys = [SPEC.key, SPEC.time, SPEC.label]
    scores = F.struct("predicted_failure", *PROBA)
    before = spark.read.parquet(f"{path}/fitted_scores").select(*keys, scores.alias("_before"))
    test = split_features(spark, data_dir).filter(F.col("split") == "test")
    after = reloaded.transform(test).select(*keys, scores.alias("_after"))
    return before.join(after, keys).select(
        *keys,
        F.col("_before.predicted_failure").alias("before"),
        F.col("_after.predicted_failure").alias("after"),
        (F.col("_before") == F.col("_after")).alias("same"),
    )


def train_with_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation loss per boosting round and the round kept (best loss, patience rule)."""
    sp = split_features(spark, data_dir)
    model, best, losses = M.fit_with_early_stopping(
        sp.filter(F.col("split") == "train"), sp.filter(F.col("split") == "validate"), patience=PATIENCE
    )
    first_best = min(range(len(losses)), key=lambda i: (losses[i], i)) if losses else -1
    rows = [(i + 1, float(v), i == first_best) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "round int, validation_loss double, is_best boolean")


def compare_settings(train: DataFrame, candidates: dict[str, BoostParams], parts: int = 4) -> DataFrame:
    """How well each of the settings predicts later rows of the training data: settings, rows, accuracy, macro_f1.

    ``train`` is cut by time into ``parts`` parts of about equally many rows. Each part but
    the first half is predicted by models fitted on all rows before it, and a candidate's
    predictions are judged together. Rows outside ``train`` play no role, so settings chosen
    here are fixed before test rows are scored.
    """
    train = materialize(train.select(SPEC.key, SPEC.time, *SPEC.feature_names, SPEC.label))
    cuts = [splits.interpolated_time_quantile(train, k / parts) for k in range((parts + 1) // 2, parts)]
    fits = [(name, k) for name in candidates for k in range(len(cuts))]
    bounds = F.array(*[F.struct(F.lit(i).alias("fit"), ntz_literal(cuts[k]).alias("until")) for i, (_, k) in enumerate(fits)])
    before = train.withColumn("_fit", F.explode(bounds)).where(F.col(SPEC.time) < F.col("_fit.until"))
    fitted = M.fit_classifiers(before.withColumn("fit", F.col("_fit.fit")), {i: candidates[name] for i, (name, _) in enumerate(fits)})
    predicted = []
    for i, (model, _) in fitted.items():
        name, k = fits[i]
        after = train.where(F.col(SPEC.time) >= ntz_literal(cuts[k]))
        after = after if k + 1 == len(cuts) else after.where(F.col(SPEC.time) < ntz_literal(cuts[k + 1]))
        predicted.append(model.transform(after).select(F.lit(name).alias("settings"), SPEC.label, "predicted_failure"))
    counts = metrics.confusion_counts(reduce(DataFrame.unionByName, predicted), ["settings"], SPEC.label, "predicted_failure")
    return metrics.multiclass_summary(counts, ["settings"], list(SPEC.classes)).select("settings", "rows", "accuracy", "macro_f1")


def compare_boosting_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate settings of the production classifier, tried on later parts of the train split."""
    return compare_settings(split_features(spark, data_dir).filter(F.col("split") == "train"), CANDIDATES)


def _fold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = materialize(tables.labeled_features(spark, data_dir))
    return materialize(splits.time_folds(lab))


def _backtest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Fits, scores and explains every fold once; later calls read the written results.

    Returns (fold predictions, per-fold importances, number of fitted folds).
    """
    base = work_dir(spark, f"backtest/{feature_job.input_digest(spark, data_dir)}")
    try:
        return (
            spark.read.parquet(f"{base}/predictions").drop("part"),
            spark.read.parquet(f"{base}/importances"),
            spark.read.parquet(f"{base}/importances").select("fold").distinct().count(),
        )
    except AnalysisException:
        pass
    folds = _fold_tables(spark, data_dir).withColumnRenamed("fold", "fit")
    role = lambda name: folds.where(F.col("role") == name)
    params = {i + 1: M.EARLY_STOP_PARAMS for i in range(len(splits.DEFAULT_FOLD_THRESHOLDS))}
    fitted = M.fit_classifiers(role("train"), params, role("validate"), PATIENCE)
    for fold, (model, _) in sorted(fitted.items()):
        model.save(f"{base}/fold_{fold}")
        rows = model.transform(role("test").where(F.col("fit") == fold))
        rows = rows.select(F.col("fit").alias("fold"), SPEC.key, SPEC.time, F.col(SPEC.label).alias("true_failure"), "predicted_failure", *PROBA)
        rows.write.mode("overwrite").parquet(f"{base}/predictions/part={fold}")
    found = [M.feature_importances(model, f"{base}/fold_{fold}").withColumn("fold", F.lit(fold)) for fold, (model, _) in sorted(fitted.items())]
    reduce(DataFrame.unionByName, found).write.mode("overwrite").parquet(f"{base}/importances")
    return spark.read.parquet(f"{base}/predictions").drop("part"), spark.read.parquet(f"{base}/importances"), len(fitted)


def backtest_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold predictions of the expanding-window backtest, stacked."""
    preds, _, _ = _backtest(spark, data_dir)
    return preds


def backtest_metrics(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Metric table per fold and its unweighted mean over folds."""
    counts = metrics.confusion_counts(predictions, ["fold"], "true_failure", "predicted_failure")
    table = metrics.metric_table(counts, ["fold"], list(SPEC.classes))
    return table, metrics.mean_over_groups(table, ["fold"])


def backtest_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23-metric table of every backtest fold and, as fold 0, its mean over folds."""
    preds, _, _ = _backtest(spark, data_dir)
    table, mean = backtest_metrics(preds)
    return table.select("fold", "metric", "label", "value").unionByName(
        mean.select(F.lit(0).cast("int").alias("fold"), "metric", "label", "value")
    )


def mean_importance_over_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gain per feature over the fold models, a missing feature counting as zero."""
    _, imps, n_models = _backtest(spark, data_dir)
    return M.mean_importance(imps.drop("fold"), n_models)


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 features with the highest mean gain across folds, rank 1 first."""
    top = mean_importance_over_folds(spark, data_dir).limit(25)
    # 25 rows at most: numbering them in one ordered partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.desc("gain_mean"), F.asc("feature")))
    return top.select(rank.cast("int").alias("rank"), "feature", "gain_mean")


def train_failure_classifier(spark: SparkSession, data_dir: str, context: dict | None = None) -> DataFrame:
    """The training job: fit on the written train split, score validate and test,
    save the model with its feature order and write the JSON report.

    Returns one row per evaluated split with its size and the multiclass metrics
    over the train labels.
    """
    model, path = trained_model(spark, data_dir)
    sp = split_features(spark, data_dir)
    scored = model.transform(sp.filter(F.col("split") != "train"))
    counts = metrics.confusion_counts(scored, ["split"], SPEC.label, "predicted_failure")
    summary = metrics.multiclass_summary(counts, ["split"], model.classes)
    report = metrics.report(counts, ["split"], model.classes, context)
    sizes = {r["split"]: r["count"] for r in sp.groupBy("split").count().collect()}
    nested = {r["split"]: {k: v for k, v in r.asDict(recursive=True).items() if k not in ("split", "context")} for r in report.collect()}
    document = {
        "dataset": {f"{s}_rows": int(sizes.get(s, 0)) for s in ("train", "validate", "test")},
        "validation": nested.get("validate"),
        "test": nested.get("test"),
        "context": {k: (context or {}).get(k) for k in ("company_name", "project_name", "environment")},
    }
    spark.createDataFrame([(json.dumps(document),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/report"
    )
    return summary.select("split", "rows", "accuracy", "macro_precision", "macro_recall", "macro_f1")


def retrain_and_approve(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoffs: dict[str, tuple[str, str]] = RETRAINING,
    params: BoostParams = JOB_PARAMS,
    single_precision: bool = False,
) -> DataFrame:
    """Trains one model per entry of ``cutoffs`` and approves the best on rows that none has seen.

    The test rows are those from the latest validate cutoff on. Each model is saved as
    ``<folder>/<name>/model`` with the split rows it was trained on beside it, and the
    returned table as ``<folder>/approval``. The highest macro F1 wins, the first entry on a
    tie. A model without train rows isn't fitted and has no metrics, as none has without
    test rows.
    """
    folder = folder or work_dir(spark, f"retraining/{uuid.uuid4().hex}")
    labeled = materialize(tables.labeled_features(spark, data_dir))
    test = labeled.filter(F.col(SPEC.time) >= ntz_literal(max(until for _, until in cutoffs.values())))
    test_rows = test.count()

    def evaluate(name: str) -> tuple:
        feature_job.write_splits(splits.assign_split(labeled, *cutoffs[name]), f"{folder}/{name}/splits")
        rows = feature_job.read_splits(spark, f"{folder}/{name}/splits", single_precision=single_precision)
        train_rows = rows.filter(F.col("split") == "train").count()
        accuracy = macro_f1 = None
        if train_rows:
            train_on_splits(rows, f"{folder}/{name}/model", params)
            scored = FailureModel.load(spark, f"{folder}/{name}/model").transform(test).withColumn("model", F.lit(name))
            counts = metrics.confusion_counts(scored, ["model"], SPEC.label, "predicted_failure")
            for row in metrics.multiclass_summary(counts, ["model"], list(SPEC.classes)).collect():
                accuracy, macro_f1 = row["accuracy"], row["macro_f1"]
        return name, cutoffs[name][0], train_rows, test_rows, accuracy, macro_f1

    # The fits are chains of small jobs, so the models are trained side by side.
    with ThreadPoolExecutor(max_workers=len(cutoffs)) as pool:
        found = list(pool.map(evaluate, cutoffs))
    best = max(found, key=lambda row: -1.0 if row[-1] is None else row[-1])[0]
    result = spark.createDataFrame(
        [(*row, row[0] == best) for row in found],
        "model string, trained_before string, train_rows long, test_rows long, accuracy double, macro_f1 double, approved boolean",
    ).withColumn("trained_before", F.to_date("trained_before"))
    result.coalesce(1).write.mode("overwrite").json(f"{folder}/approval")
    return result


def _digest(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode()).hexdigest()[:12]


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every accepted scoring request; rejected ones are written with their reason."""
    model, _ = trained_model(spark, data_dir)
    reqs = scoring.requests_from_dir(spark, data_dir)
    rejects = work_dir(spark, f"scoring/{_digest(data_dir)}/rejects")
    return scoring.score_requests(reqs, model, rejects)


def score_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the raw tables of ``data_dir`` and writes predictions partitioned by date."""
    model, _ = trained_model(spark, data_dir)
    out = work_dir(spark, f"scored/{_digest(data_dir)}")
    return scoring.score_raw_files(spark, data_dir, model, out)
