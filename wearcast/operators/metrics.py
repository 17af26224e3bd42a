"""Classifier evaluation: confusion counts and every metric derived from them.

One distributed aggregate, ``groupBy(group, truth, predicted).count()``, feeds all
metrics; everything after it works on at most groups x k x k rows. ``group`` is a
model version, a fold, a month, or any other evaluation unit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.functions.columns import safe_ratio
from wearcast.spec import DEFAULT_SPEC, FleetSpec

# The 23 metric names of the full metric table, in report order.
METRIC_NAMES = (
    "accuracy",
    "precision",
    "recall",
    "F1",
    "macro precision",
    "macro recall",
    "macro F1",
    "average accuracy",
    "micro-averaged precision/recall/F1",
    "majority class accuracy",
    "majority class recall",
    "majority class precision",
    "majority class F1",
    "expected accuracy",
    "kappa",
    "random guess accuracy",
    "random guess precision",
    "random guess recall",
    "random guess F1",
    "random weighted guess accuracy",
    "random weighted guess precision",
    "random weighted guess recall",
    "random weighted guess F1",
)


def served_prediction_truth(
    predictions: DataFrame,
    failures: DataFrame,
    spec: FleetSpec = DEFAULT_SPEC,
    horizon: dt.timedelta = dt.timedelta(hours=21),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each distinct served prediction with the observed outcome, and its columns ``keep``.

    ``truth`` is the failure of the same machine at or after the prediction time T
    and no later than T + horizon, the nearest one (alphabetically first on a tie),
    else ``none``. Predictions and failures meet in one time-ordered union per
    machine: ordering descending, a running ``last`` picks the nearest failure at
    or after each prediction, so no range join or pair expansion is needed.
    """
    # Both sides are partitioned on the machine key before their aggregates, so
    # the union below keeps that partitioning and the window needs no exchange.
    preds = (
        predictions.select(spec.key, spec.time, "model_version", "predicted_failure", *keep)
        .repartition(spec.key)
        .dropDuplicates([spec.key, spec.time, "model_version"])
    )
    first_at = (
        failures.select(spec.key, spec.time, "failure")
        .repartition(spec.key)
        .groupBy(spec.key, spec.time)
        .agg(F.min("failure").alias("_comp"))
    )
    u = preds.withColumn("_kind", F.lit(0)).withColumn("_comp", F.lit(None).cast("string")).unionByName(
        first_at.withColumn("_kind", F.lit(1)), allowMissingColumns=True
    )
    w = (
        Window.partitionBy(spec.key)
        .orderBy(F.desc(spec.time), F.desc("_kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.last(
        F.when(F.col("_kind") == 1, F.struct(F.col(spec.time).alias("t"), F.col("_comp").alias("c"))),
        ignorenulls=True,
    ).over(w)
    seconds = int(horizon.total_seconds())
    within = F.col("_next.t") <= F.timestamp_add("SECOND", F.lit(seconds), F.col(spec.time))
    return (
        u.withColumn("_next", nearest)
        .filter(F.col("_kind") == 0)
        .select(
            spec.key,
            spec.time,
            "model_version",
            "predicted_failure",
            F.when(F.col("_next").isNotNull() & within, F.col("_next.c"))
            .otherwise(F.lit(spec.no_failure))
            .alias("truth"),
            *keep,
        )
    )


def confusion_counts(
    df: DataFrame, group: Sequence[str], truth: str = "truth", pred: str = "predicted_failure"
) -> DataFrame:
    """(group..., true_label, predicted_label, n) over the rows that occur."""
    return df.groupBy(*group, F.col(truth).alias("true_label"), F.col(pred).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _label_grid(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Every group present crossed with the label list (as an explode, not a join)."""
    arr = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(i).alias("pos")) for i, lab in enumerate(labels)])
    return counts.select(*group).distinct().select(*group, F.explode(arr).alias("_l")).select(
        *group, "_l.label", "_l.pos"
    )


def confusion_matrix(
    counts: DataFrame, group: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """k x k counts per group, zero cells included; pairs outside ``labels`` are left out."""
    grid = _label_grid(counts, group, labels)
    pairs = grid.select(*group, F.col("label").alias("true_label"), F.col("pos").alias("_tp")).join(
        grid.select(*group, F.col("label").alias("predicted_label"), F.col("pos").alias("_pp")), list(group)
    )
    return (
        pairs.join(counts, [*group, "true_label", "predicted_label"], "left")
        .select(*group, "true_label", "predicted_label", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "_tp", "_pp")
    )


def class_stats(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Per group and label: support, predicted, tp, plus group totals and label count.

    Columns: group..., label, pos, support, predicted, tp, rows (all rows of the
    group), correct (rows predicted right), total (rows with both labels in the
    list), trace (correct among those), k. Every count cell is spread over the
    label list and summed in a single aggregate, so each group gets every label.
    """
    lab = list(labels)
    t, p, n = F.col("true_label"), F.col("predicted_label"), F.col("n")
    both_in = t.isin(lab) & p.isin(lab)
    arr = F.array(*[F.struct(F.lit(x).alias("label"), F.lit(i).alias("pos")) for i, x in enumerate(lab)])
    spread = counts.select(*group, "true_label", "predicted_label", "n", F.explode(arr).alias("_l"))
    lbl = F.col("_l.label")
    zero = F.lit(0)
    stats = spread.groupBy(*group, lbl.alias("label"), F.col("_l.pos").alias("pos")).agg(
        F.sum(F.when(t == lbl, n).otherwise(zero)).alias("support"),
        F.sum(F.when(p == lbl, n).otherwise(zero)).alias("predicted"),
        F.sum(F.when((t == lbl) & (p == lbl), n).otherwise(zero)).alias("tp"),
        F.sum(n).alias("rows"),
        F.sum(F.when(t == p, n).otherwise(zero)).alias("correct"),
        F.sum(F.when(both_in, n).otherwise(zero)).alias("total"),
        F.sum(F.when(both_in & (t == p), n).otherwise(zero)).alias("trace"),
    )
    return stats.select(
        *group,
        "label",
        "pos",
        *[F.col(c).cast("long").alias(c) for c in ("support", "predicted", "tp", "rows", "correct", "total", "trace")],
        F.lit(len(lab)).alias("k"),
    )


def _prf(stats: DataFrame) -> DataFrame:
    precision = safe_ratio("tp", "predicted")
    recall = safe_ratio("tp", "support")
    return stats.withColumn("precision", precision).withColumn("recall", recall).withColumn(
        "f1", safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def per_class_metrics(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Precision, recall and F1 per group and label; 0 when a denominator is 0."""
    s = _prf(class_stats(counts, group, labels))
    return s.select(*group, "label", "support", "predicted", "tp", "precision", "recall", "f1")


def multiclass_summary(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Accuracy and unweighted macro precision, recall and F1 per group.

    Macro precision and recall average over every label of the list; macro F1
    averages only over labels that occur in the group's truth or predictions.
    """
    s = _prf(class_stats(counts, group, labels))
    seen = (F.col("support") > 0) | (F.col("predicted") > 0)
    return s.groupBy(*group).agg(
        F.max("rows").cast("long").alias("rows"),
        F.max(safe_ratio("correct", "rows")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.coalesce(F.avg(F.when(seen, F.col("f1"))), F.lit(0.0)).alias("macro_f1"),
    )


def micro_metrics(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Pooled one-against-all counts and micro scores per group."""
    cm = confusion_matrix(counts, group, labels)
    rowsum = cm.groupBy(*group, F.col("true_label").alias("label")).agg(F.sum("n").alias("rs"))
    colsum = cm.groupBy(*group, F.col("predicted_label").alias("label")).agg(F.sum("n").alias("cs"))
    diag = cm.filter(F.col("true_label") == F.col("predicted_label")).select(
        *group, F.col("true_label").alias("label"), F.col("n").alias("tp")
    )
    total = cm.groupBy(*group).agg(F.sum("n").alias("total"))
    per = diag.join(rowsum, [*group, "label"]).join(colsum, [*group, "label"]).join(total, list(group))
    per = per.select(
        *group,
        "tp",
        (F.col("rs") - F.col("tp")).alias("fn"),
        (F.col("cs") - F.col("tp")).alias("fp"),
        (F.col("total") - F.col("rs") - F.col("cs") + F.col("tp")).alias("tn"),
        "total",
    )
    k = len(labels)
    agg = per.groupBy(*group).agg(
        F.sum("tp").cast("long").alias("tp"),
        F.sum("fp").cast("long").alias("fp"),
        F.sum("fn").cast("long").alias("fn"),
        F.sum("tn").cast("long").alias("tn"),
        F.max("total").alias("_total"),
    )
    acc = safe_ratio("tp", "_total")
    return agg.select(
        *group, "tp", "fp", "fn", "tn",
        acc.alias("micro_f1"),
        (F.lit(1.0) - F.lit(2.0) * (F.lit(1.0) - acc) / F.lit(float(k))).alias("average_accuracy"),
    )


def _with_shares(stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds p (truth share), q (prediction share), matrix accuracy and majority flag."""
    g = Window.partitionBy(*group)
    major = Window.partitionBy(*group).orderBy(F.desc("support"), F.asc("pos"))
    return (
        stats.withColumn("p", safe_ratio("support", "total"))
        .withColumn("q", safe_ratio("predicted", "total"))
        .withColumn("acc", safe_ratio("trace", "total"))
        .withColumn("is_major", F.row_number().over(major) == 1)
        .withColumn("expected", F.sum(F.col("p") * F.col("q")).over(g))
        .withColumn("sum_p2", F.sum(F.col("p") * F.col("p")).over(g))
    )


def majority_baseline(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Scores of always predicting the most frequent true class (first in list order on ties)."""
    s = _with_shares(class_stats(counts, group, labels), group)
    m = F.col("is_major")
    p = F.col("p")
    return s.select(
        *group,
        "label",
        F.when(m, p).otherwise(0.0).alias("accuracy"),
        F.when(m, p).otherwise(0.0).alias("precision"),
        F.when(m, F.lit(1.0)).otherwise(0.0).alias("recall"),
        F.when(m, safe_ratio(F.lit(2.0) * p, p + F.lit(1.0))).otherwise(0.0).alias("f1"),
    )


def cohen_kappa(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Accuracy, chance agreement sum(p_c q_c) and kappa per group (0 when undefined)."""
    s = _with_shares(class_stats(counts, group, labels), group)
    g = s.groupBy(*group).agg(F.max("acc").alias("accuracy"), F.max("expected").alias("expected_accuracy"))
    return g.select(
        *group,
        "accuracy",
        "expected_accuracy",
        safe_ratio(F.col("accuracy") - F.col("expected_accuracy"), F.lit(1.0) - F.col("expected_accuracy")).alias("kappa"),
    )


def uniform_baseline(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Expected scores of a uniform random guesser per group and label."""
    s = _with_shares(class_stats(counts, group, labels), group)
    k = float(len(labels))
    p = F.col("p")
    return s.select(
        *group,
        "label",
        F.lit(1.0 / k).alias("accuracy"),
        p.alias("precision"),
        F.lit(1.0 / k).alias("recall"),
        safe_ratio(F.lit(2.0) * p, F.lit(k) * p + F.lit(1.0)).alias("f1"),
    )


def weighted_baseline(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Expected scores of a guesser drawing classes at their true frequencies."""
    s = _with_shares(class_stats(counts, group, labels), group)
    return s.select(
        *group,
        "label",
        F.col("sum_p2").alias("accuracy"),
        F.col("p").alias("precision"),
        F.col("p").alias("recall"),
        F.col("p").alias("f1"),
    )


def metric_table(counts: DataFrame, group: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """All 23 metrics by label per group, long form (group..., metric, label, value).

    Per-class scores come from the matrix over ``labels``; the three macro means
    average over every label; overall values repeat on every label. Groups with
    no rows in the matrix yield nothing.
    """
    s = _with_shares(_prf(class_stats(counts, group, labels)), group)
    g = Window.partitionBy(*group)
    s = (
        s.filter(F.col("total") > 0)
        .withColumn("macro_p", F.avg("precision").over(g))
        .withColumn("macro_r", F.avg("recall").over(g))
        .withColumn("macro_f", F.avg("f1").over(g))
    )
    k = float(len(labels))
    acc = F.col("acc")
    p = F.col("p")
    m = F.col("is_major")
    kappa = safe_ratio(acc - F.col("expected"), F.lit(1.0) - F.col("expected"))
    values: list[Column] = [
        acc,
        F.col("precision"),
        F.col("recall"),
        F.col("f1"),
        F.col("macro_p"),
        F.col("macro_r"),
        F.col("macro_f"),
        F.lit(1.0) - F.lit(2.0) * (F.lit(1.0) - acc) / F.lit(k),
        acc,
        F.when(m, p).otherwise(0.0),
        F.when(m, F.lit(1.0)).otherwise(0.0),
        F.when(m, p).otherwise(0.0),
        F.when(m, safe_ratio(F.lit(2.0) * p, p + F.lit(1.0))).otherwise(0.0),
        F.col("expected"),
        kappa,
        F.lit(1.0 / k),
        p,
        F.lit(1.0 / k),
        safe_ratio(F.lit(2.0) * p, F.lit(k) * p + F.lit(1.0)),
        F.col("sum_p2"),
        p,
        p,
        p,
    ]
    pairs = F.array(
        *[F.struct(F.lit(name).alias("metric"), v.cast("double").alias("value")) for name, v in zip(METRIC_NAMES, values)]
    )
    return s.select(*group, "label", F.explode(pairs).alias("_m")).select(
        *group, "_m.metric", "label", "_m.value"
    )


def mean_over_groups(table: DataFrame, group: Sequence[str]) -> DataFrame:
    """Unweighted mean of each metric and label over evaluation groups (folds)."""
    return table.groupBy("metric", "label").agg(
        F.avg("value").alias("value"),
        F.count_distinct(*group).cast("long").alias("n_groups"),
    )


def report(
    counts: DataFrame,
    group: Sequence[str],
    labels: Sequence[str],
    context: dict | None = None,
) -> DataFrame:
    """The nested evaluation report per group: summary, per-class arrays and matrix."""
    summary = multiclass_summary(counts, group, labels)
    pcm = per_class_metrics(counts, group, labels).join(
        _label_grid(counts, group, labels), [*group, "label"]
    )
    per_class = pcm.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("pos", "label", "precision", "recall", "f1"))).alias("_pc")
    )
    cm = confusion_matrix(counts, group, labels)
    rows = cm.groupBy(*group, "_tp").agg(
        F.array_sort(F.collect_list(F.struct("_pp", "n"))).alias("_cells")
    ).select(*group, "_tp", F.transform("_cells", lambda c: c["n"]).alias("_row"))
    matrix = rows.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_tp", "_row"))).alias("_rows"))
    ctx = context or {}
    ctx_col = F.struct(
        *[
            F.lit(ctx.get(name)).cast("string").alias(name)
            for name in ("company_name", "project_name", "environment")
        ]
    )
    return (
        summary.join(per_class, list(group), "left")
        .join(matrix, list(group), "left")
        .select(
            *group,
            "rows",
            "accuracy",
            "macro_precision",
            "macro_recall",
            "macro_f1",
            F.transform("_pc", lambda x: x["label"]).alias("labels"),
            F.transform("_pc", lambda x: x["precision"]).alias("precision"),
            F.transform("_pc", lambda x: x["recall"]).alias("recall"),
            F.transform("_pc", lambda x: x["f1"]).alias("f1"),
            F.transform("_rows", lambda r: r["_row"]).alias("matrix"),
            ctx_col.alias("context"),
        )
    )
