"""Classifier: planted signal is learned, probabilities are valid, save and load agree."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.operators import boosting, metrics, model as M
from wearcast.spec import DEFAULT_SPEC as SPEC


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(7)
    rows = []
    comps = list(SPEC.components)
    for i in range(900):
        label = comps[i % 4] if i % 3 == 0 else "none"
        feats = {f: rng.gauss(0, 1) for f in SPEC.numeric_features}
        if label != "none":
            # raise the signal that belongs to the failing component
            sig = SPEC.signals[comps.index(label)]
            feats[SPEC.mean_3h(sig)] += 4.0
        feats["age"] = rng.randint(0, 20) if i % 50 else None
        for c in SPEC.error_count_columns:
            feats[c] = rng.randint(0, 3)
        rows.append(
            {"machineID": i % 30, "datetime": dt.datetime(2023, 1, 1) + dt.timedelta(hours=3 * i),
             **feats, "model": f"model{1 + i % 4}" if i % 97 else None, "failure": label}
        )
    df = spark.createDataFrame(rows)
    return df.select("machineID", "datetime", *[F.col(c).cast("double") if c not in ("model", "age") and c not in SPEC.error_count_columns else F.col(c) for c in SPEC.feature_names], "failure") \
        .withColumn("age", F.col("age").cast("int")).withColumn("is_test", (F.col("machineID") % 5) == 0)


@pytest.fixture(scope="module")
def fitted(planted):
    return M.fit_failure_classifier(planted.filter("not is_test"), M.BoostParams(max_iter=8, step_size=0.3))


def test_probabilities_sum_to_one_and_argmax(fitted, planted):
    out = fitted.transform(planted.filter("is_test")).collect()
    assert len(out) == planted.filter("is_test").count()
    for r in out:
        probs = [r[f"proba_{c}"] for c in SPEC.classes]
        assert abs(sum(probs) - 1) < 1e-6 and all(0 <= p <= 1 for p in probs)
        assert r["predicted_failure"] == SPEC.classes[probs.index(max(probs))]


def test_planted_signal_beats_majority_baseline(spark, fitted, planted):
    out = fitted.transform(planted.filter("is_test"))
    counts = metrics.confusion_counts(out.withColumn("g", F.lit(1)), ["g"], "failure", "predicted_failure")
    model_f1 = metrics.multiclass_summary(counts, ["g"], list(SPEC.classes)).collect()[0]["macro_f1"]
    table = metrics.metric_table(counts, ["g"], list(SPEC.classes))
    majority_f1 = sum(r["value"] for r in table.filter("metric = 'majority class F1'").collect()) / 5
    assert model_f1 > majority_f1 + 0.3


def test_importances_rank_planted_signals_first(spark, fitted, tmp_path):
    path = str(tmp_path / "m")
    fitted.save(path)
    imp = M.feature_importances(fitted, path).orderBy(F.desc("gain")).collect()
    assert len(imp) == len(fitted.vector_names)
    top = {r["feature"] for r in imp[:4]}
    assert top == {SPEC.mean_3h(s) for s in SPEC.signals}
    assert all(r["gain"] >= 0 and r["split"] >= 0 and (r["split"] > 0 or r["gain"] == 0) for r in imp)


def test_save_and_load_score_identically(spark, fitted, planted, tmp_path):
    path = str(tmp_path / "rt")
    fitted.save(path)
    again = M.FailureModel.load(spark.newSession(), path)
    assert again.feature_order == fitted.feature_order and again.classes == fitted.classes
    cols = ["predicted_failure"] + [f"proba_{c}" for c in SPEC.classes]
    a = fitted.transform(planted).select("machineID", "datetime", *cols).orderBy("machineID", "datetime").collect()
    b = again.transform(planted).select("machineID", "datetime", *cols).orderBy("machineID", "datetime").collect()
    assert a == b


def test_scoring_ignores_row_order_and_partitioning(fitted, planted):
    cols = ["machineID", "datetime", "predicted_failure", "proba_none"]
    a = fitted.transform(planted).select(*cols).orderBy("machineID", "datetime").collect()
    b = fitted.transform(planted.repartition(7).orderBy(F.rand(3))).select(*cols).orderBy("machineID", "datetime").collect()
    assert a == b


def test_early_stopping_patience_rule():
    assert boosting.patience_best([5, 4, 3, 3.5, 3.6, 3.7], patience=3) == (3, True)
    assert boosting.patience_best([5, 4, 3, 2], patience=3) == (4, False)


def test_label_encoding_round_trip(spark):
    df = spark.createDataFrame([("comp2",), ("none",), ("comp9",)], "failure string")
    got = {r["failure"]: (r["label_index"], r["decoded"]) for r in M.label_encoding(df, ["comp1", "comp2", "none"]).collect()}
    assert got == {"comp2": (1, "comp2"), "none": (2, "none"), "comp9": (None, None)}


def test_score_raw_csv_files_twice_without_duplicates(spark, fitted, data_root, tmp_path):
    from wearcast.plans import features, scoring
    from wearcast.sources.raw import load_tables

    src = load_tables(spark, f"{data_root}/sf0.001", ("telemetry", "errors", "maint", "machines"))
    csv_dir = tmp_path / "raw"
    for name, df in src.items():
        df.write.options(header="true", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(str(csv_dir / f"{name}.csv"))
    out = str(tmp_path / "scored")
    first = scoring.score_raw_files(spark, str(csv_dir), fitted, out, fmt="csv").collect()
    again = scoring.score_raw_files(spark, str(csv_dir), fitted, out, fmt="csv")
    assert again.count() == len(first)
    keys = {(r["machineID"], r["datetime"]) for r in again.collect()}
    want = features.assembled_features(src["telemetry"], src["errors"], src["maint"], src["machines"])
    assert keys == {(r["machineID"], r["datetime"]) for r in want.select("machineID", "datetime").collect()}
    assert all(r["date"] == r["datetime"].date() for r in first)


def test_early_stopping_reports_rounds_by_the_laws(planted):
    train = planted.filter("not is_test")
    val = planted.filter("is_test")
    params = M.BoostParams(step_size=0.5, max_depth=3, feature_subset="all", balanced=False, categorical=True)
    model, best, losses = M.fit_with_early_stopping(train, val, params, max_rounds=12, patience=3)
    assert 1 <= best <= 12 and len(losses) <= min(best + 3, 12)
    assert losses[best - 1] == min(losses) and losses.index(min(losses)) == best - 1
    assert model.params["best_rounds"] == best == model.ensemble.rounds
    assert model.vector_names[0] == "model"


def _made_up_rows(n: int, seed: int):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)).round(2)
    x[::17, 2] = -np.inf
    return x, (x[:, 0] > 0.5).astype(int) + (x[:, 1] > 1), np.ones(n)


def test_a_fit_that_goes_on_equals_one_made_at_once():
    params = boosting.BoostParams(max_depth=3, step_size=0.3)
    x, label, weight = _made_up_rows(600, 1)
    once = boosting.grow_rounds(x, label, weight, 3, None, 9, params, 0)
    begun = boosting.grow_rounds(x, label, weight, 3, None, 4, params, 0)
    both = begun.then(boosting.grow_rounds(x, label, weight, 3, begun, 5, params, 0))
    assert all(np.array_equal(a, b) for a, b in zip(once.parts(), both.parts(), strict=True))
    assert all(np.array_equal(a, b) for a, b in zip(once.first(4).parts(), begun.parts(), strict=True))


def test_leaves_of_many_rows_at_once_equal_a_walk_through_each_tree():
    params = boosting.BoostParams(max_depth=4, step_size=0.3, min_instances_per_node=5)
    x, label, weight = _made_up_rows(333, 4)
    trees = boosting.grow_rounds(x, label, weight, 3, None, 5, params, 0)
    feature, threshold, which = trees.questions
    assert len(feature) < trees.feature.size
    said = boosting.answers(x, feature, threshold)
    found = boosting.leaf_numbers(said, which.reshape(-1, which.shape[-1]), len(x))
    for tree, (features, thresholds) in enumerate(zip(trees.feature.reshape(-1, 15), trees.threshold.reshape(-1, 15), strict=True)):
        for row, values in enumerate(x):
            node = 0
            while node < 15:
                node = 2 * node + 1 + int(values[features[node]] > thresholds[node])
            assert found[tree, row] == node - 15


@pytest.mark.parametrize("columns", [[0, 1, 3], [0, 1, 2, 3]])
def test_features_counted_in_pairs_give_the_same_sums(columns):
    x, label, weight = _made_up_rows(2000, 5)
    rows, columns = boosting._Rows(x, 8), np.array(columns)
    chosen = np.flatnonzero(x[:, 0] < 0.7)
    for some, group, groups in ((None, None, 1), (chosen, label[chosen], 3)):
        one_by_one, in_pairs = (rows.histograms(columns, pairs, some, group, groups, x[:, 0], weight) for pairs in ([], rows.paired(columns)))
        assert rows.paired(columns) and np.allclose(one_by_one, in_pairs, rtol=1e-12, atol=1e-9)


def test_splits_are_the_same_in_any_order_of_rows():
    params = boosting.BoostParams(max_depth=4, min_instances_per_node=5)
    x, label, weight = _made_up_rows(5000, 6)
    mixed = np.random.default_rng(7).permutation(len(x))
    one, other = (boosting.grow_rounds(x[order], label[order], weight[order], 3, None, 1, params, 0) for order in (slice(None), mixed))
    assert all(np.array_equal(getattr(one, part), getattr(other, part)) for part in ("feature", "threshold", "gain"))


def test_first_split_is_the_best_of_all_splits():
    """Tries every value of every feature by hand."""
    params = boosting.BoostParams(max_depth=1, feature_subset="all", max_bins=5000, min_instances_per_node=5, l2=2.0)
    x, label, weight = _made_up_rows(150, 2)
    tree = boosting.grow_rounds(x, label, weight, 3, None, 1, params, 0)
    share = np.bincount(label) / len(label)
    worth = lambda slope, curve: slope.sum() ** 2 / (curve.sum() + 2.0)
    for k in range(3):
        slope, curve = share[k] - (label == k), np.full(len(label), share[k] * (1 - share[k]) * 1.5)
        gains = {}
        for f in range(4):
            for value in np.unique(x[:, f])[:-1]:
                left = x[:, f] <= value
                if min(left.sum(), (~left).sum()) >= 5:
                    gains[f, value] = worth(slope[left], curve[left]) + worth(slope[~left], curve[~left]) - worth(slope, curve)
        assert tree.gain[1, 0, k, 0] == pytest.approx(max(gains.values()))
        f, threshold = tree.feature[1, 0, k, 0], tree.threshold[1, 0, k, 0]
        left = x[:, f] <= threshold
        assert gains[f, x[left, f].max()] == pytest.approx(max(gains.values()))
        assert tree.value[1, 0, k].tolist() == pytest.approx([-0.05 * slope[part].sum() / (curve[part].sum() + 2.0) for part in (left, ~left)])


def test_committees_cover_all_rows_or_a_sample_of_the_stated_size(spark):
    x, label, _ = _made_up_rows(3000, 3)
    rows = [(f, int(k), 1.0, [float(v) for v in r]) for f in (0, 1) for k, r in zip(label, np.where(np.isinf(x), np.nan, x), strict=True)]
    train = spark.createDataFrame(rows, "fit int, label int, weight double, features array<double>")
    params = {0: boosting.BoostParams(max_iter=12, step_size=0.3, max_depth=3, member_rows=800), 1: boosting.BoostParams(max_iter=12, step_size=0.3, max_depth=3, member_rows=500, most_members=2)}
    fits = boosting.boost(train, 3, params, train.where("fit = 0"), patience=3)
    assert fits[0].ensemble.feature.shape[1] == 4 and fits[1].ensemble.feature.shape[1] == 2
    assert len(fits[0].losses) == 12 and fits[1].losses == [] and fits[1].best == 12
    chance = boosting.probabilities(fits[0].ensemble.scores(x))
    assert fits[0].losses[-1] == pytest.approx(-np.log(chance[label, np.arange(len(label))]).mean())
    for fit in fits.values():
        assert (fit.ensemble.scores(x).argmax(axis=0) == label).mean() > 0.95


def test_comparing_settings_uses_later_rows_only(planted):
    from wearcast.plans import training

    settings = {"few rounds": M.BoostParams(max_iter=1, step_size=0.01), "useful": M.BoostParams(max_iter=8, step_size=0.3)}
    found = {r["settings"]: r for r in training.compare_settings(planted, settings).collect()}
    assert found["useful"]["macro_f1"] > found["few rounds"]["macro_f1"] and found["useful"]["rows"] == found["few rounds"]["rows"]
    assert 0.45 * planted.count() < found["useful"]["rows"] < 0.55 * planted.count()
