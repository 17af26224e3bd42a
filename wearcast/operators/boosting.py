"""Gradient-boosted trees for several classes, grown from histograms, that can go on where they stopped.

Boosting is a long chain of tiny steps, so a Spark job for every step costs far more than
the step itself. Here a job grows many rounds:

* Training rows are dealt by hash to the members of a committee. A member boosts on its
  own rows in one task, and the committee's score is the mean over its members. A member
  takes ``member_rows`` rows at most and a committee ``most_members`` members; of more
  labelled rows than that, a sample by hash is taken.
* Trees are the only state. To go on, a task works out its rows' scores from the trees so
  far, so a fit of 300 rounds is the same whether it was grown at once or in steps, and a
  lost executor costs one step.
* Validation rows are scored where they lie, with the new trees, and only the sums of their
  losses come back. Training ends once ``patience`` rounds bring no better one.

Several fits (time folds, settings) run in the same jobs, each in tasks of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.session import materialize

#: Values in the largest arrays that scoring holds at once.
BLOCK_VALUES = 1 << 20
#: Numbers of 64 answers each that finding leaves holds at once; they should fit a core's cache.
WORDS_AT_ONCE = 1 << 18
HASH_STEPS = 1 << 63
#: Rows for each pair of bins from which on counting features two by two is faster.
PAIRED_FROM = 10


@dataclass
class BoostParams:
    """Boosting settings; the defaults are the production model's."""

    max_iter: int = 300
    step_size: float = 0.05
    max_depth: int = 6
    max_leaves: int = 64
    #: Share of the features that a tree may split on, or "all".
    feature_subset: str = "0.8"
    max_bins: int = 32
    min_instances_per_node: int = 20
    #: Added to the curvature in every leaf: larger values shrink leaves with little evidence.
    l2: float = 0.0
    seed: int = 42
    balanced: bool = True
    #: Name the machine model's indicators as the one category they stand for.
    categorical: bool = False
    member_rows: int = 100_000
    most_members: int = 16
    #: Choose splits by sums of whole numbers: faster, and the same in any order of rows. Without it,
    #: splits of equal worth fall as they did in models fitted before.
    exact_sums: bool = True


@dataclass
class Ensemble:
    """Complete binary trees by round, member and class.

    Split i leads to i's children 2i + 1 (value up to the threshold) and 2i + 2. A place without
    a split sends all rows left. Round 0 is the classes' share of the rows, not a tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @property
    def rounds(self) -> int:
        return len(self.feature) - 1

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.feature, self.threshold, self.gain, self.value

    def first(self, rounds: int) -> Ensemble:
        """The ensemble as it was after ``rounds`` rounds."""
        return Ensemble(*(x[: rounds + 1] for x in self.parts()))

    def then(self, later: Ensemble) -> Ensemble:
        return Ensemble(*(np.concatenate(pair) for pair in zip(self.parts(), later.parts(), strict=True)))

    def of_member(self, member: int) -> Ensemble:
        return Ensemble(*(x[:, member : member + 1] for x in self.parts()))

    @cached_property
    def questions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different splits (feature, threshold), and for each place of the trees which of them it has."""
        thresholds, number = np.unique(self.threshold, return_inverse=True)
        codes, which = np.unique(self.feature * len(thresholds) + number.reshape(self.feature.shape), return_inverse=True)
        return codes // len(thresholds), thresholds[codes % len(thresholds)], which.reshape(self.feature.shape)

    def running_scores(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Scores (round, class, row) after every round, some rounds at a time.

        Sums are taken round by round, so a row's score never depends on the rows beside it.
        """
        members, classes = self.feature.shape[1:3]
        total = np.zeros((classes, len(x)))
        feature, threshold, which = self.questions
        said = answers(x, feature, threshold)
        step = max(1, BLOCK_VALUES // max(1, classes * len(x)))
        for low in range(0, len(which), step):
            asked = which[low : low + step]
            leaves = leaf_numbers(said, asked.reshape(-1, asked.shape[-1]), len(x)).reshape(*asked.shape[:3], len(x))
            new = np.zeros((len(asked), classes, len(x)))
            for i, member, k in np.ndindex(asked.shape[:3]):
                new[i, k] += (self.value[low + i, member, k] / members).take(leaves[i, member, k], mode="clip")
            new[0] += total
            for i in range(1, len(new)):
                new[i] += new[i - 1]
            total = new[-1]
            yield new

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores (class, row) after the last round."""
        for block in self.running_scores(x):
            last = block[-1]
        return last


def answers(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Whether each row lies above the threshold of each split, with 64 rows in a number: (split, row / 64)."""
    said = np.zeros((len(feature), -(-len(x) // 64) * 8), np.uint8)
    columns = np.ascontiguousarray(x.T)
    for i, (f, t) in enumerate(zip(feature, threshold, strict=True)):
        said[i, : -(-len(x) // 8)] = np.packbits(columns[f] > t)
    return said.view(np.uint64)


def leaf_numbers(said: np.ndarray, which: np.ndarray, rows: int) -> np.ndarray:
    """The leaf that each row reaches in each tree: (tree, row).

    ``which`` gives the trees' splits as places in ``said``. A leaf's number has one bit for each level.
    From the lowest level up, a split takes over the bits found on the side that a row goes to, for 64
    rows at a time.
    """
    trees, splits = which.shape
    levels = splits.bit_length()
    leaf = np.zeros((trees, rows), np.min_scalar_type(splits))
    # Each level's splits in an order in which those to the left come before those to the right.
    order = [0][:splits]
    for level in range(1, levels):
        order += [2 * i + side for side in (1, 2) for i in order[(1 << level - 1) - 1 :]]
    together = max(1, WORDS_AT_ONCE // max(1, splits * said.shape[1]))
    for low in range(0, trees, together):
        above, bits = said.take(which[low : low + together, order].T, axis=0), []
        for level in reversed(range(levels)):
            here = above[(1 << level) - 1 : (2 << level) - 1]
            for i, b in enumerate(bits):
                left, right = b[: len(here)], b[len(here) :]
                bits[i] = left ^ right
                bits[i] &= here
                bits[i] ^= left
            bits.append(here)
        number = np.zeros(above.shape[1] * above.shape[2] * 64, leaf.dtype)
        for b in reversed(bits):
            number += number
            number |= np.unpackbits(b[0].reshape(-1).view(np.uint8))
        leaf[low : low + together] = number.reshape(above.shape[1], -1)[:, :rows]
    return leaf


def probabilities(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=0))
    return raised / raised.sum(axis=0)


def cut_points(values: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` values between neighbouring different ones, with about equally many rows between them."""
    distinct, counts = np.unique(values, return_counts=True)
    last = np.arange(len(distinct) - 1)
    if len(last) > most:
        upto = np.cumsum(counts)
        last = np.unique(np.searchsorted(upto, np.arange(1, most + 1) * upto[-1] / (most + 1)))
        last = last[last < len(distinct) - 1]
    low, high = distinct[last], distinct[last + 1]
    middle = low / 2 + high / 2
    return np.where(np.isfinite(middle) & (middle < high), middle, low)


class _Rows:
    """A member's rows with their values replaced by bin numbers, feature by feature."""

    def __init__(self, x: np.ndarray, most_bins: int) -> None:
        self.cuts = [cut_points(column, most_bins - 1) for column in x.T]
        self.width = max([len(c) for c in self.cuts], default=0) + 1
        self.features = x.shape[1]
        self.bins = np.empty(x.shape[::-1], np.min_scalar_type(self.width))
        for bins, cuts, column in zip(self.bins, self.cuts, x.T, strict=True):
            bins[:] = np.searchsorted(cuts, column, side="left")

    def paired(self, columns: np.ndarray) -> list[np.ndarray]:
        """For features two by two, a number that tells both bins. Too few rows to gain by it have no pairs."""
        if len(self.bins[0]) < PAIRED_FROM * self.width**2:
            return []
        kind = np.min_scalar_type(self.width**2)
        return [self.bins[f].astype(kind) * kind.type(self.width) + self.bins[g] for f, g in zip(columns[::2], [*columns[1::2], columns[-1]])]

    def histograms(self, columns: np.ndarray, pairs: list[np.ndarray], chosen: np.ndarray | None, group: np.ndarray | None, groups: int, *weights: np.ndarray | None) -> np.ndarray:
        """Sums of the ``weights``, of which None counts rows: (weight, group, column, bin). ``chosen`` rows belong to ``group``; None is all rows in one.

        Many rows are counted for two features at once, by the pair of their bins.
        """
        found = np.empty((len(weights), groups, len(columns), self.width))
        if chosen is not None:
            weights = [None if w is None else w.take(chosen) for w in weights]
        together = bool(pairs) and len(weights[0]) >= PAIRED_FROM * self.width**2
        shape = (groups, self.width, self.width) if together else (groups, self.width)
        size = math.prod(shape)
        start = None if chosen is None else group * (size // groups)
        place = np.empty(len(weights[0]), np.intp)
        for i, bins in enumerate(pairs if together else (self.bins[f] for f in columns)):
            if chosen is None:
                place[:] = bins
            else:
                np.add(start, bins.take(chosen), out=place)
            for part, weight in zip(found, weights, strict=True):
                sums = np.bincount(place, weight, size).reshape(shape)
                if together:
                    part[:, 2 * i] = sums.sum(axis=2)
                    if 2 * i + 1 < len(columns):
                        part[:, 2 * i + 1] = sums.sum(axis=1)
                else:
                    part[:, i] = sums
        return found


def whole_steps(values: np.ndarray, bits: int) -> tuple[np.ndarray, float]:
    """The values as whole multiples of a power of two, and that power; their sums take ``bits`` bits at most, so they are exact."""
    step = 2.0 ** np.frexp(np.abs(values).sum() / (2.0**bits - len(values)))[1]
    return np.rint(values / step), step


def _grow(rows: _Rows, slope: np.ndarray, curve: np.ndarray, columns: np.ndarray, params: BoostParams) -> tuple[np.ndarray, ...]:
    """One tree on some feature ``columns``, level by level: feature, threshold and gain of each split, the leaves' values, and each row's leaf.

    Of two sibling nodes only the smaller one's rows are counted; the other's histogram is
    what is left of their parent's. With exact sums, rows are counted together with their curve,
    which takes the lower digits of the same whole number.
    """
    depth = params.max_depth
    splits = (1 << depth) - 1
    feature, threshold, gain = np.zeros(splits, np.int64), np.full(splits, np.inf), np.zeros(splits)
    every = np.arange(len(slope))
    node, leaves, parent = np.zeros(len(slope), np.int64), 1, None
    if params.exact_sums:
        low = 52 - len(slope).bit_length()
        one = 2.0**low
        (slopes, slope_step), (curves, curve_step) = whole_steps(slope, 52), whole_steps(curve, low)
        weights = slopes, curves + one
        steps = np.array([slope_step, curve_step, 1.0])[:, None, None, None]
    else:
        weights = slope, curve, None

    def apart(sums: np.ndarray) -> np.ndarray:
        """Sums of slope, curve and rows."""
        if not params.exact_sums:
            return sums
        count = np.floor(sums[1] / one)
        return np.stack([sums[0], sums[1] - count * one, count]) * steps

    totals = np.array([float(len(slope)) if w is None else w.sum() for w in weights])
    totals = apart(totals.reshape(-1, 1, 1, 1))[..., 0, 0]
    pairs = rows.paired(columns)
    for level in range(depth):
        nodes = 1 << level
        if parent is None:
            here = rows.histograms(columns, pairs, None, None, 1, *weights)
        else:
            small = (totals[2, 0::2] > totals[2, 1::2]).astype(np.int64)
            which = 2 * np.arange(nodes // 2)
            counted = np.zeros(nodes, bool)
            counted[which + small] = True
            chosen = np.flatnonzero(counted.take(node))
            found = rows.histograms(columns, pairs, chosen, node.take(chosen) >> 1, nodes // 2, *weights)
            here = np.empty((len(weights), nodes, *found.shape[2:]))
            here[:, which + small] = found
            here[:, which + 1 - small] = parent - found
        parent = here
        left = apart(here[..., :-1].cumsum(axis=3))
        whole = totals[:, :, None, None]
        right = whole - left
        least = params.min_instances_per_node
        possible = (np.minimum(left[2], right[2]) >= least) & (np.minimum(left[1], right[1]) >= 1e-3)
        won, where = np.zeros(possible.shape), np.nonzero(possible)
        (a, b), (c, d) = left[:2, *where], right[:2, *where]
        base = totals[0] ** 2 / (np.maximum(totals[1], 0) + params.l2 + 1e-9)
        won[where] = a * a / (b + params.l2) + c * c / (d + params.l2) - base[where[0]]
        won = won.reshape(nodes, -1)
        best = won.argmax(axis=1) if won.shape[1] else np.zeros(nodes, np.int64)
        most = won[np.arange(nodes), best] if won.shape[1] else np.zeros(nodes)
        splitting = most > 1e-9
        if leaves + splitting.sum() > params.max_leaves:
            order = np.argsort(-most, kind="stable")
            splitting[order[params.max_leaves - leaves :]] = False
        leaves += int(splitting.sum())
        where, cut = best // max(1, rows.width - 1), best % max(1, rows.width - 1)
        column = columns[where]
        at = nodes - 1 + np.flatnonzero(splitting)
        feature[at], gain[at] = column[splitting], most[splitting]
        threshold[at] = [rows.cuts[f][b] for f, b in zip(column[splitting], cut[splitting], strict=True)]
        # No bin lies above the width, so rows of nodes without a split go left.
        bound = np.where(splitting, cut, rows.width).astype(rows.bins.dtype)
        place = (column * len(node)).take(node)
        place += every
        above = rows.bins.ravel().take(place) > bound.take(node)
        node += node
        node += above
        taken = left[:, np.arange(nodes), where, np.minimum(cut, left.shape[3] - 1)] if left.shape[3] else totals
        taken = np.where(splitting, taken, totals)
        totals = np.stack([taken, totals - taken], axis=2).reshape(3, -1)
    if params.exact_sums:
        totals[:2] = [np.bincount(node, part, splits + 1) for part in (slope, curve)]
    value = np.where(totals[2] > 0, -params.step_size * totals[0] / (np.maximum(totals[1], 0) + params.l2 + 1e-9), 0.0)
    return feature, threshold, gain, value, node


def grow_rounds(x: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, so_far: Ensemble | None, rounds: int, params: BoostParams, member: int) -> Ensemble:
    """The next ``rounds`` rounds of one member; without ``so_far``, round 0 comes first."""
    splits = (1 << params.max_depth) - 1
    feature = np.zeros((rounds, 1, classes, splits), np.int64)
    new = Ensemble(feature, np.full(feature.shape, np.inf), np.zeros(feature.shape), np.zeros((rounds, 1, classes, splits + 1)))
    if so_far is None:
        share = np.bincount(label, weight, minlength=classes) / weight.sum()
        start = Ensemble(*(np.zeros((1, *part.shape[1:]), part.dtype) for part in new.parts()))
        start.threshold[:] = np.inf
        start.value[:] = np.log(np.maximum(share, 1e-15))[None, None, :, None]
        so_far, new = start, start.then(new)
    rows, scores = _Rows(x, params.max_bins), so_far.scores(x)
    own = np.arange(classes)[:, None] == label
    chosen = rows.features if params.feature_subset == "all" else max(1, round(float(params.feature_subset) * rows.features))
    for i in range(len(new.feature) - rounds, len(new.feature)):
        chance = probabilities(scores)
        slope, curve = weight * (chance - own), weight * chance * (1 - chance) * classes / max(1, classes - 1)
        number = so_far.rounds + 1 + i - (len(new.feature) - rounds)
        for k in range(classes):
            columns = np.sort(np.random.default_rng((params.seed, number, k, member)).permutation(rows.features)[:chosen])
            *tree, leaf = _grow(rows, slope[k], curve[k], columns, params)
            for part, found in zip(new.parts(), tree, strict=True):
                part[i, 0, k] = found
            scores[k] += tree[3][leaf]
    return new


def matrix(features: pa.Array) -> np.ndarray:
    """An array column as rows of numbers; a missing value lies below all others."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    flat = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.where(np.isnan(flat), -np.inf, flat).reshape(len(features), -1)


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(held).combine_chunks() if held else None


@dataclass
class Fit:
    """A fitted ensemble, the number of its best round, and the validation loss after each round measured."""

    ensemble: Ensemble
    best: int
    losses: list[float]


def patience_best(losses: list[float], patience: int) -> tuple[int, bool]:
    """(best number of rounds, stopped early) under the patience rule."""
    best_i, best = 0, float("inf")
    for i, v in enumerate(losses):
        if v < best:
            best_i, best = i, v
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


def boost(train: DataFrame, classes: int, params: dict[int, BoostParams], validation: DataFrame | None = None, patience: int = 100) -> dict[int, Fit]:
    """Fits one ensemble for each value of ``fit``.

    ``train`` has the columns fit, label (class number), weight and features; ``validation``
    has fit, label and features. ``params`` gives each fit's settings. A fit with validation rows
    keeps its best round and stops ``patience`` rounds after it; another one gets all its rounds.
    """
    spark = train.sparkSession
    sizes = {r["fit"]: r["count"] for r in train.groupBy("fit").count().collect()}
    members = {fit: min(params[fit].most_members, -(-n // params[fit].member_rows)) for fit, n in sizes.items()}
    slots = [(fit, m) for fit in sorted(sizes) for m in range(members[fit])]
    if not slots:
        return {}
    hashed, slot = F.xxhash64("label", "weight", "features"), F.lit(None)
    for fit, n in sizes.items():
        share = members[fit] * params[fit].member_rows / n
        taken = F.lit(True) if share >= 1 else F.shiftrightunsigned("_hash", 1) < F.lit(int(share * HASH_STEPS))
        member = F.pmod(F.xxhash64("_hash"), F.lit(members[fit])) + slots.index((fit, 0))
        slot = F.when((F.col("fit") == fit) & taken, member).otherwise(slot)
    dealt = train.withColumn("_hash", hashed).withColumn("slot", slot.cast("int")).where("slot is not null")
    dealt = materialize(dealt.select("slot", "_hash", "label", "weight", "features").repartitionById(len(slots), F.col("slot")))
    measured = set()
    if validation is not None:
        validation = materialize(validation.select("fit", "label", "features"))
        measured = {r["fit"] for r in validation.select("fit").distinct().collect()}

    fits: dict[int, Fit] = {}
    going = set(sizes)
    while going:
        grown = {fit: f.ensemble for fit, f in fits.items() if fit in going}
        rounds = {}
        for fit in going:
            so_far = grown[fit].rounds if fit in grown else 0
            left = params[fit].max_iter - so_far
            rounds[fit] = min(left, max(2 * patience, so_far // 2)) if fit in measured else left
        shared = spark.sparkContext.broadcast(grown)

        def grow(batches: Iterator[pa.RecordBatch], shared=shared, rounds=rounds) -> Iterator[pa.RecordBatch]:
            rows = _table(batches)
            if rows is None:
                return
            fit, member = slots[rows.column("slot")[0].as_py()]
            # One order for the same rows, however they came here.
            rows = rows.take(np.argsort(rows.column("_hash").to_numpy(), kind="stable"))
            before = shared.value.get(fit)
            new = grow_rounds(
                matrix(rows.column("features")), rows.column("label").to_numpy(), rows.column("weight").to_numpy(), classes,
                before and before.of_member(member), rounds[fit], params[fit], member,
            )
            parts = [pa.array([part.tobytes()], pa.binary()) for part in new.parts()]
            yield pa.RecordBatch.from_arrays([pa.array([fit], pa.int32()), pa.array([member], pa.int32()), *parts], names=["fit", "member", "feature", "threshold", "gain", "value"])

        schema = "fit int, member int, feature binary, threshold binary, gain binary, value binary"
        active = [i for i, (fit, _) in enumerate(slots) if fit in going]
        found = dealt.where(F.col("slot").isin(active)).mapInArrow(grow, schema).collect()
        for fit in going:
            splits = (1 << params[fit].max_depth) - 1
            own = sorted((r for r in found if r["fit"] == fit), key=lambda r: r["member"])
            new = Ensemble(*(
                np.concatenate([np.frombuffer(r[name], kind).reshape(-1, 1, classes, width) for r in own], axis=1)
                for name, kind, width in (("feature", np.int64, splits), ("threshold", float, splits), ("gain", float, splits), ("value", float, splits + 1))
            ))
            whole = grown[fit].then(new) if fit in grown else new
            fits[fit] = Fit(whole, whole.rounds, [])
        shared.unpersist()
        to_measure = {fit: fits[fit].ensemble for fit in going & measured}
        losses = round_losses(validation, to_measure) if to_measure else {}
        for fit in sorted(going):
            if fit in losses:
                best, stopped = patience_best(losses[fit], patience)
                fits[fit].best, fits[fit].losses = best, losses[fit][: best + patience] if stopped else losses[fit]
                if not stopped and fits[fit].ensemble.rounds < params[fit].max_iter:
                    continue
                fits[fit].ensemble = fits[fit].ensemble.first(best)
            going.discard(fit)
    return fits


def round_losses(validation: DataFrame, ensembles: dict[int, Ensemble]) -> dict[int, list[float]]:
    """The mean log loss of each fit's validation rows after every round from 1 on."""
    shared = validation.sparkSession.sparkContext.broadcast(ensembles)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = batch.column("fit").to_numpy()
            for fit in np.unique(of).tolist():
                rows = batch.filter(pa.array(of == fit))
                label, sums = rows.column("label").to_numpy(), []
                for scores in shared.value[fit].running_scores(matrix(rows.column("features"))):
                    top = scores.max(axis=1)
                    loss = top + np.log(np.exp(scores - top[:, None]).sum(axis=1)) - scores[:, label, np.arange(len(label))]
                    sums.extend(loss.sum(axis=1).tolist())
                yield pa.RecordBatch.from_pydict({"fit": pa.array([fit], pa.int32()), "n": [len(label)], "sums": [sums]})

    parts = validation.where(F.col("fit").isin(list(ensembles))).mapInArrow(measure, "fit int, n long, sums array<double>")
    summed = parts.select("fit", "n", F.posexplode("sums").alias("round", "loss")).groupBy("fit", "round").agg(F.sum("loss").alias("loss"), F.sum("n").alias("n"))
    losses: dict[int, list[float]] = {fit: [] for fit in ensembles}
    for row in summed.where("round > 0").sort("round").collect():
        # Rounded, so that the order in which tasks end can't decide between equal rounds.
        losses[row["fit"]].append(round(row["loss"] / row["n"], 12))
    shared.unpersist()
    return {fit: found for fit, found in losses.items() if found}

