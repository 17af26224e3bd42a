"""Hard negatives against comparing every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _by_hand(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if label is not None and i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    own = {}
    for i, v, label in good:
        if i in anchors:
            own[i] = min(own.get(i, (label, v)), (label, v))
    found = []
    for a, (la, va) in own.items():
        scored = sorted((-sum(x * y for x, y in zip(va, v, strict=True)), i, label) for i, v, label in good if i != a)
        for p, positive, _ in [r for r in scored if r[2] == la][:5]:
            inside = [r for r in scored if r[2] != la and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            found += [(a, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 3])
def test_negatives_equal_comparing_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(negatives, "LEAF", 4)
    monkeypatch.setattr(negatives, "FAN", 3)
    rng = random.Random(block)
    vector = lambda: [rng.choice([-0.5, 0.25, 0.25, 0.5, rng.random()]) for _ in range(6)]
    rows = [(i, vector(), rng.randrange(4), "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 4, None) for i in range(40)] + [rows[7], rows[7], (20, vector(), 1, None)]
    rows += [(400, None, 1, None), (401, [], 1, None), (402, [None] * 6, 1, None), (403, [float("nan")] * 6, 2, None), (410, vector(), None, None), (None, vector(), 1, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == _by_hand(rows, {i for i in range(0, 500, 10)})


def test_no_rows_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.negatives_of_every_50th(empty).collect() == []
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1, "x")], SCHEMA)
    assert negatives.negatives_of_every_50th(alone).collect() == []


def test_boxes_spare_most_comparisons_of_vectors_in_groups(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8)) * 100
    vectors = np.floor(np.repeat(centres, 500, axis=0) + rng.normal(size=(20000, 8)))
    compared = []
    plain = negatives.Search._compare
    monkeypatch.setattr(negatives.Search, "_compare", lambda self, ids, v, rows: (compared.append(len(ids) * len(rows)), plain(self, ids, v, rows)))
    first = np.arange(0, 20000, 500)
    wanted = negatives.Wanted(first, np.zeros(40, int), vectors[first], np.arange(40), np.full(40, -np.inf), np.full(40, np.inf), 5, True)
    search = negatives.Search(wanted)
    search.through(negatives.RTree(np.arange(20000), vectors, 0))
    scores = vectors[first] @ vectors.T
    scores[np.arange(40), first] = -np.inf
    best = {(i, j) for i in range(40) for j in np.lexsort((np.arange(20000), -scores[i]))[:5].tolist()}
    assert set(zip(search.row.tolist(), search.id.tolist(), strict=True)) == best
    assert sum(compared) < 0.3 * 40 * 20000
