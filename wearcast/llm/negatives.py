"""Hard negatives: vectors of another label that score a little below an anchor's positives.

Each task packs its vectors into R-trees by sort-tile-recursion, label by label. A box
bounds every coordinate of the vectors in it, and so their inner product with an anchor from
above and below. A search takes the most promising box first, for all anchors that it may
still matter to, and leaves out boxes that lie outside an anchor's score window, hold no
wanted label, or can't reach what the anchor has already found.

Anchors go to the tasks in blocks of a fixed size. Vectors are never shuffled or paired up:
a task returns the few best for each anchor, and those of all tasks are ranked together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import materialize

#: Anchors sent to all tasks at once.
ANCHOR_BLOCK = 4096
#: Vectors in a leaf, boxes in a larger box, and vectors packed into one tree.
LEAF, FAN, TREE = 128, 8, 1 << 16
#: Coordinates that vectors are tiled by, those with the widest spread first.
TILED = 3


def str_order(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An order in which each ``leaf`` consecutive vectors lie close together."""
    spread = np.argsort(-vectors.var(axis=0), kind="stable")[:TILED]

    def tiled(rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or not len(axes):
            return [rows]
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        slabs = int(np.ceil(leaves ** (1 / len(axes))))
        size = -(-leaves // slabs) * leaf
        return [part for i in range(0, len(rows), size) for part in tiled(rows[i : i + size], axes[1:])]

    return np.concatenate(tiled(np.arange(len(vectors)), spread))


class RTree:
    """Boxes over vectors of one label."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, label: int):
        order = str_order(vectors)
        self.ids, self.vectors, self.label = ids[order], vectors[order], label
        starts = np.arange(0, len(ids), LEAF)
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        #: Levels from the leaves up: box i covers the boxes from i * FAN on of the level below.
        self.levels = [(low, high)]
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))


@dataclass
class Wanted:
    """What to look for: row i wants the ``k`` highest scores with ``anchor[i]`` from low[i] to high[i].

    With ``same``, only vectors of the anchor's label count, otherwise only those of others.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same: bool


class Search:
    """The best scores found so far for each wanted row; equal scores go to the smaller id."""

    def __init__(self, wanted: Wanted):
        self.wanted = wanted
        self.rises, self.falls = np.maximum(wanted.vectors, 0), np.minimum(wanted.vectors, 0)
        self.floor = wanted.low.astype(np.float64)
        self.row, self.id, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def through(self, tree: RTree) -> None:
        """Best-first over the boxes of ``tree``: the one with the highest possible score comes first."""
        w = self.wanted
        fits = (w.labels[w.anchor] == tree.label) == w.same
        queue, number = [], 0

        def offer(level: int, boxes: np.ndarray, rows: np.ndarray) -> None:
            nonlocal number
            low, high = (side[boxes] for side in tree.levels[level])
            anchors, place = np.unique(w.anchor[rows], return_inverse=True)
            above = (self.rises[anchors] @ high.T + self.falls[anchors] @ low.T)[place]
            below = (self.rises[anchors] @ low.T + self.falls[anchors] @ high.T)[place]
            open_ = (above >= self.floor[rows, None]) & (below <= w.high[rows, None])
            for j in np.flatnonzero(open_.any(axis=0)).tolist():
                own = open_[:, j]
                number += 1
                heapq.heappush(queue, (-above[own, j].max(), number, level, int(boxes[j]), rows[own], above[own, j]))

        top = len(tree.levels) - 1
        if fits.any():
            offer(top, np.arange(len(tree.levels[top][0])), np.flatnonzero(fits))
        while queue:
            _, _, level, box, rows, above = heapq.heappop(queue)
            rows = rows[above >= self.floor[rows]]
            if not len(rows):
                continue
            if level:
                offer(level - 1, np.arange(box * FAN, min((box + 1) * FAN, len(tree.levels[level - 1][0]))), rows)
            else:
                self._compare(tree.ids[box * LEAF : (box + 1) * LEAF], tree.vectors[box * LEAF : (box + 1) * LEAF], rows)

    def _compare(self, ids: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> None:
        w = self.wanted
        anchors, place = np.unique(w.anchor[rows], return_inverse=True)
        scores = (w.vectors[anchors] @ vectors.T)[place]
        good = (scores >= self.floor[rows, None]) & (scores <= w.high[rows, None]) & (w.ids[w.anchor[rows], None] != ids)
        at, which = np.nonzero(good)
        if not len(at):
            return
        row, new, score = rows[at], ids[which], scores[at, which]
        # Only the rows that found something are ranked again.
        touched = np.isin(self.row, row)
        row, new, score = np.append(self.row[touched], row), np.append(self.id[touched], new), np.append(self.score[touched], score)
        order = np.lexsort((new, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        keep = rank < w.k
        row, new, score, rank = row[keep], new[order][keep], score[order][keep], rank[keep]
        self.row, self.id, self.score = (np.append(a[~touched], b) for a, b in ((self.row, row), (self.id, new), (self.score, score)))
        full = rank == w.k - 1
        self.floor[row[full]] = np.maximum(self.floor[row[full]], score[full])


def _found(rows: DataFrame, wanted: Wanted) -> DataFrame:
    """For each wanted row the best of every task: row, id and score."""
    sent = rows.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held, size = Search(sent.value), [], 0

        def pack() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
            vectors = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            for label in np.unique(labels):
                own = labels == label
                best.through(RTree(ids[own], vectors[own], label))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= TREE:
                pack()
                held, size = [], 0
        if held:
            pack()
        yield pa.RecordBatch.from_pydict({"row": best.row, "id": best.id, "score": best.score})

    found = rows.mapInArrow(search, "row long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted.k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives the best negatives within a window of the positive's score.

    A score is the inner product of two vectors whose components x became floor(scale * x);
    higher ones come first, equal ones by id. An anchor's positives are the best ``positives`` other
    rows of its label. Negatives have another label and a score of ``window[0]`` to ``window[1]``
    percent of the positive's, so there are none below a negative score.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id or label, and vectors that are null, empty or hold a null or non-finite
    component, take no part; nor do vectors of another length than the most common one. Of
    anchors with one id the least by label and vector counts. A row is never compared with rows of
    its own id; other repeated rows count each. Other columns play no role.
    """
    spark = vectors.sparkSession
    double = F.transform(F.col(vector), lambda x: x.cast("double"))
    bad = F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), double.alias("v"), is_anchor.alias("q"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & ~F.coalesce(bad, F.lit(True)))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("q").alias("anchors")).orderBy(F.desc("rows"), "n").limit(1).collect()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    parts = []
    if lengths:
        rows, blocks = rows.where(F.size("v") == lengths[0]["n"]), -(-lengths[0]["anchors"] // ANCHOR_BLOCK)
        anchors = rows.where("q").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))))
        for b in range(blocks):
            block = anchors.where(F.col("block") == b).groupBy("id").agg(F.min(F.struct("label", "v")).alias("a")).select("id", "a.*").sort("id").toArrow()
            if block.num_rows:
                part = _of_block(rows.select("id", "label", "v"), block, positives, negatives, window)
                parts.append(materialize(part) if blocks > 1 else part)
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def _of_block(rows: DataFrame, block: pa.Table, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    ids, labels = block.column("id").to_numpy(), block.column("label").to_numpy()
    own = block.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    every = np.arange(len(ids))
    anything = np.full(len(ids), np.inf)
    # At most ``positives`` rows for each anchor of the block.
    near = _found(rows, Wanted(ids, labels, own, every, -anything, anything, positives, True)).sort("row", "rank").toArrow()
    anchor, score = near.column("row").to_numpy(), near.column("score").to_numpy()
    low, high = np.ceil(window[0] * score / 100), np.floor(window[1] * score / 100)
    pairs = pa.table({
        "row": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": near.column("id"), "positive_score": score.astype(np.int64),
    })
    found = _found(rows, Wanted(ids, labels, own, anchor, low, high, negatives, False))
    pairs = F.broadcast(rows.sparkSession.createDataFrame(pairs))
    return found.join(pairs, "row").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
    )


def negatives_of_every_50th(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for each vector whose id is divisible by 50."""
    return hard_negatives(embeddings, F.pmod("vec_id", F.lit(50)) == 0)
