"""Exact search for the vectors with the highest inner products.

Each vector is cut into equal segments; a segment is summed up by its mean and standard
deviation. From these follows the least distance that two vectors can have, and so the
highest inner product: with m for means, d for deviations and w for the width,
``q . x = (|q|^2 + |x|^2 - |q - x|^2) / 2 <= sum of w * (m_q * m_x + d_q * d_x)``.
Bounds are taken with few segments first, then with more; only pairs that could still
get among the best are multiplied out.

Queries go to the tasks in blocks of a fixed size, and each task keeps the best found
for each of them, so vectors are neither shuffled nor paired up as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import materialize

#: Queries sent to all tasks at once.
QUERY_BLOCK = 8192
#: Segments at each level; vectors are padded with zeros to a multiple of the last.
LEVELS = (1, 4, 16)
#: Pairs multiplied out at once.
PAIRS = 1 << 17


def _padded(vectors: np.ndarray) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % LEVELS[-1])))


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that products add up to the bound."""
    parts = vectors.reshape(len(vectors), segments, vectors.shape[1] // segments)
    return np.hstack([parts.mean(axis=2), parts.std(axis=2)]) * np.sqrt(parts.shape[2])


class _Best:
    """The k highest scores of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, vectors, k
        self.levels = [_summary(vectors, s) for s in LEVELS]
        self.size = np.sqrt((vectors**2).sum(axis=1))
        self.floor = np.full(len(ids), -np.inf)
        self.query = np.empty(0, np.int64)
        self.id = np.empty(0, np.int64)
        self.score = np.empty(0, np.float64)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        slack = 1e-9 * (1 + self.size[:, None] * np.sqrt((vectors**2).sum(axis=1)))
        open_ = self.query_ids[:, None] != ids
        for segments, mine in zip(LEVELS, self.levels, strict=True):
            left = np.flatnonzero(open_.any(axis=0))
            open_[:, left] &= mine @ _summary(vectors[left], segments).T + slack[:, left] >= self.floor[:, None]
        query, candidate = np.nonzero(open_)
        scores = [
            np.einsum("ij,ij->i", self.queries[query[i : i + PAIRS]], vectors[candidate[i : i + PAIRS]]) for i in range(0, len(query), PAIRS)
        ]
        if scores:
            self.keep(query, ids[candidate], np.concatenate(scores))

    def keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = np.append(self.query, query), np.append(self.id, ids), np.append(self.score, scores)
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, rank = order[rank < self.k], query[rank < self.k], rank[rank < self.k]
        self.query, self.id, self.score = query, ids[order], scores[order]
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], self.score[last])


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = batch.column(1).flatten().to_numpy(zero_copy_only=False)
    return batch.column(0).to_numpy(zero_copy_only=False), _padded(values.reshape(batch.num_rows, len(values) // batch.num_rows))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` highest scores of each query row: query_id, rank (from 1), vec_id, score.

    A score is the inner product of the vectors with each component x turned into
    floor(scale * x), so it is a whole number. Equal scores stand by id. A vector isn't
    compared with rows of its own id; other repeated rows count each. Rows without an id,
    and vectors that are null, empty or hold a null or non-finite component, take no part;
    nor do vectors of another length than the most common one. There are fewer than ``k``
    rows for a query only if there are fewer other vectors.
    """
    spark = vectors.sparkSession
    double = F.transform(F.col(vector), lambda x: x.cast("double"))
    bad = F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), double.alias("v"), is_query.alias("q")).where(F.col("id").isNotNull() & (F.size("v") > 0) & ~F.coalesce(bad, F.lit(True)))
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("q").alias("queries")).orderBy(F.desc("rows"), "n").limit(1).collect()
    schema = "query_id long, vec_id long, score double"
    found = spark.createDataFrame([], schema)
    if lengths:
        width, blocks = lengths[0]["n"], -(-lengths[0]["queries"] // QUERY_BLOCK)
        rows = rows.where(F.size("v") == width)
        parts = []
        for b in range(blocks):
            block = rows.where(F.col("q") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == b)).select("id", "v").distinct().toArrow()
            if block.num_rows:
                part = _search(rows.select("id", "v"), block, k, schema)
                parts.append(materialize(part) if blocks > 1 else part)
        found = reduce(DataFrame.union, parts, found) if parts else found
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def _search(rows: DataFrame, block: pa.Table, k: int, schema: str) -> DataFrame:
    ids, vectors = _arrays(block.combine_chunks().to_batches()[0])
    # The queries among themselves give each a score that its k-th best can't be below.
    first = _Best(ids, vectors, k)
    first.offer(ids[:512], vectors[:512])
    sent = rows.sparkSession.sparkContext.broadcast((ids, vectors, first.floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, floor = sent.value
        best = _Best(query_ids, queries, k)
        best.floor = floor.copy()
        for batch in batches:
            if batch.num_rows:
                ids, vectors = _arrays(batch)
                step = max(64, (1 << 22) // len(query_ids))
                for i in range(0, len(ids), step):
                    best.offer(ids[i : i + step], vectors[i : i + step])
        if len(best.query):
            yield pa.RecordBatch.from_pydict({"query_id": pa.array(query_ids[best.query]), "vec_id": pa.array(best.id), "score": pa.array(best.score)})

    return rows.mapInArrow(search, schema)


def neighbours_of_every_50th(embeddings: DataFrame) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by 50."""
    return nearest(embeddings, F.pmod("vec_id", F.lit(50)) == 0)
