"""Walks over sorted rows group by group, and splits large groups into pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cuts a partition that is sorted by ``keys`` into batches of whole groups.

    Group i of a batch has the rows first[i]:first[i + 1]. Only the last, open group is held.
    """
    held: list[pa.RecordBatch] = []

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches(max_chunksize=None)[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        opens = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            now = batch.column(key)
            before = pa.concat_arrays([held[-1].column(key)[-1:] if held else now[:1], now[:-1]])
            differs = pc.fill_null(pc.not_equal(now, before), False)
            opens |= pc.or_(differs, pc.not_equal(now.is_null(), before.is_null())).to_numpy(zero_copy_only=False)
        opens[0] |= not held
        starts = np.flatnonzero(opens)
        rows = sum(x.num_rows for x in held)
        if len(starts) and rows + starts[-1]:
            first = starts + rows
            yield joined([*held, batch.slice(0, starts[-1])]), (np.append(0, first) if held else first).astype(np.int64)
            held = [batch.slice(starts[-1])]
        else:
            held.append(batch)
    if held:
        yield joined(held), np.array([0, sum(x.num_rows for x in held)], dtype=np.int64)


def in_block_pairs(rows: DataFrame, key: str, member: str, size: Column, block: int) -> DataFrame:
    """Deals groups out so that any two members of a group meet, in groups of 2 * ``block`` rows or so.

    ``size`` is the size of a row's group. A group of up to ``block`` members stays whole;
    a larger one is hashed into blocks, and each pair of blocks becomes a group of its own.
    The result is sorted by ``key``, _i and _j within partitions.
    """
    blocks = F.ceil(size / block).cast("int")
    mine = F.pmod(F.xxhash64(member), blocks).cast("int")
    rows = rows.withColumn("_mine", mine).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.withColumn("_i", F.least("_mine", "_other")).withColumn("_j", F.greatest("_mine", "_other")).drop("_mine", "_other")
    return rows.repartition(key, "_i", "_j").sortWithinPartitions(key, "_i", "_j")
