"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every row has a place on the ring and belongs to the shard of the next virtual node
clockwise. A shard takes no more than its equal part of all rows; rows beyond that
continue clockwise to the next shard with room. So shard sizes differ by one row at
most, while most rows keep their shard when rows or shards are added.

Only the numbers of rows in equal cells of the ring go through the driver. Rows are
ranked within their cell, so no task gets more than a cell. Slots can follow an order of
the rows: it comes in blocks, and a task numbers the rows of a shard within a block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import materialize

#: Cells of the ring: this many rows each, within these powers of two.
ROWS_PER_CELL, LEAST_BITS, MOST_BITS = 500, 8, 20
#: Up to this many parts of cells (of 40 bytes) the table of parts is broadcast.
BROADCAST_PARTS = 1 << 16
#: Rows of a file in a block of the order in which they were written: this power of two.
BLOCK_BITS = 14


def _ring(n_shards: int, virtual_nodes: int, bits: int) -> list[tuple[int, int]]:
    """The virtual nodes by their last cell, each with its shard."""
    place = lambda s, v: int.from_bytes(blake2b(f"{s}/{v}".encode(), digest_size=8).digest(), "big") >> (64 - bits)
    return sorted((place(s, v), s) for s in range(n_shards) for v in range(virtual_nodes))


def fill_ring(counts: Mapping[int, int], n_shards: int, virtual_nodes: int, bits: int) -> list[tuple[int, int, int, int, int]]:
    """Deals the rows of all cells out: (cell, from rank, to rank, shard, first slot)."""
    ring = _ring(n_shards, virtual_nodes, bits)
    ends = [cell for cell, _ in ring]
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    parts, beyond = [], []

    def put(cell: int, low: int, high: int, shard: int) -> int:
        taken = min(high - low, room[shard])
        if taken:
            parts.append((cell, low, low + taken, shard, used[shard]))
            room[shard] -= taken
            used[shard] += taken
        return low + taken

    for cell in sorted(counts):
        node = bisect_left(ends, cell) % len(ring)
        low = put(cell, 0, counts[cell], ring[node][1])
        if low < counts[cell]:
            beyond.append((cell, low, node))
    for cell, low, node in beyond:
        while low < counts[cell]:
            node = (node + 1) % len(ring)
            low = put(cell, low, counts[cell], ring[node][1])
    return parts


def written_order() -> tuple[Column, Column]:
    """The order in which rows read from Parquet were written: the block, and the row's place there.

    Spark numbers the files of a table in the order of its partitions, with five digits or more.
    """
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    return F.struct(F.length(F.regexp_extract(name, r"^part-(\d+)", 1)).alias("digits"), name.alias("file"), F.shiftright(row, BLOCK_BITS).alias("part")), row


def _number_in_order(rows: DataFrame) -> DataFrame:
    """Sets ``slot`` by _block and _row: the shard's rows in earlier blocks, then those within the block."""
    blocks = rows.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("shard", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_row")) - 1
    return rows.withColumn("_within", within).join(blocks, ["shard", "_block"]).withColumn("slot", F.col("_before") + F.col("_within"))


def assign_shards(rows: DataFrame, n_shards: int = 8, place: Column | None = None, virtual_nodes: int = 128, order: tuple[Column, Column] | None = None) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (from 0 without gaps within a shard).

    ``place``: a 64-bit hash of what identifies a row, by default of doc_id and text.
    ``order``: the block of each row and its place there, both sortable and together
    unique; slots then follow that order. Without it they follow the ring, and which of
    several rows with equal hashes gets which slot is left open. Nulls hash like any value,
    and an empty table gives an empty result. Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    ordered = dict(zip(("_block", "_row"), order or (), strict=False))
    rows = rows.select(*columns, *[c.alias(n) for n, c in ordered.items()], (F.xxhash64("doc_id", "text") if place is None else place).alias("_place"))
    n = rows.count()
    bits = min(MOST_BITS, max(LEAST_BITS, (n // ROWS_PER_CELL).bit_length()))
    rows = rows.withColumn("_cell", F.shiftrightunsigned("_place", 64 - bits))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}
    parts = fill_ring(counts, n_shards, virtual_nodes, bits)
    names = ["_cell", "_low", "_high", "shard", "_slot"]
    table = spark.createDataFrame(pd.DataFrame(parts, columns=names, dtype="int64"), "_cell long, _low long, _high long, shard long, _slot long")
    table = table.withColumn("shard", F.col("shard").cast("int"))
    if len(parts) <= BROADCAST_PARTS:
        table = F.broadcast(table)
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_place", "doc_id", *ordered)) - 1)
    held = (F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high"))
    dealt = ranked.join(table, "_cell").where(held)
    if order:
        dealt = _number_in_order(dealt.select(*columns, "shard", *ordered))
    else:
        dealt = dealt.withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_low"))
    return dealt.select(*columns, "shard", "slot")


def document_shards(documents: DataFrame, n_shards: int = 8) -> DataFrame:
    """The shard and slot of each document, with its size and the checksum of its text.

    size: UTF-8 bytes of the text plus 1; a null text counts as an empty one. Shards get
    equal numbers of rows, at most one apart. grown_shard is null: with another shard,
    rows may also move between the old ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(materialize(rows), n_shards, F.xxhash64("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
