"""Near-duplicate documents by MinHash, odd sketches and an exact check.

A document is the set of its distinct word shingles. Two documents are linked if their
sets are similar enough; linked documents, also over others, form a group.

1. A task turns each text into MinHash samples. Bands of samples are the keys under which
   similar sets meet; all samples are folded into an odd sketch: a bitmap in which each
   sample flips one bit. The bits in which two sketches differ tell how many samples
   differ, most precisely for similar sets.
2. Documents with equal sets are one from here on, however many there are.
3. Sets that share a band are compared by sketch. Only what connects them is kept, a row
   for each set at most, and never all pairs.
4. Within the groups found so far, the full sets decide which links hold.

Groups larger than a block are split into pairs of blocks, so no task gets a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.graph import connected_components
from wearcast.llm.groups import in_block_pairs, whole_groups
from wearcast.llm.text import SPACED, mix, text_slices, words_of
from wearcast.session import materialize

#: Bands and samples in each. Sets of similarity 0.85 share no band in 3 of a million cases.
BANDS, ROWS = 40, 8
SKETCH_BITS = 1024
#: Sketches must show this much less than the similarity asked for: over 5 standard errors of the samples.
MARGIN = 0.12
#: Members of a group that meet as one; larger groups are split into pairs of such blocks.
BLOCK = 200

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1 << 31, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SALTS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64))
    for _, _, data, offsets in text_slices(texts):
        words = words_of(data, offsets, SPACED)
        n = len(words.hashes)
        rolled = np.zeros(max(0, n - width + 1), dtype=np.uint64)
        for k in range(width if len(rolled) else 0):
            rolled += words.hashes[k : k + len(rolled)] * factors[k]
        rolled = mix(rolled)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                yield mix(np.array([(words.hashes[a:b] * factors[: b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.empty(0, np.uint64)


def samples_of(shingles: np.ndarray) -> np.ndarray:
    """The least hash of a set under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(least, (_FACTORS[:, None] * short[None, i : i + 4096]).min(axis=1), out=least)
    return least


def bands_and_sketch(samples: np.ndarray) -> tuple[np.ndarray, bytes]:
    salted = mix((samples.astype(np.uint64) + np.uint64(1)) * _SALTS)
    bands = mix(salted.reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    flips = np.bincount((salted >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return bands.view(np.int64), np.packbits((flips & 1).astype(np.uint8)).tobytes()


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity may differ, on average."""
    differing = 2 * BANDS * ROWS * (1 - similarity)
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * differing / SKETCH_BITS))))


def _tied(alike: np.ndarray) -> np.ndarray:
    """For each member the first one that it is connected with, directly or over others."""
    label = np.arange(len(alike))
    while True:
        least = np.minimum(label, np.where(alike, label, len(alike)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _alike_by_sketch(sketches: np.ndarray, most: int) -> np.ndarray:
    alike = np.empty((len(sketches), len(sketches)), dtype=bool)
    for i, own in enumerate(sketches):
        alike[i] = np.bitwise_count(sketches ^ own).sum(axis=1) <= most
    return alike


def _alike_by_sets(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """The links of sets first[i]:first[i + 1] of ``values``, or as many of them as connect the same sets."""
    n, sizes = len(first) - 1, np.diff(first)
    numbers = np.unique(values, return_inverse=True)[1]
    present = np.zeros(numbers.max() + 1, dtype=bool)
    alike, label = np.eye(n, dtype=bool), np.arange(n)
    for i in range(n):
        if (label == label[i]).all():
            continue
        own = numbers[first[i] : first[i + 1]]
        present[own] = True
        shared = np.add.reduceat(present[numbers], first[:-1], dtype=np.int64)
        present[own] = False
        links = 100 * shared >= percent * (sizes + len(own) - shared)
        alike[i] |= links
        alike[:, i] |= links
        label[np.isin(label, label[links])] = label[i]
    return alike


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """For each document: doc_id, n_shingles, component_id and kept.

    Words are runs without ASCII white space, A-Z as a-z. Documents are linked if
    100 * shared >= ``percent`` * all of their distinct shingles of ``width`` words.
    ``percent`` is 85 or more, which the bands are made for.
    component_id is the smallest doc_id in the group; that document is kept. Documents
    without words have no shingles and are groups of their own. Rows with one doc_id count
    as one document. A document without id is kept, with a null component_id, unless
    its set equals that of another one.
    """
    if percent < 85:
        raise ValueError("the bands would miss many pairs less than 85 percent alike")
    most = most_differing_bits(max(0.0, percent / 100 - MARGIN))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text"), width):
                bands, sketch = bands_and_sketch(samples_of(shingles)) if len(shingles) else ([], None)
                digest = (mix(shingles + np.uint64(k)).sum(dtype=np.uint64).astype(np.int64) for k in (1, 2))
                rows.append((len(shingles), *digest, bands, sketch))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", "n_shingles", "d1", "d2", "bands", "sketch"]
            )

    found = materialize(texts.mapInArrow(sketched, "doc_id bigint, n_shingles bigint, d1 bigint, d2 bigint, bands array<bigint>, sketch binary"))
    sets = materialize(found.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))

    # Bands that sets share; of several bands with the same members one is enough.
    keys = sets.select(F.explode("bands").alias("key"), "id")
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")).where("n > 1")
    shared = materialize(shared.groupBy("n", "members").agg(F.min("key").alias("key")).select("key", "n"))
    members = materialize(keys.join(shared, "key")).join(sets.select("id", "sketch"), "id")

    def tied_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first in whole_groups(batches, ["key", "_i", "_j"]):
            ids = rows.column("id").to_numpy()
            sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            to = ids.copy()
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                to[a:b] = ids[a:b][_tied(_alike_by_sketch(sketches[a:b], most))]
            yield pa.RecordBatch.from_pydict({"a": ids[to != ids], "b": to[to != ids]})

    candidates = in_block_pairs(members, "key", "id", F.col("n"), BLOCK).select("key", "_i", "_j", "id", "sketch").mapInArrow(tied_by_sketch, "a bigint, b bigint")
    groups = connected_components(candidates)
    groups = groups.join(materialize(groups.groupBy("component").agg(F.count("*").alias("n"))), "component")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets_ = [x.tobytes() for x in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("component"), batch.column("n"), batch.column("id"), pa.array(sets_, pa.binary())], names=["component", "n", "id", "set"])

    def tied_by_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first in whole_groups(batches, ["component", "_i", "_j"]):
            ids, raw = rows.column("id").to_numpy(), rows.column("set").to_pylist()
            to = ids.copy()
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                own = [np.frombuffer(x, dtype=np.uint64) for x in raw[a:b]]
                alike = _alike_by_sets(np.concatenate(own), np.cumsum([0, *map(len, own)]), percent)
                to[a:b] = ids[a:b][_tied(alike)]
            yield pa.RecordBatch.from_pydict({"a": ids[to != ids], "b": to[to != ids]})

    full = texts.join(groups, texts["doc_id"] == groups["id"]).select("component", "n", "id", "text").where("text is not null").mapInArrow(with_sets, "component bigint, n bigint, id bigint, set binary").where("length(set) > 0")
    links = in_block_pairs(full, "component", "id", F.col("n"), BLOCK).select("component", "_i", "_j", "id", "set").mapInArrow(tied_by_set, "a bigint, b bigint")
    linked = connected_components(links)

    least = sets.select("d1", "d2", "id").join(linked, "id", "left").select("d1", "d2", F.coalesce("component", "id").alias("component_id"))
    rows = found.select("doc_id", "n_shingles", "d1", "d2").join(materialize(least), ["d1", "d2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def without_near_duplicates(documents: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """``documents`` with one of each group left; rows with one doc_id are reduced to one."""
    dropped = near_duplicates(documents, percent, width).where("not kept").select("doc_id").distinct()
    left = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    return left.withColumn("_unnamed", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).dropDuplicates(["doc_id", "_unnamed"]).drop("_unnamed")
