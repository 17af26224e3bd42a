"""Phrases whose words stand together more often than apart.

Counting every run of up to four words of a large corpus as text would shuffle many times
the corpus. Rabin-Karp fingerprints keep that small:

1. Tasks hash every single word and pair with a prefix polynomial, add up equal ones in each
   slice of text, and shuffle fingerprints with counts, packed by range. A bitmap marks the
   frequent ones.
2. Runs of three and four words can only be frequent if all their pairs are. Those runs go
   the same way and get a bitmap of their own.
3. A last pass keeps, for each marked fingerprint in a slice, a pointer to an occurrence,
   reads the phrase there, and counts again by text. So a collision of fingerprints costs a
   few rows and never changes a count, and only frequent phrases become text.

A bitmap has a fixed largest size. If more phrases are frequent than fit well, more rows
pass it, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.groups import whole_groups
from wearcast.llm.text import LOWER, mix, sequence_hashes, text_slices, words_of
from wearcast.session import materialize

#: Longest phrase in words.
LONGEST = 4
#: Text whose words are counted together before anything is shuffled.
SLICE = 1 << 21
#: Text for each range of fingerprints: about this many bytes of words and pairs come together in a task.
RANGE = 1 << 24
#: Largest bitmap, in bits; it goes to every executor.
MOST_BITS = 1 << 29

_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_ENDS
_WORD[[0x20, 0x09]] = False


class _Slice:
    """The words of some texts, and the fingerprints of their runs within pieces, different for each language."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = data
        self.words = words_of(data, offsets, _WORD)
        n = len(self.words.hashes)
        self.text = np.repeat(np.arange(len(languages)), np.diff(self.words.first))
        self.salt = languages[self.text] if n else np.empty(0, np.uint64)
        ends = np.cumsum(_ENDS[data], dtype=np.int64)
        self.piece = (ends[self.words.starts] if n else np.empty(0, np.int64)) + self.text * (len(data) + 1)

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: the first words of all runs, and their fingerprints."""
        for n, found in enumerate(sequence_hashes(self.words.hashes, LONGEST), 1):
            at = np.flatnonzero(self.piece[: len(found)] == self.piece[n - 1 :]) if len(found) else np.empty(0, np.int64)
            yield n, at, mix(found[at] ^ self.salt[at])


def _joined(column: pa.Array, first: int, end: int) -> np.ndarray:
    """The bytes of consecutive values, read in place."""
    _, ends, data = column.buffers()
    low, high = np.frombuffer(ends, np.int32)[[column.offset + first, column.offset + end]]
    return np.frombuffer(data, np.uint8)[low:high]


def _marked(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints >> np.uint64(64 - (len(bitmap) * 8).bit_length() + 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _rarer(slice_: _Slice, pairs: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs of three or more words whose pairs are all marked."""
    found, good = [], np.zeros(len(slice_.words.hashes), dtype=bool)
    for n, at, prints in slice_.runs():
        if n == 2:
            good[at] = _marked(pairs, prints)
        elif n > 2:
            keep = np.logical_and.reduce([good[at + k] for k in range(n - 1)])
            found.append(prints[keep])
    return np.concatenate(found)


def _bitmap(texts: DataFrame, least: int, ranges: int, pairs=None) -> np.ndarray:
    """Marks the fingerprints that occur ``least`` times: of words and pairs, or, given the marked pairs, of longer runs."""
    shift = np.uint64(64 - ranges.bit_length() + 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ in _slices(batches):
            prints = np.concatenate([p for n, _, p in slice_.runs() if n <= 2]) if pairs is None else _rarer(slice_, pairs.value)
            prints, counts = np.unique(prints, return_counts=True)
            first = np.flatnonzero(np.diff(prints >> shift, prepend=np.uint64(ranges))) if ranges > 1 else np.arange(min(1, len(prints)))
            ends = np.append(first, len(prints))
            yield pa.RecordBatch.from_pydict({
                "range": pa.array((prints[first] >> shift).astype(np.int64) if ranges > 1 else np.zeros(len(first), np.int64)),
                "prints": pa.array([prints[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                "counts": pa.array([counts[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
            })

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first in whole_groups(batches, ["range"]):
            prints, counts = rows.column("prints"), rows.column("counts")
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                own, n = _joined(prints, a, b).view(np.uint64), _joined(counts, a, b).view(np.int32)
                order = np.argsort(own, kind="stable")
                own = own[order]
                starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                own = own[starts][np.add.reduceat(n[order], starts, dtype=np.int64) >= least]
                yield pa.RecordBatch.from_pydict({"range": rows.column("range")[a : a + 1], "n": [len(own)], "prints": pa.array([own.tobytes()], pa.binary())})

    packed = texts.mapInArrow(counted, "range long, prints binary, counts binary")
    found = packed.repartition("range").sortWithinPartitions("range").mapInArrow(frequent, "range long, n long, prints binary")
    found = materialize(found.where("n > 0"))
    marks = found.agg(F.sum("n")).first()[0] or 0
    bits = min(MOST_BITS, max(8 * ranges, 1 << (16 * marks).bit_length(), 1 << 13))
    width = bits // ranges // 8

    def part_of_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for prints in batch.column("prints").to_pylist():
                places = np.frombuffer(prints, np.uint64) >> np.uint64(64 - bits.bit_length() + 1)
                own = np.zeros(width * 8, np.uint8)
                own[places % np.uint64(width * 8)] = 1
                parts.append(np.packbits(own, bitorder="little").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("range"), pa.array(parts, pa.binary())], names=["range", "part"])

    bitmap = np.zeros(bits // 8, np.uint8)
    for row in found.mapInArrow(part_of_bitmap, "range long, part binary").toLocalIterator():
        bitmap[row["range"] * width : (row["range"] + 1) * width] = np.frombuffer(row["part"], np.uint8)
    return bitmap


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in batches:
        salts = batch.column("salt").to_numpy().view(np.uint64)
        for low, high, data, offsets in text_slices(batch.column("text"), SLICE):
            yield _Slice(data, offsets, salts[low:high])


def _text_of(low: bytes) -> bytes:
    return b" ".join(low.replace(b"\t", b" ").split()) if b"\t" in low or b"  " in low else low


def phrase_counts(documents: DataFrame, least: int = 30, text: str = "text", language: str = "lang") -> DataFrame:
    """How often each run of 1 to 4 words occurs in each language: language, phrase, words and f, for f >= ``least``.

    The row without a phrase has the number of all words of the language. Words are runs
    without spaces and tabs, A-Z as a-z, and no phrase goes over one of ``.,;:!?`` or a line
    end. Occurrences may overlap. Null texts are empty, a null language is ``und``. Repeated
    rows count each. Whole texts are read, however long.
    """
    texts = documents.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.col(text).cast("string").alias("text"))
    texts = texts.where("length(text) > 0").withColumn("salt", F.xxhash64("language"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges, spark = 1 << int(size // RANGE).bit_length(), documents.sparkSession
    hashed = texts.select("salt", "text")
    pairs = spark.sparkContext.broadcast(_bitmap(hashed, least, ranges))
    longer = spark.sparkContext.broadcast(_bitmap(hashed, least, ranges, pairs))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("language")
            salts = batch.column("salt").to_numpy().view(np.uint64)
            for low, high, data, offsets in text_slices(batch.column("text"), SLICE):
                slice_ = _Slice(data, offsets, salts[low:high])
                words, lowered = slice_.words, LOWER[data].tobytes()
                sizes = np.bincount(slice_.text, minlength=high - low)
                yield _counted(names.slice(low, high - low), [None] * (high - low), 0, sizes)
                for n, at, prints in slice_.runs():
                    keep = _marked((pairs if n <= 2 else longer).value, prints)
                    at, prints = at[keep], prints[keep]
                    _, pointer, counts = np.unique(prints, return_index=True, return_counts=True)
                    first = at[pointer]
                    begins, ends = words.starts[first], words.starts[first + n - 1] + words.sizes[first + n - 1]
                    found = [_text_of(lowered[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                    yield _counted(names.take(pa.array(slice_.text[first] + low)), found, n, counts)

    rows = texts.mapInArrow(read, "language string, phrase binary, words int, f long")
    return rows.groupBy("language", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | F.col("phrase").isNull())


def _counted(language: pa.Array, phrases: list, words: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [language, pa.array(phrases, pa.binary()), pa.array(np.full(len(phrases), words, np.int32)), pa.array(counts.astype(np.int64))],
        names=["language", "phrase", "words", "f"],
    )


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(counts: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The phrases of :func:`phrase_counts` that hold together best: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs a times is cut in two; l and r say how often the parts occur, and the
    cut with the lowest floor(2000000 * a / (l + r)) gives the score, the first such cut on a tie.
    A phrase goes if a longer one around it has ``covered_percent`` of its occurrences or more.
    The ``top`` best of each language stay: by score, a, then the phrase in byte order. n is the
    number of all words of the language. Counts are multiplied as decimals, so large ones are exact.
    """
    counts = materialize(counts)
    phrases = counts.where("words > 1").select("language", "phrase", "words", F.col("f").alias("a"))
    known = counts.where("words > 0").select("language", F.col("phrase").alias("part"), F.col("f"))
    exact = lambda c: F.col(c).cast("decimal(24,0)")

    inside = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = inside.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inside = inside.groupBy("language", _part(F.col("from"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    left = phrases.join(inside, ["language", "phrase"], "left").where(F.coalesce(100 * exact("around") < covered_percent * exact("a"), F.lit(True)))

    cut = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.withColumn("head", _part(F.lit(1), F.col("k"))).withColumn("tail", _part(F.col("k") + 1, F.col("words") - F.col("k")))
    cut = cut.join(known.select("language", F.col("part").alias("head"), F.col("f").alias("l")), ["language", "head"])
    cut = cut.join(known.select("language", F.col("part").alias("tail"), F.col("f").alias("r")), ["language", "tail"])
    cut = cut.withColumn("score", F.expr("2000000 * cast(a as decimal(24,0)) div (cast(l as decimal(24,0)) + r)"))
    best = cut.groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    totals = counts.where("phrase is null").select("language", F.col("f").alias("n"))
    best = best.select("language", "phrase", "a", "best.*").withColumn("rank", F.row_number().over(Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")))
    best = best.where(F.col("rank") <= top).join(totals, "language")
    return best.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
