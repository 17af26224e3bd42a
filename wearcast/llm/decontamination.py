"""Finds passages of benchmark items in training documents.

A passage is ``window`` consecutive words of an item; a shorter item is one passage. Each
task indexes the texts of its shard (an FM-index), searches all passages in it at once,
and merges the places found into spans to be removed. The index leaves out words that no
item has: a passage can't reach over such a word, so runs of item words shorter than the
shortest passage can't hold one either. Documents are not shuffled.

Words are hashed to 64 bits; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.fm_index import FmIndex
from wearcast.llm.text import ALPHANUMERIC, run_hashes, text_slices, words_of

#: Bytes of item texts searched for at once; more items take further passes over the documents.
ITEM_BYTES = 32 << 20
#: Words in a shard's index at most, unless one slice of texts has more.
SHARD_WORDS = 4 << 20

_SPAN = "struct<first_word:bigint,last_word:bigint,start:bigint,end:bigint>"


@dataclass
class Windows:
    """Runs of item words, each given by its first place in ``numbers``; works as a matrix of word numbers."""

    numbers: np.ndarray
    starts: np.ndarray
    shape: tuple[int, int]

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, place: tuple[np.ndarray, int]) -> np.ndarray:
        rows, k = place
        return self.numbers[self.starts[rows] + k].astype(np.int64)


@dataclass
class Passages:
    """Distinct passages as runs of word numbers (from 1), and the items that have each.

    Passage p is in the items owners[p]:owners[p + 1] of ``item``, which are places in ``ids``.
    """

    vocabulary: np.ndarray
    phrases: Windows
    lengths: np.ndarray
    owners: np.ndarray
    item: np.ndarray
    ids: list[str]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> Passages:
        ids, hashes, sizes = [str(x) for x in items.column(0).to_pylist()], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, _, data, offsets in text_slices(items.column(1)):
            words = words_of(data, offsets, ALPHANUMERIC)
            hashes.append(words.hashes)
            sizes.append(np.diff(words.first))
        hashes, sizes = np.concatenate(hashes), np.concatenate(sizes)
        count = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        item = np.repeat(np.arange(len(sizes)), count)
        starts = np.arange(len(item)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(count) + count, count)
        lengths = np.minimum(sizes, window)[item]
        _, first, passage = np.unique(run_hashes(hashes, starts, lengths), return_index=True, return_inverse=True)
        pairs = np.unique(passage * max(1, len(ids)) + item)
        owners = np.searchsorted(pairs, np.arange(len(first) + 1) * max(1, len(ids)))
        vocabulary, numbers = np.unique(hashes, return_inverse=True)
        phrases = Windows((numbers + 1).astype(np.int32), starts[first].astype(np.int32), (len(first), window))
        return cls(vocabulary, phrases, lengths[first], owners, (pairs % max(1, len(ids))).astype(np.int32), ids)

    def items_of(self, passages: np.ndarray) -> list[str]:
        return sorted({self.ids[i] for p in passages.tolist() for i in self.item[self.owners[p] : self.owners[p + 1]].tolist()})

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers; 0 for words that no item has."""
        if "_known" not in self.__dict__:
            self._known = np.zeros(1 << 16, dtype=bool)
            self._known[self.vocabulary & np.uint64(0xFFFF)] = True
        out = np.zeros(len(hashes), dtype=np.int64)
        maybe = np.flatnonzero(self._known[hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        out[maybe] = np.where(self.vocabulary[at] == hashes[maybe], at + 1, 0)
        return out


class _Shard:
    """Gathers the runs of item words of some texts, then finds the passages in all of them."""

    def __init__(self, passages: Passages):
        self.passages = passages
        self.words, self.places, self.ends, self.size = [], [], [], 0

    def add(self, numbers: np.ndarray, first: np.ndarray, base: int) -> None:
        """``numbers``: all words of texts that begin at ``first``; ``base``: words before them."""
        known = np.concatenate([[False], numbers > 0, [False]])
        breaks = np.zeros(len(numbers) + 1, dtype=bool)
        breaks[first] = True
        opens = np.flatnonzero(known[1:] & (~known[:-1] | breaks))
        closes = np.flatnonzero(known[:-1] & (~known[1:] | breaks))
        sizes = closes - opens
        long = sizes >= self.passages.lengths.min()
        opens, sizes = opens[long], sizes[long] + 1  # each run gets one more place, which ends it
        at = np.cumsum(sizes)
        places = np.arange(at[-1] if len(at) else 0) + np.repeat(opens - (at - sizes), sizes)
        self.ends.append(at - 1 + self.size)
        self.words.append(np.append(numbers, 0)[places])
        self.places.append(places + base)
        self.size += len(places)

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each occurrence: its passage, first word and last word (exclusive)."""
        if not self.size:
            return (np.empty(0, np.int64),) * 3
        index = FmIndex(np.concatenate(self.words), np.concatenate(self.ends))
        phrase, at = index.find(self.passages.phrases, self.passages.lengths)
        begins = np.concatenate(self.places)[at]
        return phrase, begins, begins + self.passages.lengths[phrase]


def _scan(texts: pa.Array, passages: Passages) -> tuple[np.ndarray, list[list[dict]], list[list[str]]]:
    """Of each text: its number of words, the merged spans, and the items with passages in it."""
    n_words = np.zeros(len(texts), dtype=np.int64)
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[list[str]] = [[] for _ in range(len(texts))]
    pending: list[tuple] = []
    shard, total = _Shard(passages), 0

    def finish() -> None:
        phrase, begins, ends = shard.search()
        if not len(phrase):
            return
        for low, base, data, offsets, words in pending:
            inside = np.flatnonzero((begins >= base) & (begins < base + len(words.hashes)))
            if not len(inside):
                continue
            text = np.searchsorted(words.first, begins[inside] - base, side="right") - 1
            for k in np.unique(text).tolist():
                own = inside[text == k]
                items[low + k] = passages.items_of(np.unique(phrase[own]))
                a, b = np.sort(begins[own]) - base, np.sort(ends[own]) - base
                # Sorted by their first words, passages split where the next begins after all before have ended.
                gaps = np.flatnonzero(a[1:] > b[:-1])
                firsts, lasts = a[np.append(0, gaps + 1)], b[np.append(gaps, len(b) - 1)]
                starts = (data[offsets[k] : offsets[k + 1]] & 0xC0) != 0x80
                chars = np.concatenate([[0], np.cumsum(starts)])
                left = chars[words.starts[firsts] - offsets[k]]
                right = chars[words.starts[lasts - 1] + words.sizes[lasts - 1] - offsets[k]]
                spans[low + k] = [
                    {"first_word": x, "last_word": y, "start": s, "end": e}
                    for x, y, s, e in zip((firsts - words.first[k]).tolist(), (lasts - words.first[k]).tolist(), left.tolist(), right.tolist(), strict=True)
                ]

    for low, high, data, offsets in text_slices(texts):
        words = words_of(data, offsets, ALPHANUMERIC)
        n_words[low:high] = np.diff(words.first)
        before = shard.size
        if len(passages.lengths) and len(words.hashes):
            shard.add(passages.number(words.hashes), words.first, total)
            if shard.size > before:
                pending.append((low, total, data, offsets, words))
        total += len(words.hashes)
        if shard.size > SHARD_WORDS:
            finish()
            shard, pending = _Shard(passages), []
    finish()
    return n_words, spans, items


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", item_id: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Adds n_words, n_hit, spans and items to the columns ``keep`` of ``documents`` (by default all).

    n_hit counts the words inside any passage. A span has its first and last word
    (exclusive) and its start and end (exclusive) in characters. items are the ids of the
    items with passages in the document, as sorted strings. Null and empty texts have no
    words; items without words have no passages. Repeated rows and items count once each.
    """
    spark = documents.sparkSession
    keep = documents.columns if keep is None else keep
    names = ("n_words", "n_hit", "spans", "items")
    clash = [c for c in keep if c in names]
    rows = documents.select(*[F.col(c).alias(f"_kept{i}") for i, c in enumerate(keep)], F.col(text).cast("string").alias("_text"))
    item_rows = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).cast("string").alias("text"))
    size = item_rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES))
    for k in range(passes):
        part = item_rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k) if passes > 1 else item_rows
        passages = spark.sparkContext.broadcast(Passages.of(part.toArrow(), window))
        last = k == passes - 1
        out = [c for c in rows.columns if not (last and c == "_text")]

        def scan(batches: Iterator[pa.RecordBatch], passages=passages, out=out, k=k) -> Iterator[pa.RecordBatch]:
            span = pa.list_(pa.struct([(x, pa.int64()) for x in ("first_word", "last_word", "start", "end")]))
            for batch in batches:
                n_words, spans, items = _scan(batch.column("_text"), passages.value)
                yield pa.RecordBatch.from_pydict(
                    {c: batch.column(c) for c in out} | {f"_words{k}": pa.array(n_words), f"_spans{k}": pa.array(spans, span), f"_items{k}": pa.array(items, pa.list_(pa.string()))}
                )

        types = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in out]
        rows = rows.mapInArrow(scan, ", ".join([*types, f"_words{k} bigint", f"_spans{k} array<{_SPAN}>", f"_items{k} array<string>"]))
    spans = F.concat(*[f"_spans{k}" for k in range(passes)])
    hit = F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first_word"], s["last_word"] - 1))))).cast("long")
    found = {"n_words": F.col("_words0"), "n_hit": hit, "spans": spans, "items": F.array_sort(F.array_distinct(F.concat(*[f"_items{k}" for k in range(passes)])))}
    return rows.select(*[F.col(f"_kept{i}").alias(c) for i, c in enumerate(keep) if c not in clash], *[x.alias(c) for c, x in found.items()])


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with a line end in place of each span, or of spans that overlap; null stays null."""

    def cut(done: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - done["at"], F.lit(0))
        piece = F.when(span["start"] < done["at"], F.lit("")).otherwise(F.concat(F.substring(text, done["at"].cast("int") + 1, gap.cast("int")), F.lit("\n")))
        return F.struct(F.concat(done["text"], piece).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, cut, rest)).otherwise(text)


def contaminated(least_share: int = 20):
    """Whether any words are hit, and at least one in ``least_share`` of all."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document how much of it is benchmark text, and from how many items."""
    found = find_contamination(documents, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans"
    )
