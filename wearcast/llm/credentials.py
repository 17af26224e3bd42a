"""Finds secrets in texts: by their form, and by how hard they are to guess.

Patterns find assignments, access keys and hexadecimal keys. Where a text speaks of a
credential in other ways ("password is ...", user:...@host, other languages), any value may
stand, and most are plain words. Such a value counts as a secret only if guessing it costs
enough: dynamic programming finds the cheapest way to put it together from common words, dates,
repeats, keyboard walks and characters tried one by one. Words are ranked by how common
they are in the texts themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "value")
#: Values that take fewer than 10 ** this guesses are no secrets.
LEAST_COST = 8.0
#: Costs are worked out up to here; a value this hard to guess is not read on.
MOST_COST = 40.0
#: Words that a guesser tries, the most common first.
WORDS = 20_000
LONGEST_WORD = 24


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isascii() and c.isalpha() else c for c in word)


_ASSIGN = re.compile(
    "(?:" + "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key"))) + ")"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: What announces a credential, in the languages of the texts.
_NAMES = (
    "passphrase", "passcode", "password", "passwd", "pwd", "secret", "token", "credential", "credentials", "api[ _-]?key", "access[ _-]?key",
    "private[ _-]?key", "auth", "bearer", "passwort", "kennwort", "contraseña", "clave", "mot de passe",
)
_VALUE = re.compile(
    r"(?<![A-Za-z])(?:" + "|".join(map(_either_case, _NAMES)) + ")"
    r"""["']?(?:\x20{0,3}(?:[:=]|=>|->)\x20{0,3}|\x20(?:is|ist|es|est)\x20|\x20)["']?([^\s"'<>]{6,})"""
    r"""|://[^\s/:@]{1,64}:([^\s/@]{6,})@"""
)
_CLOSING = ".,;:!?)]}"

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: for each kind the leftmost matches that don't overlap, without those too short."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(kind, m.start(), m.end()) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# Rows of a keyboard, each shifted half a key to the right of the one above.
_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_PLACE = {c: (2 * x + y, y) for y, row in enumerate(_ROWS) for x, c in enumerate(row)}
#: Characters that stand in for letters.
_STAND_INS = str.maketrans({"@": "a", "4": "a", "3": "e", "1": "l", "0": "o", "$": "s", "5": "s", "7": "t"})
_DATE = re.compile(r"(\d{1,4})([-/._]?)(\d{1,2})\2(\d{1,4})")


@lru_cache(maxsize=1 << 16)
def _step(a: str, b: str) -> tuple[int, int] | None:
    """The direction from one key to a neighbouring one, or to the next letter of the alphabet."""
    if a in _PLACE and b in _PLACE:
        (x, y), (u, v) = _PLACE[a], _PLACE[b]
        if (u - x, v - y) in ((2, 0), (-2, 0), (1, 1), (-1, 1), (1, -1), (-1, -1)):
            return u - x, v - y
    if a.isascii() and b.isascii() and a.isalnum() and b.isalnum() and abs(ord(a) - ord(b)) == 1:
        return 0, ord(b) - ord(a)
    return None


def _character_cost(c: str) -> float:
    """Digits, letters of one case, and other characters are tried as a set."""
    return 1.0 if c.isdigit() else math.log10(26) if c.isalpha() else math.log10(33)


def _word_cost(word: str, ranks: dict[str, int]) -> float | None:
    low = word.lower()
    cost = 0.0 if low == word else math.log10(2) if low[1:] == word[1:] or word.isupper() else math.log10(2) * min(len(word), 8)
    if low not in ranks:
        low = low.translate(_STAND_INS)
        cost += 2 * math.log10(2)
    return cost + math.log10(1 + ranks[low]) if low in ranks else None


def _date_cost(part: str) -> float | None:
    """A day of a year near now, in any usual order, or a year alone."""
    if len(part) == 4 and part.isdigit() and 1900 <= int(part) < 2100:
        return math.log10(200)
    if not 6 <= len(part) <= 10:
        return None
    m = _DATE.fullmatch(part)
    if not m:
        return None
    a, b, c = int(m[1]), int(m[3]), int(m[4])
    for day, month, year, digits in ((a, b, c, m[4]), (b, a, c, m[4]), (c, b, a, m[1])):
        if 1 <= day <= 31 and 1 <= month <= 12 and (len(digits) == 2 or 1900 <= year < 2100):
            return math.log10(365 * 200) + (math.log10(4) if m[2] else 0)
    return None


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """The power of ten of the guesses that it takes to find ``value``, at most MOST_COST.

    ``ranks`` has words and their places by how common they are, from 1.
    """
    low, n = value.lower(), len(value)
    cost = [0.0] + [math.inf] * n
    walk_from, turns, way = 0, 0, None
    repeats = [0] * 9
    for end in range(1, n + 1):
        # Each further part doubles the guesses, for its kind and place have to be guessed as well.
        join = lambda start, own: cost[start] + own + (math.log10(2) if start else 0)
        best = cost[end - 1] + _character_cost(value[end - 1])
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            own = _word_cost(value[start:end], ranks)
            if own is not None:
                best = min(best, join(start, own))
        for size in (4, 6, 7, 8, 9, 10):
            own = _date_cost(value[end - size : end]) if size <= end else None
            if own is not None:
                best = min(best, join(end - size, own))
        step = _step(low[end - 2], low[end - 1]) if end > 1 else None
        if step is None:
            walk_from, turns, way = end - 1, 0, None
        elif step != way:
            turns, way = turns + 1, step
        if end - walk_from >= 3:
            best = min(best, join(walk_from, math.log10(47) + turns * math.log10(6) + math.log10(end - walk_from)))
        for size in range(1, 9):
            repeats[size] = repeats[size] + 1 if end > size and low[end - 1] == low[end - 1 - size] else 0
            if repeats[size] >= max(size, 2):
                start = end - repeats[size] - size
                unit = sum(map(_character_cost, value[start : start + size]))
                best = min(best, join(start, min(unit, _word_cost(value[start : start + size], ranks) or unit) + math.log10(1 + repeats[size] / size)))
        cost[end] = best
        # No part but a repeat or a walk is longer than a word, and those are cheap from their start on.
        if best > MOST_COST and end >= LONGEST_WORD and min(cost[end - LONGEST_WORD : end]) > MOST_COST:
            return MOST_COST
    return min(cost[n], MOST_COST)


def scan(text: str, ranks: dict[str, int]) -> list[tuple[str, int, int, bool]]:
    """All secrets of a text by place: kind, start, end, and whether a pattern found it."""
    base = pattern_spans(text)
    found = [(*s, True) for s in base]
    for m in _VALUE.finditer(text):
        start, end = m.span(m.lastindex)
        while end > start and text[end - 1] in _CLOSING:
            end -= 1
        if end - start < 6 or any(a < end and start < b for _, a, b in base):
            continue
        if guess_cost(text[start:end], ranks) >= LEAST_COST:
            found.append(("value", start, end, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def common_words(documents: DataFrame, text: Column, most: int = WORDS) -> dict[str, int]:
    """The ``most`` most common words of all texts and their ranks; equally common ones in order of their letters."""
    words = documents.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, LONGEST_WORD))
    counts = words.groupBy("word").count()
    # The best of a few groups, then the best of those: the driver gets no more of a larger corpus.
    rank = F.row_number().over(Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(16))).orderBy(F.desc("count"), "word"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= most).repartition(4)
    top = best.orderBy(F.desc("count"), "word").limit(most).collect()
    return {r["word"]: i for i, r in enumerate(top, 1)}


def find_secrets(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), ranks: dict[str, int] | None = None) -> DataFrame:
    """Adds secrets (kind, start, end, by_pattern) to the columns ``keep``; places are characters, ends exclusive.

    ``ranks`` has the words that a guesser knows; by default they come from ``documents``. A kept
    column called secrets is replaced. Null and empty texts have none, repeated rows get the
    same ones, and whole texts are read, however long.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    sent = documents.sparkSession.sparkContext.broadcast(common_words(documents, whole) if ranks is None else ranks)
    keep = tuple(c for c in keep if c != "secrets")
    rows = documents.select(*[F.col(c).alias(f"_kept{i}") for i, c in enumerate(keep)], whole.alias("_text"))
    kept = [c for c in rows.columns if c != "_text"]
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in scan(t.as_py(), sent.value)] for t in batch.column("_text")]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {"secrets": pa.array(found, span)})

    types = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in kept)
    out = rows.mapInArrow(find, f"{types}secrets array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")
    return out.select(*[F.col(f"_kept{i}").alias(c) for i, c in enumerate(keep)], "secrets")


def secrets_report(documents: DataFrame) -> DataFrame:
    """For each document how often each pattern finds something, a checksum of that, and all secrets."""
    found = find_secrets(documents)
    base = F.filter("secrets", lambda s: s["by_pattern"])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(line(base).cast("binary"), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"))
