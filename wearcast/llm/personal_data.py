"""Finds personal data and secrets in texts.

Patterns with check sums find emails, ip addresses, card and phone numbers. A character
tagger, trained on labelled spans, adds what they miss, such as access keys. It reads
overlapping windows; each window decides about its middle, so that the tags of a whole
text come together from all its windows before spans are read off.

A span of the tagger counts only if it has a digit or an @, is valid for its kind and
overlaps no span of the patterns. So windows without any digit or @ can't add a span, and
are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.sampling import in_sample
from wearcast.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone", "secret")
#: Window length, and how far apart windows begin.
WINDOW, STRIDE = 128, 64
#: Windows decoded together.
TOGETHER = 512
#: Documents that labelled windows are taken from at most, and windows from one of them.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 3000, 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])")
_SIGNS = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "email":
        return "@" in text
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return len(text) >= 16 and bool(digits)


def _emails(text: str) -> Iterator[Span]:
    """From each @ back over the local part and on over the domain, so that long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: for each kind the leftmost matches that don't overlap, without the invalid ones."""
    found = list(_emails(text))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def labelled_spans(text: str) -> list[Span]:
    """Spans to learn from: those of the patterns, and hexadecimal keys."""
    return pattern_spans(text) + [("secret", m.start(), m.end()) for m in _SECRET.finditer(text)]


def _window_starts(text: str) -> list[int]:
    """Starts of the windows, a stride apart, whose middle has a digit or an @ or touches one that has."""
    edge = (WINDOW - STRIDE) // 2
    hit = {m.start() // STRIDE for m in _SIGNS.finditer(text)}
    return [k * STRIDE - edge for k in sorted({j for k in hit for j in (k - 1, k, k + 1)}) if k >= 0 and k * STRIDE < len(text)]


def _window(codes: np.ndarray, start: int) -> np.ndarray:
    out = np.zeros(WINDOW, dtype=codes.dtype)
    low, high = max(start, 0), min(start + WINDOW, len(codes))
    out[low - start : high - start] = codes[low:high]
    return out


def _tags(spans: list[Span], length: int) -> np.ndarray:
    tags = np.zeros(length, dtype=np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def _added(text: str, tags: np.ndarray, base: list[Span]) -> list[Span]:
    """Spans of the tags (odd: a span begins, even: it goes on) that the patterns don't have."""
    taken = np.zeros(len(text) + 1, dtype=bool)
    for _, start, end in base:
        taken[start:end] = True
    kind = (tags + 1) // 2
    opens = np.flatnonzero((kind > 0) & ((tags % 2 == 1) | (np.append(0, kind[:-1]) != kind)))
    found = []
    for start in opens.tolist():
        end = start + 1
        while end < len(tags) and tags[end] == 2 * kind[start]:
            end += 1
        name = KINDS[kind[start] - 1]
        if not taken[start:end].any() and _SIGNS.search(text, start, end) and _valid(name, text[start:end]):
            found.append((name, start, end))
    return found


def tag_texts(texts: list[str], model: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the model adds."""
    base = [pattern_spans(t) if _SIGNS.search(t) else [] for t in texts]
    if model is None:
        return [(b, []) for b in base]
    places = [(i, s) for i, t in enumerate(texts) for s in (_window_starts(t) if _SIGNS.search(t) else ())]
    edge = (WINDOW - STRIDE) // 2
    codes = {i: symbols(texts[i]) for i, _ in places}
    tags = {i: np.zeros(len(texts[i]), dtype=np.int64) for i, _ in places}
    for k in range(0, len(places), TOGETHER):
        some = places[k : k + TOGETHER]
        decoded = model.decode(np.stack([_window(codes[i], s) for i, s in some]))
        for (i, s), own in zip(some, decoded, strict=True):
            middle = tags[i][s + edge : s + edge + STRIDE]
            middle[:] = own[edge : edge + len(middle)]
    return [(b, _added(t, tags[i], b) if i in tags else []) for i, (t, b) in enumerate(zip(texts, base, strict=True))]


def train_tagger(windows: list[str], tags: list[list[int]], steps: int = 250, copies: int = 4) -> Tagger | None:
    """A tagger for windows with labelled characters; None if no character is labelled.

    Each window is also used with other digits and letters inside its spans, so that few
    examples suffice.
    """
    if not any(map(any, tags)):
        return None
    random = np.random.default_rng(11)
    xs, ys = [], []
    for text, own in sorted(zip(windows, tags, strict=True)):
        codes, own = _window(symbols(text), 0), _window(np.array(own, dtype=np.int64), 0)
        for k in range(1 + copies * bool(own.any())):
            varied = codes.copy()
            if k:
                for low, high in ((48, 58), (97, 103), (65, 71)):
                    spot = (own > 0) & (codes >= low - 28) & (codes < high - 28)
                    varied[spot] = random.integers(low, high, spot.sum()) - 28
            xs.append(varied)
            ys.append(own)
    return Tagger(1 + 2 * len(KINDS)).fit(np.stack(xs), np.stack(ys), steps)


def learn_from(documents: DataFrame, text: Column) -> Tagger | None:
    """Trains on windows of about SAMPLE_DOCUMENTS different texts with digits at most, chosen by hash, so that reruns agree."""
    rows = documents.select(text.alias("text")).where(F.col("text").rlike("[0-9]{3}|@"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, rows.select(F.xxhash64("text")).distinct().count()))
    rows = rows.where(in_sample(F.col("text"), share)).distinct()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, labels = [], []
            for whole in batch.column("text").to_pylist():
                tags = _tags(labelled_spans(whole), len(whole))
                for start in _window_starts(whole)[:SAMPLE_WINDOWS]:
                    start = max(0, start)
                    found.append(whole[start : start + WINDOW])
                    labels.append(tags[start : start + WINDOW])
            yield pa.RecordBatch.from_pydict({"window": pa.array(found, pa.string()), "tags": pa.array(labels, pa.list_(pa.int64()))})

    made = rows.mapInArrow(windows, "window string, tags array<bigint>").toArrow()
    return train_tagger(made["window"].to_pylist(), made["tags"].to_pylist())


def find_personal_data(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), model: Tagger | None = None) -> DataFrame:
    """Adds spans (kind, start, end, by_pattern) to the columns ``keep``; places are characters, ends exclusive.

    Without ``model`` one is trained on ``documents``. Null and empty texts have no spans.
    Repeated rows get the same spans. Whole texts are read, however long. A kept column named
    ``spans`` gives way to the result.
    """
    keep = tuple(c for c in keep if c != "spans")
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    model = model or learn_from(documents, whole)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(*[F.col(c).alias(f"_kept{i}") for i, c in enumerate(keep)], whole.alias("_text"))
    kept = [c for c in rows.columns if c != "_text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
        for batch in batches:
            found = []
            for low in range(0, batch.num_rows, 500):
                for base, added in tag_texts(batch.column("_text")[low : low + 500].to_pylist(), sent.value):
                    spans = [(*s, True) for s in base] + [(*s, False) for s in added]
                    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                    found.append([dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in spans])
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {"spans": pa.array(found, span)})

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    out = rows.mapInArrow(find, f"{types}, spans array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")
    return out.select(*[F.col(f"_kept{i}").alias(c) for i, c in enumerate(keep)], "spans")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """For each document how often the patterns find each kind, a checksum of that, and all spans."""
    found = find_personal_data(documents)
    base = F.filter("spans", lambda s: s["by_pattern"])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(line(base).cast("binary"), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
