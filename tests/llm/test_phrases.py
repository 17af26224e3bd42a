"""Collocations against plain counting, with odd rows and counts beyond 64 bits."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wearcast.llm import phrases

SCHEMA = "doc_id long, text string, lang string"


def _by_hand(rows: list[tuple], least: int, top: int) -> list[tuple]:
    f, n = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    f[lang or "und", tuple(words[i : i + k])] += 1
    candidates = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    found = []
    for (lang, words), a in candidates.items():
        subs = lambda w: {w[i : i + len(words)] for i in range(len(w) - len(words) + 1)}
        if any(other == lang and len(w) > len(words) and words in subs(w) and 100 * b >= 80 * a for (other, w), b in candidates.items()):
            continue
        cuts = [(2000000 * a // (f[lang, words[:k]] + f[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.append((lang, " ".join(words), a, f[lang, words[:k]], f[lang, words[k:]], n[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    return [(r[0], ranks[r[0]], *r[1:]) for r in found if not ranks.update([r[0]]) and ranks[r[0]] <= top]


@pytest.mark.parametrize("pieces", [1, 5])
def test_collocations_equal_plain_counting(spark, pieces, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE", 5000)
    rng = random.Random(pieces)
    words = ["a", "B", "cé", "dd", "e-f", "ß", "new", "York", "日本"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)), rng.choice(["en", "de", None, "und"])) for i in range(150)]
    rows += [(200, None, "en"), (201, "", None), (202, " .. ", "fr"), (203, "new york city " * 4000, "en"), (203, "new york city " * 4000, "en")]
    got = phrases.collocations(phrases.phrase_counts(spark.createDataFrame(rows, SCHEMA).repartition(pieces), least=6), top=25)
    assert sorted(map(tuple, got.collect())) == sorted(_by_hand(rows, 6, 25))


def test_empty_tables_and_large_counts(spark):
    assert phrases.collocations(phrases.phrase_counts(spark.createDataFrame([], SCHEMA))).collect() == []
    a, other = 5 * 10**17, 9 * 10**17
    rows = [("en", None, 0, 4 * 10**18), ("en", "x", 1, other), ("en", "y", 1, other + 1), ("en", "x y", 2, a)]
    counts = spark.createDataFrame(rows, "language string, phrase string, words int, f long")
    assert [tuple(r) for r in phrases.collocations(counts).collect()] == [("en", 1, "x y", a, other, other + 1, 4 * 10**18, 2000000 * a // (2 * other + 1))]
