"""Secrets: patterns against plain scanning, guess costs against trying every segmentation. All credentials are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from wearcast.llm import credentials as C

RANKS = {w: i for i, w in enumerate(("the", "password", "horse", "correct", "battery", "staple", "dragon"), 1)}


def _plain(text: str) -> list[tuple]:
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_patterns_equal_plain_scanning():
    rng = random.Random(3)
    parts = ["Token", "toKen", "api_key", "APIKEY", "ſecret", "secret", '"', "'", " ", ":", "=", "ab12", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "é", "x-y", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert C.pattern_spans(text) == _plain(text), text


def test_cheapest_segmentation_of_words_and_characters():
    """Tries every way to cut values without dates, repeats and walks."""
    for value in ("horsexcorrect", "dragonqz", "xzvthe", "Horse", "staplehorse"):
        best = 1e9
        for cuts in itertools.product((False, True), repeat=len(value) - 1):
            edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(value)]
            total = 0.0
            for a, b in itertools.pairwise(edges):
                own = C._word_cost(value[a:b], RANKS) if b - a >= 3 else None
                total += own + (0.30103 if a else 0) if own is not None else C._character_cost(value[a]) if b - a == 1 else 1e9
            best = min(best, total)
        assert C.guess_cost(value, RANKS) == pytest.approx(best, abs=1e-4)


def test_easy_values_cost_little_and_random_ones_much():
    easy = ["correcthorse", "P@ssw0rd", "qwertyuiop", "1qaz2wsx", "abcdefgh", "aaaaaaaaaaaa", "xyxyxyxyxyxy", "31.12.1999", "dragon2023", "password" * 5000]
    hard = ["vK9#tq2Lw!", "x7Gm-pQ4z_Rt", "gjwmxkqpvz"]
    assert max(C.guess_cost(v, RANKS) for v in easy) < C.LEAST_COST < min(C.guess_cost(v, RANKS) for v in hard)
    assert C.guess_cost("".join(random.Random(1).choices("bcdfgXYZ!?", k=300_000)), RANKS) == C.MOST_COST


def test_values_in_credential_contexts(spark):
    texts = {
        "the passphrase is vK9#tq2Lw!x, keep it": [("value", 18, 29)],
        "the password is correct and the horse": [],
        "see https://bob:x7Gm!pQ4zRt@example.org/": [("value", 16, 27)],
        'token = "11aabbccddeeff0011223344"': [("assign", 0, 33), ("hex", 9, 33)],
        "password: hunter": [("assign", 0, 16)],
        "Kennwort: Zq!7vWx2Lp": [("value", 10, 20)],
    }
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(90, None, None), (91, "", None), (0, next(iter(texts)), "x"), (92, "the horse " * 50_000 + "pwd -> vK9#tq2Lw!x", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    got = C.find_secrets(table, keep=("doc_id", "secrets"), ranks=RANKS).collect()
    want = dict(enumerate(texts.values())) | {90: [], 91: [], 92: [("value", 500_007, 500_018)]}
    assert len(got) == len(rows) and all([(s.kind, s.start, s.end) for s in r.secrets] == want[r.doc_id] for r in got)
    report = {r.doc_id: r for r in C.secrets_report(table).collect()}
    assert (report[3].n_assign, report[3].n_access, report[3].n_hex) == (1, 0, 1)
    assert report[3].base_sha256 == hashlib.sha256(b"assign:0:33,hex:9:33").hexdigest() and report[3].spans == "assign:0:33,hex:9:33"
    assert report[90].base_sha256 == hashlib.sha256(b"").hexdigest() and report[90].spans == ""
    assert C.secrets_report(table.limit(0)).collect() == []
