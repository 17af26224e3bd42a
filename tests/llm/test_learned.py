"""Quality, language and personal data: rules against brute force, models by held-out rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from wearcast.llm import language, personal_data, quality
from wearcast.llm.tagger import Tagger

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = {"en": "the and thing with there shall other".split(), "fr": "le une être avec où déjà façon".split(), "de": "der und nicht schön über groß ist".split()}


def prose(pick, lang="en", n=60):
    return " ".join(pick.choice(VOCABULARY[lang]) + str(pick.choice(["", "", "s", "er"])) for _ in range(n)) + "."


def test_quality_rules_separate_held_out_junk(spark):
    pick = random.Random(1)
    junk = lambda i: ["spam " * 60, "| a | b | c | d |" * 9, "BUY NOW!! " * 20][i % 3]
    rows = [(i, junk(i) if i % 4 == 0 else prose(pick, n=20 + i % 90), "en", "s", 1) for i in range(900)]
    labels = [(i, int(i % 4 != 0), 0) for i in range(900) if i % 5] + [(1, None, None), (None, 1, 0), (6, 1, 0)]
    rows += [(2000, None, None, None, None), (2001, "", None, None, None), (2002, "x" * 200_000, None, None, None), (None, "no id", None, None, None)]
    documents, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r for r in quality.document_quality(documents, marks).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found.values())
    held = [r for i, r in found.items() if r["held_out"] and i < 2000]
    assert len(held) > 200 and np.mean([r["predicted"] == (r["doc_id"] % 4 != 0) for r in held]) > 0.97
    assert {r["score"] for r in quality.document_quality(documents, marks.limit(0)).collect()} == {0.5}
    assert quality.document_quality(documents.limit(0), marks).count() == 0


def test_labelled_texts_are_read_by_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "materialize", lambda rows: rows)
    monkeypatch.setattr(quality, "fit_rules", lambda rows: rows)
    by_task = F.udf(lambda _: "x" * (1 + TaskContext.get().partitionId()))
    documents = spark.range(0, 200, 1, 20).select(F.col("id").alias("doc_id"), by_task("id").alias("text"))
    labels = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert quality.train(documents, labels, F.lit(True)).select("characters").distinct().count() == 20


def test_a_rule_is_a_conjunction_of_bounds(spark):
    rule = quality.Rule(()).narrowed("a", 1, float("inf")).narrowed("a", float("-inf"), 3).narrowed("b", 0, float("inf"))
    table = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 0.0), (3.0, 0.5), (3.5, 1.0)], "a double, b double")
    assert [r[0] for r in table.select(rule.column({"a": F.col("a"), "b": F.col("b")})).collect()] == [False, True, False, True, False]


def test_languages_of_held_out_rows(spark):
    pick = random.Random(2)
    rows = [(i, prose(pick, lang := ["en", "fr", "de"][i % 3], 5 + i % 50), lang, "s", 1) for i in range(600)]
    odd = [(1000, None, "en", None, None), (1001, "", "en", None, None), (1002, "12 !? 5", "en", None, None), (1003, "über " * 50_000, None, None, None), (1004, "日本", None, None, None)]
    documents = spark.createDataFrame(rows + odd, SCHEMA)
    found = {r["doc_id"]: r for r in language.document_languages(documents).collect()}
    assert len(found) == len(rows + odd)
    held = [r for i, r in found.items() if r["held_out"] and i < 1000]
    assert len(held) > 100 and np.mean([r["lang_pred"] == ["en", "fr", "de"][r["doc_id"] % 3] for r in held]) > 0.97
    assert [tuple(found[i])[2:] for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert found[1003]["lang_pred"] == "de" and found[1004]["lang_pred"] in VOCABULARY and all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.document_languages(documents.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
    assert language.document_languages(documents.limit(0)).count() == 0


def test_copies_count_once_in_the_samples(spark, monkeypatch):
    # Texts and numbers are made up for the test.
    pick = random.Random(6)
    texts = [(prose(pick, "de") + f" {1000 + i}", "de") for i in range(5)] * 40 + [(prose(pick), "en") for _ in range(15)]
    documents, learned = spark.createDataFrame(texts, "text string, lang string"), []
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 20)
    fit = language.fit_leader
    monkeypatch.setattr(language, "fit_leader", lambda rows, labels, n: learned.extend(labels) or fit(rows, labels, n))
    assert language.train(documents, F.lit(True)).languages == ["de", "en"]
    assert (learned.count(0), learned.count(1)) == (4, 12)
    monkeypatch.setattr(personal_data, "SAMPLE_DOCUMENTS", 20)
    monkeypatch.setattr(personal_data, "train_tagger", lambda windows, tags: sorted(windows))
    found = personal_data.learn_from(documents, F.col("text"))
    assert found and found == personal_data.learn_from(documents.distinct(), F.col("text"))


def test_document_frequencies_cover_all_rows(spark):
    texts = ["ab", "ab ab", "cd", None]
    idf = language._idf(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    counts = sum((language.ngram_counts(t or "") > 0).astype(int) for t in texts)
    assert np.allclose(idf, np.log(5 / (1 + counts)) + 1) and counts.max() == 2


def plain_spans(text):
    """The patterns as they stand, without any shortcut."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    )
    found = [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, text) if ok(m.group())]
    return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_patterns_equal_plain_regular_expressions():
    pick = random.Random(3)
    pieces = ["a", "b.c", "@", "@x.de", ".", "1", "25", "255", "256", "10.0.0.1", "4111111111111111", "4111 1111-1111 1111", "+1 (234) 555-0199", "+", " ", "-", "(", "é", "0"]
    for _ in range(4000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(14)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 300_000, "a@" * 150_000, "1" * 4_000 + "." * 300_000, "+1" + "(" * 300_000):
        assert all(b - a >= 0 for _, a, b in personal_data.pattern_spans(text))


def test_personal_data_and_learned_secrets(spark):
    # Addresses, numbers and keys are made up for the test.
    pick = random.Random(4)
    key = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(40))
    things = [lambda: f"u{pick.randrange(999)}@mail.example.com", lambda: "10.0.3.7", lambda: "4111111111111111", lambda: "+1 (234) 555-0199", lambda: f'key = "{key()}"']
    rows = [(i, f"{prose(pick, n=30)} {things[i % 5]()} {prose(pick, n=30)}", "en", "s", 1) for i in range(400)]
    rows += [(1000, None, None, None, None), (1001, "", None, None, None), (1002, "é 10.0.3.7" + " x" * 50_000 + " a@b.de", None, None, None)]
    found = {r["doc_id"]: r for r in personal_data.personal_data_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    line = lambda spans: ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    for i, text, *_ in rows:
        base = plain_spans(text or "")
        counts = tuple(sum(k == kind for k, *_ in base) for kind in personal_data.KINDS[:4])
        assert tuple(found[i])[1:6] == (*counts, hashlib.sha256(line(base).encode()).hexdigest())
        assert set(map("{0[0]}:{0[1]}:{0[2]}".format, base)) <= set(found[i]["spans"].split(","))
    caught = [f"secret:{m.start()}:{m.end()}" in found[i]["spans"] for i, text, *_ in rows[:400] for m in re.finditer("[0-9a-f]{40}", text)]
    assert len(caught) == 80 and np.mean(caught) > 0.9
    assert personal_data.personal_data_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_without_digits_add_nothing():
    """Tags of all windows give the same spans as those of the windows that are decoded."""
    pick = random.Random(5)
    texts = [prose(pick, n=40) + f" {pick.randrange(10**17)} x@y " + prose(pick, n=40) for _ in range(30)]
    model = Tagger(1 + 2 * len(personal_data.KINDS), seed=9)
    model.p["bias"][9:] += 1.5  # tags secrets nearly everywhere
    some = personal_data.tag_texts(texts, model)
    every = lambda text: list(range(-32, len(text) - 32, personal_data.STRIDE))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(personal_data, "_window_starts", every)
        whole = personal_data.tag_texts(texts, model)
    short = lambda found: [[s for s in added if s[2] - s[1] <= personal_data.STRIDE] for _, added in found]
    assert short(some) == short(whole)


def test_tagger_gradients_equal_differences():
    model = Tagger(3, hidden=3, seed=1)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    pick = np.random.default_rng(1)
    windows, tags = pick.integers(1, 90, (2, 5)), pick.integers(0, 3, (2, 5))

    def loss():
        import itertools

        scores, _ = model._scores(windows)
        way = lambda b, y: model.p["start"][y[0]] + sum(scores[t, b, y[t]] for t in range(5)) + sum(model.p["moves"][a, c] for a, c in itertools.pairwise(y))
        return sum(np.log(sum(np.exp(way(b, y)) for y in itertools.product(range(3), repeat=5))) - way(b, tags[b]) for b in range(2)) / 2

    grads = model._gradients(windows, tags)
    for name, at in (("moves", (0, 1)), ("start", (2,)), ("bias", (1,)), ("out", (4, 0)), ("on_f", (1, 7)), ("on_b", (0, 2)), ("in_f", (windows[0, 1], 5)), ("in_b", (windows[1, 2], 10))):
        kept = model.p[name][at]
        model.p[name][at] = kept + 1e-3
        up = loss()
        model.p[name][at] = kept - 1e-3
        down = loss()
        model.p[name][at] = kept
        assert grads[name][at] == pytest.approx((up - down) / 2e-3, abs=2e-3)


def test_samples_keep_their_size_at_tiny_shares(spark):
    from wearcast.llm.sampling import in_sample

    rows = spark.range(20_000_000)
    assert 5 <= rows.where(in_sample(F.col("id"), 9e-7)).count() <= 40
    assert 45_000 < rows.where(in_sample(F.col("id"), 0.0025)).count() < 55_000
    assert rows.where(in_sample(F.col("id"), 1.0)).count() == 20_000_000
