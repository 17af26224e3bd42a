"""Near duplicates, decontamination and their word and search helpers against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wearcast.llm import decontamination, near_duplicates
from wearcast.llm.fm_index import FmIndex
from wearcast.llm.graph import connected_components
from wearcast.llm.text import ALPHANUMERIC, SPACED, text_slices, words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def sentences(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(vocabulary)}" for _ in range(pick.randrange(20, 120))) for _ in range(n)]


@pytest.mark.parametrize(("kind", "pattern"), [(SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_tell_words_apart_as_the_pattern_does(kind, pattern):
    texts = ["The THE the\x1cthe", None, "", " a\tb\x0bc  ", "été Été x-y_z 12,5", "a", "\x00 \x00\x00", "b" * 3000, "ends", "here"]
    numbers, expected = {}, []
    hashes = []
    for _, _, data, offsets in text_slices(pa.array(texts)):
        words = words_of(data, offsets, kind)
        hashes += [words.hashes[a:b].tolist() for a, b in itertools.pairwise(words.first)]
    for text in texts:
        expected.append([numbers.setdefault(w, len(numbers)) for w in re.findall(pattern, lower(text))])
    seen = {}
    assert [[seen.setdefault(h, len(seen)) for h in own] for own in hashes] == expected


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(1)
    words = pick.integers(1, 5, 400)
    words[200:300] = words[50:150]
    ends = np.array([99, 149, 299, 399])
    phrases = np.zeros((60, 5), dtype=np.int64)
    lengths = pick.integers(1, 6, 60)
    for row, n in zip(phrases, lengths, strict=True):
        row[:n] = pick.integers(1, 6, n)
    phrase, at = FmIndex(words.copy(), ends).find(phrases, lengths)
    expected = {
        (p, i) for p, n in enumerate(lengths) for i in range(400 - n + 1) if not np.isin(np.arange(i, i + n), ends).any() and (words[i : i + n] == phrases[p, :n]).all()
    }
    assert sorted(zip(phrase.tolist(), at.tolist(), strict=True)) == sorted(expected)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 140), 100)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def expected_groups(rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(spark):
    texts = sentences(1, 30)
    pick = random.Random(2)
    for base in texts[:8]:
        for edits in (0, 1, 1, 2, 4):
            words = base.split()
            for _ in range(edits):
                words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(words))
    # Copies of copies: each differs a little from the one before, so the ends differ much.
    words = sentences(3, 1)[0].split() * 2
    for k in range(0, 30, 2):
        words[k] = f"step{k}"
        texts.append(" ".join(words))
    texts += [None, "", "  \n", "one two", "One two", "one  TWO", "two one", "x " * 5000]
    rows = [(i * 7 % 1009, t, "en", None, 0) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == expected_groups(rows)


def test_a_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    hub = sentences(5, 1)[0].split() * 2
    rows = [(0, " ".join(hub), None, None, None)]
    for i in range(1, 40):
        words = hub.copy()
        for k in range(1 + i % 3):
            words[(i * 5 + k * 17) % len(words)] = f"edit{i}{k}"
        rows.append((i, " ".join(words), None, None, None))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == expected_groups(rows)


def test_similarities_that_the_bands_would_miss_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA), percent=70)


def test_one_of_each_group_stays_and_other_columns_are_untouched(spark):
    text = sentences(7, 2)
    rows = [(3, text[0], 1), (2, text[0].upper(), 2), (2, text[0].upper(), 2), (None, text[1], 3), (None, None, 4), (5, None, 5), (6, "", 6)]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept int"))
    assert left.columns == ["doc_id", "text", "kept"]
    assert sorted(r["kept"] for r in left.collect()) == [2, 3, 4, 5, 6]
    assert near_duplicates.without_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def expected_overlap(documents, items):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    out = {}
    for i, text in documents:
        words, hit, found = find(text), set(), set()
        for item, passage in items:
            own = find(passage)
            for k in range(max(1, len(own) - 12) if own else 0):
                window = own[k : k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    return out


@pytest.mark.parametrize("item_bytes", [1 << 25, 700])
def test_benchmark_passages_equal_brute_force(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)
    items = list(enumerate(sentences(11, 8))) + [(8, "short one"), (9, None), (10, ""), (10, "9"), (11, "éà " * 20)]
    items.append((12, items[0][1]))
    plain = sentences(12, 12, 4000)
    documents = list(enumerate(plain)) + [(50, None), (51, ""), (52, "Short, one!"), (53, "éà " * 60), (54, "9 short 9 one")]
    for k in range(8):
        words = items[k][1].split()
        documents.append((100 + k, f"{plain[k]} {' '.join(words[k : k + 11 + k]).upper()}, {plain[k + 1]} {items[k][1]}{' filler' * 900 * (k % 2)}"))
    found = decontamination.contamination_report(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) for r in found} == expected_overlap(documents, items)


def test_spans_are_characters_of_the_text(spark):
    passage = "un été à la plage " * 3
    text = f"Où? … {passage}fin"
    found = decontamination.find_contamination(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, spans string"), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    (row,) = found.collect()
    assert [text[s["start"] : s["end"]] for s in row["spans"]] == [passage.strip()]
    assert decontamination.find_contamination(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_cut_texts_have_no_passage_left(spark):
    word = lambda k: f"wörd{k}"
    item = " ".join(map(word, range(40)))
    plain = " ".join(f"other{k}" for k in range(900))
    passage = " ".join(map(word, range(5, 25)))
    texts = {1: f"{plain}. {passage}! {plain}", 2: plain, 3: f"{passage} {plain} {passage}, {plain}", 4: None, 5: "", 6: item}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([("a", item)], "item_id string, text string"))
    cut = found.select("doc_id", decontamination.without_spans(F.col("text"), F.col("spans")).alias("text"))
    again = {r.doc_id: r for r in decontamination.find_contamination(cut, spark.createDataFrame([("a", item)], "item_id string, text string")).collect()}
    assert all(r.n_hit == 0 for r in again.values())
    assert {k: r.text for k, r in again.items()} == {1: f"{plain}. \n! {plain}", 2: plain, 3: f"\n {plain} \n, {plain}", 4: None, 5: "", 6: "\n"}


def test_overlapping_spans_are_cut_once(spark):
    row = spark.range(1).select(F.expr("array(named_struct('first_word', 3L, 'last_word', 5L, 'start', 4L, 'end', 7L), named_struct('first_word', 1L, 'last_word', 4L, 'start', 1L, 'end', 5L))").alias("spans"))
    assert row.select(decontamination.without_spans(F.lit("äbcdefghi"), F.col("spans"))).first()[0] == "ä\nhi"


def test_passages_of_many_items_stay_small():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 600))) for _ in range(1000)]
    tracemalloc.start()
    passages = decontamination.Passages.of(pa.table({"id": [str(i) for i in range(1000)], "text": texts}), 13)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(passages.phrases) == 588_000 and passages.items_of(np.arange(3))
    assert peak < 32 * sum(map(len, texts))
