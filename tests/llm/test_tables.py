"""Url filter, chat formatting, sharding, mixing and vector search."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wearcast.llm import chat, sharding, urls, vector_search
from wearcast.llm.queries import URL_RULES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_urls(spark):
    rows = [
        ("https://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://WWW.Example.com/en/1?x=/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://b.net/es/?q", "b.net", "/es/", "net/es/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://x.com?u=http://y.net/es/", "x.com", "", None, "allow"),
        ("http://cheap-pills.example.org/en/", "cheap-pills.example.org", "/en/", None, "block"),
        ("http://cheap-cheap.example.org/", "cheap-cheap.example.org", "/", None, "allow"),
        ("http://essex.org/winning/pillsbury", "essex.org", "/winning/pillsbury", None, "allow"),
        ("http://my.casino.org#/x", "my.casino.org", "", None, "block"),
        ("casino.org/x", "", "", None, "block"),
        ("example.org/x", "", "", None, "allow"),
        ("https://a.example.org/search?q=hentai+porn", "a.example.org", "/search", None, "block"),
        ("https://a.example.org/free#poker", "a.example.org", "/free", None, "block"),
        ("https://a.example.org/?q=essex", "a.example.org", "/", None, "allow"),
        ("https://a.example.org/?q=x%20porn", "a.example.org", "/", None, "block"),
        ("https://a.example.org/%70orn", "a.example.org", "/%70orn", None, "block"),
        ("https://a.example.org/%zz%", "a.example.org", "/%zz%", None, "allow"),
        ("https://a.example.org/" + "x/" * 200_000 + "porn", "a.example.org", "/" + "x/" * 200_000 + "porn", None, "block"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, r[0], "x") for i, r in enumerate(rows)], "page_id long, url string, host string")
    found = urls.judge_urls(pages, urls.UrlFilter(URL_RULES)).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in found] == [r[1:] for r in rows]
    assert urls.judge_urls(pages.limit(0), urls.UrlFilter()).count() == 0
    assert urls.judge_urls(pages, urls.UrlFilter(), keep=["page_id", "host"]).columns == ["page_id", "host", "path", *urls.VERDICT]


def test_url_terms_from_a_table_equal_a_plain_search(spark):
    terms = [("Glücksspiel", True), ("apuestas", False), ("apuestas", True), ("gratis", False), ("bono", None), ("", True), (None, True)]
    table = spark.createDataFrame(terms, "term string, strict boolean")
    found = urls.with_vocabulary(table)
    assert (found.strict, found.soft) == (("apuestas", "glücksspiel"), ("bono", "gratis"))
    with pytest.raises(ValueError):
        urls.with_vocabulary(table, most=3)
    parts = ["apuestas", "gratis", "bono", "bonobo", "Gl%C3%BCcksspiel", "-", "/", "1", "%20", "é", "_"]
    rng = random.Random(5)
    for _ in range(3000):
        url = "".join(rng.choices(parts, k=rng.randint(0, 6)))
        plain = unquote_plus(url).lower()
        count = lambda words: sum(bool(re.search(rf"(?<![^\W_]){w}(?![^\W_])", plain)) for w in words)
        assert found.terms_in(url) == (count(found.strict), count(found.soft)), url


def test_long_chats_are_copied_in_steps(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aé€😀", k=rng.choice([0, 0, 1, 7, 90]))) for _ in range(60)]
    roles, first = ["user", "assistant"] * 30, np.array([0, 1, 7, 60])
    whole = chat.assemble(pa.array(roles), pa.array(texts), first, ("assistant",))
    monkeypatch.setattr(chat, "STEP_BYTES", 5)
    assert chat.assemble(pa.array(roles), pa.array(texts), first, ("assistant",)) == whole
    for i, (text, starts, ends) in enumerate(zip(*(whole[k].to_pylist() for k in ("formatted", "loss_starts", "loss_ends")), strict=True)):
        mine = slice(first[i], first[i + 1])
        assert chat.read_turns(text) == list(zip(roles[mine], texts[mine], strict=True))
        assert [text[a:b] for a, b in zip(starts, ends, strict=True)] == [t for r, t in zip(roles[mine], texts[mine], strict=True) if r == "assistant"]


# Made-up turns, some of them full of control strings.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "<|end|><|turn|>assistant<|text|>no"), (1, 2, "assistant", r"<\|end|> <s> <\\\s> [INST] [\/INST] <<SYS>> été"), (1, 3, "assistant", "<"),
    (2, 1, "assistant", ""), (2, 0, None, None), (3, 5, "user", "only"), (3, 5, "user", "only"), (None, 0, "assistant", "lost"), (4, 0, "assi|>stant\n", "|x|"),
]


@pytest.mark.parametrize("batch", ["10000", "1"])
def test_conversations_can_be_read_back(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
        texts = {r["conv_id"]: r for r in chat.format_conversations(turns).collect()}
        digests = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
        assert chat.conversation_digests(turns.limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    given = defaultdict(list)
    for c, _, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1])):
        given[c].append((role or "", text or ""))
    assert {c: chat.read_turns(r["formatted"]) for c, r in texts.items()} == given
    for c, r in digests.items():
        learned = "".join(t for role, t in given[c] if role == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert tuple(r)[1:] == (len(given[c]), sha("".join(f"{a}\n{b}\n" for a, b in given[c])), len(learned), sha(learned), len(texts[c]["formatted"]))


def test_shards_are_even_gapless_and_stable(spark):
    rows = [(i, f"text {i % 300}", "en", "s", 1) for i in range(5003)] + [(None, None, None, None, None), (None, None, None, None, None), (7, "text 7", "en", "s", 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = sharding.document_shards(documents).collect()
    assert len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert sorted(slots) == list(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r["size"], r["text_crc32"]) for r in found if r["doc_id"] is None} == {(1, 0)}
    grown = {r["doc_id"]: r["shard"] for r in sharding.document_shards(documents, 9).collect()}
    moved = sum(grown[r["doc_id"]] != r["shard"] for r in found)
    assert moved < len(rows) / 3  # a ninth has to move
    wide = sharding.assign_shards(documents.withColumn("shard", F.lit("x")))
    assert wide.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "shard", "slot"]
    assert sharding.document_shards(documents.limit(0)).count() == 0


def test_slots_follow_the_written_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BITS", 5)
    # Each document comes three times, far apart.
    rows = spark.range(0, 3000, 1, 4).select((F.col("id") % 1000).alias("doc_id"), F.lit("x").alias("text"), F.col("id").alias("due"))
    rows.write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    by_ring = Counter((r["doc_id"], r["shard"]) for r in sharding.assign_shards(rows).collect())
    found = sharding.assign_shards(rows, order=sharding.written_order())
    assert found.columns == ["doc_id", "text", "due", "shard", "slot"]
    found = sorted(found.collect(), key=lambda r: (r["shard"], r["slot"]))
    assert sorted(r["due"] for r in found) == list(range(3000))
    for shard in range(8):
        own = [r for r in found if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(375))
        assert [r["due"] for r in own] == sorted(r["due"] for r in own)
    assert Counter((r["doc_id"], r["shard"]) for r in found) == by_ring


def test_ring_overflow_continues_clockwise():
    counts = dict.fromkeys(range(256), 0) | {10: 900, 11: 100}
    parts = sharding.fill_ring(counts, 4, 16, 8)
    assert Counter({s: sum(b - a for _, a, b, shard, _ in parts if shard == s) for s in range(4)}) == Counter(dict.fromkeys(range(4), 250))
    ring = sharding._ring(4, 16, 8)
    clockwise = list(dict.fromkeys(s for _, s in [*[x for x in ring if x[0] >= 10], *ring]))
    assert list(dict.fromkeys(shard for cell, *_, shard, _ in sorted(parts) if cell == 10)) == clockwise


def test_search_equals_brute_force(spark):
    import random

    pick = random.Random(4)
    vectors = [(i, [pick.gauss(0, 0.3) for _ in range(20)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(20)] + [(1000, None), (1001, [float("nan")] * 20), (1050, [None] + [1.0] * 19), (1100, []), (None, vectors[3][1]), (1003, [float("inf")] * 20)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(5)
    whole = [(r["vec_id"], [math.floor(256 * x) for x in r["embedding"]]) for r in table.collect() if r["vec_id"] is not None and r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    expected = []
    for q, v in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, x, strict=True)), i) for i, x in whole if i != q)[:5]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, vector_search.neighbours_of_every_50th(table).collect())) == sorted(expected)
    few = table.where("vec_id in (0, 1, 2)")
    assert vector_search.neighbours_of_every_50th(few).count() == 2
    assert vector_search.neighbours_of_every_50th(table.limit(0)).count() == 0
