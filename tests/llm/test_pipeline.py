"""The corpus pipeline over a small corpus with one case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_do_their_work_on_what_the_one_before_left(spark, tmp_path):
    pick = random.Random(1)
    prose = lambda n: " ".join("".join(pick.choice("aeiounrstl") for _ in range(pick.randrange(2, 9))) for _ in range(n)) + "."
    items = [(i, prose(40)) for i in range(4)]
    good = [(i, prose(80 + i % 50), "en", "abc"[i % 3], 1) for i in range(300)]
    junk = [(1000 + i, "| a | b " * 40, "en", "a", 1) for i in range(100)]
    copies = [(2000 + i, good[i][1].replace(good[i][1].split()[9], "changed", 1), "en", "b", 1) for i in range(10)]
    leaks = [(3000 + i, prose(60) + " " + items[i][1], "en", "c", 1) for i in range(4)]
    labels = [(i, int(i < 300), 0) for i, *_ in good + junk]
    folder = str(tmp_path)
    for name, rows, schema in (("documents", good + junk + copies + leaks, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_hit", F.lit("kept")), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left.append({r["doc_id"] for r in docs.collect()})
    clean = {i for i, *_ in good}
    extra = {i for i, *_ in copies + leaks}
    assert left[0] == clean | extra
    assert left[1] == clean | {i for i, *_ in leaks}
    assert left[2] == clean
    assert left[3] == left[4] and 0.5 < len(left[3]) / len(clean) <= 1
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_hit", "shard", "slot"]
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
    mixed = [r["doc_id"] for r in spark.read.parquet(f"{folder}/mixing").orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    for shard in range(8):
        rest = iter(mixed)
        assert all(r["doc_id"] in rest for r in docs.where(F.col("shard") == shard).orderBy("slot").collect())

    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, None), (1, "", None, None, None)], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
        assert stage(spark, odd, folder).count() <= 6
