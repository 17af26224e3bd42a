"""Language identification by sparse logistic regression on character n-grams.

N-grams of one to three letters are hashed to columns and weighted by TF-IDF. Document
frequencies come from all labelled documents. The weights are learned one document after
another with follow-the-regularised-leader: every column keeps its own learning rate, the
l1 penalty leaves most weights at zero, the l2 penalty keeps the others small. A
temperature, fitted on rows kept back, makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.sampling import in_sample

#: Columns that n-grams are hashed to, and parts in which their document frequencies are summed up.
COLUMNS, PARTS = 1 << 15, 64
#: Documents of each language that weights are learned from at most.
SAMPLE_PER_LANGUAGE = 800

#: Lower-case letters for code points below this; anything else than a letter counts as a space.
_TABLE = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 32 for c in map(chr, range(0x600))], dtype=np.uint32)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each column's n-grams occur in ``text``; n-grams don't reach over spaces but may end in one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(codes < len(_TABLE), _TABLE[np.minimum(codes, len(_TABLE) - 1)], codes)
    counts = np.zeros(COLUMNS, dtype=np.int64)
    padded = np.concatenate([codes, np.full(2, 32, np.uint32)])
    rolled = np.zeros(len(codes), dtype=np.uint32)
    inside = codes != 32
    for n in range(3):
        rolled = rolled * np.uint32(31) + padded[n : n + len(codes)] * _FACTORS[n]
        mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(mixed[inside] >> np.uint32(32 - 15), minlength=COLUMNS)
        if n == 1:
            inside = inside & (padded[1 : 1 + len(codes)] != 32)
    return counts


def _row(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns of a document and their TF-IDF values, scaled to length 1."""
    columns = np.flatnonzero(counts)
    values = np.log1p(counts[columns]) * idf[columns]
    return columns, values / max(np.sqrt((values**2).sum()), 1e-12)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        columns, values = _row(ngram_counts(text), self.idf)
        return values @ self.weights[columns]

    def identify(self, text: str) -> tuple[str, float]:
        chances = _softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def fit_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Multinomial weights by follow-the-regularised-leader with an elastic-net penalty."""
    z, n = np.zeros((COLUMNS, classes)), np.zeros((COLUMNS, classes))
    weigh = lambda z, n: np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    random = np.random.default_rng(13)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            columns, values = rows[i]
            w = weigh(z[columns], n[columns])
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            g = values[:, None] * error
            squares = n[columns] + g * g
            z[columns] += g - (np.sqrt(squares) - np.sqrt(n[columns])) / alpha * w
            n[columns] = squares
    return weigh(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature from 0.01 to 10 under which the labels are most likely."""
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
    return float(min(np.geomspace(0.01, 10, 121), key=loss)) if len(labels) else 1.0


def _idf(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all ``texts``: each task sums up its own, then parts of columns are added."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(COLUMNS, dtype=np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                total += ngram_counts(text.as_py() or "") > 0
                n += 1
        parts = total.reshape(PARTS, -1)
        if n:
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int64()), "n": pa.array([n] * PARTS, pa.int64()), "found": pa.array(list(parts), pa.list_(pa.int64()))})

    def added(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "n": [frame["n"].sum()], "found": [np.stack(frame["found"]).sum(axis=0)]})

    schema = "part bigint, n bigint, found array<bigint>"
    sums = texts.mapInArrow(counted, schema).groupBy("part").applyInPandas(added, schema).toPandas().sort_values("part")
    return np.log((1 + sums["n"].iloc[0]) / (1 + np.concatenate(sums["found"].to_list()))) + 1


def train(documents: DataFrame, may_learn: Column, text: str = "text", language: str = "lang") -> LanguageModel | None:
    """Learns from the rows where ``may_learn`` holds and that have a text and a language; None without such rows."""
    rows = documents.where(may_learn).select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang")).where("text is not null and lang is not null")
    # Different texts, so that copies neither use up a language's share nor push others out.
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    idf = _idf(rows.select("text"))
    languages = sorted(sizes)
    # By hash, so that reruns take the same rows.
    taken = F.coalesce(*[F.when(F.col("lang") == x, in_sample(F.col("text"), SAMPLE_PER_LANGUAGE / sizes[x])) for x in languages])
    some = rows.where(taken).dropDuplicates(["lang", "text"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_row(ngram_counts(x), idf) for x in batch.column("text").to_pylist()]
            columns = pa.array([c.astype(np.int32) for c, _ in made], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "columns": columns, "values": pa.array([v.astype(np.float32) for _, v in made], pa.list_(pa.float32()))})

    sample = some.mapInArrow(counted, "lang string, columns array<int>, values array<float>").toPandas()
    sample = sample.assign(size=sample["columns"].map(len), first=sample["values"].map(lambda v: float(v[0]) if len(v) else 0.0)).sort_values(["lang", "size", "first"])
    made = list(zip(sample["columns"], sample["values"].map(lambda v: np.asarray(v, float)), strict=True))
    labels = sample["lang"].map(languages.index).to_numpy(dtype=np.int64)
    held = np.arange(len(made)) % 5 == 4
    weights = fit_leader([r for r, h in zip(made, held, strict=True) if not h], labels[~held], len(languages))
    scores = np.array([v @ weights[c] for (c, v), h in zip(made, held, strict=True) if h]).reshape(-1, len(languages))
    return LanguageModel(languages, idf.astype(np.float32), weights.astype(np.float32), fit_temperature(scores, labels[held]))


def identify_languages(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Adds lang_pred and score (0 to 1) to ``documents``, judging each whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is any text if there
    was nothing to learn from.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sent.value.identify(t) if t is not None else ("und", 0.0) for t in texts], columns=["lang_pred", "score"])

    whole = F.col(text).cast("string")
    judged = documents.withColumn("_found", identified(F.when(whole.rlike(r"\p{L}"), whole)) if model else F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")))
    return judged.select(*[documents[c] for c in documents.columns if c not in ("lang_pred", "score")], "_found.*")


def document_languages(documents: DataFrame) -> DataFrame:
    """The language of each document, learned from the three quarters that aren't held out."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = train(documents, ~held_out)
    return identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
