"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on labelled documents. Each path from a root is a rule: a
conjunction of thresholds on statistics. A logistic regression with a lasso penalty
weighs the rules, and most get none. The rules left are compiled into one column
expression, so scoring is plain Spark without Python.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.sampling import in_sample
from wearcast.session import materialize

#: Labelled documents that the rules are learned from at most.
SAMPLE_DOCUMENTS = 20_000


def statistics(text: Column) -> dict[str, Column]:
    """Figures about a whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, r"\n"), lambda x: x != "")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))
    distinct = lambda items: F.when(F.size(items) > 0, F.size(F.array_distinct(items)) / F.size(items)).otherwise(1.0)
    return {
        "characters": F.log1p(F.length(text)),
        "word_length": F.length(text) / F.greatest(F.size(words), F.lit(1)),
        "distinct_words": distinct(words),
        "distinct_lines": distinct(lines),
        "line_length": F.length(text) / F.greatest(F.size(lines), F.lit(1)),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'\"()?!-]"),
        "digits": share(r"[0-9]"),
        "capitals": share(r"\p{Lu}"),
        "exclamations": share(r"[!?]"),
        "full_stops": share(r"[.]"),
    }


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic named is above its low and not above its high bound."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self, of: Mapping[str, Column]) -> Column:
        tests = []
        for name, low, high in self.bounds:
            tests += [of[name] > low] if low > float("-inf") else []
            tests += [of[name] <= high] if high < float("inf") else []
        return reduce(Column.__and__, tests)

    def narrowed(self, name: str, low: float, high: float) -> Rule:
        bounds = {n: (a, b) for n, a, b in self.bounds}
        a, b = bounds.get(name, (float("-inf"), float("inf")))
        return Rule(tuple(sorted((n, *ab) for n, ab in (bounds | {name: (max(a, low), min(b, high))}).items())))


@dataclass(frozen=True)
class RuleEnsemble:
    """The chance of a good text is the logistic function of the base plus the weights of all rules that hold."""

    base: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, of: Mapping[str, Column]) -> Column:
        total = reduce(Column.__add__, (F.when(rule.column(of), weight).otherwise(0.0) for rule, weight in self.weights), F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], rule: Rule) -> list[Rule]:
    """The rules of all nodes below a tree's ``node``."""
    if node.subtreeDepth() == 0:
        return []
    name, at = names[node.split().featureIndex()], node.split().threshold()
    left, right = rule.narrowed(name, float("-inf"), at), rule.narrowed(name, at, float("inf"))
    return [left, right, *_paths(node.leftChild(), names, left), *_paths(node.rightChild(), names, right)]


def fit_rules(rows: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learns from ``rows`` with the statistics and a label, 0.0 or 1.0.

    If all rows have one label, or there are none, every text gets the same score: the
    smoothed share of good rows.
    """
    names = [c for c in rows.columns if c != "label"]
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        import math

        return RuleEnsemble(math.log((good + 1) / (bad + 1)), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", minInstancesPerNode=5, seed=17)
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = sorted({rule for tree in grown.trees for rule in _paths(tree._call_java("rootNode"), names, Rule(()))}, key=lambda r: r.bounds)
    of = {n: F.col(n) for n in names}
    held = rows.select("label", F.array(*[F.when(r.column(of), 1.0).otherwise(0.0) for r in rules]).alias("held"))
    from pyspark.ml.functions import array_to_vector

    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(held.select("label", array_to_vector("held").alias("features")))
    weights = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(fitted.intercept), tuple(weights))


def train(documents: DataFrame, labels: DataFrame, may_learn: Column, text: str = "text") -> RuleEnsemble:
    """Learns from at most about SAMPLE_DOCUMENTS documents for which ``may_learn`` holds.

    ``labels`` has doc_id and quality (1 good, 0 bad). Null labels are left out; if a
    document has several, it is good if most of them are.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").where(may_learn)
    known = known.groupBy("doc_id").agg(F.when(F.avg("quality") >= 0.5, 1.0).otherwise(0.0).alias("label"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, known.count()))
    # By hash, so that reruns take the same rows. Their number is bounded, so they can be sent to all tasks.
    known = known.where(in_sample(F.col("doc_id"), share))
    rows = documents.select("doc_id", F.col(text).alias("_text")).join(F.broadcast(known), "doc_id")
    # A shuffle of the figures alone, so that reading the texts keeps all its tasks.
    return fit_rules(materialize(rows.select("label", *[c.alias(n) for n, c in statistics(F.col("_text")).items()]).repartition(8)))


def score_quality(documents: DataFrame, rules: RuleEnsemble, text: str = "text", score: str = "score") -> DataFrame:
    """Adds ``score``, the chance from 0 to 1 that a text is good; null and empty texts get one too.

    A column of that name is replaced.
    """
    figures = {f"_figure_{n}": c for n, c in statistics(F.col(text)).items()}
    scored = documents.withColumns(figures)
    return scored.withColumn(score, rules.score({n.removeprefix("_figure_"): F.col(n) for n in figures})).drop(*figures)


def held_out() -> Column:
    """Documents that nothing is learned from: a third, by a checksum of doc_id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores each document by rules learned from the labelled ones that aren't held out."""
    rules = train(documents, labels, ~held_out())
    scored = score_quality(documents.select("doc_id", "text", held_out().alias("held_out")), rules)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
