"""The operators applied to the tables of a data folder, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearcast.llm import credentials, decontamination, language, near_duplicates, personal_data, phrases, quality, sharding, urls, vector_search

#: Parts of the web that are taken or left as a whole.
URL_RULES = (
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    return quality.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is let through, and which rule says so."""
    return urls.judge_urls(table(spark, data_dir, "pages"), urls.UrlFilter(URL_RULES))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items."""
    return decontamination.contamination_report(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data or secrets."""
    return personal_data.personal_data_report(table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training shard of each document."""
    return sharding.document_shards(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    return vector_search.neighbours_of_every_50th(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return language.document_languages(table(spark, data_dir, "documents"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(phrases.phrase_counts(table(spark, data_dir, "documents")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has credentials."""
    return credentials.secrets_report(table(spark, data_dir, "documents"))
