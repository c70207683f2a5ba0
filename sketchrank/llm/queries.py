"""The corpus jobs over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sketchrank.llm import (
    byte_bpe,
    decontamination,
    language_model,
    lexical_search,
    license_notices,
    near_duplicates,
    quality,
    repeated_passages,
    token_records,
    toxicity,
    url_filter,
    warc,
)

#: Which addresses may be crawled, the longest fitting rule first.
CRAWL_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with similar word shingles, and the one of each group to keep."""
    return near_duplicates.find_components(_table(spark, tables, "documents"))


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses when passages that earlier documents have are removed."""
    return repeated_passages.removal_digests(_table(spark, tables, "documents"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each text is by a word model of the documents that are not held out."""
    return language_model.held_out_scores(spark, _table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def token_records_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's place and checksum in binary token files written from the whole corpus."""
    return token_records.record_digests(spark, _table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address may be crawled, and by which rule."""
    return url_filter.judge_urls(_table(spark, tables, "pages"), CRAWL_RULES)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and a decision on each document's quality."""
    return quality.judge_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def archive_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """How each page is kept in web archives written from the whole table."""
    return warc.archived_pages(spark, _table(spark, tables, "pages"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, learned from labels outside the held-out fifth."""
    return toxicity.held_out_scores(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    return byte_bpe.token_digests(_table(spark, tables, "documents"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Which licence notices each document has, word for word or with small changes."""
    return license_notices.find_notices(_table(spark, tables, "documents"))


def best_documents_per_item(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by the words they share."""
    return lexical_search.best_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
