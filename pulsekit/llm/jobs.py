"""Corpus jobs over the tables below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulsekit.llm import (
    article, bpe, decontaminate, lattice, near, personal, quality, repeats, token_files, url_filter, whitening)
from pulsekit.llm.storage import new_folder

# Which parts of the web a crawl takes: verdict, host (with its subdomains), start of the path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal.personal_data(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents."""
    return near.near_duplicates(table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under word and subword models learnt from the corpus."""
    return lattice.text_scores(table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return article.main_texts(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontaminate.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the text they decode to."""
    return bpe.digests(bpe.encode(table(spark, data_dir, "documents")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one has the passage."""
    return repeats.digests(repeats.without_repeats(table(spark, data_dir, "documents")))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards in the shared folder and report what they hold."""
    folder = new_folder(spark, "token-shards")
    token_files.write(table(spark, data_dir, "documents"), folder)
    return token_files.read_digests(spark, folder)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    return quality.verdicts(quality.ledger(table(spark, data_dir, "documents")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl's rules, or the hosts they mostly block, let every page in."""
    return url_filter.url_verdicts(table(spark, data_dir, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding; a deviation beyond 64 bits is null."""
    found = whitening.whitened(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
