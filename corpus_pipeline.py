"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
written as Parquet before the next stage reads them. All but the last keep the
columns of documents. Filters judge every row by itself, so rows with a null or
repeated doc_id are kept or dropped like any other; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulsekit.llm import bpe, decontaminate, near, personal, quality
from pulsekit.llm.storage import id_list, new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy."""
    return quality.passing(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Of rows that repeat an id and a text one stays. Rows without an id are compared with each other only, for equal texts.
    """
    later = id_list(near.near_duplicates(docs).where("not kept").select("doc_id").distinct())
    repeated = id_list(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("repeated")))
    same = F.col("doc_id").eqNullSafe(F.col("repeated"))
    firsts = docs.join(later, "doc_id", "left_anti")
    return firsts.join(repeated, same, "left_anti").union(
        firsts.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    out = personal.masked(docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids."""
    return bpe.encode(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mask_personal_data", mask_personal_data),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result goes to a new folder in shared storage."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
