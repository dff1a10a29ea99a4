"""Readings that retried writes stored more than once, and the anomaly log that points at them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING = ("customer_id", "timestamp", "heart_rate")
_OTHERS = ("is_anomaly", "anomaly_type", "ingested_at")


def deduplicate(readings: DataFrame, log: DataFrame) -> DataFrame:
    """One row per reading: the copy with the lowest id, with `copies` and `log_id`.

    Copies agree in customer, time and rate; flags are not compared. log_id is
    the lowest id among the log rows of all copies, null without one.
    """
    logged = log.where(F.col("reading_id").isNotNull()).groupBy(F.col("reading_id").alias("id")).agg(
        F.min("id").alias("log_id"))
    kept = readings.select("id", *READING, *_OTHERS).join(logged, "id", "left").groupBy(*READING).agg(
        F.min(F.struct("id", *_OTHERS)).alias("_first"), F.count(F.lit(1)).alias("copies"), F.min("log_id").alias("log_id"))
    return kept.select("_first.id", "customer_id", "heart_rate", "timestamp", *[f"_first.{c}" for c in _OTHERS],
                       "copies", "log_id")


def repointed_log(readings: DataFrame, log: DataFrame, kept: DataFrame) -> DataFrame:
    """The anomaly log with one row per logged reading, pointing at the kept copy.

    Rows without a reading, or with one that is not stored, stay as they are.
    """
    stays = log.join(readings.select(F.col("id").alias("reading_id")), "reading_id", "left_anti").select(*log.columns)
    first = kept.where(F.col("log_id").isNotNull()).select(F.col("log_id").alias("id"), F.col("id").alias("_kept"))
    moved = log.drop("reading_id").join(first, "id").withColumnRenamed("_kept", "reading_id").select(*log.columns)
    return stays.unionByName(moved)
