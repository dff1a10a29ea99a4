"""The customer registry and the readings and anomaly tables it constrains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .validate import DEFAULT_LIMITS, Limits, anomaly_type, is_anomalous

REGISTRY_COLUMNS = ("customer_id", "customer_name", "age", "created_at")

# Ids of rows written by the ingest are placed above this bound, built from
# the message position, so they never meet ids of rows stored before.
INGEST_ID_BASE = 1 << 62
OFFSET_BITS = 40


def insert_missing(registry: DataFrame, signups: DataFrame, max_age: int = 149) -> DataFrame:
    """Registry plus one row per new, acceptable customer id of the signups.

    A signup is acceptable with a non-empty id, a name, and an age that is
    null or 1..max_age. Among signups of one new id the earliest received
    wins, ties to the lower signup_id; registered ids stay untouched.
    """
    ok = (
        F.col("customer_id").isNotNull() & (F.col("customer_id") != "") & F.col("customer_name").isNotNull()
        & (F.col("age").isNull() | F.col("age").between(1, max_age))
    )
    first = signups.where(ok).groupBy("customer_id").agg(
        F.min(F.struct("received_at", "signup_id", "customer_name", "age", "created_at")).alias("_w"))
    new = first.select("customer_id", "_w.customer_name", "_w.age", "_w.created_at")
    new = new.join(registry.select("customer_id"), "customer_id", "left_anti")
    return registry.select(*REGISTRY_COLUMNS).unionByName(new.select(*REGISTRY_COLUMNS))


def reading_id(partition: Column, offset: Column) -> Column:
    """Stable id of a reading from its message position."""
    return F.lit(INGEST_ID_BASE) + (partition.cast("long") * F.lit(1 << OFFSET_BITS)) + offset


def stored_rows(outcomes: DataFrame, ingested_at: Column) -> DataFrame:
    """The readings table rows of stored messages, with stable ids."""
    stored = outcomes.where(F.col("outcome") == "stored")
    return stored.select(
        "partition", "offset", reading_id(F.col("partition"), F.col("offset")).alias("id"),
        "customer_id", "heart_rate", F.col("event_ts").alias("timestamp"), "is_anomaly", "anomaly_type",
        ingested_at.alias("ingested_at"))


def anomaly_log_rows(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """One log row per reading whose rate is anomalous (recomputed, stored flags ignored)."""
    hr = F.col("heart_rate")
    return readings.where(is_anomalous(hr, limits)).select(
        F.col("id").alias("reading_id"), "customer_id", F.col("heart_rate").cast("int").alias("heart_rate"),
        anomaly_type(hr, limits).alias("anomaly_type"), "timestamp")


def reconcile(readings: DataFrame, log: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Actions that bring stored flags and the anomaly log in line with the rates.

    reflag: stored flags differ from the recomputed ones; add_log: anomalous
    reading without a log row; stale_log: a log row whose reading is absent,
    not anomalous, or of another type.
    """
    hr = F.col("heart_rate")
    new_type = anomaly_type(hr, limits)
    r = readings.select("id", "is_anomaly", "anomaly_type", new_type.alias("_new"))
    differs = (F.col("is_anomaly").isNull() | (F.col("is_anomaly") != F.col("_new").isNotNull())
               | ~F.col("anomaly_type").eqNullSafe(F.col("_new")))
    reflag = r.where(differs).select(F.lit("reflag").alias("action"), F.col("id").alias("reading_id"),
                                     F.col("_new").alias("anomaly_type"))
    logged = log.where(F.col("reading_id").isNotNull()).select("reading_id", F.col("anomaly_type").alias("_logged"))
    logged_ids = logged.select(F.col("reading_id").alias("id")).distinct()
    add = r.where(F.col("_new").isNotNull()).join(logged_ids, "id", "left_anti").select(
        F.lit("add_log").alias("action"), F.col("id").alias("reading_id"), F.col("_new").alias("anomaly_type"))
    matched = logged.join(r.select(F.col("id").alias("reading_id"), "_new"), "reading_id", "left")
    stale = matched.where(F.col("_new").isNull() | (F.col("_new") != F.col("_logged"))).select(
        F.lit("stale_log").alias("action"), "reading_id", F.col("_new").alias("anomaly_type")).distinct()
    return reflag.unionByName(add).unionByName(stale)


def reflagged(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The readings whose stored flags differ from those of their rates."""
    kind = anomaly_type(F.col("heart_rate"), limits)
    return readings.where(~F.col("is_anomaly").eqNullSafe(kind.isNotNull()) | ~F.col("anomaly_type").eqNullSafe(kind))


def corrected_flags(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The readings with flags recomputed from their rates."""
    kind = anomaly_type(F.col("heart_rate"), limits)
    return readings.withColumns({"is_anomaly": kind.isNotNull(), "anomaly_type": kind})


def missing_log_rows(readings: DataFrame, log: DataFrame, detected_at: Column, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Log rows of the anomalous readings that have none, in the log's columns.

    The id is the bitwise complement of the reading's: unique, the same in
    every run, and negative, so it meets no id that the log's own sequence gave.
    """
    rows = anomaly_log_rows(readings, limits).join(log.select("reading_id"), "reading_id", "left_anti")
    return rows.select(F.bitwise_not("reading_id").alias("id"), "*", detected_at.alias("detected_at")).select(*log.columns)
