"""Structural validation and anomaly classification of decoded readings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio


@dataclass(frozen=True)
class Limits:
    """Thresholds of validation and classification; the defaults are the fleet's."""

    min_rate: int = 20
    max_rate: int = 300
    id_prefix: str = "CUST-"
    low: int = 50
    high: int = 150


DEFAULT_LIMITS = Limits()

# Reason codes of the checks, in the order they are applied.
REASONS = (
    "missing_customer_id",
    "invalid_customer_id",
    "rate_below_min",
    "rate_above_max",
    "missing_timestamp",
    "invalid_timestamp",
)


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def structure_check(limits: Limits = DEFAULT_LIMITS) -> tuple[Column, Column]:
    """(reason code, error message) of the first failing check, both null when valid.

    Expects columns customer_id, heart_rate, timestamp and event_ts (the
    parsed instant, null when the text is not ISO).
    """
    cid, hr, ts = F.col("customer_id"), F.col("heart_rate"), F.col("timestamp")
    checks = [
        (_empty(cid), "missing_customer_id", F.lit("Missing customer_id")),
        (~cid.startswith(limits.id_prefix), "invalid_customer_id",
         F.concat(F.lit("Invalid customer_id format: "), cid)),
        (hr < limits.min_rate, "rate_below_min",
         F.format_string(f"heart_rate %d below absolute minimum ({limits.min_rate})", hr)),
        (hr > limits.max_rate, "rate_above_max",
         F.format_string(f"heart_rate %d above absolute maximum ({limits.max_rate})", hr)),
        (_empty(ts), "missing_timestamp", F.lit("Missing timestamp")),
        (F.col("event_ts").isNull(), "invalid_timestamp",
         F.concat(F.lit("Invalid timestamp format: "), ts)),
    ]
    reason = None
    message = None
    for cond, code, text in checks:
        reason = F.when(cond, F.lit(code)) if reason is None else reason.when(cond, F.lit(code))
        message = F.when(cond, text) if message is None else message.when(cond, text)
    return reason, message


def validate_structure(decoded: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add valid, error_code and error (the first failing check and its message)."""
    reason, message = structure_check(limits)
    out = decoded.withColumn("error_code", reason).withColumn("error", message)
    return out.withColumn("valid", F.col("error_code").isNull())


def anomaly_type(rate: Column, limits: Limits = DEFAULT_LIMITS) -> Column:
    """'LOW' below the low bound, 'HIGH' above the high bound, else null; both strict."""
    return F.when(rate < limits.low, F.lit("LOW")).when(rate > limits.high, F.lit("HIGH"))


def is_anomalous(rate: Column, limits: Limits = DEFAULT_LIMITS) -> Column:
    return (rate < limits.low) | (rate > limits.high)


def classify_anomaly(readings: DataFrame, rate_col: str = "heart_rate",
                     limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Replace is_anomaly and anomaly_type with flags recomputed from the rate.

    Adds `changed`: the new pair differs from the incoming pair, an incoming
    null flag counting as different.
    """
    new_type = anomaly_type(F.col(rate_col), limits)
    new_flag = new_type.isNotNull()
    changed = (
        F.col("is_anomaly").isNull()
        | (F.col("is_anomaly") != new_flag)
        | ~F.col("anomaly_type").eqNullSafe(new_type)
    )
    return (
        readings.withColumn("changed", changed)
        .withColumn("anomaly_type", new_type)
        .withColumn("is_anomaly", new_flag)
    )


def validate_split(decoded: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Validated rows get status 'validated' and recomputed flags; rejected rows keep theirs.

    Input: decoded readings (decoded true). Adds status, error, error_code.
    """
    checked = validate_structure(decoded, limits)
    new_type = anomaly_type(F.col("heart_rate"), limits)
    valid = F.col("valid")
    return (
        checked.withColumn("status", F.when(valid, F.lit("validated")).otherwise(F.lit("rejected")))
        .withColumn("anomaly_type", F.when(valid, new_type).otherwise(F.col("anomaly_type")))
        .withColumn("is_anomaly", F.when(valid, new_type.isNotNull()).otherwise(F.col("is_anomaly")))
    )


def validation_stats(split: DataFrame) -> DataFrame:
    """One row: total, validated, rejected, anomalies and the two rates (2 decimals)."""
    agg = split.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "validated").alias("validated"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if((F.col("status") == "validated") & F.col("is_anomaly")).alias("anomalies"),
    )
    return agg.select(
        "total", "validated", "rejected", "anomalies",
        F.coalesce(round_ratio(F.col("rejected") * 100, F.col("total"), 2), F.lit(0.0)).alias("rejection_rate"),
        F.coalesce(round_ratio(F.col("anomalies") * 100, F.col("validated"), 2), F.lit(0.0)).alias("anomaly_rate"),
    )
