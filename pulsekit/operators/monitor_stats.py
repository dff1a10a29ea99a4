"""Lifetime validation figures of the decoded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .validate import DEFAULT_LIMITS, REASONS, Limits, is_anomalous


def running_quality(checked: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """One row: total, valid, valid share, invalid counts by reason, anomaly share of all.

    Input: decoded readings with valid and error_code (validate_structure).
    """
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if("valid").alias("valid"),
        F.count_if(is_anomalous(F.col("heart_rate"), limits)).alias("anomalies"),
    ]
    aggs += [F.count_if(F.col("error_code") == r).alias(f"_{r}") for r in REASONS]
    agg = checked.agg(*aggs)
    listed = F.array_compact(F.array(*[
        F.when(F.col(f"_{r}") > 0, F.format_string(f"{r}=%d", F.col(f"_{r}"))) for r in sorted(REASONS)]))
    total = F.col("total").cast("double")
    return agg.select(
        "total", "valid",
        F.when(F.col("total") == 0, F.lit(100.0)).otherwise(F.col("valid") * 100.0 / total).alias("valid_pct"),
        listed.alias("invalid_by_reason"),
        "anomalies",
        F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("anomalies") * 100.0 / total).alias("anomaly_pct"),
    )
