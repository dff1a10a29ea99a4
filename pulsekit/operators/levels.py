"""Readings judged against the customer's own level: personal baselines, episodes and resting rates.

Stored copies of a reading (same customer, time and rate) count once where the
docstring says so. A customer may hold a large share of all rows, so ordered
windows run per (customer, hour); what crosses an hour's edge comes from a
table with one row per customer and hour, or from copies of the few rows that
reach into the next hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import HOUR, MINUTE, SECOND, from_micros, micros, utc_date
from . import detect
from .copies import READING
from .validate import DEFAULT_LIMITS, Limits, anomaly_type


def personal_anomalies(readings: DataFrame, days: int = 7, k: float = 3, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Readings more than k standard deviations from the customer's mean over the `days` dates before.

    Daily counts, sums and sums of squares are whole numbers that add up over
    any days, so each reading meets one baseline row and no history.
    """
    hr = F.col("heart_rate").cast("long")
    dated = readings.withColumn("_day", F.unix_date(utc_date(F.col("timestamp"))))
    daily = dated.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(hr).alias("_s"), F.sum(hr * hr).alias("_q"))
    # A date without readings still needs none: only dates with readings are looked up.
    w = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(-days, -1)
    base = daily.select("customer_id", "_day", *[F.sum(c).over(w).cast("decimal(38,0)").alias(c) for c in ("_n", "_s", "_q")]).where(
        "_n >= 2")
    n, s, q = F.col("_n"), F.col("_s"), F.col("_q")
    spread = (n * q - s * s).cast("double") / (n * (n - 1)).cast("double")
    base = base.select("customer_id", "_day", (s.cast("double") / n.cast("double")).alias("baseline_mean"),
                       F.sqrt(spread).alias("baseline_sd"))
    apart = F.col("heart_rate") - F.col("baseline_mean")
    return dated.join(base, ["customer_id", "_day"]).where(F.abs(apart) > F.lit(float(k)) * F.col("baseline_sd")).select(
        "id", "customer_id", "heart_rate", "timestamp", "baseline_mean", "baseline_sd",
        F.when(apart > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
        anomaly_type(F.col("heart_rate"), limits).alias("fixed_type"))


def anomaly_episodes(readings: DataFrame, gap_s: int = 120, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Runs of consecutive LOW or HIGH readings of a customer, each less than gap_s after the one before.

    Copies count once. A normal reading, or one of the other type, ends a run.
    """
    once = readings.select(*READING).distinct().select(
        "customer_id", F.lit(0).alias("partition"), F.col("heart_rate").cast("long").alias("offset"), "heart_rate",
        micros(F.col("timestamp")).alias("_t"))
    kind = anomaly_type(F.col("heart_rate"), limits)
    found = detect.with_neighbours(once).withColumn("anomaly_type", kind).where(F.col("anomaly_type").isNotNull())
    follows = (anomaly_type(F.col("_prev.heart_rate"), limits).eqNullSafe(F.col("anomaly_type"))
               & (F.col("_t") - F.col("_prev._t") < F.lit(gap_s * SECOND)))
    me = F.struct("_t", "offset")
    found = found.select("customer_id", "anomaly_type", "heart_rate", "_t", "offset", F.floor(F.col("_t") / F.lit(HOUR)).alias("_b"),
                         F.when(~F.coalesce(follows, F.lit(False)), me).alias("_start"))
    # A reading belongs to the newest start up to it: in its own hour, or else in the last hour that has one.
    here = Window.partitionBy("customer_id", "_b").orderBy("_t", "offset").rowsBetween(Window.unboundedPreceding, 0)
    before = found.groupBy("customer_id", "_b").agg(F.max("_start").alias("_s")).select("customer_id", "_b", F.max("_s").over(
        Window.partitionBy("customer_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    runs = found.withColumn("_run", F.max("_start").over(here)).join(before, ["customer_id", "_b"]).withColumn(
        "_run", F.coalesce("_run", "_earlier"))
    return runs.groupBy("customer_id", "anomaly_type", "_run").agg(
        F.max("_t").alias("_last"), F.count(F.lit(1)).alias("readings"), F.min("heart_rate").alias("_low"),
        F.max("heart_rate").alias("_high")).select(
        "customer_id", "anomaly_type", from_micros(F.col("_run._t")).alias("started_at"), from_micros(F.col("_last")).alias("ended_at"),
        "readings", F.when(F.col("anomaly_type") == "LOW", F.col("_low")).otherwise(F.col("_high")).cast("int").alias("extreme_rate"))


def resting_rates(readings: DataFrame, minutes: int = 5, least: int = 30, lowest: int = 20, highest: int = 300) -> DataFrame:
    """Per customer and UTC day: the lowest mean rate over `minutes` with at least `least` readings, and when it was reached.

    Copies count once; rates outside lowest..highest do not count.
    """
    span = minutes * MINUTE
    once = readings.where(F.col("heart_rate").between(lowest, highest)).select(*READING).distinct().select(
        "customer_id", F.col("heart_rate").cast("long").alias("_hr"), micros(F.col("timestamp")).alias("_t"))
    own = F.floor(F.col("_t") / F.lit(HOUR)).cast("long")
    reach = F.floor((F.col("_t") + F.lit(span - 1)) / F.lit(HOUR)).cast("long")
    spread = once.select("*", own.alias("_own"), F.explode(F.sequence(own, reach)).alias("_b"))
    w = Window.partitionBy("customer_id", "_b").orderBy("_t").rangeBetween(-(span - 1), 0)
    levels = spread.select("customer_id", "_t", "_own", "_b", F.count(F.lit(1)).over(w).alias("_n"), F.sum("_hr").over(w).alias("_s"))
    best = levels.where((F.col("_own") == F.col("_b")) & (F.col("_n") >= least)).groupBy(
        "customer_id", utc_date(from_micros(F.col("_t"))).alias("day")).agg(
        F.min(F.struct((F.col("_s") / F.col("_n")).alias("rate"), "_t")).alias("_best"))
    return best.select("customer_id", "day", F.col("_best.rate").alias("resting_rate"), from_micros(F.col("_best._t")).alias("measured_at"))
