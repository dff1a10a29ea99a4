"""How long devices were watched, failed and active, from their silences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import CUTOFF_US, DAY, HOUR, SECOND, from_micros, micros, report_day


def _watched(readings: DataFrame, as_of_us: Column) -> DataFrame:
    """Per device: from its first reading (_a) to as_of (_b)."""
    first = readings.where(F.col("_t") <= as_of_us).groupBy("customer_id").agg(F.min("_t").alias("_a"))
    return first.withColumn("_b", as_of_us)


def _failed(failures: DataFrame, as_of_us: Column) -> DataFrame:
    """Per failure: from failed_at (_a) to the recovery or as_of (_b)."""
    return failures.select("customer_id", micros(F.col("failed_at")).alias("_a"),
                           F.coalesce(micros(F.col("recovered_at")), as_of_us).alias("_b"))


def _by_day(spans: DataFrame) -> DataFrame:
    """Cut spans at 23:00 UTC: (customer_id, day, _us), the microseconds of each day."""
    day = lambda us: (us - F.lit(CUTOFF_US)) / F.lit(DAY)
    days = F.sequence(F.floor(day(F.col("_a"))).cast("int") + 1, F.ceil(day(F.col("_b"))).cast("int"))
    cut = spans.where("_a < _b").select("*", F.explode(days).alias("_d"))
    end = F.col("_d").cast("long") * F.lit(DAY) + F.lit(CUTOFF_US)
    return cut.select("customer_id", F.date_from_unix_date("_d").alias("day"),
                      (F.least("_b", end) - F.greatest("_a", end - F.lit(DAY))).alias("_us"))


def device_availability(readings: DataFrame, failures: DataFrame, as_of_us: Column) -> DataFrame:
    """Per device and day (ending 23:00 UTC): watched and failed seconds, failures begun, and availability.

    A device is watched from its first reading to as_of, days without any
    reading included. A failure over several days counts on the day it begins.
    """
    zero = F.lit(0).cast("long")
    parts = _by_day(_watched(readings, as_of_us)).select("customer_id", "day", F.col("_us").alias("_w"), zero.alias("_f"), zero.alias("_n"))
    parts = parts.unionByName(_by_day(_failed(failures, as_of_us)).select(
        "customer_id", "day", zero.alias("_w"), F.col("_us").alias("_f"), zero.alias("_n")))
    parts = parts.unionByName(failures.select(
        "customer_id", report_day(F.col("failed_at")).alias("day"), zero.alias("_w"), zero.alias("_f"), (zero + 1).alias("_n")))
    days = parts.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in ("_w", "_f", "_n")]).where("_w > 0")
    return days.select("customer_id", "day", (F.col("_w") / F.lit(float(SECOND))).alias("watched_seconds"),
                       (F.col("_f") / F.lit(float(SECOND))).alias("failed_seconds"), F.col("_n").alias("failures"),
                       (F.lit(100.0) * (F.col("_w") - F.col("_f")) / F.col("_w")).alias("available_pct"))


def fleet_activity(readings: DataFrame, failures: DataFrame, as_of_us: Column) -> DataFrame:
    """Per UTC hour: the fewest and most devices active at one moment, and their active seconds together.

    Devices switch on and off at instants; the level within an hour is a
    running sum over that hour's instants, on top of what earlier hours add up to.
    """
    watched, failed = _watched(readings, as_of_us), _failed(failures, as_of_us)
    on, off = F.lit(1).cast("long").alias("_d"), F.lit(-1).cast("long").alias("_d")
    changes = watched.select(F.col("_a").alias("_t"), on).unionByName(failed.select(F.col("_a").alias("_t"), off)).unionByName(
        failed.select(F.col("_b").alias("_t"), on))
    hour = lambda us: F.floor(us / F.lit(HOUR)).cast("long")
    span = watched.agg(F.min("_a").alias("_a"), F.max("_b").alias("_b")).where("_a < _b")
    hours = span.select(F.explode(F.sequence(hour(F.col("_a")), hour(F.col("_b") - 1))).alias("_h")).select(
        (F.col("_h") * F.lit(HOUR)).alias("_t"), F.lit(0).cast("long").alias("_d"))
    steps = changes.where(F.col("_t") < as_of_us).unionByName(hours).groupBy("_t").agg(F.sum("_d").alias("_d")).withColumn(
        "_h", hour(F.col("_t")))
    # One row per hour of the time span.
    before = steps.groupBy("_h").agg(F.sum("_d").alias("_n")).select("_h", F.coalesce(F.sum("_n").over(
        Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    w = Window.partitionBy("_h").orderBy("_t")
    levels = steps.select("_h", "_t", F.sum("_d").over(w).alias("_level"), F.coalesce(
        F.lead("_t").over(w), F.least((F.col("_h") + 1) * F.lit(HOUR), as_of_us)).alias("_until")).join(before, "_h")
    level = F.col("_level") + F.col("_before")
    return levels.groupBy("_h").agg(
        F.min(level).alias("fewest"), F.max(level).alias("most"),
        (F.sum(level * (F.col("_until") - F.col("_t"))) / F.lit(float(SECOND))).alias("active_seconds")).select(
        from_micros(F.col("_h") * F.lit(HOUR)).alias("hour"), "fewest", "most", "active_seconds")
