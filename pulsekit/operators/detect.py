"""Per-device detectors: spikes, sustained anomalies, silences, status, cooldown.

Readings of a device are ordered by (time, partition, offset). A device may
send a large share of all rows, so no operator here sorts one device's whole
history in a single task: the timeline is cut into fixed time buckets (one
hour by default), neighbours are found inside each bucket, and the one
neighbour across a bucket edge comes from a small per-bucket table (one row
per device and non-empty hour). Range windows copy the few rows that reach
across an edge into the next bucket instead.

The cooldown recurrence runs over one small table per hour, see `cooldown.py`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import SECOND, from_micros, micros
from .cooldown import cooldown as hold_back
from .validate import DEFAULT_LIMITS, Limits

ORDER_COLS = ("_t", "partition", "offset")


@dataclass(frozen=True)
class MonitorParams:
    """Detector thresholds; the defaults are the fleet's."""

    spike_delta: int = 40
    sustained_count: int = 5
    sustained_window_s: int = 600
    delay_s: int = 30
    failure_s: int = 120
    check_every_s: int = 15
    cooldown_s: int = 300
    bucket_s: int = 3600


DEFAULT_MONITOR = MonitorParams()


def device_readings(decoded: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Decoded readings with a device id, as (customer_id, partition, offset, heart_rate, _t).

    _t is the reading time in microseconds since the epoch.
    """
    return decoded.where(F.col("decoded") & F.col("customer_id").isNotNull()).select(
        "customer_id", "partition", "offset", "heart_rate", micros(F.col(time_col)).alias("_t"))


def _order_struct(*extra: str) -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLS + extra])


def with_neighbours(readings: DataFrame, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Add _prev (t, partition, offset, heart_rate of the previous reading) and _next_t.

    Neighbours inside a bucket come from lag/lead over (device, bucket); at a
    bucket edge they come from the nearest non-empty bucket before or after.
    """
    step = params.bucket_s * SECOND
    df = readings.withColumn("_b", F.floor(F.col("_t") / F.lit(step)).cast("long"))
    w = Window.partitionBy("customer_id", "_b").orderBy(*ORDER_COLS)
    me = _order_struct("heart_rate")
    df = df.withColumn("_prev", F.lag(me).over(w)).withColumn("_next_t", F.lead("_t").over(w))
    edges = df.groupBy("customer_id", "_b").agg(F.min(me).alias("_first"), F.max(me).alias("_last"))
    wb = Window.partitionBy("customer_id").orderBy("_b")
    edges = edges.select(
        "customer_id", "_b",
        F.lag("_last").over(wb).alias("_edge_prev"),
        F.lead("_first").over(wb).getField("_t").alias("_edge_next_t"),
    )
    joined = df.join(edges, ["customer_id", "_b"], "left")
    return joined.select(
        *[c for c in readings.columns],
        F.coalesce("_prev", "_edge_prev").alias("_prev"),
        F.coalesce("_next_t", "_edge_next_t").alias("_next_t"),
    )


def spikes(neighboured: DataFrame, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Readings whose rate moved by at least spike_delta from the device's previous reading."""
    prev = F.col("_prev.heart_rate")
    change = F.col("heart_rate") - prev
    out = neighboured.where(F.col("_prev").isNotNull() & (F.abs(change) >= params.spike_delta))
    return out.select(
        "customer_id", "partition", "offset", from_micros(F.col("_t")).alias("at"),
        prev.alias("previous_rate"), "heart_rate", change.alias("change"),
        F.when(change > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def sustained_anomalies(readings: DataFrame, params: MonitorParams = DEFAULT_MONITOR,
                        limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Anomalous readings with at least `sustained_count` anomalies of the device in (t - W, t].

    Counting uses a range window per (device, bucket); anomalies within W of
    the next bucket are copied into it as context rows, so the window sees
    every row it needs without spanning a device's whole history.
    """
    step = params.bucket_s * SECOND
    span = params.sustained_window_s * SECOND
    hr = F.col("heart_rate")
    a = readings.where((hr < limits.low) | (hr > limits.high)).withColumn(
        "_b", F.floor(F.col("_t") / F.lit(step)).cast("long"))
    reaches_next = F.col("_t") > (F.col("_b") + 1) * F.lit(step) - F.lit(span)
    homes = F.array(F.struct(F.col("_b").alias("b"), F.lit(False).alias("ctx")))
    both = F.array(F.struct(F.col("_b").alias("b"), F.lit(False).alias("ctx")),
                   F.struct((F.col("_b") + 1).alias("b"), F.lit(True).alias("ctx")))
    spread = a.select("*", F.explode(F.when(reaches_next, both).otherwise(homes)).alias("_home"))
    spread = spread.select("*", F.col("_home.b").alias("_bucket"), F.col("_home.ctx").alias("_ctx"))
    w = Window.partitionBy("customer_id", "_bucket").orderBy("_t").rangeBetween(-(span - 1), 0)
    counted = spread.withColumn("count", F.count(F.lit(1)).over(w))
    out = counted.where(~F.col("_ctx") & (F.col("count") >= params.sustained_count))
    return out.select("customer_id", "partition", "offset", from_micros(F.col("_t")).alias("at"), "count")


def silences(neighboured: DataFrame, as_of_us: Column) -> DataFrame:
    """One row per reading at or before as_of: the silence from it to the next reading or as_of."""
    end = F.coalesce(F.col("_next_t"), as_of_us)
    return neighboured.where(F.col("_t") <= as_of_us).select(
        "customer_id", "partition", "offset", "_t", F.col("_next_t"), end.alias("_end"))


def device_delays(silence: DataFrame, as_of_us: Column, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Per silence, the health checks (multiples of check_every_s) that found it delayed."""
    p = params.check_every_s * SECOND
    lo = F.col("_t") + F.lit(params.delay_s * SECOND)
    hi = F.least(F.col("_t") + F.lit(params.failure_s * SECOND), F.col("_end"), as_of_us + F.lit(1))

    def ceil_div(x: Column) -> Column:
        return -F.floor(-x / F.lit(p)).cast("long")

    checks = ceil_div(hi) - ceil_div(lo)
    out = silence.withColumn("checks", checks).where(F.col("checks") > 0)
    return out.select("customer_id", from_micros(F.col("_t")).alias("silence_start"),
                      from_micros(F.col("_next_t")).alias("silence_end"), "checks")


def device_failures(silence: DataFrame, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Silences of at least failure_s: failed at t + failure_s, recovered at the next reading."""
    long_ = silence.where(F.col("_end") - F.col("_t") >= F.lit(params.failure_s * SECOND))
    return long_.select("customer_id",
                        from_micros(F.col("_t") + F.lit(params.failure_s * SECOND)).alias("failed_at"),
                        from_micros(F.col("_next_t")).alias("recovered_at"))


def device_status(readings: DataFrame, as_of_us: Column, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Last reading per device at or before as_of, silence length and ACTIVE/FAILED.

    A plain grouped max of (time, partition, offset, rate), so each task
    pre-aggregates before the shuffle and a hot device costs one row per task.
    """
    last = readings.where(F.col("_t") <= as_of_us).groupBy("customer_id").agg(
        F.max(_order_struct("heart_rate")).alias("_last"))
    silent = (as_of_us - F.col("_last._t")).cast("double") / F.lit(float(SECOND))
    return last.select(
        "customer_id", from_micros(F.col("_last._t")).alias("last_seen"),
        F.col("_last.heart_rate").alias("current_rate"), silent.alias("seconds_silent"),
        F.when(silent >= params.failure_s, F.lit("FAILED")).otherwise(F.lit("ACTIVE")).alias("status"),
    )


# Alert kinds of the monitor: severity and whether it is also mailed.
ALERT_KINDS = {
    "spike": ("warning", False),
    "sustained": ("critical", True),
    "delay": ("warning", False),
    "failure": ("critical", True),
}


def candidates(neighboured: DataFrame, readings: DataFrame, as_of_us: Column,
               params: MonitorParams = DEFAULT_MONITOR, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """All alert candidates (alert_type, customer_id, _at microseconds, partition, offset)."""
    sp = spikes(neighboured, params).select(
        F.lit("spike").alias("alert_type"), "customer_id", micros(F.col("at")).alias("_at"), "partition", "offset")
    su = sustained_anomalies(readings, params, limits).select(
        F.lit("sustained").alias("alert_type"), "customer_id", micros(F.col("at")).alias("_at"),
        "partition", "offset")
    sil = silences(neighboured, as_of_us)
    length = F.col("_end") - F.col("_t")
    de = sil.where(length >= F.lit(params.delay_s * SECOND)).select(
        F.lit("delay").alias("alert_type"), "customer_id",
        (F.col("_t") + F.lit(params.delay_s * SECOND)).alias("_at"), "partition", "offset")
    fa = sil.where(length >= F.lit(params.failure_s * SECOND)).select(
        F.lit("failure").alias("alert_type"), "customer_id",
        (F.col("_t") + F.lit(params.failure_s * SECOND)).alias("_at"), "partition", "offset")
    return sp.unionByName(su).unionByName(de).unionByName(fa)


def cooldown(cands: DataFrame, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Mark each candidate emitted or suppressed by the per (type, device) cooldown."""
    return hold_back(cands, params.cooldown_s * SECOND)


def alert_feed(decisions: DataFrame) -> DataFrame:
    """Emitted alerts with severity and email flag."""
    sev = F.create_map(*[x for k, (s, _) in ALERT_KINDS.items() for x in (F.lit(k), F.lit(s))])
    mail = F.create_map(*[x for k, (_, m) in ALERT_KINDS.items() for x in (F.lit(k), F.lit(m))])
    return decisions.where("emitted").select(
        "alert_type", "customer_id", from_micros(F.col("_at")).alias("alert_at"),
        sev[F.col("alert_type")].alias("severity"), mail[F.col("alert_type")].alias("email"))


def consecutive_errors(messages: DataFrame, good: Column, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Per device (message key as text): errors since the last good message and longest error run.

    Runs of errors are separated by good messages; a run id is the count of
    good messages so far. Counting works per bucket with the running good
    count carried across buckets from a per-bucket table.
    """
    step = params.bucket_s * SECOND
    df = messages.select(
        F.try_validate_utf8(F.col("key").cast("string")).alias("device"), "partition", "offset",
        micros(F.col("arrived_at")).alias("_t"), good.alias("_good"),
    ).where(F.col("device").isNotNull())
    df = df.withColumn("_b", F.floor(F.col("_t") / F.lit(step)).cast("long"))
    w = Window.partitionBy("device", "_b").orderBy(*ORDER_COLS).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_goods_in", F.sum(F.col("_good").cast("long")).over(w))
    per_b = df.groupBy("device", "_b").agg(F.sum(F.col("_good").cast("long")).alias("_g"))
    per_b = per_b.select("device", "_b", F.coalesce(F.sum("_g").over(
        Window.partitionBy("device").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    df = df.join(per_b, ["device", "_b"], "left").withColumn("_run", F.col("_before") + F.col("_goods_in"))
    errors = df.where(~F.col("_good")).groupBy("device", "_run").agg(F.count(F.lit(1)).alias("_n"))
    last_run = df.groupBy("device").agg(F.max("_run").alias("_last_run"))
    per_dev = errors.join(last_run, "device").groupBy("device").agg(
        F.max("_n").alias("max_run"),
        F.sum(F.when(F.col("_run") == F.col("_last_run"), F.col("_n")).otherwise(F.lit(0))).alias("current_errors"))
    devices = df.select("device").distinct()
    zero = F.lit(0).cast("long")
    return devices.join(per_dev, "device", "left").select(
        "device", F.coalesce("current_errors", zero).alias("current_errors"),
        F.coalesce("max_run", zero).alias("max_run"))
