"""Metric series: counter increases, windowed rates, histograms, gauges, alert holds.

Samples are rows (scraped_at, instance, metric, labels, value); labels is
'name=value' pairs joined by ','. A series is (instance, metric, label set).
Counter increases are taken between consecutive samples of a series: the
difference, or the later value itself when it dropped (a restart). Counts
are exact; nothing is extrapolated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import MINUTE, SECOND, from_micros, micros

SERIES = ("instance", "metric", "labels_set")
WINDOW_US = 5 * MINUTE

# Gauge metrics of the service.
GAUGES = (
    "kafka_producer_connected",
    "kafka_consumer_connected",
    "database_connected",
    "consumer_lag",
    "dq_overall_score",
    "dq_completeness_score",
    "dq_validity_score",
)


def label_set(labels: Column) -> Column:
    """Labels as a sorted array of 'name=value' texts; empty text gives an empty array."""
    parts = F.split(F.coalesce(labels, F.lit("")), ",")
    return F.array_sort(F.filter(parts, lambda x: x != ""))


def label_value(labels_set: Column, name: str) -> Column:
    """Value of one label, or null."""
    hit = F.filter(labels_set, lambda x: x.startswith(f"{name}="))
    return F.substring_index(F.element_at(hit, 1), "=", -1)


def unique_samples(samples: DataFrame) -> DataFrame:
    """Samples with labels_set and _t (microseconds); one sample per series and time."""
    s = samples.withColumn("labels_set", label_set(F.col("labels"))).withColumn("_t", micros(F.col("scraped_at")))
    return s.dropDuplicates(["instance", "metric", "labels_set", "_t"])


def counter_pairs(samples: DataFrame) -> DataFrame:
    """Each counter sample with its previous sample time _p and the increase since it."""
    w = Window.partitionBy(*SERIES).orderBy("_t")
    prev_v = F.lag("value").over(w)
    return samples.withColumn("_p", F.lag("_t").over(w)).withColumn(
        "_inc", F.when(prev_v.isNull(), F.lit(None)).when(F.col("value") < prev_v, F.col("value")).otherwise(
            F.col("value") - prev_v))


def windowed_rates(samples: DataFrame, window_s: int = 300) -> DataFrame:
    """Trailing increase and rate of every *_total series at each of its samples.

    A pair counts when both samples lie in (t - W, t]. Within that range
    frame only the earliest pair can have its earlier sample outside, so it
    is subtracted when it does.
    """
    w_us = window_s * SECOND
    counters = counter_pairs(samples.where(F.col("metric").endswith("_total")))
    frame = Window.partitionBy(*SERIES).orderBy("_t").rangeBetween(-(w_us - 1), 0)
    first = F.first(F.struct("_p", "_inc")).over(frame)
    total = F.coalesce(F.sum("_inc").over(frame), F.lit(0.0))
    outside = F.coalesce(first["_p"] <= F.col("_t") - F.lit(w_us), F.lit(False))
    increase = total - F.when(outside, F.coalesce(first["_inc"], F.lit(0.0))).otherwise(F.lit(0.0))
    out = counters.withColumn("increase", increase)
    return out.select("instance", "metric", F.col("labels_set").alias("labels"), "scraped_at", "increase",
                      (F.col("increase") / F.lit(float(window_s))).alias("rate"))


def window_increases(pairs: DataFrame, keys: list[str], window_us: int = WINDOW_US) -> DataFrame:
    """Summed increases per keys and epoch-aligned window, over pairs inside one window."""
    inside = pairs.where(F.col("_p").isNotNull() & (F.floor(F.col("_p") / F.lit(window_us)) == F.floor(
        F.col("_t") / F.lit(window_us))))
    win = (F.floor(F.col("_t") / F.lit(window_us)).cast("long") * F.lit(window_us))
    return inside.groupBy(*keys, from_micros(win).alias("window_start")).agg(F.sum("_inc").alias("increase"))


def top_rule_rates(samples: DataFrame, n: int = 10) -> DataFrame:
    """Per 5-minute window the n rules whose failure counters rose most."""
    pairs = counter_pairs(samples.where(F.col("metric") == "dq_rule_failures_total")).withColumn(
        "rule_name", label_value(F.col("labels_set"), "rule_name"))
    inc = window_increases(pairs, ["rule_name"]).where(F.col("increase") > 0)
    w = Window.partitionBy("window_start").orderBy(F.col("increase").desc(), F.col("rule_name").asc())
    ranked = inc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("window_start", "rank", "rule_name", "increase",
                         (F.col("increase") / F.lit(WINDOW_US / SECOND)).alias("rate"))


def windowed_mean(samples: DataFrame) -> DataFrame:
    """Mean processing seconds per batch per instance and 5-minute window."""
    names = ("processing_latency_seconds_sum", "processing_latency_seconds_count")
    pairs = counter_pairs(samples.where(F.col("metric").isin(*names)))
    inc = window_increases(pairs, ["instance", "metric"])
    wide = inc.groupBy("instance", "window_start").agg(
        F.sum(F.when(F.col("metric") == names[0], F.col("increase"))).alias("_sum"),
        F.sum(F.when(F.col("metric") == names[1], F.col("increase"))).alias("batches"))
    return wide.where(F.col("batches") > 0).select(
        "instance", "window_start", "batches", (F.col("_sum") / F.col("batches")).alias("mean_seconds"))


def histogram_quantiles(samples: DataFrame, qs=(0.5, 0.95, 0.99)) -> DataFrame:
    """p50/p95/p99 of processing latency per instance and window from bucket counters.

    Buckets of one instance and window form a short array (one entry per
    bound); the quantile walks it with higher-order functions.
    """
    pairs = counter_pairs(samples.where(F.col("metric") == "processing_latency_seconds_bucket")).withColumn(
        "le", label_value(F.col("labels_set"), "le").cast("double"))
    inc = window_increases(pairs, ["instance", "le"])
    per = inc.groupBy("instance", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("le", "increase"))).alias("_b"))
    per = per.withColumn("_total", F.element_at(F.filter("_b", lambda x: F.isnan(x["le"]) | (x["le"] == float("inf"))), 1)["increase"])
    per = per.where(F.col("_total") > 0)
    finite_max = F.array_max(F.transform(F.filter("_b", lambda x: x["le"] != float("inf")), lambda x: x["le"]))
    indexed = F.transform("_b", lambda x, i: F.struct(x["le"].alias("le"), x["increase"].alias("inc"), i.alias("i")))

    def quantile(q: float) -> Column:
        rank = F.col("_total") * F.lit(q)
        hit = F.element_at(F.filter(indexed, lambda x: x["inc"] >= rank), 1)
        prev = F.when(hit["i"] > 0, F.element_at(F.col("_b"), hit["i"]))
        lower = F.coalesce(prev["le"], F.lit(0.0))
        below = F.coalesce(prev["increase"], F.lit(0.0))
        value = lower + (hit["le"] - lower) * (rank - below) / (hit["inc"] - below)
        return F.when(hit["le"] == float("inf"), finite_max).otherwise(value)

    return per.select("instance", "window_start", *[quantile(q).alias(f"p{int(round(q * 100))}") for q in qs])


def gauge_series(samples: DataFrame, step_s: int = 60, lookback_s: int = 300) -> DataFrame:
    """Every gauge series resampled to multiples of step, with the latest sample in (s - lookback, s].

    Each sample is spread to the at most ceil(lookback / step) steps it can
    serve, then the latest per step wins; no series is sorted as a whole.
    """
    step, back = step_s * SECOND, lookback_s * SECOND
    g = samples.where(F.col("metric").isin(*GAUGES))
    bounds = g.groupBy(*SERIES).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    first_step = -F.floor(-F.col("_t") / F.lit(step)).cast("long") * F.lit(step)
    last_step = F.floor((F.col("_t") + F.lit(back - 1)) / F.lit(step)).cast("long") * F.lit(step)
    spread = g.select(*SERIES, "_t", "value",
                      # With long steps a sample may be too old for the next one.
                      F.explode(F.when(first_step <= last_step, F.sequence(
                          first_step, F.greatest(first_step, last_step), F.lit(step)))).alias("_s"))
    latest = spread.groupBy(*SERIES, "_s").agg(F.max_by("value", "_t").alias("value"))
    kept = latest.join(bounds, list(SERIES)).where((F.col("_s") >= F.col("_first")) & (F.col("_s") <= F.col("_last")))
    return kept.select("instance", "metric", F.col("labels_set").alias("labels"),
                       from_micros(F.col("_s")).alias("step_at"), "value")


def hold_episodes(samples: DataFrame, rules: list[tuple[str, str, Column, int, str]],
                  series: tuple[str, ...] = SERIES) -> DataFrame:
    """Fired episodes of conditions held for at least their hold time.

    rules: (alert_name, metric, condition on `value`, hold seconds, severity).
    An episode starts at a sample where the condition holds after one where
    it did not, and ends at the next sample where it does not hold (or the
    series' last sample). NaN never meets a condition.
    """
    parts = []
    for name, metric, cond, hold_s, severity in rules:
        s = samples.where(F.col("metric") == metric).select(
            *series, "_t", F.lit(name).alias("alert_name"), F.lit(hold_s * SECOND).alias("_hold"),
            F.lit(severity).alias("severity"), F.coalesce(~F.isnan("value") & cond, F.lit(False)).alias("_on"))
        parts.append(s)
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    keys = ["alert_name", *series]
    w = Window.partitionBy(*keys).orderBy("_t")
    df = df.withColumn("_prev_on", F.lag("_on").over(w)).withColumn("_next_t", F.lead("_t").over(w))
    df = df.withColumn("_start", F.col("_on") & ~F.coalesce("_prev_on", F.lit(False)))
    df = df.withColumn("_ep", F.sum(F.col("_start").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    eps = df.where("_on").groupBy(*keys, "_ep", "severity", "_hold").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_last"), F.max_by("_next_t", "_t").alias("_end"))
    fired = eps.where(F.coalesce("_end", "_last") - F.col("_s") >= F.col("_hold"))
    return fired.select(
        "alert_name", *[c for c in series if c != "labels_set"], from_micros(F.col("_s")).alias("started_at"),
        from_micros(F.col("_s") + F.col("_hold")).alias("fired_at"), from_micros(F.col("_end")).alias("resolved_at"),
        "severity")


# Connection-down rules: alert name, gauge, comparison, threshold, hold seconds, severity.
SERVICE_DOWN_RULES = (
    ("KafkaProducerDown", "kafka_producer_connected", "==", 0, 60, "critical"),
    ("KafkaConsumerDown", "kafka_consumer_connected", "==", 0, 60, "critical"),
    ("DatabaseDown", "database_connected", "==", 0, 60, "critical"),
)
# Quality score rules: alert name, gauge, comparison, threshold, hold seconds, severity.
DQ_SCORE_RULES = (
    ("DQOverallScoreLow", "dq_overall_score", "<", 90, 300, "warning"),
    ("DQOverallScoreCritical", "dq_overall_score", "<", 80, 180, "critical"),
    ("DQCompletenessLow", "dq_completeness_score", "<", 95, 300, "warning"),
    ("DQValidityLow", "dq_validity_score", "<", 90, 300, "warning"),
)


def gauge_rules(table) -> list[tuple[str, str, Column, int, str]]:
    """Rules with their comparison turned into a condition on `value`."""
    ops = {"==": lambda c, x: c == x, "<": lambda c, x: c < x, ">": lambda c, x: c > x}
    return [(name, metric, ops[op](F.col("value"), F.lit(float(x))), hold, sev)
            for name, metric, op, x, hold, sev in table]
