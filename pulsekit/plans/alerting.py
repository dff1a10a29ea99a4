"""The twenty alert rules evaluated over detector, quality, dead-letter and metric series.

Rule table (name, condition, hold, severity, input):

| alert | condition | hold | severity | input |
|---|---|---|---|---|
| HeartbeatDeviceDelayed | silence > 30 s | 60 s | warning | device readings |
| HeartbeatDeviceFailed | silence >= 120 s | 120 s | critical | device readings |
| HeartbeatSuddenSpike | > 3 spikes in 5 min per device and direction | 30 s | warning | spikes |
| HeartbeatDataQualityLow | lifetime valid share < 90 | 300 s | warning | validation |
| HeartbeatHighRejectionRate | 100 r / (v + r + 0.001) > 10 over 5 min | 300 s | warning | validation |
| KafkaProducerDown, KafkaConsumerDown, DatabaseDown | connection gauge = 0 | 60 s | critical | metrics |
| HighProcessingLatency | 5-minute p95 > 5 s | 300 s | warning | latency histogram |
| DLQMessageAccumulation | > 50 dead letters in 1 h per failure kind | 300 s | warning | dead letters |
| HighAnomalyRate | lifetime anomaly share > 15 | 300 s | warning | validation |
| DQOverallScoreLow / Critical | score < 90 / < 80 | 300 s / 180 s | warning / critical | metrics |
| DQCompletenessLow, DQValidityLow | score < 95, < 90 | 300 s | warning | metrics |
| DQConsistencyLow, DQTimelinessLow | batch score < 90, < 85 | 300 s | warning | batch scores |
| DQCircuitBreakerTripped | a trip in the last 10 min | 60 s | critical | batch scores |
| DQHighQuarantineRate | > 1 quarantined row/s over 5 min | 300 s | warning | batch counts |
| DQRuleFailureSpike | > 5 rule failures/s over 5 min | 180 s | warning | batch counts |

Counts over time are first reduced to 15-second buckets, so trailing
windows and lifetime shares run over bucket rows, not message rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import SECOND, micros
from ..operators import alerts, detect, metrics, quality
from ..operators.alerts import rule_columns
from ..operators.validate import is_anomalous

BUCKET_US = alerts.EVAL_STEP_S * SECOND
FLEET = "fleet"


def _bucket_end(t_us: Column) -> Column:
    return (F.floor(t_us / F.lit(BUCKET_US)).cast("long") + 1) * F.lit(BUCKET_US)


def with_expiry(buckets: DataFrame, window_s: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add an empty bucket where each bucket leaves the trailing window, so conditions are judged again there."""
    counts = [c for c in buckets.columns if c not in ("_t", *keys)]
    gone = buckets.select(*keys, (F.col("_t") + F.lit(window_s * SECOND)).alias("_t"), *[F.lit(0).cast("long").alias(c) for c in counts])
    return buckets.select(*keys, "_t", *counts).unionByName(gone).groupBy(*keys, "_t").agg(*[F.sum(c).alias(c) for c in counts])


def device_rules(readings: DataFrame, as_of_us: Column) -> DataFrame:
    """Delayed, failed and spike-burst intervals per device."""
    nb = detect.with_neighbours(readings)
    sil = detect.silences(nb, as_of_us)
    delayed = sil.where(F.col("_end") - F.col("_t") > F.lit(30 * SECOND)).select(F.col("customer_id").alias("subject"), (F.col("_t") + F.lit(30 * SECOND)).alias("_a"),
                         F.col("_next_t").alias("_b"), *rule_columns("HeartbeatDeviceDelayed", 60, "warning"))
    failed = sil.where(F.col("_end") - F.col("_t") >= F.lit(120 * SECOND)).select(F.col("customer_id").alias("subject"), (F.col("_t") + F.lit(120 * SECOND - 1)).alias("_a"),
                        F.col("_next_t").alias("_b"), *rule_columns("HeartbeatDeviceFailed", 120, "critical"))
    burst = spike_bursts(detect.spikes(nb))
    cols = ["alert_name", "subject", "_a", "_b", "_hold", "severity"]
    return delayed.select(*cols).unionByName(failed.select(*cols)).unionByName(burst.select(*cols))


def spike_bursts(spikes: DataFrame, window_s: int = 300, more_than: int = 3, bucket_s: int = 3600) -> DataFrame:
    """Intervals with more than `more_than` spikes of one device and direction in the trailing window.

    At a spike at t with at least more_than + 1 spikes in (t - W, t], the
    condition holds from t until the oldest of the newest more_than + 1
    leaves the window. Counting runs per (device, direction, hour) with the
    spikes of the previous W copied in, so no device's whole history meets
    in one task; the list per frame holds at most the spikes of one window.
    """
    w_us, step = window_s * SECOND, bucket_s * SECOND
    sp = spikes.select("customer_id", "direction", micros(F.col("at")).alias("_t"))
    sp = sp.withColumn("_b", F.floor(F.col("_t") / F.lit(step)).cast("long"))
    reaches = F.col("_t") > (F.col("_b") + 1) * F.lit(step) - F.lit(w_us)
    homes = F.when(reaches, F.array(F.struct(F.col("_b").alias("b"), F.lit(False).alias("ctx")),
                                    F.struct((F.col("_b") + 1).alias("b"), F.lit(True).alias("ctx")))).otherwise(
        F.array(F.struct(F.col("_b").alias("b"), F.lit(False).alias("ctx"))))
    spread = sp.select("*", F.explode(homes).alias("_h")).select(
        "customer_id", "direction", "_t", F.col("_h.b").alias("_bucket"), F.col("_h.ctx").alias("_ctx"))
    frame = Window.partitionBy("customer_id", "direction", "_bucket").orderBy("_t").rangeBetween(-(w_us - 1), 0)
    times = spread.withColumn("_w", F.sort_array(F.collect_list("_t").over(frame)))
    k = more_than + 1
    hits = times.where(~F.col("_ctx") & (F.size("_w") >= k))
    return hits.select(
        F.concat_ws("/", "customer_id", "direction").alias("subject"), (F.col("_t") - F.lit(1)).alias("_a"),
        (F.element_at("_w", F.size("_w") - F.lit(k - 1)) + F.lit(w_us)).alias("_b"),
        *rule_columns("HeartbeatSuddenSpike", 30, "warning"))


def validation_rules(checked: DataFrame) -> DataFrame:
    """Lifetime valid and anomaly shares and the 5-minute rejection rate, as fleet samples."""
    buckets = checked.groupBy(_bucket_end(micros(F.col("arrived_at"))).alias("_t")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("valid").alias("v"),
        F.count_if(is_anomalous(F.col("heart_rate"))).alias("a"))
    buckets = with_expiry(buckets, 300)
    life = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
    trail = Window.orderBy("_t").rangeBetween(-(300 * SECOND - 1), 0)
    b = buckets.select("_t", F.sum("n").over(life).alias("cn"), F.sum("v").over(life).alias("cv"),
                       F.sum("a").over(life).alias("ca"), F.sum("v").over(trail).alias("tv"),
                       (F.sum("n").over(trail) - F.sum("v").over(trail)).alias("tr"))
    fleet = F.lit(FLEET).alias("subject")
    rows = [
        b.select(fleet, "_t", (F.col("cv") * 100.0 / F.col("cn") < 90).alias("_on"),
                 *rule_columns("HeartbeatDataQualityLow", 300, "warning")),
        b.select(fleet, "_t", (F.col("tr") * 100.0 / (F.col("tv") + F.col("tr") + 0.001) > 10).alias("_on"),
                 *rule_columns("HeartbeatHighRejectionRate", 300, "warning")),
        b.select(fleet, "_t", (F.col("ca") * 100.0 / F.col("cn") > 15).alias("_on"),
                 *rule_columns("HighAnomalyRate", 300, "warning")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def quality_rules(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(samples, intervals) of the batch-score rules; a batch is scored at its last arrival."""
    per_batch = flagged.groupBy(*quality.BATCH_KEYS).agg(
        *quality.batch_aggregates(), F.max(micros(F.col("arrived_at"))).alias("_t"),
        F.sum(F.size("failed_rules")).alias("_rule_failures"))
    scores = quality.score_columns(quality.DEFAULT_PARAMS)
    tripped = F.col("critical_rows").cast("double") / F.col("batch_size") >= quality.DEFAULT_PARAMS.breaker_share
    fleet = F.lit(FLEET).alias("subject")
    samples = per_batch.select(fleet, "_t", (scores["consistency"] < 90).alias("_on"),
                               *rule_columns("DQConsistencyLow", 300, "warning")).unionByName(
        per_batch.select(fleet, "_t", (scores["timeliness"] < 85).alias("_on"),
                         *rule_columns("DQTimelinessLow", 300, "warning")))
    buckets = per_batch.groupBy(_bucket_end(F.col("_t")).alias("_t")).agg(
        F.sum("quarantined").alias("q"), F.sum("_rule_failures").alias("f"))
    buckets = with_expiry(buckets, 300)
    trail = Window.orderBy("_t").rangeBetween(-(300 * SECOND - 1), 0)
    rates = buckets.select("_t", (F.sum("q").over(trail) / 300.0).alias("qr"), (F.sum("f").over(trail) / 300.0).alias("fr"))
    samples = samples.unionByName(rates.select(fleet, "_t", (F.col("qr") > 1).alias("_on"),
                                               *rule_columns("DQHighQuarantineRate", 300, "warning")))
    samples = samples.unionByName(rates.select(fleet, "_t", (F.col("fr") > 5).alias("_on"),
                                               *rule_columns("DQRuleFailureSpike", 180, "warning")))
    trips = per_batch.where(tripped).select(fleet, (F.col("_t") - F.lit(1)).alias("_a"),
                                            (F.col("_t") + F.lit(600 * SECOND)).alias("_b"),
                                            *rule_columns("DQCircuitBreakerTripped", 60, "critical"))
    return samples, trips


def dead_letter_rules(inspected: DataFrame) -> DataFrame:
    """More than 50 dead letters of one failure kind within an hour."""
    buckets = inspected.groupBy(F.coalesce("reason_kind", F.lit("")).alias("subject"),
                                _bucket_end(micros(F.col("arrived_at"))).alias("_t")).agg(F.count(F.lit(1)).alias("n"))
    buckets = with_expiry(buckets, 3600, ("subject",))
    trail = Window.partitionBy("subject").orderBy("_t").rangeBetween(-(3600 * SECOND - 1), 0)
    return buckets.select("subject", "_t", (F.sum("n").over(trail) > 50).alias("_on"),
                          *rule_columns("DLQMessageAccumulation", 300, "warning"))


def metric_rules(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gauge rules (connections, quality scores) and the latency p95 rule."""
    gauges = metrics.hold_episodes(samples, metrics.gauge_rules(metrics.SERVICE_DOWN_RULES + metrics.DQ_SCORE_RULES),
                                   series=("instance", "metric")).select(
        "alert_name", F.col("instance").alias("subject"), "started_at", "fired_at", "resolved_at", "severity")
    q = metrics.histogram_quantiles(samples).select(
        F.col("instance").alias("subject"), (micros(F.col("window_start")) + F.lit(300 * SECOND)).alias("_t"),
        F.coalesce(F.col("p95") > 5, F.lit(False)).alias("_on"))
    # A window without samples has no latency: the condition ends unless the next window continues it.
    ends = q.select("subject", (F.col("_t") + F.lit(300 * SECOND)).alias("_t"), F.lit(False).alias("_on"))
    q = q.unionByName(ends).groupBy("subject", "_t").agg(F.bool_or("_on").alias("_on"))
    return gauges, q.select("*", *rule_columns("HighProcessingLatency", 300, "warning"))


def evaluate(flagged: DataFrame, checked: DataFrame, readings: DataFrame, inspected: DataFrame,
             samples: DataFrame, as_of_us: Column) -> DataFrame:
    """Fired episodes of all twenty rules: alert_name, subject, started_at, fired_at, resolved_at, severity."""
    cols = ["alert_name", "subject", "_t", "_on", "_hold", "severity"]
    q_samples, trips = quality_rules(flagged)
    gauges, latency = metric_rules(samples)
    sampled = (validation_rules(checked).select(*cols).unionByName(q_samples.select(*cols))
               .unionByName(dead_letter_rules(inspected).select(*cols)).unionByName(latency.select(*cols)))
    device = device_rules(readings, as_of_us)
    intervals = device.unionByName(trips.select(*device.columns))
    episodes = alerts.sampled_episodes(sampled).unionByName(alerts.interval_episodes(intervals, as_of_us))
    return episodes.unionByName(gauges).select(*alerts.EPISODE_COLUMNS)
