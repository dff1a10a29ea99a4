"""Jobs over a data folder: each reads the stored tables below `data_dir`
and returns the result DataFrame of one query.

`data_dir` holds one Parquet table per name (raw_messages.parquet,
stored_readings.parquet, ...). Time-relative queries take `as_of`; when it is
not given they use the latest time found in their own input, so the result
depends only on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import (activity, analytics, copies, deadletter, decode, detect, erasure, history, levels, metrics, monitor_stats,
                         quality, reports, registry, validate)
from ..sources.tables import TABLES, read_table, spread
from . import ingest


# Tables whose payloads are decoded in the scan tasks.
_PAYLOAD_TABLES = ("raw_messages", "dead_letters")


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    df = read_table(spark, data_dir, name)
    return spread(df) if name in _PAYLOAD_TABLES else df


def _as_of(df: DataFrame, col: str, as_of) -> Column:
    if as_of is not None:
        return F.lit(as_of).cast("timestamp")
    return df.select(F.max(col)).scalar()


# --- stored readings analytics -------------------------------------------------

def latest_per_customer(spark, data_dir):
    return analytics.latest_per_customer(_t(spark, data_dir, "stored_readings"))


def hourly_stats(spark, data_dir):
    return analytics.hourly_stats(_t(spark, data_dir, "stored_readings"))


def recent_hourly_stats(spark, data_dir, customer=None, hours=24, fleet=10):
    hourly = analytics.hourly_stats(_t(spark, data_dir, "stored_readings"))
    return analytics.recent_hourly_stats(hourly, customer, hours, fleet)


def customer_summary(spark, data_dir):
    return analytics.customer_summary(_t(spark, data_dir, "customer_profiles"),
                                      _t(spark, data_dir, "stored_readings"))


def customers_by_anomalies(spark, data_dir):
    return analytics.customers_by_anomalies(customer_summary(spark, data_dir))


def latest_readings(spark, data_dir, n=100):
    return analytics.latest_readings(_t(spark, data_dir, "stored_readings"), n)


def customer_readings(spark, data_dir, customer="CUST-007", n=100, since=None):
    return analytics.customer_readings(_t(spark, data_dir, "stored_readings"), customer, n, since)


def recent_anomalies(spark, data_dir, n=50):
    return analytics.recent_anomalies(_t(spark, data_dir, "anomaly_log"), _t(spark, data_dir, "customer_profiles"), n)


def anomalies_last_hour(spark, data_dir, as_of=None):
    log = _t(spark, data_dir, "anomaly_log")
    return analytics.anomalies_last_hour(log, _t(spark, data_dir, "customer_profiles"),
                                         _as_of(log, "timestamp", as_of))


def rate_bands(spark, data_dir):
    return analytics.rate_bands(_t(spark, data_dir, "stored_readings"))


def rolling_average(spark, data_dir, customer="CUST-001", n=50):
    return analytics.rolling_average(_t(spark, data_dir, "stored_readings"), customer, n)


def ingestion_delay(spark, data_dir, as_of=None):
    r = _t(spark, data_dir, "stored_readings")
    return analytics.ingestion_delay(r, _as_of(r, "ingested_at", as_of))


def data_extent(spark, data_dir):
    return analytics.data_extent(_t(spark, data_dir, "stored_readings"))


def total_readings(spark, data_dir):
    return analytics.total_readings(_t(spark, data_dir, "stored_readings"))


def active_customers(spark, data_dir, as_of=None):
    r = _t(spark, data_dir, "stored_readings")
    return analytics.active_customers(r, _as_of(r, "timestamp", as_of))


def anomaly_count_last_hour(spark, data_dir, as_of=None):
    log = _t(spark, data_dir, "anomaly_log")
    return analytics.anomaly_count_last_hour(log, _as_of(log, "timestamp", as_of))


def avg_rate_last_hour(spark, data_dir, as_of=None):
    r = _t(spark, data_dir, "stored_readings")
    return analytics.avg_rate_last_hour(r, _as_of(r, "timestamp", as_of))


def series_last_hour(spark, data_dir, as_of=None):
    r = _t(spark, data_dir, "stored_readings")
    return analytics.series_last_hour(r, _as_of(r, "timestamp", as_of))


def kpi_summary(spark, data_dir):
    return analytics.kpi_summary(_t(spark, data_dir, "stored_readings"), _t(spark, data_dir, "anomaly_log"),
                                 _t(spark, data_dir, "customer_profiles"))


def customer_recent_stats(spark, data_dir, customer="CUST-007", n=200):
    return analytics.customer_recent_stats(_t(spark, data_dir, "stored_readings"), customer, n)


def anomaly_counts(spark, data_dir):
    return analytics.anomaly_counts(_t(spark, data_dir, "stored_readings"))


def bucket_histogram(spark, data_dir):
    return analytics.bucket_histogram(_t(spark, data_dir, "stored_readings"))


def customer_health(spark, data_dir, as_of=None):
    r = _t(spark, data_dir, "stored_readings")
    return analytics.customer_health(_t(spark, data_dir, "customer_profiles"), r,
                                     _t(spark, data_dir, "anomaly_log"), _as_of(r, "timestamp", as_of))


def delay_quantiles_approx(spark, data_dir):
    return analytics.delay_quantiles_approx(_t(spark, data_dir, "stored_readings"))


def classify_anomaly(spark, data_dir):
    r = _t(spark, data_dir, "stored_readings")
    return validate.classify_anomaly(r).select("id", "is_anomaly", "anomaly_type", "changed")


# --- decoding, validation and quality ------------------------------------------

def _decoded(spark, data_dir) -> DataFrame:
    """Decoded messages, each (partition, offset) once.

    Copies are whole-row identical, so they decode identically: decoding runs
    in the scan tasks and only the small decoded columns are shuffled to drop
    copies, not the payloads.
    """
    raw = _t(spark, data_dir, "raw_messages")
    decoded = decode.decode_readings(raw).drop("value", "topic")
    return decode.unique_messages(decoded)


def decode_readings(spark, data_dir):
    return _decoded(spark, data_dir).select(
        "partition", "offset", "decoded", *decode.READING_COLUMNS)


def validate_structure(spark, data_dir):
    checked = validate.validate_structure(_decoded(spark, data_dir).where("decoded"))
    return checked.select("partition", "offset", "valid", "error", "event_ts")


def _split(spark, data_dir):
    return validate.validate_split(_decoded(spark, data_dir).where("decoded"))


def validate_split(spark, data_dir):
    return _split(spark, data_dir).select(
        "partition", "offset", "status", "error", "customer_id", "heart_rate", "is_anomaly", "anomaly_type")


def validation_stats(spark, data_dir):
    return validate.validation_stats(_split(spark, data_dir))


def constraint_gate(spark, data_dir):
    return _gated(spark, data_dir).select("partition", "offset", F.col("violation").isNull().alias("ok"), "violation")


def _gated(spark, data_dir) -> DataFrame:
    """Validated readings with the store constraint each one breaks, if any."""
    validated = _split(spark, data_dir).where(F.col("status") == "validated")
    joined = ingest.with_known_customer(validated, _t(spark, data_dir, "customer_profiles"))
    return joined.withColumn("violation", ingest.constraint_violation("_known"))


def _flagged(spark, data_dir) -> DataFrame:
    prepared = ingest.prepared_messages(_t(spark, data_dir, "raw_messages"))
    return ingest.quality_flagged(prepared)


def dq_row_failures(spark, data_dir):
    return _flagged(spark, data_dir).select("partition", "offset", "failed_rules", "severity", "retryable")


def dq_rule_results(spark, data_dir):
    counts = quality.batch_counts(_flagged(spark, data_dir))
    return quality.rule_results(counts)


def dq_rule_results_full(spark, data_dir):
    counts = quality.batch_counts(_flagged(spark, data_dir))
    return quality.rule_results(counts, full_profile=True)


def pipeline_metrics(spark, data_dir):
    return quality.pipeline_metrics(_flagged(spark, data_dir))


def dq_gate(spark, data_dir):
    return quality.gate(_flagged(spark, data_dir)).select("partition", "offset", "gate", "reason")


def dq_batch_scores(spark, data_dir):
    return quality.batch_scores(quality.batch_counts(_flagged(spark, data_dir)))


def dq_failure_counts(spark, data_dir):
    return quality.failure_counts(_flagged(spark, data_dir))


def quality_history(spark, data_dir):
    return quality.history_rows(_flagged(spark, data_dir))


def ingest_outcomes(spark, data_dir) -> DataFrame:
    return ingest.outcomes(_t(spark, data_dir, "raw_messages"), _t(spark, data_dir, "customer_profiles"))


def ingest_readings(spark, data_dir):
    return ingest_outcomes(spark, data_dir).select(
        "partition", "offset", "outcome", "failure_kind", "customer_id", "heart_rate", "event_ts",
        "is_anomaly", "anomaly_type")


# --- device monitor ------------------------------------------------------------

def _device_inputs(spark, data_dir, as_of=None):
    raw = _t(spark, data_dir, "raw_messages")
    # Decode in the scan tasks, keep the five device columns, then drop copies;
    # the projection feeds several branches, so it is materialised once.
    # The filter of device_readings comes after the copy removal, so it is not
    # pushed under the decoding projections.
    decoded = decode.decode_readings(raw).select(
        "partition", "offset", "decoded", "customer_id", "heart_rate", "arrived_at")
    readings = session.cut_lineage(detect.device_readings(decode.unique_messages(decoded)))
    if as_of is None:
        as_of_us = raw.select(F.max(F.unix_micros("arrived_at"))).scalar()
    else:
        as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
    return readings, as_of_us


def device_status(spark, data_dir, as_of=None):
    readings, as_of_us = _device_inputs(spark, data_dir, as_of)
    return detect.device_status(readings, as_of_us)


def spikes(spark, data_dir):
    readings, _ = _device_inputs(spark, data_dir)
    return detect.spikes(detect.with_neighbours(readings))


def sustained_anomalies(spark, data_dir):
    readings, _ = _device_inputs(spark, data_dir)
    return detect.sustained_anomalies(readings)


def device_delays(spark, data_dir, as_of=None):
    readings, as_of_us = _device_inputs(spark, data_dir, as_of)
    return detect.device_delays(detect.silences(detect.with_neighbours(readings), as_of_us), as_of_us)


def device_failures(spark, data_dir, as_of=None):
    readings, as_of_us = _device_inputs(spark, data_dir, as_of)
    return detect.device_failures(detect.silences(detect.with_neighbours(readings), as_of_us))


def _activity_inputs(spark, data_dir, as_of=None):
    readings, as_of_us = _device_inputs(spark, data_dir, as_of)
    readings = readings.where(F.col("_t") <= as_of_us)
    return readings, detect.device_failures(detect.silences(detect.with_neighbours(readings), as_of_us)), as_of_us


def device_availability(spark, data_dir, as_of=None):
    return activity.device_availability(*_activity_inputs(spark, data_dir, as_of))


def fleet_activity(spark, data_dir, as_of=None):
    return activity.fleet_activity(*_activity_inputs(spark, data_dir, as_of))


def _cooldown_decisions(spark, data_dir, as_of=None):
    readings, as_of_us = _device_inputs(spark, data_dir, as_of)
    cands = detect.candidates(detect.with_neighbours(readings), readings, as_of_us)
    return detect.cooldown(session.cut_lineage(cands))


def alert_cooldown(spark, data_dir, as_of=None):
    d = _cooldown_decisions(spark, data_dir, as_of)
    return d.select("alert_type", "customer_id", F.timestamp_micros("_at").alias("at"), "partition", "offset",
                    "emitted")


def device_monitor(spark, data_dir, as_of=None):
    return detect.alert_feed(_cooldown_decisions(spark, data_dir, as_of))


def consecutive_errors(spark, data_dir):
    checked = validate.validate_structure(_decoded(spark, data_dir))
    good = F.col("decoded") & F.coalesce(F.col("valid"), F.lit(False))
    return detect.consecutive_errors(checked, good)


def running_quality(spark, data_dir):
    checked = validate.validate_structure(_decoded(spark, data_dir).where("decoded"))
    return monitor_stats.running_quality(checked)


# --- quality history -----------------------------------------------------------

def _batches(spark, data_dir):
    return history.unique_batches(_t(spark, data_dir, "dq_snapshots"))


def dq_lifetime_summary(spark, data_dir):
    return history.lifetime_summary(_batches(spark, data_dir))


def dq_top_rules(spark, data_dir, n=10):
    return history.top_failing(_batches(spark, data_dir), "rule_map", "rule_name", n)


def dq_top_customers(spark, data_dir, n=10):
    return history.top_failing(_batches(spark, data_dir), "customer_map", "customer_id", n)


def dq_trend(spark, data_dir, as_of=None, window_minutes=60):
    b = _batches(spark, data_dir)
    return history.trend(b, _as_of(b, "recorded_at", as_of), window_minutes)


def dq_breaker_trips(spark, data_dir, as_of=None, window_minutes=60):
    b = _batches(spark, data_dir)
    return history.breaker_trips(b, _as_of(b, "recorded_at", as_of), window_minutes)


def dq_daily_report(spark, data_dir):
    return history.daily_report(_batches(spark, data_dir)).drop("top_rule_map", "top_customer_map")


def dq_weekly_report(spark, data_dir):
    return history.weekly_report(_batches(spark, data_dir))


def dq_report_severity(spark, data_dir):
    return history.report_severity(history.daily_report(_batches(spark, data_dir)))


def dq_status_report(spark, data_dir, as_of=None):
    b = _batches(spark, data_dir)
    return history.status_report(b, _as_of(b, "recorded_at", as_of))


# --- ingest reports and stage counts ---------------------------------------------

def _outcomes_and_failures(spark, data_dir):
    # Only the columns the reports read are materialised, never the payloads.
    out = session.cut_lineage(ingest_outcomes(spark, data_dir).select(
        "partition", "offset", "arrived_at", "outcome", "failure_kind", "customer_id", "heart_rate", "event_ts",
        "is_anomaly"))
    # Device readings are the decoded messages of the outcome table; no second decode.
    readings = session.cut_lineage(out.where(
        F.coalesce(F.col("failure_kind"), F.lit("")) != "deserialization_error").select(
        "customer_id", "partition", "offset", "heart_rate", "arrived_at").transform(
        lambda d: detect.device_readings(d.withColumn("decoded", F.lit(True)))))
    as_of_us = out.select(F.max(F.unix_micros("arrived_at"))).scalar()
    failures = detect.device_failures(detect.silences(detect.with_neighbours(readings), as_of_us))
    return out, failures


def daily_report(spark, data_dir):
    return reports.daily_report(*_outcomes_and_failures(spark, data_dir))


def weekly_report(spark, data_dir):
    return reports.weekly_report(*_outcomes_and_failures(spark, data_dir))


def monthly_report(spark, data_dir):
    return reports.monthly_report(*_outcomes_and_failures(spark, data_dir))


def period_to_date(spark, data_dir, as_of=None):
    out = ingest_outcomes(spark, data_dir)
    raw = _t(spark, data_dir, "raw_messages")
    return reports.period_to_date(out, _as_of(raw, "arrived_at", as_of))


def stage_counts(spark, data_dir):
    return ingest.stage_counts(ingest_outcomes(spark, data_dir))


def dimension_rates(spark, data_dir):
    return quality.dimension_rates(_flagged(spark, data_dir))


# --- dead letters ----------------------------------------------------------------

def dlq_envelope(spark, data_dir):
    out = ingest_outcomes(spark, data_dir)
    env = deadletter.envelopes(out, ingest.failure_reason(out))
    return env.select("partition", "offset", "original_value", "reason_kind", "failure_reason", "original_topic",
                      "original_partition", "original_offset", "retry_count", "failed_at")


def dlq_inspect(spark, data_dir):
    return deadletter.inspect(_t(spark, data_dir, "dead_letters")).select(
        "partition", "offset", "original_value", "failure_reason", "reason_kind", "retry_count",
        "original_partition", "original_offset")


def dead_letter_audit(spark, data_dir):
    return deadletter.audit(deadletter.inspect(_t(spark, data_dir, "dead_letters")), _t(spark, data_dir, "stored_readings"))


def _replayed(spark, data_dir):
    inspected = deadletter.inspect(_t(spark, data_dir, "dead_letters"))
    return deadletter.replay(inspected, _t(spark, data_dir, "customer_profiles"))


def dlq_replay(spark, data_dir):
    return _replayed(spark, data_dir).select("partition", "offset", "outcome", "new_retry_count", "wait_seconds",
                                             "customer_id", "heart_rate")


def dlq_requeue(spark, data_dir):
    return deadletter.requeue(_replayed(spark, data_dir)).drop("original_topic", "failed_at", "key")


def dlq_stats(spark, data_dir):
    return deadletter.stats(_t(spark, data_dir, "dead_letters"), _replayed(spark, data_dir))


def dlq_depth_alert(spark, data_dir, threshold=100):
    return deadletter.depth_alert(_t(spark, data_dir, "dead_letters"), threshold)


# --- metric series -----------------------------------------------------------------

def _samples(spark, data_dir):
    return metrics.unique_samples(_t(spark, data_dir, "metric_samples"))


def windowed_rates(spark, data_dir, window_s=300):
    return metrics.windowed_rates(_samples(spark, data_dir), window_s)


def top_rule_rates(spark, data_dir, n=10):
    return metrics.top_rule_rates(_samples(spark, data_dir), n)


def windowed_mean(spark, data_dir):
    return metrics.windowed_mean(_samples(spark, data_dir))


def histogram_quantiles(spark, data_dir):
    return metrics.histogram_quantiles(_samples(spark, data_dir))


def gauge_series(spark, data_dir, step_s=60):
    return metrics.gauge_series(_samples(spark, data_dir), step_s)


_EPISODE_COLUMNS = ("alert_name", "instance", "started_at", "fired_at", "resolved_at", "severity")


def service_down_alerts(spark, data_dir):
    return metrics.hold_episodes(_samples(spark, data_dir), metrics.gauge_rules(metrics.SERVICE_DOWN_RULES)).select(
        *_EPISODE_COLUMNS)


def dq_score_alerts(spark, data_dir):
    s = _samples(spark, data_dir)
    return metrics.hold_episodes(s, metrics.gauge_rules(metrics.DQ_SCORE_RULES), series=("instance", "metric")).select(
        *_EPISODE_COLUMNS)


# --- registry and stored tables ---------------------------------------------------

def customer_upsert(spark, data_dir):
    return registry.insert_missing(_t(spark, data_dir, "customer_profiles"), _t(spark, data_dir, "customer_signups"))


def persist_readings(spark, data_dir, ingested_at=None):
    when = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    passing = _gated(spark, data_dir).where(F.col("violation").isNull())
    return registry.stored_rows(passing.withColumn("outcome", F.lit("stored")), when)


def deduplicate_readings(spark, data_dir):
    return copies.deduplicate(_t(spark, data_dir, "stored_readings"), _t(spark, data_dir, "anomaly_log"))


def personal_anomalies(spark, data_dir, days=7, k=3):
    return levels.personal_anomalies(_t(spark, data_dir, "stored_readings"), days, k)


def anomaly_episodes(spark, data_dir):
    return levels.anomaly_episodes(_t(spark, data_dir, "stored_readings"))


def resting_rates(spark, data_dir, minutes=5, least=30):
    return levels.resting_rates(_t(spark, data_dir, "stored_readings"), minutes, least)


def anomaly_log_entries(spark, data_dir):
    return registry.anomaly_log_rows(_t(spark, data_dir, "stored_readings"))


def reclassify_stored(spark, data_dir):
    return registry.reconcile(_t(spark, data_dir, "stored_readings"), _t(spark, data_dir, "anomaly_log"))


def _erased(spark, data_dir, customer_id):
    session.configure(spark)
    return erasure.erase({name: read_table(spark, data_dir, name) for name in TABLES}, customer_id)


def erase_customer(spark, data_dir, customer_id="CUST-007"):
    return erasure.counts(_erased(spark, data_dir, customer_id))


def publish_readings(spark, data_dir):
    return decode.encode_readings(_t(spark, data_dir, "stored_readings"))


# --- streaming jobs ----------------------------------------------------------------

def _stream_root(spark, data_dir, job):
    """A folder for one streaming job's tables and checkpoint, below the cluster's checkpoint folder.

    The folder is named after the job and its input, so running the job again
    resumes from its checkpoint and finds nothing new.
    """
    import hashlib

    base = session.work_dir(spark)
    if not base:
        raise ValueError("streaming jobs need spark.checkpoint.dir (a folder shared by the cluster)")
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}-{tag}"


def hourly_stats_stream(spark, data_dir, max_files_per_trigger=None):
    from ..streaming import hourly, sources

    session.configure(spark)
    root = _stream_root(spark, data_dir, "hourly_stats_stream")
    readings = sources.table_stream(spark, data_dir, "stored_readings", max_files_per_trigger)
    hourly.start(readings, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return hourly.read(spark, f"{root}/table")


def land_topic(spark, data_dir, max_files_per_trigger=None):
    from ..streaming import land, sources

    session.configure(spark)
    root = _stream_root(spark, data_dir, "land_topic")
    messages = sources.table_stream(spark, data_dir, "raw_messages", max_files_per_trigger)
    land.start(messages, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return land.read(spark, f"{root}/table")


def ingest_readings_stream(spark, data_dir, max_files_per_trigger=None):
    from ..streaming import ingest as ingest_stream
    from ..streaming import sources

    session.configure(spark)
    root = _stream_root(spark, data_dir, "ingest_readings_stream")
    messages = sources.table_stream(spark, data_dir, "raw_messages", max_files_per_trigger)
    customers = _t(spark, data_dir, "customer_profiles")
    ingest_stream.start(messages, customers, f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return ingest_stream.read_outcomes(spark, f"{root}/tables").select(
        "partition", "offset", "outcome", "failure_kind", "customer_id", "heart_rate", "event_ts",
        "is_anomaly", "anomaly_type")


# --- alert rules and routing -------------------------------------------------------

def alert_evaluation(spark, data_dir):
    from . import alerting

    raw = _t(spark, data_dir, "raw_messages")
    prepared = session.cut_lineage(ingest.prepared_messages(raw))
    flagged = ingest.quality_flagged(prepared)
    decoded = prepared.where("decoded")
    readings = session.cut_lineage(detect.device_readings(decoded))
    as_of_us = raw.select(F.max(F.unix_micros("arrived_at"))).scalar()
    inspected = deadletter.inspect(_t(spark, data_dir, "dead_letters"))
    return alerting.evaluate(flagged, decoded, readings, inspected, _samples(spark, data_dir), as_of_us)


def alert_notifications(spark, data_dir):
    from ..operators import alerts

    episodes = session.cut_lineage(alert_evaluation(spark, data_dir))
    as_of = _t(spark, data_dir, "raw_messages").select(F.max("arrived_at")).scalar()
    return alerts.notifications(episodes, as_of)


def device_monitor_stream(spark, data_dir, max_files_per_trigger=None, delay="10 minutes"):
    from ..streaming import monitor, sources

    session.configure(spark)
    root = _stream_root(spark, data_dir, "device_monitor_stream")
    messages = sources.table_stream(spark, data_dir, "raw_messages", max_files_per_trigger)
    monitor.land_readings(messages, f"{root}/tables", f"{root}/readings_checkpoint").awaitTermination()
    monitor.start(messages, f"{root}/tables", f"{root}/checkpoint", delay).awaitTermination()
    raw = _t(spark, data_dir, "raw_messages")
    return monitor.settled(spark, f"{root}/tables", raw.select(F.max(F.unix_micros("arrived_at"))).scalar())


# --- writing results -----------------------------------------------------------------

def write_hourly_stats(spark, data_dir, out_path):
    """Write the hourly summary by UTC date, replacing the days it recomputes."""
    from ..functions.timecols import utc_date
    from ..sources import sinks

    hourly = hourly_stats(spark, data_dir).withColumn("date", utc_date(F.col("hour")))
    sinks.replace_partitions(hourly, out_path, ("date",))


def write_report(report: DataFrame, out_path: str, period_col: str):
    """Write report rows partitioned by their period, replacing recomputed periods."""
    from ..sources import sinks

    sinks.replace_partitions(report, out_path, (period_col,))


def write_registry(spark, data_dir, out_path):
    """Write the registry with new signups added as one table at out_path.

    out_path must differ from the registry being read; swapping it in is the
    catalog's job.
    """
    from ..sources import sinks

    sinks.write_table(customer_upsert(spark, data_dir), out_path)


def write_deduplicated(spark, data_dir, out_dir):
    """Write stored_readings.parquet without copies, and anomaly_log.parquet repointed at the rows that stay, below out_dir.

    out_dir must be a new folder; swapping the tables in is the catalog's job.
    """
    readings, log = _t(spark, data_dir, "stored_readings"), _t(spark, data_dir, "anomaly_log")
    kept = session.cut_lineage(copies.deduplicate(readings, log))
    kept.select(*readings.columns).write.parquet(f"{out_dir}/stored_readings.parquet")
    copies.repointed_log(readings, log, kept).write.parquet(f"{out_dir}/anomaly_log.parquet")


def write_erased(spark, data_dir, out_dir, customer_id):
    """Write every table below out_dir without the rows and entries that name the customer.

    out_dir must be a new folder; swapping the tables in is the catalog's job.
    """
    for name, table in _erased(spark, data_dir, customer_id).items():
        table.where("fate <> 'removed'").drop("fate").write.parquet(f"{out_dir}/{name}.parquet")


def write_persisted(spark, data_dir, out_path, run):
    """Append the checked readings to the table at out_path as one run; repeating the run replaces its own rows only."""
    from ..sources import sinks

    sinks.replace_run(persist_readings(spark, data_dir), out_path, run)


def write_reclassified(spark, readings_path, log_path):
    """Correct stored flags in place and append the log rows that are missing.

    The readings lie in one folder per UTC date (column date). Only dates with
    a wrong flag are rewritten, so a second run writes nothing.
    """
    from ..sources import sinks

    readings, log = spark.read.parquet(readings_path), spark.read.parquet(log_path)
    # The log depends on the rates only, so it comes first, while the files of the readings are still those just listed.
    missing = registry.missing_log_rows(readings, log, F.current_timestamp())
    if not missing.isEmpty():
        missing.write.mode("append").parquet(log_path)
    days = registry.reflagged(readings).select("date").distinct()
    corrected = registry.corrected_flags(readings.join(days, "date", "left_semi"))
    sinks.replace_partitions(corrected.select(*readings.columns), readings_path, ("date",))
