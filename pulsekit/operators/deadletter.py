"""Dead letters: envelopes, inspection, replay, requeue and statistics.

An envelope wraps a failed message with eight fields: original_value
(payload text, or lower-case hex when it was not UTF-8), failure_reason
('<kind>: <detail>'), failed_at, original_topic, original_partition and
original_offset (decode failures only), retry_count and metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.isotime import iso_utc_text
from . import decode, validate

MAX_ATTEMPTS = 3
BACKOFF_CAP_S = 30


def envelopes(outcomes: DataFrame, failure_reason: Column) -> DataFrame:
    """One envelope per dead-lettered message of the ingest outcome table."""
    dead = outcomes.where(F.col("outcome") == "dead_lettered")
    decode_failure = F.col("failure_kind") == "deserialization_error"
    return dead.select(
        "partition", "offset",
        decode.payload_text(F.col("value")).alias("original_value"),
        F.col("failure_kind").alias("reason_kind"),
        failure_reason.alias("failure_reason"),
        F.col("topic").alias("original_topic"),
        F.when(decode_failure, F.col("partition")).alias("original_partition"),
        F.when(decode_failure, F.col("offset")).alias("original_offset"),
        F.lit(0).alias("retry_count"),
        F.col("arrived_at").alias("failed_at"),
        F.col("key"),
        F.when(F.col("failure_kind") == "dq_validation", F.struct(
            F.col("failed_rules"), F.col("retryable"), F.col("severity").alias("dq_severity"))).alias("metadata"),
    )


def envelope_json(env: DataFrame) -> DataFrame:
    """Envelopes as (key, value) JSON messages for a dead-letter topic or folder."""
    body = F.to_json(F.struct(
        "original_value", "failure_reason",
        iso_utc_text(F.col("failed_at")).alias("failed_at"),
        "original_topic", "original_partition", "original_offset", "retry_count",
        F.parse_json(F.coalesce(F.to_json("metadata"), F.lit("{}"))).alias("metadata"),
    ), {"ignoreNullFields": "false"})
    return env.select("key", F.encode(body, "UTF-8").alias("value"))


def inspect(dead_letters: DataFrame) -> DataFrame:
    """Decodable envelopes of the dead-letter topic, each (partition, offset) once.

    Fields are read first and copies dropped before the decodability filter,
    so the filter cannot be pushed under the parse and parse twice.
    """
    text = decode.utf8_text(F.col("value"))
    parsed = dead_letters.withColumn("_env", decode.parse_object(text))
    env = F.col("_env")
    reason = F.try_variant_get(env, "$.failure_reason", "string")
    fields = parsed.select(
        "partition", "offset", "arrived_at", env.isNotNull().alias("_ok"),
        F.try_variant_get(env, "$.original_value", "string").alias("original_value"),
        reason.alias("failure_reason"),
        F.substring_index(reason, ":", 1).alias("reason_kind"),
        F.coalesce(F.try_variant_get(env, "$.retry_count", "int"), F.lit(0)).alias("retry_count"),
        F.try_variant_get(env, "$.original_topic", "string").alias("original_topic"),
        F.try_variant_get(env, "$.failed_at", "string").alias("failed_at"),
        F.try_variant_get(env, "$.original_partition", "int").alias("original_partition"),
        F.try_variant_get(env, "$.original_offset", "bigint").alias("original_offset"),
        F.when(~F.coalesce(F.is_variant_null(F.try_variant_get(env, "$.metadata", "variant")), F.lit(True)),
               F.to_json(F.try_variant_get(env, "$.metadata", "variant"))).alias("metadata"),
        F.col("key"),
    )
    return decode.unique_messages(fields).where("_ok").drop("_ok")


def replay(inspected: DataFrame, customers: DataFrame, limits: validate.Limits = validate.DEFAULT_LIMITS,
           max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Decode and recheck each envelope's payload; outcome success, failed or exhausted.

    Quality rules are not applied on replay. A failed envelope is requeued
    with retry_count + 1 and waits min(2^count, 30) s before its next attempt.
    """
    payload = inspected.withColumn("value", F.encode(F.col("original_value"), "UTF-8"))
    dec = validate.validate_structure(
        decode.decode_readings(payload.drop("customer_id", "heart_rate", "timestamp", "is_anomaly", "anomaly_type")))
    registry = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().withColumn(
        "_known", F.lit(True))
    joined = dec.join(registry, "customer_id", "left")
    hr = F.col("heart_rate")
    success = (F.col("decoded") & F.coalesce(F.col("valid"), F.lit(False)) & F.coalesce(F.col("_known"), F.lit(False))
               & (hr >= 1) & (hr <= limits.max_rate - 1))
    success = F.coalesce(success, F.lit(False))
    new_count = F.col("retry_count") + 1
    outcome = F.when(success, F.lit("success")).when(new_count >= max_attempts, F.lit("exhausted")).otherwise(
        F.lit("failed"))
    failed = outcome == "failed"
    return joined.select(
        "*", outcome.alias("outcome"),
        F.when(failed, new_count).alias("new_retry_count"),
        F.when(failed, F.least(F.pow(F.lit(2), new_count).cast("int"), F.lit(BACKOFF_CAP_S))).alias("wait_seconds"),
        validate.anomaly_type(hr, limits).alias("_type"),
    )


def audit(inspected: DataFrame, readings: DataFrame) -> DataFrame:
    """Per failed message: its attempts on the topic, how the last one ended, and whether its reading was stored since.

    Attempts of a message share payload and original coordinates, nulls
    included. Payloads are decoded once per message, after the attempts are
    joined.
    """
    last = F.max_by(F.struct("reason_kind", "retry_count"), F.struct("arrived_at", "partition", "offset"))
    messages = inspected.groupBy("original_value", "original_partition", "original_offset").agg(
        F.count(F.lit(1)).alias("attempts"), F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"),
        last.alias("_last"))
    decoded = decode.decode_readings(messages.withColumn("value", F.encode(F.col("original_value"), "UTF-8")))
    stored = readings.select("customer_id", F.col("heart_rate").cast("long").alias("heart_rate"),
                             F.col("timestamp").alias("event_ts"), F.lit(True).alias("_stored")).distinct()
    return decoded.join(stored, ["customer_id", "heart_rate", "event_ts"], "left").select(
        "original_value", "original_partition", "original_offset", "attempts", "first_at", "last_at", "_last.reason_kind",
        "_last.retry_count", F.coalesce("_stored", F.lit(False)).alias("recovered"))


def requeue(replayed: DataFrame) -> DataFrame:
    """Envelopes whose replay failed, with raised retry_count, kept reason and metadata."""
    return replayed.where(F.col("outcome") == "failed").select(
        "partition", "offset", "original_value", "failure_reason", "original_partition", "original_offset",
        "metadata", F.col("new_retry_count").alias("retry_count"), "wait_seconds", "original_topic", "failed_at", "key")


def stats(dead_letters: DataFrame, replayed: DataFrame) -> DataFrame:
    """Per failure kind: envelopes and replay outcomes, plus one row for undecodable envelopes."""
    per_kind = replayed.groupBy("reason_kind").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("outcome") == "success").alias("success"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
    )
    total = decode.unique_messages(dead_letters).select(F.count(F.lit(1))).scalar()
    decodable = replayed.select(F.count(F.lit(1))).scalar()
    zero = F.lit(0).cast("long")
    undecodable = per_kind.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("reason_kind"), (total - decodable).alias("envelopes"),
        zero.alias("success"), zero.alias("failed"), zero.alias("exhausted")).where(F.col("envelopes") > 0)
    # A readable envelope without a failure reason also has a null kind; it shares the null row.
    both = per_kind.unionByName(undecodable)
    return both.groupBy("reason_kind").agg(*[F.sum(c).cast("long").alias(c) for c in
                                             ("envelopes", "success", "failed", "exhausted")])


def depth_alert(dead_letters: DataFrame, threshold: int = 100) -> DataFrame:
    """At most one row: the arrival of envelope number threshold + 1 in arrival order."""
    rows = decode.unique_messages(dead_letters)
    first = rows.orderBy("arrived_at", "partition", "offset").limit(threshold + 1)
    agg = first.agg(F.count(F.lit(1)).alias("depth"),
                    F.max(F.struct("arrived_at", "partition", "offset")).alias("_last"))
    return agg.where(F.col("depth") == threshold + 1).select(F.col("_last.arrived_at").alias("alert_at"), "depth")


def requeue_messages(requeued: DataFrame) -> DataFrame:
    """Requeued envelopes as (key, value) JSON messages, reason, metadata and coordinates kept."""
    body = F.to_json(F.struct(
        "original_value", "failure_reason", "failed_at", "original_topic", "original_partition", "original_offset",
        "retry_count", F.col("wait_seconds"),
        F.when(F.col("metadata").isNotNull(), F.parse_json("metadata")).alias("metadata"),
    ), {"ignoreNullFields": "false"})
    return requeued.select("key", F.encode(body, "UTF-8").alias("value"))


def write_replay(replayed: DataFrame, out_dir: str, run: str) -> None:
    """Write one replay run: recovered readings with anomaly log rows, requeued and exhausted envelopes,
    and the outcome counts of the run. Writing the same run again replaces it.

    Recovered readings take their id from the dead-letter position, in a
    range (partition + 2^20) apart from the ids the ingest gives.
    """
    from ..sources import sinks
    from . import registry

    replayed = replayed.persist()
    try:
        ok = replayed.where(F.col("outcome") == "success")
        readings = ok.select(
            registry.reading_id(F.lit(1 << 20) + F.col("partition"), F.col("offset")).alias("id"),
            "customer_id", "heart_rate", F.col("event_ts").alias("timestamp"),
            F.col("_type").isNotNull().alias("is_anomaly"), F.col("_type").alias("anomaly_type"),
            F.current_timestamp().alias("ingested_at"))
        sinks.replace_run(readings, f"{out_dir}/readings", run)
        sinks.replace_run(registry.anomaly_log_rows(readings), f"{out_dir}/anomaly_log", run)
        sinks.write_messages(requeue_messages(requeue(replayed)), f"{out_dir}/requeued", run)
        sinks.replace_run(replayed.where(F.col("outcome") == "exhausted").select(
            "partition", "offset", "original_value", "failure_reason", "original_partition", "original_offset",
            "metadata", "retry_count"), f"{out_dir}/exhausted", run)
        counts = replayed.groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
        sinks.replace_run(counts, f"{out_dir}/replay_counts", run)
    finally:
        replayed.unpersist()
