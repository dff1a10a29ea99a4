"""The ingest job: every landed message ends up stored or dead-lettered once.

Order of judgement per message: undecodable -> deserialization_error; a
critical quality rule fails -> dq_validation; structure invalid ->
validation_error; store constraints fail (unknown customer, rate outside
1..299, id too long) -> db_persist_error; else stored with flags recomputed
from the rate. Warning-only quality failures are stored.

The plan shuffles the messages once by (partition, batch): copy removal,
quality rules and batch scores all run inside that partitioning. The join to
the customer registry is an equi-join that adaptive execution turns into a
broadcast only when the registry is measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import decode, quality, validate
from ..operators.validate import DEFAULT_LIMITS, Limits

FAILURE_KINDS = ("deserialization_error", "dq_validation", "validation_error", "db_persist_error")


def prepared_messages(messages: DataFrame, batch_size: int = quality.BATCH_SIZE) -> DataFrame:
    """Unique messages with batch ids, decoded and structurally checked.

    Payloads are decoded in the scan tasks, before the shuffle by (partition,
    batch); copies decode identically, so they are dropped after it. Only the
    decoded columns cross the shuffle unless a later step still needs the
    payload (dead-letter envelopes).
    """
    decoded = decode.decode_readings(messages)
    return validate.validate_structure(quality.with_batches(decoded, batch_size))


def quality_flagged(prepared: DataFrame, params: quality.QualityParams = quality.DEFAULT_PARAMS) -> DataFrame:
    """Decoded messages with the row rule columns.

    The rules run over every message and undecodable rows are dropped after
    the duplicate window: a filter on `decoded` placed before it would be
    pushed under the decoding projections and decode every payload twice.
    Undecodable rows have a null rate, so they never share a duplicate group
    with a decoded row.
    """
    return quality.with_rule_flags(prepared, params).where("decoded")


def constraint_violation(known: str = "_known", limits: Limits = DEFAULT_LIMITS) -> F.Column:
    """First store constraint a validated row breaks, or null."""
    hr, cid = F.col("heart_rate"), F.col("customer_id")
    return (
        F.when(~F.coalesce(F.col(known), F.lit(False)), F.lit("unknown_customer"))
        .when(~((hr > 0) & (hr < limits.max_rate)), F.lit("heart_rate_range"))
        .when(F.length(cid) > 50, F.lit("customer_id_length"))
    )


def with_known_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add _known: customer_id has an exact match in the registry."""
    registry = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return df.join(registry.withColumn("_known", F.lit(True)), "customer_id", "left")


def outcomes(messages: DataFrame, customers: DataFrame,
             params: quality.QualityParams = quality.DEFAULT_PARAMS,
             limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """One row per unique message with outcome, failure_kind and the reason detail.

    Keeps the message coordinates, payload, arrival time, failed rules,
    validation error and constraint violation for the sinks downstream.
    """
    return judged(quality.with_rule_flags(prepared_messages(messages), params), customers, limits)


def judged(flagged: DataFrame, customers: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """The outcomes of prepared messages that have their rule columns.

    Rules run over every message in one pass; undecodable rows (null rate, so
    never a duplicate of a decoded row) have their rule results masked here.
    """
    decoded = F.col("decoded")
    both = (
        flagged.withColumn("failed_rules", F.when(decoded, F.col("failed_rules")))
        .withColumn("severity", F.when(decoded, F.col("severity")))
        .withColumn("retryable", F.when(decoded, F.col("retryable")))
    )
    joined = with_known_customer(both, customers)
    violation = constraint_violation("_known", limits)
    kind = (
        F.when(~F.col("decoded"), F.lit("deserialization_error"))
        .when(F.col("severity") == "critical", F.lit("dq_validation"))
        .when(~F.col("valid"), F.lit("validation_error"))
        .when(violation.isNotNull(), F.lit("db_persist_error"))
    )
    stored = kind.isNull()
    new_type = validate.anomaly_type(F.col("heart_rate"), limits)
    return joined.select(
        "topic", "partition", "offset", "batch", "key", "value", "arrived_at",
        F.when(stored, F.lit("stored")).otherwise(F.lit("dead_lettered")).alias("outcome"),
        kind.alias("failure_kind"),
        "customer_id", "heart_rate", "timestamp", "event_ts",
        F.when(stored, new_type.isNotNull()).alias("is_anomaly"),
        F.when(stored, new_type).alias("anomaly_type"),
        F.col("is_anomaly").alias("incoming_is_anomaly"),
        F.col("anomaly_type").alias("incoming_anomaly_type"),
        "failed_rules", "severity", "retryable", "error", "error_code",
        violation.alias("violation"),
    )


def failure_reason(out: DataFrame) -> F.Column:
    """failure_kind, ': ' and the detail: rule names, validation error or constraint."""
    kind = F.col("failure_kind")
    detail = (
        F.when(kind == "dq_validation", F.array_join("failed_rules", ", "))
        .when(kind == "validation_error", F.col("error"))
        .when(kind == "db_persist_error", F.col("violation"))
        .when(kind == "deserialization_error", F.lit("payload is not a decodable reading"))
    )
    return F.concat(kind, F.lit(": "), detail)


def stage_counts(out: DataFrame) -> DataFrame:
    """Messages per decoded customer id at each stage, with a '*' totals row.

    Undecodable messages and null ids share the row with a null customer_id.
    """
    kind = F.col("failure_kind")
    aggs = [F.count(F.lit(1)).alias("consumed"), F.count_if(F.col("outcome") == "stored").alias("stored")]
    aggs += [F.count_if(kind == k).alias(k) for k in FAILURE_KINDS]
    per = out.groupBy("customer_id").agg(*aggs)
    cols = ["consumed", "stored", *FAILURE_KINDS]
    totals = per.agg(*[F.sum(c).cast("long").alias(c) for c in cols]).select(F.lit("*").alias("customer_id"), *cols)
    return per.unionByName(totals)


def write_outputs(out: DataFrame, flagged: DataFrame, out_dir: str, run: str) -> None:
    """Write the ingest's tables under out_dir as version `run` of each.

    readings (stable ids from message positions, ingest time of the write),
    anomaly_log (one row per stored anomalous reading), dead_letters (JSON
    envelopes), quality_history (one row per batch). Writing the same run
    again replaces it, so a rerun adds no rows.
    """
    from ..operators import deadletter, registry
    from ..sources import sinks

    out = out.persist()
    try:
        stored = registry.stored_rows(out, F.current_timestamp())
        sinks.replace_run(stored, f"{out_dir}/readings", run)
        sinks.replace_run(registry.anomaly_log_rows(stored), f"{out_dir}/anomaly_log", run)
        env = deadletter.envelopes(out, failure_reason(out))
        sinks.write_messages(deadletter.envelope_json(env), f"{out_dir}/dead_letters", run)
        sinks.replace_run(quality.history_rows(flagged), f"{out_dir}/quality_history", run)
    finally:
        out.unpersist()
