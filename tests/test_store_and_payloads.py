"""Stored rows follow the constraint gate; strict payloads and times; long resampling steps; dead letters as JSON objects."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from pulsekit.functions.isotime import parse_iso
from pulsekit.operators import deadletter, metrics
from pulsekit.operators.decode import parse_object
from pulsekit.plans import jobs


def test_every_message_past_the_gate_is_stored(spark, sf001):
    passing = jobs.constraint_gate(spark, sf001).where("ok").select("partition", "offset")
    stored = jobs.persist_readings(spark, sf001)
    rows = stored.select("partition", "offset", "id").collect()
    assert {(r.partition, r.offset) for r in rows} == {(r.partition, r.offset) for r in passing.collect()}
    assert len({r.id for r in rows}) == len(rows) > 0


def test_payload_holds_one_object(spark):
    # Deliberately malformed payloads, made up for this test.
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1}] [{"a": 2}', '{"a": 1}, {"a": 2}', '{"a": 1} {"a": 2}', '[{"a": 1}]', "{", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_object(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, True] + [False] * 6


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2026-01-01T12:00:59",), ("2026-01-01T12:00:60",)], "t string")
    assert [r.ok for r in df.select(parse_iso(F.col("t")).isNotNull().alias("ok")).collect()] == [True, False]


def test_gauges_at_long_steps(spark, sf001):
    samples = jobs._samples(spark, sf001)
    steps = metrics.gauge_series(samples, step_s=600)
    assert steps.where(F.unix_timestamp("step_at") % 600 != 0).isEmpty() and not steps.isEmpty()


def test_published_metadata_is_an_object(spark, sf001):
    env = jobs.dlq_envelope(spark, sf001)
    kind = "struct<failed_rules:array<string>,retryable:boolean,dq_severity:string>"
    row = spark.createDataFrame([("k",)], "key string").select(
        F.col("key").cast("binary").alias("key"), F.lit("x").alias("original_value"), F.lit("r").alias("failure_reason"),
        F.lit(datetime(2026, 1, 1, tzinfo=timezone.utc)).alias("failed_at"), F.lit("t").alias("original_topic"),
        F.lit(None).cast("int").alias("original_partition"), F.lit(None).cast("long").alias("original_offset"),
        F.lit(0).alias("retry_count"), F.from_json(F.lit('{"failed_rules": ["a"], "retryable": true}'), kind).alias("metadata"))
    body = json.loads(deadletter.envelope_json(row).first().value.decode())
    assert body["metadata"]["failed_rules"] == ["a"] and env.columns
