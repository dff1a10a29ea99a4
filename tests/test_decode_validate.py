"""Decoding, structural validation and classification on hand-built messages."""

import pytest
from pyspark.sql import functions as F

from pulsekit.functions.isotime import parse_iso
from pulsekit.operators import decode, validate

from .helpers import messages, payload


def decode_one(spark, raw: bytes):
    return decode.decode_readings(messages(spark, [raw])).collect()[0]


@pytest.mark.parametrize("raw, rate", [
    (b'{"customer_id": "CUST-001", "heart_rate": 72, "timestamp": "t"}', 72),
    (b'{"customer_id": "CUST-001", "heart_rate": "72", "timestamp": "t"}', 72),
    (b'{"customer_id": "CUST-001", "heart_rate": " -7 ", "timestamp": "t"}', -7),
    (b'{"customer_id": "CUST-001", "heart_rate": 72.9, "timestamp": "t"}', 72),
    (b'{"customer_id": "CUST-001", "heart_rate": -0.5, "timestamp": "t"}', 0),
    (b'{"customer_id": "CUST-001", "heart_rate": 1e2, "timestamp": "t"}', 100),
    (b'{"customer_id": "CUST-001", "heart_rate": true, "timestamp": "t"}', 1),
    (b'{"customer_id": "CUST-001", "heart_rate": "+5", "timestamp": "t"}', 5),
    (b'{"customer_id": "CUST-001", "heart_rate": "\\u0037\\u0032", "timestamp": "t"}', 72),
    (b'  {"customer_id": "CUST-001", "heart_rate": 1, "heart_rate": 80, "timestamp": "t"}\n', 80),
])
def test_decodes_lenient_rates(spark, raw, rate):
    row = decode_one(spark, raw)
    assert row.decoded and row.heart_rate == rate


@pytest.mark.parametrize("raw", [
    b"", b"not json", b"{incomplete", b'{"customer_id": "CUST-001"}', b"[1, 2]", b"72",
    b'{"customer_id": "CUST-001", "heart_rate": null, "timestamp": "t"}',
    b'{"customer_id": "CUST-001", "heart_rate": "72.9", "timestamp": "t"}',
    b'{"customer_id": "CUST-001", "heart_rate": 123456789012345678901, "timestamp": "t"}',
    b'{"customer_id": "CUST-001", "heart_rate": [72], "timestamp": "t"}',
    b'{"customer_id": 7, "heart_rate": 72, "timestamp": "t"}',
    b'{"customer_id": "CUST\t001", "heart_rate": 72, "timestamp": "t"}',
    b'\xff\xfe{"customer_id": "CUST-001", "heart_rate": 72, "timestamp": "t"}',
    b'{"customer_id": "CUST-001", "heart_rate": 072, "timestamp": "t"}',
    b'{"customer_id": "CUST-001", "heart_rate": 72, "timestamp": "t"} trailing',
    b'{"customer_id": "CUST-001", "heart_rate": 72, "timestamp": "t"}{"x": 1}',
    b'\xef\xbb\xbf{"customer_id": "CUST-001", "heart_rate": 72, "timestamp": "t"}',
    b'{"customer_id": "CUST-001", "heart_rate": 9223372036854775808, "timestamp": "t"}',
])
def test_rejects_undecodable(spark, raw):
    row = decode_one(spark, raw)
    assert row.decoded is False and row.customer_id is None and row.heart_rate is None


def test_flags_and_nulls(spark):
    row = decode_one(spark, b'{"customer_id": null, "heart_rate": 72, "timestamp": null}')
    assert row.decoded and row.customer_id is None and row.is_anomaly is False
    row = decode_one(spark, b'{"customer_id": "a", "heart_rate": 72, "timestamp": "t", "is_anomaly": "yes",'
                            b' "anomaly_type": 5}')
    assert row.is_anomaly is None and row.anomaly_type is None
    row = decode_one(spark, payload(is_anomaly=None, anomaly_type="MEDIUM", note="café"))
    assert row.is_anomaly is None and row.anomaly_type == "MEDIUM"


def check(spark, **kw):
    df = decode.decode_readings(messages(spark, [payload(**kw)]))
    return validate.validate_split(validate.validate_structure(df)).collect()[0]


@pytest.mark.parametrize("kw, error", [
    ({}, None),
    ({"customer_id": ""}, "Missing customer_id"),
    ({"customer_id": "INVALID-001"}, "Invalid customer_id format: INVALID-001"),
    ({"heart_rate": 10}, "heart_rate 10 below absolute minimum (20)"),
    ({"heart_rate": 350}, "heart_rate 350 above absolute maximum (300)"),
    ({"heart_rate": 0}, "heart_rate 0 below absolute minimum (20)"),
    ({"heart_rate": -1}, "heart_rate -1 below absolute minimum (20)"),
    ({"heart_rate": 999}, "heart_rate 999 above absolute maximum (300)"),
    ({"timestamp": ""}, "Missing timestamp"),
    ({"timestamp": "not-a-timestamp"}, "Invalid timestamp format: not-a-timestamp"),
    ({"timestamp": "2026-02-30T00:00:00"}, "Invalid timestamp format: 2026-02-30T00:00:00"),
    ({"heart_rate": 20}, None),
    ({"heart_rate": 300}, None),
])
def test_structure(spark, kw, error):
    row = check(spark, **kw)
    assert row.error == error
    assert row.status == ("validated" if error is None else "rejected")


@pytest.mark.parametrize("rate, kind", [(45, "LOW"), (49, "LOW"), (50, None), (150, None), (151, "HIGH"),
                                        (160, "HIGH"), (180, "HIGH")])
def test_classification_thresholds(spark, rate, kind):
    row = check(spark, heart_rate=rate, is_anomaly=True, anomaly_type="MEDIUM")
    assert row.anomaly_type == kind and row.is_anomaly == (kind is not None)


def test_rejected_rows_keep_incoming_flags(spark):
    row = check(spark, customer_id="", is_anomaly=True, anomaly_type="HIGH")
    assert row.status == "rejected" and row.is_anomaly is True and row.anomaly_type == "HIGH"


def test_batch_split_and_stats(spark):
    values = [payload(), payload(customer_id=""), payload(heart_rate=160)]
    split = validate.validate_split(validate.validate_structure(decode.decode_readings(messages(spark, values))))
    stats = validate.validation_stats(split).collect()[0]
    assert (stats.total, stats.validated, stats.rejected, stats.anomalies) == (3, 2, 1, 1)
    assert stats.rejection_rate == 33.33 and stats.anomaly_rate == 50.0


def test_empty_batch_stats(spark):
    empty = validate.validate_split(validate.validate_structure(decode.decode_readings(messages(spark, [])
                                                                                       .limit(0))))
    stats = validate.validation_stats(empty).collect()[0]
    assert stats.total == 0 and stats.rejection_rate == 0.0 and stats.anomaly_rate == 0.0


def test_encode_then_decode_round_trip(spark):
    # Made-up readings, including a null flag and non-ASCII text.
    rows = [(1, "CUST-001", 72, "2026-01-01 12:00:00.123456", False, None),
            (2, "CUST-é", 160, "2026-01-01 12:00:01", None, "HIGH")]
    df = spark.createDataFrame(rows, "id long, customer_id string, heart_rate int, ts string, is_anomaly boolean, "
                                     "anomaly_type string").withColumn("timestamp", F.to_timestamp("ts")).drop("ts")
    enc = decode.encode_readings(df)
    back = decode.decode_readings(enc.withColumn("partition", F.lit(0)).withColumn("offset", F.col("id"))).orderBy("id")
    joined = back.join(df.select("id", F.col("timestamp").alias("orig_ts")), "id").orderBy("id").collect()
    for got, want in zip(joined, sorted(rows)):
        assert got.decoded and got.customer_id == want[1] and got.heart_rate == want[2]
        assert got.event_ts == got.orig_ts and got.is_anomaly == want[4] and got.anomaly_type == want[5]


def test_timestamp_is_taken_apart_once(spark):
    df = spark.createDataFrame([("2026-01-01T12",), ("2026-01-01 12:30+23:15",), ("2026-01-01T12:00:00.5-17:59",),
                                ("2026-02-30T12:00:00Z",), ("0000-01-01T00:00:00Z",), ("soon",), (None,)], "t string").select(
        F.unix_micros(parse_iso(F.col("t"))).alias("us"))
    noon = 1767268800000000
    assert [r.us for r in df.collect()] == [
        noon, noon + (30 * 60 - 23 * 3600 - 15 * 60) * 10**6, noon + 500_000 + (17 * 60 + 59) * 60 * 10**6, None,
        -62167219200000000, None, None]
    assert df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
