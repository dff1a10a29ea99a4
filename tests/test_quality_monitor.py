"""Quality scoring of a worked batch, detector boundaries, cooldown, replay and periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsekit.functions import timecols
from pulsekit.operators import deadletter, decode, detect, history, quality
from pulsekit.plans import ingest

from .helpers import UTC, at, messages, payload


def worked_batch(spark):
    """Ten readings scored at 12:00:10; each row breaks at most the rules named in its comment."""
    ts = "2026-01-01T12:00:{:02d}+00:00".format
    values = [
        payload("CUST-001", 72, ts(0)),
        payload("CUST-001", 72, ts(0)),                      # duplicate
        payload("CUST-002", 45, ts(1), True, "LOW"),
        payload("CUST-003", 160, ts(2), True, None),         # flag without type, wrong type
        payload("CUST-004", 80, ts(3), False, "HIGH"),       # type without flag
        payload("", 72, ts(4)),                              # empty id
        payload("CUST-005", 350, ts(5)),                     # out of range
        payload("CUST-006", 70, "2026-01-01T12:01:00+00:00"),  # future
        payload("CUST-007", 70, "2026-01-01T11:50:00+00:00"),  # stale
        payload("CUST-008", 70, "bad"),                      # unparseable
    ]
    clock = [at(10)] * len(values)
    return messages(spark, values, arrived=clock)


def test_worked_batch_scores(spark):
    prepared = ingest.prepared_messages(worked_batch(spark))
    flagged = quality.with_rule_flags(prepared.where("decoded"))
    rows = {r.offset: r for r in flagged.collect()}
    assert rows[1].failed_rules == ["no_exact_duplicates"] and rows[1].severity == "warning"
    assert rows[3].failed_rules == ["anomaly_flag_type_agreement", "anomaly_type_threshold_consistency"]
    assert rows[3].retryable is True and rows[4].retryable is True
    assert rows[5].failed_rules == ["customer_id_not_null", "customer_id_format"]
    assert rows[7].failed_rules == ["timestamp_not_future"] and rows[7].severity == "critical"
    assert rows[8].failed_rules == ["timestamp_not_stale"] and rows[8].severity == "warning"
    assert rows[9].failed_rules == ["timestamp_parseable"]
    assert rows[0].failed_rules == [] and rows[0].severity is None and rows[0].retryable is False
    counts = quality.batch_counts(flagged)
    s = quality.batch_scores(counts).collect()[0]
    assert round(s.completeness, 2) == 96.67 and round(s.validity, 2) == 94.0
    assert s.consistency == 90.0 and s.timeliness == 90.0 and s.uniqueness == 90.0 and s.statistical == 100.0
    assert round(s.overall_score, 2) == 93.67
    assert s.critical_rows == 4 and s.circuit_breaker_tripped is False
    fc = quality.failure_counts(flagged).collect()[0]
    assert (fc.passed, fc.failed, fc.quarantined) == (6, 4, 6)
    results = {r.rule_name: r for r in quality.rule_results(counts).collect()}
    assert results["heart_rate_stdev_bounded"].passed is False
    assert results["heart_rate_stdev_bounded"].fail_count == 0
    gate = {r.offset: r for r in quality.gate(flagged).collect()}
    assert gate[5].gate == "dead_letter" and gate[5].reason == "dq_validation: customer_id_not_null, customer_id_format"
    assert gate[1].gate == "pass" and gate[1].reason is None


def test_ingest_outcomes_and_constraints(spark):
    values = [payload(), payload(heart_rate=300), payload(customer_id="CUST-999"), b"{broken",
              payload(customer_id="CUST-1234")]
    customers = spark.createDataFrame([("CUST-001", "A"), ("CUST-1234", "B")], "customer_id string, customer_name string")
    out = {r.offset: r for r in ingest.outcomes(messages(spark, values), customers).collect()}
    assert out[0].outcome == "stored" and out[0].is_anomaly is False
    assert out[1].failure_kind == "db_persist_error" and out[1].violation == "heart_rate_range"
    assert out[2].failure_kind == "db_persist_error" and out[2].violation == "unknown_customer"
    assert out[3].failure_kind == "deserialization_error"
    assert out[4].failure_kind == "dq_validation"


def device_rows(spark, rates, seconds, customer="CUST-001"):
    values = [payload(customer, r) for r in rates]
    decoded = decode.decode_readings(messages(spark, values, arrived=[at(s) for s in seconds]))
    return detect.device_readings(decoded)


def test_spikes_fire_at_forty(spark):
    readings = device_rows(spark, [70, 109, 149, 109], [0, 1, 2, 3])
    got = sorted((r.offset, r.direction, r.change) for r in detect.spikes(detect.with_neighbours(readings)).collect())
    assert got == [(2, "up", 40), (3, "down", -40)]


def test_spikes_across_bucket_edges(spark):
    readings = device_rows(spark, [70, 120, 60], [0, 7200, 20000])
    got = sorted((r.offset, r.previous_rate) for r in detect.spikes(detect.with_neighbours(readings)).collect())
    assert got == [(1, 70), (2, 120)]


def test_sustained_window_is_half_open(spark):
    secs = [0, 100, 200, 300, 600, 650]
    readings = device_rows(spark, [45] * 6, secs)
    got = [r.offset for r in detect.sustained_anomalies(readings).collect()]
    assert got == [5]


def test_sustained_counts_across_hour_edge(spark):
    secs = [3500, 3550, 3580, 3590, 3610]
    readings = device_rows(spark, [160] * 5, secs)
    got = [(r.offset, r["count"]) for r in detect.sustained_anomalies(readings).collect()]
    assert got == [(4, 5)]


def _naive(seconds):
    return at(seconds).replace(tzinfo=None)


def _us(seconds):
    return int(at(seconds).timestamp() * 1_000_000)


def test_silence_boundaries(spark):
    # silences of 29, 30, 119 and 120 s, then the last reading at as_of
    secs = [0, 29, 59, 178, 298]
    readings = device_rows(spark, [70] * 5, secs)
    nb = detect.with_neighbours(readings)
    as_of = timecols.micros(F.lit(at(298)))
    cands = detect.candidates(nb, readings, as_of).collect()
    delay = sorted(r._at for r in cands if r.alert_type == "delay")
    fail = sorted(r._at for r in cands if r.alert_type == "failure")
    assert delay == [_us(59), _us(89), _us(208)]
    assert fail == [_us(298)]
    sil = detect.silences(nb, as_of)
    checks = sorted((r.silence_start.replace(tzinfo=None), r.checks) for r in detect.device_delays(sil, as_of).collect())
    # checks every 15 s that fall 30..120 s into a silence and before its end
    assert checks == [(_naive(59), 6), (_naive(178), 6)]
    fails = [r.failed_at.replace(tzinfo=None) for r in detect.device_failures(sil).collect()]
    assert fails == [_naive(298)]


def test_cooldown_recurrence(spark):
    rows = [("spike", "CUST-001", int(at(s).timestamp() * 1_000_000), 0, i)
            for i, s in enumerate([0, 200, 400, 600, 700, 1000])]
    cands = spark.createDataFrame(rows, "alert_type string, customer_id string, _at long, partition int, offset long")
    got = sorted((r.offset, r.emitted) for r in detect.cooldown(cands).collect())
    # 1000 is exactly 300 s after 700, so it emits too.
    assert got == [(0, True), (1, False), (2, True), (3, False), (4, True), (5, True)]


def test_cooldown_brute_force(spark):
    import random

    rnd = random.Random(7)
    times = sorted(rnd.randrange(0, 20_000) for _ in range(300))
    rows = [("delay", "CUST-002", t * 1_000_000, 0, i) for i, t in enumerate(times)]
    cands = spark.createDataFrame(rows, "alert_type string, customer_id string, _at long, partition int, offset long")
    got = {r.offset: r.emitted for r in detect.cooldown(cands).collect()}
    last = None
    for i, t in enumerate(times):
        expect = last is None or t - last >= 300
        if expect:
            last = t
        assert got[i] == expect, i


def test_replay_outcomes(spark):
    bad = '{"customer_id": "CUST-001"'
    good = payload().decode()
    env = [(0, i, bad, "deserialization_error: x", n) for i, n in enumerate([0, 1, 2])]
    env.append((0, 3, good, "db_persist_error: x", 0))
    df = spark.createDataFrame(env, "partition int, offset long, original_value string, failure_reason string, "
                                    "retry_count int")
    customers = spark.createDataFrame([("CUST-001",)], "customer_id string")
    out = {r.offset: r for r in deadletter.replay(df, customers).collect()}
    assert [(out[i].outcome, out[i].new_retry_count, out[i].wait_seconds) for i in range(3)] == [
        ("failed", 1, 2), ("failed", 2, 4), ("exhausted", None, None)]
    assert out[3].outcome == "success"


@pytest.mark.parametrize("recent, trend", [([91.0], "stable"), ([91.5], "improving"), ([88.5], "degrading")])
def test_trend(spark, recent, trend):
    end = dt.datetime(2026, 1, 1, 12, 0, tzinfo=UTC)
    rows = [(f"b{i}", end - dt.timedelta(minutes=45), 90.0) for i in range(2)]
    rows += [(f"r{i}", end - dt.timedelta(minutes=5), v) for i, v in enumerate(recent)]
    df = spark.createDataFrame(rows, "batch_id string, recorded_at timestamp, overall_score double")
    got = history.trend(df, F.lit(end)).collect()[0]
    assert got.trend == trend


def test_report_periods(spark):
    rows = [(dt.datetime(2026, 2, 1, 22, 59, 59, tzinfo=UTC),), (dt.datetime(2026, 2, 1, 23, 0, 0, tzinfo=UTC),),
            (dt.datetime(2026, 2, 1, 23, 0, 0, 1, tzinfo=UTC),), (dt.datetime(2026, 3, 8, 23, 0, 0, tzinfo=UTC),),
            (dt.datetime(2026, 3, 8, 23, 0, 1, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    out = df.select(timecols.report_month_start(F.col("ts")).alias("m"), timecols.report_day(F.col("ts")).alias("d"),
                    timecols.report_week_end(F.col("ts")).alias("w")).collect()
    assert [str(r.m) for r in out] == ["2026-01-01", "2026-01-01", "2026-02-01", "2026-03-01", "2026-03-01"]
    assert [str(r.d) for r in out] == ["2026-02-01", "2026-02-01", "2026-02-02", "2026-03-08", "2026-03-09"]
    assert [str(r.w) for r in out] == ["2026-02-01", "2026-02-01", "2026-02-08", "2026-03-08", "2026-03-15"]
