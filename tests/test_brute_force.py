"""Distributed detectors and reports against straightforward per-device loops on the odd tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import decode
from pulsekit.plans import jobs

SEC = 1_000_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def readings(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_messages.parquet")
    dec = decode.decode_readings(decode.unique_messages(raw)).where("decoded AND customer_id IS NOT NULL")
    pdf = dec.select("customer_id", "partition", "offset", "heart_rate",
                     F.unix_micros("arrived_at").alias("t")).toPandas()
    as_of = raw.select(F.max(F.unix_micros("arrived_at"))).first()[0]
    return pdf.sort_values(["customer_id", "t", "partition", "offset"]).reset_index(drop=True), as_of


def per_device(pdf):
    for cid, g in pdf.groupby("customer_id", sort=False):
        yield cid, list(g.itertuples(index=False))


def test_spikes(spark, odd, readings):
    pdf, _ = readings
    want = set()
    for cid, rows in per_device(pdf):
        for prev, cur in zip(rows, rows[1:]):
            if abs(cur.heart_rate - prev.heart_rate) >= 40:
                want.add((cid, cur.partition, cur.offset, prev.heart_rate))
    got = {(r.customer_id, r.partition, r.offset, r.previous_rate) for r in jobs.spikes(spark, odd).collect()}
    assert got == want


def test_sustained(spark, odd, readings):
    pdf, _ = readings
    want = set()
    for cid, rows in per_device(pdf):
        times = [r.t for r in rows if r.heart_rate < 50 or r.heart_rate > 150]
        for r in rows:
            if r.heart_rate < 50 or r.heart_rate > 150:
                n = sum(1 for u in times if r.t - 600 * SEC < u <= r.t)
                if n >= 5:
                    want.add((cid, r.partition, r.offset, n))
    got = {(r.customer_id, r.partition, r.offset, r["count"]) for r in jobs.sustained_anomalies(spark, odd).collect()}
    assert got == want


def test_silences_and_status(spark, odd, readings):
    pdf, as_of = readings
    failures, delays, status = set(), set(), {}
    for cid, rows in per_device(pdf):
        for i, r in enumerate(rows):
            end = rows[i + 1].t if i + 1 < len(rows) else as_of
            nxt = rows[i + 1].t if i + 1 < len(rows) else None
            if end - r.t >= 120 * SEC:
                failures.add((cid, r.t + 120 * SEC, nxt))
            lo, hi = r.t + 30 * SEC, min(r.t + 120 * SEC, end, as_of + 1)
            checks = sum(1 for c in range(math.ceil(lo / (15 * SEC)), math.ceil(hi / (15 * SEC))))
            if checks > 0:
                delays.add((cid, r.t, nxt, checks))
        last = rows[-1]
        silent = (as_of - last.t) / SEC
        status[cid] = (last.t, last.heart_rate, "FAILED" if silent >= 120 else "ACTIVE")

    def us(ts):
        if ts is None:
            return None
        return (ts.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)

    got_f = {(r.customer_id, us(r.failed_at), us(r.recovered_at)) for r in jobs.device_failures(spark, odd).collect()}
    assert got_f == failures
    got_d = {(r.customer_id, us(r.silence_start), us(r.silence_end), r.checks)
             for r in jobs.device_delays(spark, odd).collect()}
    assert got_d == delays
    got_s = {r.customer_id: (us(r.last_seen), r.current_rate, r.status) for r in jobs.device_status(spark, odd).collect()}
    assert got_s == status


def test_consecutive_errors(spark, odd):
    from pulsekit.operators import validate

    raw = spark.read.parquet(f"{odd}/raw_messages.parquet")
    checked = validate.validate_structure(decode.decode_readings(decode.unique_messages(raw)))
    pdf = checked.select(F.try_validate_utf8(F.col("key").cast("string")).alias("device"), "partition", "offset",
                         F.unix_micros("arrived_at").alias("t"),
                         (F.col("decoded") & F.coalesce("valid", F.lit(False))).alias("good")).toPandas()
    pdf = pdf[pdf.device.notna()].sort_values(["device", "t", "partition", "offset"])
    want = {}
    for dev, g in pdf.groupby("device"):
        run, best = 0, 0
        for good in g.good:
            run = 0 if good else run + 1
            best = max(best, run)
        want[dev] = (run, best)
    got = {r.device: (r.current_errors, r.max_run) for r in jobs.consecutive_errors(spark, odd).collect()}
    assert got == want


def test_delay_quantiles_within_rank_error(spark, odd):
    r = spark.read.parquet(f"{odd}/stored_readings.parquet").where("ingested_at IS NOT NULL")
    pdf = r.select(F.to_date(F.from_utc_timestamp("ingested_at", "UTC")).alias("day"),
                   ((F.unix_micros("ingested_at") - F.unix_micros("timestamp")) / 1e6).alias("d")).toPandas()
    got = {row.day: row for row in jobs.delay_quantiles_approx(spark, odd).collect()}
    for day, g in pdf.groupby("day"):
        values = sorted(g.d)
        n = len(values)
        row = got[day]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and any((q - 0.01) * n <= k <= (q + 0.01) * n + 1 for k in ranks), (day, q)


def test_stage_counts_and_reports_add_up(spark, odd):
    stages = {r.customer_id: r for r in jobs.stage_counts(spark, odd).collect()}
    total = stages.pop("*")
    for r in stages.values():
        assert r.consumed == r.stored + r.deserialization_error + r.dq_validation + r.validation_error + r.db_persist_error
    assert total.consumed == sum(r.consumed for r in stages.values())
    out = jobs.ingest_readings(spark, odd)
    assert total.consumed == out.count() == out.select("partition", "offset").distinct().count()
    daily = jobs.daily_report(spark, odd).collect()
    assert sum(r.readings for r in daily) == total.consumed
    assert sum(r.stored for r in daily) == total.stored
    assert sum(r.device_failures for r in daily) == jobs.device_failures(spark, odd).count()
    monthly = jobs.monthly_report(spark, odd).collect()
    assert sum(r.readings for r in monthly) == total.consumed


def test_dead_letter_stats_add_up(spark, odd):
    stats = jobs.dlq_stats(spark, odd).collect()
    for r in stats:
        assert r.envelopes == r.success + r.failed + r.exhausted or r.reason_kind is None
    dl = spark.read.parquet(f"{odd}/dead_letters.parquet").select("partition", "offset").distinct().count()
    assert sum(r.envelopes for r in stats) == dl
    assert jobs.dlq_requeue(spark, odd).count() == sum(r.failed for r in stats)
