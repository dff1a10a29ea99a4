"""Availability and fleet activity against loops, deduplicated tables and dead letters against their laws."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import activity, copies, deadletter
from pulsekit.plans import jobs

from .helpers import messages, payload

SEC = 1_000_000
DAY = 86_400 * SEC
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def spans(spark, data_dir):
    readings, failures, as_of = jobs._activity_inputs(spark, data_dir)
    first = {r.customer_id: r.t for r in readings.groupBy("customer_id").agg(F.min("_t").alias("t")).collect()}
    end = spark.range(1).select(as_of).first()[0]
    failed = [(r.customer_id, r.a, end if r.b is None else r.b) for r in failures.select(
        "customer_id", F.unix_micros("failed_at").alias("a"), F.unix_micros("recovered_at").alias("b")).collect()]
    return first, failed, end


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_device_availability(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    first, failed, end = spans(spark, data_dir)
    want = defaultdict(lambda: [0, 0, 0])
    for kind, rows in enumerate(([(c, t, end) for c, t in first.items()], failed)):
        for c, a, b in rows:
            if kind:
                want[c, -(-(a - 82_800 * SEC) // DAY)][2] += 1
            while a < b:
                day = (a - 82_800 * SEC) // DAY + 1
                cut = min(b, day * DAY + 82_800 * SEC)
                want[c, day][kind] += cut - a
                a = cut
    got = {(r.customer_id, r.day.toordinal() - 719_163): r for r in jobs.device_availability(spark, data_dir).collect()}
    assert got.keys() == {k for k, (w, _, _) in want.items() if w}
    for k, r in got.items():
        w, f, n = want[k]
        assert (r.watched_seconds, r.failed_seconds, r.failures) == (w / SEC, f / SEC, n)
        assert r.available_pct == pytest.approx(100 * (w - f) / w)


def test_fleet_activity(spark, odd):
    first, failed, end = spans(spark, odd)
    steps = defaultdict(int)
    for c, t in first.items():
        steps[t] += 1
    for _, a, b in failed:
        steps[a] -= 1
        steps[b] += 1
    hour = 3600 * SEC
    for h in range(min(first.values()) // hour, (end - 1) // hour + 1):
        steps[h * hour] += 0
    want, level, times = {}, 0, sorted(t for t in steps if t < end)
    for t, after in zip(times, [*times[1:], end]):
        level += steps[t]
        low, high, total = want.get(t // hour, (level, level, 0))
        want[t // hour] = min(low, level), max(high, level), total + level * (after - t)
    got = {(r.hour.replace(tzinfo=dt.timezone.utc) - EPOCH) // dt.timedelta(hours=1): (r.fewest, r.most, r.active_seconds)
           for r in jobs.fleet_activity(spark, odd).collect()}
    assert got == {h: (a, b, t / SEC) for h, (a, b, t) in want.items()}
    days = jobs.device_availability(spark, odd).agg(F.sum("watched_seconds") - F.sum("failed_seconds")).first()[0]
    assert sum(t for _, _, t in got.values()) == pytest.approx(days)


def test_availability_at_the_day_edge(spark):
    at = lambda h, s=0: int((dt.datetime(2026, 1, 2, h, 0, s, tzinfo=dt.timezone.utc) - EPOCH).total_seconds()) * SEC
    readings = spark.createDataFrame([("A", at(22, 58) - 60 * SEC)], "customer_id string, _t long")
    failures = spark.createDataFrame([("A", at(23), None)], "customer_id string, f long, recovered_at timestamp").select(
        "customer_id", F.timestamp_micros("f").alias("failed_at"), "recovered_at")
    rows = {r.day.day: r for r in activity.device_availability(readings, failures, F.lit(at(23, 30))).collect()}
    assert (rows[2].failures, rows[2].failed_seconds, rows[3].failures, rows[3].failed_seconds) == (1, 0.0, 0, 30.0)


def test_deduplicated_tables(spark, odd, tmp_path):
    jobs.write_deduplicated(spark, odd, str(tmp_path / "once"))
    jobs.write_deduplicated(spark, str(tmp_path / "once"), str(tmp_path / "twice"))
    for name in ("stored_readings", "anomaly_log"):
        once, twice = (spark.read.parquet(f"{tmp_path}/{run}/{name}.parquet") for run in ("once", "twice"))
        assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    stored = spark.read.parquet(f"{odd}/stored_readings.parquet")
    assert jobs.deduplicate_readings(spark, odd).agg(F.sum("copies")).first()[0] == stored.count()
    log, cleaned = (spark.read.parquet(f"{d}/anomaly_log.parquet") for d in (odd, tmp_path / "once"))
    free = log.join(stored.select(F.col("id").alias("reading_id")), "reading_id", "left_anti").count()
    linked = cleaned.join(spark.read.parquet(f"{tmp_path}/once/stored_readings.parquet").select(
        F.col("id").alias("reading_id")), "reading_id", "left_semi")
    assert cleaned.count() == free + linked.count() and linked.groupBy("reading_id").count().where("count > 1").isEmpty()


def test_log_rows_of_copies_move_to_the_first(spark):
    when = dt.datetime(2026, 1, 1)
    readings = spark.createDataFrame([(i, "A", 200, when, None, None, when) for i in (5, 3, 9)] + [(4, "A", 201, when, None, None, when)],
                                     "id long, customer_id string, heart_rate int, timestamp timestamp, is_anomaly boolean, "
                                     "anomaly_type string, ingested_at timestamp")
    log = spark.createDataFrame([(1, 9), (2, 3), (3, None), (4, 77)], "id long, reading_id long")
    kept = copies.deduplicate(readings, log)
    assert {(r.id, r.copies, r.log_id) for r in kept.collect()} == {(3, 3, 1), (4, 1, None)}
    assert {tuple(r) for r in copies.repointed_log(readings, log, kept).collect()} == {(1, 3), (3, None), (4, 77)}


def test_dead_letter_audit(spark, odd):
    found = jobs.dead_letter_audit(spark, odd)
    assert found.agg(F.sum("attempts")).first()[0] == jobs.dlq_inspect(spark, odd).count()
    # Made-up envelopes: a stored reading tried twice, and an unreadable payload.
    good = payload("CUST-001", 72, "2026-01-01T12:00:00+01:00").decode()
    rows = [(good, None, None, 0, i, dt.datetime(2026, 1, 1 + i), "validation_error", i) for i in range(2)] + [
        ("junk", 1, 5, 0, 9, dt.datetime(2026, 1, 1), "deserialization_error", 0)]
    letters = spark.createDataFrame(rows, "original_value string, original_partition int, original_offset long, partition int, "
                                          "offset long, arrived_at timestamp, reason_kind string, retry_count int")
    stored = spark.createDataFrame([("CUST-001", 72, dt.datetime(2026, 1, 1, 11))] * 2, "customer_id string, heart_rate int, timestamp timestamp")
    got = {r.original_value: (r.attempts, r.retry_count, r.recovered) for r in deadletter.audit(letters, stored).collect()}
    assert got == {good: (2, 1, True), "junk": (1, 0, False)}


def test_requeued_messages_keep_every_field(spark, odd):
    inspected = deadletter.inspect(spark.read.parquet(f"{odd}/dead_letters.parquet"))
    replayed = deadletter.replay(inspected, spark.read.parquet(f"{odd}/customer_profiles.parquet"))
    sent = deadletter.requeue_messages(deadletter.requeue(replayed)).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("arrived_at"), "key", "value")
    fields = ["original_value", "failure_reason", "failed_at", "original_topic", "original_partition", "original_offset", "key"]
    before, after = replayed.where("outcome = 'failed'").select(fields), deadletter.inspect(sent).select(fields)
    assert sorted(map(tuple, before.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)


def test_a_second_value_behind_the_object_is_no_reading(spark):
    text = payload().decode()
    tail = f"{text},{len(text) + 7}] {{}}"
    decoded = jobs.decode.decode_readings(messages(spark, [f"{text},{len(tail)}] {{}}".encode(), text.encode()]))
    assert [r.decoded for r in decoded.orderBy("offset").collect()] == [False, True]
