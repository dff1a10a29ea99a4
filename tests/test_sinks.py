"""Writing the ingest's tables twice with the same run adds no rows."""

import os

from pulsekit.plans import ingest, jobs


def test_ingest_outputs_are_idempotent(spark, odd, tmp_path):
    out = jobs.ingest_outcomes(spark, odd)
    flagged = ingest.quality_flagged(ingest.prepared_messages(spark.read.parquet(f"{odd}/raw_messages.parquet")))
    target = str(tmp_path / "tables")
    ingest.write_outputs(out, flagged, target, "r1")
    counts = {t: spark.read.parquet(f"{target}/{t}").count() for t in os.listdir(target)}
    ingest.write_outputs(out, flagged, target, "r1")
    again = {t: spark.read.parquet(f"{target}/{t}").count() for t in os.listdir(target)}
    assert counts == again
    stored = out.where("outcome = 'stored'").count()
    dead = out.where("outcome = 'dead_lettered'").count()
    assert counts["readings"] == stored and counts["dead_letters"] == dead
    assert stored + dead == out.count()
    ids = spark.read.parquet(f"{target}/readings").select("id").distinct().count()
    assert ids == stored


def test_replay_outputs(spark, odd, tmp_path):
    from pulsekit.operators import deadletter

    replayed = jobs._replayed(spark, odd)
    target = str(tmp_path / "replay")
    deadletter.write_replay(replayed, target, "r1")
    deadletter.write_replay(replayed, target, "r1")
    counts = {r.outcome: r.messages for r in spark.read.parquet(f"{target}/replay_counts").collect()}
    assert spark.read.parquet(f"{target}/readings").count() == counts.get("success", 0)
    assert spark.read.parquet(f"{target}/requeued").count() == counts.get("failed", 0)
    assert spark.read.parquet(f"{target}/exhausted").count() == counts.get("exhausted", 0)


def test_register_views(spark, odd):
    from pulsekit.sources.tables import register_views

    names = register_views(spark, odd)
    assert "customer_summary" in names
    n = spark.sql("SELECT count(*) AS n FROM customer_summary").first().n
    assert n == spark.read.parquet(f"{odd}/customer_profiles.parquet").count()
    assert spark.sql("SELECT count(*) AS n FROM latest_readings").first().n > 0


def test_period_tables_replace_only_their_periods(spark, odd, tmp_path):
    target = str(tmp_path / "hourly")
    jobs.write_hourly_stats(spark, odd, target)
    first = spark.read.parquet(target).count()
    jobs.write_hourly_stats(spark, odd, target)
    assert spark.read.parquet(target).count() == first == jobs.hourly_stats(spark, odd).count()
    daily = str(tmp_path / "daily")
    report = jobs.dq_daily_report(spark, odd)
    jobs.write_report(report, daily, "day")
    jobs.write_report(report.limit(1), daily, "day")
    assert spark.read.parquet(daily).count() == report.count()
