"""Streaming jobs equal their batch form across several micro-batches and a restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsekit.plans import jobs

from .compare import rows_of, same
from .helpers import at, messages, payload


def split_table(spark, src_dir, dst_dir, name, order_col, parts, extra_tables=()):
    """Write table `name` as `parts` staged pieces cut by order_col; return the piece folders in order."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        piece = ranked.where(F.col("_part") == i).drop("_part")
        piece.coalesce(1).write.mode("overwrite").parquet(f"{dst_dir}/_staging/{name}/{i}")
    for t in extra_tables:
        spark.read.parquet(f"{src_dir}/{t}.parquet").write.mode("overwrite").parquet(f"{dst_dir}/{t}.parquet")
    return [f"{dst_dir}/_staging/{name}/{i}" for i in range(1, parts + 1)]


def publish(pieces, dst_dir, name, upto):
    """Move the first `upto` pieces into the table folder the stream watches."""
    target = f"{dst_dir}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for i, piece in enumerate(pieces[:upto]):
        for f in os.listdir(piece):
            if f.endswith(".parquet") and not os.path.exists(f"{target}/{i}-{f}"):
                os.link(f"{piece}/{f}", f"{target}/{i}-{f}")


@pytest.fixture()
def checkpoint_root(spark, tmp_path):
    sc = spark.sparkContext
    before = sc.getCheckpointDir()
    sc.setCheckpointDir(str(tmp_path / "checkpoints"))
    yield tmp_path
    if before:
        sc.setCheckpointDir(before)


def test_ingest_stream_equals_batch(spark, odd, checkpoint_root):
    dst = str(checkpoint_root / "data")
    pieces = split_table(spark, odd, dst, "raw_messages", "arrived_at", 4, extra_tables=("customer_profiles",))
    publish(pieces, dst, "raw_messages", 2)
    jobs.ingest_readings_stream(spark, dst, max_files_per_trigger=1)
    publish(pieces, dst, "raw_messages", 4)
    got = rows_of(jobs.ingest_readings_stream(spark, dst, max_files_per_trigger=1))
    want = rows_of(jobs.ingest_readings(spark, odd))
    same(got, want)
    from pulsekit.streaming import ingest as ingest_stream

    root = jobs._stream_root(spark, dst, "ingest_readings_stream")
    # Quality batches are split over the pieces, yet plain reads find every row once.
    for table, key in (("readings", ["id"]), ("anomaly_log", ["reading_id"]), ("dead_letters", ["partition", "offset"])):
        stored = spark.read.parquet(f"{root}/tables/{table}")
        key = [c if c in stored.columns else f"original_{c}" for c in key]
        assert 0 < stored.count() == stored.select(*key).distinct().count()
    snaps = ingest_stream.read_snapshots(spark, f"{root}/tables")
    same(rows_of(snaps.select(*jobs.quality_history(spark, odd).columns)), rows_of(jobs.quality_history(spark, odd)))


def test_hourly_stream_equals_batch(spark, odd, checkpoint_root):
    dst = str(checkpoint_root / "data")
    pieces = split_table(spark, odd, dst, "stored_readings", "id", 3)
    publish(pieces, dst, "stored_readings", 1)
    jobs.hourly_stats_stream(spark, dst, max_files_per_trigger=1)
    publish(pieces, dst, "stored_readings", 3)
    got = rows_of(jobs.hourly_stats_stream(spark, dst, max_files_per_trigger=1))
    same(got, rows_of(jobs.hourly_stats(spark, odd)))


def test_land_topic_twice_adds_nothing(spark, odd, checkpoint_root):
    dst = str(checkpoint_root / "data")
    pieces = split_table(spark, odd, dst, "raw_messages", "offset", 2)
    publish(pieces, dst, "raw_messages", 2)
    first = jobs.land_topic(spark, dst).count()
    again = jobs.land_topic(spark, dst).count()
    raw = spark.read.parquet(f"{odd}/raw_messages.parquet")
    assert first == again == raw.select("topic", "partition", "offset").distinct().count()


@pytest.mark.parametrize("newest_first", [False, True])
def test_device_monitor_stream_equals_batch(spark, odd, checkpoint_root, newest_first):
    dst = str(checkpoint_root / "data")
    pieces = split_table(spark, odd, dst, "raw_messages", "arrived_at", 4)
    if newest_first:
        pieces.reverse()
    publish(pieces, dst, "raw_messages", 2)
    jobs.device_monitor_stream(spark, dst, max_files_per_trigger=1)
    publish(pieces, dst, "raw_messages", 4)
    got = rows_of(jobs.device_monitor_stream(spark, dst, max_files_per_trigger=1))
    same(got, rows_of(jobs.device_monitor(spark, odd)))


def test_late_part_of_a_quality_batch_decodes_once_and_lands_in_few_files(spark, checkpoint_root):
    """Two deliveries share a quality batch and one message."""
    from pulsekit.streaming import ingest as ingest_stream

    customers = spark.createDataFrame([("CUST-001",)], "customer_id string")
    values = [payload(timestamp=at(i).isoformat()) for i in range(40)]
    root, every = str(checkpoint_root / "out"), messages(spark, values)
    spread = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ingest_stream.process(every.where("offset <= 20"), 0, customers, root)
        ingest_stream.process(every.where("offset >= 20"), 1, customers, root)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", spread)
    assert sorted(r.offset for r in ingest_stream.read_outcomes(spark, root).collect()) == list(range(40))
    assert [r.batch_size for r in ingest_stream.read_snapshots(spark, root).collect()] == [40]
    landed = spark.read.parquet(f"{root}/landed")
    assert landed.select(F.input_file_name()).distinct().count() == 2
