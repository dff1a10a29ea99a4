"""The cooldown against a plain loop, and the monitor in runs against one run over everything."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pulsekit.plans import jobs, monitor_runs

SEC = 1_000_000


def test_runs_add_up_to_one(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_messages.parquet")
    low, high = raw.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    out = str(tmp_path)
    cuts = [low + (high - low) * share for share in (0.31, 0.3101, 0.7)]
    for run, cut in enumerate([*cuts, None], 1):
        monitor_runs.continue_monitor(raw if cut is None else raw.where(F.col("arrived_at") <= F.lit(cut)), out, run, cut)
    monitor_runs.continue_monitor(raw, out, 4)  # repeating a run changes nothing
    got = spark.read.parquet(f"{out}/alerts").drop("run")
    key = lambda df: sorted(map(tuple, df.collect()))
    assert key(got) == key(jobs.device_monitor(spark, odd))
    monitor_runs.continue_monitor(raw, out, 5)  # nothing new has arrived
    assert spark.read.parquet(f"{out}/alerts").count() == got.count()
    state = spark.read.parquet(f"{out}/state_readings").where("run = 5")
    assert state.groupBy("customer_id").count().count() == jobs.device_status(spark, odd).count()
