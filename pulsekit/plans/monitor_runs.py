"""The device monitor in runs: each one continues from the state that the last one left.

A run reads the messages that arrived since the last run and writes its alerts
and a new state below one folder. The state is small: for every device its last
reading and those of the last ten minutes, and the alerts that still hold
others back. Runs are numbered; repeating a run replaces its own results, and
the runs together emit exactly what one run over all messages would.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import SECOND, micros
from ..operators import decode, detect
from ..operators.detect import DEFAULT_MONITOR, MonitorParams
from ..session import cut_lineage
from ..sources import sinks

READINGS = "customer_id string, partition int, offset long, heart_rate long, _t long"
EMITTED = "alert_type string, customer_id string, _at long"
RUNS = "until long"


def _earlier(spark: SparkSession, out_dir: str, name: str, schema: str, run: int) -> DataFrame:
    """What the last run before this one left in a state table; empty before the first run."""
    empty = spark.createDataFrame([], schema)
    path = f"{out_dir}/{name}"
    try:
        table = spark.read.schema(f"{schema}, {sinks.RUN_COLUMN} string").parquet(path)
    except Exception as error:  # a table that no run has written yet
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return empty
    number = F.col(sinks.RUN_COLUMN).cast("long")
    last = table.where(number < run).agg(F.max(number)).first()[0]
    return empty if last is None else table.where(number == last).drop(sinks.RUN_COLUMN)


def continue_monitor(messages: DataFrame, out_dir: str, run: int, as_of=None, params: MonitorParams = DEFAULT_MONITOR) -> DataFrame:
    """Watch the messages that arrived since the run before, write alerts and state as run `run`, and return its alerts.

    `messages` may hold older messages too; those up to the last run's end are
    passed over. Silences are judged up to as_of, by default the newest arrival.
    """
    spark = messages.sparkSession
    since = _earlier(spark, out_dir, "runs", RUNS, run).agg(F.max("until")).first()[0]
    new = messages if since is None else messages.where(micros(F.col("arrived_at")) > F.lit(since))
    if as_of is None:
        until = new.agg(F.max(micros(F.col("arrived_at")))).first()[0]
    else:
        until = spark.range(1).select(micros(F.lit(as_of).cast("timestamp"))).first()[0]
    until = until if until is not None else since or 0
    decoded = decode.decode_readings(new.where(micros(F.col("arrived_at")) <= F.lit(until))).select(
        "partition", "offset", "decoded", "customer_id", "heart_rate", "arrived_at")
    kept = _earlier(spark, out_dir, "state_readings", READINGS, run)
    columns = kept.columns
    readings = cut_lineage(detect.device_readings(decode.unique_messages(decoded)).select(*columns).unionByName(kept))

    end = F.lit(until)
    found = detect.candidates(detect.with_neighbours(readings, params), readings, end, params)
    if since is not None:
        found = found.where(F.col("_at") > F.lit(since))
    held = _earlier(spark, out_dir, "state_alerts", EMITTED, run)
    wait = params.cooldown_s * SECOND
    # Whatever an alert of an earlier run still holds back cannot be emitted; the rest decides among itself.
    free = found.join(held.withColumnRenamed("_at", "_last"), ["alert_type", "customer_id"], "left").where(
        F.col("_last").isNull() | (F.col("_at") >= F.col("_last") + F.lit(wait))).drop("_last")
    decisions = cut_lineage(detect.cooldown(cut_lineage(free), params).where("emitted"))

    label = str(run)
    sinks.replace_run(detect.alert_feed(decisions), f"{out_dir}/alerts", label)
    recent = F.col("_t") > end - F.lit(params.sustained_window_s * SECOND)
    last = readings.groupBy("customer_id").agg(F.max(F.struct("_t", "partition", "offset", "heart_rate")).alias("_r")).select(
        "customer_id", "_r.partition", "_r.offset", "_r.heart_rate", "_r._t")
    sinks.replace_run(readings.where(recent).unionByName(last).dropDuplicates(["partition", "offset"]), f"{out_dir}/state_readings", label)
    alerts = decisions.select("alert_type", "customer_id", "_at").unionByName(held)
    sinks.replace_run(alerts.groupBy("alert_type", "customer_id").agg(F.max("_at").alias("_at")).where(
        F.col("_at") > end - F.lit(wait)), f"{out_dir}/state_alerts", label)
    sinks.replace_run(spark.range(1).select(end.cast("long").alias("until")), f"{out_dir}/runs", label)
    return detect.alert_feed(decisions)
