"""Alert rules with hold times, and the routing of fired alerts into notifications.

A rule is a condition over a series; it fires once the condition has held
without a break for the rule's hold time, and resolves at the first
evaluation where it no longer holds. Evaluations happen on a fixed grid
(every 15 s by default). Conditions come in two shapes:

- sampled: a boolean per series sample (gauges, batch scores, windowed
  counts at bucket ends);
- intervals: spans during which the condition holds (a device silent for
  more than 30 s, too many spikes within five minutes, a recent breaker
  trip). Episodes of intervals are derived arithmetically on the grid, so no
  per-device grid of points is ever generated.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import SECOND, from_micros
from .cooldown import edges, whole_groups

EVAL_STEP_S = 15
EPISODE_COLUMNS = ("alert_name", "subject", "started_at", "fired_at", "resolved_at", "severity")


def sampled_episodes(samples: DataFrame) -> DataFrame:
    """Fired episodes from samples (alert_name, subject, _t, _on, _hold, severity).

    An episode starts at a sample where the condition holds after one where
    it did not, ends at the next sample where it does not hold (null while
    it still holds), and fires when it lasted at least the hold time.
    """
    keys = ["alert_name", "subject"]
    w = Window.partitionBy(*keys).orderBy("_t")
    df = samples.withColumn("_prev_on", F.lag("_on").over(w)).withColumn("_next_t", F.lead("_t").over(w))
    df = df.withColumn("_start", F.col("_on") & ~F.coalesce("_prev_on", F.lit(False)))
    df = df.withColumn("_ep", F.sum(F.col("_start").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    eps = df.where("_on").groupBy(*keys, "_ep", "severity", "_hold").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_last"), F.max_by("_next_t", "_t").alias("_end"))
    fired = eps.where(F.coalesce("_end", "_last") - F.col("_s") >= F.col("_hold"))
    return fired.select("alert_name", "subject", from_micros(F.col("_s")).alias("started_at"),
                        from_micros(F.col("_s") + F.col("_hold")).alias("fired_at"),
                        from_micros(F.col("_end")).alias("resolved_at"), "severity")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Union of overlapping intervals (alert_name, subject, _a, _b) per series; _b null means open."""
    keys = ["alert_name", "subject"]
    w = Window.partitionBy(*keys).orderBy("_a", "_b")
    far = F.lit(2 ** 62)
    reach = F.max(F.coalesce("_b", far)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = intervals.withColumn("_new", reach.isNull() | (F.col("_a") > reach))
    df = df.withColumn("_g", F.sum(F.col("_new").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = df.groupBy(*keys, "_g", "_hold", "severity").agg(
        F.min("_a").alias("_a"), F.max(F.coalesce("_b", far)).alias("_b"))
    return merged.withColumn("_b", F.when(F.col("_b") == far, F.lit(None)).otherwise(F.col("_b")))


def interval_episodes(intervals: DataFrame, as_of_us: Column, step_s: int = EVAL_STEP_S) -> DataFrame:
    """Fired episodes of conditions given as intervals (_a, _b), evaluated on a step grid.

    The episode starts at the first evaluation strictly after _a and ends at
    the first evaluation at or after _b (null when _b is open or beyond as_of).
    """
    step = step_s * SECOND
    merged = merge_intervals(intervals)
    start = (F.floor(F.col("_a") / F.lit(step)).cast("long") + 1) * F.lit(step)
    end = -F.floor(-F.col("_b") / F.lit(step)).cast("long") * F.lit(step)
    last_eval = F.floor(as_of_us / F.lit(step)).cast("long") * F.lit(step)
    df = merged.select("*", start.alias("_s"), F.when(end <= as_of_us, end).alias("_e"))
    df = df.where(F.col("_s") < F.coalesce("_e", last_eval + F.lit(1)))
    fired = df.where(F.coalesce("_e", last_eval) - F.col("_s") >= F.col("_hold"))
    return fired.select("alert_name", "subject", from_micros(F.col("_s")).alias("started_at"),
                        from_micros(F.col("_s") + F.col("_hold")).alias("fired_at"),
                        from_micros(F.col("_e")).alias("resolved_at"), "severity")


def rule_columns(name: str, hold_s: int, severity: str) -> list[Column]:
    return [F.lit(name).alias("alert_name"), F.lit(hold_s * SECOND).alias("_hold"), F.lit(severity).alias("severity")]


# Routes of fired alerts: receiver, wait before a group's first notice, repeat interval (seconds).
DEFAULT_ROUTE = ("default", 30, 4 * 3600)
CRITICAL_ROUTE = ("critical", 10, 3600)
GROUP_INTERVAL_S = 300
# Rules whose subject is a device, for spikes with the direction behind it; others are grouped by name alone.
DEVICE_ALERTS = ("HeartbeatDeviceDelayed", "HeartbeatDeviceFailed", "HeartbeatSuddenSpike")
STRETCH = ["alert_name", "customer_id", "severity", "_stretch"]
NOTICE = ("alert_name string, customer_id string, severity string, receiver string, notify_at long, kind string, "
          "firing array<string>, resolved array<string>")


def group_timeline(alerts: list[tuple[int, int | None, str]], wait: int, repeat: int, interval: int, until: int):
    """Notices (time, kind, firing, resolved) of one group from its alerts (fired, resolved or None, subject), sorted by time.

    A group opens with an alert and sends its first notice after `wait`; from
    then on it looks at its alerts once an interval. It sends a notice when an
    alert joined or was resolved, or when the last notice is `repeat` old, and
    closes once nothing fires. Quiet intervals are skipped at once.
    """
    at = 0
    while at < len(alerts):
        tick, sent, told, live = alerts[at][0] + wait, set(), None, set()
        while tick <= until:
            while at < len(alerts) and alerts[at][0] <= tick:
                live.add(at)
                at += 1
            firing = {k for k in live if alerts[k][1] is None or alerts[k][1] > tick}
            joined, gone = firing - sent, sent - firing
            if joined or gone or firing and tick >= told + repeat:
                kind = "firing" if joined else "resolved" if gone else "repeat"
                yield tick, kind, *(sorted({alerts[k][2] for k in some}) for some in (firing, gone))
                told = tick
            sent, live = firing, set(firing)
            if not firing:
                break
            due = [told + repeat, *(alerts[k][1] for k in firing if alerts[k][1] is not None)] + (
                [alerts[at][0]] if at < len(alerts) else [])
            tick += max(1, -((tick - min(due)) // interval)) * interval
        else:
            return


def timelines(frames):
    """The notices of every stretch, from alerts sorted by stretch, time and subject."""
    for pdf in whole_groups(frames, STRETCH):
        starts, notices = edges(pdf, STRETCH), []
        fired, subjects = pdf["_a"].tolist(), pdf["subject"].tolist()
        ends = [None if pd.isna(b) else int(b) for b in pdf["_b"]]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            name, customer, severity, until = pdf.loc[a, ["alert_name", "customer_id", "severity", "_until"]]
            receiver, wait, repeat = CRITICAL_ROUTE if severity == "critical" else DEFAULT_ROUTE
            found = list(zip(fired[a:b], ends[a:b], subjects[a:b], strict=True))
            notices += [(name, customer, severity, receiver, *n) for n in group_timeline(
                found, wait * SECOND, repeat * SECOND, GROUP_INTERVAL_S * SECOND, int(until))]
        yield pd.DataFrame(notices, columns=[
            "alert_name", "customer_id", "severity", "receiver", "notify_at", "kind", "firing", "resolved"])


def notifications(episodes: DataFrame, as_of: Column) -> DataFrame:
    """Notices for fired episodes, grouped by alert name and device.

    Critical alerts go to the critical receiver (wait 10 s, repeat hourly),
    others to the default one (wait 30 s, repeat every 4 h); see
    `group_timeline`. Returns alert_name, customer_id (empty for alerts that
    belong to no device), severity, receiver, notify_at, kind, and the subjects
    that fire and that were resolved since the last notice.

    A group is worked through in stretches: after a pause of more than its wait
    and one interval without any alert it has closed and starts anew.
    """
    device = F.when(F.col("alert_name").isin(*DEVICE_ALERTS), F.regexp_replace("subject", "/(up|down)$", "")).otherwise(F.lit(""))
    alerts = episodes.select("alert_name", device.alias("customer_id"), "severity", "subject", F.unix_micros("fired_at").alias("_a"),
                             F.unix_micros("resolved_at").alias("_b"), F.unix_micros(as_of).alias("_until"))
    group = Window.partitionBy("alert_name", "customer_id", "severity").orderBy("_a", "subject")
    reach = F.max(F.coalesce("_b", F.lit(2 ** 62))).over(group.rowsBetween(Window.unboundedPreceding, -1))
    pause = (GROUP_INTERVAL_S + max(DEFAULT_ROUTE[1], CRITICAL_ROUTE[1])) * SECOND
    opens = F.coalesce(F.col("_a") > reach + F.lit(pause), F.lit(True)).cast("long")
    stretches = alerts.withColumn("_open", opens).withColumn("_stretch", F.sum("_open").over(group))

    parts = int(episodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stretches.repartition(parts, *STRETCH).sortWithinPartitions(*STRETCH, "_a", "subject")
    sent = ordered.mapInPandas(timelines, NOTICE)
    return sent.withColumn("notify_at", from_micros(F.col("notify_at")))
