"""Period reports of the ingest: readings, outcomes, latency, device failures.

Reports are aggregates over the message outcome table, so any past period
can be recomputed. Periods close at 23:00 UTC: a day is labelled by the date
of its end, a week ends on Sunday, a month ends on day 1 of the next month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import micros, period_end_ts, report_day, report_month_start, report_week_end


def _figures(outcomes: DataFrame, period: Column, failures: DataFrame, failure_period: Column) -> DataFrame:
    stored = F.col("outcome") == "stored"
    latency_us = micros(F.col("arrived_at")) - micros(F.col("event_ts"))
    agg = outcomes.groupBy(period.alias("_period")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(stored).alias("stored"),
        F.count_if(F.col("outcome") == "dead_lettered").alias("dead_letters"),
        F.count_if(stored & F.col("is_anomaly")).alias("anomalies"),
        F.avg(F.when(stored, latency_us)).alias("_lat"),
    )
    fails = failures.groupBy(failure_period.alias("_period")).agg(F.count(F.lit(1)).alias("_failures"))
    out = agg.join(fails, "_period", "left")
    return out.select(
        "_period", "readings", "stored", "dead_letters", "anomalies",
        F.when(F.col("readings") == 0, F.lit(100.0)).otherwise(F.col("stored") * 100.0 / F.col("readings")).alias(
            "valid_pct"),
        F.coalesce(F.col("_lat") / F.lit(1000.0), F.lit(0.0)).alias("avg_latency_ms"),
        F.coalesce("_failures", F.lit(0).cast("long")).alias("device_failures"),
    )


_FIGURES = ("readings", "stored", "dead_letters", "anomalies", "valid_pct", "avg_latency_ms", "device_failures")


def daily_report(outcomes: DataFrame, failures: DataFrame) -> DataFrame:
    """Per report day; outcomes are placed by arrived_at, failures by failed_at."""
    r = _figures(outcomes, report_day(F.col("arrived_at")), failures, report_day(F.col("failed_at")))
    return r.select(F.col("_period").alias("day"), *_FIGURES)


def weekly_report(outcomes: DataFrame, failures: DataFrame) -> DataFrame:
    r = _figures(outcomes, report_week_end(F.col("arrived_at")), failures, report_week_end(F.col("failed_at")))
    return r.select(F.col("_period").alias("week_end"),
                    F.concat(F.lit("Week "), F.weekofyear("_period").cast("string")).alias("week"), *_FIGURES)


def monthly_report(outcomes: DataFrame, failures: DataFrame) -> DataFrame:
    """Per report month with anomaly rate and a grade on the valid share."""
    r = _figures(outcomes, report_month_start(F.col("arrived_at")), failures, report_month_start(F.col("failed_at")))
    grade = F.when(F.col("valid_pct") >= 95, F.lit("green")).when(F.col("valid_pct") >= 80, F.lit("amber")).otherwise(
        F.lit("red"))
    return r.select(
        F.date_format(F.col("_period"), "MMMM yyyy").alias("month"), *_FIGURES,
        F.when(F.col("readings") == 0, F.lit(0.0)).otherwise(F.col("anomalies") * 100.0 / F.col("readings")).alias(
            "anomaly_rate"),
        grade.alias("grade"),
    )


def period_to_date(outcomes: DataFrame, as_of: Column) -> DataFrame:
    """Readings and anomalies so far in the open day, week and month containing as_of."""
    day = report_day(as_of)
    starts = {
        "day": period_end_ts(F.date_sub(day, 1)),
        "week": period_end_ts(F.date_sub(report_week_end(as_of), 7)),
        "month": period_end_ts(report_month_start(as_of)),
    }
    t = micros(F.col("arrived_at"))
    a = micros(as_of)
    stored_anomaly = (F.col("outcome") == "stored") & F.col("is_anomaly")
    aggs = []
    for kind, start in starts.items():
        inside = (t > micros(start)) & (t <= a)
        aggs += [F.count_if(inside).alias(f"_{kind}_n"), F.count_if(inside & stored_anomaly).alias(f"_{kind}_a")]
    wide = outcomes.agg(*aggs)
    rows = [F.struct(F.lit(k).alias("period"), starts[k].alias("period_start"),
                     F.col(f"_{k}_n").alias("readings"), F.col(f"_{k}_a").alias("anomalies")) for k in starts]
    return wide.select(F.inline(F.array(*rows)))
