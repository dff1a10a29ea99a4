"""Quality history: lifetime figures, top failing rules and customers, trend, reports.

Input is the history table, one row per scored batch; copies of a batch row
count once. Rule and customer failures are JSON objects from name to count.
Top lists per period are bounded (row_number <= n per period), which Spark
applies as a per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import half_even_ratio
from ..functions.timecols import DAY, MINUTE, micros, period_end_ts, report_day, report_week_end

DIMENSIONS = ("completeness", "validity", "consistency", "timeliness", "uniqueness", "statistical")


def unique_batches(snapshots: DataFrame) -> DataFrame:
    """One row per batch_id, with the failure maps parsed."""
    return snapshots.dropDuplicates(["batch_id"]).withColumn(
        "rule_map", F.from_json("rule_failures", "map<string,bigint>")
    ).withColumn("customer_map", F.from_json("customer_failures", "map<string,bigint>"))


def lifetime_summary(batches: DataFrame) -> DataFrame:
    """Batches, rows, passed, failed, pass rate and unweighted mean dimension scores."""
    agg = batches.agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("batch_size"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("passed"), F.lit(0)).cast("long").alias("passed"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed"),
        *[F.avg(f"{d}_score").alias(f"_{d}") for d in DIMENSIONS],
    )
    return agg.select(
        "batches", "rows", "passed", "failed",
        F.when(F.col("rows") == 0, F.lit(100.0)).otherwise(F.col("passed") * 100.0 / F.col("rows")).alias("pass_rate"),
        *[F.coalesce(F.col(f"_{d}"), F.lit(100.0)).alias(f"avg_{d}") for d in DIMENSIONS],
    )


def _entries(batches: DataFrame, map_col: str, name: str, keys: list[str]) -> DataFrame:
    return batches.select(*keys, F.explode(map_col).alias(name, "fail_count"))


def top_failing(batches: DataFrame, map_col: str, name: str, n: int = 10) -> DataFrame:
    """Names ranked by summed fail_count over all batches, ties by name; rank 1..n."""
    totals = _entries(batches, map_col, name, []).groupBy(name).agg(F.sum("fail_count").alias("total"))
    w = Window.orderBy(F.col("total").desc(), F.col(name).asc())
    top = totals.orderBy(F.col("total").desc(), F.col(name).asc()).limit(n)
    return top.select(F.row_number().over(w).alias("rank"), name, "total")


def _period_top(batches: DataFrame, map_col: str, period: str, n: int) -> DataFrame:
    """Per period, the top n names by summed count as array<struct<name, count>>."""
    totals = _entries(batches, map_col, "name", [period]).groupBy(period, "name").agg(
        F.sum("fail_count").alias("count"))
    w = Window.partitionBy(period).orderBy(F.col("count").desc(), F.col("name").asc())
    ranked = totals.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.groupBy(period).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rn", "name", "count"))),
                    lambda x: F.struct(x["name"].alias("name"), x["count"].alias("count"))).alias(f"top_{map_col}"))


# Scores are summed exactly as decimals of their shortest text (10 places).
_SCORE_SCALE = 10 ** 10


def _scaled_sum(cond: Column) -> tuple[Column, Column]:
    """Exact sum of overall_score * 10^10 and the count, over rows meeting cond."""
    score = F.col("overall_score").cast("decimal(20,10)")
    return (F.sum(F.when(cond, score)) * F.lit(_SCORE_SCALE)).cast("decimal(38,0)"), F.count_if(cond)


def trend_columns(cur_sum: Column, cur_n: Column, prev_sum: Column, prev_n: Column
                  ) -> tuple[Column, Column, Column, Column]:
    """(current, previous, delta, trend) from exact half-window sums and counts.

    The current half defaults to 100 and the previous half to the current;
    the trend is tested on the exact delta and the numbers are rounded half
    to even at 2 decimals.
    """
    hundred = F.lit(100 * _SCORE_SCALE).cast("decimal(38,0)")
    c_sum = F.when(cur_n > 0, cur_sum).otherwise(hundred)
    c_n = F.when(cur_n > 0, cur_n).otherwise(F.lit(1)).cast("decimal(38,0)")
    p_sum = F.when(prev_n > 0, prev_sum).otherwise(c_sum)
    p_n = F.when(prev_n > 0, prev_n.cast("decimal(38,0)")).otherwise(c_n)
    num = c_sum * p_n - p_sum * c_n
    den = c_n * p_n * F.lit(_SCORE_SCALE)
    trend = (F.when(num > den, F.lit("improving")).when(num < -den, F.lit("degrading"))
             .otherwise(F.lit("stable")))
    return (half_even_ratio(c_sum, c_n * F.lit(_SCORE_SCALE), 2), half_even_ratio(p_sum, p_n * F.lit(_SCORE_SCALE), 2),
            half_even_ratio(num, den, 2), trend)


def trend(batches: DataFrame, as_of: Column, window_minutes: int = 60) -> DataFrame:
    """Mean score of the latest half window against the half before."""
    w = window_minutes * MINUTE
    t, a = micros(F.col("recorded_at")), micros(as_of)
    recent = (t > a - F.lit(w // 2)) & (t <= a)
    older = (t > a - F.lit(w)) & (t <= a - F.lit(w // 2))
    cs, cn = _scaled_sum(recent)
    ps, pn = _scaled_sum(older)
    agg = batches.agg(cs.alias("_cs"), cn.alias("_cn"), ps.alias("_ps"), pn.alias("_pn"))
    cur, prev, delta, tr = trend_columns(F.col("_cs"), F.col("_cn"), F.col("_ps"), F.col("_pn"))
    return agg.select(cur.alias("current_score"), prev.alias("previous_score"), delta.alias("delta"),
                      tr.alias("trend"))


def breaker_trips(batches: DataFrame, as_of: Column, window_minutes: int = 60) -> DataFrame:
    t, a = micros(F.col("recorded_at")), micros(as_of)
    return batches.agg(F.count_if(F.col("circuit_breaker_tripped")
                                  & (t > a - F.lit(window_minutes * MINUTE)) & (t <= a)).alias("trips"))


def period_report(batches: DataFrame, period: Column, period_end: Column, length_us: int,
                  top_n: int) -> DataFrame:
    """Per period: counts, mean score, top rules and customers (with counts), trend.

    `period` labels a batch's period and `period_end` is that period's closing
    instant; the trend compares the period's second half with its first.
    """
    b = batches.withColumn("_period", period).withColumn("_end", micros(period_end))
    half = length_us // 2
    t = micros(F.col("recorded_at"))
    recent = t > F.col("_end") - F.lit(half)
    cs, cn = _scaled_sum(recent)
    ps, pn = _scaled_sum(~recent)
    agg = b.groupBy("_period").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("batch_size").cast("long").alias("rows"),
        F.sum("passed").cast("long").alias("passed"),
        F.sum("failed").cast("long").alias("failed"),
        F.avg("overall_score").alias("avg_score"),
        cs.alias("_cs"), cn.alias("_cn"), ps.alias("_ps"), pn.alias("_pn"),
    )
    _, _, delta, tr = trend_columns(F.col("_cs"), F.col("_cn"), F.col("_ps"), F.col("_pn"))
    agg = agg.select("*", tr.alias("trend"), delta.alias("delta")).drop("_cs", "_cn", "_ps", "_pn")
    rules = _period_top(b, "rule_map", "_period", top_n)
    custs = _period_top(b, "customer_map", "_period", top_n)
    empty = F.array().cast("array<struct<name:string,count:bigint>>")
    out = agg.join(rules, "_period", "left").join(custs, "_period", "left")
    return out.withColumn("top_rule_map", F.coalesce("top_rule_map", empty)).withColumn(
        "top_customer_map", F.coalesce("top_customer_map", empty))


def _names(c: str) -> Column:
    return F.transform(F.col(c), lambda x: x["name"])


def daily_report(batches: DataFrame, top_n: int = 5) -> DataFrame:
    """One row per report day (23:00 to 23:00 UTC, labelled by its end date)."""
    day = report_day(F.col("recorded_at"))
    r = period_report(batches, day, period_end_ts(day), DAY, top_n)
    return r.select(F.col("_period").alias("day"), "batches", "rows", "passed", "failed", "avg_score",
                    _names("top_rule_map").alias("top_rules"), _names("top_customer_map").alias("top_customers"),
                    "trend", "delta", "top_rule_map", "top_customer_map")


def weekly_report(batches: DataFrame, top_n: int = 10) -> DataFrame:
    """One row per week ending Sunday 23:00 UTC, labelled 'Week N' by ISO week."""
    week_end = report_week_end(F.col("recorded_at"))
    r = period_report(batches, week_end, period_end_ts(week_end), 7 * DAY, top_n)
    return r.select(F.concat(F.lit("Week "), F.weekofyear("_period").cast("string")).alias("week"),
                    F.col("_period").alias("week_end"), "batches", "rows", "passed", "failed", "avg_score",
                    _names("top_rule_map").alias("top_rules"), _names("top_customer_map").alias("top_customers"),
                    "trend", "delta")


def _render(c: str) -> Column:
    return F.array_join(F.transform(F.slice(F.col(c), 1, 5),
                                    lambda x: F.format_string("%s (%d)", x["name"], x["count"])), ", ")


def report_severity(daily: DataFrame) -> DataFrame:
    """Grade each daily report and render its top five rules and customers as text."""
    sev = F.when(F.col("avg_score") < 80, F.lit("critical")).when(F.col("avg_score") < 90, F.lit("warning")).otherwise(
        F.lit("info"))
    return daily.select("day", sev.alias("severity"), (sev == "critical").alias("degradation_notice"),
                        _render("top_rule_map").alias("top_rules_text"),
                        _render("top_customer_map").alias("top_customers_text"))


def status_report(batches: DataFrame, as_of: Column, top_n: int = 5) -> DataFrame:
    """Current status in one row: lifetime figures, top lists and the last hour's trend."""
    upto = batches.where(F.col("recorded_at") <= as_of)
    life = lifetime_summary(upto)
    rules = top_failing(upto, "rule_map", "name", top_n)
    custs = top_failing(upto, "customer_map", "name", top_n)
    rules_list = rules.select(F.transform(F.sort_array(F.collect_list(F.struct("rank", "name"))),
                                          lambda x: x["name"]).alias("top_rules")).scalar()
    custs_list = custs.select(F.transform(F.sort_array(F.collect_list(F.struct("rank", "name"))),
                                          lambda x: x["name"]).alias("top_customers")).scalar()
    tr = trend(batches, as_of, 60)
    return life.select("batches", "rows", "passed", "failed", "pass_rate",
                       rules_list.alias("top_rules"), custs_list.alias("top_customers"),
                       tr.select("trend").scalar().alias("trend"),
                       tr.select("current_score").scalar().alias("current_score"),
                       tr.select("delta").scalar().alias("delta"))
