"""Data quality rules, per-row failures, per-batch results and scores.

Rules are declared as data: a name, a dimension, a severity, whether a
failure may be retried, and a Column predicate (row rules) or an aggregate
verdict (batch rules). Every row rule becomes one boolean column, so all
rules of a batch are counted in a single aggregation pass. Arrays of failed
rule names are built only as one projection per row.

A batch is the decoded messages of one topic partition with equal
floor(offset / batch_size); the batch key is caller-visible, so scores never
depend on how the work was split into tasks or micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.isotime import parse_iso

BATCH_SIZE = 50
BATCH_KEYS = ("partition", "batch")

# Dimension weights of the overall score.
DIMENSION_WEIGHTS = {
    "completeness": 0.25,
    "validity": 0.25,
    "consistency": 0.15,
    "timeliness": 0.15,
    "uniqueness": 0.10,
    "statistical": 0.10,
}


@dataclass(frozen=True)
class QualityParams:
    """Rule thresholds; the defaults are the fleet's."""

    low: int = 50
    high: int = 150
    min_rate: int = 20
    max_rate: int = 300
    id_pattern: str = r"^CUST-[0-9]{3}\z"
    future_tolerance_s: int = 30
    max_age_s: int = 300
    mean_low: float = 40.0
    mean_high: float = 160.0
    max_stddev: float = 60.0
    max_anomaly_share: float = 0.30
    breaker_share: float = 0.5


DEFAULT_PARAMS = QualityParams()


@dataclass(frozen=True)
class RowRule:
    name: str
    dimension: str
    severity: str  # "critical" or "warning"
    retryable: bool
    fails: Callable[[QualityParams], Column]


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def _p(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False))


def _column(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


_flag, _type, _rate = _column("is_anomaly"), _column("anomaly_type"), _column("heart_rate")
_cid, _ts_text, _event = _column("customer_id"), _column("timestamp"), _column("_event_ts")
_clock = _column("_clock")

# The fourteen row rules in output order.
ROW_RULES: tuple[RowRule, ...] = (
    RowRule("anomaly_flag_type_agreement", "consistency", "warning", True,
            lambda p: _flag().eqNullSafe(True) & _type().isNull()),
    RowRule("normal_flag_type_agreement", "consistency", "warning", True,
            lambda p: _flag().eqNullSafe(False) & _type().isNotNull()),
    RowRule("anomaly_type_threshold_consistency", "consistency", "warning", True,
            lambda p: _flag().eqNullSafe(True) & (
                ((_rate() < p.low) & ~_type().eqNullSafe("LOW"))
                | ((_rate() > p.high) & ~_type().eqNullSafe("HIGH")))),
    RowRule("timestamp_not_future", "timeliness", "critical", False,
            lambda p: F.unix_micros(_event()) > F.unix_micros(_clock()) + p.future_tolerance_s * 1_000_000),
    RowRule("timestamp_not_stale", "timeliness", "warning", False,
            lambda p: F.unix_micros(_event()) < F.unix_micros(_clock()) - p.max_age_s * 1_000_000),
    RowRule("customer_id_not_null", "completeness", "critical", False, lambda p: _empty(_cid())),
    RowRule("heart_rate_not_null", "completeness", "critical", False, lambda p: _rate().isNull()),
    RowRule("timestamp_not_null", "completeness", "critical", False, lambda p: _empty(_ts_text())),
    RowRule("customer_id_format", "validity", "critical", False,
            lambda p: _cid().isNotNull() & ~_cid().rlike(p.id_pattern)),
    RowRule("heart_rate_in_range", "validity", "critical", False,
            lambda p: _rate().isNotNull() & ~_rate().between(p.min_rate, p.max_rate)),
    RowRule("anomaly_type_valid_set", "validity", "warning", False,
            lambda p: _type().isNotNull() & ~_type().isin("HIGH", "LOW")),
    RowRule("is_anomaly_is_boolean", "validity", "warning", False, lambda p: _flag().isNull()),
    RowRule("timestamp_parseable", "validity", "critical", False,
            lambda p: _ts_text().isNotNull() & _event().isNull()),
    RowRule("no_exact_duplicates", "uniqueness", "warning", False,
            lambda p: F.col("_dup_rank") > 1),
)

# Batch rules: (name, dimension). Their verdicts are computed in batch_rule_results.
BATCH_RULES = (
    ("heart_rate_mean_in_range", "statistical"),
    ("heart_rate_stdev_bounded", "statistical"),
    ("anomaly_rate_bounded", "statistical"),
)

# Rules of the full profile only (not scored by default): (name, dimension).
FULL_PROFILE_RULES = (
    ("required_columns_exist", "completeness"),
    ("heart_rate_is_integer", "validity"),
    ("heart_rate_no_excessive_nulls", "statistical"),
)
READING_FIELDS = ("customer_id", "heart_rate", "timestamp", "is_anomaly", "anomaly_type")

RULE_DIMENSIONS = {r.name: r.dimension for r in ROW_RULES} | dict(BATCH_RULES) | dict(FULL_PROFILE_RULES)


def rule_table(spark) -> DataFrame:
    """The rule catalogue as a small DataFrame (rule_name, dimension, severity, retryable)."""
    rows = [(r.name, r.dimension, r.severity, r.retryable) for r in ROW_RULES]
    rows += [(n, d, "warning", False) for n, d in BATCH_RULES]
    return spark.createDataFrame(rows, "rule_name string, dimension string, severity string, retryable boolean")


def _col_name(rule: RowRule) -> str:
    return f"_fail_{rule.name}"


def with_batches(messages: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add batch = floor(offset / batch_size) and co-locate each batch in one task.

    One hash exchange on (partition, batch) serves the copy removal, the
    duplicate rule and every batch aggregate downstream. Batches are small
    and many, so no key is hot even when one device sends a third of all rows.
    """
    with_batch = messages.withColumn("batch", F.floor(F.col("offset") / F.lit(batch_size)).cast("long"))
    return with_batch.repartition(*BATCH_KEYS).dropDuplicates(["partition", "batch", "offset"])


def with_rule_flags(decoded: DataFrame, params: QualityParams = DEFAULT_PARAMS,
                    clock_col: str = "arrived_at") -> DataFrame:
    """Add one boolean column per row rule, plus failed_rules, severity and retryable.

    Input: decoded readings (decoded true) with partition, batch, offset,
    the reading columns and the clock column the time rules compare with.
    """
    dup_window = Window.partitionBy("partition", "batch", "customer_id", "timestamp", "heart_rate").orderBy("offset")
    event = F.col("event_ts") if "event_ts" in decoded.columns else parse_iso(F.col("timestamp"))
    df = (
        decoded.withColumn("_event_ts", event)
        .withColumn("_clock", F.col(clock_col))
        .withColumn("_dup_rank", F.row_number().over(dup_window))
    )
    for rule in ROW_RULES:
        df = df.withColumn(_col_name(rule), _p(rule.fails(params)))
    names = F.array_compact(F.array(*[
        F.when(F.col(_col_name(r)), F.lit(r.name)) for r in ROW_RULES
    ]))
    any_critical = F.lit(False)
    any_fail = F.lit(False)
    all_retryable = F.lit(True)
    for r in ROW_RULES:
        c = F.col(_col_name(r))
        any_fail = any_fail | c
        if r.severity == "critical":
            any_critical = any_critical | c
        if not r.retryable:
            all_retryable = all_retryable & ~c
    return (
        df.withColumn("failed_rules", names)
        .withColumn("severity", F.when(any_critical, F.lit("critical")).when(any_fail, F.lit("warning")))
        .withColumn("retryable", any_fail & all_retryable)
        .drop("_event_ts", "_clock", "_dup_rank")
    )


def rule_flag_columns() -> list[str]:
    return [_col_name(r) for r in ROW_RULES]


def batch_aggregates() -> list[Column]:
    aggs = [
        F.count(F.lit(1)).alias("batch_size"),
        F.avg("heart_rate").alias("_mean"),
        F.stddev_samp("heart_rate").alias("_stddev"),
        F.count("heart_rate").alias("_rates"),
        F.count_if(F.col("is_anomaly").eqNullSafe(True)).alias("_flagged"),
        F.count_if(F.col("severity") == "critical").alias("critical_rows"),
        F.count_if((F.size("failed_rules") > 0) & ~F.col("retryable")).alias("quarantined"),
    ]
    return aggs + [F.count_if(F.col(_col_name(r))).alias(f"_n_{r.name}") for r in ROW_RULES]


def batch_counts(flagged: DataFrame) -> DataFrame:
    """One row per batch with the counts every batch-level output needs."""
    return flagged.groupBy(*BATCH_KEYS).agg(*batch_aggregates())


def rule_results(counts: DataFrame, params: QualityParams = DEFAULT_PARAMS, full_profile: bool = False,
                 columns: tuple[str, ...] = READING_FIELDS, min_rate_share: float = 0.95) -> DataFrame:
    """Per batch and rule: total_rows, pass_count, fail_count, passed, dimension.

    full_profile adds three rules: every reading field is present among
    `columns`, every rate is integral (always true once decoded), and at
    least min_rate_share of the rows carry a rate.
    """
    total = F.col("batch_size")
    entries = []
    if full_profile:
        missing = [c for c in READING_FIELDS if c not in columns]
        present = F.lit(not missing)
        nulls_fail = F.col("_rates") < total * F.lit(min_rate_share)
        for (name, dim), failed in zip(FULL_PROFILE_RULES, (~present, F.lit(False), nulls_fail)):
            fail_count = F.when(failed, total).otherwise(F.lit(0).cast("long"))
            entries.append(F.struct(F.lit(name).alias("rule_name"), F.lit(dim).alias("dimension"),
                                    (total - fail_count).alias("pass_count"), fail_count.alias("fail_count"),
                                    (~failed).alias("passed")))
    for r in ROW_RULES:
        fail = F.col(f"_n_{r.name}")
        entries.append(F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.dimension).alias("dimension"),
                                (total - fail).alias("pass_count"), fail.alias("fail_count"),
                                (fail == 0).alias("passed")))
    mean_fail = F.coalesce((F.col("_mean") < params.mean_low) | (F.col("_mean") > params.mean_high), F.lit(False))
    std_fail = F.coalesce(F.col("_stddev") > params.max_stddev, F.lit(False))
    rate_fail = F.col("_flagged") > F.col("batch_size") * F.lit(params.max_anomaly_share)
    for (name, dim), failed, counts_fail in (
        (BATCH_RULES[0], mean_fail, False),
        (BATCH_RULES[1], std_fail, False),
        (BATCH_RULES[2], rate_fail, True),
    ):
        fail_count = F.when(failed, total).otherwise(F.lit(0).cast("long")) if counts_fail else F.lit(0).cast("long")
        entries.append(F.struct(F.lit(name).alias("rule_name"), F.lit(dim).alias("dimension"),
                                (total - fail_count).alias("pass_count"), fail_count.alias("fail_count"),
                                (~failed).alias("passed")))
    return counts.select(*BATCH_KEYS, total.alias("total_rows"),
                         F.inline(F.array(*entries))).select(
        *BATCH_KEYS, "rule_name", "dimension", "total_rows", "pass_count", "fail_count", "passed")


def score_columns(params: QualityParams) -> dict[str, Column]:
    """Dimension scores and the weighted overall score over batch_counts columns."""
    total = F.col("batch_size")
    per_dim: dict[str, list[tuple[Column, Column]]] = {d: [] for d in DIMENSION_WEIGHTS}
    for r in ROW_RULES:
        per_dim[r.dimension].append((total - F.col(f"_n_{r.name}"), total))
    rate_fail = F.col("_flagged") > total * F.lit(params.max_anomaly_share)
    per_dim["statistical"] += [(total, total), (total, total),
                               (F.when(rate_fail, F.lit(0)).otherwise(total), total)]
    scores = {}
    for dim, parts in per_dim.items():
        num = sum((p for p, _ in parts[1:]), parts[0][0])
        den = sum((t for _, t in parts[1:]), parts[0][1])
        scores[dim] = F.when(den == 0, F.lit(100.0)).otherwise(num.cast("double") * 100.0 / den.cast("double"))
    overall = None
    for dim, w in DIMENSION_WEIGHTS.items():
        term = F.lit(w) * scores[dim]
        overall = term if overall is None else overall + term
    scores["overall"] = overall
    return scores


def batch_scores(counts: DataFrame, params: QualityParams = DEFAULT_PARAMS) -> DataFrame:
    """Dimension scores, weighted overall score and circuit breaker per batch.

    A dimension's score is 100 * sum(pass) / sum(total) over its rules; batch
    rules R17/R18 always count as passing rows, so the statistical score is
    100 or 200/3.
    """
    scores = score_columns(params)
    return counts.select(
        *BATCH_KEYS, "batch_size",
        *[scores[d].alias(d) for d in DIMENSION_WEIGHTS],
        scores["overall"].alias("overall_score"),
        "critical_rows",
        (F.col("critical_rows").cast("double") / F.col("batch_size") >= params.breaker_share).alias(
            "circuit_breaker_tripped"),
    )


def gate(flagged: DataFrame) -> DataFrame:
    """gate 'dead_letter' with reason 'dq_validation: <rules>' for critical rows, else 'pass'."""
    critical = F.col("severity") == "critical"
    return flagged.withColumn("gate", F.when(critical, F.lit("dead_letter")).otherwise(F.lit("pass"))).withColumn(
        "reason", F.when(critical, F.concat(F.lit("dq_validation: "), F.array_join("failed_rules", ", ")))
    )


def failure_counts(flagged: DataFrame) -> DataFrame:
    """Per batch: passed, failed, quarantined and critical rows per failed dimension."""
    dims = list(DIMENSION_WEIGHTS)
    dim_of = {d: [r for r in ROW_RULES if r.dimension == d] for d in dims}
    crit = F.col("severity") == "critical"
    aggs = [
        F.count_if(~crit | F.col("severity").isNull()).alias("passed"),
        F.count_if(crit).alias("failed"),
        F.count_if((F.size("failed_rules") > 0) & ~F.col("retryable")).alias("quarantined"),
    ]
    for d in dims:
        rules = dim_of[d]
        if not rules:
            continue
        hit = F.lit(False)
        for r in rules:
            hit = hit | F.col(_col_name(r))
        aggs.append(F.count_if(crit & hit).alias(f"_crit_{d}"))
    counts = flagged.groupBy(*BATCH_KEYS).agg(*aggs)
    listed = F.array_compact(F.array(*[
        F.when(F.col(f"_crit_{d}") > 0, F.format_string(f"{d}=%d", F.col(f"_crit_{d}")))
        for d in sorted(dims) if dim_of[d]
    ]))
    return counts.select(*BATCH_KEYS, "passed", "failed", "quarantined", listed.alias("critical_by_dimension"))


def history_rows(flagged: DataFrame, params: QualityParams = DEFAULT_PARAMS) -> DataFrame:
    """One quality history row per batch: sizes, score, breaker, rule and customer failures.

    rule_failures lists 'rule=count' for rules with failures; customer_failures
    lists 'customer_id=count' of critical rows (null id as empty text). Both
    sorted. Everything comes from one aggregation per batch: the critical
    customer ids of a batch (at most one per row of the batch) are collected
    and counted inside the row.
    """
    crit_ids = F.collect_list(F.when(F.col("severity") == "critical", F.coalesce(F.col("customer_id"), F.lit(""))))
    counts = flagged.groupBy(*BATCH_KEYS).agg(*batch_aggregates(), crit_ids.alias("_crit_ids"))
    scores = score_columns(params)
    fails = [F.when(F.col(f"_n_{r.name}") > 0, F.format_string(f"{r.name}=%d", F.col(f"_n_{r.name}")))
             for r in ROW_RULES]
    rate_fail = F.col("_flagged") > F.col("batch_size") * F.lit(params.max_anomaly_share)
    fails.append(F.when(rate_fail, F.format_string("anomaly_rate_bounded=%d", F.col("batch_size"))))
    ids = F.array_distinct(F.col("_crit_ids"))
    per_customer = F.transform(ids, lambda c: F.format_string(
        "%s=%d", c, F.size(F.filter(F.col("_crit_ids"), lambda x: x == c))))
    return counts.select(
        *BATCH_KEYS, "batch_size",
        (F.col("batch_size") - F.col("critical_rows")).alias("passed"),
        F.col("critical_rows").alias("failed"),
        scores["overall"].alias("overall_score"),
        (F.col("critical_rows").cast("double") / F.col("batch_size") >= params.breaker_share).alias(
            "circuit_breaker_tripped"),
        F.array_sort(F.array_compact(F.array(*fails))).alias("rule_failures"),
        F.array_sort(per_customer).alias("customer_failures"),
    )


def dimension_rates(flagged: DataFrame, window_s: int = 300, time_col: str = "arrived_at") -> DataFrame:
    """Rule failures and dead-lettered rows per quality dimension and arrival window."""
    dims = sorted({r.dimension for r in ROW_RULES})
    step = window_s * 1_000_000
    win = F.timestamp_micros(F.floor(F.unix_micros(F.col(time_col)) / F.lit(step)).cast("long") * F.lit(step))
    crit = F.col("severity") == "critical"
    per_row = []
    for d in dims:
        fails = sum((F.col(_col_name(r)).cast("long") for r in ROW_RULES if r.dimension == d), F.lit(0).cast("long"))
        per_row.append(F.struct(F.lit(d).alias("dimension"), fails.alias("n"), (crit & (fails > 0)).alias("dl")))
    exploded = flagged.select(win.alias("window_start"), F.inline(F.array(*per_row))).where(F.col("n") > 0)
    agg = exploded.groupBy("window_start", "dimension").agg(
        F.sum("n").alias("rule_failures"), F.count_if("dl").alias("dead_lettered"))
    return agg.select("window_start", "dimension", "rule_failures", "dead_lettered",
                      (F.col("rule_failures") / F.lit(float(window_s))).alias("rate"))


def pipeline_metrics(flagged: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Per-batch pipeline measurements as (metric_name, metric_value, recorded_at) rows.

    A batch is recorded at its last arrival; its sizes, failures and score
    are unpivoted into a long table that appends to a metrics history.
    """
    counts = flagged.groupBy(*BATCH_KEYS).agg(*batch_aggregates(), F.max(time_col).alias("recorded_at"))
    scores = score_columns(DEFAULT_PARAMS)
    wide = counts.select(
        *BATCH_KEYS, "recorded_at",
        F.col("batch_size").cast("double").alias("batch_size"),
        (F.col("batch_size") - F.col("critical_rows")).cast("double").alias("passed"),
        F.col("critical_rows").cast("double").alias("failed"),
        F.col("quarantined").cast("double").alias("quarantined"),
        scores["overall"].alias("overall_score"),
    )
    names = ["batch_size", "passed", "failed", "quarantined", "overall_score"]
    return wide.unpivot([*BATCH_KEYS, "recorded_at"], names, "metric_name", "metric_value")
