"""Analytical queries over stored readings, the anomaly log and the registry.

Summaries aggregate before they join (a customer's readings are reduced to
one row before meeting the registry), top-n queries use sort + limit, which
Spark executes as a per-task top-n merged on one task, and first-per-key
uses a row_number window that Spark limits per group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio
from ..functions.timecols import SECOND, hour_start, micros, seconds_between, utc_date
from .validate import DEFAULT_LIMITS, Limits

STORED_COLUMNS = ("id", "customer_id", "heart_rate", "timestamp", "is_anomaly", "anomaly_type")


def newest_first() -> tuple[Column, Column]:
    """Newest first: greater timestamp, ties to the greater id."""
    return (F.col("timestamp").desc(), F.col("id").desc())


def _ranked(df: DataFrame, n: int, order: tuple[Column, ...] | None = None) -> DataFrame:
    """The first n rows by `order`, with rank 1..n. Sort + limit keeps n rows per task."""
    order = order or newest_first()
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def _last_hour(ts: Column, as_of: Column) -> Column:
    """as_of - 1 h <= ts <= as_of, as plain comparisons on the column so that a
    literal as_of reaches the Parquet scan as a pushed filter."""
    return (ts >= as_of - F.make_dt_interval(F.lit(0), F.lit(1))) & (ts <= as_of)


def latest_per_customer(readings: DataFrame) -> DataFrame:
    """Newest stored reading of every customer; ties to the greater id."""
    w = Window.partitionBy("customer_id").orderBy(*newest_first())
    return readings.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*STORED_COLUMNS)


def hourly_partials(readings: DataFrame) -> DataFrame:
    """Per customer and UTC hour: exact sum, count, min, max and anomalies.

    Sums are kept so the table can be merged incrementally (streaming) and
    the mean rounded exactly at the end.
    """
    return readings.groupBy("customer_id", hour_start(F.col("timestamp")).alias("hour")).agg(
        F.sum(F.col("heart_rate").cast("long")).alias("rate_sum"),
        F.count(F.lit(1)).alias("readings"),
        F.min("heart_rate").alias("min_rate"),
        F.max("heart_rate").alias("max_rate"),
        F.count_if(F.col("is_anomaly").eqNullSafe(True)).alias("anomalies"),
    )


def finish_hourly(partials: DataFrame) -> DataFrame:
    return partials.select(
        "customer_id", "hour",
        round_ratio(F.col("rate_sum"), F.col("readings"), 1).alias("avg_rate"),
        F.col("min_rate").cast("int").alias("min_rate"),
        F.col("max_rate").cast("int").alias("max_rate"),
        "readings", "anomalies",
    )


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Per customer and hour: mean (1 decimal), min, max, count, anomalies."""
    return finish_hourly(hourly_partials(readings))


def recent_hourly_stats(hourly: DataFrame, customer: str | None = None, hours: int = 24,
                        fleet: int = 10) -> DataFrame:
    """Newest `hours` hourly rows of one customer, or newest hours*fleet rows of all."""
    if customer is not None:
        return hourly.where(F.col("customer_id") == customer).orderBy(F.col("hour").desc()).limit(hours)
    return hourly.orderBy(F.col("hour").desc(), F.col("customer_id").asc()).limit(hours * fleet)


def customer_summary(customers: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry left joined to each customer's reading statistics (aggregated first)."""
    stats = readings.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("heart_rate").cast("long")).alias("_sum"),
        F.min("heart_rate").alias("min_rate"),
        F.max("heart_rate").alias("max_rate"),
        F.stddev_samp("heart_rate").alias("_sd"),
        F.count_if(F.col("is_anomaly").eqNullSafe(True)).alias("anomalies"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    joined = customers.select("customer_id", "customer_name").join(stats, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_name",
        F.coalesce("readings", F.lit(0).cast("long")).alias("readings"),
        round_ratio(F.col("_sum"), F.col("readings"), 1).alias("avg_rate"),
        F.col("min_rate").cast("int").alias("min_rate"),
        F.col("max_rate").cast("int").alias("max_rate"),
        F.round(F.col("_sd"), 2).alias("stddev_rate"),
        F.coalesce("anomalies", F.lit(0).cast("long")).alias("anomalies"),
        "first_seen", "last_seen",
    )


def customers_by_anomalies(summary: DataFrame) -> DataFrame:
    """Customer summary ranked by anomalies descending, ties by customer_id.

    Ranks are numbered inside buckets of (anomalies, leading id characters),
    which follow the ranking order, and offset by the counts of the buckets
    before; no task ranks the whole registry.
    """
    buckets = (-F.col("anomalies"), F.substring(F.col("customer_id"), 1, 9))
    order = (F.col("anomalies").desc(), F.col("customer_id").asc())
    ranked = bucketed_position(summary, buckets, order)
    return ranked.withColumn("rank", F.col("seq").cast("int")).drop("seq")


def latest_readings(readings: DataFrame, n: int = 100) -> DataFrame:
    """Newest n stored readings overall, rank 1..n."""
    return _ranked(readings.select(*STORED_COLUMNS), n)


def customer_readings(readings: DataFrame, customer: str, n: int = 100, since=None) -> DataFrame:
    """Newest n readings of one customer, from `since` on (inclusive) when given."""
    df = readings.where(F.col("customer_id") == customer)
    if since is not None:
        df = df.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    return _ranked(df.select(*STORED_COLUMNS), n)


def _log_with_names(log: DataFrame, customers: DataFrame) -> DataFrame:
    return log.join(customers.select("customer_id", "customer_name"), "customer_id", "inner").select(
        "id", "customer_id", "customer_name", "heart_rate", "anomaly_type", "timestamp")


def recent_anomalies(log: DataFrame, customers: DataFrame, n: int = 50) -> DataFrame:
    """Newest n anomaly log rows of registered customers, with their names."""
    return _log_with_names(log, customers).orderBy(*newest_first()).limit(n)


def anomalies_last_hour(log: DataFrame, customers: DataFrame, as_of: Column) -> DataFrame:
    """Anomaly log rows with as_of - 1 h <= timestamp <= as_of, with names."""
    return _log_with_names(log.where(_last_hour(F.col("timestamp"), as_of)), customers)


# Rate bands: label, band order, lower bound (inclusive), upper bound (inclusive).
RATE_BANDS = (
    ("under 50", 1, None, 49),
    ("50-59", 2, 50, 59),
    ("60-100", 3, 60, 100),
    ("101-150", 4, 101, 150),
    ("over 150", 5, 151, None),
)


def rate_bands(readings: DataFrame) -> DataFrame:
    """Readings per heart-rate band with each band's share (2 decimals)."""
    hr = F.col("heart_rate")
    label = None
    order = None
    for name, ord_, lo, hi in RATE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (hr >= lo)
        if hi is not None:
            cond = cond & (hr <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(ord_)) if order is None else order.when(cond, F.lit(ord_))
    counts = readings.groupBy(label.alias("band"), order.alias("ord")).agg(F.count(F.lit(1)).alias("readings"))
    total = readings.select(F.count(F.lit(1))).scalar()
    return counts.select(
        "band", "ord", "readings", round_ratio(F.col("readings") * 100, total, 2).alias("percentage")
    ).orderBy("ord")


def rolling_average(readings: DataFrame, customer: str = "CUST-001", n: int = 50, span: int = 5) -> DataFrame:
    """Newest n readings of a customer with the mean of each and the span - 1 rows before it.

    Only the newest n + span - 1 rows can feed those means, so they are taken
    first with a distributed top-k; the window then runs over that handful of
    rows, however many readings the customer has.
    """
    order = (F.col("timestamp").asc(), F.col("id").asc())
    one = readings.where(F.col("customer_id") == customer).select("id", "customer_id", "timestamp", "heart_rate")
    recent = one.orderBy(*newest_first()).limit(n + span - 1)
    w = Window.partitionBy("customer_id").orderBy(*order).rowsBetween(-(span - 1), 0)
    with_avg = recent.select(
        "id", "customer_id", "timestamp", "heart_rate",
        round_ratio(F.sum(F.col("heart_rate").cast("long")).over(w), F.count(F.lit(1)).over(w), 1).alias("rolling_avg"),
        F.row_number().over(Window.partitionBy("customer_id").orderBy(*newest_first())).alias("_newest"),
    )
    return with_avg.where(F.col("_newest") <= n).drop("_newest")


def ingestion_delay(readings: DataFrame, as_of: Column) -> DataFrame:
    """Delay ingested_at - timestamp (seconds, 3 decimals) of rows ingested in the last hour."""
    recent = readings.where(_last_hour(F.col("ingested_at"), as_of))
    us = micros(F.col("ingested_at")) - micros(F.col("timestamp"))
    agg = recent.agg(
        F.sum(us.cast("decimal(38,0)")).alias("_sum"), F.max(us).alias("_max"), F.min(us).alias("_min"),
        F.count(F.lit(1)).alias("rows"))
    million = F.lit(1_000_000)
    return agg.select(
        round_ratio(F.col("_sum"), F.col("rows") * million, 3).alias("avg_delay"),
        round_ratio(F.col("_max"), million, 3).alias("max_delay"),
        round_ratio(F.col("_min"), million, 3).alias("min_delay"),
        "rows",
    )


def data_extent(readings: DataFrame) -> DataFrame:
    agg = readings.agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("earliest"),
                       F.max("timestamp").alias("latest"))
    return agg.withColumn("span_seconds", seconds_between(F.col("latest"), F.col("earliest")))


def total_readings(readings: DataFrame) -> DataFrame:
    return readings.agg(F.count(F.lit(1)).alias("rows"))


def active_customers(readings: DataFrame, as_of: Column) -> DataFrame:
    return readings.where(_last_hour(F.col("timestamp"), as_of)).agg(
        F.count_distinct("customer_id").alias("customers"))


def anomaly_count_last_hour(log: DataFrame, as_of: Column) -> DataFrame:
    return log.where(_last_hour(F.col("timestamp"), as_of)).agg(F.count(F.lit(1)).alias("anomalies"))


def avg_rate_last_hour(readings: DataFrame, as_of: Column) -> DataFrame:
    return readings.where(_last_hour(F.col("timestamp"), as_of)).agg(
        round_ratio(F.sum(F.col("heart_rate").cast("long")), F.count(F.lit(1)), 1).alias("avg_rate"))


def series_last_hour(readings: DataFrame, as_of: Column) -> DataFrame:
    """The last hour's readings in time order with their position seq (1, 2, ...)."""
    recent = readings.where(_last_hour(F.col("timestamp"), as_of)).select(
        "id", "timestamp", "heart_rate", "customer_id")
    seq = global_position(recent, micros(F.col("timestamp")), (F.col("timestamp"), F.col("id")), SECOND)
    return seq.select("id", "seq", "timestamp", "heart_rate", "customer_id")


def global_position(df: DataFrame, key_us: Column, order: tuple[Column, ...], bucket_us: int) -> DataFrame:
    """Add seq, the 1-based position of each row in `order`, using fixed time buckets.

    `order` must start with the time whose microseconds are key_us.
    """
    return bucketed_position(df, (F.floor(key_us / F.lit(bucket_us)).cast("long"),), order)


def bucketed_position(df: DataFrame, buckets: tuple[Column, ...], order: tuple[Column, ...]) -> DataFrame:
    """Add seq, the 1-based position of each row in `order` over the whole frame.

    `buckets` (compared ascending) must follow `order`: every row of an
    earlier bucket comes first. Rows are numbered inside buckets in
    parallel; each bucket's offset is a running sum over the small table of
    bucket counts, so no task has to hold every row.
    """
    names = [f"_bk{i}" for i in range(len(buckets))]
    b = df.select("*", *[c.alias(n) for c, n in zip(buckets, names)])
    counts = b.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(
        Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*names).orderBy(*order)))
    return numbered.join(offsets, names).withColumn(
        "seq", (F.col("_before") + F.col("_rn")).cast("long")).drop(*names, "_rn", "_before")


def kpi_summary(readings: DataFrame, log: DataFrame, customers: DataFrame, recent: int = 100,
                anomaly_cap: int = 100) -> DataFrame:
    """Headline figures in one row, each a scalar subquery over its own table."""
    total = readings.select(F.count(F.lit(1))).scalar()
    recent_avg = readings.orderBy(*newest_first()).limit(recent).select(
        F.coalesce(F.avg("heart_rate"), F.lit(0.0))).scalar()
    anomalies = log.select(F.least(F.count(F.lit(1)), F.lit(anomaly_cap).cast("long"))).scalar()
    n_customers = customers.select(F.count(F.lit(1))).scalar()
    return customers.sparkSession.range(1).select(
        total.alias("total_readings"), recent_avg.cast("double").alias("recent_avg"),
        anomalies.alias("anomalies"), n_customers.alias("customers"))


def customer_recent_stats(readings: DataFrame, customer: str, n: int = 200) -> DataFrame:
    """Min, max and mean rate of one customer's newest n readings."""
    top = readings.where(F.col("customer_id") == customer).orderBy(*newest_first()).limit(n)
    agg = top.agg(F.count(F.lit(1)).alias("readings"), F.min("heart_rate").alias("min_rate"),
                  F.max("heart_rate").alias("max_rate"), F.avg("heart_rate").alias("avg_rate"))
    return agg.select(F.lit(customer).alias("customer_id"), "readings",
                      F.col("min_rate").cast("int").alias("min_rate"),
                      F.col("max_rate").cast("int").alias("max_rate"), "avg_rate")


def anomaly_counts(readings: DataFrame) -> DataFrame:
    """Flagged readings per customer and anomaly type, a missing type as UNKNOWN."""
    flagged = readings.where(F.col("is_anomaly").eqNullSafe(True))
    return flagged.groupBy("customer_id", F.coalesce("anomaly_type", F.lit("UNKNOWN")).alias("anomaly_type")).agg(
        F.count(F.lit(1)).alias("count"))


# Upper bucket bounds of the heart-rate histogram.
RATE_BUCKET_BOUNDS = (30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 150, 180, 200, 250)


def bucket_histogram(readings: DataFrame, bounds=RATE_BUCKET_BOUNDS) -> DataFrame:
    """Cumulative counts of heart_rate <= le per bound and +Inf, in one pass."""
    hr = F.col("heart_rate")
    aggs = [F.count_if(hr <= b).alias(f"le_{i}") for i, b in enumerate(bounds)]
    aggs.append(F.count(F.lit(1)).alias("le_inf"))
    wide = readings.agg(*aggs)
    entries = [F.struct(F.lit(float(b)).alias("le"), F.col(f"le_{i}").alias("count")) for i, b in enumerate(bounds)]
    entries.append(F.struct(F.lit(float("inf")).alias("le"), F.col("le_inf").alias("count")))
    return wide.select(F.inline(F.array(*entries)))


def customer_health(customers: DataFrame, readings: DataFrame, log: DataFrame, as_of: Column,
                    failed_after_s: int = 120, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Per registered customer: counts, anomalies by type, logged and unlogged, status.

    Readings and log rows are reduced per customer before the registry join;
    the unlogged count is an anti-join of anomalous readings to log reading ids.
    """
    hr = F.col("heart_rate")
    seen = readings.where(F.col("timestamp") <= as_of)
    anomalous = (hr < limits.low) | (hr > limits.high)
    logged_ids = log.where(F.col("reading_id").isNotNull()).select(F.col("reading_id").alias("id")).distinct()
    unlogged = seen.where(anomalous).join(logged_ids, "id", "left_anti").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unlogged"))
    stats = seen.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(hr < limits.low).alias("low"),
        F.count_if(hr > limits.high).alias("high"),
        F.max("timestamp").alias("last_seen"),
    )
    logged = log.where(F.col("timestamp") <= as_of).groupBy("customer_id").agg(F.count(F.lit(1)).alias("logged"))
    zero = F.lit(0).cast("long")
    out = (customers.select("customer_id").join(stats, "customer_id", "left")
           .join(logged, "customer_id", "left").join(unlogged, "customer_id", "left"))
    silent = seconds_between(as_of, F.col("last_seen"))
    return out.select(
        "customer_id",
        F.coalesce("readings", zero).alias("readings"), F.coalesce("low", zero).alias("low"),
        F.coalesce("high", zero).alias("high"), F.coalesce("logged", zero).alias("logged"),
        F.coalesce("unlogged", zero).alias("unlogged"), "last_seen",
        F.when(F.col("last_seen").isNull(), F.lit("NEVER"))
        .when(silent >= failed_after_s, F.lit("FAILED")).otherwise(F.lit("ACTIVE")).alias("status"),
    )


def delay_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily p50, p95, p99 of ingestion delay with percentile_approx.

    With accuracy 10,000 the rank error is at most n / 10,000, well inside
    the one-percent bound; the sketch is merged per day without sorting rows.
    """
    delay = seconds_between(F.col("ingested_at"), F.col("timestamp"))
    rows = readings.where(F.col("ingested_at").isNotNull()).select(
        utc_date(F.col("ingested_at")).alias("day"), delay.alias("delay"))
    q = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return q.select("day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))
