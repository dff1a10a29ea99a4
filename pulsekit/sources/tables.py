"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "raw_messages",
    "customer_profiles",
    "customer_signups",
    "stored_readings",
    "anomaly_log",
    "dead_letters",
    "dq_snapshots",
    "metric_samples",
    "monitor_samples",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table named `name` below folder `base`."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer tasks than the cluster has cores.

    Decoding payloads is CPU work done in the scan tasks; a small table stored
    as one row group would otherwise decode in a single task. Large tables
    already scan in many tasks and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the stored tables and three summary views as temporary views for SQL users.

    Views: latest_readings (newest reading per customer), hourly_avg_heart_rate
    (per customer and hour) and customer_summary (per registered customer).
    """
    from ..operators import analytics

    names = []
    for name in TABLES:
        read_table(spark, base=data_dir, name=name).createOrReplaceTempView(name)
        names.append(name)
    readings = read_table(spark, data_dir, "stored_readings")
    analytics.latest_per_customer(readings).createOrReplaceTempView("latest_readings")
    analytics.hourly_stats(readings).createOrReplaceTempView("hourly_avg_heart_rate")
    analytics.customer_summary(read_table(spark, data_dir, "customer_profiles"), readings).createOrReplaceTempView(
        "customer_summary")
    return names + ["latest_readings", "hourly_avg_heart_rate", "customer_summary"]


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether path is a folder, on whatever file system the cluster uses."""
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty when it does not exist)."""
    fs, hpath = _fs_status(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]
