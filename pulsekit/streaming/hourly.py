"""The hourly per-customer summary kept up to date from a stream of stored readings.

Spark's streaming aggregation holds exact partial aggregates (sum, count,
min, max, anomalies) per customer and hour in its checkpointed state, with
no watermark, so rows arriving hours late still update their hour. Each
micro-batch writes only the hours it changed as a new version of the
summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import analytics
from . import versions

KEYS = ["customer_id", "hour"]


def start(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    partials = analytics.hourly_partials(readings)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, table, batch_id)

    writer = partials.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read(spark: SparkSession, table: str) -> DataFrame:
    """The current hourly summary: newest version of every (customer, hour)."""
    return analytics.finish_hourly(versions.read_latest(spark, table, KEYS))
