"""Landing a topic into a table with the fixed message schema, once per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from . import versions

KEYS = ["topic", "partition", "offset"]
COLUMNS = ("topic", "partition", "offset", "key", "value", "arrived_at")


def start(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Append each micro-batch's messages (copies once) as a version of the landed table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch.select(*COLUMNS).dropDuplicates(KEYS), table, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read(spark: SparkSession, table: str) -> DataFrame:
    """One row per message position, whatever was landed twice."""
    return versions.read_latest(spark, table, KEYS).select(*COLUMNS)
