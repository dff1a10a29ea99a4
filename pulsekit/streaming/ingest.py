"""The ingest as a stream over the readings topic, restartable from its checkpoint.

Each micro-batch lands its messages (a version of the landed table), then
recomputes the quality batches it touched from all landed rows of those
batches, so quality batches follow message offsets, never micro-batch
bounds. The outcome of a message does not depend on the rest of its batch;
the batch snapshot does, and it is rewritten whenever a late part of its
batch arrives. Every message is written by the first micro-batch that brought
it, so readings, log rows and dead letters are stored once and need no merge;
only snapshots are merge-on-read. A replayed micro-batch rewrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import deadletter, quality, registry
from ..plans import ingest
from ..sources.sinks import RUN_COLUMN
from . import versions

POSITION = ["partition", "offset"]
BLOCK = 50_000  # offsets per landed-table partition, for pruning touched batches
BROADCAST_ROWS = 1_000_000


def _paths(root: str) -> dict[str, str]:
    names = ("landed", "outcomes", "readings", "anomaly_log", "dead_letters", "snapshots")
    return {n: f"{root.rstrip('/')}/{n}" for n in names}


def process(batch: DataFrame, batch_id: int, customers: DataFrame, root: str) -> None:
    """Work of one micro-batch."""
    p = _paths(root)
    spark = batch.sparkSession
    # One task writes a block, so the landed table gains one file per topic partition and block.
    new = batch.withColumn("_block", F.floor(F.col("offset") / F.lit(BLOCK)).cast("long")).repartition(
        "partition", "_block").dropDuplicates(["_block", *POSITION])
    versions.write_version(new, p["landed"], batch_id, ("_block",))
    # A micro-batch touches few blocks of offsets; only their folders are read again.
    landed = spark.read.parquet(p["landed"])
    run = F.col(RUN_COLUMN).cast("long")
    blocks = [r["_block"] for r in landed.where(run == batch_id).select("_block").distinct().toLocalIterator()]
    landed = landed.where(F.col("_block").isin(blocks)).withColumn(
        "_batch", F.floor(F.col("offset") / F.lit(quality.BATCH_SIZE)).cast("long"))
    mine, earlier = landed.where(run == batch_id), landed.where(run < batch_id)
    # Only earlier micro-batches can hold messages that came before, or other parts of a quality batch.
    parts = earlier.join(mine.select("partition", "_batch").distinct(), ["partition", "_batch"], "left_semi").select(
        *mine.columns).persist()
    rows = mine.unionByName(parts).drop(RUN_COLUMN, "_block", "_batch")
    flagged = quality.with_rule_flags(ingest.prepared_messages(rows), quality.DEFAULT_PARAMS).persist()
    before = parts.select(*POSITION)
    before = F.broadcast(before) if before.count() <= BROADCAST_ROWS else before
    out = ingest.judged(flagged, customers).join(before, POSITION, "left_anti").persist()
    try:
        versions.write_version(quality.history_rows(flagged.where("decoded")), p["snapshots"], batch_id)
        versions.write_version(out.drop("key", "value"), p["outcomes"], batch_id)
        stored = registry.stored_rows(out, F.col("arrived_at"))
        versions.write_version(stored, p["readings"], batch_id)
        versions.write_version(registry.anomaly_log_rows(stored), p["anomaly_log"], batch_id)
        env = deadletter.envelopes(out, ingest.failure_reason(out))
        versions.write_version(env, p["dead_letters"], batch_id)
    finally:
        for kept in (parts, flagged, out):
            kept.unpersist()


def start(messages: DataFrame, customers: DataFrame, root: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: process(b, i, customers, root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_paths(root)["outcomes"]).drop(RUN_COLUMN)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return versions.read_latest(spark, _paths(root)["snapshots"], ["partition", "batch"])
