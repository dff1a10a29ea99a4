"""Session settings the operators rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job sets on its session:
# - duplicate keys inside a JSON payload keep the last value, as common JSON
#   decoders do, instead of making the whole payload unreadable;
# - ANSI arithmetic stays on: operators use try_ functions where input may be bad.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the decoding operators need and return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def cut_lineage(df):
    """Materialise df into the cluster's checkpoint folder and return the reloaded frame.

    Used where a plan would otherwise repeat a large upstream plan in several
    joins. A checkpoint survives the loss of executors. Without a checkpoint
    folder the frame is persisted instead (recomputed from its lineage if an
    executor holding it is lost).
    """
    from pyspark import StorageLevel

    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        # Writing a checkpoint runs the plan a second time unless its rows are
        # kept; they are kept only until the checkpoint files exist.
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = kept.checkpoint(eager=True)
        kept.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)
