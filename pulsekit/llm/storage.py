"""Folders in shared storage for tables that later steps read back."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from pulsekit.session import cut_lineage, work_dir

BROADCAST_IDS = 2_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new table below the session's checkpoint folder.

    A session without one (a local run) gets a temporary folder for its checkpoints.
    """
    folder = work_dir(spark)
    if not folder:
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def id_list(ids: DataFrame) -> DataFrame:
    """Materialise a column of ids to join texts with, and mark it for broadcast if it holds few.

    Left to itself, a join may start to shuffle the texts before it knows how short the list is.
    """
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def release_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished steps deleted.

    Spark deletes them once the driver's JVM has collected their frames, which may take it half an hour. A job
    of many steps calls this between them, or its old shuffles fill the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()
