"""Shared work folder for snapshots, commit logs and stream checkpoints.

Jobs that persist state (retained-history snapshots, stream checkpoints,
batch commit logs) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a cluster, so a
lost executor or a restarted driver finds everything again.  Only a local
session with no such setting gets a fresh private folder, which is then
recorded as the context's checkpoint folder so that later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder below which jobs keep their state."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a shared folder: cluster jobs keep "
                "their snapshots and checkpoints there"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="dealscope-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A location no earlier run used, for one snapshot or one job's state."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/dealscope/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as a Parquet snapshot to a new location.

    A snapshot is never written over: readers of an older snapshot keep a
    consistent view, and a failed write leaves no ``_SUCCESS`` marker.
    """
    if partitions is not None:
        df = df.coalesce(partitions)
    df.write.mode("errorifexists").parquet(path)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write finished, in name order.

    A write cut off by a stop leaves no success marker and is passed over.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def persist_and_read(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new snapshot and return a scan of it.

    This cuts the lineage of an iterative job, so that each step starts
    from stored files and a lost executor recomputes one step, not all of
    them.
    """
    spark = df.sparkSession
    path = new_location(spark, kind)
    write_snapshot(df, path)
    return spark.read.schema(df.schema).parquet(path)
