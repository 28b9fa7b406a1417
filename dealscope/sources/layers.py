"""A history stored in layers: a whole snapshot, and above it what later batches added.

A snapshot of the whole history for every batch costs more with each key that
the history holds, however few listings arrive.  So the history after a batch is
that batch's folder with those below it, down to the last whole one.  Retention
keeps the newest rows of each key, and those are the same whether it reads
layers or one snapshot.  Once the rows above outnumber the whole snapshot, the
next batch writes a whole one, so all writing together follows what arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealscope.sources.workspace import write_snapshot


@dataclass(frozen=True)
class Layers:
    """Folders of a stored history, the whole snapshot first, with its rows and the rows above it."""

    folders: tuple[str, ...] = ()
    rows: int = 0
    added: int = 0

    @property
    def whole(self) -> bool:
        """Whether one snapshot holds everything."""
        return len(self.folders) == 1

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The rows of all layers, before retention."""
        return spark.read.schema(schema).parquet(*self.folders)


def layers_of_log(log: DataFrame, order: str) -> Layers:
    """The layers that a log of finished batches names (``order``, ``snapshot``, ``whole``; null means whole)."""
    spark = log.sparkSession
    entries = log.groupBy(order).agg(F.first("snapshot").alias("snapshot"), F.first(F.coalesce("whole", F.lit(True))).alias("whole"))
    folders: list[str] = []
    for entry in entries.orderBy(order).collect():
        folders = [entry["snapshot"]] if entry["whole"] else [*folders, entry["snapshot"]]
    if not folders:
        return Layers()
    added = spark.read.parquet(*folders[1:]).count() if folders[1:] else 0
    return Layers(tuple(folders), spark.read.parquet(folders[0]).count(), added)


def add_layer(below: Layers, new: DataFrame, arrived: int, path: str, append: Callable[[DataFrame, DataFrame], DataFrame]) -> Layers:
    """Write the history after one more batch to ``path``, a new location.

    ``new`` are the batch's ``arrived`` rows, and ``append`` adds them to known
    ones and applies retention.
    """
    whole = not below.folders or below.added + arrived > below.rows
    known = below.read(new.sparkSession, append(new, new).schema) if whole and below.folders else new.limit(0)
    write_snapshot(append(known, new), path)
    if whole:
        return Layers((path,), new.sparkSession.read.parquet(path).count())
    return Layers((*below.folders, path), below.rows, below.added + arrived)
