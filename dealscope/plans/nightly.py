"""The nightly ingest: each run takes in what arrived on its day and logs what it changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.operators import history, ingest, lateness
from dealscope.sources.layers import Layers, add_layer, layers_of_log
from dealscope.sources.tables import read_table, responses
from dealscope.sources.workspace import complete_folders, new_location, persist_and_read

_LOG = "day date, responses long, listings long, dropped long, history_rows long, snapshot string, whole boolean"


def _finished(spark: SparkSession, root: str) -> DataFrame:
    """The log of finished runs; a run cut off by a stop left no complete entry."""
    entries = complete_folders(spark, f"{root}/runs/*")
    return spark.read.schema(_LOG).parquet(*entries) if entries else spark.createDataFrame([], _LOG)


def _retain_arrived(listings: DataFrame, keep: int) -> DataFrame:
    """Each key's last ``keep`` listings by arrival, whatever time they were observed at."""
    newest = Window.partitionBy("query_key").orderBy(F.desc("arrived_at"), F.desc("response_id"), F.desc("position"))
    return listings.withColumn("_newest", F.row_number().over(newest)).where(F.col("_newest") <= keep).drop("_newest")


def _changes(new: DataFrame, held: DataFrame | None, keep: int) -> DataFrame:
    """Per day the ``listings`` appended, and by how many rows the history grows when each key keeps ``keep``."""
    counts = new.where("day is not null").groupBy("query_key", "day").count()
    if held is not None:
        counts = counts.union(held.groupBy("query_key").agg(F.lit(None).cast("date"), F.count("*")))
    upto = F.sum("count").over(Window.partitionBy("query_key").orderBy(F.col("day").asc_nulls_first()))
    grown = F.least(upto, F.lit(keep)) - F.least(upto - F.col("count"), F.lit(keep))
    return counts.withColumn("grown", grown).where("day is not null").groupBy("day").agg(F.sum("count").alias("listings"), F.sum("grown").alias("grown"))


def run_nightly_ingest(saved: DataFrame, saves: DataFrame, root: str, stop_after: int | None = None, keep: int = history.KEEP) -> DataFrame:
    """Take in every day of arrivals that no finished run below ``root`` has, and return the log of all runs.

    A run appends the listings of its day's responses, in the order of arrival,
    to the history that the last run left, keeps the last ``keep`` of each key,
    writes that as a new snapshot and then its log entry.  Only the entry makes
    a run count, so the job can stop anywhere (or after ``stop_after`` runs)
    and go on later.  Copies saved again add nothing, nor do responses without
    a save.
    """
    spark = saved.sparkSession
    finished = _finished(spark, root)
    done = finished.orderBy(F.desc("day")).first()
    arrived = lateness.first_arrivals(saved, saves).withColumn("day", F.to_date("arrived_at"))
    if done:
        arrived = arrived.where(F.col("day") > F.lit(done["day"]))
    times = arrived.select("response_id", "arrived_at", "day")
    # a response's listings depend on it alone, so all days are ingested at once and each run reads its own
    new = persist_and_read(ingest.ingest(arrived).join(times, "response_id").repartition("day"), "nightly-listings")
    layers, rows = (layers_of_log(finished, "day"), done["history_rows"]) if done else (Layers(), 0)
    held = _retain_arrived(layers.read(spark, new.drop("day").schema), keep) if done else None
    per_day = times.groupBy("day").agg(F.count("*").alias("responses")).join(_changes(new, held, keep), "day", "left")
    for day, count, added, grown in per_day.fillna(0, ["listings", "grown"]).orderBy("day").collect()[:stop_after]:
        name, rows = f"{day}-{uuid.uuid4().hex[:12]}", rows + grown
        current = new.where(F.col("day") == F.lit(day)).drop("day")
        layers = add_layer(layers, current, added, f"{root}/history/{name}", lambda known, today: _retain_arrived(known.union(today), keep))
        entry = spark.createDataFrame([(day, count, added, added - grown, rows, layers.folders[-1], layers.whole)], _LOG)
        entry.coalesce(1).write.parquet(f"{root}/runs/{name}")
    return _finished(spark, root).drop("snapshot", "whole")


def nightly_ingest_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest the saved responses night by night and log each run.

    ``root`` names the job's folder; with the same folder it goes on after the
    last finished run.  Without one a new history starts in the work folder.
    """
    return run_nightly_ingest(responses(spark, folder), read_table(spark, folder, "response_saves"), root or new_location(spark, "nightly_ingest"))
