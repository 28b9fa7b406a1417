"""How late responses arrive, and what a stream that waits for them would lose."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions import HOUR, micros
from dealscope.operators.ranking import running_max


def first_arrivals(responses: DataFrame, saves: DataFrame) -> DataFrame:
    """Each distinct response with ``arrived_at``, the time its first copy was saved.

    Responses that were never saved are left out, and saves without a response
    count for nothing.
    """
    arrived = saves.groupBy("response_id").agg(F.min("saved_at").alias("arrived_at"))
    return responses.dropDuplicates(["response_id"]).join(arrived, "response_id")


def losses(responses: DataFrame, saves: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Responses per day of their fetch, and those that each waiting time would lose.

    Responses come in the order of arrival, then id.  One is lost to a wait of
    so many ``hours`` if it was fetched longer than that before the latest fetch
    among those that came earlier.  Lost responses still move that mark.
    Responses without a fetch time are ignored.
    """
    log = first_arrivals(responses.select("response_id", "fetched_at").where("fetched_at is not null"), saves)
    log = log.select("arrived_at", "response_id", F.to_date("fetched_at").alias("day"), micros("fetched_at").alias("at"))
    log = running_max(log, [F.col("arrived_at"), F.col("response_id")], "at", "newest")
    waits = log.select("day", F.coalesce(F.col("newest") - F.col("at"), F.lit(0)).alias("behind"), F.explode(F.lit(list(hours))).alias("hours"))
    return waits.groupBy("hours", "day").agg(
        F.count("*").alias("responses"), F.count(F.when(F.col("behind") > F.col("hours") * HOUR, 1)).alias("lost")
    )
