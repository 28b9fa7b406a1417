"""Simulation of an expiry time for stored reports over a log of searches.

Whether a search fetches depends on the last fetch, so fetches form a chain.
Every search time points to the next one that would fetch after it.  Pointers
double their reach each round while the searches known to fetch spread along
them, so even the longest chain needs few rounds and no key is walked through
one search after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import HOUR, micros
from dealscope.sources.workspace import persist_and_read


def _next_fetches(times: DataFrame) -> DataFrame:
    """Each time's ``next``: the key's first time at least ``hours`` later, or null.

    The next fetch lies one expiry period ahead or later.  Periods cut the log
    into cells: within the cell one period ahead times are compared one by one,
    beyond it only each cell's first time counts.
    """
    life = F.col("hours") * HOUR
    cells = times.withColumn("due", F.lit(None).cast("long")).union(times.withColumn("due", F.col("at")).withColumn("at", F.col("at") + life))
    cells = cells.withColumn("cell", F.floor(F.col("at") / life))
    # a time that is due is itself no search, so only rows without ``due`` answer
    search = F.when(F.col("due").isNull(), F.col("at"))
    ahead = Window.partitionBy("hours", "query_key", "cell").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    near = cells.withColumn("near", F.min(search).over(ahead)).where("due is not null")
    later = Window.partitionBy("hours", "query_key").orderBy("cell").rangeBetween(1, Window.unboundedFollowing)
    far = cells.groupBy("hours", "query_key", "cell").agg(F.min(search).alias("first"))
    far = far.select("hours", "query_key", "cell", F.min("first").over(later).alias("far"))
    return near.join(far, ["hours", "query_key", "cell"]).select("hours", "query_key", F.col("due").alias("at"), F.coalesce("near", "far").alias("next"))


def simulate_expiry(searches: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Searches and fetches per day if a report were served again for so many ``hours``.

    ``searches`` has ``query_key`` and ``requested_at``.  A search fetches if
    its key has no earlier fetch or the last one is at least ``hours`` old;
    being served does not extend a report's life.  Of searches at the same
    instant at most one fetches.  Each expiry time is simulated alone, from a
    store without reports.  Searches without a key or time are ignored.
    """
    log = searches.select("query_key", micros("requested_at").alias("at"), F.to_date("requested_at").alias("day")).where("query_key is not null and at is not null")
    lives = F.explode(F.lit(list(hours))).alias("hours")
    times = persist_and_read(log.groupBy("query_key", "at").agg(F.first("day").alias("day")), "search-times")
    links = persist_and_read(_next_fetches(times.select(lives, "query_key", "at")).where("next is not null"), "expiry-links")
    fetches = times.groupBy("query_key").agg(F.min("at").alias("at")).select(lives, "query_key", "at")
    known = 0
    while True:
        fetches = persist_and_read(fetches, "expiry-fetches")
        reached = fetches.count()
        if reached == known:
            break
        known = reached
        fetches = fetches.union(fetches.join(links, ["hours", "query_key", "at"]).select("hours", "query_key", F.col("next").alias("at")))
        onward = links.select("hours", "query_key", F.col("at").alias("next"), F.col("next").alias("onward"))
        links = persist_and_read(links.join(onward, ["hours", "query_key", "next"]).select("hours", "query_key", "at", F.col("onward").alias("next")), "expiry-links")
    per_day = log.groupBy("day").agg(F.count("*").alias("requests")).select(lives, "day", "requests")
    fetched = fetches.join(times, ["query_key", "at"]).groupBy("hours", "day").agg(F.count("*").alias("fetches"))
    return per_day.join(fetched, ["hours", "day"], "left").select("hours", "day", "requests", F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"))
