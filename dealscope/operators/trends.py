"""Price trends over time: daily prices, all-time lows and price drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import is_valid_price, key_of_phrase

# A day's lowest price counts as a drop when it is at most this fraction
# below the previous observed day's lowest price.
DROP = 0.10


def usable_by_key(listings: DataFrame, timed: bool = False) -> DataFrame:
    """Usable-price rows with a non-null phrase, keyed; ``timed`` also needs a time."""
    rows = listings.filter(is_valid_price("price") & F.col("search_query").isNotNull())
    if timed:
        rows = rows.filter(F.col("observed_at").isNotNull())
    return rows.withColumn("query_key", key_of_phrase("search_query"))


def daily_prices(listings: DataFrame) -> DataFrame:
    """Per key and calendar day of the fetch: count, lowest, highest and mean price."""
    rows = usable_by_key(listings, timed=True)
    return rows.groupBy("query_key", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def lowest_ever(listings: DataFrame) -> DataFrame:
    """Per key, the all-time lowest price, when and where it was first seen.

    The rows at the lowest price are those ranked first by price within
    their key; Spark plans that rank filter with a group limit before the
    shuffle, so each map task sends only its own cheapest rows of a key.
    Those rows are then grouped.  The platform is that of the earliest
    such row, ties by platform with null last.
    """
    rows = usable_by_key(listings)
    cheapest = Window.partitionBy("query_key").orderBy("price")
    at_low = rows.withColumn("_rank", F.rank().over(cheapest)).filter(F.col("_rank") == 1)
    first = F.struct(
        F.col("observed_at").isNull(), F.col("observed_at"),
        F.col("platform").isNull(), F.col("platform"),
    )
    return at_low.groupBy("query_key").agg(
        F.min("price").alias("lowest_price"),
        F.min("observed_at").alias("first_seen"),
        F.min_by("platform", first).alias("platform"),
        F.count(F.lit(1)).alias("times_seen"),
    )


def day_lows(listings: DataFrame) -> DataFrame:
    """Lowest usable price per key, platform and calendar day."""
    rows = usable_by_key(listings, timed=True)
    return rows.groupBy("query_key", "platform", F.to_date("observed_at").alias("day")).agg(
        F.min("price").alias("day_min")
    )


def drops_from_day_lows(lows: DataFrame, drop: float = DROP) -> DataFrame:
    """Days whose low fell by at least ``drop`` from the previous observed day.

    The window runs over one row per observed day of a key and platform,
    so its partitions are bounded by the calendar, not by the rows.
    """
    w = Window.partitionBy("query_key", "platform").orderBy("day")
    paired = lows.withColumn("prev_day", F.lag("day").over(w)).withColumn(
        "prev_min", F.lag("day_min").over(w)
    )
    fell = paired.filter(
        F.col("prev_min").isNotNull() & (F.col("day_min") <= F.lit(1.0 - drop) * F.col("prev_min"))
    )
    return fell.select(
        "query_key", "platform", "day", "prev_day", "prev_min", "day_min",
        ((F.col("prev_min") - F.col("day_min")) / F.col("prev_min")).alias("drop_pct"),
    )


def price_drops(listings: DataFrame, drop: float = DROP) -> DataFrame:
    """Price-drop events of every key and platform."""
    return drops_from_day_lows(day_lows(listings), drop)
