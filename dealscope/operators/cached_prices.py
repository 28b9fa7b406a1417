"""How far prices in cached answers were off what merchants asked at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import HOUR, is_valid_price, key_of_phrase, micros
from dealscope.operators.reports import ALL_KEY
from dealscope.operators.requests import lookup_reports

_GROUP = ["query_key", "platform"]


def shown_prices(reports: DataFrame) -> DataFrame:
    """The lowest usable price of each platform in each stored report; a null platform counts as ''."""
    offers = reports.select("query_key", F.explode("results").alias("r")).where(is_valid_price("r.price"))
    return offers.groupBy("query_key", F.coalesce("r.platform", F.lit("")).alias("platform")).agg(F.min("r.price").alias("shown_price"))


def asked_prices(listings: DataFrame, asks: DataFrame) -> DataFrame:
    """Add ``asked_price`` to rows of ``query_key``, ``platform`` and ``at``: the merchant's price then.

    That is the lowest price, as far as it was known, in the response that
    holds the newest usable listing of the key and platform.  Of several newest
    ones the highest response counts.  Within an hour rows are compared one by
    one; of earlier hours only each one's newest listing matters.
    """
    known = listings.where(is_valid_price("price") & F.col("response_id").isNotNull() & F.col("observed_at").isNotNull())
    known = known.select(
        key_of_phrase("search_query").alias("query_key"), F.coalesce("platform", F.lit("")).alias("platform"),
        "response_id", micros("observed_at").alias("at"), "price",
    ).where("query_key is not null")
    so_far = Window.partitionBy(*_GROUP, "response_id").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    newest = F.struct("at", "response_id", F.min("price").over(so_far).alias("price"))
    both = known.select(*_GROUP, "at", newest.alias("newest")).unionByName(asks.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    both = both.withColumn("hour", F.floor(F.col("at") / HOUR))
    in_hour = Window.partitionBy(*_GROUP, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("near", F.max("newest").over(in_hour)).where("asks").drop("newest", "asks")
    earlier = Window.partitionBy(*_GROUP).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*_GROUP, "hour").agg(F.max("newest").alias("newest"))
    hours = hours.select(*_GROUP, "hour", F.max("newest").over(earlier).alias("far"))
    joined = found.join(hours, [*_GROUP, "hour"])
    return joined.withColumn("asked_price", F.coalesce("near", "far")["price"]).drop("near", "far", "hour")


def cached_price_errors(requests: DataFrame, reports: DataFrame, listings: DataFrame) -> DataFrame:
    """For each answered cached request and platform, the price shown, the one asked then, and the relative error.

    Requests for the report over all phrases, and those made before their
    report was written, are left out.  ``asked_price`` and ``error`` are null
    if nothing was known of the merchant's prices.
    """
    answered = lookup_reports(requests, reports).where((F.col("query_key") != ALL_KEY) & F.col("found") & (F.col("written_at") <= F.col("requested_at")))
    age = (micros("requested_at") - micros("written_at")) / HOUR
    rows = answered.select("request_id", "query_key", age.alias("age_hours"), micros("requested_at").alias("at"))
    rows = asked_prices(listings, rows.join(shown_prices(reports), "query_key"))
    error = (F.col("shown_price") - F.col("asked_price")) / F.col("asked_price")
    return rows.select("request_id", "platform", "age_hours", "shown_price", "asked_price", error.alias("error"))
