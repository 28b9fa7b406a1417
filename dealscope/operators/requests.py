"""Search-service request log: phrase cleaning, cache lookups and traffic counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions import clean_phrase, key_of_clean_phrase

SEARCH, CACHED, TRACKED = "search", "cached", "tracked"
# Shortest phrase the service accepts, in characters.
MIN_PHRASE_LENGTH = 2


def clean_requests(requests: DataFrame) -> DataFrame:
    """Add ``clean_phrase``, ``valid``, ``query_key`` and a rejection ``reason``.

    The clean phrase has every run of white space (tabs, newlines and
    no-break spaces included) made one space and is trimmed; it is valid
    with at least two characters.  The key is the clean phrase with spaces
    turned to ``_`` and lower-cased, and is null for a rejected phrase.
    """
    clean = clean_phrase("phrase")
    valid = clean.isNotNull() & (F.length(clean) >= MIN_PHRASE_LENGTH)
    reason = F.when(F.col("phrase").isNull(), F.lit("missing_phrase")).when(
        ~valid, F.lit("too_short")
    )
    return (
        requests.withColumn("clean_phrase", clean)
        .withColumn("valid", valid)
        .withColumn("query_key", F.when(F.col("valid"), key_of_clean_phrase("clean_phrase")))
        .withColumn("reason", reason)
    )


def valid_searches(requests: DataFrame) -> DataFrame:
    """Search requests whose phrase the service accepts, with clean phrase and key."""
    return clean_requests(requests.filter(F.col("endpoint") == SEARCH)).filter(F.col("valid"))


def lookup_reports(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Answer cached-report requests from the report store, flagging misses.

    The key comes from the clean phrase without a length check, so a typed
    ``all`` finds the all-phrases report.  Only the report's small columns
    take part in the join; the result arrays are never moved.
    """
    cached = requests.filter(F.col("endpoint") == CACHED).select(
        "request_id", "requested_at",
        key_of_clean_phrase(clean_phrase("phrase")).alias("query_key"),
    )
    store = reports.select(
        F.col("query_key").alias("_key"), "query", "total_listings", "written_at",
        F.lit(True).alias("found"),
    )
    joined = cached.join(store, cached["query_key"] == store["_key"], "left")
    return joined.select(
        "request_id", "query_key", F.coalesce("found", F.lit(False)).alias("found"),
        "query", "total_listings", "written_at", "requested_at",
    )


def hour_of(c: str) -> Column:
    """The wall-clock hour of a zone-free timestamp, still zone-free."""
    t = F.col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_volume(requests: DataFrame) -> DataFrame:
    """Requests per endpoint and hour of their own request time."""
    return requests.groupBy("endpoint", hour_of("requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def requests_per_key(requests: DataFrame) -> DataFrame:
    """Accepted search requests per phrase key."""
    return valid_searches(requests).groupBy("query_key").agg(F.count(F.lit(1)).alias("requests"))


def daily_hit_rate(lookups: DataFrame) -> DataFrame:
    """Cached-report requests per day, those that found a report, and the share."""
    return (
        lookups.groupBy(F.to_date("requested_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum(F.col("found").cast("long")).alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("requests"))
    )


def unanswered(requests: DataFrame, history_keys: DataFrame, report_keys: DataFrame) -> DataFrame:
    """Accepted searches whose key has neither history nor a stored report."""
    searches = valid_searches(requests).select("request_id", "query_key", "requested_at")
    no_history = searches.join(history_keys, "query_key", "left_anti")
    return no_history.join(report_keys, "query_key", "left_anti").select(
        "request_id", "query_key", "requested_at"
    )
