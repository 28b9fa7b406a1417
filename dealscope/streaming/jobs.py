"""Structured Streaming forms of the engine's jobs.

Each ``*_stream`` function takes a streaming DataFrame and a state folder,
runs the stream over everything available and returns the current result
as a batch DataFrame.  Calling it again with the same state folder resumes
from the stream checkpoint: committed input is not read again and nothing
is lost.  The ``stream_*`` jobs read a table of a data folder as a stream
and keep their state in a new location of the shared work folder.

Stateless streams (de-duplication, ingest, cache lookups) use Spark's own
operators and file sink.  Streams whose result for a group changes when a
late row arrives (retention, best offers, price drops, hourly counts)
replace each touched group's rows in a state table (see ``BucketedTable``),
so superseded results never remain in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions import deal_score, is_valid_price, recommendation, savings
from dealscope.operators import history, ingest, requests, trends
from dealscope.operators.requests import hour_of
from dealscope.operators.scoring import format_results
from dealscope.schemas import LISTING_COLUMNS, RESPONSES, RETAINED_COLUMNS, STORED_REPORTS
from dealscope.plans import analysis as analysis_sql
from dealscope.plans import history as history_sql
from dealscope.plans import ingestion as ingestion_sql
from dealscope.plans import insights as insights_sql
from dealscope.plans import service as service_sql
from dealscope.plans.service import refresh, reports_of_history
from dealscope.sources.tables import listings as listings_table
from dealscope.sources.tables import responses as responses_table
from dealscope.sources.tables import stored_reports
from dealscope.sources.workspace import new_location
from dealscope.streaming.tables import (
    BucketedTable,
    event_time,
    prefer_disk_state,
    run_to_end,
    stored_once,
    stream_table,
)

# Lateness accepted for request-log lines, behind the newest time seen.
REQUEST_LATENESS = "48 hours"


def _file_sink(stream: DataFrame, state: str) -> DataFrame:
    prefer_disk_state(stream.sparkSession)
    run_to_end(stream.writeStream.format("parquet").option("path", f"{state}/out").outputMode("append"),
               f"{state}/checkpoint")
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{state}/out")


def dedup_responses_stream(responses: DataFrame, state: str) -> DataFrame:
    """Each response once, whichever micro-batch its first copy arrives in.

    The seen ids live in the stream's state store, which the checkpoint
    keeps across restarts.
    """
    return _file_sink(ingest.distinct_responses(responses), state)


def ingest_responses_stream(responses: DataFrame, state: str) -> DataFrame:
    """Listings of newly saved responses, appended to a listings table as they arrive.

    Copies re-saved in a later batch are dropped by the de-duplication
    state; no watermark is used, so late or undated responses are kept.
    """
    return _file_sink(ingest.ingest(responses), state)


def cache_lookups_stream(requests_log: DataFrame, reports: DataFrame, state: str) -> DataFrame:
    """Answer cached-report requests of the live log against the report store."""
    found = requests.lookup_reports(requests_log, reports).drop("requested_at")
    return _file_sink(found, state)


def request_counts_stream(requests_log: DataFrame, state: str, lateness: str = REQUEST_LATENESS) -> DataFrame:
    """Hourly request counts per endpoint, accepting lines up to ``lateness`` late.

    Counts are kept in the stream state; every batch writes the updated
    counts of the hours it touched as a new version of those hours.
    """
    spark = requests_log.sparkSession
    prefer_disk_state(spark)
    schema = T.StructType([
        T.StructField("endpoint", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
        T.StructField("requests", T.LongType()),
    ])
    table = BucketedTable(spark, f"{state}/counts", schema, ["endpoint", "hour"])
    counts = (
        requests_log.withColumn("_event", event_time("requested_at"))
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour"), "endpoint", hour_of("requested_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("endpoint", "hour", "requests"), batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(step), f"{state}/checkpoint")
    return table.current()


def retained_history_stream(listings: DataFrame, state: str, keep: int = history.KEEP) -> DataFrame:
    """The retained history kept up to date while listings stream in.

    Each batch merges its rows with the current rows of the keys it
    touches and retains ``keep`` per key; a late row older than a key's
    kept rows never enters.  Each batch's retained rows of the touched
    keys form a new snapshot version.
    """
    spark = listings.sparkSession
    keyed_schema = history.with_query_key(listings).select(*RETAINED_COLUMNS).schema
    table = BucketedTable(spark, f"{state}/history", keyed_schema, ["query_key"])

    def step(batch: DataFrame, batch_id: int) -> None:
        keyed = history.with_query_key(batch).select(*RETAINED_COLUMNS)
        old = table.touched(keyed.select("query_key").distinct(), batch_id)
        table.write(history.retain_latest(old.unionByName(keyed), keep), batch_id)

    run_to_end(listings.writeStream.foreachBatch(step), f"{state}/checkpoint")
    return table.current()


def phrase_reports_stream(listings: DataFrame, state: str, keep: int = history.KEEP) -> DataFrame:
    """The report of every phrase key, kept up to date while listings stream in.

    The retained history is one state table and the reports are another.  A
    batch first brings the history of its keys up to date.  The rows it stored
    for them then feed their reports, so no other key's report is touched.
    """
    spark = listings.sparkSession
    kept = BucketedTable(spark, f"{state}/history", history.with_query_key(listings).select(*RETAINED_COLUMNS).schema, ["query_key"])
    stored = BucketedTable(spark, f"{state}/reports", STORED_REPORTS, ["query_key"])

    def step(batch: DataFrame, batch_id: int) -> None:
        keyed = history.with_query_key(batch).select(*RETAINED_COLUMNS)
        keys = keyed.select("query_key").distinct()
        kept.write(history.retain_latest(kept.touched(keys, batch_id).unionByName(keyed), keep), batch_id)
        changed = kept.touched(keys, batch_id + 1)
        stored.write(reports_of_history(changed.drop("query_key")), batch_id)

    run_to_end(listings.writeStream.foreachBatch(step), f"{state}/checkpoint")
    return stored.current()


_PAIR = ["search_query", "platform"]


def best_offers_stream(listings: DataFrame, state: str) -> DataFrame:
    """Every phrase's best offer per platform, kept up to date as listings arrive.

    State per phrase: for each platform the price statistics (min, max,
    sum, count) and the rows at the platform's minimum, ties and repeats
    kept.  A batch combines its rows with that state for the phrases it
    touches: when a platform's minimum falls the old best rows drop out,
    when it stays the new rows at it join them.  Scores are derived from
    the state when the result is read, so they always use the phrase's
    current range.
    """
    spark = listings.sparkSession
    stat_fields = [
        T.StructField("p_min", T.DoubleType()), T.StructField("p_max", T.DoubleType()),
        T.StructField("p_sum", T.DoubleType()), T.StructField("p_count", T.LongType()),
    ]
    schema = T.StructType(list(listings.select(*LISTING_COLUMNS).schema.fields) + stat_fields)
    table = BucketedTable(spark, f"{state}/best", schema, ["search_query"])

    def step(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(is_valid_price("price")).select(*LISTING_COLUMNS)
        old = table.touched(valid.select("search_query").distinct(), batch_id)
        old_stats = old.select(*_PAIR, "p_min", "p_max", "p_sum", "p_count").dropDuplicates(_PAIR)
        new_stats = valid.groupBy(*_PAIR).agg(
            F.min("price").alias("p_min"), F.max("price").alias("p_max"),
            F.sum("price").alias("p_sum"), F.count(F.lit(1)).alias("p_count"),
        )
        stats = old_stats.unionByName(new_stats).groupBy(*_PAIR).agg(
            F.min("p_min").alias("p_min"), F.max("p_max").alias("p_max"),
            F.sum("p_sum").alias("p_sum"), F.sum("p_count").alias("p_count"),
        ).select(F.col("search_query").alias("_q"), F.col("platform").alias("_p"), "p_min", "p_max", "p_sum", "p_count")
        rows = old.select(*LISTING_COLUMNS).unionByName(valid)
        best = rows.join(
            stats,
            rows["search_query"].eqNullSafe(stats["_q"]) & rows["platform"].eqNullSafe(stats["_p"])
            & (rows["price"] == stats["p_min"]),
        ).drop("_q", "_p")
        table.write(best, batch_id)

    run_to_end(listings.writeStream.foreachBatch(step), f"{state}/checkpoint")
    return _score_state(table.current())


def _score_state(best: DataFrame) -> DataFrame:
    ranges = best.groupBy(F.col("search_query").alias("_q")).agg(
        F.min("p_min").alias("global_min"), F.max("p_max").alias("global_max")
    )
    joined = best.join(ranges, best["search_query"].eqNullSafe(ranges["_q"])).drop("_q")
    scored = (
        joined.withColumn("min_price", F.col("p_min"))
        .withColumn("max_price", F.col("p_max"))
        .withColumn("avg_price", F.round(F.col("p_sum") / F.col("p_count"), 0))
        .withColumn("deal_score", deal_score("price", "global_min", "global_max"))
    )
    scored = scored.withColumn("recommendation", recommendation("deal_score")).withColumn(
        "savings", savings("price", "global_max")
    )
    return format_results(scored)


def price_drop_alerts_stream(listings: DataFrame, state: str, drop: float = trends.DROP) -> DataFrame:
    """Price-drop alerts kept up to date as listings stream in.

    State per key and platform: the lowest price of each observed day.  A
    batch lowers the day lows it improves, recomputes the alerts of the
    groups it touched over all their days, and writes them as a new
    version, so an alert that a late row retracts disappears.
    """
    spark = listings.sparkSession
    schema = T.StructType([
        T.StructField("query_key", T.StringType()), T.StructField("platform", T.StringType()),
        T.StructField("day", T.DateType()), T.StructField("day_min", T.DoubleType()),
    ])
    table = BucketedTable(spark, f"{state}/day_lows", schema, ["query_key", "platform"])

    def step(batch: DataFrame, batch_id: int) -> None:
        lows = trends.day_lows(batch)
        old = table.touched(lows.select("query_key", "platform").distinct(), batch_id)
        merged = old.unionByName(lows).groupBy("query_key", "platform", "day").agg(
            F.min("day_min").alias("day_min")
        )
        table.write(merged, batch_id)

    run_to_end(listings.writeStream.foreachBatch(step), f"{state}/checkpoint")
    return trends.drops_from_day_lows(table.current(), drop)


def report_refresh_stream(
    requests_log: DataFrame, spark: SparkSession, folder: str, state: str
) -> DataFrame:
    """Refresh history and reports for each micro-batch of search requests.

    The starting history (the folder's listings, retained) is written once
    to the state folder; the starting reports are the folder's stored
    reports.  Each batch takes the current history and reports of the keys
    it asks for, runs the batch refresh on them alone, and writes the
    touched keys' new history and reports as versions named by the batch
    id, so a retried batch replaces its own output and a batch's work
    follows the keys it touches.  Responses are read from the folder's
    response table at each batch, so responses saved since the previous
    batch are found.
    """
    base_history = stored_once(history.retain_latest(listings_table(spark, folder)), f"{state}/base_history")
    base_reports = stored_reports(spark, folder)
    hist_table = BucketedTable(spark, f"{state}/history", base_history.schema, ["query_key"])
    report_table = BucketedTable(spark, f"{state}/reports", base_reports.schema, ["query_key"])

    def latest(table: BucketedTable, base: DataFrame, keys: DataFrame, batch_id: int) -> DataFrame:
        versions = table.touched(keys, batch_id)
        untouched_base = base.join(keys, "query_key", "left_semi").join(
            versions.select("query_key").distinct(), "query_key", "left_anti"
        )
        return versions.unionByName(untouched_base)

    def step(batch: DataFrame, batch_id: int) -> None:
        keys = requests.valid_searches(batch).select("query_key").distinct()
        new_history, new_reports = refresh(
            batch, responses_table(spark, folder),
            latest(hist_table, base_history, keys, batch_id),
            latest(report_table, base_reports, keys, batch_id),
        )
        hist_table.write(new_history, batch_id)
        report_table.write(new_reports, batch_id)

    run_to_end(requests_log.writeStream.foreachBatch(step), f"{state}/checkpoint")
    current = report_table.current()
    return current.unionByName(base_reports.join(current.select("query_key"), "query_key", "left_anti"))


# Jobs over a data folder: each reads one table as a stream from scratch.

def stream_ingest_responses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Turn saved responses into listings as they arrive."""
    src = stream_table(spark, folder, "search_responses")
    return ingest_responses_stream(src, state or new_location(spark, "stream_ingest"))


def stream_dedup_responses(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Drop re-saved copies from the incoming response stream."""
    src = stream_table(spark, folder, "search_responses")
    return dedup_responses_stream(src, state or new_location(spark, "stream_dedup")).select(*RESPONSES.fieldNames())


def stream_retained_history(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Maintain the retained history while listings stream in."""
    src = stream_table(spark, folder, "offer_listings")
    return retained_history_stream(src, state or new_location(spark, "stream_history"))


def stream_best_offers(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Keep every phrase's best offer per platform up to date."""
    src = stream_table(spark, folder, "offer_listings")
    return best_offers_stream(src, state or new_location(spark, "stream_best"))


def stream_request_counts_hourly(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Hourly request counts per endpoint from the live request log."""
    src = stream_table(spark, folder, "search_requests")
    return request_counts_stream(src, state or new_location(spark, "stream_counts")).select(
        "endpoint", "hour", "requests"
    )


def stream_price_drop_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Raise price-drop alerts as listings stream in."""
    src = stream_table(spark, folder, "offer_listings")
    return price_drop_alerts_stream(src, state or new_location(spark, "stream_drops"))


def stream_cache_lookups(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Answer cached-report requests from the live request log."""
    src = stream_table(spark, folder, "search_requests")
    return cache_lookups_stream(src, stored_reports(spark, folder), state or new_location(spark, "stream_cache"))


def stream_phrase_reports(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Keep the report of every phrase current while listings stream in."""
    src = stream_table(spark, folder, "offer_listings")
    return phrase_reports_stream(src, state or new_location(spark, "stream_reports"))


def stream_report_refresh(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Refresh history and reports as search requests stream in."""
    src = stream_table(spark, folder, "search_requests")
    return report_refresh_stream(src, spark, folder, state or new_location(spark, "stream_refresh"))



# SQL statements of the results over the whole stream, for the checks: each
# stream ends with the result of its batch counterpart.
STREAM_INGEST_RESPONSES_SQL = ingestion_sql.INGEST_RESPONSES_SQL
STREAM_DEDUP_RESPONSES_SQL = "SELECT DISTINCT response_id, search_query, fetched_at, body FROM search_responses"
STREAM_RETAINED_HISTORY_SQL = history_sql.RETAIN_HISTORY_SQL
STREAM_BEST_OFFERS_SQL = analysis_sql.BEST_OFFERS_SQL
STREAM_REQUEST_COUNTS_HOURLY_SQL = service_sql.REQUEST_VOLUME_HOURLY_SQL
STREAM_PRICE_DROP_ALERTS_SQL = insights_sql.PRICE_DROP_EVENTS_SQL
STREAM_CACHE_LOOKUPS_SQL = service_sql.LOOKUP_CACHED_REPORTS_SQL
