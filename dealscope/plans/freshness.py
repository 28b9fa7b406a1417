"""Jobs on how old data may get: expiry times for stored reports and waiting times for late responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import cached_prices, expiry, lateness, requests
from dealscope.sources.tables import listings, read_table, responses, search_requests, stored_reports

REPORT_LIVES = (1, 6, 24, 168)  # hours
WAITS = (0, 1, 6, 24, 72)  # hours


def simulate_report_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and fetches per day for several expiry times of stored reports."""
    return expiry.simulate_expiry(requests.valid_searches(search_requests(spark, folder)), REPORT_LIVES)


def watermark_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per day that a stream would lose for several waiting times."""
    return lateness.losses(responses(spark, folder), read_table(spark, folder, "response_saves"), WAITS)


def cached_answer_price_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How far each price in a cached answer was off what the merchant asked then."""
    return cached_prices.cached_price_errors(search_requests(spark, folder), stored_reports(spark, folder), listings(spark, folder))
