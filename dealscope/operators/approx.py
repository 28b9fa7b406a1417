"""Approximate statistics for dashboards, each with a fixed memory bound per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators import requests as req
from dealscope.operators.ranking import top_rows
from dealscope.operators.trends import usable_by_key

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.1, 0.5, 0.9)
TOP_PLATFORMS = 10


def distinct_keys_daily(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct phrase keys asked per day (search and cached requests)."""
    asked = req.clean_requests(
        requests.filter(F.col("endpoint").isin(req.SEARCH, req.CACHED))
    ).filter(F.col("valid"))
    return asked.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.approx_count_distinct("query_key", rsd).alias("distinct_keys")
    )


def price_quantiles(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of usable prices per key, with exact n."""
    rows = usable_by_key(listings)
    agg = rows.groupBy("query_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", list(QUANTILES), accuracy).alias("_q"),
    )
    return agg.select(
        "query_key", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def top_platforms(listings: DataFrame, k: int = TOP_PLATFORMS) -> DataFrame:
    """The ``k`` merchants with the most listings.

    A grouped count over a low-cardinality key is combined on the map side
    and shuffles one row per merchant and task, which is already cheaper
    than any sketch, so the counts reported are exact.
    """
    counts = listings.groupBy("platform").agg(F.count(F.lit(1)).alias("listings"))
    top = top_rows(counts, [F.col("listings").desc(), F.col("platform").asc_nulls_first()], k, "rank")
    return top.select("rank", "platform", "listings")
