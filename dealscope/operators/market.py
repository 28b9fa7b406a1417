"""Merchant comparisons: coverage, relative price level and outlier listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions import is_valid_price
from dealscope.operators.stats import exact_median
from dealscope.operators.trends import usable_by_key

# A listing is an outlier when its price is below this fraction of its
# phrase's median price (a cover listed under a phone).
OUTLIER_FACTOR = 0.2


def coverage(listings: DataFrame) -> DataFrame:
    """Per key: distinct merchants and spellings with usable offers, and usable rows."""
    rows = usable_by_key(listings)
    return rows.groupBy("query_key").agg(
        F.countDistinct("platform").alias("platforms"),
        F.countDistinct("search_query").alias("spellings"),
        F.count(F.lit(1)).alias("listings"),
    )


def with_phrase_median(listings: DataFrame) -> DataFrame:
    """Usable rows of non-null phrases with ``phrase_median`` and ``ratio``.

    The exact median of a phrase is a grouped aggregate whose partial state
    holds one count per distinct price, merged across tasks: prices are
    whole rupees, so a phrase has few distinct prices however many rows it
    has.  The median reaches the rows through a plain join on the phrase,
    which adaptive execution broadcasts or splits as sizes demand.
    """
    rows = listings.filter(is_valid_price("price") & F.col("search_query").isNotNull())
    medians = rows.groupBy("search_query").agg(
        F.median("price").alias("phrase_median")
    )
    return rows.join(medians, "search_query").select(*rows.columns, "phrase_median").withColumn("ratio", F.col("price") / F.col("phrase_median"))


def price_index(listings: DataFrame) -> DataFrame:
    """Per merchant, the median of its prices relative to each phrase's median.

    A large merchant holds a large share of all listings and its ratios
    are nearly all distinct, so their median is found with
    ``exact_median``, which never gathers one merchant's values in a task.
    """
    rows = with_phrase_median(listings).withColumn("platform", F.coalesce("platform", F.lit("")))
    index = exact_median(rows, ["platform"], "ratio", "price_index")
    counts = rows.groupBy("platform").agg(F.count(F.lit(1)).alias("listings"))
    return index.join(counts, "platform").select("platform", "price_index", "listings")


def outliers(listings: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Listings priced below ``factor`` times their phrase's median."""
    rows = with_phrase_median(listings)
    low = rows.filter(F.col("price") < F.lit(factor) * F.col("phrase_median"))
    return low.select(
        "search_query", "platform", "product_name", "price", "phrase_median", "ratio",
        "response_id", "position",
    )
