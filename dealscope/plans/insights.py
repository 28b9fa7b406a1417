"""Insight jobs over the listing history and request log: trends, merchants, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import approx, clusters, forecast, market, trends
from dealscope.plans.analysis import VALID_SQL, key_sql
from dealscope.plans.service import CLEAN_SQL, CLEAN_KEY_SQL
from dealscope.sources.tables import listings, search_requests


def daily_phrase_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count, lowest, highest and mean usable price of every phrase key."""
    return trends.daily_prices(listings(spark, folder))


def lowest_price_ever(spark: SparkSession, folder: str) -> DataFrame:
    """All-time lowest usable price per key, with when and where it was first seen."""
    return trends.lowest_ever(listings(spark, folder)).select(
        "query_key", "lowest_price", "first_seen", "platform", "times_seen"
    )


def price_drop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a key's lowest price on a platform fell by a tenth or more."""
    return trends.price_drops(listings(spark, folder))


def phrase_platform_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants and spellings carrying usable offers, per phrase key."""
    return market.coverage(listings(spark, folder))


def platform_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How expensive each merchant is relative to the median price of the same phrase."""
    return market.price_index(listings(spark, folder))


def accessory_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Listings priced far below their phrase's median, such as accessories."""
    return market.outliers(listings(spark, folder))


def approx_distinct_keys_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct phrase keys searched per day."""
    return approx.distinct_keys_daily(search_requests(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of usable prices per key."""
    return approx.price_quantiles(listings(spark, folder))


def approx_top_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten merchants carrying the most listings."""
    return approx.top_platforms(listings(spark, folder))


def product_match_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Offers grouped into products across merchants and phrases by similar titles."""
    return clusters.match_clusters(listings(spark, folder))


def price_forecast_next_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's forecast lowest daily price for the next seven days, with advice."""
    return forecast.forecast(forecast.daily_lows(listings(spark, folder)))


# SQL statements of the same results, for the checks.

_USABLE = f"""
SELECT *, {key_sql('search_query')} AS query_key FROM offer_listings
WHERE {VALID_SQL} AND search_query IS NOT NULL
"""

DAILY_PHRASE_PRICES_SQL = f"""
SELECT query_key, CAST(observed_at AS DATE) AS day, count(*) AS listings, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price
FROM ({_USABLE}) WHERE observed_at IS NOT NULL GROUP BY ALL
"""

LOWEST_PRICE_EVER_SQL = f"""
WITH v AS ({_USABLE}),
l AS (SELECT query_key, min(price) AS lowest FROM v GROUP BY query_key),
a AS (SELECT v.* FROM v JOIN l ON v.query_key = l.query_key AND v.price = l.lowest),
f AS (SELECT query_key, platform,
             row_number() OVER (PARTITION BY query_key ORDER BY observed_at NULLS LAST,
                                platform NULLS LAST) AS rn FROM a)
SELECT a.query_key, min(a.price) AS lowest_price, min(a.observed_at) AS first_seen,
       any_value(f.platform) AS platform, count(*) AS times_seen
FROM a JOIN f ON a.query_key = f.query_key AND f.rn = 1
GROUP BY a.query_key
"""

PRICE_DROP_EVENTS_SQL = f"""
WITH d AS (SELECT query_key, platform, CAST(observed_at AS DATE) AS day, min(price) AS day_min
           FROM ({_USABLE}) WHERE observed_at IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(day) OVER w AS prev_day, lag(day_min) OVER w AS prev_min FROM d
      WINDOW w AS (PARTITION BY query_key, platform ORDER BY day))
SELECT query_key, platform, day, prev_day, prev_min, day_min, (prev_min - day_min) / prev_min AS drop_pct
FROM p WHERE prev_min IS NOT NULL AND day_min <= CAST({1.0 - trends.DROP!r} AS DOUBLE) * prev_min
"""

PHRASE_PLATFORM_COVERAGE_SQL = f"""
SELECT query_key, count(DISTINCT platform) AS platforms, count(DISTINCT search_query) AS spellings,
       count(*) AS listings
FROM ({_USABLE}) GROUP BY query_key
"""


def _median_sql(source: str, group: str, value: str, name: str) -> str:
    return f"""
SELECT {group}, avg({value}) AS {name} FROM (
  SELECT {group}, {value}, row_number() OVER (PARTITION BY {group} ORDER BY {value}) AS rn,
         count(*) OVER (PARTITION BY {group}) AS n FROM ({source}) s) o
WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY {group}
"""


_WITH_MEDIAN = f"""
WITH v AS ({_USABLE}),
m AS ({_median_sql('SELECT * FROM v', 'search_query', 'price', 'phrase_median')}),
r AS (SELECT v.*, m.phrase_median, v.price / m.phrase_median AS ratio
      FROM v JOIN m ON v.search_query = m.search_query)
"""

PLATFORM_PRICE_INDEX_SQL = f"""
{_WITH_MEDIAN},
p AS (SELECT coalesce(platform, '') AS platform, ratio FROM r),
i AS ({_median_sql('SELECT * FROM p', 'platform', 'ratio', 'price_index')})
SELECT i.platform, i.price_index, c.listings FROM i
JOIN (SELECT platform, count(*) AS listings FROM p GROUP BY platform) c ON c.platform = i.platform
"""

ACCESSORY_PRICE_OUTLIERS_SQL = f"""
{_WITH_MEDIAN}
SELECT search_query, platform, product_name, price, phrase_median, ratio, response_id, position
FROM r WHERE price < CAST({market.OUTLIER_FACTOR!r} AS DOUBLE) * phrase_median
"""

APPROX_TOP_PLATFORMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, platform NULLS FIRST) AS INTEGER) AS rank,
       platform, count(*) AS listings
FROM offer_listings GROUP BY platform
ORDER BY listings DESC, platform NULLS FIRST LIMIT {approx.TOP_PLATFORMS}
"""

# Exact statements of what the two sketches estimate; their tests compare
# within the stated error instead of row for row.
EXACT_DISTINCT_KEYS_DAILY_SQL = f"""
SELECT CAST(requested_at AS DATE) AS day, count(DISTINCT {CLEAN_KEY_SQL}) AS distinct_keys
FROM search_requests WHERE endpoint IN ('search', 'cached') AND length({CLEAN_SQL}) >= 2
GROUP BY day
"""

EXACT_PRICE_RANKS_SQL = f"""
SELECT query_key, price, row_number() OVER (PARTITION BY query_key ORDER BY price) AS rank,
       count(*) OVER (PARTITION BY query_key) AS n
FROM ({_USABLE})
"""
