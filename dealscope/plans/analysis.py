"""Best-offer analysis jobs over the listing history log.

Each job takes a Spark session and the folder holding the tables and
returns a lazy DataFrame.  The SQL constants beside the jobs state the same
results in plain SQL over the same tables; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealscope.functions import clean_phrase, key_of_phrase
from dealscope.operators import scoring
from dealscope.operators.ranking import top_rows
from dealscope.sources.tables import listings, search_requests

# Phrase analysed by ``analyze_one_phrase`` when none is given: the service's
# most requested phrase.
DEFAULT_PHRASE = "Zorvik X2 Pro 256GB"
TOP_SAVINGS = 100

# Shared SQL pieces for the checks: usable prices, and Spark's half-up
# rounding of a double's decimal text.
VALID_SQL = "price > 0 AND isfinite(price)"


def _round_sql(expr: str, digits: int) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


def filter_valid_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with a usable price, every column unchanged."""
    return scoring.filter_valid_prices(listings(spark, folder))


FILTER_VALID_PRICES_SQL = f"SELECT * FROM offer_listings WHERE {VALID_SQL}"


def filter_query_batch(spark: SparkSession, folder: str) -> DataFrame:
    """History rows of the phrases a batch of search requests asks for.

    Phrases are cleaned (white space runs become one space, then trimmed)
    and must have at least two characters; the match is exact and
    case-sensitive.  Each listing appears once however many requests name
    its phrase.
    """
    requests = search_requests(spark, folder).filter(F.col("endpoint") == "search")
    phrases = requests.select(clean_phrase("phrase").alias("phrase")).filter(
        F.length("phrase") >= 2
    )
    return scoring.filter_phrases(listings(spark, folder), phrases, "phrase")


CLEAN_PHRASE_SQL = (
    "trim(regexp_replace(phrase, '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g'))"
)
STRIP_SQL_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def key_sql(col: str) -> str:
    """SQL for the key of a stored phrase (see ``key_of_phrase``)."""
    stripped = f"regexp_replace({col}, '^{STRIP_SQL_CLASS}+|{STRIP_SQL_CLASS}+$', '', 'g')"
    return f"lower(replace({stripped}, ' ', '_'))"


FILTER_QUERY_BATCH_SQL = f"""
SELECT l.* FROM offer_listings l
WHERE l.search_query IN (
  SELECT {CLEAN_PHRASE_SQL} FROM search_requests
  WHERE endpoint = 'search' AND length({CLEAN_PHRASE_SQL}) >= 2)
"""


def count_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Usable listings per phrase; phrases with none get no row."""
    return scoring.count_listings(scoring.filter_valid_prices(listings(spark, folder)))


COUNT_LISTINGS_SQL = f"""
SELECT search_query, count(*) AS listings FROM offer_listings
WHERE {VALID_SQL} GROUP BY search_query
"""


def platform_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Price minimum, maximum, rounded mean and count per phrase and platform."""
    return scoring.platform_stats(scoring.filter_valid_prices(listings(spark, folder)))


PLATFORM_STATS_SQL = f"""
SELECT search_query, platform, min(price) AS min_price, max(price) AS max_price,
       {_round_sql('avg(price)', 0)} AS avg_price, count(*) AS listings
FROM offer_listings WHERE {VALID_SQL} GROUP BY search_query, platform
"""


def phrase_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest and dearest usable price per phrase, with its platform count."""
    valid = scoring.filter_valid_prices(listings(spark, folder))
    return scoring.phrase_range(scoring.platform_stats(valid))


PHRASE_PRICE_RANGE_SQL = f"""
SELECT search_query, min(price) AS global_min, max(price) AS global_max,
       count(DISTINCT platform) + max(CASE WHEN platform IS NULL THEN 1 ELSE 0 END) AS platforms
FROM offer_listings WHERE {VALID_SQL} GROUP BY search_query
"""


def listing_deal_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable listing scored against its phrase's price range."""
    scored = scoring.score_listings(scoring.filter_valid_prices(listings(spark, folder)))
    return scored.select(
        "product_name", "search_query", "platform", "price", "observed_at",
        "response_id", "position", "deal_score", "recommendation", "savings",
    )


def _score_sql(price: str, low: str, high: str) -> str:
    return _round_sql(f"(1 - ({price} - {low}) / ({high} - {low} + 1.0)) * 100", 1)


def _label_sql(score: str) -> str:
    return (
        f"CASE WHEN {score} >= 80 THEN 'Buy Now!' WHEN {score} >= 60 THEN 'Good Deal' "
        f"WHEN {score} >= 40 THEN 'Average Price' ELSE 'Overpriced' END"
    )


LISTING_DEAL_SCORES_SQL = f"""
WITH v AS (
  SELECT *, min(price) OVER (PARTITION BY search_query) AS gmin,
            max(price) OVER (PARTITION BY search_query) AS gmax
  FROM offer_listings WHERE {VALID_SQL}),
s AS (SELECT *, {_score_sql('price', 'gmin', 'gmax')} AS deal_score FROM v)
SELECT product_name, search_query, platform, price, observed_at, response_id, position,
       deal_score, {_label_sql('deal_score')} AS recommendation,
       {_round_sql('gmax - price', 0)} AS savings
FROM s
"""


def analyze_best_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: for every phrase, the cheapest offer on each platform.

    Rows carry the platform's price statistics, the deal score against the
    phrase's range, the label and the savings, with ties and repeats kept,
    and ``deal_rank`` numbers them in deal order.
    """
    return scoring.rank_by_deal(scoring.analyze(listings(spark, folder)))


BEST_OFFERS_CTE = f"""
v AS (SELECT * FROM offer_listings WHERE {VALID_SQL} {{phrase_filter}}),
w AS (
  SELECT *, min(price) OVER (PARTITION BY search_query, platform) AS min_price,
            max(price) OVER (PARTITION BY search_query, platform) AS max_price,
            avg(price) OVER (PARTITION BY search_query, platform) AS avg_raw,
            min(price) OVER (PARTITION BY search_query) AS gmin,
            max(price) OVER (PARTITION BY search_query) AS gmax
  FROM v),
b AS (
  SELECT *, {_score_sql('price', 'gmin', 'gmax')} AS score
  FROM w WHERE price = min_price),
r AS (
  SELECT coalesce(product_name, '') AS product_name, coalesce(search_query, '') AS search_query,
         coalesce(platform, '') AS platform, price,
         {_round_sql('avg_raw', 0)} AS avg_price, min_price, max_price,
         score AS deal_score, {_label_sql('score')} AS recommendation,
         {_round_sql('gmax - price', 0)} AS savings,
         coalesce(rating, 0) AS rating, coalesce(reviews, 0) AS reviews,
         coalesce(thumbnail, '') AS thumbnail, coalesce(nullif(link, ''), '#') AS link,
         coalesce(date, '') AS date
  FROM b)
"""
_RESULT_ORDER = (
    "price, platform, product_name, avg_price, min_price, max_price, recommendation, "
    "savings, rating, reviews, thumbnail, link, date"
)

ANALYZE_BEST_OFFERS_SQL = f"""
WITH {BEST_OFFERS_CTE.format(phrase_filter='')}
SELECT *, row_number() OVER (ORDER BY deal_score DESC, search_query, {_RESULT_ORDER}) AS deal_rank
FROM r
"""


BEST_OFFERS_SQL = f"""
WITH {BEST_OFFERS_CTE.format(phrase_filter='')}
SELECT * FROM r
"""


def analyze_one_phrase(spark: SparkSession, folder: str, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """The best-offer analysis of one phrase, as the service runs it per request.

    The phrase matches exactly (case-sensitive, no trimming); no usable row
    gives an empty result.  Ranks run in deal order within the phrase.
    """
    return scoring.rank_by_deal(scoring.analyze(listings(spark, folder), phrase), with_phrase=False)


ANALYZE_ONE_PHRASE_SQL = f"""
WITH {BEST_OFFERS_CTE.format(phrase_filter="AND search_query = '" + DEFAULT_PHRASE + "'")}
SELECT *, row_number() OVER (ORDER BY deal_score DESC, {_RESULT_ORDER}) AS deal_rank
FROM r
"""


def deal_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Best offers and phrases per platform and recommendation label."""
    best = scoring.analyze(listings(spark, folder))
    return best.groupBy("platform", "recommendation").agg(
        F.count(F.lit(1)).alias("offers"),
        F.countDistinct("search_query").alias("phrases"),
    )


DEAL_LABEL_DISTRIBUTION_SQL = f"""
WITH {BEST_OFFERS_CTE.format(phrase_filter='')}
SELECT platform, recommendation, count(*) AS offers, count(DISTINCT search_query) AS phrases
FROM r GROUP BY platform, recommendation
"""


def platform_win_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform, the phrases where it offers the cheapest usable price.

    The null platform is shown as '' and counted with any '' platform, so
    the statistics are grouped by that shown name from the start.
    """
    valid = scoring.filter_valid_prices(listings(spark, folder)).withColumn(
        "platform", F.coalesce("platform", F.lit(""))
    )
    pairs = valid.groupBy("search_query", "platform").agg(F.min("price").alias("min_price"))
    lows = pairs.groupBy("search_query").agg(F.min("min_price").alias("_low")).withColumnRenamed(
        "search_query", "_phrase"
    )
    joined = pairs.join(lows, pairs["search_query"].eqNullSafe(lows["_phrase"]))
    return joined.groupBy("platform").agg(
        F.sum((F.col("min_price") == F.col("_low")).cast("long")).alias("wins"),
        F.count(F.lit(1)).alias("phrases"),
    ).withColumn("win_share", F.col("wins") / F.col("phrases"))


PLATFORM_WIN_SHARE_SQL = f"""
WITH v AS (SELECT search_query, coalesce(platform, '') AS platform, price
           FROM offer_listings WHERE {VALID_SQL}),
p AS (SELECT search_query, platform, min(price) AS pmin FROM v GROUP BY ALL),
q AS (SELECT search_query, min(pmin) AS low FROM p GROUP BY ALL)
SELECT platform, sum(CASE WHEN pmin = low THEN 1 ELSE 0 END)::BIGINT AS wins, count(*) AS phrases,
       sum(CASE WHEN pmin = low THEN 1 ELSE 0 END) / count(*) AS win_share
FROM p JOIN q ON p.search_query IS NOT DISTINCT FROM q.search_query
GROUP BY platform
"""


def top_savings_offers(spark: SparkSession, folder: str, k: int = TOP_SAVINGS) -> DataFrame:
    """The ``k`` best offers that save the most against their phrase's dearest listing."""
    ranked = analyze_best_offers(spark, folder)
    top = top_rows(ranked, [F.col("savings").desc(), F.col("deal_rank").asc()], k, "savings_rank")
    return top.select(
        "savings_rank", "search_query", "platform", "product_name", "price",
        "max_price", "savings", "deal_score", "deal_rank",
    )


TOP_SAVINGS_OFFERS_SQL = f"""
WITH a AS ({ANALYZE_BEST_OFFERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY savings DESC, deal_rank) AS INTEGER) AS savings_rank,
       search_query, platform, product_name, price, max_price, savings, deal_score, deal_rank
FROM a ORDER BY savings DESC, deal_rank LIMIT {TOP_SAVINGS}
"""


def best_offer_daily_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Per phrase key and day, the platforms at that day's lowest usable price.

    The rows are first reduced to one per key, day and platform; the day's
    low and count then come from a window over those, whose partitions
    hold one row per merchant, never the day's listings.
    """
    valid = scoring.filter_valid_prices(listings(spark, folder)).filter(
        F.col("observed_at").isNotNull()
    )
    rows = valid.select(
        key_of_phrase("search_query").alias("query_key"),
        F.to_date("observed_at").alias("day"), "platform", "price",
    )
    per_platform = rows.groupBy("query_key", "day", "platform").agg(
        F.min("price").alias("low"), F.count(F.lit(1)).alias("n")
    )
    day = Window.partitionBy("query_key", "day")
    ranked = per_platform.withColumn("min_price", F.min("low").over(day)).withColumn(
        "listings", F.sum("n").over(day)
    )
    winner = F.when(F.col("low") == F.col("min_price"), F.col("platform"))
    return ranked.groupBy("query_key", "day", "min_price", "listings").agg(
        F.sort_array(F.collect_list(winner)).alias("platforms")
    ).select("query_key", "day", "min_price", "platforms", F.col("listings").cast("long").alias("listings"))


BEST_OFFER_DAILY_WINNER_SQL = f"""
WITH v AS (
  SELECT {key_sql('search_query')} AS query_key, CAST(observed_at AS DATE) AS day, platform, price
  FROM offer_listings WHERE {VALID_SQL} AND observed_at IS NOT NULL),
d AS (SELECT query_key, day, min(price) AS min_price, count(*) AS listings FROM v GROUP BY ALL)
SELECT d.query_key, d.day, d.min_price,
       coalesce((SELECT list_sort(list(DISTINCT v.platform)) FROM v
        WHERE v.query_key IS NOT DISTINCT FROM d.query_key AND v.day = d.day
          AND v.price = d.min_price AND v.platform IS NOT NULL), []) AS platforms,
       d.listings
FROM d
"""
