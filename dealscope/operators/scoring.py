"""Price statistics, deal scores and best offers for many phrases at once.

Statistics are grouped by the phrase exactly as typed (``search_query``;
case and spaces count, null is one group) and by the platform text.  They
are computed with ``groupBy`` rather than analytic windows: a grouped
aggregate combines partial results on the map side, so one phrase holding a
large share of all rows never lands in a single task.  The per-group
results are small and are joined back where rows need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import deal_score, is_valid_price, recommendation, savings
from dealscope.operators.ranking import number_rows
from dealscope.schemas import RESULT_COLUMNS

PHRASE, PLATFORM = "search_query", "platform"


def filter_valid_prices(listings: DataFrame) -> DataFrame:
    """Keep listings whose price is usable: not null, not NaN, finite, above 0.

    The filter must run before any statistic, because the statistics are
    taken over usable prices only.
    """
    return listings.filter(is_valid_price("price"))


def filter_query(listings: DataFrame, query: str | None = None) -> DataFrame:
    """Rows of one phrase, matched exactly; no phrase (or '') keeps all rows."""
    if not query:
        return listings
    return listings.filter(F.col(PHRASE) == F.lit(query))


def filter_phrases(listings: DataFrame, phrases: DataFrame, column: str = "phrase") -> DataFrame:
    """Rows whose phrase equals one of ``phrases[column]`` exactly.

    A semi join emits each listing at most once however many requests name
    its phrase; the phrase list is de-duplicated first so the join's build
    side stays as small as the set of distinct phrases.
    """
    wanted = phrases.select(F.col(column).alias("_phrase")).dropDuplicates()
    return listings.join(wanted, F.col(PHRASE) == F.col("_phrase"), "left_semi")


def count_listings(valid: DataFrame, by_query: bool = True) -> DataFrame:
    """Number of usable listings per phrase (phrases with none are absent), or in all."""
    counted = valid.groupBy(PHRASE) if by_query else valid.groupBy()
    return counted.agg(F.count(F.lit(1)).alias("listings"))


def platform_stats(valid: DataFrame) -> DataFrame:
    """Minimum, maximum and mean price (rounded half up) per phrase and platform."""
    return valid.groupBy(PHRASE, PLATFORM).agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.round(F.avg("price"), 0).alias("avg_price"),
        F.count(F.lit(1)).alias("listings"),
    )


def phrase_range(pair_stats: DataFrame) -> DataFrame:
    """Cheapest and dearest price per phrase, from per-platform statistics.

    Aggregating the per-platform results instead of the rows makes the
    second step work on one row per phrase and platform; it also counts
    the platforms, the null platform included, without a distinct
    aggregate.
    """
    return pair_stats.groupBy(PHRASE).agg(
        F.min("min_price").alias("global_min"),
        F.max("max_price").alias("global_max"),
        F.count(F.lit(1)).alias("platforms"),
    )


def score_listings(valid: DataFrame) -> DataFrame:
    """Every usable listing with its deal score, label and savings.

    Each row needs its phrase's range, a table with one row per phrase.
    Adaptive execution broadcasts that table when its measured size allows
    and otherwise splits the rows of a heavy phrase over several tasks.
    """
    ranges = phrase_range(platform_stats(valid)).select(F.col(PHRASE).alias("_phrase"), "global_min", "global_max")
    joined = valid.join(ranges, F.col(PHRASE).eqNullSafe(F.col("_phrase"))).drop("_phrase")
    scored = joined.withColumn("deal_score", deal_score("price", "global_min", "global_max"))
    return scored.withColumn("recommendation", recommendation("deal_score")).withColumn(
        "savings", savings("price", "global_max")
    )


def best_offers(valid: DataFrame) -> DataFrame:
    """The cheapest listings of each phrase and platform, with all ties.

    Repeated rows at the minimum all stay (a repeat search weights the mean
    and shows as a tie).  The rows at the minimum are those ranked first by
    price within their phrase and platform; Spark plans that rank filter
    with a group limit before the shuffle, so each map task sends only its
    own cheapest rows of each group, however hot the group.  The
    per-platform statistics are aggregated once, the phrase's range comes
    from a window over those statistics (one row per platform of a
    phrase), and the two small results are joined.
    """
    phrase = Window.partitionBy(PHRASE)
    stats = (
        platform_stats(valid).drop("listings")
        .withColumn("global_min", F.min("min_price").over(phrase))
        .withColumn("global_max", F.max("max_price").over(phrase))
    )
    s = stats.select(
        F.col(PHRASE).alias("_phrase"), F.col(PLATFORM).alias("_platform"),
        "min_price", "max_price", "avg_price", "global_min", "global_max",
    )
    cheapest = Window.partitionBy(PHRASE, PLATFORM).orderBy("price")
    at_min = valid.withColumn("_rank", F.rank().over(cheapest)).filter(F.col("_rank") == 1).drop("_rank")
    joined = at_min.join(
        s, at_min[PHRASE].eqNullSafe(s["_phrase"]) & at_min[PLATFORM].eqNullSafe(s["_platform"]), "inner"
    ).drop("_phrase", "_platform")
    scored = joined.withColumn("deal_score", deal_score("price", "global_min", "global_max"))
    return scored.withColumn("recommendation", recommendation("deal_score")).withColumn(
        "savings", savings("price", "global_max")
    )


def format_results(best: DataFrame) -> DataFrame:
    """The fifteen result fields, with nulls shown as the reports show them.

    Null text becomes '', null numbers 0, and a null or empty link '#'.
    """
    text = ("product_name", PHRASE, PLATFORM, "recommendation", "thumbnail", "date")
    cols = []
    for name in RESULT_COLUMNS:
        c = F.col(name)
        if name == "link":
            c = F.coalesce(F.nullif(c, F.lit("")), F.lit("#"))
        elif name in text:
            c = F.coalesce(c.cast("string"), F.lit(""))
        elif name == "reviews":
            c = F.coalesce(c, F.lit(0))
        else:
            c = F.coalesce(c, F.lit(0.0))
        cols.append(c.alias(name))
    return best.select(*cols)


def analyze(listings: DataFrame, query: str | None = None) -> DataFrame:
    """Best offer on each platform for each phrase (or one phrase), scored.

    Valid-price filter, optional exact phrase filter, per-platform and
    per-phrase statistics, score, label, savings and the cheapest rows with
    ties, formatted as report results.  Unordered; see ``rank_by_deal``.
    """
    valid = filter_query(filter_valid_prices(listings), query)
    return format_results(best_offers(valid))


def deal_order(with_phrase: bool = True) -> list[Column]:
    """Deal order: score descending, then the remaining result fields."""
    first = [F.col("deal_score").desc()]
    rest = [PHRASE, "price", PLATFORM, "product_name"] if with_phrase else ["price", PLATFORM, "product_name"]
    rest += [c for c in RESULT_COLUMNS if c not in rest and c != "deal_score"]
    return first + [F.col(c).asc() for c in rest]


def order_by_deal(results: DataFrame, with_phrase: bool = True) -> DataFrame:
    """Sort results in deal order (a range-partitioned sort, no limit)."""
    return results.orderBy(*deal_order(with_phrase))


def rank_by_deal(results: DataFrame, with_phrase: bool = True) -> DataFrame:
    """Add ``deal_rank``: 1-based position in deal order."""
    return number_rows(results, deal_order(with_phrase), "deal_rank")
