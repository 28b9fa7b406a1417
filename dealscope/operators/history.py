"""The retained price history: keys, arrival order, retention and appends.

The history keeps the latest listings of each phrase key.  Retention is a
``row_number()`` filter over ``partitionBy(query_key)``; Spark plans such a
filter with a group limit on each side of the shuffle, so every map task
sends at most ``keep`` rows per key and a very hot key costs no more to
retain than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions import key_of_phrase, strip_white_space
from dealscope.schemas import LISTING_COLUMNS, RETAINED_COLUMNS

# Listings kept per phrase key.
KEEP = 50
_ORDER_HEAD = ("observed_at", "response_id", "position")


def with_query_key(listings: DataFrame) -> DataFrame:
    """Add ``query_key``: the phrase trimmed, spaces to ``_``, lower-cased."""
    return listings.withColumn("query_key", key_of_phrase("search_query"))


def arrival_order(newest_first: bool = False) -> list[Column]:
    """Arrival order: time, response, position, then the other columns; nulls first.

    ``newest_first`` gives the exact reverse (descending, nulls last).
    """
    names = list(_ORDER_HEAD) + [c for c in LISTING_COLUMNS if c not in _ORDER_HEAD]
    if newest_first:
        return [F.col(c).desc_nulls_last() for c in names]
    return [F.col(c).asc_nulls_first() for c in names]


def newest_rank(keyed: DataFrame, name: str = "_newest") -> DataFrame:
    """Add ``name`` = 1 for a key's newest row, 2 for the next, and so on."""
    w = Window.partitionBy("query_key").orderBy(*arrival_order(newest_first=True))
    return keyed.withColumn(name, F.row_number().over(w))


def retain_latest(listings: DataFrame, keep: int | None = KEEP) -> DataFrame:
    """Keep the last ``keep`` listings per key in arrival order.

    No price check and no de-duplication: exact repeats each take a slot,
    and rows of one key never displace another key's.  ``keep=None`` keeps
    everything.  A ``query_key`` column is added when missing.
    """
    keyed = listings if "query_key" in listings.columns else with_query_key(listings)
    keyed = keyed.select(*RETAINED_COLUMNS)
    if keep is None:
        return keyed
    return newest_rank(keyed).filter(F.col("_newest") <= keep).drop("_newest")


def append_history(history: DataFrame, new: DataFrame, keep: int | None = KEEP) -> DataFrame:
    """Append new listings without de-duplicating, then re-apply retention.

    The new rows are aligned to the history's columns by name; an empty
    batch leaves the retained history as it was.
    """
    def shape(df: DataFrame) -> DataFrame:
        if "query_key" not in df.columns:
            df = with_query_key(df)
        cols = []
        for c in RETAINED_COLUMNS:
            col = F.col(c)
            if c == "date":
                col = col.cast("string")
            cols.append(col.alias(c))
        return df.select(*cols)

    return retain_latest(shape(history).unionByName(shape(new)), keep)


def consolidate_history(*histories: DataFrame) -> DataFrame:
    """Bag union of listing histories by column name; absent columns become null.

    Nothing is de-duplicated: the same listing kept in two histories
    appears twice.  For histories stored as files, one multi-file scan
    does the same work.
    """
    if not histories:
        raise ValueError("consolidate_history needs at least one history")
    merged = histories[0]
    for other in histories[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged


def overflow(listings: DataFrame, keep: int = KEEP) -> DataFrame:
    """Keys holding more than ``keep`` rows, how many retention drops, and the oldest kept time."""
    keyed = with_query_key(listings)
    counts = keyed.groupBy("query_key").agg(F.count(F.lit(1)).alias("rows")).filter(
        F.col("rows") > keep
    )
    oldest = (
        newest_rank(keyed.select(*RETAINED_COLUMNS))
        .filter(F.col("_newest") == keep)
        .select(F.col("query_key").alias("_key"), F.col("observed_at").alias("oldest_kept"))
    )
    joined = counts.join(oldest, counts["query_key"].eqNullSafe(oldest["_key"]), "left")
    return joined.select(
        "query_key", "rows", (F.col("rows") - F.lit(keep)).alias("dropped"), "oldest_kept"
    )


def duplicate_report(listings: DataFrame) -> DataFrame:
    """Per key: rows, distinct rows, distinct offers and the repeats of each.

    Counted in two grouped steps per measure (first by key and row or
    offer, then by key), so no task ever holds a key's rows at once.
    Grouping treats nulls as equal and NaN as equal.
    """
    keyed = with_query_key(listings)
    offer = ["product_name", "platform", "price", "link"]
    per_row = keyed.groupBy("query_key", *LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    rows = per_row.groupBy("query_key").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    offers = (
        keyed.groupBy("query_key", *offer).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(F.col("query_key").alias("_key")).agg(F.count(F.lit(1)).alias("distinct_offers"))
    )
    joined = rows.join(offers, rows["query_key"].eqNullSafe(offers["_key"]))
    return joined.select(
        "query_key",
        F.col("rows").cast("long").alias("rows"),
        "distinct_rows",
        "distinct_offers",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
        (F.col("rows") - F.col("distinct_offers")).cast("long").alias("repeated_offers"),
    )


def key_collisions(listings: DataFrame) -> DataFrame:
    """Keys shared by at least two exact spellings, with the sorted spellings and row count.

    Each key's list holds one entry per spelling, so its size is bounded by
    the spellings of one phrase, not by its rows.
    """
    keyed = with_query_key(listings.filter(F.col("search_query").isNotNull()))
    spellings = keyed.groupBy("query_key", "search_query").agg(F.count(F.lit(1)).alias("_n"))
    return (
        spellings.groupBy("query_key")
        .agg(
            F.array_sort(F.collect_list("search_query")).alias("spellings"),
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("_k"),
        )
        .filter(F.col("_k") >= 2)
        .select("query_key", "spellings", F.col("rows").cast("long").alias("rows"))
    )


def query_keys(listings: DataFrame) -> DataFrame:
    """Each distinct non-null phrase spelling with its key."""
    phrases = listings.select("search_query").filter(F.col("search_query").isNotNull()).distinct()
    return phrases.select("search_query", key_of_phrase("search_query").alias("query_key"))


def platform_variants(listings: DataFrame) -> DataFrame:
    """Merchant names that differ only in case or surrounding white space."""
    norm = F.lower(strip_white_space("platform"))
    names = (
        listings.filter(F.col("platform").isNotNull())
        .groupBy(norm.alias("norm"), "platform")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        names.groupBy("norm")
        .agg(
            F.array_sort(F.collect_list("platform")).alias("variants"),
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("_k"),
        )
        .filter(F.col("_k") >= 2)
        .select("norm", "variants", F.col("rows").cast("long").alias("rows"))
    )
