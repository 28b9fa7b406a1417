"""From saved shopping-search responses to clean flat listings.

Every step is a narrow transformation (parse, explode, project), except for
the single de-duplication of re-saved response copies.  No user-defined
function is involved: JSON decoding, price text rules and URL encoding are
Spark built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.functions import (
    count_or_zero,
    key_of_phrase,
    is_json,
    number_or_zero,
    numbers_as_text,
    percent_encode,
    whole_rupees,
)
from dealscope.schemas import OFFER_FIELDS, OFFER_ITEM

# The number of offers kept from one response, in array order, before any
# price check; and the longest product title kept in a listing.
OFFER_LIMIT = 15
TITLE_LENGTH = 60
# Shopping-search address used as the outbound link of an offer that has no
# usable merchant link; the percent-encoded search text follows it.
SEARCH_URL_PREFIX = "https://www.google.com/search?tbm=shop&q="
UNKNOWN_PLATFORM = "Unknown"

def _body_schema(items: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("error", T.StringType()),
            T.StructField("shopping_results", T.ArrayType(items)),
            T.StructField("_corrupt", T.StringType()),
        ]
    )


# Common bodies decode in one pass with the items as structs; a body with an
# item that is not an object is rejected by that schema and is decoded again
# with the items as JSON text, each item then decoded on its own.
_BODY = _body_schema(OFFER_ITEM)
_BODY_TEXT_ITEMS = _body_schema(T.StringType())
_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}
_OBJECT_TEXT = r"^[ \t\n\r]*\{"

OK, ERROR, INVALID = "ok", "error", "invalid"


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``: re-saved copies are identical, keep one."""
    return responses.dropDuplicates(["response_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``error_text``, ``item_count`` and the decoded ``_items``.

    ``ok``: the body is a JSON object holding a ``shopping_results`` array
    (possibly empty).  ``error``: an object without such an array.
    ``invalid``: null, empty, not JSON (a truncated body, or more text after
    the object) or not an object.
    ``_items`` holds the array's items as structs of text fields and is
    null unless the body is usable.

    Numbers keep the text they are written with.

    A body is decoded once with a fixed schema.  Only a body that schema
    rejects is decoded again (items as JSON text, then each item on its
    own, so a non-object item becomes a row of nulls).  One that is still
    rejected but valid JSON has a ``shopping_results`` of another type.

    No row is filtered here: a filter on the status would be pushed below
    the decoding and decode every body again.
    """
    parsed = responses.withColumn("_exact", numbers_as_text("body"))
    parsed = parsed.withColumn("_doc", F.from_json("_exact", _BODY, _JSON_OPTIONS))
    looks_like_object = F.col("body").rlike(_OBJECT_TEXT)
    fast_ok = F.col("_doc").isNotNull() & F.col("_doc._corrupt").isNull()
    parsed = parsed.withColumn(
        "_again", F.when(~fast_ok, F.from_json("_exact", _BODY_TEXT_ITEMS, _JSON_OPTIONS))
    )
    again_ok = F.col("_again").isNotNull() & F.col("_again._corrupt").isNull()
    decoded = fast_ok | again_ok
    valid_object_anyway = ~decoded & looks_like_object
    slow_items = F.transform("_again.shopping_results", lambda x: F.from_json(x, OFFER_ITEM))
    items = F.when(fast_ok, F.col("_doc.shopping_results")).otherwise(slow_items)
    has_items = F.when(fast_ok, F.col("_doc.shopping_results").isNotNull()).otherwise(
        F.col("_again.shopping_results").isNotNull()
    )
    status = (
        F.when(~is_json("body"), F.lit(INVALID))
        .when(decoded & looks_like_object, F.when(has_items, F.lit(OK)).otherwise(F.lit(ERROR)))
        .when(valid_object_anyway, F.lit(ERROR))
        .otherwise(F.lit(INVALID))
    )
    error_text = (
        F.when(fast_ok, F.col("_doc.error"))
        .when(again_ok, F.col("_again.error"))
        .when(valid_object_anyway, F.try_variant_get(F.try_parse_json("body"), "$.error", "string"))
    )
    out = parsed.withColumn("status", status)
    return (
        out.withColumn("error_text", F.when(F.col("status") != INVALID, error_text))
        .withColumn("_items", F.when(F.col("status") == OK, items))
        .withColumn("item_count", F.size("_items").cast("int"))
        .withColumn("item_count", F.when(F.col("status") == OK, F.col("item_count")))
        .drop("_exact", "_doc", "_again")
    )


def response_status(responses: DataFrame) -> DataFrame:
    """Each distinct response with its ``status``, ``error_text`` and ``item_count``.

    Copies are classified alike, so they are dropped after classifying:
    the shuffle that removes them moves a few small columns, not bodies.
    """
    classified = classify_responses(responses).select(
        "response_id", "search_query", "fetched_at", "status", "error_text", "item_count"
    )
    return distinct_responses(classified)


def response_items(responses: DataFrame, limit: int | None = OFFER_LIMIT) -> DataFrame:
    """Each distinct response with its first ``limit`` items as JSON text.

    ``_items`` is null for an unusable response, which then explodes into
    no offers.  The cut happens before any price check, so a dropped item
    is never replaced by a later one.  Copies are dropped after the cut,
    so the shuffle moves at most ``limit`` items per response instead of
    bodies.
    """
    items = F.col("_items") if limit is None else F.slice("_items", 1, limit)
    classified = classify_responses(responses).select(
        "response_id", "search_query", "fetched_at", items.alias("_items")
    )
    return distinct_responses(classified)


def offer_items(items: DataFrame, with_price: bool = False) -> DataFrame:
    """One row per item of ``response_items``, with its 0-based ``position``.

    Every item field comes out as text: a JSON string as it is, any other
    value as its JSON text, missing or null as null.  An item that is not
    an object gives a row whose fields are all null.  ``with_price`` adds
    ``_price``, the whole-rupee price, computed inside the array before it
    is exploded so that filtering on it never repeats the work.
    """
    parsed = F.col("_items")
    if with_price:
        parsed = F.transform(
            parsed, lambda o: F.struct(o.alias("o"), whole_rupees(o["price"]).alias("p"))
        )
    exploded = items.select(
        "response_id", "search_query", "fetched_at",
        F.posexplode(parsed).alias("position", "_offer"),
    )
    offer = F.col("_offer.o") if with_price else F.col("_offer")
    extra = [F.col("_offer.p").alias("_price")] if with_price else []
    return exploded.select(
        "response_id", F.col("position").cast("int").alias("position"),
        "search_query", "fetched_at",
        *[offer[f].alias(f) for f in OFFER_FIELDS], *extra,
    )


def explode_offers(responses: DataFrame, limit: int | None = OFFER_LIMIT) -> DataFrame:
    """The first ``limit`` offers of every distinct usable response, as text."""
    return offer_items(response_items(responses, limit))


def parse_prices(items: DataFrame) -> DataFrame:
    """Whole-rupee price of every item, null (and ``kept`` false) when unusable."""
    price = whole_rupees("price")
    return items.select(
        "response_id", "position", F.col("price").alias("price_text"),
        price.alias("price"), price.isNotNull().alias("kept"),
    )


def _chosen_link() -> Column:
    return F.coalesce(F.nullif(F.col("product_link"), F.lit("")), F.nullif(F.col("link"), F.lit("")))


def link_needs_fallback() -> Column:
    """True when an offer has no usable merchant link.

    The first non-empty of ``product_link`` and ``link`` is the merchant
    link; a ``#`` there (even with a good ``link``) counts as none.
    """
    chosen = _chosen_link()
    return chosen.isNull() | (chosen == F.lit("#"))


def resolved_link(prefix: str = SEARCH_URL_PREFIX) -> Column:
    """The outbound link, falling back to a shopping search for the offer.

    The search text is ``<title> <source> buy`` with the uncut title (or
    the phrase searched) and the source or nothing.
    """
    title = F.coalesce(F.col("title"), F.col("search_query"), F.lit(""))
    text = F.concat(title, F.lit(" "), F.coalesce(F.col("source"), F.lit("")), F.lit(" buy"))
    fallback = F.concat(F.lit(prefix), percent_encode(text))
    return F.when(link_needs_fallback(), fallback).otherwise(_chosen_link())


def resolve_links(items: DataFrame) -> DataFrame:
    """The chosen outbound link of every item and whether it is the fallback."""
    return items.select(
        "response_id", "position", resolved_link().alias("link"),
        link_needs_fallback().alias("fallback"),
    )


def project_listings(items: DataFrame) -> DataFrame:
    """Clean listings from priced items (``offer_items(..., with_price=True)``).

    Items whose price text is unusable are dropped.  The title defaults to
    the phrase and is cut to 60 characters, the platform defaults to
    ``Unknown``, rating and reviews to 0 (a review count is cut to a whole
    number) and the thumbnail to ''.  Date and time come from the
    response's fetch time, so a rerun gives the same rows.
    """
    priced = items.filter(F.col("_price").isNotNull())
    return priced.select(
        "response_id",
        "position",
        F.substring(F.coalesce("title", "search_query"), 1, TITLE_LENGTH).alias("product_name"),
        "search_query",
        F.coalesce("source", F.lit(UNKNOWN_PLATFORM)).alias("platform"),
        F.col("_price").cast("double").alias("price"),
        number_or_zero("rating").alias("rating"),
        count_or_zero("reviews").alias("reviews"),
        F.coalesce("thumbnail", F.lit("")).alias("thumbnail"),
        resolved_link().alias("link"),
        F.to_date("fetched_at").alias("date"),
        F.col("fetched_at").alias("observed_at"),
        key_of_phrase("search_query").alias("query_key"),
    )


def ingest(responses: DataFrame, limit: int = OFFER_LIMIT) -> DataFrame:
    """Responses to listings: parse, cut to ``limit``, de-duplicate, price, project."""
    return project_listings(offer_items(response_items(responses, limit), with_price=True))


def drop_reasons(responses: DataFrame, limit: int = OFFER_LIMIT) -> DataFrame:
    """Account for every distinct response and item: kept, or why dropped.

    Response reasons: ``invalid_body``, ``error_body`` and ``empty_results``.
    Item reasons over usable responses: ``beyond_limit`` (index at or past
    the limit), ``bad_price`` (within the limit, unusable price) and
    ``kept``.  ``responses`` counts distinct responses with at least one
    case of a reason; ``items`` counts items (0 for response reasons).
    """
    classified = distinct_responses(
        classify_responses(responses).select("response_id", "search_query", "fetched_at", "status", "item_count", "_items")
    )
    response_reason = (
        F.when(F.col("status") == INVALID, F.lit("invalid_body"))
        .when(F.col("status") == ERROR, F.lit("error_body"))
        .when(F.col("item_count") == 0, F.lit("empty_results"))
    )
    per_response = (
        classified.groupBy(response_reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("responses"), F.lit(0).cast("long").alias("items"))
        .filter(F.col("reason").isNotNull())
    )
    items = offer_items(classified, with_price=True)
    item_reason = (
        F.when(F.col("position") >= limit, F.lit("beyond_limit"))
        .when(F.col("_price").isNull(), F.lit("bad_price"))
        .otherwise(F.lit("kept"))
    )
    per_item = (
        items.select("response_id", item_reason.alias("reason"))
        .groupBy("reason")
        .agg(F.countDistinct("response_id").alias("responses"), F.count(F.lit(1)).alias("items"))
    )
    return per_response.unionByName(per_item)


def link_fallback_rate(items: DataFrame) -> DataFrame:
    """Per platform: ingested offers, those given the search fallback link, and the share.

    ``items`` are offer items with their price (``offer_items(...,
    with_price=True)``); only the ones ingest keeps (usable price) count.
    The flag comes from the item's own link fields, not from the shape of
    the resulting URL.
    """
    priced = items.filter(F.col("_price").isNotNull())
    return (
        priced.groupBy(F.coalesce("source", F.lit(UNKNOWN_PLATFORM)).alias("platform"))
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.sum(link_needs_fallback().cast("long")).alias("fallbacks"),
        )
        .withColumn("fallback_share", F.col("fallbacks") / F.col("offers"))
    )
