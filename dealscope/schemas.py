"""Explicit schemas for every table the engine reads or writes.

Readers always pass a schema, so no job pays for schema inference and a key
such as ``007`` stays text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Saved shopping-search responses: one row per saved response body.
RESPONSES = _struct(
    ("response_id", L), ("search_query", S), ("fetched_at", NTZ), ("body", S)
)

# When each copy of a response was saved.
RESPONSE_SAVES = _struct(("response_id", L), ("saved_at", NTZ))

# The fields of one shopping result, all read as text so that a bare JSON
# number keeps its digits and bad numbers can be judged later.
OFFER_FIELDS = ("title", "source", "price", "rating", "reviews", "thumbnail", "product_link", "link")
OFFER_ITEM = _struct(*((f, S) for f in OFFER_FIELDS))

# The parts of a response body the engine uses.  ``shopping_results`` is kept
# as raw JSON text per item so that an item that is not an object can be told
# apart from an object with missing keys.
RESPONSE_BODY = _struct(("error", S), ("shopping_results", T.ArrayType(S)))

# The listing history log, in the exchange column order plus its origin.
LISTINGS = _struct(
    ("product_name", S), ("search_query", S), ("platform", S), ("price", D),
    ("rating", D), ("reviews", I), ("thumbnail", S), ("link", S), ("date", S),
    ("observed_at", NTZ), ("response_id", L), ("position", I),
)
LISTING_COLUMNS = tuple(f.name for f in LISTINGS.fields)
RETAINED_COLUMNS = LISTING_COLUMNS + ("query_key",)

# The headed CSV exchange format: ten columns, the time as ISO text.
EXCHANGE = _struct(
    ("product_name", S), ("search_query", S), ("platform", S), ("price", D),
    ("rating", D), ("reviews", I), ("thumbnail", S), ("link", S), ("date", S),
    ("timestamp", S),
)
EXCHANGE_COLUMNS = tuple(f.name for f in EXCHANGE.fields)

# One history-file listing object, with numbers read as text and converted
# afterwards so an unconvertible value becomes null instead of failing.
HISTORY_OBJECT = _struct(
    ("product_name", S), ("search_query", S), ("platform", S), ("price", S),
    ("rating", S), ("reviews", S), ("thumbnail", S), ("link", S), ("date", S),
    ("timestamp", S),
)

HISTORY_FILES = _struct(("file_name", S), ("content", S), ("modified_at", NTZ))

# One best offer as the reports show it.
RESULT = _struct(
    ("product_name", S), ("search_query", S), ("platform", S), ("price", D),
    ("avg_price", D), ("min_price", D), ("max_price", D), ("deal_score", D),
    ("recommendation", S), ("savings", D), ("rating", D), ("reviews", I),
    ("thumbnail", S), ("link", S), ("date", S),
)
RESULT_COLUMNS = tuple(f.name for f in RESULT.fields)

STORED_REPORTS = _struct(
    ("query_key", S), ("query", S), ("total_listings", L),
    ("results", T.ArrayType(RESULT)), ("written_at", NTZ),
)

SEARCH_REQUESTS = _struct(
    ("request_id", L), ("endpoint", S), ("phrase", S), ("requested_at", NTZ)
)

# Schemas of the tables under their file names in a data folder.
TABLES = {
    "offer_listings": LISTINGS,
    "search_responses": RESPONSES,
    "response_saves": RESPONSE_SAVES,
    "history_files": HISTORY_FILES,
    "stored_reports": STORED_REPORTS,
    "search_requests": SEARCH_REQUESTS,
}
