"""Ingestion jobs against their SQL statements, plus price and link cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealscope.functions import percent_encode, whole_rupees
from dealscope.operators import ingest as ops
from dealscope.schemas import RESPONSES


PRICE_CASES = [
    ("₹79,999.00", 79999), ("₹ 1,14,900", 114900), ("₹1,299.99", 1299), ("-₹5", -5),
    (None, None), ("", None), ("₹0.99", None), ("$12.99", None), ("Rs. 500", None),
    ("12d", None), ("nan", None), ("inf", None), ("1e3", None), ("१२३", None), ("30411", 30411),
]


def test_price_text_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "t string")
    got = [r.p for r in df.select(whole_rupees("t").alias("p")).collect()]
    assert got == [v for _, v in PRICE_CASES]


def test_percent_encoding_matches_url_quote(spark):
    df = spark.createDataFrame([("A/B 5* Shop buy ~x+y é",)], "t string")
    assert df.select(percent_encode("t")).first()[0] == "A/B%205%2A%20Shop%20buy%20~x%2By%20%C3%A9"


def _responses(spark, bodies):
    rows = [(i, "tv", None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES)


def test_link_cases(spark):
    # Made-up response bodies for the test.
    prefix = ops.SEARCH_URL_PREFIX
    body = (
        '{"shopping_results": ['
        '{"product_link": "p", "link": "l", "price": "₹10"},'
        '{"product_link": "", "link": "l", "price": "₹10"},'
        '{"product_link": "#", "link": "l", "title": "A/B 5*", "source": "Shop", "price": "₹10"},'
        '{"price": "₹10"}]}'
    )
    got = [r.link for r in ops.ingest(_responses(spark, [body])).orderBy("position").collect()]
    assert got == ["p", "l", prefix + "A/B%205%2A%20Shop%20buy", prefix + "tv%20%20buy"]


def test_cut_happens_before_price_check(spark):
    # A made-up response for the test: 3 unpriced items, then 17 priced ones.
    items = ['{"price": ""}'] * 3 + ['{"price": "₹5"}'] * 17
    body = '{"shopping_results": [' + ",".join(items) + "]}"
    assert ops.ingest(_responses(spark, [body])).count() == 12


def test_bad_bodies_give_no_listings(spark):
    # Made-up bodies for the test, several deliberately broken.
    bodies = [None, "", "{", '{"error": "quota"}', '{"shopping_results": []}', "[1]", '{"shopping_results": 5}']
    classified = ops.classify_responses(_responses(spark, bodies)).orderBy("response_id")
    assert [r.status for r in classified.collect()] == [
        "invalid", "invalid", "invalid", "error", "ok", "invalid", "error"
    ]
    assert ops.ingest(_responses(spark, bodies)).count() == 0


def test_defaults_and_copies_once(spark):
    # A made-up response for the test, saved twice.
    body = '{"shopping_results": [{"price": "₹1,000", "rating": "N/A", "reviews": "4.7", "title": null}]}'
    df = _responses(spark, [body]).withColumn("response_id", F.lit(7)).union(
        _responses(spark, [body]).withColumn("response_id", F.lit(7))
    )
    rows = ops.ingest(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.product_name, r.platform, r.price, r.rating, r.reviews, r.thumbnail) == (
        "tv", "Unknown", 1000.0, 0.0, 4, "",
    )


def test_numbers_and_json_are_read_strictly(spark):
    from dealscope.functions.prices import count_or_zero, number_or_zero
    from dealscope.operators.ingest import classify_responses

    text = spark.createDataFrame([("4.5",), ("12d",), ("nan",), ("1e2",), (None,), ("N/A",)], "t string")
    got = [tuple(r) for r in text.select(number_or_zero("t"), count_or_zero("t")).collect()]
    assert got == [(4.5, 4), (0.0, 0), (0.0, 0), (100.0, 100), (0.0, 0), (0.0, 0)]
    bodies = ['{"shopping_results": []}', "{'shopping_results': []}", '{"shopping_results": [{"price": NaN}]}']
    rows = spark.createDataFrame([(i, "q", None, b) for i, b in enumerate(bodies)], "response_id long, search_query string, fetched_at timestamp_ntz, body string")
    assert [r.status for r in classify_responses(rows).orderBy("response_id").collect()] == ["ok", "invalid", "invalid"]


def test_numbers_keep_the_text_they_are_written_with(spark):
    """Made-up bodies whose numbers ordinary decoding would write anew."""
    body = '{"shopping_results": [%s]}'
    offers = [("12345678.0", 12345678.0), ("1299.10", 1299.0), ("1e3", None), ("0.5", None), ("79999", 79999.0), ('"₹1,299.99"', 1299.0)]
    items = ", ".join(f'{{"title": "5.0 \\" : 1.50", "price": {price}, "rating": 4.50}}' for price, _ in offers)
    got = ops.explode_offers(_responses(spark, [body % items])).orderBy("position")
    assert [r.price for r in got.collect()] == [price.strip('"') for price, _ in offers]
    assert {(r.title, r.rating) for r in got.collect()} == {('5.0 " : 1.50', "4.50")}
    assert [r.price for r in ops.parse_prices(got).orderBy("position").collect()] == [price for _, price in offers]


def test_a_body_is_one_json_object(spark):
    bodies = ['{"shopping_results": []} x', '{"shopping_results": []} {}', '{"shopping_results": [], "a": 1, "a": 2.0}', ' {"error": "x"}\n', '{"shopping_results": 1.5, "a": 1, "a": 2}', '{"error": "it\'s"}']
    got = ops.classify_responses(_responses(spark, bodies)).orderBy("response_id")
    assert [r.status for r in got.collect()] == ["invalid", "invalid", "ok", "error", "error", "error"]
