"""Best-offer analysis jobs against their SQL statements and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealscope.operators import scoring
from dealscope.plans import analysis as A
from dealscope.schemas import LISTINGS
from tests.conftest import assert_matches_sql

JOBS = [
    "filter_valid_prices",
    "filter_query_batch",
    "count_listings",
    "platform_stats",
    "phrase_price_range",
    "listing_deal_scores",
    "analyze_best_offers",
    "analyze_one_phrase",
    "deal_label_distribution",
    "platform_win_share",
    "top_savings_offers",
    "best_offer_daily_winner",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, medium, name):
    job = getattr(A, name)
    assert_matches_sql(job(spark, medium), medium, getattr(A, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["analyze_best_offers", "platform_win_share", "best_offer_daily_winner"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    job = getattr(A, name)
    assert_matches_sql(job(spark, odd), odd, getattr(A, name.upper() + "_SQL"))


def _phone(spark):
    # Made-up listings for the test: one phrase over six merchants.
    rows = [
        ("A", 1000.0), ("A", 1500.0), ("B", 1200.0), ("B", 1200.0), ("C", 1400.0),
        ("D", 1600.0), ("E", 1800.0), ("E", 1999.0), ("F", None), ("F", 0.0), ("F", -5.0),
    ]
    data = [
        (f"{p} offer", "phone", p, price, 4.0, 10, "", f"https://{p}.example", "2026-03-02", None, 1, i)
        for i, (p, price) in enumerate(rows)
    ]
    return spark.createDataFrame(data, LISTINGS)


def test_worked_example(spark):
    best = scoring.analyze(_phone(spark)).orderBy("platform").collect()
    got = [(r.platform, r.price, r.min_price, r.max_price, r.avg_price, r.deal_score,
            r.recommendation, r.savings) for r in best]
    assert got == [
        ("A", 1000.0, 1000.0, 1500.0, 1250.0, 100.0, "Buy Now!", 999.0),
        ("B", 1200.0, 1200.0, 1200.0, 1200.0, 80.0, "Buy Now!", 799.0),
        ("B", 1200.0, 1200.0, 1200.0, 1200.0, 80.0, "Buy Now!", 799.0),
        ("C", 1400.0, 1400.0, 1400.0, 1400.0, 60.0, "Good Deal", 599.0),
        ("D", 1600.0, 1600.0, 1600.0, 1600.0, 40.0, "Average Price", 399.0),
        ("E", 1800.0, 1800.0, 1999.0, 1900.0, 20.0, "Overpriced", 199.0),
    ]
    counts = scoring.count_listings(scoring.filter_valid_prices(_phone(spark))).collect()
    assert counts[0].listings == 8


def test_label_boundary_uses_rounded_score(spark):
    data = [
        ("x", "r", "P", p, 0.0, 0, "", "l", "2026-03-02", None, 1, i)
        for i, p in enumerate([1000.0, 10999.0, 3004.0, 3006.0])
    ]
    df = spark.createDataFrame(data, LISTINGS)
    scored = {r.price: (r.deal_score, r.recommendation) for r in scoring.score_listings(df).collect()}
    assert scored[3004.0] == (80.0, "Buy Now!")
    assert scored[3006.0] == (79.9, "Good Deal")


def test_nan_infinite_and_null_prices_are_dropped(spark):
    data = [
        ("x", "q", "P", p, 0.0, 0, "", "l", "d", None, 1, i)
        for i, p in enumerate([float("nan"), float("inf"), float("-inf"), None, 0.0, -5.0, 7.0])
    ]
    df = spark.createDataFrame(data, LISTINGS)
    assert [r.price for r in scoring.filter_valid_prices(df).collect()] == [7.0]


def test_invariants(spark, medium):
    best = A.analyze_best_offers(spark, medium)
    bad = best.filter(
        (F.col("price") != F.col("min_price"))
        | (F.col("deal_score") < 0) | (F.col("deal_score") > 100) | (F.col("savings") < 0)
    )
    assert bad.count() == 0
    tops = best.groupBy("search_query").agg(F.max("deal_score").alias("m"))
    assert tops.filter(F.col("m") != 100.0).count() == 0
    ranks = [r.deal_rank for r in best.select("deal_rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_result_does_not_depend_on_partitioning(spark, medium):
    base = A.analyze_best_offers(spark, medium)
    listings = spark.read.parquet(f"{medium}/offer_listings.parquet").repartition(13)
    again = scoring.rank_by_deal(scoring.analyze(listings))
    assert sorted(base.collect()) == sorted(again.collect())


def test_empty_phrase_gives_empty_result(spark, medium):
    assert A.analyze_one_phrase(spark, medium, phrase="no such phrase").count() == 0
