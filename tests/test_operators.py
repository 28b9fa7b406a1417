"""Operators not covered through a job: folder scans, report forms, ordering, counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dealscope.operators import scoring
from dealscope.plans import analysis
from dealscope.sources.tables import listings


def test_order_by_deal_matches_the_rank(spark, small):
    ranked = analysis.analyze_best_offers(spark, small)
    ordered = scoring.order_by_deal(ranked.drop("deal_rank")).collect()
    by_rank = ranked.orderBy("deal_rank").drop("deal_rank").collect()
    assert ordered == by_rank


def test_count_in_all(spark, small):
    valid = scoring.filter_valid_prices(listings(spark, small))
    total = scoring.count_listings(valid, by_query=False).first().listings
    assert total == valid.count()
    assert total == scoring.count_listings(valid).agg(F.sum("listings")).first()[0]
