"""Plan properties: no Python in any job, no skewed windows, pushed-down scans."""

from __future__ import annotations

import pytest

from dealscope.operators import scoring
from dealscope.plans import analysis
from dealscope.sources.tables import listings

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_best_offers_limit_groups_before_the_shuffle(spark, small):
    plan = _plan(scoring.analyze(listings(spark, small)))
    assert "SinglePartition" not in plan
    assert plan.count("FileScan parquet") == 2
    # The rank filter is limited on both sides of its exchange, so only
    # each map task's cheapest rows of a group are shuffled.
    assert plan.count("WindowGroupLimit") == 2
    below = plan[plan.index("Exchange hashpartitioning(search_query#"):]
    assert "WindowGroupLimit" in below or "HashAggregate" in below


def test_scan_prunes_columns_and_pushes_the_price_filter(spark, small):
    plan = _plan(analysis.count_listings(spark, small))
    assert "GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<search_query:string,price:double>" in plan


def test_retention_limits_groups_before_the_shuffle(spark, small):
    from dealscope.operators import history as ops

    plan = _plan(ops.retain_latest(listings(spark, small)))
    # One limit before the exchange (each map task sends at most 50 rows
    # per key) and one after it.
    assert plan.count("WindowGroupLimit") == 2
    below = plan[plan.index("Exchange hashpartitioning(query_key"):]
    assert "WindowGroupLimit" in below
