"""Insight jobs against their SQL statements; sketches within their stated error."""

from __future__ import annotations

import math

import pytest

from dealscope.plans import insights as I
from tests.conftest import assert_matches_sql, duck

JOBS = [
    "daily_phrase_prices",
    "lowest_price_ever",
    "price_drop_events",
    "phrase_platform_coverage",
    "platform_price_index",
    "accessory_price_outliers",
    "approx_top_platforms",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, medium, name):
    assert_matches_sql(getattr(I, name)(spark, medium), medium, getattr(I, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["lowest_price_ever", "price_drop_events", "platform_price_index"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(I, name)(spark, odd), odd, getattr(I, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_distinct_keys_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = dict(duck(folder).execute(I.EXACT_DISTINCT_KEYS_DAILY_SQL).fetchall())
    got = {r.day: r.distinct_keys for r in I.approx_distinct_keys_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_quantiles_within_rank_error(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    ranks: dict[str, dict[float, list[int]]] = {}
    sizes: dict[str, int] = {}
    for key, price, rank, n in duck(folder).execute(I.EXACT_PRICE_RANKS_SQL).fetchall():
        ranks.setdefault(key, {}).setdefault(price, []).append(rank)
        sizes[key] = n
    got = I.approx_price_quantiles(spark, folder).collect()
    assert {r.query_key for r in got} == set(sizes)
    for r in got:
        n = sizes[r.query_key]
        assert r.n == n
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            assert value in ranks[r.query_key]
            assert any(abs(k - target) <= slack for k in ranks[r.query_key][value])
