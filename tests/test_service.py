"""Search-service jobs against their SQL statements, plus the batch refresh."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from dealscope.operators import requests as req
from dealscope.plans import service as S
from dealscope.schemas import SEARCH_REQUESTS
from dealscope.sources.tables import listings, responses, search_requests, stored_reports
from tests.conftest import assert_matches_sql

JOBS = [
    "validate_search_requests",
    "lookup_cached_reports",
    "tracked_phrases",
    "stale_reports",
    "report_drift",
    "request_volume_hourly",
    "top_requested_phrases",
    "cache_hit_rate_daily",
    "unanswered_searches",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, medium, name):
    assert_matches_sql(getattr(S, name)(spark, medium), medium, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["validate_search_requests", "lookup_cached_reports", "unanswered_searches"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(S, name)(spark, odd), odd, getattr(S, name.upper() + "_SQL"))


def test_phrase_cleaning(spark):
    t = datetime.datetime(2026, 3, 2)
    phrases = [" Big\tTV ", "Big   TV", "big tv\n", "a", "  ", None, "all"]
    df = spark.createDataFrame(
        [(i, "cached", p, t) for i, p in enumerate(phrases)], SEARCH_REQUESTS
    )
    rows = req.clean_requests(df).orderBy("request_id").collect()
    assert [r.clean_phrase for r in rows] == ["Big TV", "Big TV", "big tv", "a", "", None, "all"]
    assert [r.valid for r in rows] == [True, True, True, False, False, False, True]
    assert [r.query_key for r in rows] == ["big_tv", "big_tv", "big_tv", None, None, None, "all"]


def test_refresh_touches_only_requested_keys(spark, medium):
    reqs = search_requests(spark, medium)
    batch = reqs.filter(F.col("endpoint") == "search").orderBy("request_id").limit(5)
    new_history, new_reports = S.refresh(
        batch, responses(spark, medium), listings(spark, medium), stored_reports(spark, medium)
    )
    keys = {r.query_key for r in req.valid_searches(batch).collect()}
    old = {r.query_key: r for r in stored_reports(spark, medium).collect()}
    new = {r.query_key: r for r in new_reports.collect()}
    assert set(old) <= set(new)
    for k, r in new.items():
        if k not in keys:
            assert r == old[k]
    assert any(k in keys and new[k] != old.get(k) for k in new)
    per_key = new_history.groupBy("query_key").count()
    assert per_key.filter(F.col("count") > 50).count() == 0


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
def test_refresh_history_changes_match_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    assert_matches_sql(S.refresh_history_changes(spark, folder), folder, S.REFRESH_HISTORY_CHANGES_SQL)


def test_a_second_refresh_changes_nothing(spark, small):
    latest = S.requested_phrases(search_requests(spark, small))
    once = S.persist_and_read(S.refresh_history(latest, responses(spark, small), listings(spark, small)), "t")
    again = S.refresh_history(latest, responses(spark, small), once.drop("query_key"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))


def test_every_valid_search_gets_one_reply(spark, medium):
    asked = {r.request_id: r.query_key for r in req.valid_searches(search_requests(spark, medium)).collect()}
    replies = S.search_replies(spark, medium).collect()
    assert sorted(r.request_id for r in replies) == sorted(asked)
    assert {r.status for r in replies} == {"ok", "no results"}
    for r in replies:
        assert r.query_key == asked[r.request_id]
        assert (r.status == "ok") == bool(r.results)


def test_phrase_reports_hold_at_most_a_keys_history(spark, medium):
    assert S.phrase_reports(spark, medium).agg(F.max(F.size("results"))).first()[0] <= 50
