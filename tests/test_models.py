"""Product clusters and the price forecast, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
from pyspark.sql import functions as F

from dealscope.operators import forecast
from dealscope.plans import insights
from dealscope.sources.tables import listings
from tests.conftest import data_root


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_band = {}
    for title, band in edges:
        find(title)
        if band in by_band:
            parent[find(title)] = find(by_band[band])
        else:
            by_band[band] = title
    groups = {}
    for t in parent:
        groups.setdefault(find(t), set()).add(t)
    return {frozenset(g) for g in groups.values()}


def test_clusters_cover_every_titled_listing(spark, small):
    out = insights.product_match_clusters(spark, small)
    titled = listings(spark, small).filter("product_name IS NOT NULL").count()
    assert out.count() == titled


def test_clusters_mix_no_models(spark, medium):
    out = insights.product_match_clusters(spark, medium).select("cluster_id", "product_name").distinct().collect()
    models = {}
    for r in out:
        words = frozenset(w for w in re.findall(r"[a-z0-9]+", r.product_name.lower()) if re.search("[0-9]", w))
        models.setdefault(r.cluster_id, set()).add(words)
    assert sum(len(m) > 1 for m in models.values()) <= 0.02 * len(models)


def test_forecast_matches_weighted_sums(spark, small):
    lows = forecast.daily_lows(listings(spark, small))
    fits = {r.query_key: r for r in forecast.fit_trends(lows).collect()}
    series = {}
    for r in lows.collect():
        series.setdefault(r.query_key, []).append((r.x, r.day_min))
    assert fits.keys() == series.keys()
    for key, points in series.items():
        x, y = np.array(points).T
        weight = 0.5 ** ((x.max() - x) / forecast.HALF_LIFE_DAYS)
        assert fits[key].history_days == len(points)
        assert np.isclose(fits[key].level, np.average(y, weights=weight))
        if len(points) > 1:
            slope = np.polyfit(x - x.max(), y, 1, w=np.sqrt(weight))[0]
            assert np.isclose(fits[key].slope, slope, rtol=1e-4, atol=1e-4)


def test_forecast_beats_repeating_the_last_price(spark):
    """Forecast several held-out weeks from what was known before each."""
    lows = forecast.daily_lows(listings(spark, os.path.join(data_root(), "sf0.1"))).cache()
    end = lows.agg({"day": "max"}).first()[0]
    rows = []
    for back in (7, 21, 35, 49):
        cut = end - dt.timedelta(days=back)
        train = lows.where(F.col("day") <= F.lit(cut))
        # the forecast starts after the newest day it is given
        newest = train.agg({"day": "max"}).first()[0]
        assert newest <= cut
        made = forecast.forecast(train)
        scored = made.join(lows, (made.query_key == lows.query_key) & (made.forecast_day == lows.day))
        rows += scored.select("predicted_min", "day_min", "last_min").collect()
    assert len(rows) > 300
    model, repeated = (np.mean([abs(r[k] - r.day_min) / r.day_min for r in rows]) for k in ("predicted_min", "last_min"))
    assert model < repeated
    assert model < 0.1


def test_forecast_covers_the_week_after_the_data(spark, medium):
    out = insights.price_forecast_next_week(spark, medium)
    newest = forecast.daily_lows(listings(spark, medium)).agg({"day": "max"}).first()[0]
    days = {r[0] for r in out.select("forecast_day").distinct().collect()}
    assert days == {newest + dt.timedelta(days=k) for k in range(1, forecast.HORIZON_DAYS + 1)}
