"""Past advice, expiry times and late responses against plain replays of the same logs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from dealscope.operators import expiry, lateness
from dealscope.schemas import LISTINGS

START = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def log(spark):
    """Made-up searches of few phrases over two months, with ties, late rows and unusable prices."""
    draw = np.random.Generator(np.random.PCG64(7))
    rows = []
    for response in range(260):
        phrase = ["tv x", "TV X", " tv x", "cam"][draw.integers(4)]
        at = START + dt.timedelta(hours=int(draw.integers(0, 60 * 24)))  # whole hours, so that searches tie
        for position in range(draw.integers(1, 9)):
            price = [float(draw.integers(90, 130)), 100.0, None, -5.0, float("nan")][min(4, int(draw.exponential(0.7)))]
            seen = at + dt.timedelta(microseconds=int(position)) if draw.random() < 0.7 else at
            rows.append(("t", phrase, ["a", "b", None][draw.integers(3)], price, 1.0, 1, "", "#", None, seen, response, position))
    rows += [rows[0], ("t", "cam", "a", 1.0, 1.0, 1, "", "#", None, None, 5, 0), ("t", "cam", "a", 95.0, 1.0, 1, "", "#", None, START, None, None), ("t", None, "a", 95.0, 1.0, 1, "", "#", None, START, 3, 3)]
    return spark.createDataFrame(rows, LISTINGS).repartition(5)


def usable(price):
    return price is not None and 0 < price < float("inf")


def replayed(rows):
    """Advice of every search with its outcome, from one pass over the log for each search."""
    rows = [r for r in rows if r.observed_at is not None]
    out = {}
    for search in {(r.response_id, r.search_query) for r in rows if r.response_id is not None and r.search_query is not None}:
        phrase = search[1]
        at = max(r.observed_at for r in rows if (r.response_id, r.search_query) == search)
        key = phrase.strip().replace(" ", "_").lower()
        known = [r for r in rows if r.search_query and r.search_query.strip().replace(" ", "_").lower() == key and r.observed_at <= at][-50:]
        prices = defaultdict(list)
        for r in known:
            if r.search_query == phrase and usable(r.price):
                prices[r.platform].append(r.price)
        every = [p for of in prices.values() for p in of]
        for platform, of in prices.items():
            score = int(((1 - (min(of) - min(every)) / (max(every) - min(every) + 1)) * 100) * 10 + 0.5) / 10
            label = "Buy Now!" if score >= 80 else "Good Deal" if score >= 60 else "Average Price" if score >= 40 else "Overpriced"
            later = [r.price for r in rows if (r.search_query, r.platform) == (phrase, platform) and usable(r.price) and at < r.observed_at <= at + dt.timedelta(days=7)]
            out[(*search, platform)] = (min(of), label, min(later, default=None))
    return out


def test_expiry_equals_a_loop(spark):
    draw = np.random.Generator(np.random.PCG64(8))
    rows = [("hot", START + dt.timedelta(minutes=int(m))) for m in draw.integers(0, 30 * 1440, 1500)]
    rows += [(f"k{k % 40}", START + dt.timedelta(hours=int(h))) for k, h in enumerate(draw.integers(0, 700, 300))]
    rows += [("one", START), ("one", START + dt.timedelta(hours=1)), ("one", START + dt.timedelta(hours=2, microseconds=-1)), (None, START), ("one", None)]
    expected = defaultdict(lambda: [0, 0])
    for hours in (1, 6, 24, 168):
        last = {}
        for key, at in sorted((r for r in rows if None not in r), key=lambda r: r[1]):
            day = expected[hours, at.date()]
            day[0] += 1
            if key not in last or at - last[key] >= dt.timedelta(hours=hours):
                last[key] = at
                day[1] += 1
    got = expiry.simulate_expiry(spark.createDataFrame(rows, "query_key string, requested_at timestamp_ntz"), (1, 6, 24, 168))
    assert {(r.hours, r.day): [r.requests, r.fetches] for r in got.collect()} == expected
    assert expiry.simulate_expiry(spark.createDataFrame([], "query_key string, requested_at timestamp_ntz"), (1,)).count() == 0


def test_losses_equal_a_loop(spark):
    draw = np.random.Generator(np.random.PCG64(9))
    fetched = {k: START + dt.timedelta(hours=int(draw.integers(0, 300))) if k % 50 else None for k in range(600)}
    saves = [(k, (t or START) + dt.timedelta(hours=int(draw.exponential(6)))) for k, t in fetched.items() if k % 31]
    saves += [(k, at + dt.timedelta(days=1)) for k, at in saves[::9]] + [(9_999, START)]
    expected, newest = defaultdict(lambda: [0, 0]), None
    first = {k: min(at for j, at in saves if j == k) for k in fetched if k % 31}
    for k in sorted((k for k in first if fetched[k]), key=lambda k: (first[k], k)):
        for hours in (0, 6, 24):
            day = expected[hours, fetched[k].date()]
            day[0] += 1
            day[1] += newest is not None and fetched[k] < newest - dt.timedelta(hours=hours)
        newest = max(fetched[k], newest or fetched[k])
    rows = [(k, "x", t, None) for k, t in fetched.items()]
    responses = spark.createDataFrame(rows + rows[:20], "response_id long, search_query string, fetched_at timestamp_ntz, body string")
    got = lateness.losses(responses, spark.createDataFrame(saves, "response_id long, saved_at timestamp_ntz"), (0, 6, 24))
    assert {(r.hours, r.day): [r.responses, r.lost] for r in got.collect()} == expected
