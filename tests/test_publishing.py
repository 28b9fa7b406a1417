"""Files in and out: folders with hidden names, the master CSV, nightly runs and prices in cached answers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
from collections import defaultdict

import numpy as np
import pytest

from dealscope.operators.cached_prices import cached_price_errors
from dealscope.operators.scoring import analyze, rank_by_deal
from dealscope.plans.nightly import run_nightly_ingest
from dealscope.schemas import  LISTINGS, RESPONSES, SEARCH_REQUESTS, STORED_REPORTS

START = dt.datetime(2026, 3, 2)


def offers(phrase, prices, **more):
    """Made-up listings as a history file holds them."""
    return [{"product_name": f"{phrase} {k}", "search_query": phrase, "platform": "ab"[k % 2], "price": p, "rating": 4.5, "reviews": 3, "date": "2026-03-02", **more} for k, p in enumerate(prices)]


@pytest.fixture
def files():
    """Made-up files: hidden, overlong and unusable ones."""
    return {
        "tv.json": json.dumps(offers("tv", [1.0, 2.0] + [float(50 + k) for k in range(50)]), indent=2),
        "_tv big.json": json.dumps(offers("tv", [40.0, None, 90.0])),
        ".cam%20é.json": json.dumps(offers("cam é", [10.0, 10.0, 30.0], link=""), indent=2, ensure_ascii=False),
        "cut.json": '[{"search_query": "tv"', "empty.json": "", "_bad.json": "{}", "notes.txt": "[]", "mixed.json": '[{"price": 1.0}, 5]',
    }


def test_nightly_runs_equal_a_loop_and_go_on_after_a_stop(spark, tmp_path):
    draw = np.random.Generator(np.random.PCG64(10))
    saved, saves, counts = [], [], {}
    for k in range(60):
        counts[k] = int(draw.integers(0, 15)) if k % 7 else 0
        items = [{"title": "t", "price": "₹5"}] * counts[k] + [{"title": "no price"}]
        saved.append((k, ["tv", "TV", "cam", None][k % 4], START, json.dumps({"shopping_results": items}) if k % 7 else "{"))
        saves += [(k, START + dt.timedelta(hours=int(h))) for h in draw.integers(0, 140, draw.integers(1, 3))] if k != 5 else []
    first = {k: min(at for j, at in saves if j == k) for k in counts if k != 5}
    history, expected = defaultdict(list), []
    for day in sorted({at.date() for at in first.values()}):
        mine, before = sorted((at, k) for k, at in first.items() if at.date() == day), sum(map(len, history.values()))
        for _, k in mine:
            history[["tv", "tv", "cam", None][k % 4]] += [k] * counts[k]
        history = defaultdict(list, {key: rows[-50:] for key, rows in history.items()})
        added, left = sum(counts[k] for _, k in mine), sum(map(len, history.values()))
        expected.append((day, len(mine), added, before + added - left, left))
    assert sum(r[3] for r in expected) > 0
    tables = spark.createDataFrame([*saved, saved[0]], RESPONSES), spark.createDataFrame([*saves, (999, START)], "response_id long, saved_at timestamp_ntz")
    root = str(tmp_path / "night")
    assert sorted(map(tuple, run_nightly_ingest(*tables, root, stop_after=2).collect())) == expected[:2]
    (tmp_path / "night/runs/9999-cut-off").mkdir()  # as a run leaves it that stops while it writes its entry
    for _ in range(2):
        assert sorted(map(tuple, run_nightly_ingest(*tables, root).collect())) == expected


def test_a_night_stores_what_it_changes(spark, tmp_path):
    # made-up responses: 200 phrases in the first night, then one a night
    arrivals = [(k, 0) for k in range(200)] + [(1000 + night, night) for night in range(1, 9)]
    body = json.dumps({"shopping_results": [{"title": "t", "price": "₹5"}]})
    saved = spark.createDataFrame([(k, f"p{k % 1000}", START, body) for k, _ in arrivals], RESPONSES)
    saves = spark.createDataFrame([(k, START + dt.timedelta(days=night)) for k, night in arrivals], "response_id long, saved_at timestamp_ntz")
    run_nightly_ingest(saved, saves, str(tmp_path), stop_after=4, keep=1)
    log = run_nightly_ingest(saved, saves, str(tmp_path), keep=1).orderBy("day").collect()
    assert [tuple(r)[1:] for r in log] == [(200, 200, 0, 200)] + [(1, 1, 1, 200)] * 8
    assert len(list((tmp_path / "history").iterdir())) == 9
    assert spark.read.parquet(str(tmp_path / "history/*")).count() <= 2 * len(arrivals)


def test_cached_prices_equal_a_loop(spark):
    draw = np.random.Generator(np.random.PCG64(11))

    def at():
        return START + dt.timedelta(minutes=int(draw.integers(0, 3_000)))

    rows = [("t", ["tv", "TV", "cam"][draw.integers(3)], [None, "a", "b"][draw.integers(3)], float(draw.integers(0, 9)), 1.0, 1, "", "#", None, at(), int(draw.integers(60)), 0) for _ in range(900)]
    rows += [("t", "tv", "a", 1.0, 1.0, 1, "", "#", None, None, 1, 0), ("t", "tv", "a", 1.0, 1.0, 1, "", "#", None, START, None, 0)]
    offer = {name: None for name in STORED_REPORTS["results"].dataType.elementType.fieldNames()}
    reports = [(key, key, 1, [offer | {"platform": p, "price": v} for p, v in results], START + dt.timedelta(hours=h)) for key, results, h in [
        ("tv", [("a", 5.0), ("a", 4.0), (None, 3.0), ("new", 2.0), ("b", 0.0)], 5), ("cam", [("b", 7.0)], 20), ("all", [("a", 1.0)], 0)]]
    asked = [(k, "cached" if k % 9 else "search", [" Tv ", "cam", "all", "none"][min(3, int(draw.exponential(1)))], at()) for k in range(300)]
    expected = {}
    for k, endpoint, phrase, when in asked:
        for key, _, _, results, written in reports:
            if endpoint == "cached" and phrase.strip().lower() == key != "all" and written <= when:
                for platform in {p for p, v in ((r["platform"], r["price"]) for r in results) if v > 0}:
                    shown = min(r["price"] for r in results if r["platform"] == platform and r["price"] > 0)
                    known = [r for r in rows if r[1].lower() == key and r[2] == platform and r[3] > 0 and None not in (r[9], r[10]) and r[9] <= when]
                    newest = max(((r[9], r[10]) for r in known), default=None)
                    price = min((r[3] for r in known if r[10] == newest[1]), default=None) if newest else None
                    expected[k, platform or ""] = ((when - written).total_seconds() / 3600, shown, price, (shown - price) / price if price else None)
    got = cached_price_errors(spark.createDataFrame(asked, SEARCH_REQUESTS), spark.createDataFrame(reports, STORED_REPORTS), spark.createDataFrame(rows, LISTINGS))
    assert {tuple(r)[:2]: pytest.approx(tuple(r)[2:]) for r in got.collect()} == expected
    assert len(expected) > 100
