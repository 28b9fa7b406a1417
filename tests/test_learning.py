"""Models that learn from the history: held-out quality, stored models and tables that teach nothing."""

from __future__ import annotations

import datetime as dt
import os
from dealscope.operators.accessories import flag_accessories
from dealscope.schemas import LISTINGS
from dealscope.sources.tables import listings


def listing(title, phrase, price, at=None, response=1):
    return (title, phrase, "a", price, 1.0, 1, "", "#", None, at, response, 0)


def test_nothing_is_an_accessory_without_cheap_titles(spark):
    rows = [listing("a", "x", 5.0), listing("b", "x", 6.0), listing(None, "x", 0.1), listing("c", None, 1.0), listing("d", "x", float("nan"))]
    found = flag_accessories(spark.createDataFrame(rows, LISTINGS))
    assert sorted(map(tuple, found.titles.collect())) == [("x", "a", 0.0, False), ("x", "b", 0.0, False)]
    assert found.model is None
    assert flag_accessories(spark.createDataFrame([], LISTINGS)).titles.count() == 0
