"""History jobs against their SQL statements, plus retention laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealscope.operators import history as ops
from dealscope.schemas import LISTINGS
from dealscope.sources import exchange
from tests.conftest import rows_of


def _listing(i, phrase, ts_day):
    return ("p", phrase, "S", 10.0 + i, 0.0, 0, "", "l", "2026-03-02",
            None if ts_day is None else __import__("datetime").datetime(2026, 3, ts_day), i, 0)


def test_oldest_rows_go_first_and_keys_share_slots(spark):
    old = [_listing(i, "Big TV" if i % 2 else "big tv", 1 + i % 20) for i in range(45)]
    new = [_listing(100 + i, "big tv", 25) for i in range(15)]
    hist = spark.createDataFrame(old, LISTINGS)
    batch = spark.createDataFrame(new, LISTINGS)
    merged = ops.append_history(hist, batch)
    assert merged.count() == 50
    assert {r.query_key for r in merged.collect()} == {"big_tv"}
    assert merged.filter(F.col("response_id") >= 100).count() == 15
    assert rows_of(ops.append_history(hist, batch.limit(0))) == rows_of(ops.retain_latest(hist))


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up listing text for the test, chosen to trip CSV quoting.
    rows = [
        ('TV 55", black', "q,1", "line\nbreak", float("nan"), None, None, "", None, "", "t"),
        ("₹ कुर्ता", None, "", float("inf"), 4.5, 3, None, "#", None, None),
    ]
    df = spark.createDataFrame(rows, "product_name string, search_query string, platform string, "
                               "price double, rating double, reviews int, thumbnail string, link string, "
                               "date string, timestamp string")
    path = str(tmp_path / "csv")
    assert exchange.write_listings_csv(df, path)
    assert rows_of(exchange.read_listings_csv(spark, path)) == rows_of(df)
    assert not exchange.write_listings_csv(df.limit(0), str(tmp_path / "none"))


def test_consolidate_history_keeps_everything(spark, small):
    a = spark.read.parquet(f"{small}/offer_listings.parquet")
    b = a.limit(10).drop("link")
    merged = ops.consolidate_history(a, b)
    assert merged.count() == a.count() + 10
    assert merged.filter(F.col("link").isNull()).count() >= 10


def test_iso_time_drops_a_zero_fraction(spark):
    import datetime

    df = spark.createDataFrame(
        [(datetime.datetime(2026, 3, 2, 10, 0, 0),), (datetime.datetime(2026, 3, 2, 10, 0, 0, 50),)],
        "t timestamp_ntz",
    )
    assert [r[0] for r in df.select(exchange.iso_time("t")).collect()] == [
        "2026-03-02T10:00:00", "2026-03-02T10:00:00.000050",
    ]


def test_single_file_export(spark, small, tmp_path):
    import glob

    path = str(tmp_path / "one")
    ex = exchange.to_exchange(spark.read.parquet(f"{small}/offer_listings.parquet"))
    assert exchange.write_listings_csv(ex, path, single_file=True)
    assert len(glob.glob(f"{path}/part-*.csv")) == 1
    assert rows_of(exchange.read_listings_csv(spark, path)) == rows_of(ex)
